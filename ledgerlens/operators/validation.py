"""Checks of the inputs: budget tables and account references."""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.config import KEY
from ledgerlens.functions import blank_to_null
from ledgerlens.functions.sqltext import strip_sql
from ledgerlens.operators.cells import LEDGER_BASE_CTES

ISSUE_COLUMNS = ["source", KEY, "category", "issue", "n_rows"]


def _budget_issues(budgets: DataFrame, source: str) -> DataFrame:
    """Issues of one budget table, grouped by account and stripped category."""
    acct = F.col(KEY).cast("bigint") if KEY in budgets.columns else F.lit(None).cast("bigint")
    b = budgets.select(
        acct.alias(KEY),
        blank_to_null("category").alias("category"),
        F.col("monthly_budget"),
    )
    g = b.groupBy(KEY, "category").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("monthly_budget").isNull()).alias("n_null"),
        F.count_if(F.col("monthly_budget") < 0).alias("n_negative"),
    )
    named = F.col("category").isNotNull()
    issues = F.array(
        F.when(named & (F.col("n") >= 2), F.struct(F.lit("duplicate").alias("issue"), F.col("n").alias("n_rows"))),
        F.when(~named, F.struct(F.lit("blank_category").alias("issue"), F.col("n").alias("n_rows"))),
        F.when(F.col("n_null") > 0, F.struct(F.lit("null_budget").alias("issue"), F.col("n_null").alias("n_rows"))),
        F.when(F.col("n_negative") > 0, F.struct(F.lit("negative_budget").alias("issue"), F.col("n_negative").alias("n_rows"))),
    )
    found = g.select(KEY, "category", F.explode(F.filter(issues, lambda x: x.isNotNull())).alias("i"))
    return found.select(
        F.lit(source).alias("source"),
        KEY,
        "category",
        F.col("i.issue").alias("issue"),
        F.col("i.n_rows").cast("bigint").alias("n_rows"),
    )


def validate_budgets(category_budgets: DataFrame, account_budgets: DataFrame) -> DataFrame:
    """Rows of either budget table that would duplicate, blank or distort budget cells.

    Duplicates after stripping multiply budget cells in a join, so callers
    should stop or warn when this reports any ``duplicate``.
    """
    return _budget_issues(category_budgets, "category_budgets").unionByName(
        _budget_issues(account_budgets, "account_budgets")
    )


class DuplicateBudgetWarning(UserWarning):
    """A budget table names a category twice for one account, after stripping."""


BUDGET_CHECKS = ("warn", "fail", "ignore")


def check_budget_duplicates(budgets: DataFrame, source: str, on_duplicate: str = "warn") -> DataFrame:
    """Return ``budgets`` after making sure no category appears twice, as a budget join needs.

    Two rows that strip to the same category repeat every budget cell that
    joins them. The check counts such groups with one distributed
    aggregation over the budget table (never the ledger); ``on_duplicate``
    then warns with ``DuplicateBudgetWarning``, raises ``ValueError``, or
    skips the check.
    """
    if on_duplicate not in BUDGET_CHECKS:
        raise ValueError(f"on_duplicate must be one of {BUDGET_CHECKS}, not {on_duplicate!r}")
    if on_duplicate == "ignore":
        return budgets
    n = _budget_issues(budgets, source).filter(F.col("issue") == "duplicate").count()
    if n:
        msg = f"{source}: {n} categories appear more than once after stripping white space; budget cells joined to them repeat"
        if on_duplicate == "fail":
            raise ValueError(msg)
        warnings.warn(msg, DuplicateBudgetWarning, stacklevel=2)
    return budgets


def unknown_account_entries(tx: DataFrame, accounts: DataFrame) -> DataFrame:
    """Cleaned transactions naming an unknown account or dated outside its open period.

    The check depends only on ``(account_id, date)``, so it runs on the
    distinct pairs first. Joining those pairs instead of the raw rows keeps
    an account with a large share of all rows from landing in one join
    task; the flagged pairs are then joined back on both columns.
    """
    pairs = tx.select(KEY, "date").distinct()
    acc = accounts.select(KEY, "opened_on", "closed_on")
    reason = (
        F.when(F.col("opened_on").isNull(), F.lit("unknown_account"))
        .when(F.col("date") < F.col("opened_on"), F.lit("before_open"))
        .when(F.col("closed_on").isNotNull() & (F.col("date") > F.col("closed_on")), F.lit("after_close"))
    )
    flagged = (
        pairs.join(acc, KEY, "left")
        .select(KEY, "date", reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
    )
    return tx.select("txn_id", KEY, "date").join(flagged, [KEY, "date"]).select("txn_id", KEY, "date", "reason")


def closed_account_activity(tx: DataFrame, accounts: DataFrame) -> DataFrame:
    """Cleaned transactions dated after their account's closing date, and how many days after.

    As in ``unknown_account_entries``, the distinct ``(account_id, date)``
    pairs meet the accounts table first, so the join sees one row per
    account and day however active the account is; only the flagged pairs
    are joined back to the transactions.
    """
    closed = accounts.filter(F.col("closed_on").isNotNull()).select(KEY, "closed_on")
    pairs = tx.select(KEY, "date").distinct()
    flagged = pairs.join(closed, KEY).filter(F.col("date") > F.col("closed_on"))
    return tx.select("txn_id", KEY, "date", "type", "category", "amount").join(flagged, [KEY, "date"]).select(
        "txn_id",
        KEY,
        "date",
        "closed_on",
        F.datediff("date", "closed_on").alias("days_after_close"),
        "type",
        "category",
        "amount",
    )


# DuckDB statements of the same results, used by the tests ------------------


def _issues_sql(table: str, account: str) -> str:
    return f"""
SELECT source, account_id, category, issue, n_rows FROM (
  SELECT '{table}' AS source, account_id, category, 'duplicate' AS issue, count(*)::BIGINT AS n_rows
  FROM b_{table} WHERE category IS NOT NULL GROUP BY account_id, category HAVING count(*) >= 2
  UNION ALL SELECT '{table}', account_id, NULL, 'blank_category', count(*)::BIGINT
  FROM b_{table} WHERE category IS NULL GROUP BY account_id
  UNION ALL SELECT '{table}', account_id, category, 'null_budget', count(*)::BIGINT
  FROM b_{table} WHERE monthly_budget IS NULL GROUP BY account_id, category
  UNION ALL SELECT '{table}', account_id, category, 'negative_budget', count(*)::BIGINT
  FROM b_{table} WHERE monthly_budget < 0 GROUP BY account_id, category
)"""


VALIDATE_BUDGETS_SQL = f"""WITH
b_category_budgets AS (
  SELECT NULL::BIGINT AS account_id, nullif({strip_sql('category')}, '') AS category, monthly_budget FROM category_budgets
),
b_account_budgets AS (
  SELECT account_id, nullif({strip_sql('category')}, '') AS category, monthly_budget FROM account_budgets
)
{_issues_sql('category_budgets', 'NULL')}
UNION ALL
{_issues_sql('account_budgets', 'account_id')}"""

UNKNOWN_ACCOUNT_ENTRIES_SQL = f"""WITH {LEDGER_BASE_CTES}
SELECT t.txn_id, t.account_id, t.date,
  CASE WHEN a.account_id IS NULL THEN 'unknown_account'
       WHEN t.date < a.opened_on THEN 'before_open'
       WHEN a.closed_on IS NOT NULL AND t.date > a.closed_on THEN 'after_close' END AS reason
FROM clean_ledger t LEFT JOIN accounts a ON t.account_id = a.account_id
WHERE a.account_id IS NULL OR t.date < a.opened_on OR (a.closed_on IS NOT NULL AND t.date > a.closed_on)"""

CLOSED_ACCOUNT_ACTIVITY_SQL = f"""WITH {LEDGER_BASE_CTES}
SELECT t.txn_id, t.account_id, t.date, a.closed_on, date_diff('day', a.closed_on, t.date)::INTEGER AS days_after_close,
  t.type, t.category, t.amount
FROM clean_ledger t JOIN accounts a ON t.account_id = a.account_id
WHERE a.closed_on IS NOT NULL AND t.date > a.closed_on"""
