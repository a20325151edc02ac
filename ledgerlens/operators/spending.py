"""Spending by category, and row-level views of the cleaned ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlens.config import EXPENSE, INCOME, KEY
from ledgerlens.functions import money, pct, rnd
from ledgerlens.functions.sqltext import pct_sql, rnd_sql
from ledgerlens.operators.cells import LEDGER_BASE_CTES, is_expense

ENTRY_COLUMNS = ["txn_id", KEY, "date", "period", "category", "description", "amount", "notes"]


def category_monthly_spend(cells: DataFrame) -> DataFrame:
    """Expenses per account, month and category; uncategorised expenses left out."""
    return cells.filter(is_expense() & F.col("category").isNotNull()).select(
        KEY, "period", "category", money(F.col("total")).alias("actual")
    )


def category_totals(cells: DataFrame) -> DataFrame:
    """Expenses per account and category over all months, ranked largest first."""
    totals = (
        cells.filter(is_expense() & F.col("category").isNotNull())
        .groupBy(KEY, "category")
        .agg(money(F.sum("total")).alias("total"))
    )
    w = Window.partitionBy(KEY).orderBy(F.desc("total"), F.asc("category"))
    return totals.withColumn("rank", F.row_number().over(w).cast("int"))


def category_share(totals: DataFrame) -> DataFrame:
    """Each category's share of the account's categorised spending (the pie chart)."""
    account_total = F.sum("total").over(Window.partitionBy(KEY))
    return totals.select(KEY, "category", "total", rnd(pct(F.col("total"), account_total), 2).alias("share_pct"))


def largest_expense_category(totals: DataFrame, cells: DataFrame) -> DataFrame:
    """The top category and its share of all expenses, uncategorised included."""
    all_spend = cells.filter(is_expense()).groupBy(KEY).agg(F.sum("total").alias("all_spend"))
    top = totals.filter(F.col("rank") == 1)
    return top.join(all_spend, KEY, "left").select(
        KEY, "category", "total", rnd(pct(F.col("total"), F.col("all_spend")), 2).alias("share_pct")
    )


def entries_of_type(tx: DataFrame, type_label: str) -> DataFrame:
    """Cleaned transactions whose type equals ``type_label`` exactly."""
    return tx.filter(F.col("type") == type_label).select(*ENTRY_COLUMNS)


def income_entries(tx: DataFrame) -> DataFrame:
    return entries_of_type(tx, INCOME)


def expense_entries(tx: DataFrame) -> DataFrame:
    return entries_of_type(tx, EXPENSE)


def category_transactions(tx: DataFrame, type_label: str = EXPENSE, category: str = "Food") -> DataFrame:
    """Cleaned transactions of one type and one category."""
    return tx.filter((F.col("type") == type_label) & (F.col("category") == category)).select(
        "txn_id", KEY, "date", "description", "amount"
    )


def expense_timeline(tx: DataFrame) -> DataFrame:
    """One point per expense transaction, not summed by day."""
    return tx.filter(F.col("type") == EXPENSE).select("txn_id", KEY, "date", "category", "amount")


# DuckDB statements of the same results, used by the tests ------------------

_W = f"WITH {LEDGER_BASE_CTES}"

CATEGORY_MONTHLY_SPEND_SQL = f"{_W} SELECT account_id, period, category, actual FROM spend"

CATEGORY_TOTALS_SQL = f"{_W} SELECT account_id, category, total, rank FROM totals"

CATEGORY_SHARE_SQL = f"""{_W}
SELECT account_id, category, total,
  {rnd_sql(pct_sql('total', 'sum(total) OVER (PARTITION BY account_id)'), 2)} AS share_pct
FROM totals"""

LARGEST_EXPENSE_CATEGORY_SQL = f"""{_W},
allspend AS (SELECT account_id, sum(total) AS s FROM cells WHERE type = 'Expense' GROUP BY account_id)
SELECT t.account_id, t.category, t.total, {rnd_sql(pct_sql('t.total', 'a.s'), 2)} AS share_pct
FROM totals t JOIN allspend a ON t.account_id = a.account_id WHERE t.rank = 1"""

INCOME_ENTRIES_SQL = f"""{_W}
SELECT txn_id, account_id, date, period, category, description, amount, notes FROM clean_ledger WHERE type = 'Income'"""

EXPENSE_ENTRIES_SQL = f"""{_W}
SELECT txn_id, account_id, date, period, category, description, amount, notes FROM clean_ledger WHERE type = 'Expense'"""

CATEGORY_TRANSACTIONS_SQL = f"""{_W}
SELECT txn_id, account_id, date, description, amount FROM clean_ledger WHERE type = 'Expense' AND category = 'Food'"""

EXPENSE_TIMELINE_SQL = f"""{_W}
SELECT txn_id, account_id, date, category, amount FROM clean_ledger WHERE type = 'Expense'"""
