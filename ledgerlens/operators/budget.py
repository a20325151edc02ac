"""Spending against budgets: budget cells, overspend, compliance and matrices.

A budget cell is one account, month and expense category with spending,
beside the monthly budget of that category. Budgets are either shared by
every account (``category_budgets``, a small table broadcast after a size
check) or set per account (``account_budgets``, joined on account and
category through a shuffle, since it grows with the number of accounts).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlens.config import KEY
from ledgerlens.functions import money, month_label, month_name, pct, rnd, strip_ws
from ledgerlens.functions.joins import broadcast_if_small
from ledgerlens.functions.sqltext import pct_sql, rnd_sql, strip_sql
from ledgerlens.operators.cells import LEDGER_BASE_CTES, account_windows, is_expense

BVA_COLUMNS = [
    KEY,
    "period",
    "month",
    "month_name",
    "category",
    "actual",
    "monthly_budget",
    "variance",
    "over_budget",
    "pct_of_budget",
]
CELL_COLUMNS = [KEY, "period", "category", "actual", "monthly_budget", "variance"]


def shared_budgets(category_budgets: DataFrame) -> DataFrame:
    """Shared budgets keyed by stripped category, marked for broadcast when small."""
    b = category_budgets.select(strip_ws("category").alias("category"), "monthly_budget")
    return broadcast_if_small(b)


def account_budgets_by_category(account_budgets: DataFrame) -> DataFrame:
    return account_budgets.select(KEY, strip_ws("category").alias("category"), "monthly_budget")


def _cells_with_budget(joined: DataFrame, digits: int = 2) -> DataFrame:
    variance = F.col("actual") - F.col("monthly_budget")
    return joined.select(
        KEY,
        "period",
        F.month("period").cast("int").alias("month"),
        month_name(F.col("period")).alias("month_name"),
        "category",
        "actual",
        "monthly_budget",
        money(variance).alias("variance"),
        F.coalesce(variance > 0, F.lit(False)).alias("over_budget"),
        rnd(pct(F.col("actual"), F.col("monthly_budget")), digits).alias("pct_of_budget"),
    )


def budget_vs_actual(spend: DataFrame, category_budgets: DataFrame, digits: int = 2) -> DataFrame:
    """Budget cells against the shared category budgets.

    An unbudgeted cell has null budget, variance and percentage and is not
    over budget; spending exactly the budget is not over either.
    """
    return _cells_with_budget(spend.join(shared_budgets(category_budgets), "category", "left"), digits)


def budget_vs_actual_per_account(spend: DataFrame, account_budgets: DataFrame) -> DataFrame:
    """Budget cells against each account's own category budgets."""
    b = account_budgets_by_category(account_budgets)
    return _cells_with_budget(spend.join(b, [KEY, "category"], "left"))


def account_budget_coverage(spend: DataFrame, account_budgets: DataFrame) -> DataFrame:
    """Per account, the expense categories it spends on without a budget of its own.

    A category counts as budgeted when the account has a row for it, after
    stripping, with a non-null budget (0 included). The spend at stake is
    the category's total over all months, beside the months it was spent in
    and its mean over those months. Spending is summed per account and
    category before the anti-join, so the join sees one row per pair.
    """
    budgeted = account_budgets_by_category(account_budgets).filter(F.col("monthly_budget").isNotNull())
    totals = spend.groupBy(KEY, "category").agg(
        F.sum("actual").alias("total"), F.count(F.lit(1)).alias("n_months")
    )
    missing = totals.join(budgeted.select(KEY, "category"), [KEY, "category"], "left_anti")
    return missing.select(
        KEY,
        "category",
        F.col("n_months").cast("bigint").alias("months_spent"),
        money(F.col("total")).alias("total_spend"),
        rnd(F.col("total").cast("double") / F.col("n_months").cast("double"), 2).alias("avg_monthly_spend"),
    )


def overspend_summary(bva: DataFrame) -> DataFrame:
    """Per account and category: months over budget and the total and mean overspend."""
    over = bva.filter(F.col("over_budget"))
    agg = over.groupBy(KEY, "category").agg(
        F.count(F.lit(1)).alias("months_over"), F.sum("variance").alias("total_over")
    )
    w = Window.partitionBy(KEY).orderBy(F.desc("total_over"), F.asc("category"))
    return agg.select(
        KEY,
        "category",
        F.col("months_over").cast("bigint").alias("months_over"),
        money(F.col("total_over")).alias("total_over"),
        rnd(F.col("total_over").cast("double") / F.col("months_over").cast("double"), 2).alias("avg_over"),
        F.row_number().over(w).cast("int").alias("rank"),
    )


def budget_compliance(bva: DataFrame) -> DataFrame:
    """Share of an account's budget cells that stayed within budget."""
    agg = bva.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("n_cells"), F.count_if(~F.col("over_budget")).alias("n_within")
    )
    return agg.select(
        KEY,
        F.col("n_cells").cast("bigint").alias("n_cells"),
        F.col("n_within").cast("bigint").alias("n_within"),
        rnd(pct(F.col("n_within"), F.col("n_cells")), 2).alias("compliance_pct"),
    )


def period_budget_variance(cells: DataFrame, category_budgets: DataFrame, windows: DataFrame | None = None) -> DataFrame:
    """All expenses over the reporting window against every shared budget times its months.

    ``windows`` defaults to each account's own. Budgets never spent against count too. The budget total is a scalar
    subquery, so no join is needed.
    """
    budget_sum = category_budgets.agg(F.coalesce(F.sum("monthly_budget"), F.lit(0))).scalar()
    spent = (
        cells.filter(is_expense())
        .groupBy(KEY)
        .agg(F.sum("total").alias("spent"))
    )
    w = (account_windows(cells) if windows is None else windows).join(spent, KEY, "left")
    total_budget = budget_sum * F.col("n_months")
    total_actual = F.coalesce(F.col("spent"), F.lit(0))
    return w.select(
        KEY,
        F.col("n_months").cast("int").alias("n_months"),
        money(total_budget).alias("total_budget"),
        money(total_actual).alias("total_actual"),
        money(total_actual - total_budget).alias("total_variance"),
    )


def _period_columns(value: Column, periods: Sequence[str], agg, fill: Column | None) -> list[Column]:
    cols = []
    for p in periods:
        c = agg(F.when(F.col("period") == F.lit(p).cast("date"), value))
        if fill is not None:
            c = F.coalesce(c, fill)
        cols.append(money(c).alias(month_label(p)))
    return cols


def variance_matrix(bva: DataFrame, periods: Sequence[str]) -> DataFrame:
    """Variance by account and category, one column per listed month; gaps stay null."""
    periods = sorted(periods)
    in_window = bva.filter(F.col("period").isin([F.lit(p).cast("date") for p in periods]))
    return in_window.groupBy(KEY, "category").agg(*_period_columns(F.col("variance"), periods, F.max, None))


def spend_matrix(spend: DataFrame, periods: Sequence[str]) -> DataFrame:
    """Spending by account and category, one column per listed month; gaps are 0."""
    periods = sorted(periods)
    in_window = spend.filter(F.col("period").isin([F.lit(p).cast("date") for p in periods]))
    zero = F.lit(0).cast("decimal(18,2)")
    return in_window.groupBy(KEY, "category").agg(*_period_columns(F.col("actual"), periods, F.sum, zero))


def over_budget_entries(bva: DataFrame) -> DataFrame:
    """Over-budget cells, each account's largest overspend first."""
    w = Window.partitionBy(KEY).orderBy(F.desc("variance"), F.asc("period"), F.asc("category"))
    return bva.filter(F.col("over_budget")).select(*CELL_COLUMNS, F.row_number().over(w).cast("int").alias("rank"))


def top_variances(bva: DataFrame, n: int = 15) -> DataFrame:
    """Each account's top ``n`` cells by signed variance, unbudgeted cells last."""
    w = Window.partitionBy(KEY).orderBy(F.desc_nulls_last("variance"), F.asc("period"), F.asc("category"))
    ranked = bva.select(*CELL_COLUMNS, F.row_number().over(w).cast("int").alias("rank"))
    return ranked.filter(F.col("rank") <= n)


def variance_by_month(bva: DataFrame) -> DataFrame:
    """Every cell, ranked within its account and month by variance, largest first."""
    w = Window.partitionBy(KEY, "period").orderBy(F.desc_nulls_last("variance"), F.asc("category"))
    return bva.select(*CELL_COLUMNS, F.row_number().over(w).cast("int").alias("rank"))


def budget_for_month(bva: DataFrame, period: str) -> DataFrame:
    """One month's budget cells: category, budget and actual spending."""
    return bva.filter(F.col("period") == F.lit(period).cast("date")).select(
        KEY, "category", "monthly_budget", "actual"
    )




# DuckDB statements of the same results, used by the tests ------------------

_W = f"WITH {LEDGER_BASE_CTES}"
_CELL = "account_id, period, category, actual, monthly_budget, variance"

BUDGET_VS_ACTUAL_SQL = f"{_W} SELECT * FROM bva"

BUDGET_VS_ACTUAL_PER_ACCOUNT_SQL = f"""{_W},
ab AS (SELECT account_id, {strip_sql('category')} AS category, monthly_budget FROM account_budgets)
SELECT s.account_id, s.period, month(s.period)::INTEGER AS month, strftime(s.period, '%B') AS month_name,
  s.category, s.actual, b.monthly_budget, (s.actual - b.monthly_budget)::DECIMAL(18,2) AS variance,
  coalesce(s.actual - b.monthly_budget > 0, false) AS over_budget,
  {rnd_sql(pct_sql('s.actual', 'b.monthly_budget'), 2)} AS pct_of_budget
FROM spend s LEFT JOIN ab b ON s.account_id = b.account_id AND s.category = b.category"""

OVERSPEND_SUMMARY_SQL = f"""{_W},
o AS (
  SELECT account_id, category, count(*) AS months_over, sum(variance) AS total_over
  FROM bva WHERE over_budget GROUP BY account_id, category
)
SELECT account_id, category, months_over::BIGINT AS months_over, total_over::DECIMAL(18,2) AS total_over,
  {rnd_sql('total_over::DOUBLE / months_over', 2)} AS avg_over,
  row_number() OVER (PARTITION BY account_id ORDER BY total_over DESC, category)::INTEGER AS rank
FROM o"""

BUDGET_COMPLIANCE_SQL = f"""{_W}
SELECT account_id, count(*)::BIGINT AS n_cells, count(*) FILTER (WHERE NOT over_budget)::BIGINT AS n_within,
  {rnd_sql(pct_sql('count(*) FILTER (WHERE NOT over_budget)', 'count(*)'), 2)} AS compliance_pct
FROM bva GROUP BY account_id"""

PERIOD_BUDGET_VARIANCE_SQL = f"""{_W},
b AS (SELECT coalesce(sum(monthly_budget), 0) AS s FROM category_budgets),
e AS (SELECT account_id, sum(total) AS spent FROM cells WHERE type = 'Expense' GROUP BY account_id)
SELECT w.account_id, w.n_months, (b.s * w.n_months)::DECIMAL(18,2) AS total_budget,
  coalesce(e.spent, 0)::DECIMAL(18,2) AS total_actual,
  (coalesce(e.spent, 0) - b.s * w.n_months)::DECIMAL(18,2) AS total_variance
FROM windows w CROSS JOIN b LEFT JOIN e ON w.account_id = e.account_id"""

VARIANCE_MATRIX_SQL = f"""{_W}
SELECT account_id, category,
  max(variance) FILTER (WHERE period = DATE '2024-10-01') AS m_2024_10,
  max(variance) FILTER (WHERE period = DATE '2024-11-01') AS m_2024_11,
  max(variance) FILTER (WHERE period = DATE '2024-12-01') AS m_2024_12
FROM bva WHERE period IN (DATE '2024-10-01', DATE '2024-11-01', DATE '2024-12-01')
GROUP BY account_id, category"""

SPEND_MATRIX_SQL = f"""{_W}
SELECT account_id, category,
  coalesce(sum(actual) FILTER (WHERE period = DATE '2024-10-01'), 0)::DECIMAL(18,2) AS m_2024_10,
  coalesce(sum(actual) FILTER (WHERE period = DATE '2024-11-01'), 0)::DECIMAL(18,2) AS m_2024_11,
  coalesce(sum(actual) FILTER (WHERE period = DATE '2024-12-01'), 0)::DECIMAL(18,2) AS m_2024_12
FROM spend WHERE period IN (DATE '2024-10-01', DATE '2024-11-01', DATE '2024-12-01')
GROUP BY account_id, category"""

OVER_BUDGET_ENTRIES_SQL = f"""{_W}
SELECT {_CELL}, row_number() OVER (PARTITION BY account_id ORDER BY variance DESC, period, category)::INTEGER AS rank
FROM bva WHERE over_budget"""

TOP_VARIANCES_SQL = f"""{_W}
SELECT * FROM (
  SELECT {_CELL},
    row_number() OVER (PARTITION BY account_id ORDER BY variance DESC NULLS LAST, period, category)::INTEGER AS rank
  FROM bva) WHERE rank <= 15"""

VARIANCE_BY_MONTH_SQL = f"""{_W}
SELECT {_CELL},
  row_number() OVER (PARTITION BY account_id, period ORDER BY variance DESC NULLS LAST, category)::INTEGER AS rank
FROM bva"""

BUDGET_FOR_MONTH_SQL = f"""{_W}
SELECT account_id, category, monthly_budget, actual FROM bva WHERE period = DATE '2024-06-01'"""

ACCOUNT_BUDGET_COVERAGE_SQL = f"""{_W},
ab AS (SELECT DISTINCT account_id, {strip_sql('category')} AS category FROM account_budgets WHERE monthly_budget IS NOT NULL),
t AS (SELECT account_id, category, sum(actual) AS total, count(*) AS n FROM spend GROUP BY account_id, category)
SELECT t.account_id, t.category, t.n::BIGINT AS months_spent, t.total::DECIMAL(18,2) AS total_spend,
  {rnd_sql('t.total::DOUBLE / t.n', 2)} AS avg_monthly_spend
FROM t WHERE NOT EXISTS (SELECT 1 FROM ab WHERE ab.account_id = t.account_id AND ab.category = t.category)"""
