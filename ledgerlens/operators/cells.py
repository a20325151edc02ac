"""The base aggregate most reports start from.

``ledger_cells`` sums the cleaned ledger once per account, month, type and
category. It is the only aggregation whose input grows with the number of
transactions; every cash-flow, budget, forecast and insight report is a
second, small aggregation or join over it. Partial aggregation runs before
the shuffle, so an account holding a large share of all rows still sends at
most one row per cell from each map task.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.config import EXPENSE, INCOME, KEY
from ledgerlens.functions import months_from
from ledgerlens.functions.sqltext import cents_to_money_sql, half_even_div_sql, pct_sql, rnd_sql, strip_sql
from ledgerlens.operators.cleaning import CLEAN_LEDGER_CTES


def ledger_cells(tx: DataFrame) -> DataFrame:
    """``(account_id, period, type, category) -> total, n_rows`` over the cleaned ledger.

    ``total`` is the exact sum of ``amount`` with a null amount adding 0, so
    a cell of null amounts totals 0. Every type is kept, null categories
    included; reports filter what they need.
    """
    return tx.groupBy(KEY, "period", "type", "category").agg(
        F.sum(F.coalesce(F.col("amount"), F.lit(0).cast("decimal(18,2)"))).alias("total"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def is_income() -> F.Column:
    return F.col("type") == F.lit(INCOME)


def is_expense() -> F.Column:
    return F.col("type") == F.lit(EXPENSE)


def account_windows(cells: DataFrame) -> DataFrame:
    """Each account's reporting window.

    The window runs from the first to the last month in which the account has
    income or expense rows. ``n_months`` counts every calendar month in it,
    gaps included; ``target_period`` is the month after it, the month the
    forecasts are for.
    """
    w = (
        cells.filter(is_income() | is_expense())
        .groupBy(KEY)
        .agg(F.min("period").alias("first_period"), F.max("period").alias("last_period"))
    )
    return w.withColumns(
        {
            "n_months": months_from(F.col("first_period"), F.col("last_period")) + F.lit(1),
            "target_period": F.add_months(F.col("last_period"), 1),
        }
    )


@dataclass(frozen=True)
class ReportingWindow:
    """Months chosen for a report, the same for every account; all three are first days of months."""

    first: dt.date
    last: dt.date
    target: dt.date

    @classmethod
    def of(cls, first: str, last: str, target: str | None = None) -> ReportingWindow:
        """From months written ``yyyy-MM``; without a target, forecasts are for the month after the last."""
        begin, end = (dt.date.fromisoformat(f"{month}-01") for month in (first, last))
        if end < begin:
            raise ValueError(f"the window ends in {last}, before it begins in {first}")
        after = (end + dt.timedelta(days=31)).replace(day=1)
        return cls(begin, end, dt.date.fromisoformat(f"{target}-01") if target else after)

    def holds(self) -> F.Column:
        """Whether ``period`` lies in the window; over a stored ledger this picks the folders to read."""
        return F.col("period").between(F.lit(self.first), F.lit(self.last))

    def of_accounts(self, cells: DataFrame) -> DataFrame:
        """The window in the shape of ``account_windows``, for every account with cells."""
        return cells.select(KEY).distinct().select(
            KEY,
            F.lit(self.first).alias("first_period"),
            F.lit(self.last).alias("last_period"),
            (months_from(F.lit(self.first), F.lit(self.last)) + F.lit(1)).alias("n_months"),
            F.lit(self.target).alias("target_period"),
        )


# DuckDB statements of the shared intermediate results, used by the tests ----

_ALL_CELLS_CTE = """
cells AS (
  SELECT account_id, period, type, category, sum(coalesce(amount, 0)) AS total, count(*) AS n_rows
  FROM clean_ledger GROUP BY account_id, period, type, category
),"""
_OWN_WINDOWS_CTE = """
windows AS (
  SELECT account_id, min(period) AS first_period, max(period) AS last_period,
    (date_diff('month', min(period), max(period)) + 1)::INTEGER AS n_months,
    (max(period) + INTERVAL 1 MONTH)::DATE AS target_period
  FROM cells WHERE type IN ('Income', 'Expense') GROUP BY account_id
),"""

LEDGER_BASE_CTES = CLEAN_LEDGER_CTES + "," + _ALL_CELLS_CTE + _OWN_WINDOWS_CTE + f"""
sides AS (
  SELECT account_id, period,
    sum(total) FILTER (WHERE type = 'Income') AS income,
    sum(total) FILTER (WHERE type = 'Income' AND category = 'Salary') AS salary,
    sum(total) FILTER (WHERE type = 'Income' AND category = 'Side Income') AS side,
    sum(total) FILTER (WHERE type = 'Expense') AS expenses
  FROM cells WHERE type IN ('Income', 'Expense') GROUP BY account_id, period
),
series AS (
  SELECT account_id, period, {pct_sql('income - expenses', 'income')} AS savings_rate FROM sides
),
spend AS (
  SELECT account_id, period, category, total::DECIMAL(18,2) AS actual
  FROM cells WHERE type = 'Expense' AND category IS NOT NULL
),
budgets AS (
  SELECT {strip_sql('category')} AS category, monthly_budget FROM category_budgets
),
bva AS (
  SELECT s.account_id, s.period, month(s.period)::INTEGER AS month, strftime(s.period, '%B') AS month_name,
    s.category, s.actual, b.monthly_budget, (s.actual - b.monthly_budget)::DECIMAL(18,2) AS variance,
    coalesce(s.actual - b.monthly_budget > 0, false) AS over_budget,
    {rnd_sql(pct_sql('s.actual', 'b.monthly_budget'), 2)} AS pct_of_budget
  FROM spend s LEFT JOIN budgets b ON s.category = b.category
),
totals AS (
  SELECT account_id, category, sum(actual)::DECIMAL(18,2) AS total,
    row_number() OVER (PARTITION BY account_id ORDER BY sum(actual) DESC, category ASC)::INTEGER AS rank
  FROM spend GROUP BY account_id, category
),
pts AS (
  SELECT s.account_id, s.category, w.first_period, w.target_period,
    date_diff('month', w.target_period, s.period)::BIGINT AS x, (s.actual * 100)::BIGINT AS y
  FROM spend s JOIN windows w ON s.account_id = w.account_id
),
sums AS (
  SELECT account_id, category, first_period, target_period, count(*) AS n,
    sum(x) AS sx, sum(x * x) AS sxx, sum(y) AS sy, sum(x * y) AS sxy
  FROM pts GROUP BY account_id, category, first_period, target_period
),
trend AS (
  SELECT account_id, category, first_period, target_period, n AS n_points,
    CASE WHEN n = 1 THEN 0 ELSE n * sxy - sx * sy END AS snum,
    CASE WHEN n = 1 THEN sy ELSE sy * sxx - sx * sxy END AS inum,
    CASE WHEN n = 1 THEN 1 ELSE n * sxx - sx * sx END AS den
  FROM sums
),
fc AS (
  SELECT account_id, category, target_period,
    {cents_to_money_sql(f"CASE WHEN inum <= 0 THEN 0 ELSE {half_even_div_sql('inum', 'den')} END")} AS forecast
  FROM trend
),
fvb AS (
  SELECT f.account_id, f.category, f.target_period, f.forecast, b.monthly_budget,
    (f.forecast - b.monthly_budget)::DECIMAL(18,2) AS vs_budget,
    coalesce(f.forecast - b.monthly_budget > 0, false) AS over_budget
  FROM fc f LEFT JOIN budgets b ON f.category = b.category
)"""


LEDGER_CELLS_SQL = f"""WITH {LEDGER_BASE_CTES}
SELECT account_id, period, type, category, n_rows AS n_transactions, total::DECIMAL(18,2) AS total FROM cells"""


def sql_within(sql: str, window: ReportingWindow) -> str:
    """A statement over the whole ledger, narrowed to a chosen window."""
    within = f"clean_ledger WHERE period BETWEEN DATE '{window.first}' AND DATE '{window.last}' GROUP BY"
    months = (window.last.year - window.first.year) * 12 + window.last.month - window.first.month + 1
    fixed = f"""
windows AS (
  SELECT DISTINCT account_id, DATE '{window.first}' AS first_period, DATE '{window.last}' AS last_period,
    {months}::INTEGER AS n_months, DATE '{window.target}' AS target_period
  FROM cells
),"""
    narrowed = _ALL_CELLS_CTE.replace("clean_ledger GROUP BY", within)
    return sql.replace(_ALL_CELLS_CTE, narrowed).replace(_OWN_WINDOWS_CTE, fixed)
