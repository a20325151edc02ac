"""What next month's savings rate would be if spending on some categories changed.

A scenario names changes in percent per category. Income and spending as a
whole are forecast from their own monthly totals, so spending without a
category counts too; the scenario then moves the spending by its share of each
changed category's forecast.
"""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.config import EXPENSE, INCOME, KEY, SAVINGS_TARGET
from ledgerlens.functions import money, pct
from ledgerlens.functions.sqltext import half_even_div_sql
from ledgerlens.operators import forecast
from ledgerlens.operators.cells import LEDGER_BASE_CTES, is_expense, is_income

Scenarios = Mapping[str, Mapping[str, float]]

DEFAULT_SCENARIOS: Scenarios = {
    "as_is": {},
    "less_food": {"Food": -10},
    "less_entertainment": {"Entertainment": -10},
    "less_both": {"Food": -10, "Entertainment": -10},
}
SHARE = "decimal(12,8)"


def expected_totals(cells: DataFrame, windows: DataFrame) -> DataFrame:
    """Next month's income and spending of every account that has spent anything; income may be null."""
    totals = cells.where(is_income() | is_expense()).groupBy(KEY, "period", F.col("type").alias("category"))
    lines = forecast.trend_sums(totals.agg(money(F.sum("total")).alias("actual")), windows)

    def of(label: str) -> Column:
        return F.max(F.when(F.col("category") == label, F.col("forecast")))

    both = forecast.forecast_next_month(lines).groupBy(KEY)
    return both.agg(of(INCOME).alias("income"), of(EXPENSE).alias("spending")).where("spending IS NOT NULL")


def changed_forecasts(forecasts: DataFrame, scenarios: Scenarios) -> DataFrame:
    """Every scenario's forecast per account and category, with the ``change`` that it makes to the present one."""

    def share(changes: Mapping[str, float]) -> Column:
        found = F.lit(0).cast(SHARE)
        for category, percent in changes.items():
            part = F.lit(str(Decimal(str(percent)) / 100)).cast(SHARE)
            found = F.when(F.col("category") == category, part).otherwise(found)
        return found

    each = F.array(*[F.struct(F.lit(name).alias("scenario"), share(changes).alias("share")) for name, changes in scenarios.items()])
    change = F.col("forecast") * F.col("s.share")
    return forecasts.select(KEY, "category", "forecast", F.explode(each).alias("s")).select(
        KEY, "s.scenario", "category", "forecast", change.alias("change"), money(F.bround(F.col("forecast") + change, 2)).alias("changed_forecast")
    )


def scenario_savings(totals: DataFrame, changed: DataFrame, scenarios: Scenarios, target: float = SAVINGS_TARGET) -> DataFrame:
    """Each account's expected savings rate under each scenario, and whether it meets the target.

    An account without income has neither; a forecast income of 0 has no rate.
    """
    moved = changed.groupBy(KEY, "scenario").agg(F.sum("change").cast("decimal(28,10)").alias("change"))
    each = totals.withColumn("scenario", F.explode(F.array(*map(F.lit, scenarios))))
    spending = F.col("spending") + F.coalesce("change", F.lit(0).cast("decimal(28,10)"))
    expected = each.join(moved, [KEY, "scenario"], "left").withColumn("expenses", money(F.bround(spending, 2)))
    saved, income = F.col("income") - F.col("expenses"), F.col("income")
    wanted = income * F.lit(str(Decimal(str(target)) / 100)).cast(SHARE)
    return expected.select(
        KEY,
        "scenario",
        income.alias("expected_income"),
        F.col("expenses").alias("expected_expenses"),
        pct(saved, income).alias("savings_rate"),
        F.when(income != 0, saved >= wanted).alias("meets_target"),
    )


# DuckDB statement of the result with default scenarios and target, used by the tests

SCENARIO_SAVINGS_SQL = f"""WITH {LEDGER_BASE_CTES},
scenarios(scenario, category, percent) AS (
  VALUES ('as_is', NULL, 0), ('less_food', 'Food', -10), ('less_entertainment', 'Entertainment', -10),
    ('less_both', 'Food', -10), ('less_both', 'Entertainment', -10)
),
months AS (
  SELECT c.account_id, c.type, date_diff('month', w.target_period, c.period)::HUGEINT AS x, (sum(c.total) * 100)::HUGEINT AS y
  FROM cells c JOIN windows w ON c.account_id = w.account_id
  WHERE c.type IN ('Income', 'Expense') GROUP BY c.account_id, c.type, c.period, w.target_period
),
lines AS (
  SELECT account_id, type,
    CASE WHEN count(*) = 1 THEN sum(y) ELSE sum(y) * sum(x * x) - sum(x) * sum(x * y) END::HUGEINT AS num,
    CASE WHEN count(*) = 1 THEN 1 ELSE count(*) * sum(x * x) - sum(x) * sum(x) END::HUGEINT AS den
  FROM months GROUP BY account_id, type
),
expected AS (
  SELECT account_id, type, CASE WHEN num <= 0 THEN 0 ELSE {half_even_div_sql('num', 'den')} END AS cents FROM lines
),
spending AS (
  SELECT e.account_id, s.scenario, any_value(i.cents) AS income,
    (any_value(e.cents) * 100 + coalesce(sum((f.forecast * 100)::HUGEINT * s.percent), 0))::HUGEINT AS hundredths
  FROM expected e CROSS JOIN scenarios s
  LEFT JOIN expected i ON i.account_id = e.account_id AND i.type = 'Income'
  LEFT JOIN fc f ON f.account_id = e.account_id AND f.category = s.category
  WHERE e.type = 'Expense' GROUP BY e.account_id, s.scenario
),
cents AS (SELECT account_id, scenario, income, {half_even_div_sql('hundredths', '100')} AS expenses FROM spending)
SELECT account_id, scenario, (income * 0.01)::DECIMAL(18,2) AS expected_income,
  (expenses * 0.01)::DECIMAL(18,2) AS expected_expenses,
  CASE WHEN income != 0 THEN (income - expenses)::DOUBLE / income::DOUBLE * 100 END AS savings_rate,
  CASE WHEN income != 0 THEN (income - expenses) * 100 >= 20 * income END AS meets_target
FROM cents"""
