"""Every report as a function of ``(spark, data_dir, ...)`` returning a DataFrame.

``data_dir`` holds the input tables (``ledger_txns``, ``category_budgets``,
``account_budgets``, ``accounts``) as ``<name>.parquet``. Reports are lazy
unless their purpose is to write: the cleaning, caching and job reports write
under the session's shared working folder (``spark.checkpoint.dir``).

Reports over the cleaned ledger take two more arguments: ``tx``, a stored
cleaned ledger to read instead of cleaning the deliveries again, and
``window``, the months to report on and the month to forecast.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from typing import Unpack

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.config import DEFAULT_AVERAGE_CATEGORIES, DEFAULT_PERIODS, EXPENSE, SALARY, SAVINGS_FLOOR, SAVINGS_TARGET, TREND_THRESHOLD
from ledgerlens.operators import budget, cashflow, cleaning, deliveries, forecast, insights, matching, paydays, profile, recurring, restatements, scenarios, spending, unusual, validation
from ledgerlens.operators.cells import ReportingWindow
from ledgerlens.plans import insights as insight_plans
from ledgerlens.plans import jobs
from ledgerlens.plans.ledger import LedgerData, LedgerSource
from ledgerlens.sources import store


# Cleaning and storage -------------------------------------------------------


def clean_ledger(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the deliveries, write ledger and quarantine, return the ledger read back."""
    out = out_dir or f"{store.output_root(spark, data_dir)}/cleaning"
    return jobs.build_clean_ledger(spark, data_dir, f"{out}/clean_ledger", f"{out}/quarantine")


def ledger_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions rejected for a missing or invalid date, with the reason."""
    return cleaning.ledger_quarantine(LedgerData(spark, data_dir).raw)


def cached_clean_ledger(spark: SparkSession, data_dir: str, refresh: bool = False, out_dir: str | None = None) -> DataFrame:
    """The stored cleaned ledger; built and written first when absent or on refresh."""
    out = out_dir or f"{store.output_root(spark, data_dir)}/cached"
    return jobs.cached_clean_ledger(spark, data_dir, f"{out}/clean_ledger", refresh)


def cleaning_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or f"{store.output_root(spark, data_dir)}/cleaning_job"
    return jobs.run_cleaning(spark, data_dir, out)


def forecast_job(spark: SparkSession, data_dir: str, refresh: bool = False, out_dir: str | None = None) -> DataFrame:
    out = out_dir or f"{store.output_root(spark, data_dir)}/jobs"
    return jobs.run_forecast(spark, data_dir, out, refresh)


def insights_job(spark: SparkSession, data_dir: str, refresh: bool = False, out_dir: str | None = None) -> DataFrame:
    out = out_dir or f"{store.output_root(spark, data_dir)}/jobs"
    return jobs.run_insights(spark, data_dir, out, refresh)


def account_statement_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Monthly statements of every account, with the lowest balance of the month and its date."""
    return jobs.run_statements(spark, data_dir, out_dir or f"{store.output_root(spark, data_dir)}/statements")


def dashboard_job(
    spark: SparkSession,
    data_dir: str,
    first: str = "2024-01",
    last: str = "2024-03",
    target: str | None = None,
    refresh: bool = False,
    out_dir: str | None = None,
) -> DataFrame:
    """KPIs of every account over the months ``first`` to ``last``, with the tables of all dashboard pages written.

    Forecasts are for ``target``, by default the month after ``last``.
    """
    out = out_dir or f"{store.output_root(spark, data_dir)}/dashboard"
    return jobs.run_dashboard(spark, data_dir, out, ReportingWindow.of(first, last, target), refresh)


def scenario_forecast_job(
    spark: SparkSession,
    data_dir: str,
    changes: scenarios.Scenarios = scenarios.DEFAULT_SCENARIOS,
    target: float = SAVINGS_TARGET,
    refresh: bool = False,
    out_dir: str | None = None,
) -> DataFrame:
    """Next month's savings rate if spending on some categories changed by given percentages."""
    out = out_dir or f"{store.output_root(spark, data_dir)}/scenarios"
    return jobs.run_scenarios(spark, data_dir, out, changes, target, refresh)


def combined_report_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The monthly report over all accounts taken together as one ledger."""
    out = out_dir or f"{store.output_root(spark, data_dir)}/combined_report"
    return jobs.run_combined_report(spark, data_dir, out)


# Cash flow ---------------------------------------------------------------


def monthly_summary(spark: SparkSession, data_dir: str, **source: Unpack[LedgerSource]) -> DataFrame:
    return cashflow.monthly_summary(LedgerData(spark, data_dir, **source).cells)


def monthly_cashflow(spark: SparkSession, data_dir: str, **source: Unpack[LedgerSource]) -> DataFrame:
    return cashflow.monthly_cashflow(LedgerData(spark, data_dir, **source).cells)


def savings_rate_series(spark: SparkSession, data_dir: str, **source: Unpack[LedgerSource]) -> DataFrame:
    return cashflow.savings_rate_series(LedgerData(spark, data_dir, **source).cells)


def income_breakdown(spark: SparkSession, data_dir: str, **source: Unpack[LedgerSource]) -> DataFrame:
    return cashflow.income_breakdown(LedgerData(spark, data_dir, **source).cells)


def average_savings_rate(spark: SparkSession, data_dir: str, **source: Unpack[LedgerSource]) -> DataFrame:
    return cashflow.average_savings_rate(cashflow.savings_rate_series(LedgerData(spark, data_dir, **source).cells))


def side_income_share(spark: SparkSession, data_dir: str, **source: Unpack[LedgerSource]) -> DataFrame:
    return cashflow.side_income_share(LedgerData(spark, data_dir, **source).cells)


def monthly_side_share(spark: SparkSession, data_dir: str, **source: Unpack[LedgerSource]) -> DataFrame:
    data = LedgerData(spark, data_dir, share_cells=True, **source)
    return cashflow.monthly_side_share(data.cells, data.windows)


def category_monthly_average(
    spark: SparkSession, data_dir: str, categories: Sequence[str] = DEFAULT_AVERAGE_CATEGORIES, **source: Unpack[LedgerSource]
) -> DataFrame:
    data = LedgerData(spark, data_dir, share_cells=True, **source)
    return cashflow.category_monthly_average(data.cells, categories, data.windows)


def financial_summary(spark: SparkSession, data_dir: str, **source: Unpack[LedgerSource]) -> DataFrame:
    return cashflow.financial_summary(LedgerData(spark, data_dir, share_cells=True, **source).cells)


def account_kind_cashflow(spark: SparkSession, data_dir: str, **source: Unpack[LedgerSource]) -> DataFrame:
    """Monthly income, expenses and savings rate per account kind, households beside businesses."""
    data = LedgerData(spark, data_dir, **source)
    return cashflow.account_kind_cashflow(data.cells, data.accounts)


def side_income_trend(spark: SparkSession, data_dir: str, **source: Unpack[LedgerSource]) -> DataFrame:
    return cashflow.side_income_trend(LedgerData(spark, data_dir, **source).cells)


def monthly_totals(spark: SparkSession, data_dir: str, type_label: str = EXPENSE, **source: Unpack[LedgerSource]) -> DataFrame:
    return cashflow.monthly_totals(LedgerData(spark, data_dir, **source).cells, type_label)


def monthly_income_source(
    spark: SparkSession, data_dir: str, category: str = SALARY, **source: Unpack[LedgerSource]
) -> DataFrame:
    return cashflow.monthly_income_source(LedgerData(spark, data_dir, **source).cells, category)


def calendar_order(spark: SparkSession, data_dir: str, **source: Unpack[LedgerSource]) -> DataFrame:
    return cashflow.calendar_order(LedgerData(spark, data_dir, **source).cells)


def best_worst_month(spark: SparkSession, data_dir: str, **source: Unpack[LedgerSource]) -> DataFrame:
    return cashflow.best_worst_month(cashflow.savings_rate_series(LedgerData(spark, data_dir, **source).cells))


# Spending ----------------------------------------------------------------


def category_monthly_spend(spark: SparkSession, data_dir: str, **source: Unpack[LedgerSource]) -> DataFrame:
    return LedgerData(spark, data_dir, **source).spend


def category_totals(spark: SparkSession, data_dir: str, **source: Unpack[LedgerSource]) -> DataFrame:
    return spending.category_totals(LedgerData(spark, data_dir, **source).cells)


def category_share(spark: SparkSession, data_dir: str, **source: Unpack[LedgerSource]) -> DataFrame:
    return spending.category_share(spending.category_totals(LedgerData(spark, data_dir, **source).cells))


def largest_expense_category(spark: SparkSession, data_dir: str, **source: Unpack[LedgerSource]) -> DataFrame:
    data = LedgerData(spark, data_dir, share_cells=True, **source)
    return spending.largest_expense_category(spending.category_totals(data.cells), data.cells)


def income_entries(spark: SparkSession, data_dir: str, **source: Unpack[LedgerSource]) -> DataFrame:
    return spending.income_entries(LedgerData(spark, data_dir, **source).tx)


def expense_entries(spark: SparkSession, data_dir: str, **source: Unpack[LedgerSource]) -> DataFrame:
    return spending.expense_entries(LedgerData(spark, data_dir, **source).tx)


def category_transactions(
    spark: SparkSession, data_dir: str, type_label: str = EXPENSE, category: str = "Food", **source: Unpack[LedgerSource]
) -> DataFrame:
    return spending.category_transactions(LedgerData(spark, data_dir, **source).tx, type_label, category)


def expense_timeline(spark: SparkSession, data_dir: str, **source: Unpack[LedgerSource]) -> DataFrame:
    return spending.expense_timeline(LedgerData(spark, data_dir, **source).tx)


def unusual_expenses(spark: SparkSession, data_dir: str, factor: float = 5, **source: Unpack[LedgerSource]) -> DataFrame:
    """Payments far above the median of their account and category."""
    return unusual.unusual_expenses(LedgerData(spark, data_dir, **source).tx, factor)


def payday_spending(spark: SparkSession, data_dir: str, **source: Unpack[LedgerSource]) -> DataFrame:
    """How far each salary lasts: spending until the next one, what is left and when it ran out."""
    return paydays.payday_spending(LedgerData(spark, data_dir, **source).tx)


def recurring_payments(spark: SparkSession, data_dir: str, min_payments: int = 3, **source: Unpack[LedgerSource]) -> DataFrame:
    """Weekly and monthly payments such as rent and subscriptions, and whether they still run."""
    return recurring.recurring_payments(LedgerData(spark, data_dir, **source).tx, min_payments)


def own_account_transfers(spark: SparkSession, data_dir: str, **source: Unpack[LedgerSource]) -> DataFrame:
    """Money moved between accounts of one holder, which is neither income nor spending."""
    data = LedgerData(spark, data_dir, **source)
    return matching.own_account_transfers(data.tx, data.accounts)


def possible_double_entries(spark: SparkSession, data_dir: str, **source: Unpack[LedgerSource]) -> DataFrame:
    """Payments probably recorded twice under different ids and descriptions."""
    return matching.possible_double_entries(LedgerData(spark, data_dir, **source).tx)


# Budgets -----------------------------------------------------------------


def budget_vs_actual(spark: SparkSession, data_dir: str, **source: Unpack[LedgerSource]) -> DataFrame:
    return LedgerData(spark, data_dir, **source).bva


def budget_vs_actual_per_account(spark: SparkSession, data_dir: str, **source: Unpack[LedgerSource]) -> DataFrame:
    data = LedgerData(spark, data_dir, **source)
    return budget.budget_vs_actual_per_account(data.spend, data.own_budgets)


def account_budget_coverage(spark: SparkSession, data_dir: str, **source: Unpack[LedgerSource]) -> DataFrame:
    """Expense categories each account spends on without a budget of its own."""
    data = LedgerData(spark, data_dir, **source)
    return budget.account_budget_coverage(data.spend, data.account_budgets)


def overspend_summary(spark: SparkSession, data_dir: str, **source: Unpack[LedgerSource]) -> DataFrame:
    return budget.overspend_summary(LedgerData(spark, data_dir, **source).bva)


def budget_compliance(spark: SparkSession, data_dir: str, **source: Unpack[LedgerSource]) -> DataFrame:
    return budget.budget_compliance(LedgerData(spark, data_dir, **source).bva)


def period_budget_variance(spark: SparkSession, data_dir: str, **source: Unpack[LedgerSource]) -> DataFrame:
    data = LedgerData(spark, data_dir, share_cells=True, **source)
    return budget.period_budget_variance(data.cells, data.shared_budgets, data.windows)


def variance_matrix(
    spark: SparkSession, data_dir: str, periods: Sequence[str] = DEFAULT_PERIODS, **source: Unpack[LedgerSource]
) -> DataFrame:
    return budget.variance_matrix(LedgerData(spark, data_dir, **source).bva, periods)


def spend_matrix(
    spark: SparkSession, data_dir: str, periods: Sequence[str] = DEFAULT_PERIODS, **source: Unpack[LedgerSource]
) -> DataFrame:
    return budget.spend_matrix(LedgerData(spark, data_dir, **source).spend, periods)


def over_budget_entries(spark: SparkSession, data_dir: str, **source: Unpack[LedgerSource]) -> DataFrame:
    return budget.over_budget_entries(LedgerData(spark, data_dir, **source).bva)


def top_variances(spark: SparkSession, data_dir: str, n: int = 15, **source: Unpack[LedgerSource]) -> DataFrame:
    return budget.top_variances(LedgerData(spark, data_dir, **source).bva, n)


def variance_by_month(spark: SparkSession, data_dir: str, **source: Unpack[LedgerSource]) -> DataFrame:
    return budget.variance_by_month(LedgerData(spark, data_dir, **source).bva)


def budget_for_month(spark: SparkSession, data_dir: str, period: str = "2024-06-01", **source: Unpack[LedgerSource]) -> DataFrame:
    return budget.budget_for_month(LedgerData(spark, data_dir, **source).bva, period)


# Forecasting -------------------------------------------------------------


def fit_category_trend(spark: SparkSession, data_dir: str, **source: Unpack[LedgerSource]) -> DataFrame:
    return forecast.fit_category_trend(LedgerData(spark, data_dir, share_cells=True, **source).trend)


def forecast_next_month(spark: SparkSession, data_dir: str, **source: Unpack[LedgerSource]) -> DataFrame:
    return forecast.forecast_next_month(LedgerData(spark, data_dir, share_cells=True, **source).trend)


def classify_trend(
    spark: SparkSession, data_dir: str, threshold: float = TREND_THRESHOLD, **source: Unpack[LedgerSource]
) -> DataFrame:
    return forecast.classify_trend(LedgerData(spark, data_dir, share_cells=True, **source).trend, threshold)


def forecast_table(
    spark: SparkSession, data_dir: str, periods: Sequence[str] = DEFAULT_PERIODS, **source: Unpack[LedgerSource]
) -> DataFrame:
    data = LedgerData(spark, data_dir, share_cells=True, **source)
    return forecast.forecast_table(data.trend, data.spend, periods)


def trend_line(spark: SparkSession, data_dir: str, **source: Unpack[LedgerSource]) -> DataFrame:
    data = LedgerData(spark, data_dir, share_cells=True, **source)
    return forecast.trend_line(data.trend, data.spend)


def forecast_vs_budget(spark: SparkSession, data_dir: str, **source: Unpack[LedgerSource]) -> DataFrame:
    return LedgerData(spark, data_dir, share_cells=True, **source).forecast_vs_budget.drop("target_period")


def forecast_summary(spark: SparkSession, data_dir: str, **source: Unpack[LedgerSource]) -> DataFrame:
    return forecast.forecast_summary(LedgerData(spark, data_dir, share_cells=True, **source).forecast_vs_budget)


def forecast_over_budget(spark: SparkSession, data_dir: str, **source: Unpack[LedgerSource]) -> DataFrame:
    return forecast.forecast_over_budget(LedgerData(spark, data_dir, share_cells=True, **source).forecast_vs_budget)


def forecast_backtest(spark: SparkSession, data_dir: str, **source: Unpack[LedgerSource]) -> DataFrame:
    """How far past forecasts would have missed, beside repeating the last month."""
    return forecast.forecast_backtest(LedgerData(spark, data_dir, **source).spend)


# Insights ----------------------------------------------------------------


def monthly_savings_status(
    spark: SparkSession, data_dir: str, target: float = SAVINGS_TARGET, floor: float = SAVINGS_FLOOR, **source: Unpack[LedgerSource]
) -> DataFrame:
    from pyspark.sql import functions as F

    sides = cashflow.monthly_sides(LedgerData(spark, data_dir, **source).cells).filter(F.col("income").isNotNull())
    return insights.monthly_savings_status(sides, target, floor)


def savings_health(
    spark: SparkSession, data_dir: str, target: float = SAVINGS_TARGET, floor: float = SAVINGS_FLOOR, **source: Unpack[LedgerSource]
) -> DataFrame:
    return insight_plans.savings_health(LedgerData(spark, data_dir, **source), target, floor)


def savings_shortfall(
    spark: SparkSession, data_dir: str, target: float = SAVINGS_TARGET, **source: Unpack[LedgerSource]
) -> DataFrame:
    series = cashflow.savings_rate_series(LedgerData(spark, data_dir, **source).cells)
    return insights.savings_shortfall(cashflow.average_savings_rate(series, digits=1), target)


def overspend_alerts(spark: SparkSession, data_dir: str, min_months: int = 2, **source: Unpack[LedgerSource]) -> DataFrame:
    return insight_plans.overspend_alerts(LedgerData(spark, data_dir, **source), min_months)


def kpi_scorecard(spark: SparkSession, data_dir: str, **source: Unpack[LedgerSource]) -> DataFrame:
    return insight_plans.kpi_scorecard(LedgerData(spark, data_dir, share_cells=True, **source))


def insight_feed(spark: SparkSession, data_dir: str, **source: Unpack[LedgerSource]) -> DataFrame:
    return insight_plans.insight_feed(LedgerData(spark, data_dir, share_cells=True, **source))


def recommendations(spark: SparkSession, data_dir: str, **source: Unpack[LedgerSource]) -> DataFrame:
    return insight_plans.recommendations(LedgerData(spark, data_dir, share_cells=True, **source))


# Profiling and validation ------------------------------------------------


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.table_profile(LedgerData(spark, data_dir).raw)


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.null_counts(LedgerData(spark, data_dir).raw)


def distinct_values(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = ("type", "category"), **source: Unpack[LedgerSource]
) -> DataFrame:
    return profile.distinct_values(LedgerData(spark, data_dir, **source).tx, columns)


def ledger_overview(spark: SparkSession, data_dir: str, **source: Unpack[LedgerSource]) -> DataFrame:
    return profile.ledger_overview(LedgerData(spark, data_dir, **source).tx)


def describe_ledger(spark: SparkSession, data_dir: str, **source: Unpack[LedgerSource]) -> DataFrame:
    return profile.describe_ledger(LedgerData(spark, data_dir, **source).tx)


def describe_ledger_approx(spark: SparkSession, data_dir: str, **source: Unpack[LedgerSource]) -> DataFrame:
    return profile.describe_ledger_approx(LedgerData(spark, data_dir, **source).tx)


def preview(spark: SparkSession, data_dir: str, n: int = 10, **source: Unpack[LedgerSource]) -> DataFrame:
    return profile.preview(LedgerData(spark, data_dir, **source).tx, n)


def validate_budgets(spark: SparkSession, data_dir: str) -> DataFrame:
    data = LedgerData(spark, data_dir)
    return validation.validate_budgets(data.category_budgets, data.account_budgets)


def unknown_account_entries(spark: SparkSession, data_dir: str, **source: Unpack[LedgerSource]) -> DataFrame:
    data = LedgerData(spark, data_dir, **source)
    return validation.unknown_account_entries(data.tx, data.accounts)


def closed_account_activity(spark: SparkSession, data_dir: str, **source: Unpack[LedgerSource]) -> DataFrame:
    """Transactions dated after their account closed, with the days since closing."""
    data = LedgerData(spark, data_dir, **source)
    return validation.closed_account_activity(data.tx, data.accounts)


# Deliveries --------------------------------------------------------------


def late_delivery_profile(spark: SparkSession, data_dir: str, **source: Unpack[LedgerSource]) -> DataFrame:
    """Per month of arrival, how many transactions came late and by how many months."""
    return deliveries.late_delivery_profile(LedgerData(spark, data_dir, **source).tx)


def correction_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-delivered transactions whose amount or category changed, old and new values."""
    return deliveries.correction_audit(LedgerData(spark, data_dir).raw)


def restated_months(spark: SparkSession, data_dir: str, as_of: dt.datetime = restatements.DEFAULT_AS_OF) -> DataFrame:
    """Months whose income or expenses changed since a report made at ``as_of``."""
    return restatements.restated_months(LedgerData(spark, data_dir).raw, as_of)
