"""Assembly of the insight, KPI and recommendation reports from their sources."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerlens.config import DEFAULT_AVERAGE_CATEGORIES, SAVINGS_FLOOR, SAVINGS_TARGET
from ledgerlens.operators import budget, cashflow, forecast, insights, spending
from ledgerlens.plans.ledger import LedgerData


def savings_health(data: LedgerData, target: float = SAVINGS_TARGET, floor: float = SAVINGS_FLOOR) -> DataFrame:
    avg = cashflow.average_savings_rate(cashflow.savings_rate_series(data.cells))
    return insights.savings_health(avg, target, floor)


def overspend_alerts(data: LedgerData, min_months: int = 2) -> DataFrame:
    return insights.overspend_alerts(budget.overspend_summary(data.bva), min_months)


def insight_feed(data: LedgerData) -> DataFrame:
    series = cashflow.savings_rate_series(data.cells)
    totals = spending.category_totals(data.cells)
    return insights.insight_feed(
        savings_health(data),
        overspend_alerts(data),
        cashflow.side_income_trend(data.cells),
        spending.largest_expense_category(totals, data.cells),
        cashflow.best_worst_month(series),
    )


def kpi_scorecard(data: LedgerData) -> DataFrame:
    return insights.kpi_scorecard(
        cashflow.financial_summary(data.cells),
        cashflow.side_income_share(data.cells),
        budget.budget_compliance(data.bva),
        budget.period_budget_variance(data.cells, data.shared_budgets, data.windows),
        forecast.forecast_summary(data.forecast_vs_budget),
    )


def recommendations(data: LedgerData) -> DataFrame:
    return insights.recommendations(
        cashflow.category_monthly_average(data.cells, DEFAULT_AVERAGE_CATEGORIES, data.windows),
        data.bva,
        data.spend,
        data.cells,
    )
