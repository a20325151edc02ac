"""The batch jobs: cleaning, forecasting and insights runs.

Each job writes its outputs under ``out_dir`` and returns its main result
read back from storage, so later steps start from the written table rather
than re-running the de-duplication.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.config import KEY
from ledgerlens.operators import budget, cashflow, cells, cleaning, forecast, paydays, profile, scenarios, spending
from ledgerlens.plans.ledger import LedgerData
from ledgerlens.plans import insights as insight_plans
from ledgerlens.sources import csv, store, tables


def build_clean_ledger(spark: SparkSession, data_dir: str, ledger_path: str, quarantine_path: str | None = None) -> DataFrame:
    """Clean the raw deliveries, write the ledger (and quarantine), return it read back.

    The quarantine chooses only among transactions with an unusable date, so it
    costs little beside the ledger.
    """
    raw = tables.read_ledger_txns(spark, data_dir)
    store.write_clean_ledger(cleaning.clean_winners(cleaning.chosen_deliveries(raw)), ledger_path)
    if quarantine_path is not None:
        store.write_table(cleaning.ledger_quarantine(raw), quarantine_path)
    return store.read_clean_ledger(spark, ledger_path)


def cached_clean_ledger(spark: SparkSession, data_dir: str, ledger_path: str, refresh: bool = False) -> DataFrame:
    """The stored cleaned ledger, built and written first only when absent or on refresh.

    A stored ledger is returned as it is, without reading the raw
    deliveries or checking freshness.
    """
    if refresh or not store.stored(spark, ledger_path):
        return build_clean_ledger(spark, data_dir, ledger_path)
    return store.read_clean_ledger(spark, ledger_path)


def run_csv_import(
    spark: SparkSession, folders: Sequence[str], out_dir: str, overlapping: bool = False, loaded_at: str | None = None
) -> DataFrame:
    """Import many accounts' CSV exports into one cleaned ledger, write it and return it read back.

    Type, description and category are null where the export has nothing.
    Records without a usable date go to the quarantine.
    """
    deliveries = csv.read_account_exports(spark, folders, overlapping, loaded_at)
    blank = {name: F.nullif(F.col(name), F.lit("")) for name in ("type", "description")}
    store.write_clean_ledger(cleaning.clean_winners(deliveries).withColumns(blank), f"{out_dir}/clean_ledger")
    store.write_table(cleaning.quarantine_winners(deliveries), f"{out_dir}/quarantine")
    return store.read_clean_ledger(spark, f"{out_dir}/clean_ledger")


def run_cleaning(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the cleaned ledger, quarantine, monthly summary and budget cells.

    Returns the per-account overview of the written ledger.
    """
    tx = build_clean_ledger(spark, data_dir, f"{out_dir}/clean_ledger", f"{out_dir}/quarantine")
    data = LedgerData(spark, data_dir, tx=tx, share_cells=True)
    store.write_table(cashflow.monthly_summary(data.cells), f"{out_dir}/monthly_summary")
    store.write_table(data.bva, f"{out_dir}/budget_cells")
    return profile.ledger_overview(tx)


def run_forecast(spark: SparkSession, data_dir: str, out_dir: str, refresh: bool = False) -> DataFrame:
    """Forecast next month per account and category and compare with budgets.

    Writes the forecast table and the per-account forecast summary and
    returns the forecast table read back.
    """
    tx = cached_clean_ledger(spark, data_dir, f"{out_dir}/clean_ledger", refresh)
    data = LedgerData(spark, data_dir, tx=tx, share_cells=True)
    trend = forecast.classify_trend(data.trend)
    fvb = data.forecast_vs_budget.join(trend, [KEY, "category"])
    table = fvb.select(
        KEY,
        "category",
        "target_period",
        "forecast",
        "trend",
        F.col("slope"),
        "monthly_budget",
        "vs_budget",
        "over_budget",
        "flag",
    )
    store.write_table(table, f"{out_dir}/forecast")
    written = spark.read.parquet(f"{out_dir}/forecast")
    store.write_table(forecast.forecast_summary(written), f"{out_dir}/forecast_summary")
    return written


def run_scenarios(
    spark: SparkSession, data_dir: str, out_dir: str, changes: scenarios.Scenarios, target: float, refresh: bool = False
) -> DataFrame:
    """Write every scenario's changed forecast per account and category, and return the savings rates they lead to."""
    tx = cached_clean_ledger(spark, data_dir, f"{out_dir}/clean_ledger", refresh)
    data = LedgerData(spark, data_dir, tx=tx, share_cells=True)
    changed = scenarios.changed_forecasts(forecast.forecast_next_month(data.trend), changes)
    store.write_table(changed, f"{out_dir}/scenario_forecasts")
    written = spark.read.parquet(f"{out_dir}/scenario_forecasts")
    return scenarios.scenario_savings(scenarios.expected_totals(data.cells, data.windows), written, changes, target)


def run_combined_report(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Report all accounts together as one ledger.

    Writes spending per category and next month's forecast and returns the
    monthly summary with the number of accounts active in each month.
    """
    each = LedgerData(spark, data_dir, share_cells=True).cells
    together = each.groupBy(F.lit(0).alias(KEY), "period", "type", "category").agg(
        F.sum("total").alias("total"), F.sum("n_rows").alias("n_rows")
    )
    store.write_table(spending.category_totals(together).drop(KEY), f"{out_dir}/category_totals")
    trend = forecast.trend_sums(spending.category_monthly_spend(together), cells.account_windows(together))
    store.write_table(forecast.forecast_next_month(trend).drop(KEY), f"{out_dir}/forecast")
    active = each.where(cells.is_income() | cells.is_expense())
    active = active.groupBy("period").agg(F.count_distinct(KEY).alias("n_accounts"))
    summary = cashflow.monthly_summary(together).drop(KEY).join(active, "period")
    leading = ["period", "month", "month_name", "n_accounts"]
    return summary.select(*leading, *[c for c in summary.columns if c not in leading])


def run_statements(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write every account's monthly statements and its lowest balance ever, and return the statements."""
    store.write_table(paydays.account_statements(LedgerData(spark, data_dir).tx), f"{out_dir}/statements")
    statements = spark.read.parquet(f"{out_dir}/statements")
    store.write_table(paydays.lowest_balances(statements), f"{out_dir}/lowest_balances")
    return statements


def run_dashboard(spark: SparkSession, data_dir: str, out_dir: str, window: cells.ReportingWindow, refresh: bool = False) -> DataFrame:
    """Write the tables of every dashboard page for the chosen months and return the KPIs.

    Only those months of the stored ledger are read. Rates and percentages have
    one place, as the pages show them. Earlier output is replaced.
    """
    tx = cached_clean_ledger(spark, data_dir, f"{out_dir}/clean_ledger", refresh)
    data = LedgerData(spark, data_dir, tx=tx, share_cells=True, window=window)
    pages = {
        "monthly_summary": cashflow.monthly_summary(data.cells, digits=1),
        "budget_cells": budget.budget_vs_actual(data.spend, data.shared_budgets, digits=1),
        "forecast_vs_budget": data.forecast_vs_budget.drop("target_period"),
        "insights": insight_plans.insight_feed(data),
        "recommendations": insight_plans.recommendations(data),
    }
    for name, page in pages.items():
        store.write_table(page, f"{out_dir}/{name}")
    return insight_plans.kpi_scorecard(data)


def run_insights(spark: SparkSession, data_dir: str, out_dir: str, refresh: bool = False) -> DataFrame:
    """Produce each account's ordered insight feed, write it and return it read back."""
    tx = cached_clean_ledger(spark, data_dir, f"{out_dir}/clean_ledger", refresh)
    data = LedgerData(spark, data_dir, tx=tx, share_cells=True)
    store.write_table(insight_plans.insight_feed(data), f"{out_dir}/insights")
    return spark.read.parquet(f"{out_dir}/insights")
