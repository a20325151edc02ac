"""The writing jobs: what they return, what they write and when they reuse output."""

from __future__ import annotations

import os
import re

import pytest
from cases import A, ledger_rows, txn, write_tables
from compare import  rows_of

from ledgerlens.operators import cells, forecast
from ledgerlens.plans import jobs, reports
from ledgerlens.plans.ledger import LedgerData


@pytest.fixture()
def tables_dir(scratch) -> str:
    return write_tables(os.path.join(scratch, "tables"))


def test_cached_ledger_is_reused_until_refresh(spark, scratch, tables_dir):
    out = os.path.join(scratch, "cached")
    first = rows_of(reports.cached_clean_ledger(spark, tables_dir, out_dir=out))
    assert first == rows_of(reports.clean_ledger(spark, tables_dir, os.path.join(scratch, "plain")))

    # New deliveries: the stored ledger is returned as it is until a refresh.
    write_tables(tables_dir, ledger_rows() + [txn(999, A, "2024-03-30", "Expense", "Food", 5)])
    assert rows_of(reports.cached_clean_ledger(spark, tables_dir, out_dir=out)) == first
    refreshed = reports.cached_clean_ledger(spark, tables_dir, refresh=True, out_dir=out)
    assert 999 in {r["txn_id"] for r in refreshed.collect()}


def test_round_trip_keeps_values(spark, scratch, tables_dir):
    stored = reports.cached_clean_ledger(spark, tables_dir, out_dir=os.path.join(scratch, "rt"))
    assert stored.schema == reports.clean_ledger(spark, tables_dir, os.path.join(scratch, "x")).schema
    notes = {r["txn_id"]: r["notes"] for r in stored.collect()}
    assert notes[100] == "" and notes[150] == "monthly"


def test_cleaning_job_writes_every_table(spark, scratch, tables_dir):
    out = os.path.join(scratch, "job")
    overview = reports.cleaning_job(spark, tables_dir, out_dir=out)
    assert rows_of(overview) == rows_of(reports.ledger_overview(spark, tables_dir))
    read = spark.read.parquet
    assert rows_of(read(f"{out}/clean_ledger").select(*reports.clean_ledger(spark, tables_dir, f"{out}-x").columns)) == rows_of(
        reports.clean_ledger(spark, tables_dir, f"{out}-y")
    )
    assert rows_of(read(f"{out}/quarantine")) == rows_of(reports.ledger_quarantine(spark, tables_dir))
    assert rows_of(read(f"{out}/monthly_summary")) == rows_of(reports.monthly_summary(spark, tables_dir))
    assert rows_of(read(f"{out}/budget_cells")) == rows_of(reports.budget_vs_actual(spark, tables_dir))


def test_forecast_job(spark, scratch, tables_dir):
    out = os.path.join(scratch, "fc")
    got = reports.forecast_job(spark, tables_dir, out_dir=out)
    data = LedgerData(spark, tables_dir)
    expected = data.forecast_vs_budget.join(forecast.classify_trend(data.trend), ["account_id", "category"])
    assert rows_of(got) == rows_of(expected.select(*got.columns))
    assert rows_of(spark.read.parquet(f"{out}/forecast_summary")) == rows_of(reports.forecast_summary(spark, tables_dir))


def test_insights_job(spark, scratch, tables_dir):
    got = reports.insights_job(spark, tables_dir, out_dir=os.path.join(scratch, "ins"))
    assert rows_of(got) == rows_of(reports.insight_feed(spark, tables_dir))


def test_jobs_start_from_the_written_ledger(spark, scratch, tables_dir):
    path = os.path.join(scratch, "built", "clean_ledger")
    built = jobs.build_clean_ledger(spark, tables_dir, path)
    assert "FileScan parquet" in built._jdf.queryExecution().executedPlan().toString()


def test_cleaned_ledger_is_stored_by_month(spark, scratch, tables_dir):
    out = os.path.join(scratch, "layout")
    got = reports.clean_ledger(spark, tables_dir, out)
    folders = sorted(d for d in os.listdir(f"{out}/clean_ledger") if d.startswith("period="))
    months = sorted(f"period={r['period']}" for r in got.select("period").distinct().collect())
    assert folders == months
    # Each task writes one contiguous range of months, so the file count
    # stays near the number of months rather than tasks times months.
    files = [f for d in folders for f in os.listdir(f"{out}/clean_ledger/{d}") if f.endswith(".parquet")]
    assert len(files) <= len(folders) + spark.sparkContext.defaultParallelism * 2
    assert rows_of(got) == rows_of(reports.clean_ledger(spark, tables_dir, os.path.join(scratch, "again")))


def test_dashboard_window_must_not_end_before_it_begins():
    with pytest.raises(ValueError):
        cells.ReportingWindow.of("2024-03", "2024-01")
