"""Reports over a stored ledger and chosen months, against their SQL limited to the same months."""

from __future__ import annotations

import contextlib
import io
import os

import pytest
from cases import write_tables
from compare import  rows_of

from ledgerlens.operators import  cells
from ledgerlens.plans import reports


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    """Folder of the tables, and the cleaned ledger stored from them."""
    folder = write_tables(str(tmp_path_factory.mktemp("months")))
    return folder, reports.cached_clean_ledger(spark, folder, out_dir=os.path.join(folder, "out"))


@pytest.mark.parametrize("name", ["monthly_summary", "kpi_scorecard", "recurring_payments", "late_delivery_profile"])
def test_stored_ledger_gives_the_same_report(spark, stored, name):
    folder, ledger = stored
    report = getattr(reports, name)
    assert rows_of(report(spark, folder, tx=ledger)) == rows_of(report(spark, folder))


def test_only_chosen_months_and_needed_columns_are_read(spark, stored):
    folder, ledger = stored
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        window = cells.ReportingWindow.of("2024-02", "2024-03")
        reports.monthly_summary(spark, folder, tx=ledger, window=window).explain("formatted")
    plan = out.getvalue()
    assert "PartitionFilters: [isnotnull(period" in plan and "2024-02-01" in plan
    assert "description" not in plan and "notes" not in plan and "txn_id" not in plan
