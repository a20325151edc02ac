"""Plan shapes the reports rely on to scale, read from Spark's own explain output."""

from __future__ import annotations

import contextlib
import io
import os

from cases import write_tables

from ledgerlens.operators import cells, cleaning
from ledgerlens.plans import reports
from ledgerlens.sources import tables


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_deduplication_combines_copies_before_the_shuffle(spark, scratch):
    d = write_tables(os.path.join(scratch, "t"))
    plan = _plan(cleaning.winning_deliveries(tables.read_ledger_txns(spark, d)))
    # A transaction delivered many times sends one partial minimum per task, not every copy.
    assert "partial_min" in plan and "Exchange" in plan


def test_reports_over_the_stored_ledger_skip_the_text_columns(spark, scratch):
    d = write_tables(os.path.join(scratch, "t"))
    stored = reports.cached_clean_ledger(spark, d, out_dir=os.path.join(scratch, "out"))
    plan = _plan(cells.ledger_cells(stored))
    read = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert read and all("description" not in r and "notes" not in r for r in read)


def test_main_reports_plan_no_cartesian_product(spark, scratch):
    d = write_tables(os.path.join(scratch, "t"))
    for report in (reports.monthly_summary, reports.budget_vs_actual, reports.trend_line, reports.account_kind_cashflow):
        plan = _plan(report(spark, d))
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, report.__name__
