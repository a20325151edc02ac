"""Input checks on hand-made rows: activity on closed accounts, duplicate budget categories."""

from __future__ import annotations

import os
import warnings

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from cases import A, C, CATEGORY_BUDGETS_SCHEMA, category_budgets_rows, ledger_rows, m, txn, write_tables

from ledgerlens.operators.validation import DuplicateBudgetWarning
from ledgerlens.plans import reports
from ledgerlens.plans.ledger import LedgerData


def test_closed_account_activity(spark, scratch):
    # Account C closes on 2024-12-31; A never closes.
    extra = [
        txn(900, C, "2024-12-31", "Expense", "Food", 1),  # on the closing day: not after
        txn(901, C, "2025-01-03", "Expense", "Food", 2),
        txn(902, C, "2025-01-03", "Income", "Interest", 3),
        txn(903, C, "2025-03-01", "Expense", None, 4),
        txn(904, A, "2025-03-01", "Expense", "Food", 5),
    ]
    # Many rows on the same account and day, as a very active account has.
    extra += [txn(1000 + i, C, "2025-01-03", "Expense", "Food", 1) for i in range(200)]
    d = write_tables(os.path.join(scratch, "t"), ledger_rows() + extra)
    got = {r["txn_id"]: r for r in reports.closed_account_activity(spark, d).collect()}
    assert set(got) == {901, 902, 903} | {1000 + i for i in range(200)}
    assert got[901]["days_after_close"] == 3 and got[903]["days_after_close"] == 60
    assert got[903]["category"] is None and str(got[902]["closed_on"]) == "2024-12-31"


def _with_duplicate_budget(folder: str) -> str:
    write_tables(folder)
    rows = category_budgets_rows() + [(" Food ", m(999))]
    cols = list(zip(*rows))
    table = pa.table({f.name: pa.array(list(c), type=f.type) for f, c in zip(CATEGORY_BUDGETS_SCHEMA, cols)}, schema=CATEGORY_BUDGETS_SCHEMA)
    pq.write_table(table, os.path.join(folder, "category_budgets.parquet"))
    return folder


def test_duplicate_budgets_warn_or_fail_before_joining(spark, scratch):
    d = _with_duplicate_budget(os.path.join(scratch, "dup"))
    with pytest.warns(DuplicateBudgetWarning, match="category_budgets"):
        reports.budget_vs_actual(spark, d)
    with pytest.raises(ValueError, match="more than once"):
        LedgerData(spark, d, on_budget_duplicates="fail").bva
    clean = write_tables(os.path.join(scratch, "clean"))
    with warnings.catch_warnings():
        warnings.simplefilter("error", DuplicateBudgetWarning)
        reports.budget_vs_actual(spark, clean)
        LedgerData(spark, clean, on_budget_duplicates="fail").bva
