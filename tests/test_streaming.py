"""The streamed ledger against the batch reports over the same deliveries.

Deliveries are split over several files and merged one file per batch,
with a stop and restart in between, a stale copy arriving after its
correction, a correction that clears an alert, and a replayed batch.
"""

from __future__ import annotations

import os
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from cases import A, LEDGER_SCHEMA, ledger_rows, txn, write_tables
from compare import rows_of

from ledgerlens.operators import cashflow
from ledgerlens.plans import reports
from ledgerlens.plans.ledger import LedgerData
from ledgerlens.streaming import CellStream


def _write_file(folder: str, name: str, rows: list[tuple]) -> None:
    cols = list(zip(*rows))
    table = pa.table({f.name: pa.array(list(c), type=f.type) for f, c in zip(LEDGER_SCHEMA, cols)}, schema=LEDGER_SCHEMA)
    pq.write_table(table, os.path.join(folder, name))


def _deliveries() -> list[list[tuple]]:
    rows = ledger_rows()
    # Clothing first arrives over budget, then is corrected well under it.
    rows.append(txn(130, A, "2024-02-11", "Expense", "Clothing", 100, loaded=20))
    late_stale = [r for r in rows if r[0] == 111 and r[6] == Decimal("200.00")]
    rest = [r for r in rows if r not in late_stale]
    n = len(rest)
    # The correction of 130 lands in the last file; the stale copy of 111 after its correction.
    first = [r for r in rest[: n // 3] if not (r[0] == 130 and r[8].day > 1)]
    second = rest[n // 3 : 2 * n // 3]
    third = [r for r in rest[2 * n // 3 :]] + late_stale
    return [first, second, third]


@pytest.fixture()
def stream_case(scratch):
    tables = write_tables(os.path.join(scratch, "tables"))
    src = os.path.join(scratch, "deliveries", "ledger_txns.parquet")
    os.makedirs(src)
    return tables, src, os.path.join(scratch, "out")


@pytest.mark.parametrize("together", [1, 3])
def test_stored_cells_follow_corrections(spark, stream_case, together):
    """Late, stale and corrected deliveries, over a restart and with snapshots."""
    _, src, out = stream_case
    # Made-up corrections: to another account and category, to an unusable date, and to amounts that cancel out.
    moved = [txn(110, 22, "2024-01-07", "Expense", "Housing", 100, loaded=30), txn(112, A, "no date", "Expense", "Food", 300, loaded=30)]
    files = [*_deliveries(), moved, [txn(900, A, "2020-01-01", "Expense", 'a "b", [c]', 5), txn(901, A, "2020-01-01", "Expense", 'a "b", [c]', -5)]]
    full = write_tables(os.path.join(os.path.dirname(out), "full"), [row for rows in files for row in rows])
    stream = CellStream(out, snapshot_every=2)
    for i, rows in enumerate(files):
        _write_file(src, f"part-{i}.parquet", rows)
        if i % together == together - 1 or i == len(files) - 1:
            CellStream(out, snapshot_every=2).run(spark, src, max_files_per_trigger=1)
    expected = LedgerData(spark, full).cells
    got = stream.cells(spark)
    assert rows_of(got) == rows_of(expected.select("account_id", "period", "type", "category", "n_rows", "total"))
    assert rows_of(cashflow.monthly_summary(got)) == rows_of(reports.monthly_summary(spark, full))
