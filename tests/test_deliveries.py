"""Delivery audits on a few hand-made deliveries whose answers are worked out by hand."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from cases import A, UTC, m, write_tables

from ledgerlens.plans import reports


def _row(txn_id, date, category, amount, loaded: dt.datetime, account=A):
    return (txn_id, account, date, "Expense", "Shop", category, m(amount), None, loaded)


def _at(y, mo, d, h=0):
    return dt.datetime(y, mo, d, h, tzinfo=UTC)


def test_late_delivery_months(spark, scratch):
    rows = [
        # Arrives in March 2024.
        _row(1, "2024-03-02", "Food", 1, _at(2024, 3, 5)),  # on time
        _row(2, "2024-01-31", "Food", 1, _at(2024, 3, 30)),  # 1 whole month (day 30 < 31)
        _row(3, "2024-01-15", "Food", 1, _at(2024, 3, 15)),  # exactly 2 months
        _row(4, "2024-02-29", "Food", 1, _at(2024, 3, 28)),  # 0: day 28 < 29
        _row(5, "2024-04-01", "Food", 1, _at(2024, 3, 31, 23)),  # paid after arriving: not late
        # Arrives in April 2025, 13 months after payment.
        _row(6, "2024-03-10", "Food", 1, _at(2025, 4, 10)),
    ]
    d = write_tables(os.path.join(scratch, "t"), rows)
    got = {r["arrival_period"]: r.asDict() for r in reports.late_delivery_profile(spark, d).collect()}
    march = got[dt.date(2024, 3, 1)]
    assert (march["n_txns"], march["n_late"], march["late_pct"]) == (5, 2, 40.0)
    assert (march["avg_months_late"], march["max_months_late"]) == (1.5, 2)
    april = got[dt.date(2025, 4, 1)]
    assert (april["n_txns"], april["n_late"], april["max_months_late"]) == (1, 1, 13)


def test_correction_audit(spark, scratch):
    rows = [
        # Amount corrected by a later delivery.
        _row(1, "2024-03-02", "Food", 100, _at(2024, 3, 3)),
        _row(1, "2024-03-02", "Food", 120, _at(2024, 3, 9)),
        # Blank category filled in later; the amount is unchanged.
        _row(2, "2024-03-02", "  ", 50, _at(2024, 3, 3)),
        _row(2, "2024-03-02", "Food", 50, _at(2024, 3, 4)),
        # Exact copy: delivered twice, nothing changed.
        _row(3, "2024-03-02", "Food", 10, _at(2024, 3, 3)),
        _row(3, "2024-03-02", "Food", 10, _at(2024, 3, 3)),
        # A padded copy of the same category is no change.
        _row(4, "2024-03-02", "Food ", 10, _at(2024, 3, 3)),
        _row(4, "2024-03-02", "Food", 10, _at(2024, 3, 5)),
        # Delivered once.
        _row(5, "2024-03-02", "Food", 10, _at(2024, 3, 3)),
        # A stale copy arriving after the correction does not count.
        _row(6, "2024-03-02", "Food", 10, _at(2024, 3, 3)),
        _row(6, "2024-03-02", "Food", 15, _at(2024, 3, 8)),
        _row(6, "2024-03-02", "Food", 10, _at(2024, 3, 2)),
    ]
    d = write_tables(os.path.join(scratch, "t"), rows)
    got = {r["txn_id"]: r.asDict() for r in reports.correction_audit(spark, d).collect()}
    assert sorted(got) == [1, 2, 6]
    assert (got[1]["old_amount"], got[1]["new_amount"], got[1]["amount_change"]) == (m(100), m(120), Decimal("20.00"))
    assert (got[2]["old_category"], got[2]["new_category"], got[2]["amount_change"]) == (None, "Food", Decimal("0.00"))
    assert got[6]["n_deliveries"] == 3
    assert (got[6]["old_amount"], got[6]["new_amount"]) == (m(10), m(15))
    assert got[6]["first_loaded_at"].replace(tzinfo=None) == dt.datetime(2024, 3, 2)
