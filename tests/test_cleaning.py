"""Cleaning rules on made-up deliveries, checked value by value."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from cases import A, B, C, txn, write_tables
from compare import rows_of

from ledgerlens.operators import cleaning
from ledgerlens.plans import reports
from ledgerlens.sources.schemas import LEDGER_TXNS_SCHEMA


@pytest.fixture(scope="module")
def tables_dir(tmp_path_factory) -> str:
    return write_tables(str(tmp_path_factory.mktemp("cleaning")))


@pytest.fixture(scope="module")
def ledger(spark, tables_dir):
    return {r["txn_id"]: r for r in reports.clean_ledger(spark, tables_dir).collect()}


@pytest.fixture(scope="module")
def quarantine(spark, tables_dir):
    return {r["txn_id"]: r for r in reports.ledger_quarantine(spark, tables_dir).collect()}


def test_one_row_per_transaction(ledger, quarantine):
    assert not set(ledger) & set(quarantine)
    assert 110 in ledger and 140 in ledger


def test_latest_delivery_wins(ledger):
    assert ledger[111]["amount"] == Decimal("220.00")
    assert ledger[179]["loaded_at"] == dt.datetime(2024, 6, 3)


def test_tie_on_arrival_goes_to_the_greater_amount(ledger):
    assert ledger[140]["amount"] == Decimal("90.00")


def test_text_is_stripped_and_blank_category_is_null(ledger):
    r = ledger[150]
    assert (r["type"], r["category"], r["description"], r["notes"]) == ("Income", "Salary", "Payroll", "monthly")
    assert r["date"] == dt.date(2024, 5, 2)
    assert ledger[153]["category"] is None
    assert ledger[151]["notes"] == ""
    assert ledger[151]["type"] == "expense"


def test_calendar_columns(ledger):
    r = ledger[100]
    assert (r["period"], r["month"], r["month_name"], r["day_name"]) == (dt.date(2024, 1, 1), 1, "January", "Friday")
    assert r["week"] == "2024-01-01/2024-01-07"


def test_bad_dates_are_quarantined_with_the_reason(quarantine):
    reasons = {k: v["reason"] for k, v in quarantine.items()}
    assert reasons == {
        170: "missing_date",
        171: "missing_date",
        172: "missing_date",
        173: "invalid_date",
        174: "invalid_date",
        175: "invalid_date",
        176: "invalid_date",
        177: "invalid_date",
        178: "invalid_date",
    }
    assert quarantine[178]["txn_date"] == "2024-1-6"


def test_long_text_is_kept_whole(ledger):
    assert len(ledger[158]["notes"]) == 5000
    assert ledger[158]["description"].startswith("Rent \U0001f3e0 ")
    assert len(ledger[158]["description"]) == 7 + 3000


def test_accounts_are_untouched(ledger):
    assert {r["account_id"] for r in ledger.values()} == {A, B, C, 99}


def test_only_repeated_transactions_are_compared(spark, monkeypatch):
    again = [txn(2, A, "2024-01-02", "Expense", "Food", amount) for amount in (5, 6, 5)]
    rows = [txn(i, A, "2024-01-02", "Expense", None, i) for i in (1, 3, 4)] + again + [txn(None, A, "2024-01-03", "Expense", None, i) for i in (7, 8)]
    raw = spark.createDataFrame(rows, LEDGER_TXNS_SCHEMA)
    expected, compared, choose = rows_of(cleaning.winning_deliveries(raw)), [], cleaning.winning_deliveries
    monkeypatch.setattr(cleaning, "winning_deliveries", lambda some: compared.append(some.count()) or choose(some))
    assert rows_of(cleaning.chosen_deliveries(raw)) == expected
    monkeypatch.setattr(cleaning, "MOST_REPEATED", 0)
    assert rows_of(cleaning.chosen_deliveries(raw)) == expected
    assert compared == [5, 8]
