"""Statements, paydays, recurring payments, transfers and double entries over many made-up payments."""

from __future__ import annotations

import datetime as dt
import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from cases import ACCOUNTS_SCHEMA, txn, write_tables
from compare import assert_same, duck
from pyspark.sql import functions as F

from ledgerlens.operators import matching, paydays, recurring
from ledgerlens.plans import reports

CASES = {
    "payday_spending": (reports.payday_spending, paydays.PAYDAY_SPENDING_SQL),
    "recurring_payments": (reports.recurring_payments, recurring.RECURRING_PAYMENTS_SQL),
    "possible_double_entries": (reports.possible_double_entries, matching.POSSIBLE_DOUBLE_ENTRIES_SQL),
    "account_statement_job": (reports.account_statement_job, paydays.ACCOUNT_STATEMENTS_SQL),
}
HOLDERS = {1: "Robin", 2: " Robin\t", 3: "Robin", 4: "Kay", 5: "Kay", 6: "kay", 7: None, 8: " "}


def payments() -> list[tuple]:
    """Few amounts and descriptions, so that many payments match; some weekly and monthly series."""
    pick = random.Random(8)
    start = dt.date(2024, 1, 1)
    rows = []

    def add(day: dt.date, kind, category, amount, description, account=None):
        account = account or pick.choice([*HOLDERS, 9])
        rows.append(txn(len(rows) * 7 % 5003, account, day.isoformat(), kind, category, amount, description=description))

    for _ in range(1500):
        day = start + dt.timedelta(pick.randrange(200))
        kind, category = pick.choice([("Income", "Salary"), ("Income", "Interest"), ("Expense", "Food"), ("Expense", None), ("Transfer", None)])
        text = pick.choice(["Corner Shop", "corner shop", "CORNER SHOP 12", "Shop", "Rent  flat", None, "", "Cafe at the corner shop"])
        add(day, kind, category, pick.choice([None, 0, -5, 10, 10, 20, 1000]), text)
    for account in (1, 4):
        for k in range(12):
            add(start + dt.timedelta(7 * k + k % 2), "Expense", "Sport", 50, "Gym", account)
            add(start + dt.timedelta(30 * k), "Expense", "Sport", 70 + k, "Club", account)
            add(start + dt.timedelta(7 * k if k < 6 else 35 + 30 * (k - 5)), "Income", "Salary", 90, "Job", account)
    return rows


@pytest.fixture(scope="module")
def tables_dir(tmp_path_factory) -> str:
    folder = write_tables(str(tmp_path_factory.mktemp("payments")), payments())
    opened = dt.date(2023, 1, 1)
    rows = [dict(zip(ACCOUNTS_SCHEMA.names, (i, holder, "personal", "ZAR", opened, None))) for i, holder in HOLDERS.items()]
    pq.write_table(pa.Table.from_pylist(rows, ACCOUNTS_SCHEMA), os.path.join(folder, "accounts.parquet"))
    return folder


@pytest.mark.parametrize("name", sorted(CASES))
def test_against_sql(spark, tables_dir, name):
    report, sql = CASES[name]
    got = report(spark, tables_dir)
    assert got.count() > 10
    assert_same(got, duck(tables_dir), sql)


def test_transfers_are_accepted_in_order(spark, tables_dir):
    """Against taking the possible transfers one by one."""
    taken, expected = set(), []
    for days, out, into, *rest in duck(tables_dir).execute(matching.TRANSFER_CANDIDATES_SQL).fetchall():
        if not {out, into} & taken:
            taken |= {out, into}
            expected.append((out, into, *rest, days))
    got = sorted(tuple(row) for row in reports.own_account_transfers(spark, tables_dir).collect())
    assert len(got) > 50 and {row[-1] for row in got} == {0, 1, 2, 3}
    assert got == sorted(expected)


def test_lowest_balance_ever(spark, tables_dir):
    statements = paydays.account_statements(reports.LedgerData(spark, tables_dir).tx)
    lowest = {}
    for row in statements.orderBy("period").collect():
        lowest[row.account_id] = min(lowest.get(row.account_id, (row.lowest_balance, row.lowest_on)), (row.lowest_balance, row.lowest_on))
    assert {row[0]: tuple(row)[1:] for row in paydays.lowest_balances(statements).collect()} == lowest


def test_no_payments(spark, scratch):
    empty = write_tables(os.path.join(scratch, "none"), [])
    for report in (*[report for report, _ in CASES.values()], reports.own_account_transfers):
        assert report(spark, empty).count() == 0


def test_single_transfers_are_found_without_dealing_out_groups(spark, monkeypatch):
    def refuse(group):
        raise AssertionError("one payment out and one in need no dealing out")

    monkeypatch.setattr(matching, "_matched", refuse)
    day = [dt.date(2024, 1, k) for k in range(5)[1:]]
    tx = [(1, 1, day[0], 5, "Expense"), (2, 2, day[2], 5, "Income"), (3, 1, day[1], 6, "Expense"), (4, 1, day[1], 6, "Income"), (5, 3, day[1], 7, "Income")]
    tx = spark.createDataFrame(tx, "txn_id long, account_id long, date date, amount int, type string").withColumn("amount", F.col("amount").cast("decimal(18,2)"))
    accounts = spark.createDataFrame([(1, "Robin"), (2, "Robin"), (3, "Robin")], "account_id long, holder_alias string")
    assert [tuple(row)[:4] + tuple(row)[5:] for row in matching.own_account_transfers(tx, accounts).collect()] == [(1, 2, 1, 2, day[0], 2)]
