"""Small hand-made input tables with the awkward rows a real export holds.

Every value here is made up for the tests: repeated and corrected
deliveries, ties, padded and mis-cased labels, bad dates, null and negative
amounts, unknown accounts and missing budgets.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

UTC = dt.timezone.utc

LEDGER_SCHEMA = pa.schema(
    [
        ("txn_id", pa.int64()),
        ("account_id", pa.int64()),
        ("txn_date", pa.string()),
        ("type", pa.string()),
        ("description", pa.string()),
        ("category", pa.string()),
        ("amount", pa.decimal128(18, 2)),
        ("notes", pa.string()),
        ("loaded_at", pa.timestamp("us", tz="UTC")),
    ]
)
ACCOUNTS_SCHEMA = pa.schema(
    [
        ("account_id", pa.int64()),
        ("holder_alias", pa.string()),
        ("account_kind", pa.string()),
        ("currency", pa.string()),
        ("opened_on", pa.date32()),
        ("closed_on", pa.date32()),
    ]
)
ACCOUNT_BUDGETS_SCHEMA = pa.schema(
    [("account_id", pa.int64()), ("category", pa.string()), ("monthly_budget", pa.decimal128(18, 2))]
)
CATEGORY_BUDGETS_SCHEMA = pa.schema([("category", pa.string()), ("monthly_budget", pa.decimal128(18, 2))])

A, B, C, GHOST = 11, 22, 33, 99


def ts(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2024, 6, 1, tzinfo=UTC) + dt.timedelta(days=day, hours=hour)


def m(x) -> Decimal | None:
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.01"))


def txn(txn_id, account, date, type_, category, amount, loaded=0, description="Shop", notes=None):
    return (txn_id, account, date, type_, description, category, m(amount), notes, ts(loaded))


def ledger_rows() -> list[tuple]:
    rows = []
    # Account A: three months of steady income and rising food spending.
    for i, (month, food) in enumerate([("01", 100), ("02", 200), ("03", 300)]):
        rows.append(txn(100 + i, A, f"2024-{month}-05", "Income", "Salary", 1000, description="Payroll"))
        rows.append(txn(110 + i, A, f"2024-{month}-07", "Expense", "Food", food))
        rows.append(txn(120 + i, A, f"2024-{month}-09", "Income", "Side Income", 50 * (i + 1), description="Tutoring"))
    rows += [
        txn(130, A, "2024-02-11", "Expense", "Clothing", 900),
        txn(131, A, "2024-03-11", "Expense", "Entertainment", 1000),
        txn(132, A, "2024-01-12", "Expense", "Savings", 300),
        txn(133, A, "2024-03-12", "Expense", "Savings", 250),
        txn(134, A, "2024-03-13", "Expense", "Pets", 80),
        txn(135, A, "2024-03-14", "Expense", None, 40),
        txn(136, A, "2024-03-15", "Transfer", "Food", 500),
    ]
    # Exact copy, and a later corrected re-delivery of the same transaction.
    rows.append(txn(110, A, "2024-01-07", "Expense", "Food", 100))
    rows.append(txn(111, A, "2024-02-07", "Expense", "Food", 220, loaded=5))
    # Same arrival time: the greater amount wins, a null amount loses.
    rows.append(txn(140, B, "2024-05-01", "Expense", "Food", 70, loaded=1))
    rows.append(txn(140, B, "2024-05-01", "Expense", "Food", 90, loaded=1))
    rows.append(txn(140, B, "2024-05-01", "Expense", "Food", None, loaded=1))
    # Padded, mis-cased and blank labels; odd amounts and notes.
    rows += [
        txn(150, B, " 2024-05-02 ", " Income\t", " Salary ", 2000, description="  Payroll  ", notes="  monthly  "),
        txn(151, B, "2024-05-03", "expense", "Food", 10),
        txn(152, B, "2024-05-04", "EXPENSE", "food", 20),
        txn(153, B, "2024-05-05", "Expense", "  ", 30),
        txn(154, B, "2024-05-06", "Expense", "Food", None),
        txn(155, B, "2024-05-07", "Expense", "Food", 0),
        txn(156, B, "2024-05-08", "Expense", "Food", -15, description="Refund grocer"),
        txn(157, B, "2024-05-09", None, "Food", 5),
        txn(158, B, "2024-06-09", "Expense", "Housing", 9000, description="Rent \U0001f3e0 " + "x" * 3000, notes="n" * 5000),
        txn(159, B, "2024-06-10", "Income", "Salary", 2000),
        txn(160, B, "2024-07-10", "Expense", "Housing", 100),
    ]
    # Dates that cannot be used, and one re-delivery that breaks a good date.
    rows += [
        txn(170, C, None, "Expense", "Food", 1),
        txn(171, C, "", "Expense", "Food", 2),
        txn(172, C, "   ", "Expense", "Food", 3),
        txn(173, C, "05/01/2024", "Expense", "Food", 4),
        txn(174, C, "20240105", "Expense", "Food", 5),
        txn(175, C, "2023-02-30", "Expense", "Food", 6),
        txn(176, C, "2024-13-01", "Expense", "Food", 7),
        txn(177, C, "2024/01/05", "Expense", "Food", 8),
        txn(178, C, "2024-01-06", "Income", "Interest", 12.5),
        txn(178, C, "2024-1-6", "Income", "Interest", 12.5, loaded=9),
        txn(179, C, "2024-01-06", "Expense", "Food", 10, loaded=2),
        txn(179, C, "2024-01-06", "Expense", "Food", 10, loaded=1),
        # Savings rate landing on a half at two places.
        txn(180, C, "2024-02-01", "Income", "Salary", 1000),
        txn(181, C, "2024-02-02", "Expense", "Food", 999.95),
    ]
    # An account missing from the accounts table, and one dated before opening.
    rows.append(txn(190, GHOST, "2024-04-01", "Expense", "Food", 60))
    rows.append(txn(191, B, "2024-04-20", "Expense", "Food", 60))
    return rows


def accounts_rows() -> list[tuple]:
    return [
        (A, "Robin", "personal", "ZAR", dt.date(2023, 12, 1), None),
        (B, None, "joint", "zar", dt.date(2024, 5, 1), None),
        (C, "Kay", "business", "ZAR", dt.date(2023, 1, 1), dt.date(2024, 12, 31)),
    ]


def account_budgets_rows() -> list[tuple]:
    return [
        (A, "Food", m(150)),
        (A, " Clothing ", m(500)),
        (A, "Savings", None),
        (B, "Food", m(0)),
        (B, "Housing", m(8000)),
    ]


def category_budgets_rows() -> list[tuple]:
    return [
        ("Food", m(150)),
        (" Clothing ", m(600)),
        ("Entertainment", m(700)),
        ("Savings", m(200)),
        ("Housing", m(8500)),
        ("Travel", m(0)),
        ("Childcare", m(1000)),
    ]


def write_tables(folder: str, ledger: list[tuple] | None = None) -> str:
    """Write the four input tables into ``folder`` and return it."""
    os.makedirs(folder, exist_ok=True)
    parts = [
        ("ledger_txns", LEDGER_SCHEMA, ledger if ledger is not None else ledger_rows()),
        ("accounts", ACCOUNTS_SCHEMA, accounts_rows()),
        ("account_budgets", ACCOUNT_BUDGETS_SCHEMA, account_budgets_rows()),
        ("category_budgets", CATEGORY_BUDGETS_SCHEMA, category_budgets_rows()),
    ]
    for name, schema, rows in parts:
        cols = list(zip(*rows)) if rows else [[] for _ in schema]
        table = pa.table({f.name: pa.array(list(c), type=f.type) for f, c in zip(schema, cols)}, schema=schema)
        pq.write_table(table, os.path.join(folder, f"{name}.parquet"))
    return folder
