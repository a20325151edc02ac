"""CSV exports in, cleaned ledger out and back."""

from __future__ import annotations

import os
from decimal import Decimal

from cases import A
from compare import rows_of
from ledgerlens.plans import jobs

# A made-up export of one person's quarter, with a padded field, an empty
# note, a quoted comma and a line break inside a quoted note.
TRANSACTIONS = """date,type,description,category,amount,notes
2024-01-01,Income,Payroll,Salary,30000.00,
2024-01-03,Expense,Grocer,Food,1200.50,weekly shop
2024-01-03,Expense,Grocer,Food,1200.50,weekly shop
2024-01-10,Expense,"Rent, flat",Housing,9000.00,"two
lines"
2024-02-01,Income,Payroll,Salary,30000.00,
2024-02-05, Expense ,Cinema,Entertainment,300.00,  padded
2024-02-31,Expense,Typo,Food,10.00,
2024-03-01,Income,Tutoring,Side Income,1500.00,
2024-03-07,Expense,Grocer,Food,1800.00,
"""

BUDGETS = """category,monthly_budget
Food,1500.00
Housing,9000.00
Entertainment,250.00
"""


def _exports(folder: str) -> tuple[str, str]:
    t, b = os.path.join(folder, "transactions.csv"), os.path.join(folder, "budgets.csv")
    with open(t, "w", encoding="utf-8") as f:
        f.write(TRANSACTIONS)
    with open(b, "w", encoding="utf-8") as f:
        f.write(BUDGETS)
    return t, b


HEADER = "date,type,description,category,amount,notes\n"
# Made-up records: equal ones, a quoted comma, quotes, a backslash, line breaks and empty fields.
RECORDS = [
    "2024-01-05,Expense,Shop,Food,10.00,\n",
    "2024-01-05,Expense,Shop,Food,10.00,\n",
    '2024-01-06,Expense,"Rent, ""flat""\\",Housing,900.00,"two\r\nlines\n"\n',
    "2024-01-07,,,,,null\n",
    "2024-02-31,Expense,Typo,Food,1.00,\n",
]


def _account_exports(root: str, files: dict[str, list[str]]) -> str:
    for name, records in files.items():
        os.makedirs(os.path.dirname(os.path.join(root, name)), exist_ok=True)
        with open(os.path.join(root, name), "w", newline="") as f:
            f.write(HEADER + "".join(records))
    return root


def test_exports_of_many_accounts(spark, scratch):
    whole = _account_exports(f"{scratch}/whole", {"account_id=1/a.csv": RECORDS, "account_id=2/a.csv": RECORDS[:2]})
    split = {"account_id=1/b.csv": RECORDS[3:] + RECORDS[:1], "account_id=1/c.csv": RECORDS[1:3], "account_id=2/x.csv": RECORDS[:2]}
    got = jobs.run_csv_import(spark, [whole], f"{scratch}/out", loaded_at="2024-04-01 00:00:00")
    rows = [(r.account_id, r.date.day, r.type, r.description, r.category, r.amount, r.notes) for r in got.collect()]
    shop = (5, "Expense", "Shop", "Food", Decimal("10.00"), "")
    rent = (1, 6, "Expense", 'Rent, "flat"\\', "Housing", Decimal("900.00"), "two\r\nlines")
    assert sorted(rows, key=str) == sorted([(1, *shop)] * 2 + [(2, *shop)] * 2 + [rent, (1, 7, None, None, None, None, "null")], key=str)
    assert len({r.txn_id for r in got.collect()}) == 6
    assert [r.txn_date for r in spark.read.parquet(f"{scratch}/out/quarantine").collect()] == ["2024-02-31"]
    again = jobs.run_csv_import(spark, [_account_exports(f"{scratch}/split", split)], f"{scratch}/out-2", loaded_at="2024-04-01 00:00:00")
    assert rows_of(again) == rows_of(got)


def test_overlapping_exports_count_once(spark, scratch):
    first = _account_exports(f"{scratch}/first", {"account_id=1/q1.csv": RECORDS[:3], "account_id=1/q2.csv": RECORDS[1:4], "account_id=2/q1.csv": RECORDS[:1]})
    copies = _account_exports(f"{scratch}/copies", {"account_id=1/again.csv": RECORDS[:3]})
    got = jobs.run_csv_import(spark, [first], f"{scratch}/out", overlapping=True, loaded_at="2024-04-01 00:00:00")
    assert sorted((r.account_id, r.date.day) for r in got.collect()) == [(1, 5), (1, 5), (1, 6), (1, 7), (2, 5)]
    again = jobs.run_csv_import(spark, [first, copies], f"{scratch}/out-2", overlapping=True, loaded_at="2024-04-01 00:00:00")
    assert rows_of(again) == rows_of(got)
