"""Per-account rollups on the hand-made tables, with answers worked out from the rows in cases.py."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from cases import A, B, C, GHOST, write_tables

from ledgerlens.plans import reports


def test_budget_coverage_counts_null_budgets_as_missing(spark, scratch):
    d = write_tables(os.path.join(scratch, "t"))
    got = {(r["account_id"], r["category"]): r for r in reports.account_budget_coverage(spark, d).collect()}
    # A budgets Food and a padded Clothing; its Savings budget is null. B's zero Food budget is a budget.
    assert set(got) == {(A, "Entertainment"), (A, "Pets"), (A, "Savings"), (C, "Food"), (GHOST, "Food")}
    savings = got[(A, "Savings")]
    assert (savings["months_spent"], savings["total_spend"], savings["avg_monthly_spend"]) == (2, Decimal("550.00"), 275.0)


def test_kind_rollup_keeps_unknown_accounts_under_a_null_kind(spark, scratch):
    d = write_tables(os.path.join(scratch, "t"))
    rows = {(r["account_kind"], r["period"]): r for r in reports.account_kind_cashflow(spark, d).collect()}
    april = dt.date(2024, 4, 1)
    unknown = rows[(None, april)]
    assert (unknown["n_accounts"], unknown["total_income"], unknown["total_expenses"]) == (1, Decimal("0.00"), Decimal("60.00"))
    assert unknown["savings_rate"] is None
    joint = rows[("joint", april)]
    assert (joint["n_accounts"], joint["total_expenses"]) == (1, Decimal("60.00"))
    assert {k for k, _ in rows} == {None, "personal", "joint", "business"}
