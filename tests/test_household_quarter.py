"""One household's quarter, with results worked out by hand. Monthly totals and budgets are those of a published sample household."""

from __future__ import annotations

from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from cases import CATEGORY_BUDGETS_SCHEMA, m, txn, write_tables

from ledgerlens.plans import reports

INCOME = {"Salary": (28000, 28000, 28000), "Side Income": (3500, 5200, 2800)}

# Category: spending in January, February and March, budget, forecast for April, trend.
EXPENSES = {
    "Clothing": (1200, 2800, 650, 1000, "1000.00", "Decreasing"),
    "Entertainment": (850, 1950, 400, 600, "616.67", "Decreasing"),
    "Food": (6650, 7480, 7000, 6000, "7393.33", "Increasing"),
    "Health": (1650, 1650, 1650, 1650, "1650.00", "Stable"),
    "Housing": (8500, 8500, 8500, 8500, "8500.00", "Stable"),
    "Insurance": (780, 780, 780, 800, "780.00", "Stable"),
    "Personal": (480, 520, 460, 500, "466.67", "Stable"),
    "Savings": (2000, 1500, 3500, 3000, "3833.33", "Increasing"),
    "Subscriptions": (298, 298, 298, 300, "298.00", "Stable"),
    "Transport": (1580, 1770, 1390, 1500, "1390.00", "Decreasing"),
    "Utilities": (1420, 1500, 1340, 1500, "1340.00", "Stable"),
}


@pytest.fixture(scope="module")
def quarter(tmp_path_factory) -> str:
    return write_quarter(str(tmp_path_factory.mktemp("quarter")))


def write_quarter(folder: str) -> str:
    cells = [("Income", c, v) for c, v in INCOME.items()] + [("Expense", c, v[:3]) for c, v in EXPENSES.items()]
    rows = [
        txn(10 * i + month, 1, f"2024-0{month}-15", kind, category, amount)
        for i, (kind, category, amounts) in enumerate(cells)
        for month, amount in enumerate(amounts, 1)
    ]
    write_tables(folder, rows)
    budgets = {"category": list(EXPENSES), "monthly_budget": [m(v[3]) for v in EXPENSES.values()]}
    pq.write_table(pa.table(budgets, schema=CATEGORY_BUDGETS_SCHEMA), f"{folder}/category_budgets.parquet")
    return folder


def test_months(spark, quarter):
    rows = {r["month"]: r for r in reports.monthly_summary(spark, quarter).collect()}
    found = {k: (r["total_income"], r["total_expenses"], r["net_savings"], r["savings_rate"]) for k, r in rows.items()}
    assert found == {1: (31500, 25408, 6092, 19.34), 2: (33200, 28748, 4452, 13.41), 3: (30800, 25968, 4832, 15.69)}


def test_forecasts(spark, quarter):
    rows = reports.forecast_next_month(spark, quarter).collect()
    assert {r["category"]: r["forecast"] for r in rows} == {c: Decimal(v[4]) for c, v in EXPENSES.items()}
    rows = reports.classify_trend(spark, quarter).collect()
    assert {r["category"]: r["trend"] for r in rows} == {c: v[5] for c, v in EXPENSES.items()}


def test_overspending(spark, quarter):
    rows = reports.over_budget_entries(spark, quarter).collect()
    largest = sorted(((r["variance"], r["category"], r["period"].month) for r in rows), reverse=True)
    assert len(rows) == 11
    assert largest[:3] == [(1800, "Clothing", 2), (1480, "Food", 2), (1350, "Entertainment", 2)]


def test_forecasts_of_past_months(spark, quarter):
    # Clothing: February repeats January (1200 for 2800); March follows the line to 4400 (for 650).
    rows = {r["category"]: r for r in reports.forecast_backtest(spark, quarter).collect()}
    clothing = rows["Clothing"]
    assert (clothing["n_forecasts"], clothing["mean_abs_error"], clothing["last_month_error"]) == (2, 2675.0, 1875.0)
