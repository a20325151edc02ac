"""Trend lines and forecasts on spending with a known least-squares fit."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from cases import A, write_tables

from ledgerlens.plans import reports


@pytest.fixture(scope="module")
def tables_dir(tmp_path_factory) -> str:
    return write_tables(str(tmp_path_factory.mktemp("forecast")))


def _one(df, **key):
    rows = [r for r in df.collect() if all(r[k] == v for k, v in key.items())]
    assert len(rows) == 1
    return rows[0]


def test_food_line(spark, tables_dir):
    # Food: 100, 220 (corrected from 200), 300 in January to March.
    fit = _one(reports.fit_category_trend(spark, tables_dir), account_id=A, category="Food")
    assert fit["n_points"] == 3
    assert fit["slope"] == pytest.approx(100.0)
    assert fit["intercept"] == pytest.approx(1220 / 3)
    assert fit["target_period"] == dt.date(2024, 4, 1)


def test_forecast_and_trend(spark, tables_dir):
    fc = _one(reports.forecast_next_month(spark, tables_dir), account_id=A, category="Food")
    assert fc["forecast"] == Decimal("406.67")
    trend = _one(reports.classify_trend(spark, tables_dir), account_id=A, category="Food")
    assert trend["trend"] == "Increasing"


def test_single_month_forecasts_its_own_spending(spark, tables_dir):
    fc = _one(reports.forecast_next_month(spark, tables_dir), account_id=A, category="Clothing")
    assert fc["forecast"] == Decimal("900.00")
    trend = _one(reports.classify_trend(spark, tables_dir), account_id=A, category="Clothing")
    assert (trend["slope"], trend["trend"]) == (0.0, "Stable")


def test_forecast_against_shared_budget(spark, tables_dir):
    row = _one(reports.forecast_vs_budget(spark, tables_dir), account_id=A, category="Food")
    assert row["monthly_budget"] == Decimal("150.00")
    assert row["vs_budget"] == Decimal("256.67")
    assert row["over_budget"] and row["flag"] == "Over Budget"
    pets = _one(reports.forecast_vs_budget(spark, tables_dir), account_id=A, category="Pets")
    assert pets["monthly_budget"] is None and not pets["over_budget"]
