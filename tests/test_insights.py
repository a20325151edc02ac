"""Reports whose text is free or whose figures are approximate.

Their figures are checked against statements written here, or against the
exact result within the stated tolerance.
"""

from __future__ import annotations

import math
import os

import pytest
from cases import write_tables
from compare import duck, norm, rows_of, sql_rows

from ledgerlens.functions.sqltext import rnd_sql
from ledgerlens.operators.cells import LEDGER_BASE_CTES
from ledgerlens.plans import reports
from ledgerlens.plans.ledger import LedgerData

# Each account's recommendation figures, topic by topic, in feed order.
RECOMMENDATION_FIGURES_SQL = f"""WITH {LEDGER_BASE_CTES},
avgs AS (
  SELECT w.account_id, c.category,
    {rnd_sql("coalesce(sum(x.total), 0)::DOUBLE / w.n_months", 2)} AS monthly_avg
  FROM windows w CROSS JOIN (VALUES ('Food'), ('Side Income')) AS c(category)
  LEFT JOIN cells x ON x.account_id = w.account_id AND x.category = c.category AND x.type IN ('Income', 'Expense')
  GROUP BY w.account_id, c.category, w.n_months
),
topics AS (
  SELECT a.account_id, 1 AS o, 'food' AS topic, 'Food' AS category, a.monthly_avg AS value FROM avgs a
  WHERE a.category = 'Food' AND EXISTS (SELECT 1 FROM cells c WHERE c.account_id = a.account_id AND c.type = 'Expense' AND c.category = 'Food')
  UNION ALL SELECT account_id, 2, 'clothing', 'Clothing', max(variance)::DOUBLE FROM bva
    WHERE over_budget AND category = 'Clothing' GROUP BY account_id
  UNION ALL SELECT account_id, 3, 'savings', 'Savings', arg_max(actual, period)::DOUBLE FROM spend
    WHERE category = 'Savings' GROUP BY account_id
  UNION ALL SELECT a.account_id, 4, 'side_income', 'Side Income', a.monthly_avg FROM avgs a
  WHERE a.category = 'Side Income' AND EXISTS (SELECT 1 FROM cells c WHERE c.account_id = a.account_id AND c.type = 'Income' AND c.category = 'Side Income')
  UNION ALL SELECT account_id, 5, 'entertainment', 'Entertainment', count(*)::DOUBLE FROM bva
    WHERE over_budget AND category = 'Entertainment' GROUP BY account_id
)
SELECT account_id, row_number() OVER (PARTITION BY account_id ORDER BY o)::INTEGER AS seq, topic, category, value FROM topics"""


@pytest.fixture(scope="module", params=["made-up", "sf0.001"])
def tables_dir(request, data_root, tmp_path_factory) -> str:
    if request.param == "made-up":
        return write_tables(str(tmp_path_factory.mktemp("insights")))
    return os.path.join(data_root, request.param)


def _money(v: float) -> str:
    return f"R{abs(v):,.2f}"


def test_recommendation_figures(spark, tables_dir):
    rec = reports.recommendations(spark, tables_dir)
    cols, expected = sql_rows(duck(tables_dir), RECOMMENDATION_FIGURES_SQL)
    assert rows_of(rec.select(*cols)) == expected
    for r in rec.collect():
        shown = str(int(r["value"])) if r["topic"] == "entertainment" else _money(r["value"])
        assert shown in r["message"], (shown, r["message"])


def test_approximate_quartiles_are_within_one_percent(spark, tables_dir):
    exact = {r["column_name"]: r for r in reports.describe_ledger(spark, tables_dir).collect()}
    approx = {r["column_name"]: r for r in reports.describe_ledger_approx(spark, tables_dir).collect()}
    assert set(exact) == set(approx)
    ledger = LedgerData(spark, tables_dir).tx.select("amount", "month").toPandas()
    for name, row in approx.items():
        for k in ("count", "mean", "std", "min", "max"):
            assert norm(row[k]) == norm(exact[name][k])
        values = sorted(float(v) for v in ledger[name].dropna())
        n = len(values)
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            ranks = [i + 1 for i, v in enumerate(values) if v == row[col]]
            assert ranks, (name, col, row[col])
            # The exact position q * n may fall between two ranks; either is exact.
            bracket = {math.floor(q * n), math.ceil(q * n)}
            assert any(abs(r - q * n) <= 0.01 * n or r in bracket for r in ranks)
