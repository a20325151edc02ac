"""Exact quartiles ranked bucket by bucket, against a brute-force sort of every value."""

from __future__ import annotations

import numpy as np
import pytest

from ledgerlens.operators import profile


def _expected(values, qs):
    return {q: float(np.percentile(np.array(values, dtype=float), q * 100, method="linear")) for q in qs}


@pytest.mark.parametrize("buckets", [2, 4, 64])
def test_quantiles_match_a_full_sort(spark, buckets):
    rng = np.random.default_rng(7)
    # Many repeats, a heavy single value and a wide tail, so ranks cross bucket edges.
    a = list(np.round(rng.lognormal(4, 2, 3000), 2)) + [25.0] * 2000 + [-40.0, 0.0, 0.0]
    b = list(rng.integers(1, 13, 501).astype(float))
    rows = [("a", float(x)) for x in a] + [("b", float(x)) for x in b]
    values = spark.createDataFrame(rows, "column_name string, v double")
    counts = values.groupBy("column_name", "v").agg({"*": "count"}).withColumnRenamed("count(1)", "c")
    qs = (0.0, 0.1, 0.25, 0.5, 0.75, 0.999, 1.0)
    got = {(r["column_name"], r["q"]): r["value"] for r in profile.exact_quantiles(counts, qs, buckets).collect()}
    for name, vals in (("a", a), ("b", b)):
        for q, want in _expected(vals, qs).items():
            assert got[(name, q)] == pytest.approx(want, rel=1e-12, abs=1e-9), (name, q)


def test_one_value_and_empty(spark):
    one = spark.createDataFrame([("a", 5.0, 3)], "column_name string, v double, c long")
    got = {r["q"]: r["value"] for r in profile.exact_quantiles(one, (0.25, 0.5)).collect()}
    assert got == {0.25: 5.0, 0.5: 5.0}
    empty = spark.createDataFrame([], "column_name string, v double, c long")
    assert profile.exact_quantiles(empty, (0.5,)).count() == 0
