"""Helpers for writing the DuckDB statements that tests compare reports with.

Each operator module carries a plain-SQL statement of what its reports
return, over the input tables registered as views under their own names.
These helpers spell the shared expressions the same way everywhere.
"""

from __future__ import annotations

from ledgerlens.functions.text import WHITE_SPACE_CLASS

_EDGE = f"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$"


def strip_sql(x: str) -> str:
    """Strip Unicode white space from both ends (RE2 reads the same class)."""
    return f"regexp_replace({x}, '{_EDGE}', '', 'g')"


def pct_sql(a: str, b: str) -> str:
    """``a / b * 100`` as DOUBLE, null when ``b`` is 0 or null."""
    return f"(CASE WHEN ({b}) <> 0 THEN ({a})::DOUBLE / ({b})::DOUBLE * 100.0 END)"


def rnd_sql(x: str, digits: int) -> str:
    """Round half to even at ``digits`` places: scale, round, unscale."""
    s = f"{float(10**digits)}"
    return f"(round_even(({x}) * {s}, 0) / {s})"


def avg_rounded_sql(x: str, digits: int) -> str:
    """Mean of ``x`` after rounding each value half to even to ``digits`` places.

    The rounded values are summed as whole units, then divided once, as the
    reports do, so both sides give the same double.
    """
    s = 10**digits
    return f"(CASE WHEN count({x}) > 0 THEN sum(round_even(({x}) * {float(s)}, 0))::HUGEINT::DOUBLE / (count({x}) * {s})::DOUBLE END)"


def money_sql(x: str) -> str:
    return f"({x})::DECIMAL(18,2)"


def half_even_div_sql(num: str, den: str) -> str:
    """Exact ``num / den`` rounded half to even, for integers and ``den > 0``."""
    a = f"abs({num})"
    q = f"({a} // ({den}))"
    r = f"({a} % ({den}))"
    up = f"(2 * {r} > ({den}) OR (2 * {r} = ({den}) AND {q} % 2 = 1))"
    mag = f"(CASE WHEN {up} THEN {q} + 1 ELSE {q} END)"
    return f"(CASE WHEN ({num}) < 0 THEN -{mag} ELSE {mag} END)"


def cents_to_money_sql(cents: str) -> str:
    return f"(({cents})::DECIMAL(38,2) * 0.01)::DECIMAL(18,2)"
