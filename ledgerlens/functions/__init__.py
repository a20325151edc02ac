"""Column expressions shared by the operators."""

from ledgerlens.functions.dates import (
    add_calendar,
    day_name,
    iso_date,
    month_label,
    month_name,
    months_from,
    week_label,
)
from ledgerlens.functions.numeric import div_round_half_even, money, pct, rnd, to_cents
from ledgerlens.functions.text import WHITE_SPACE_CLASS, blank_to_null, strip_ws

__all__ = [
    "WHITE_SPACE_CLASS",
    "add_calendar",
    "blank_to_null",
    "day_name",
    "div_round_half_even",
    "iso_date",
    "money",
    "month_label",
    "month_name",
    "months_from",
    "pct",
    "rnd",
    "strip_ws",
    "to_cents",
    "week_label",
]
