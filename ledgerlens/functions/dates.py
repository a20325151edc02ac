"""Date parsing and calendar expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ISO_DATE = "^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def iso_date(text: Column) -> Column:
    """Text to DATE when it is a real calendar date written ``yyyy-MM-dd``.

    Other layouts, impossible days or months and blanks give null; the
    parse never raises.
    """
    return F.when(text.rlike(_ISO_DATE), F.try_to_date(text, "yyyy-MM-dd"))


def month_name(d: Column) -> Column:
    """Full English month name, such as ``January``."""
    return F.date_format(d, "MMMM")


def day_name(d: Column) -> Column:
    """Full English weekday name, such as ``Tuesday``."""
    return F.date_format(d, "EEEE")


def week_label(d: Column) -> Column:
    """The Monday-to-Sunday week holding ``d``, as ``yyyy-MM-dd/yyyy-MM-dd``."""
    monday = F.trunc(d, "week")
    return F.concat_ws("/", monday.cast("string"), F.date_add(monday, 6).cast("string"))


def months_from(start: Column, end: Column) -> Column:
    """Whole calendar months from ``start`` to ``end`` (both first-of-month)."""
    return ((F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)).cast("int")


def month_label(period: str) -> str:
    """Column label of a first-of-month date: ``2024-10-01`` gives ``m_2024_10``."""
    return "m_" + period[:7].replace("-", "_")


def add_calendar(df: DataFrame, date_col: str = "date") -> DataFrame:
    """Add ``period, month, month_name, week, day_name`` from a DATE column."""
    d = F.col(date_col)
    return df.withColumns(
        {
            "period": F.trunc(d, "month"),
            "month": F.month(d).cast("int"),
            "month_name": month_name(d),
            "week": week_label(d),
            "day_name": day_name(d),
        }
    )
