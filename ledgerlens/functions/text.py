"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters: tab, line feed, vertical tab, form
# feed, carriage return, space, next line, no-break space, ogham space mark,
# en quad through hair space, line and paragraph separators, narrow no-break
# space, medium mathematical space and ideographic space. Java's regex
# engine and RE2 both read this class the same way.
WHITE_SPACE_CLASS = (
    "[\\t\\n\\x0B\\f\\r \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)

# The same characters as one string, for ``btrim``.
WHITE_SPACE_CHARS = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space, Unicode included.

    Spark's ``trim`` removes only the space character; ledger exports also
    pad with tabs, newlines and no-break spaces. ``btrim`` with the set of
    white-space characters scans only the ends of the string, with no regex.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.btrim(c, F.lit(WHITE_SPACE_CHARS))


def blank_to_null(c: Column | str) -> Column:
    """Null for a value that is empty once stripped, else the stripped value."""
    s = strip_ws(c)
    return F.when(s != "", s)
