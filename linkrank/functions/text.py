"""Text expressions for the dump's fixed layout.

Tokens are maximal runs of non-white-space characters, so doubled spaces,
tabs, carriage returns and trailing white space never produce empty tokens.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token: a maximal run of characters other than space, tab, \n, \r, \f, \v.
TOKEN_PATTERN = r"\S+"
# An optionally signed decimal integer; range is checked by the cast.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def strip_ws(c: Column) -> Column:
    """Remove surrounding white space (spaces, tabs, line ends).

    A text that ends with one of the separators U+0085, U+2028 and U+2029
    keeps it, and loses the white space before it.
    """
    separated = c.endswith("\u0085") | c.endswith("\u2028") | c.endswith("\u2029")
    # One match finds both ends of a text.  Replacing the white space at its end tries every gap between its words.
    return F.when(separated, F.regexp_replace(c, r"^\s+|\s+$", "")).otherwise(F.regexp_extract(c, r"(?s)^\s*(.*\S)?", 1))


def tokens(c: Column) -> Column:
    """Split text at any white space, dropping empty tokens; null stays null."""
    return F.regexp_extract_all(c, F.lit(TOKEN_PATTERN), 0)


def parse_int64(c: Column) -> Column:
    """An optionally signed decimal integer that fits 64 bits, else null."""
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("bigint"))


def lines(c: Column) -> Column:
    """Split a record into its lines at '\\n' (a trailing '\\r' stays on the line)."""
    return F.split(c, "\n")


def without_self(links: Column, title: Column) -> Column:
    """The links of a row other than its own title, order and repeats kept."""
    return F.filter(links, lambda x: x != title)
