"""Column expressions for texts, words and lines, shared by the text operators.

A word is a run of characters other than the space and the ASCII controls
tab to carriage return.  A null text counts as empty.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"


def text_of(column: str | Column) -> Column:
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def words_of(text: Column) -> Column:
    """Array of the words of a non-null text; empty if it has none."""
    trimmed = F.btrim(text, F.lit(SPACES))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE_RUN))


def emit_rows(df, keep: Column, columns: list[Column]):
    """The rows where ``keep`` holds, as ``columns``.

    A filter would be pushed below the projection that computes its
    input, and that work would be done twice; a generator stays above it.
    """
    return df.select(F.inline(F.when(keep, F.array(F.struct(*columns)))))
