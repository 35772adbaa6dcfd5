"""Alphabetical shard numbers from a title's first character."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def alpha_shard(title: Column, n: int) -> Column:
    """Shard of a title among ``n >= 2`` alphabetical shards.

    With c the lower-cased first character, the ASCII letters a..z spread
    over shards 0..n-2 as floor((n - 2) * (c - 'a') / 25); any other first
    character (digit, punctuation, accented or non-Latin letter) goes to n - 1.
    """
    if n < 2:
        raise ValueError("alpha shards need n >= 2")
    first = F.lower(F.substring(title, 1, 1))
    letter = first.rlike("^[a-z]$")
    code = F.ascii(first) - F.lit(ord("a"))
    return F.when(letter, F.floor(F.lit(n - 2) * code / F.lit(25)).cast("int")).otherwise(
        F.lit(n - 1)
    )
