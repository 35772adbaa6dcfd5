"""White space around a text is removed as by replacing it at both ends, in time that its inner white space doesn't raise."""

from __future__ import annotations

from itertools import product

from pyspark.sql import functions as F

from linkrank.functions.text import strip_ws


def test_every_short_text_is_stripped_at_both_ends(spark):
    # Texts made up for the test, of white space, line separators and letters in every order.
    texts = ["".join(parts) for n in range(5) for parts in product("a\u00e9 \n\r\u0085\u2028", repeat=n)]
    rows = spark.createDataFrame([(text,) for text in [*texts, None]], "text string")
    replaced = F.regexp_replace("text", r"^\s+|\s+$", "")
    assert rows.where(~strip_ws(F.col("text")).eqNullSafe(replaced)).count() == 0


def test_texts_are_not_searched_for_white_space_at_every_character(spark):
    plan = spark.range(1).select(strip_ws(F.col("id").cast("string")))._jdf.queryExecution().optimizedPlan().toString()
    assert "regexp_extract" in plan
