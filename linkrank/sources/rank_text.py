"""Rank text output: ``title<sep>rank`` lines with no header or quoting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.formatting import double_text


def rank_lines(ranks: DataFrame, sep: str = " ") -> DataFrame:
    """title, line for each rank row; the rank is written as the JVM prints a double."""
    return ranks.select("title", F.concat(F.col("title"), F.lit(sep), double_text(F.col("rank"))).alias("line"))


def write_ranks(ranks: DataFrame, path: str, sep: str = " ", order: list | None = None) -> None:
    """Write rank lines in the given global order; fails if ``path`` already exists.

    The text writer neither quotes nor escapes, so titles with quotes or
    tabs are written as they are.  A global sort writes the part files in
    order, part 0 first.
    """
    lines = ranks.select("title", "rank", F.concat(F.col("title"), F.lit(sep), double_text(F.col("rank"))).alias("line"))
    if order:
        lines = lines.orderBy(*order)
    lines.select("line").write.mode("errorifexists").text(path)


def read_ranks(spark: SparkSession, path: str, sep: str = " ") -> DataFrame:
    """title, rank of written rank lines; the last separator of a line parts them."""
    line = spark.read.text(path, lineSep="\n")
    rank = F.substring_index("value", sep, -1)
    title = F.expr("left(value, length(value) - length(rank_text) - 1)")
    return line.select("value", rank.alias("rank_text")).select(title.alias("title"), F.col("rank_text").cast("double").alias("rank"))
