"""Global orderings and top-k reports over rank tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrank.session import fresh_path


def rank_order(by: str) -> list[Column]:
    """Sort keys: by rank descending then title, or by title in byte order."""
    if by == "rank":
        return [F.desc("rank"), F.asc("title")]
    if by == "title":
        return [F.asc("title")]
    raise ValueError("order ranks by 'rank' or 'title'")


def order_ranks(ranks: DataFrame, by: str = "rank") -> DataFrame:
    """Put a rank table in a global order (a range-partitioned sort)."""
    return ranks.orderBy(*rank_order(by))


def with_position(df: DataFrame, keys: list[Column]) -> DataFrame:
    """Add pos, the 1-based position in a global order, without a single-task window.

    The frame is range-sorted once and stored with each row's partition and
    place, because another sort of the same rows may cut them elsewhere.
    Offsets come from one count per stored partition.
    """
    spark, path = df.sparkSession, fresh_path(df.sparkSession, "positions")
    row = F.struct(*[df[c] for c in df.columns]).alias("row")
    placed = df.orderBy(*keys).select(
        row, F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("place")
    )
    placed.write.parquet(path)
    stored = spark.read.schema(placed.schema).parquet(path)
    counts = stored.groupBy("part").agg(F.count(F.lit(1)).alias("n"), F.min("place").alias("first"))
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select("part", (F.coalesce(before, F.lit(0)) - F.col("first") + 1).alias("shift"))
    # One row for each partition of the sort.
    return stored.join(F.broadcast(offsets), "part").select((F.col("place") + F.col("shift")).alias("pos"), "row.*")


def top_k(df: DataFrame, k: int, keys: list[Column]) -> DataFrame:
    """The first k rows in the given order, with pos = 1..k.

    A limit over a sort plans as a take-ordered: each task keeps its own
    top k and only k rows per task meet in the end, so no task or the
    driver ever holds more than k rows per input partition.
    """
    if k < 0:
        raise ValueError("k must be >= 0")
    top = df.orderBy(*keys).limit(k)
    w = Window.orderBy(*keys)
    return top.select(F.row_number().over(w).cast("bigint").alias("pos"), *df.columns)


def top_k_per_group(df: DataFrame, group: str, k: int, keys: list[Column], salts: int = 64) -> DataFrame:
    """The first k rows of each group in the given order, with pos within the group.

    Two rounds of ranking: first within (group, salt) slices, where the salt
    spreads a group holding a large share of all rows over many tasks, and
    then within each group over at most ``salts * k`` survivors.
    """
    if k < 0:
        raise ValueError("k must be >= 0")
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(salts))
    w_slice = Window.partitionBy(group, "_salt").orderBy(*keys)
    survivors = (
        df.withColumn("_salt", salt)
        .withColumn("_p", F.row_number().over(w_slice))
        .where(F.col("_p") <= k)
        .drop("_salt", "_p")
    )
    w = Window.partitionBy(group).orderBy(*keys)
    return survivors.select("*", F.row_number().over(w).cast("bigint").alias("pos")).where(
        F.col("pos") <= k
    )
