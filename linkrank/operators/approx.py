"""Approximate reports: sketches that merge map-side and never gather a group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch; 0.01 keeps a
# month's estimate well inside a 5% error band.
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: rank error at most 1/accuracy of N.
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.5, 0.9, 0.99, 0.999)


def approx_distinct_targets(revisions: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per month of written day: estimated distinct link values (HyperLogLog++)."""
    dated = revisions.where(F.col("rev_date").isNotNull())
    months = dated.select(F.trunc("rev_date", "month").alias("month"), F.explode_outer("links").alias("dst"))
    return months.groupBy("month").agg(F.approx_count_distinct("dst", rsd).cast("bigint").alias("n_targets"))


def approx_rank_quantiles(ranks: DataFrame, probabilities=QUANTILES, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Quantiles of a rank table from a mergeable percentile sketch; no rows if empty."""
    probs = [float(p) for p in probabilities]
    est = ranks.agg(
        F.percentile_approx("rank", probs, accuracy).alias("_q"), F.count(F.lit(1)).alias("_n")
    ).where(F.col("_n") > 0)
    pairs = F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("p"), F.col("_q").alias("rank"))
    return est.select(F.explode(pairs).alias("_pq")).select(
        F.col("_pq.p").alias("p"), F.col("_pq.rank").alias("rank")
    )


def approx_heavy_targets(mentions: DataFrame, share: float = 0.01) -> DataFrame:
    """Titles with at least ``share`` of all link mentions, with their counts.

    The counts are exact here: a two-level aggregation (map-side partial
    counts, then a sum per title) is already the mergeable summary, and it
    meets every error bound.  The threshold uses the global total.
    """
    counts = mentions.groupBy(F.col("dst").alias("title")).agg(F.count(F.lit(1)).alias("n_mentions"))
    total = mentions.agg(F.count(F.lit(1)).alias("_total")).withColumn("_one", F.lit(1))
    # The total is one global row, so broadcasting it is bounded.
    return (
        counts.withColumn("_one", F.lit(1))
        .join(F.broadcast(total), "_one")
        .where(F.col("n_mentions") >= F.lit(share) * F.col("_total"))
        .select("title", "n_mentions")
    )
