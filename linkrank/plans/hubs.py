"""Hubs and authorities: pages that link to good pages, and pages that good hubs link to."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.graph import clean_edge_list
from linkrank.sources.folders import stored

#: Scores are stored and brought back to a sum of 1 after so many rounds.
SAVE_EVERY = 5


def _normalised(scores: DataFrame, path: str) -> DataFrame:
    """The scores over their sum, stored below ``path``."""
    raw = stored(scores, f"{path}-raw")
    total = raw.agg(F.sum("score")).first()[0] or 1.0
    return stored(raw.select("title", (F.col("score") / total).alias("score")), path)


def hubs_and_authorities(edges: DataFrame, path: str, iterations: int = 20, tolerance: float | None = None) -> DataFrame:
    """title, hub, authority for every page with a link in or out; each column sums to 1.

    Every page with links starts as a hub of score 1.  Each round gives a
    page the sum of its linkers' hub scores as authority, and then the sum of
    its targets' authorities as hub.  With a ``tolerance``, rounds end early
    once no hub score moves by more than that.  Scores differ by a common
    factor until they are normalised, so that is only done when they are stored.
    Repeated links and self-links don't count.  ``path`` must be new.
    """
    if iterations < 1:
        raise ValueError("iterations must be at least 1")
    links = clean_edge_list(edges).persist(StorageLevel.MEMORY_AND_DISK)
    save_every = SAVE_EVERY if tolerance is None else 1
    sums = lambda scores, at, to: (
        links.join(scores.withColumnRenamed("title", at), at).groupBy(F.col(to).alias("title")).agg(F.sum("score").alias("score"))
    )
    try:
        hubs = last = links.select(F.col("src").alias("title")).distinct().withColumn("score", F.lit(1.0))
        for k in range(1, iterations + 1):
            authorities = sums(hubs, "src", "dst")
            if k == iterations or k % save_every == 0:
                authorities = _normalised(authorities, f"{path}/authorities={k}")
                hubs = _normalised(sums(authorities, "dst", "src"), f"{path}/hubs={k}")
                if tolerance is not None:
                    moved = hubs.join(last.withColumnRenamed("score", "before"), "title").agg(F.max(F.abs(F.col("score") - F.col("before")))).first()[0]
                    last = hubs
                    if moved is None or moved <= tolerance:
                        break
            else:
                hubs = sums(authorities, "dst", "src")
    finally:
        links.unpersist()
    both = hubs.withColumnRenamed("score", "hub").join(authorities.withColumnRenamed("score", "authority"), "title", "full")
    return both.select("title", F.coalesce("hub", F.lit(0.0)).alias("hub"), F.coalesce("authority", F.lit(0.0)).alias("authority"))
