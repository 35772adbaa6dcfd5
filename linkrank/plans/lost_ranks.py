"""Pages that fall out of an as-of ranking, and when."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.graph import clean_edge_list, explode_links
from linkrank.sources.folders import stored


def lost_ranks(snapshot: DataFrame, path: str) -> DataFrame:
    """title, last_round: the last round after which a page is ranked under the 'drop' rule.

    A page stays ranked as long as some page that links to it was ranked the
    round before.  So pages without links to them go first, and each round
    takes those whose last ranked linker went the round before.  last_round
    is 0 for a page that only has its starting rank and null for an article
    without any link; pages that keep a rank for ever have no row.  Each link
    is followed once.  Intermediate tables go below ``path``, which must be new.
    """
    links = stored(clean_edge_list(explode_links(snapshot)), f"{path}/links")
    # How many ranked pages still link to each page.
    waiting = stored(links.groupBy(F.col("dst").alias("title")).agg(F.count(F.lit(1)).alias("n")), f"{path}/waiting=0")
    sources = links.select(F.col("src").alias("title")).distinct()
    unlinked = snapshot.select("title").join(sources, "title", "left_anti").join(waiting, "title", "left_anti")
    every = stored(unlinked.select("title", F.lit(None).cast("bigint").alias("last_round")), f"{path}/unlinked")
    lost, number = stored(sources.join(waiting, "title", "left_anti"), f"{path}/lost=0"), 0
    while not lost.isEmpty():
        every = every.unionByName(lost.select("title", F.lit(number).cast("bigint").alias("last_round")))
        gone = links.join(lost.withColumnRenamed("title", "src"), "src", "left_semi").groupBy(F.col("dst").alias("title")).agg(F.count(F.lit(1)).alias("gone"))
        number += 1
        left = stored(waiting.join(gone, "title", "left").select("title", (F.col("n") - F.coalesce("gone", F.lit(0))).alias("n")), f"{path}/left={number}")
        lost, waiting = stored(left.where("n = 0").select("title"), f"{path}/lost={number}"), left.where("n > 0")
    return every
