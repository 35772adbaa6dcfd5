"""How many links lead from one article to every other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.graph import clean_edge_list, explode_links


def link_distances(snapshot: DataFrame, start: str, path: str) -> DataFrame:
    """title, distance: the fewest links from ``start`` to each snapshot title; null if none lead there.

    Each round follows the links of the articles found in the round
    before, so every link is followed once.  Rounds are written below
    ``path``, which must be new; the loop ends when a round finds nothing.
    """
    spark = snapshot.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{path}/{name}")
        return spark.read.schema(df.schema).parquet(f"{path}/{name}")

    titles = stored(snapshot.select("title"), "titles")
    links = clean_edge_list(explode_links(snapshot)).join(titles.withColumnRenamed("title", "dst"), "dst", "left_semi")
    links = stored(links.select("src", "dst"), "links")
    found = titles.where(F.col("title") == start).select("title", F.lit(0).cast("bigint").alias("distance"))
    newest, rounds = stored(found, "round=0"), 0
    seen = newest
    while not newest.isEmpty():
        rounds += 1
        reached = newest.select(F.col("title").alias("src")).join(links, "src").select(F.col("dst").alias("title")).distinct()
        new = reached.join(seen, "title", "left_anti").withColumn("distance", F.lit(rounds).cast("bigint"))
        newest = stored(new, f"round={rounds}")
        seen = spark.read.schema(found.schema).parquet(*[f"{path}/round={n}" for n in range(rounds + 1)])
    return titles.join(seen, "title", "left").select("title", "distance")
