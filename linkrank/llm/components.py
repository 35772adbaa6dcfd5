"""Connected components of a link table, by repeated contraction.

Each round points every node at its smallest neighbour, follows the
pointers to their roots, and replaces both ends of every link by those
roots.  Pointers always lead to smaller ids, so they never form a circle,
and the links shrink each round.  Every round is written to the shared
folder, which cuts the plan and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.session import fresh_path


def _saved(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _roots(parents: DataFrame, folder: str) -> DataFrame:
    """Follow node -> root pointers until every root points nowhere."""
    step = 0
    while True:
        up = parents.select(F.col("node").alias("root"), F.col("root").alias("above"))
        jumped = parents.join(up, "root", "left")
        if jumped.where(F.col("above").isNotNull()).isEmpty():
            return parents
        parents = _saved(jumped.select("node", F.coalesce("above", "root").alias("root")), f"{folder}-jump{step}")
        step += 1


def connected_components(links: DataFrame) -> DataFrame:
    """node, root for every linked node; root is the smallest id reachable from it.

    ``links`` has two columns of one comparable type, in any direction;
    self-links, repeated links and null ends have no effect.  Nodes
    without a link to another node have no row.
    """
    spark = links.sparkSession
    folder = fresh_path(spark, "components")
    a, b = (links[c] for c in links.columns[:2])
    edges = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where(a.isNotNull() & b.isNotNull() & (a != b))
    edges = _saved(edges.distinct(), f"{folder}/edges0")
    found = None
    step = 0
    while not edges.isEmpty():
        parents = _saved(
            edges.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("root")), f"{folder}/parents{step}"
        )
        roots = _roots(parents, f"{folder}/roots{step}")
        high = roots.select(F.col("node").alias("high"), F.col("root").alias("high_root"))
        low = roots.select(F.col("node").alias("low"), F.col("root").alias("low_root"))
        moved = edges.join(high, "high").join(low, "low", "left")
        left, right = F.col("high_root"), F.coalesce("low_root", "low")
        edges = _saved(
            moved.where(left != right).select(F.greatest(left, right).alias("high"), F.least(left, right).alias("low")).distinct(),
            f"{folder}/edges{step + 1}",
        )
        if found is None:
            found = roots
        else:
            later = roots.select(F.col("node").alias("root"), F.col("root").alias("above"))
            moved_on = found.join(later, "root", "left").select("node", F.coalesce("above", "root").alias("root"))
            # A root of an earlier round that moved now has a row of its own.
            found = moved_on.unionByName(roots.join(found.select("node"), "node", "left_anti"))
            found = _saved(found, f"{folder}/found{step}")
        step += 1
    if found is None:
        return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))
    return found
