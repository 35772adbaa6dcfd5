"""Edits that put an article's links back to an earlier state."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.operators.ordering import with_position
from linkrank.operators.revisions import latest_revisions

#: Revisions of one title and state that are looked through together.
SPAN = 1 << 16


def reverted_edits(revisions: DataFrame) -> DataFrame:
    """title, rev_id, restored_rev_id, n_undone, n_links for every revert.

    A revision is a revert if its links, with order and repeats, differ from
    those of the title's revision before it by rev_id, but equal those of an
    earlier one; the latest such is restored.

    Revisions are numbered in one global order by title and rev_id, so a title
    with very many revisions is spread over tasks.  Its revisions meet their
    neighbours by these numbers, and earlier copies of a state are looked up
    within spans of numbers, with the last copy of all spans before.
    """
    one = latest_revisions(revisions.select("title", "rev_id", "ts_text", "rev_date", "links", F.col("rev_id").alias("id")), keys=["id"])
    # Link targets hold no white space, so the joined text tells lists apart.
    narrow = one.select("title", "rev_id", F.sha2(F.array_join("links", " "), 256).alias("state"), F.size("links").cast("bigint").alias("n_links"))
    placed = with_position(narrow, [F.asc("title"), F.asc("rev_id")])
    next_to = placed.select((F.col("pos") + 1).alias("pos"), F.col("title").alias("title_before"), F.col("state").alias("state_before"))
    compared = placed.join(next_to, "pos", "left").select(
        "*", (F.col("title") == F.col("title_before")).alias("follows"), F.floor(F.col("pos") / SPAN).alias("span")
    )
    within = Window.partitionBy("title", "state", "span").orderBy("pos").rowsBetween(Window.unboundedPreceding, -1)
    copy = F.struct("pos", "rev_id")
    near = compared.select("*", F.max(copy).over(within).alias("near"))
    spans = compared.groupBy("title", "state", "span").agg(F.max(copy).alias("last"))
    before = Window.partitionBy("title", "state").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    far = spans.select("title", "state", "span", F.max("last").over(before).alias("far"))
    changes = near.where(F.col("follows") & (F.col("state") != F.col("state_before")))
    restored = changes.join(far, ["title", "state", "span"]).withColumn("restored", F.coalesce("near", "far")).where("restored is not null")
    return restored.select(
        "title",
        "rev_id",
        F.col("restored.rev_id").alias("restored_rev_id"),
        (F.col("pos") - F.col("restored.pos") - 1).alias("n_undone"),
        "n_links",
    )
