"""Ranks brought up to date after a few pages changed, without ranking everything again.

The state keeps, for every page that is linked to, how many links it has
and its rank after each round ('hold' rule, repeated links as weight).  When
pages change their links, round k differs only for the pages that they
linked to or link to now, and for those linked by a page whose rank differs
after round k - 1.  Each round sends just these differences along the links
of the pages they come from; all other links are left alone.  Differences
spread with the rounds and stop where they are exactly zero.

The result equals a full ranking up to rounding (about 1e-15 a batch).
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.functions.text import without_self
from linkrank.operators.feed import merge_feed
from linkrank.operators.graph import drop_self_loops, explode_links
from linkrank.operators.rank import DAMPING, OFFSET, rank_history
from linkrank.plans.pipelines import page_numbers, snapshot
from linkrank.session import shuffle_partitions
from linkrank.sources.folders import stored


def _by_round(number: str, iterations: int) -> list[Column]:
    """A page's rank of each round, from one row a round with that ``number``."""
    return [F.max(F.when(F.col(number) == k, F.col("rank"))) for k in range(1, iterations + 1)]


def start_state(pages: DataFrame, iterations: int, path: str) -> DataFrame:
    """Rank the snapshot ``pages`` once in full and store the state below ``path``."""
    if iterations < 1:
        raise ValueError("iterations must be at least 1")
    links = explode_links(pages)
    rounds = rank_history(links, iterations, "hold", distinct=False)
    ranks = rounds.groupBy("title").agg(F.array(*_by_round("iteration", iterations)).alias("ranks"))
    linked = drop_self_loops(links).groupBy(F.col("dst").alias("title")).agg(F.count(F.lit(1)).alias("n_in"))
    return stored(linked.join(ranks, "title"), path)


def _after(round_number: int, n_in: Column, ranks: Column) -> Column:
    """What a page sends after a round: its rank, or 1 if it has none yet."""
    return F.when(n_in > 0, F.get(ranks, F.lit(round_number - 1))).otherwise(1.0) if round_number else F.lit(1.0)


def _pages(state: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """title, old and new links without self-links, changed, n_in, ranks: all that the rounds look up about a page.

    Partitioned and sorted by title, so that no round moves it again.
    """
    links = without_self(F.col("links"), F.col("title"))
    rows = before.select("title", links.alias("old")).unionByName(after.select("title", links.alias("new")), allowMissingColumns=True)
    placed = rows.unionByName(state, allowMissingColumns=True).repartition(shuffle_partitions(state.sparkSession), "title")
    pages = placed.groupBy("title").agg(*[F.first(c, ignorenulls=True).alias(c) for c in ("old", "new", "n_in", "ranks")])
    changed = ~F.col("old").eqNullSafe(F.col("new"))
    return pages.select("title", F.when(changed, F.col("old")).alias("old"), "new", changed.alias("changed"), F.coalesce("n_in", F.lit(0)).alias("n_in"), "ranks")


def _messages(pages: DataFrame, moved: DataFrame | None, k: int) -> DataFrame:
    """title, amount, added: what round ``k`` sends otherwise than before, summed by the page that it goes to."""
    sent_before = _after(k - 1, F.col("n_in"), F.col("ranks"))
    if moved is None:
        known = pages.withColumns({"sent_before": sent_before, "sent": sent_before})
    else:
        sent = F.when(F.col("now").isNull(), sent_before).otherwise(F.coalesce("rank", F.lit(1.0)))
        known = pages.join(moved.withColumnRenamed("n_in", "now").hint("merge"), "title", "left").withColumns({"sent_before": sent_before, "sent": sent})
    message = lambda links, amount, added: F.struct(
        F.col(links).alias("links"), F.try_divide(amount, F.size(links)).alias("amount"), F.lit(added).cast("bigint").alias("added")
    )
    sends = F.when(F.col("changed"), F.array(message("old", -F.col("sent_before"), -1), message("new", F.col("sent"), 1))).when(
        F.col("sent") != F.col("sent_before"), F.array(message("new", F.col("sent") - F.col("sent_before"), 0))
    )
    received = known.select(F.inline(sends)).select(F.explode("links").alias("title"), "amount", "added")
    return received.groupBy("title").agg(F.sum("amount").alias("amount"), F.sum("added").alias("added"))


def update_state(state: DataFrame, before: DataFrame, after: DataFrame, iterations: int, path: str) -> DataFrame:
    """The state once the snapshot ``before`` has become ``after``; intermediate tables go below ``path``.

    Only titles whose links differ count as changed, whatever else differs.
    Titles may be text or numbers.
    """
    pages = _pages(state, before, after).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        moved, rounds = None, []
        for k in range(1, iterations + 1):
            found = _messages(pages, moved, k).join(pages.select("title", "n_in", "ranks").hint("merge"), "title", "left")
            n_now = F.coalesce("n_in", F.lit(0)) + F.col("added")
            # A page that nobody linked to before starts from the offset.
            rank = F.when(n_now > 0, F.coalesce(F.get("ranks", F.lit(k - 1)), F.lit(OFFSET)) + DAMPING * F.col("amount"))
            moved = stored(found.select("title", n_now.alias("n_in"), rank.alias("rank")), f"{path}/round={k}")
            rounds.append(moved.select("title", F.col("n_in").alias("now"), F.lit(k).alias("round"), "rank"))
        every = reduce(DataFrame.unionByName, rounds)
        touched = every.groupBy("title").agg(F.max("now").alias("now"), F.array(*_by_round("round", iterations)).alias("found"))
        merged = pages.select("title", "n_in", "ranks").join(touched.hint("merge"), "title", "full")
        ranks = F.transform("found", lambda rank, k: F.coalesce(rank, F.get("ranks", k)))
        kept = F.coalesce("now", "n_in")
        updated = merged.select("title", kept.alias("n_in"), F.when(F.col("found").isNull(), F.col("ranks")).otherwise(ranks).alias("ranks"))
        return stored(updated.where(kept > 0), f"{path}/state")
    finally:
        pages.unpersist()


def final_ranks(state: DataFrame) -> DataFrame:
    """title, rank after the last round."""
    return state.select("title", F.element_at("ranks", -1).alias("rank"))


def ranks_through_feed(records: DataFrame, feed: DataFrame, iterations: int, path: str) -> DataFrame:
    """Rank the dump's latest snapshot, then bring the ranks up to date after each month of the feed.

    Returns title, rank as they stand after the last month.  Rounds know
    pages by number, which keeps what they send small.
    """
    before = stored(snapshot(records).withColumn("source", F.lit("dump")), f"{path}/snapshot")
    names, number = page_numbers(before.select("title", "links").unionByName(feed.select("title", "links")), f"{path}/names")
    numbered = lambda pages: pages.select(number("title").alias("title"), F.transform("links", lambda link: number(link)).alias("links"))
    state = start_state(numbered(before), iterations, f"{path}/start")
    month = F.date_format("received_at", "yyyy-MM")
    for row in feed.select(month.alias("month")).distinct().orderBy("month").collect():
        folder = f"{path}/month={row['month']}"
        after = stored(merge_feed(before, feed.where(month == row["month"])), f"{folder}/snapshot")
        state = update_state(state, numbered(before), numbered(after), iterations, f"{folder}/ranks")
        before = after
    return final_ranks(state.withColumnRenamed("title", "number").join(names, "number"))
