"""Ranking pipelines from raw dump records (or link lists) to ordered outputs.

Two rankings are built in:

* ``rank_as_of`` - the graph as it stood before a day, repeated links
  counted once, unranked linkers contributing nothing ("drop"), output
  by rank descending as ``title rank`` lines;
* ``rank_latest`` - the graph of the latest revisions whatever their date,
  every mention counted as weight, unranked linkers held at 1.0 ("hold"),
  output by title as ``title<TAB>rank`` lines.

Families of rankings (many cutoff days, many requests, both policies) run
as one keyed loop: every graph is tagged with its key, the keyed edges are
partitioned together and each round is one job for all of them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.operators.graph import explode_links
from linkrank.operators.ordering import order_ranks, rank_order
from linkrank.operators.rank import RoundRule, iterate_ranks, link_ranks, rank_graph
from linkrank.operators.revisions import (
    accepted_of,
    latest_per_cutoff,
    latest_revisions,
    parse_revisions,
    rejected_of,
    revisions_before,
    to_cutoff,
    typed_records,
)
from linkrank.session import fresh_path
from linkrank.sources.folders import stored
from linkrank.sources.link_lists import link_list_rejects, read_link_lists, write_link_lists
from linkrank.sources.rank_text import write_ranks


def snapshot(records: DataFrame, cutoff: dt.date | str | None = None) -> DataFrame:
    """Latest revision per title, as of a cutoff day (dated revisions only) or overall.

    Copies of a record position cannot change the pick, so the parse
    skips its de-duplication shuffle here.
    """
    if cutoff is None:
        return latest_revisions(parse_revisions(records, require_date=False, dedupe=False))
    revs = parse_revisions(records, require_date=True, dedupe=False)
    return latest_revisions(revisions_before(revs, cutoff))


def parse_for_outputs(records: DataFrame, require_date: bool, quarantine_path: str | None) -> DataFrame:
    """Accepted revisions; rejected records go to ``quarantine_path`` with their reasons.

    With a quarantine, the dump is parsed once into a stored table that both draw from.
    """
    if not quarantine_path:
        return parse_revisions(records, require_date, dedupe=False)
    typed = stored(typed_records(records, require_date), fresh_path(records.sparkSession, "typed"))
    rejected_of(typed).write.parquet(quarantine_path)
    return accepted_of(typed, dedupe=False)


def rank_as_of(
    records: DataFrame,
    cutoff: dt.date | str,
    iterations: int = 10,
    output_path: str | None = None,
    quarantine_path: str | None = None,
    state_dir: str | None = None,
) -> DataFrame:
    """Ranks of the simple link graph before ``cutoff``, by rank descending then title."""
    day = to_cutoff(cutoff)
    revs = parse_for_outputs(records, True, quarantine_path)
    snap = latest_revisions(revisions_before(revs, day))
    ranks = link_ranks(explode_links(snap), iterations, "drop", distinct=True, state_dir=state_dir)
    if output_path:
        write_ranks(ranks, output_path, " ", rank_order("rank"))
    return order_ranks(ranks, "rank")


def rank_latest(
    records: DataFrame,
    iterations: int = 10,
    output_path: str | None = None,
    quarantine_path: str | None = None,
    link_list_path: str | None = None,
    rounds_dir: str | None = None,
) -> DataFrame:
    """Ranks of the latest graph with repeated links as weight, ordered by title.

    Each finished round's ranks are kept in ``rounds_dir/iteration=<k>``.
    """
    if iterations < 0:
        raise ValueError("iterations must be >= 0")
    snap = latest_revisions(parse_for_outputs(records, False, quarantine_path))
    if link_list_path:
        snap = stored(snap, fresh_path(records.sparkSession, "snapshot"))
        write_link_lists(snap, link_list_path)
    graph = rank_graph(explode_links(snap), distinct=False)
    # Every round is kept only when the caller asks for the rounds.
    run = iterate_ranks(graph, iterations, "hold", save_every=1 if rounds_dir else 5, state_dir=rounds_dir)
    ranks = run.state(records.sparkSession)
    if output_path:
        write_ranks(ranks, output_path, "\t", rank_order("title"))
    return order_ranks(ranks, "title")


def rank_from_link_lists(
    lines: DataFrame,
    iterations: int = 10,
    output_path: str | None = None,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Ranks from link-list lines: latest line per title (highest id, then line_no), 'hold'."""
    if quarantine_path:
        link_list_rejects(lines).write.parquet(quarantine_path)
    rows = read_link_lists(lines)
    best = rows.groupBy("title").agg(F.max(F.struct("rev_id", "line_no", "links")).alias("_b"))
    snap = best.select("title", F.col("_b.links").alias("links"))
    ranks = link_ranks(explode_links(snap), iterations, "hold", distinct=False)
    if output_path:
        write_ranks(ranks, output_path, "\t", rank_order("title"))
    return order_ranks(ranks, "title")


def month_starts(start: dt.date, end: dt.date) -> list[dt.date]:
    """First days of months c with start <= c <= end."""
    days, y, m = [], start.year, start.month
    c = dt.date(y, m, 1)
    if c < start:
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
        c = dt.date(y, m, 1)
    while c <= end:
        days.append(c)
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
        c = dt.date(y, m, 1)
    return days


def page_numbers(pages: DataFrame, path: str) -> tuple[DataFrame, Callable[[str | Column], Column]]:
    """number, title of all titles and links of ``pages``, and what gives the number of a column's titles.

    Numbers are hashes of the titles.  Should two titles share one, all are
    hashed anew in another way, so that no two pages are taken for one.
    """
    titles = stored(pages.select(F.explode(F.concat(F.array("title"), "links")).alias("title")).distinct(), path)
    n_titles, salt = titles.count(), 0
    while True:
        number = lambda title, salt=salt: F.when(F.isnotnull(title), title_hash(title, salt))
        names = titles.select(number("title").alias("number"), "title")
        if names.select("number").distinct().count() == n_titles:
            return names, number
        salt += 1


def title_hash(title: str | Column, salt: int) -> Column:
    return F.xxhash64(title, F.lit(salt))


def ranks_at_cutoffs(records: DataFrame, cutoffs: list[dt.date], iterations: int = 10) -> DataFrame:
    """rank_as_of for several cutoff days at once: (cutoff, title, rank).

    The snapshots of all days come from one pass over the revisions (see
    :func:`latest_per_cutoff`) and all graphs iterate in one keyed loop.
    The loop knows pages by number, which keeps the shuffles of its rounds small.
    """
    spark = records.sparkSession
    days = sorted({to_cutoff(c) for c in cutoffs})
    revs = parse_revisions(records, require_date=True, dedupe=False)
    snaps = latest_per_cutoff(revs, [(d, d) for d in days], "cutoff", "date")
    folder = fresh_path(spark, "cutoffs")
    snaps = stored(snaps.select("cutoff", "title", "links"), f"{folder}/snapshots")
    names, number = page_numbers(snaps, f"{folder}/names")
    edges = snaps.select("cutoff", F.col("title").alias("src"), F.explode("links").alias("dst"))
    graph = rank_graph(edges.select("cutoff", number("src").alias("src"), number("dst").alias("dst")), distinct=True, keys=["cutoff"])
    run = iterate_ranks(graph, iterations, "drop", keys=["cutoff"])
    ranks = run.state(spark).withColumnRenamed("title", "number")
    return ranks.join(names, "number").select("cutoff", "title", "rank")


def rank_change_between_dates(
    records: DataFrame, a: dt.date | str, b: dt.date | str, iterations: int = 10
) -> DataFrame:
    """Each page's rank before day a and before day b, and the change."""
    day_a, day_b = to_cutoff(a), to_cutoff(b)
    if not day_a < day_b:
        raise ValueError("cutoffs must satisfy a < b")
    both = ranks_at_cutoffs(records, [day_a, day_b], iterations)
    wide = both.groupBy("title").agg(
        F.max(F.when(F.col("cutoff") == F.lit(day_a), F.col("rank"))).alias("rank_a"),
        F.max(F.when(F.col("cutoff") == F.lit(day_b), F.col("rank"))).alias("rank_b"),
    )
    return wide.select("title", "rank_a", "rank_b", (F.col("rank_b") - F.col("rank_a")).alias("delta"))


def policy_comparison(records: DataFrame, iterations: int = 10) -> DataFrame:
    """Ranks of the latest snapshot under both rules, side by side.

    rank_drop: repeats collapsed, unranked linkers add nothing; rank_hold:
    repeats as weight, unranked linkers held at 1.0.  Both graphs run in
    one keyed loop over the one snapshot.
    """
    snap = snapshot(records)
    edges = explode_links(snap)
    policies = F.explode(F.array(F.lit("drop"), F.lit("hold"))).alias("policy")
    tagged = edges.select(policies, "src", "dst").withColumn("_distinct", F.col("policy") == "drop")
    graph = rank_graph(tagged, distinct="_distinct", keys=["policy"])
    params = records.sparkSession.createDataFrame([("drop",), ("hold",)], "policy string").withColumn(
        "unranked", F.col("policy")
    )
    run = iterate_ranks(graph, iterations, RoundRule("unranked"), keys=["policy"], params=params)
    ranks = run.state(records.sparkSession)
    wide = ranks.groupBy("title").agg(
        F.max(F.when(F.col("policy") == "drop", F.col("rank"))).alias("rank_drop"),
        F.max(F.when(F.col("policy") == "hold", F.col("rank"))).alias("rank_hold"),
    )
    return wide.select("title", "rank_drop", "rank_hold", (F.col("rank_hold") - F.col("rank_drop")).alias("diff"))


def link_diff_between_dates(records: DataFrame, a: dt.date | str, b: dt.date | str) -> DataFrame:
    """Distinct non-self links present in exactly one of the snapshots before a and b."""
    day_a, day_b = to_cutoff(a), to_cutoff(b)
    if not day_a < day_b:
        raise ValueError("cutoffs must satisfy a < b")
    revs = parse_revisions(records, require_date=True, dedupe=False)
    snaps = latest_per_cutoff(revs, [(day_a, day_a), (day_b, day_b)], "cutoff", "date")
    edges = (
        snaps.select("cutoff", F.col("title").alias("src"), F.explode("links").alias("dst"))
        .where(F.col("src") != F.col("dst"))
        .groupBy("src", "dst")
        .agg(
            F.max(F.col("cutoff") == F.lit(day_a)).alias("_in_a"),
            F.max(F.col("cutoff") == F.lit(day_b)).alias("_in_b"),
        )
    )
    change = F.when(F.col("_in_b") & ~F.col("_in_a"), F.lit("added")).when(
        F.col("_in_a") & ~F.col("_in_b"), F.lit("removed")
    )
    return edges.select("src", "dst", change.alias("change")).where(F.col("change").isNotNull())
