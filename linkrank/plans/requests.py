"""Ranking requests: many runs in one keyed loop, saved states and resumption.

A request row names a cutoff (or none), a round count, the unranked
policy, whether repeated links collapse, damping, offset and how often
to save the rank state.  The request table is a small control table (one
row per run), joined to the revisions of its cutoff day; its rule travels
with the edges.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from linkrank.operators.graph import in_links
from linkrank.operators.ordering import with_position
from linkrank.operators.rank import (
    RoundRule,
    contributions_drop,
    contributions_hold,
    damped_ranks,
    iterate_ranks,
    rank_graph,
    rank_round,
    starting_ranks,
)
from linkrank.operators.revisions import latest_per_cutoff, parse_revisions
from linkrank.plans.pipelines import page_numbers
from linkrank.session import fresh_path
from linkrank.sources.folders import stored

#: What a run's graph carries on every edge, so that the rounds need no request table.
CARRIED = ["unranked", "damping", "offset", "iterations"]
#: Rounds between saved states where no request asks for one.
SAVE_EVERY = 5


def _by_day(runs: DataFrame) -> DataFrame:
    """``runs`` with the day of their snapshot; a key cannot be null, so one without cutoff goes by an empty text."""
    return runs.withColumn("day", F.coalesce(F.col("cutoff").cast("string"), F.lit("")))


def day_snapshots(records: DataFrame, runs: DataFrame) -> DataFrame:
    """day, title, links of the snapshots that ``runs`` ask for, each once and all in one pass.

    A run without cutoff sees every accepted revision, dates or not; a run
    with one sees dated revisions written before it.
    """
    days = [r["cutoff"] for r in runs.select("cutoff").distinct().collect()]
    revs = parse_revisions(records, require_date=False, dedupe=False)
    return latest_per_cutoff(revs, [("" if d is None else str(d), d) for d in days], "day").select("day", "title", "links")


def run_snapshots(records: DataFrame, runs: DataFrame) -> DataFrame:
    """The columns of ``runs`` with title and links of each request's graph."""
    return day_snapshots(records, runs).join(_by_day(runs), "day").drop("day")


def run_edges(records: DataFrame, runs: DataFrame) -> DataFrame:
    """(run_id, src, dst, distinct_links, ...) mentions of every request's snapshot."""
    snaps = run_snapshots(records, runs.select("run_id", "cutoff", "distinct_links", *CARRIED))
    return snaps.select("run_id", F.col("title").alias("src"), F.explode("links").alias("dst"), "distinct_links", *CARRIED)


def run_graph(records: DataFrame, runs: DataFrame) -> DataFrame:
    return rank_graph(run_edges(records, runs), distinct="distinct_links", keys=["run_id"], carry=CARRIED)


def _save_due(runs: list[Row], folder: str | None):
    every = {r["run_id"]: max(int(r["checkpoint_every"] or 1), 1) for r in runs}
    rounds = {r["run_id"]: int(r["iterations"]) for r in runs}

    def on_round(k: int, state: DataFrame | None) -> bool:
        due = [rid for rid, e in every.items() if k % e == 0 and k <= rounds[rid]]
        if state is None:
            return bool(due) and folder is not None
        if due and folder is not None:
            state.where(F.col("run_id").isin(due)).write.partitionBy("run_id").parquet(f"{folder}/iteration={k}")
        return bool(due)

    return on_round


def run_rank_requests(records: DataFrame, runs: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Final ranks of every request: (run_id, title, rank).

    All requests iterate together, and a run leaves the loop after its own
    last round.  The loop knows runs and pages by number, which makes its
    joins and sums cheap.  A run's state is written with names after each
    round that it wants saved and after its last, under
    ``output_dir/checkpoints/iteration=<k>``.  Its final ranks are its rows
    of its last round; they are also written under
    ``output_dir/ranks/run_id=<id>``.  Rounds are all the driver counts,
    so there may be any number of requests.
    """
    spark = records.sparkSession
    work = fresh_path(spark, "requests")
    states = f"{output_dir or work}/checkpoints"
    schema = "run_id string, title string, rank double"
    every = F.greatest(F.coalesce("checkpoint_every", F.lit(1)), F.lit(1)).alias("every")
    plans = [(r["every"], r["iterations"]) for r in runs.select(every, "iterations").distinct().collect()]
    if not plans:
        return spark.createDataFrame([], schema)
    asked = _by_day(with_position(runs.select("run_id", "cutoff", "distinct_links", every, *CARRIED), [F.asc("run_id")]))
    # Runs that differ in their rounds alone have the same ranks, so they share a number and a graph.
    alike = Window.partitionBy("day", "distinct_links", "unranked", "damping", "offset")
    asked = asked.withColumns({"run": F.min("pos").over(alike), "most": F.max("iterations").over(alike)})
    asked = stored(asked, f"{work}/runs")
    ranked = asked.select("day", "run", "distinct_links", "unranked", "damping", "offset", F.col("most").alias("iterations")).distinct()
    snaps = stored(day_snapshots(records, runs), f"{work}/snapshots")
    names, number = page_numbers(snaps, f"{work}/names")
    mentions = snaps.select("day", F.col("title").alias("src"), F.explode("links").alias("dst"))
    edges = mentions.select("day", number("src").alias("src"), number("dst").alias("dst")).join(ranked, "day")
    graph = rank_graph(edges, distinct="distinct_links", keys=["run"], carry=CARRIED).persist(StorageLevel.MEMORY_AND_DISK)
    rule = RoundRule("unranked", "damping", "offset")
    try:
        ranks = starting_ranks(graph, ["run"])
        for k in range(max(n for _, n in plans) + 1):
            if k:
                ranks = rank_round(graph.where(F.col("iterations") >= k), ranks, rule, ["run"])
            due = any(k == n or (0 < k < n and k % every == 0) for every, n in plans)
            if due or k % SAVE_EVERY == 0:
                ranks = stored(ranks.select("run", "title", "rank"), f"{work}/rounds/iteration={k}")
            if due:
                wanted = asked.where((F.col("iterations") == k) | ((F.col("iterations") > k) & (F.lit(k) > 0) & (F.lit(k) % F.col("every") == 0)))
                named = ranks.join(wanted.select("run", "run_id"), "run").withColumnRenamed("title", "number").join(names, "number")
                named.select("run_id", "title", "rank").write.parquet(f"{states}/iteration={k}")
    finally:
        graph.unpersist()
    saved = spark.read.schema(f"{schema}, iteration int").parquet(states)
    last = runs.select("run_id", F.col("iterations").alias("iteration"))
    final = saved.join(last, ["run_id", "iteration"]).select("run_id", "title", "rank")
    if output_dir:
        final.write.partitionBy("run_id").parquet(f"{output_dir}/ranks")
    return final


def saved_state(checkpoints: DataFrame, run_id: str, iteration: int) -> DataFrame:
    """The saved ranks of one run and round; exact copies count once."""
    return (
        checkpoints.where((F.col("run_id") == run_id) & (F.col("iteration") == iteration))
        .select("title", "rank")
        .distinct()
    )


def resume_rank_run(
    records: DataFrame,
    runs: DataFrame,
    checkpoints: DataFrame,
    run_id: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Finish a stopped run from its last complete saved round: (title, rank).

    Rounds saved beyond ``last_complete`` were written only in part and are
    ignored.  A run with no complete state starts over.
    """
    one = runs.where(F.col("run_id") == run_id)
    rows = one.collect()
    if not rows:
        raise ValueError(f"no ranking request {run_id!r}")
    req = rows[0]
    last = req["last_complete"]
    if last is None:
        out = run_rank_requests(records, one, output_dir)
        return out.select("title", "rank")
    start = saved_state(checkpoints, run_id, int(last))
    n = int(req["iterations"])
    if last >= n:
        result = start
    else:
        graph = run_graph(records, one)
        keyed = start.select(F.lit(run_id).alias("run_id"), "title", "rank")
        run = iterate_ranks(
            graph,
            n,
            RoundRule("unranked", "damping", "offset"),
            start=keyed,
            first_round=int(last) + 1,
            keys=["run_id"],
            on_round=_save_due([req], f"{output_dir}/checkpoints" if output_dir else None),
        )
        result = run.state(records.sparkSession).select("title", "rank")
    if output_dir:
        result.write.parquet(f"{output_dir}/ranks/run_id={run_id}")
    return result


def run_in_links(records: DataFrame, runs: DataFrame, run_id: str) -> DataFrame:
    """The mention-level in-links (dst, src, out_degree) of one request's graph."""
    one = runs.where(F.col("run_id") == run_id)
    req = one.collect()
    if not req:
        raise ValueError(f"no ranking request {run_id!r}")
    edges = run_edges(records, one)
    if req[0]["distinct_links"]:
        edges = edges.select("src", "dst").distinct()
    return in_links(edges.select("src", "dst"))


def run_contributions(
    records: DataFrame, runs: DataFrame, checkpoints: DataFrame, run_id: str, iteration: int, unranked: str
) -> DataFrame:
    """Rank shares sent along each edge of a run's graph from a saved state."""
    links = run_in_links(records, runs, run_id)
    state = saved_state(checkpoints, run_id, iteration)
    if unranked == "drop":
        return contributions_drop(links, state)
    return contributions_hold(links, state)


def run_next_round(records: DataFrame, runs: DataFrame, checkpoints: DataFrame, run_id: str, iteration: int) -> DataFrame:
    """The run's next round from a saved state, under its own rule."""
    req = runs.where(F.col("run_id") == run_id).collect()[0]
    contribs = run_contributions(records, runs, checkpoints, run_id, iteration, req["unranked"])
    return damped_ranks(contribs, float(req["damping"]), float(req["offset"]))
