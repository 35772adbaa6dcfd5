"""The damped link-rank recurrence as Spark joins and aggregations.

With E the edges after self-link removal (a set when repeats collapse, a
bag otherwise) and deg(u) the edges leaving u, the ranks start at 1.0 on
every page with deg(u) > 0 and each round computes

    r'(v) = offset + damping * SUM c(u) / deg(u)   over edges u -> v

where c(u) is r(u) for a ranked u; an unranked u adds nothing under the
``drop`` policy and counts as 1.0 under ``hold``.  A page nobody links to
gets no row, rank reaching a page without out-links is lost, and there is
no normalisation or convergence test: the round count is fixed.

Execution plan.  The graph is built once as (src, dst, weight, out_degree),
with repeated mentions folded into a weight, hash-partitioned by src into
the session's shuffle-partition count and persisted.  Each round joins the
ranks to it on src, so only the (much smaller) rank table moves; the sum
per target is a partial aggregation, so heavily linked pages are combined
map-side.  A source's edges come from one article's link list, so the src
partitioning is bounded by the longest list.  Every few rounds the ranks
are written to a folder below the shared checkpoint directory and read
back, which cuts the lineage, survives executor loss and leaves resumable
states.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.operators.graph import drop_self_loops
from linkrank.session import fresh_path, shuffle_partitions

POLICIES = ("drop", "hold")
DAMPING = 0.85
OFFSET = 0.15


def _check_policy(unranked: str) -> None:
    if unranked not in POLICIES:
        raise ValueError(f"unranked must be one of {POLICIES}, got {unranked!r}")


def contributions_drop(in_links: DataFrame, ranks: DataFrame) -> DataFrame:
    """Each ranked source sends rank / out_degree along each of its edges."""
    r = ranks.select(F.col("title").alias("src"), F.col("rank").alias("_rank"))
    return in_links.join(r, "src", "inner").select(
        "src", "dst", (F.col("_rank") / F.col("out_degree")).alias("contrib")
    )


def contributions_hold(in_links: DataFrame, ranks: DataFrame) -> DataFrame:
    """As :func:`contributions_drop`, but an unranked source sends as if ranked 1.0."""
    r = ranks.select(F.col("title").alias("src"), F.col("rank").alias("_rank"))
    return in_links.join(r, "src", "left").select(
        "src", "dst", (F.coalesce(F.col("_rank"), F.lit(1.0)) / F.col("out_degree")).alias("contrib")
    )


def damped_ranks(contribs: DataFrame, damping: float = DAMPING, offset: float = OFFSET) -> DataFrame:
    """Sum contributions per target and apply ``offset + damping * sum``."""
    return contribs.groupBy("dst").agg(F.sum("contrib").alias("_sum")).select(
        F.col("dst").alias("title"),
        (F.lit(float(offset)) + F.lit(float(damping)) * F.col("_sum")).alias("rank"),
    )


def rank_graph(
    edges: DataFrame,
    distinct: bool | str,
    keys: list[str] | tuple[str, ...] = (),
    num_partitions: int | None = None,
    carry: list[str] | tuple[str, ...] = (),
) -> DataFrame:
    """The static graph of the loop: keys..., src, dst, weight, out_degree, carry...

    Null ends and self-links are dropped.  ``distinct`` (a bool, or the name
    of a boolean column constant within each key) collapses repeated edges
    to weight 1; otherwise weight counts the mentions.  ``keys`` name
    independent graphs ranked side by side, such as one per request or
    per cutoff day, and ``carry`` columns that are constant within each.
    One shuffle hash-partitions the edges by (keys, src); the weights and
    degrees reuse it.
    """
    keys = list(keys)
    spark = edges.sparkSession
    n = num_partitions or shuffle_partitions(spark)
    flag = [distinct] if isinstance(distinct, str) else []
    carry = list(carry)
    kept = drop_self_loops(edges).select(*keys, "src", "dst", *flag, *carry).repartition(n, *keys, "src")
    pairs = kept.groupBy(*keys, "src", "dst", *flag, *carry).agg(F.count(F.lit(1)).alias("_mentions"))
    if isinstance(distinct, str):
        weight = F.when(F.col(distinct), F.lit(1)).otherwise(F.col("_mentions")).cast("bigint")
    elif distinct:
        weight = F.lit(1).cast("bigint")
    else:
        weight = F.col("_mentions")
    pairs = pairs.select(*keys, "src", "dst", weight.alias("weight"), *carry)
    # The window leaves the edges sorted by (keys, src), so no round sorts them again.
    degree = F.sum("weight").over(Window.partitionBy(*keys, "src"))
    return pairs.select(*keys, "src", "dst", "weight", degree.alias("out_degree"), *carry)


def starting_ranks(graph: DataFrame, keys: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """r0: rank 1.0 for every source of the graph."""
    keys = list(keys)
    return (
        graph.select(*keys, F.col("src").alias("title"))
        .distinct()
        .select(*keys, "title", F.lit(1.0).alias("rank"))
    )


@dataclass(frozen=True)
class RoundRule:
    """How unranked sources count, and the damping and offset of the update.

    Each field is a constant or, for keyed graphs, the name of a column of
    the per-key parameter table.
    """

    unranked: str = "drop"
    damping: float | str = DAMPING
    offset: float | str = OFFSET

    def hold(self) -> Column:
        if self.unranked in POLICIES:
            return F.lit(self.unranked == "hold")
        return F.col(self.unranked) == F.lit("hold")

    def constant(self) -> bool:
        return all(not isinstance(v, str) or v in POLICIES for v in (self.unranked, self.damping, self.offset))


def _value(v: float | str) -> Column:
    return F.col(v) if isinstance(v, str) else F.lit(float(v))


def with_params(graph: DataFrame, params: DataFrame, keys: list[str] | tuple[str, ...]) -> DataFrame:
    """Attach the per-key rule columns to every edge, once, before the loop.

    ``params`` is a request table, one row per ranked graph, so it is
    broadcast; the join keeps the graph's partitioning by (keys, src).
    """
    return graph.join(F.broadcast(params), list(keys))


def rank_round(
    graph: DataFrame,
    ranks: DataFrame,
    rule: RoundRule | str = "drop",
    keys: list[str] | tuple[str, ...] = (),
    params: DataFrame | None = None,
) -> DataFrame:
    """One round of the recurrence over a :func:`rank_graph` table.

    When ``rule`` names columns, the graph carries them (see
    :func:`with_params`), or ``params`` supplies them per key.  They are
    constant within a key, so the sum per target simply groups by them too.
    """
    if isinstance(rule, str):
        _check_policy(rule)
        rule = RoundRule(rule)
    keys = list(keys)
    if params is not None and not rule.constant():
        graph = with_params(graph, params, keys)
    # The graph is already partitioned and sorted by (keys, src), so only the
    # ranks move, and both sides of the merge can spill.
    r = ranks.select(*keys, F.col("title").alias("src"), F.col("rank").alias("_rank")).hint("merge")
    how = "inner" if rule.constant() and rule.unranked == "drop" else "left"
    joined = graph.join(r, [*keys, "src"], how)
    carried = F.when(F.col("_rank").isNotNull(), F.col("_rank")).when(rule.hold(), F.lit(1.0))
    contrib = carried * F.col("weight") / F.col("out_degree")
    rule_cols = [v for v in (rule.damping, rule.offset) if isinstance(v, str)]
    summed = joined.groupBy(*keys, "dst", *rule_cols).agg(F.sum(contrib).alias("_sum"))
    summed = summed.where(F.col("_sum").isNotNull())
    return summed.select(
        *keys,
        F.col("dst").alias("title"),
        (_value(rule.offset) + _value(rule.damping) * F.col("_sum")).alias("rank"),
    )


@dataclass
class RankRun:
    """Where a run keeps its states: ``<state_dir>/iteration=<k>`` per saved round."""

    state_dir: str
    saved: list[int]
    keys: list[str]
    key_types: list[str]
    title_type: str = "string"

    def _schema(self) -> str:
        cols = [f"`{k}` {t}" for k, t in zip(self.keys, self.key_types)]
        return ", ".join([*cols, f"title {self.title_type}", "rank double"])

    def state(self, spark: SparkSession, k: int | None = None) -> DataFrame:
        k = self.saved[-1] if k is None else k
        return spark.read.schema(self._schema()).parquet(f"{self.state_dir}/iteration={k}")

    def history(self, spark: SparkSession) -> DataFrame:
        """All saved rounds as (iteration, keys..., title, rank)."""
        paths = [f"{self.state_dir}/iteration={k}" for k in self.saved]
        return (
            spark.read.schema(self._schema() + ", iteration int")
            .option("basePath", self.state_dir)
            .parquet(*paths)
            .select("iteration", *self.keys, "title", "rank")
        )


def iterate_ranks(
    graph: DataFrame,
    iterations: int,
    rule: RoundRule | str = "drop",
    start: DataFrame | None = None,
    first_round: int = 1,
    save_every: int = 5,
    state_dir: str | None = None,
    keys: list[str] | tuple[str, ...] = (),
    params: DataFrame | None = None,
    on_round=None,
) -> RankRun:
    """Run rounds ``first_round..iterations`` from ``start`` (r0 by default).

    With ``keys``, many graphs advance together, one Spark job per saved
    round for all of them.
    States are written below ``state_dir`` every ``save_every`` rounds,
    at every round ``on_round`` asks for and after the last one; each
    write cuts the lineage and is read back, so nothing depends on the
    cached graph once this returns.  ``on_round(k, state)`` may write
    extra copies of a saved state and returns whether round k is wanted.
    """
    if isinstance(rule, str):
        _check_policy(rule)
        rule = RoundRule(rule)
    keys = list(keys)
    if iterations < 0:
        raise ValueError("iterations must be >= 0")
    if save_every < 1:
        raise ValueError("save_every must be >= 1")
    spark = graph.sparkSession
    state_dir = state_dir or fresh_path(spark, "rank-states")
    key_types = [graph.schema[k].dataType.simpleString() for k in keys]
    run = RankRun(state_dir, [], keys, key_types, graph.schema["src"].dataType.simpleString())

    def save(ranks: DataFrame, k: int) -> DataFrame:
        ranks.select(*keys, "title", "rank").write.parquet(f"{state_dir}/iteration={k}")
        run.saved.append(k)
        state = run.state(spark, k)
        if on_round is not None:
            on_round(k, state)
        return state

    def wanted(k: int) -> bool:
        return on_round is not None and on_round(k, None)

    if params is not None and not rule.constant():
        graph, params = with_params(graph, params, keys), None
    cached = graph.persist(StorageLevel.MEMORY_AND_DISK)

    try:
        if start is None:
            ranks = save(starting_ranks(cached, keys), 0)
            first_round = 1
        else:
            ranks = start
        for k in range(first_round, iterations + 1):
            ranks = rank_round(cached, ranks, rule, keys, params)
            if k % save_every == 0 or k == iterations or wanted(k):
                ranks = save(ranks, k)
        if not run.saved:
            save(ranks, first_round - 1)
    finally:
        cached.unpersist()
    return run


def link_ranks(
    edges: DataFrame,
    iterations: int,
    unranked: str,
    distinct: bool | None = None,
    damping: float = DAMPING,
    offset: float = OFFSET,
    save_every: int = 5,
    state_dir: str | None = None,
) -> DataFrame:
    """Ranks after ``iterations`` rounds over an edge table (src, dst).

    ``distinct`` defaults to the policy's own graph: a simple graph for
    ``drop``, repeated links as weight for ``hold``.
    """
    _check_policy(unranked)
    distinct = (unranked == "drop") if distinct is None else distinct
    graph = rank_graph(edges, distinct)
    run = iterate_ranks(
        graph, iterations, RoundRule(unranked, damping, offset), save_every=save_every, state_dir=state_dir
    )
    return run.state(edges.sparkSession)


def rank_history(
    edges: DataFrame,
    iterations: int,
    unranked: str,
    distinct: bool | None = None,
    include_start: bool = False,
) -> DataFrame:
    """Ranks after every round: (iteration, title, rank), rounds 1..n (0 too if asked)."""
    _check_policy(unranked)
    distinct = (unranked == "drop") if distinct is None else distinct
    graph = rank_graph(edges, distinct)
    run = iterate_ranks(graph, iterations, unranked, save_every=1)
    hist = run.history(edges.sparkSession)
    return hist if include_start else hist.where(F.col("iteration") >= 1)


def _source_degrees(edges: DataFrame, distinct: bool) -> DataFrame:
    graph = rank_graph(edges, distinct)
    return graph.groupBy("src").agg(F.sum("weight").alias("out_degree"))


def iteration_stats(edges: DataFrame, iterations: int, unranked: str, distinct: bool | None = None) -> DataFrame:
    """Per round: ranked pages, edges that carried rank, and ranked pages without out-edges."""
    if iterations < 1:
        raise ValueError("iterations must be >= 1")
    distinct = (unranked == "drop") if distinct is None else distinct
    hist = rank_history(edges, iterations, unranked, distinct, include_start=True)
    degrees = _source_degrees(edges, distinct).withColumnRenamed("src", "title")
    with_deg = hist.join(degrees, "title", "left")
    per_round = with_deg.groupBy("iteration").agg(
        F.count(F.lit(1)).alias("n_ranked"),
        F.count_if(F.col("out_degree").isNull()).alias("n_sinks"),
        F.coalesce(F.sum("out_degree"), F.lit(0)).cast("bigint").alias("_ranked_out"),
    )
    total_edges = degrees.agg(F.coalesce(F.sum("out_degree"), F.lit(0)).cast("bigint").alias("_all"))
    rounds = edges.sparkSession.range(1, iterations + 1).select(F.col("id").cast("int").alias("iteration"))
    prev = per_round.select((F.col("iteration") + 1).alias("iteration"), F.col("_ranked_out").alias("_carried"))
    cur = per_round.where(F.col("iteration") >= 1).select("iteration", "n_ranked", "n_sinks")
    # total_edges is a single global row, so broadcasting it is bounded.
    out = (
        rounds.join(cur, "iteration", "left")
        .join(prev, "iteration", "left")
        .withColumn("_one", F.lit(1))
        .join(F.broadcast(total_edges.withColumn("_one", F.lit(1))), "_one")
    )
    carried = F.col("_all") if unranked == "hold" else F.coalesce(F.col("_carried"), F.lit(0))
    return out.select(
        "iteration",
        F.coalesce(F.col("n_ranked"), F.lit(0)).cast("bigint").alias("n_ranked"),
        carried.cast("bigint").alias("n_contributions"),
        F.coalesce(F.col("n_sinks"), F.lit(0)).cast("bigint").alias("n_sinks"),
    )


def rank_mass_by_round(edges: DataFrame, iterations: int, unranked: str, distinct: bool | None = None) -> DataFrame:
    """Per round 0..n with any ranked page: n_ranked, total_rank, max_rank."""
    hist = rank_history(edges, iterations, unranked, distinct, include_start=True)
    return hist.groupBy("iteration").agg(
        F.count(F.lit(1)).alias("n_ranked"),
        F.sum("rank").alias("total_rank"),
        F.max("rank").alias("max_rank"),
    )


def rank_convergence(
    edges: DataFrame, iterations: int, unranked: str, distinct: bool | None = None, tolerance: float = 1e-6
) -> DataFrame:
    """Per round 1..n: how far the ranks moved since the round before.

    Columns: iteration, n_ranked (titles ranked after the round), n_changed
    (titles whose rank moved by more than ``tolerance``, or that gained or
    lost a rank), max_delta (largest move among titles ranked in both
    rounds; null if none).  Consecutive rounds are matched by a join on
    (iteration, title), so no round is gathered in one place.
    """
    hist = rank_history(edges, iterations, unranked, distinct, include_start=True)
    before = hist.select((F.col("iteration") + 1).alias("iteration"), "title", F.col("rank").alias("_prev"))
    now = hist.where(F.col("iteration") >= 1)
    pairs = now.join(before.where(F.col("iteration") <= iterations), ["iteration", "title"], "full")
    delta = F.abs(F.col("rank") - F.col("_prev"))
    changed = F.col("rank").isNull() | F.col("_prev").isNull() | (delta > F.lit(float(tolerance)))
    per_round = pairs.groupBy("iteration").agg(
        F.count("rank").alias("n_ranked"),
        F.count_if(changed).alias("n_changed"),
        F.max(delta).alias("max_delta"),
    )
    rounds = edges.sparkSession.range(1, iterations + 1).select(F.col("id").cast("int").alias("iteration"))
    return rounds.join(per_round, "iteration", "left").select(
        "iteration",
        F.coalesce(F.col("n_ranked"), F.lit(0)).cast("bigint").alias("n_ranked"),
        F.coalesce(F.col("n_changed"), F.lit(0)).cast("bigint").alias("n_changed"),
        "max_delta",
    )
