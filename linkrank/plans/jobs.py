"""Runnable jobs over a folder of the project's tables.

Each function takes a SparkSession and the folder holding the parquet
tables (``dump_records.parquet``, ``revision_feed.parquet``, ...), runs
one job with its standard parameters and returns the result DataFrame.
Jobs that write outputs (rank text, quarantine tables, saved states)
write them to a fresh folder below the session's shared checkpoint
directory and return what they read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators import approx, feed, graph, history, ordering, rank, related, reverts, revisions, stats, suggestions
from linkrank.plans import circles, communities, distances, hubs, ingest, lost_ranks, pipelines, rank_origins, rank_updates, recovery, requests
from linkrank.session import fresh_path
from linkrank.sources import dump_text, link_lists as ll, rank_text, tables
from linkrank.sources.folders import stored

# Standard parameters of the jobs.
CUTOFF = dt.date(2008, 1, 1)
EARLIER_CUTOFF = dt.date(2007, 1, 1)
ITERATIONS = 10
TOP_K = 100
TOP_LINKERS = 20
SHARDS = 10
SHARD_TOP_K = 10
LATE_LAG_SECONDS = 86400
HEAVY_SHARE = 0.01
START = "Current_Ledger_of_Halvren"


def _records(spark: SparkSession, sf_dir: str) -> DataFrame:
    return tables.dump_records(spark, sf_dir)


def _latest(spark: SparkSession, sf_dir: str) -> DataFrame:
    return pipelines.snapshot(_records(spark, sf_dir))


def _saved_run(spark: SparkSession, sf_dir: str) -> tuple[str, int]:
    """The first request (by run_id) with a complete saved round, and that round."""
    runs = tables.rank_runs(spark, sf_dir).where(F.col("last_complete").isNotNull())
    row = runs.orderBy("run_id").select("run_id", "last_complete").limit(1).collect()
    if not row:
        raise ValueError("no ranking request has a saved round")
    return row[0]["run_id"], int(row[0]["last_complete"])


def _stopped_run(spark: SparkSession, sf_dir: str) -> str:
    """The first request (by run_id) stopped before its last round, else the first one."""
    runs = tables.rank_runs(spark, sf_dir)
    stopped = (
        runs.where(F.col("last_complete").isNotNull() & (F.col("last_complete") < F.col("iterations")))
        .orderBy("run_id")
        .select("run_id")
        .limit(1)
        .collect()
    )
    if stopped:
        return stopped[0]["run_id"]
    return runs.orderBy("run_id").select("run_id").limit(1).collect()[0]["run_id"]


# Revisions and ingest -------------------------------------------------------


def parse_revisions_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return revisions.parse_revisions(_records(spark, sf_dir), require_date=True)


def rejected_records_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return revisions.rejected_records(_records(spark, sf_dir), require_date=True)


def normalize_timestamps_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    revs = revisions.parse_revisions(_records(spark, sf_dir), require_date=False)
    return revisions.normalize_timestamps(revs).select("dump_file", "byte_offset", "ts_text", "epoch_ms", "ts_utc")


def revisions_before_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    revs = revisions.parse_revisions(_records(spark, sf_dir), require_date=True)
    return revisions.revisions_before(revs, CUTOFF)


def latest_revisions_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _latest(spark, sf_dir)


def snapshot_as_of_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ingest.write_snapshot_as_of(_records(spark, sf_dir), CUTOFF, fresh_path(spark, "snapshot"))


def ingest_dump_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    out = fresh_path(spark, "ingest")
    return ingest.ingest_dump(_records(spark, sf_dir), f"{out}/revisions", f"{out}/quarantine", f"{out}/stats")


def ingest_new_dump_files_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    out = fresh_path(spark, "ingest-new")
    return ingest.ingest_new_dump_files(
        _records(spark, sf_dir), None, f"{out}/revisions", f"{out}/quarantine", f"{out}/progress"
    )


def ingest_stats_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return stats.ingest_stats(_records(spark, sf_dir))


def duplicate_records_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return stats.duplicate_records(_records(spark, sf_dir))


def rev_id_conflicts_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return stats.rev_id_conflicts(revisions.parse_revisions(_records(spark, sf_dir), require_date=False))


def revision_counts_per_article_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return stats.revision_counts_per_article(revisions.parse_revisions(_records(spark, sf_dir), require_date=False))


def daily_edit_counts_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return stats.daily_edit_counts(revisions.parse_revisions(_records(spark, sf_dir), require_date=False))


def article_creation_by_month_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return stats.article_creation_by_month(revisions.parse_revisions(_records(spark, sf_dir), require_date=False))


def dump_text_round_trip_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    path = fresh_path(spark, "dump-text")
    dump_text.write_dump_text(_records(spark, sf_dir), path)
    return dump_text.read_dump_text(spark, path)


# Link lists ------------------------------------------------------------------


def read_link_lists_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ll.read_link_lists(tables.link_lists(spark, sf_dir))


def link_list_rejects_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ll.link_list_rejects(tables.link_lists(spark, sf_dir))


def export_link_lists_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the latest snapshot as link-list text and return the lines read back."""
    path = fresh_path(spark, "link-lists")
    ll.write_link_lists(_latest(spark, sf_dir), path)
    line = F.col("value")
    return spark.read.text(path).select(F.substring_index(line, "\t", 1).alias("title"), line.alias("line"))


def export_alpha_shards_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write one text folder per alphabetical shard and return the lines read back."""
    path = fresh_path(spark, "alpha-shards")
    ll.write_alpha_shards(_latest(spark, sf_dir), path, SHARDS)
    line = F.col("value")
    return spark.read.text(path).select(
        F.col("shard").cast("int").alias("shard"), F.substring_index(line, "\t", 1).alias("title"), line.alias("line")
    )


def rank_from_link_lists_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    out = fresh_path(spark, "rank-link-lists")
    return pipelines.rank_from_link_lists(
        tables.link_lists(spark, sf_dir), ITERATIONS, f"{out}/ranks", f"{out}/quarantine"
    )


# Graph views -----------------------------------------------------------------


def explode_links_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return graph.explode_links(_latest(spark, sf_dir))


def out_degrees_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return graph.out_degrees(_latest(spark, sf_dir), distinct=False)


def adjacency_lists_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return graph.adjacency_lists(_latest(spark, sf_dir))


def boundary_pages_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return graph.boundary_pages(_latest(spark, sf_dir))


def graph_summary_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return graph.graph_summary(_latest(spark, sf_dir))


def link_stats_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return graph.link_stats(_latest(spark, sf_dir))


def red_links_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return graph.red_links(_latest(spark, sf_dir))


def in_degree_counts_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return graph.in_degree_counts(_latest(spark, sf_dir))


def dangling_articles_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return graph.dangling_articles(_latest(spark, sf_dir))


def reciprocal_links_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return graph.reciprocal_links(_latest(spark, sf_dir))


def out_degree_histogram_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return graph.out_degree_histogram(_latest(spark, sf_dir))


def in_degree_histogram_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return graph.in_degree_histogram(_latest(spark, sf_dir))


def top_linkers_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return graph.top_linkers(_latest(spark, sf_dir), TOP_LINKERS)


def case_variant_titles_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return graph.case_variant_titles(_latest(spark, sf_dir))


def link_diff_between_dates_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return pipelines.link_diff_between_dates(_records(spark, sf_dir), EARLIER_CUTOFF, CUTOFF)


# Edge-list graph operators ---------------------------------------------------


def clean_edge_list_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return graph.clean_edge_list(tables.edge_list(spark, sf_dir))


def initial_ranks_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return graph.initial_ranks(tables.edge_list(spark, sf_dir))


def in_links_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return graph.in_links(tables.edge_list(spark, sf_dir))


def rank_history_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every round of the 'drop' rule over the edge list, 10 rounds."""
    return rank.rank_history(tables.edge_list(spark, sf_dir), ITERATIONS, "drop")


def iteration_stats_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per-round counts of the 'hold' rule over the edge list, 10 rounds."""
    return rank.iteration_stats(tables.edge_list(spark, sf_dir), ITERATIONS, "hold")


def rank_mass_by_round_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank mass per round of the 'drop' rule over the edge list, rounds 0..10."""
    return rank.rank_mass_by_round(tables.edge_list(spark, sf_dir), ITERATIONS, "drop")


def rank_convergence_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How far the 'hold' ranks over the edge list move per round, 10 rounds."""
    return rank.rank_convergence(tables.edge_list(spark, sf_dir), ITERATIONS, "hold")


# Saved rank states -------------------------------------------------------------


def order_ranks_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    run_id, k = _saved_run(spark, sf_dir)
    state = requests.saved_state(tables.rank_checkpoints(spark, sf_dir), run_id, k)
    return ordering.with_position(state, ordering.rank_order("rank"))


def rank_text_export_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    run_id, k = _saved_run(spark, sf_dir)
    state = requests.saved_state(tables.rank_checkpoints(spark, sf_dir), run_id, k)
    path = fresh_path(spark, "rank-text")
    rank_text.write_ranks(state, path, " ", ordering.rank_order("rank"))
    # Only what the files hold is returned; titles hold no spaces.
    written = spark.read.text(path, lineSep="\n").select(F.col("value").alias("line"), F.substring_index("value", " ", 1).alias("title"))
    ranked = written.select("line", "title", F.substring_index("line", " ", -1).cast("double").alias("rank"))
    return ordering.with_position(ranked, ordering.rank_order("rank")).select("pos", "line")


def checkpoint_validation_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return stats_checkpoints(tables.rank_runs(spark, sf_dir), tables.rank_checkpoints(spark, sf_dir))


def stats_checkpoints(runs: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Per request: the usable saved round, copies and partly written rows."""
    per_row = checkpoints.groupBy("run_id", "iteration", "title", "rank").agg(F.count(F.lit(1)).alias("_copies"))
    joined = runs.select("run_id", "last_complete").join(per_row, "run_id", "left")
    at_last = F.col("iteration") == F.col("last_complete")
    partial = F.col("iteration").isNotNull() & (
        F.col("last_complete").isNull() | (F.col("iteration") > F.col("last_complete"))
    )
    return joined.groupBy("run_id", "last_complete").agg(
        F.count_if(F.coalesce(at_last, F.lit(False))).alias("n_rows"),
        F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).cast("bigint").alias("n_repeated"),
        F.count_if(partial).alias("n_partial"),
    ).withColumn("usable", F.col("n_rows") > 0)


def contributions_drop_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    run_id, k = _saved_run(spark, sf_dir)
    return requests.run_contributions(
        _records(spark, sf_dir), tables.rank_runs(spark, sf_dir), tables.rank_checkpoints(spark, sf_dir), run_id, k, "drop"
    )


def contributions_hold_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    run_id, k = _saved_run(spark, sf_dir)
    return requests.run_contributions(
        _records(spark, sf_dir), tables.rank_runs(spark, sf_dir), tables.rank_checkpoints(spark, sf_dir), run_id, k, "hold"
    )


def damped_ranks_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    run_id, k = _saved_run(spark, sf_dir)
    return requests.run_next_round(
        _records(spark, sf_dir), tables.rank_runs(spark, sf_dir), tables.rank_checkpoints(spark, sf_dir), run_id, k
    )


def run_rank_requests_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return requests.run_rank_requests(
        _records(spark, sf_dir), tables.rank_runs(spark, sf_dir), fresh_path(spark, "requests")
    )


def resume_rank_run_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return requests.resume_rank_run(
        _records(spark, sf_dir),
        tables.rank_runs(spark, sf_dir),
        tables.rank_checkpoints(spark, sf_dir),
        _stopped_run(spark, sf_dir),
        fresh_path(spark, "resume"),
    )


# Rankings ------------------------------------------------------------------------


def rank_as_of_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    out = fresh_path(spark, "rank-as-of")
    return pipelines.rank_as_of(_records(spark, sf_dir), CUTOFF, ITERATIONS, f"{out}/ranks", f"{out}/quarantine")


def rank_latest_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    out = fresh_path(spark, "rank-latest")
    return pipelines.rank_latest(
        _records(spark, sf_dir),
        ITERATIONS,
        output_path=f"{out}/ranks",
        quarantine_path=f"{out}/quarantine",
        link_list_path=f"{out}/link-lists",
        rounds_dir=f"{out}/rounds",
    )


def policy_comparison_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return pipelines.policy_comparison(_records(spark, sf_dir), ITERATIONS)


def ranks_at_monthly_cutoffs_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    days = pipelines.month_starts(EARLIER_CUTOFF, CUTOFF)
    return pipelines.ranks_at_cutoffs(_records(spark, sf_dir), days, ITERATIONS)


def rank_change_between_dates_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return pipelines.rank_change_between_dates(_records(spark, sf_dir), EARLIER_CUTOFF, CUTOFF, ITERATIONS)


def top_k_pages_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    ranks = pipelines.rank_as_of(_records(spark, sf_dir), CUTOFF, ITERATIONS)
    return ordering.top_k(ranks, TOP_K, ordering.rank_order("rank"))


def top_pages_per_shard_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    from linkrank.functions.shards import alpha_shard

    ranks = pipelines.rank_latest(_records(spark, sf_dir), ITERATIONS)
    sharded = ranks.select(alpha_shard(F.col("title"), SHARDS).alias("shard"), "title", "rank")
    top = ordering.top_k_per_group(sharded, "shard", SHARD_TOP_K, ordering.rank_order("rank"))
    return top.select("shard", "pos", "title", "rank")


def approx_distinct_targets_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return approx.approx_distinct_targets(revisions.parse_revisions(_records(spark, sf_dir), require_date=False))


def approx_rank_quantiles_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return approx.approx_rank_quantiles(pipelines.rank_latest(_records(spark, sf_dir), ITERATIONS))


def approx_heavy_targets_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    revs = revisions.parse_revisions(_records(spark, sf_dir), require_date=False)
    return approx.approx_heavy_targets(graph.explode_links(revs), HEAVY_SHARE)


# Feed ------------------------------------------------------------------------------


def append_feed_revisions_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ingest.append_feed_revisions(tables.revision_feed(spark, sf_dir), fresh_path(spark, "feed-revisions"))


def upsert_feed_into_snapshot_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ingest.upsert_feed_into_snapshot(
        _records(spark, sf_dir), tables.revision_feed(spark, sf_dir), fresh_path(spark, "snapshot-table")
    )


def late_feed_revisions_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return feed.late_feed_revisions(tables.revision_feed(spark, sf_dir), LATE_LAG_SECONDS)


def rank_with_feed_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    dump = revisions.parse_revisions(_records(spark, sf_dir), require_date=False, dedupe=False)
    snap = feed.upsert_snapshot(dump, tables.revision_feed(spark, sf_dir))
    return rank.link_ranks(graph.explode_links(snap), ITERATIONS, "hold", distinct=False)


# From files to files ------------------------------------------------------------


def rank_dump_files_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank dump text files as of a day, and return the ranks read back from the written lines."""
    out = fresh_path(spark, "rank-files")
    dump_text.write_dump_text(_records(spark, sf_dir), f"{out}/dump")
    records = dump_text.read_records(spark, f"{out}/dump")
    pipelines.rank_as_of(records, CUTOFF, ITERATIONS, f"{out}/ranks", f"{out}/quarantine")
    return rank_text.read_ranks(spark, f"{out}/ranks")


def rank_exported_lists_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the latest snapshot as link lists and rank those files alone."""
    out = fresh_path(spark, "rank-exported")
    ll.write_link_lists(_latest(spark, sf_dir), f"{out}/lists")
    lines = ll.read_link_list_text(spark, f"{out}/lists")
    return pipelines.rank_from_link_lists(lines, ITERATIONS, f"{out}/ranks", f"{out}/quarantine")


def link_history_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the link history table and return it."""
    revs = revisions.parse_revisions(_records(spark, sf_dir), require_date=True, dedupe=False)
    made, path = history.link_history(revs), fresh_path(spark, "link-history")
    made.write.parquet(path)
    return spark.read.schema(made.schema).parquet(path)


def link_distances_job(spark: SparkSession, sf_dir: str, start: str = START) -> DataFrame:
    return distances.link_distances(_latest(spark, sf_dir), start, fresh_path(spark, "distances"))


def title_redirects_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return graph.title_redirects(_latest(spark, sf_dir))


def apply_page_deletions_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The snapshot after the feed's revisions and the page deletions."""
    path = fresh_path(spark, "snapshot")
    ingest.upsert_feed_into_snapshot(_records(spark, sf_dir), tables.revision_feed(spark, sf_dir), path)
    return ingest.apply_page_deletions(tables.page_deletions(spark, sf_dir), path)


# How pages relate -----------------------------------------------------------------


def related_pages_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each article, the ten that most of the same pages link to."""
    return related.related_pages(_latest(spark, sf_dir), k=10, min_shared=2)


def link_circles_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which articles reach each other by links, and how they lie to the largest such group."""
    return circles.link_circles(_latest(spark, sf_dir), fresh_path(spark, "circles"))


def page_communities_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of pages that are linked more densely inside than to the rest of the wiki."""
    return communities.page_communities(_latest(spark, sf_dir), fresh_path(spark, "communities"))


def hubs_and_authorities_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each page's score as a guide to good pages and as a page that good guides link to, after 20 rounds."""
    return hubs.hubs_and_authorities(graph.explode_links(_latest(spark, sf_dir)), fresh_path(spark, "hubs"), iterations=20)


def lost_ranks_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pages that fall out of the ranking as of 2008-01-01, with the last round that ranks them."""
    return lost_ranks.lost_ranks(pipelines.snapshot(_records(spark, sf_dir), CUTOFF), fresh_path(spark, "lost-ranks"))


def explain_rank_job(spark: SparkSession, sf_dir: str, page: str = START) -> DataFrame:
    """From which pages the rank of ``page`` as of 2008-01-01 comes, and what each of its linkers sends."""
    edges = graph.explode_links(pipelines.snapshot(_records(spark, sf_dir), CUTOFF))
    return rank_origins.explain_rank(edges, page, ITERATIONS, fresh_path(spark, "rank-origins"))


def update_ranks_with_feed_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ranks of the dump's snapshot, brought up to date after each month of the feed."""
    path = fresh_path(spark, "rank-updates")
    return rank_updates.ranks_through_feed(_records(spark, sf_dir), tables.revision_feed(spark, sf_dir), ITERATIONS, path)


# Edits over time ------------------------------------------------------------------


def reverted_edits_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Edits that restored an earlier state of an article's links."""
    return reverts.reverted_edits(revisions.parse_revisions(_records(spark, sf_dir), require_date=False, dedupe=False))


def links_in_periods_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The links in force in each calendar year from 2002 to 2007, and for how many days."""
    years = [(str(y), dt.date(y, 1, 1), dt.date(y, 12, 31)) for y in range(2002, 2008)]
    periods = spark.createDataFrame(years, "period string, first_day date, last_day date")
    revs = revisions.parse_revisions(_records(spark, sf_dir), require_date=True, dedupe=False)
    return history.links_in_periods(history.link_history(revs), periods)


def recover_quarantined_records_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Revisions of dump files with Windows line ends, which were quarantined as one record each."""
    out = fresh_path(spark, "recovery")
    rejected = revisions.rejected_records(_records(spark, sf_dir), require_date=False)
    return recovery.recover_quarantined(rejected, f"{out}/revisions", f"{out}/quarantine")


def search_suggestions_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the ten best articles for every beginning of a title, and return the table."""
    ranks, path = pipelines.rank_latest(_records(spark, sf_dir), ITERATIONS), fresh_path(spark, "suggestions")
    return stored(suggestions.search_suggestions(_latest(spark, sf_dir), ranks, k=10), path)
