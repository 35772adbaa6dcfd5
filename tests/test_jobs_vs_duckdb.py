"""Every job with an exact DuckDB statement returns the same rows, at sf0.01 and on the odd tables."""

from __future__ import annotations

import pytest

from linkrank.plans import duckdb_sql, jobs
from tests.compare import close_rows, duckdb_rows, normalised

EXACT = [
    "parse_revisions",
    "rejected_records",
    "normalize_timestamps",
    "revisions_before",
    "latest_revisions",
    "snapshot_as_of",
    "ingest_dump",
    "ingest_new_dump_files",
    "ingest_stats",
    "duplicate_records",
    "rev_id_conflicts",
    "revision_counts_per_article",
    "daily_edit_counts",
    "article_creation_by_month",
    "dump_text_round_trip",
    "read_link_lists",
    "link_list_rejects",
    "export_link_lists",
    "export_alpha_shards",
    "explode_links",
    "out_degrees",
    "adjacency_lists",
    "boundary_pages",
    "graph_summary",
    "link_stats",
    "red_links",
    "in_degree_counts",
    "dangling_articles",
    "reciprocal_links",
    "out_degree_histogram",
    "in_degree_histogram",
    "top_linkers",
    "link_diff_between_dates",
    "clean_edge_list",
    "initial_ranks",
    "in_links",
    "order_ranks",
    "checkpoint_validation",
    "append_feed_revisions",
    "upsert_feed_into_snapshot",
    "late_feed_revisions",
    "iteration_stats",
    "contributions_drop",
    "contributions_hold",
    "reverted_edits",
    "links_in_periods",
    "link_circles",
]

# Iterated rankings, keyed by their leading columns, compared within a tolerance.
RANKED = {
    "rank_as_of": 1,
    "rank_latest": 1,
    "rank_history": 2,
    "rank_mass_by_round": 1,
    "ranks_at_monthly_cutoffs": 2,
    "rank_change_between_dates": 1,
    "top_k_pages": 1,
    "policy_comparison": 1,
    "rank_from_link_lists": 1,
    "rank_with_feed": 1,
    "damped_ranks": 1,
    "top_pages_per_shard": 2,
    "related_pages": 2,
    "update_ranks_with_feed": 1,
}

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", EXACT)
def test_exact(spark, data_root, name, scale):
    folder = data_root / scale
    df = getattr(jobs, f"{name}_job")(spark, str(folder))
    cols, expected = duckdb_rows(folder, getattr(duckdb_sql, name.upper()))
    assert df.columns == cols
    got = normalised(df.collect())
    want = normalised(expected)
    assert got == want, (
        f"{sum((got - want).values())} rows only in spark, e.g. {list((got - want))[:3]}; "
        f"{sum((want - got).values())} only in duckdb, e.g. {list((want - got))[:3]}"
    )


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(RANKED))
def test_ranked(spark, data_root, name, scale):
    folder = data_root / scale
    df = getattr(jobs, f"{name}_job")(spark, str(folder))
    cols, expected = duckdb_rows(folder, getattr(duckdb_sql, name.upper()))
    assert df.columns == cols
    assert close_rows(df.collect(), expected, RANKED[name]) == []

