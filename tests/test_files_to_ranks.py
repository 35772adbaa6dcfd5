"""Rankings from files equal those from tables; deletions and redirects follow their rules."""

from __future__ import annotations

import duckdb
import pytest

from linkrank.plans import jobs


def _ranks(df) -> dict:
    return {r.title: r.rank for r in df.collect()}


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_ranks_from_files_equal_ranks_from_tables(spark, data_root, name):
    folder = str(data_root / name)
    for got, want in (
        (jobs.rank_dump_files_job(spark, folder), jobs.rank_as_of_job(spark, folder)),
        (jobs.rank_exported_lists_job(spark, folder), jobs.rank_latest_job(spark, folder)),
    ):
        got, want = _ranks(got), _ranks(want)
        assert got.keys() == want.keys()
        assert all(abs(got[t] - want[t]) < 1e-9 * max(1, want[t]) for t in want)


def test_deleted_pages_leave_the_snapshot(spark, data_root):
    folder = str(data_root / "sf0.01")
    before = {r.title: r.rev_id for r in jobs.upsert_feed_into_snapshot_job(spark, folder).collect()}
    through = dict(duckdb.sql(f"SELECT title, max(through_rev_id) FROM '{folder}/page_deletions.parquet' GROUP BY 1").fetchall())
    got = {r.title: r.rev_id for r in jobs.apply_page_deletions_job(spark, folder).collect()}
    assert got == {t: i for t, i in before.items() if i > through.get(t, -1)}
    assert len(got) < len(before)


def test_redirects_pair_spellings_with_articles(spark, data_root):
    folder = str(data_root / "sf0.01")
    variants = jobs.case_variant_titles_job(spark, folder).collect()
    articles = {}
    for r in variants:
        if r.is_article:
            articles.setdefault(r.folded, []).append(r.title)
    want = {(r.title, a, len(articles[r.folded])) for r in variants if not r.is_article for a in articles.get(r.folded, [])}
    assert {tuple(r) for r in jobs.title_redirects_job(spark, folder).collect()} == want and want
