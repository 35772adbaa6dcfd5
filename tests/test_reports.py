"""Estimating reports stay inside their error bounds; title folding matches plain Python."""

from __future__ import annotations

import math
import unicodedata
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from linkrank.functions.unicode import fold, fold_title
from linkrank.plans import duckdb_sql, jobs
from tests.compare import duckdb_rows

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_targets_within_five_percent(spark, data_root, scale):
    folder = data_root / scale
    got = {r.month: r.n_targets for r in jobs.approx_distinct_targets_job(spark, str(folder)).collect()}
    _, exact = duckdb_rows(folder, duckdb_sql.EXACT_DISTINCT_TARGETS)
    want = dict(exact)
    assert got.keys() == want.keys()
    assert all(abs(got[m] - want[m]) <= 0.05 * want[m] for m in want)


@pytest.mark.parametrize("scale", SCALES)
def test_heavy_targets_meet_the_bounds(spark, data_root, scale):
    folder = data_root / scale
    got = {r.title: r.n_mentions for r in jobs.approx_heavy_targets_job(spark, str(folder)).collect()}
    _, exact = duckdb_rows(folder, duckdb_sql.EXACT_MENTIONS)
    counts = dict(exact)
    n = sum(counts.values())
    share = jobs.HEAVY_SHARE
    assert {t for t, c in counts.items() if c >= share * n} <= got.keys()
    assert all(counts[t] >= (share - 0.001) * n for t in got)
    assert all(abs(got[t] - counts[t]) <= 0.001 * n for t in got)


@pytest.mark.parametrize("scale", SCALES)
def test_rank_quantiles_land_near_their_positions(spark, data_root, scale):
    folder = data_root / scale
    got = {r.p: r.rank for r in jobs.approx_rank_quantiles_job(spark, str(folder)).collect()}
    _, ranks = duckdb_rows(folder, duckdb_sql.RANK_LATEST)
    values = sorted(r for _, r in ranks)
    n = len(values)
    assert set(got) == {0.5, 0.9, 0.99, 0.999}
    for p, v in got.items():
        target = math.ceil(p * n)
        lo, hi = max(1, math.floor(target - 0.01 * n)), min(n, math.ceil(target + 0.01 * n))
        assert any(abs(values[i - 1] - v) <= 1e-9 * max(1.0, abs(v)) for i in range(lo, hi + 1)), p


@pytest.mark.parametrize("scale", SCALES)
def test_case_variants_match_plain_python(spark, data_root, scale):
    folder = data_root / scale
    _, latest = duckdb_rows(folder, duckdb_sql.LATEST_REVISIONS)
    articles = {r[0] for r in latest}
    mentions = defaultdict(int)
    for title, _rid, _ts, _day, links in latest:
        for link in links:
            if link != title:
                mentions[link] += 1
    titles = articles | set(mentions)
    groups = defaultdict(set)
    for t in titles:
        groups[unicodedata.normalize("NFC", t).casefold()].add(t)
    want = {
        t: (f, t in articles, mentions.get(t, 0)) for f, ts in groups.items() if len(ts) >= 2 for t in ts
    }
    got = {r.title: (r.folded, r.is_article, r.n_mentions) for r in jobs.case_variant_titles_job(spark, str(folder)).collect()}
    assert got == want


def test_titles_fold_alike_in_spark_and_in_python(spark):
    titles = ["Plain_TITLE", "", None, "STRASSE", "Straße", "İ", "Café", "ÉTÉ", "a\nB"]
    got = spark.createDataFrame([(t,) for t in titles], "t string").select("t", fold(F.col("t")).alias("f")).collect()
    assert [r.f for r in got] == [fold_title(t) for t in titles]
