"""Large columns are shuffled once, and pages are never taken for one another."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from linkrank.operators.history import link_history
from linkrank.operators.revisions import latest_per_cutoff
from linkrank.plans import circles, pipelines
from linkrank.sources.dump_text import file_lines


def shuffles(df) -> list[str]:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if "Exchange " in line]


def test_snapshots_of_many_days_are_not_shuffled_by_day(spark):
    revisions = spark.createDataFrame(
        [("A", 1, "t", dt.date(2007, 1, 5), ["B"]), ("A", 2, "t", dt.date(2007, 2, 5), ["C"])],
        "title string, rev_id bigint, ts_text string, rev_date date, links array<string>",
    )
    days = [dt.date(2007, m, 1) for m in (2, 3, 4)]
    snapshots = latest_per_cutoff(revisions, [(d, d) for d in days], "cutoff", "date")
    assert shuffles(snapshots) and not any("cutoff" in line for line in shuffles(snapshots))
    assert {(r["cutoff"].month, *r["links"]) for r in snapshots.collect()} == {(2, "B"), (3, "C"), (4, "C")}


def test_pages_that_share_a_number_are_numbered_anew(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(pipelines, "title_hash", lambda title, salt: F.xxhash64(title) if salt else F.length(title).cast("bigint"))
    pages = spark.createDataFrame([("A", ["B", "C"]), ("B", [])], "title string, links array<string>")
    names, _ = pipelines.page_numbers(pages, str(tmp_path / "names"))
    assert sorted(r["title"] for r in names.collect()) == ["A", "B", "C"]
    assert names.select("number").distinct().count() == 3


def test_texts_of_dump_files_are_shuffled_once(spark):
    records = spark.createDataFrame([("f", 9, "b"), ("f", 0, "a"), ("f", 0, "a"), ("g", 0, "c")], "dump_file string, byte_offset bigint, value string")
    lines = file_lines(records)
    assert len(shuffles(lines)) == 1
    assert sorted((r["file"], r["value"]) for r in lines.collect()) == [("f", "\nb"), ("f", "a"), ("g", "c")]


def test_link_lists_are_dealt_to_all_partitions(spark):
    revisions = spark.createDataFrame(
        [("A", 1, "t", dt.date(2007, 1, 5), ["B"]), ("A", 2, "t", dt.date(2007, 2, 5), ["C"])],
        "title string, rev_id bigint, ts_text string, rev_date date, links array<string>",
    )
    dealt = shuffles(link_history(revisions))
    assert len(dealt) == 3 and all("REPARTITION_BY_NUM" in line for line in dealt)


def test_searches_never_broadcast_what_they_found(spark, tmp_path, monkeypatch):
    plans, store = [], circles.stored

    def watched(df, path):
        plans.extend(df._jdf.queryExecution().executedPlan().toString().splitlines())
        return store(df, path)

    monkeypatch.setattr(circles, "stored", watched)
    start = spark.createDataFrame([(1, False)], "title bigint, back boolean")
    steps = circles.both_ways(spark.createDataFrame([(1, 2)], "src bigint, dst bigint"))
    assert circles.reached(start, steps, str(tmp_path / "search")).count() == 2
    joins = [line for line in plans if "LeftAnti" in line]
    assert joins and not any("Broadcast" in line for line in joins)
