"""Link history and link distances against plain Python."""

from __future__ import annotations

import datetime as dt

from linkrank.operators.graph import explode_links
from linkrank.operators.history import link_history
from linkrank.operators.revisions import latest_revisions, parse_revisions, revisions_before
from linkrank.plans.distances import link_distances
from linkrank.session import fresh_path
from linkrank.sources.tables import dump_records

REVISIONS = "title string, rev_id bigint, ts_text string, rev_date date, links array<string>"


def _revisions(spark, rows):
    days = [(t, n, str(d), d and dt.date(2005, 3, d), links) for t, n, d, links in rows]
    return spark.createDataFrame(days, REVISIONS)


def test_runs_end_and_start_again(spark):
    day = lambda d: dt.date(2005, 3, d)
    rows = [
        ("A", 1, 1, ["B", "B", "A"]),
        ("A", 2, 5, ["B", "C"]),
        ("A", 3, 10, []),
        ("A", 4, 12, ["B"]),
        ("A", 0, 20, ["Z"]),  # an old id with a late date changes nothing
        ("D", 1, 1, ["B"]),
        ("D", 2, 1, []),  # replaced on the same day
        ("E", 1, None, ["B"]),
    ]
    got = {tuple(r) for r in link_history(_revisions(spark, rows)).collect()}
    assert got == {("A", "B", day(2), day(10)), ("A", "C", day(6), day(10)), ("A", "B", day(13), None)}


def test_history_gives_every_snapshot(spark, data_root):
    revisions = parse_revisions(dump_records(spark, str(data_root / "sf0.001"))).cache()
    history = link_history(revisions).collect()
    for cutoff in [dt.date(2004, 5, 6), dt.date(2007, 1, 1), dt.date(2009, 1, 1)]:
        edges = explode_links(latest_revisions(revisions_before(revisions, cutoff))).where("src != dst").distinct()
        then = [(r.src, r.dst) for r in history if r.first_cutoff <= cutoff and (r.last_cutoff is None or r.last_cutoff >= cutoff)]
        assert sorted(then) == sorted(map(tuple, edges.collect()))


def test_distances(spark):
    chain = [(f"p{n}", 1, 1, [f"p{n + 1}", f"p{n}", "red"]) for n in range(6)]
    rows = [*chain, ("p6", 1, 1, ["p0", "p3"]), ("far", 1, 1, ["p0"]), ("p1x", 1, 1, [])]
    table = _revisions(spark, rows)
    got = {r.title: r.distance for r in link_distances(table, "p0", fresh_path(spark, "d")).collect()}
    assert got == {**{f"p{n}": n for n in range(7)}, "far": None, "p1x": None}
    missing = link_distances(table, "red", fresh_path(spark, "d")).collect()
    assert len(missing) == 9 and all(r.distance is None for r in missing)
