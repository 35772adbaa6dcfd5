"""Ranks updated for changed pages against ranking the whole graph again."""

from __future__ import annotations

import random

from linkrank.operators.graph import explode_links
from linkrank.operators.rank import link_ranks
from linkrank.plans.rank_updates import _messages, _pages, final_ranks, start_state, update_state
from tests.fixtures import as_map
from tests.test_shuffles import shuffles

ROUNDS = 4


def test_updates_equal_a_full_ranking(spark, tmp_path):
    rng = random.Random(6)
    # "far" pages link only to each other.
    pages = {f"p{k}": [f"p{rng.randrange(14)}" for _ in range(rng.randrange(6))] for k in range(12)}
    pages |= {f"far{k}": [f"far{(k + 1) % 4}", f"far{(k + 2) % 4}"] for k in range(4)}
    table = lambda: spark.createDataFrame(sorted(pages.items()), "title string, links array<string>")
    before = table()
    state = start_state(before, ROUNDS, str(tmp_path / "start"))
    edits = [{"p3": []}, {"p3": ["p3", "new", "new"], "p5": ["p1"]}, {"new": ["p0", "far9"]}, {"p0": None, "p7": ["p2"] * 3}, {}]
    for number, edit in enumerate(edits):
        for title, links in edit.items():
            pages.pop(title, None)
            if links is not None:
                pages[title] = links
        after, path = table(), tmp_path / f"batch{number}"
        state = update_state(state, before, after, ROUNDS, str(path))
        got, want = as_map(final_ranks(state)), as_map(link_ranks(explode_links(after), ROUNDS, "hold", distinct=False))
        assert got.keys() == want.keys()
        assert all(abs(got[t] - want[t]) < 1e-12 for t in want)
        moved = spark.read.parquet(str(path / f"round={ROUNDS}"))
        assert moved.where("title like 'far_' and title <> 'far9'").count() == 0
        assert edit or moved.count() == 0
        before = after


def test_rounds_never_move_link_lists(spark, tmp_path):
    before = spark.createDataFrame([("A", ["B", "C"]), ("B", ["A"])], "title string, links array<string>")
    state = start_state(before, 2, str(tmp_path / "start"))
    pages = _pages(state, before, before.where("title = 'A'")).persist()
    pages.count()
    moved = spark.createDataFrame([("A", 1, 0.5)], "title string, n_in bigint, rank double")
    # Tables are too large for a broadcast on a large wiki.
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        sent = _messages(pages, moved, 2)
        placed_once = [line for line in shuffles(sent) if "REPARTITION_BY_NUM" not in line]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
        pages.unpersist()
    assert len(placed_once) == 2  # what moved, and what it sends
    assert {r["title"] for r in sent.collect()} == {"A", "B", "C"}
