"""Jobs over the link graph against plain Python, on random graphs and small examples."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from linkrank.operators.history import links_in_periods
from linkrank.operators.related import related_pages
from linkrank.operators.reverts import reverted_edits
from linkrank.plans.circles import link_circles
from linkrank.plans.hubs import hubs_and_authorities
from linkrank.plans.lost_ranks import lost_ranks
from linkrank.plans.rank_origins import explain_rank
from tests.fixtures import edges_df, joined_rows


def pages(spark, lists: dict[str, list[str]]):
    return spark.createDataFrame(sorted(lists.items()), "title string, links array<string>")


def random_lists(seed: int, n: int, most: int) -> dict[str, list[str]]:
    """Articles with repeated links, self-links and links to pages without an article."""
    rng = random.Random(seed)
    return {f"p{k:02}": [f"p{rng.randrange(n + 4):02}" for _ in range(rng.randrange(most))] for k in range(n)}


def edge_set(lists: dict[str, list[str]]) -> set[tuple[str, str]]:
    return {(a, b) for a, links in lists.items() for b in links if a != b}


def drop_rounds(edges: set[tuple[str, str]], n: int) -> list[dict[str, float]]:
    degree = defaultdict(int)
    for a, _ in edges:
        degree[a] += 1
    rounds = [{a: 1.0 for a in degree}]
    for _ in range(n):
        sums = defaultdict(float)
        for a, b in edges:
            if a in rounds[-1]:
                sums[b] += rounds[-1][a] / degree[a]
        rounds.append({b: 0.15 + 0.85 * s for b, s in sums.items()})
    return rounds


def test_related_pages_equal_all_pairs(spark, monkeypatch):
    # Small parts, so that lists are split.
    monkeypatch.setattr("linkrank.operators.related.PART_LINKS", 5)
    lists = random_lists(1, 40, 14)
    linkers = defaultdict(set)
    for a, b in edge_set(lists):
        if b in lists:
            linkers[b].add(a)
    want = set()
    for a in linkers:
        both = [(b, len(linkers[a] & linkers[b])) for b in linkers if b != a]
        scored = sorted((-n / len(linkers[a] | linkers[b]), b, n) for b, n in both if n >= 2)[:3]
        want |= {(a, pos, b, n, -score) for pos, (score, b, n) in enumerate(scored, 1)}
    assert {tuple(r) for r in related_pages(pages(spark, lists), k=3).collect()} == want
    assert related_pages(pages(spark, lists).limit(0)).count() == 0


def test_related_pages_look_up_no_linkers_of_pairs(spark):
    # 60 articles that the same 100 pages link to: 3,540 pairs with 100 common linkers each.
    articles = [f"a{k:02}" for k in range(60)]
    lists = {a: [] for a in articles} | {f"p{k:03}": articles for k in range(100)}
    found = related_pages(pages(spark, lists), k=3)
    assert {(r["n_shared"], r["score"]) for r in found.collect()} == {(100, 1.0)}
    assert joined_rows(found) < 3 * 60 * 100


@pytest.mark.parametrize("most", [2, 4])
def test_link_circles_equal_plain_search(spark, tmp_path, most):
    lists = random_lists(most, 45, most)
    edges = {(a, b) for a, b in edge_set(lists) if b in lists}
    reach = {a: {a} for a in lists}
    for _ in lists:
        for a, b in edges:
            for found in reach.values():
                if a in found:
                    found.add(b)
    circle = {a: {b for b in reach[a] if a in reach[b]} for a in lists}
    core = min(circle.values(), key=lambda c: (-len(c), min(c)))
    region = lambda a: "core" if a in core else "in" if core <= reach[a] else "out" if a in reach[min(core)] else "other"
    got = {tuple(r) for r in link_circles(pages(spark, lists), str(tmp_path / "circles")).collect()}
    assert got == {(a, min(circle[a]), len(circle[a]), region(a)) for a in lists}
    assert link_circles(pages(spark, lists).limit(0), str(tmp_path / "none")).count() == 0


def test_lost_ranks_equal_the_rounds(spark, tmp_path):
    lists = random_lists(5, 40, 3) | {"chain0": ["chain1"], "chain1": ["chain2"], "chain2": ["red"], "alone": ["alone"]}
    edges = edge_set(lists)
    rounds = drop_rounds(edges, 60)
    titles = {t for r in rounds for t in r}
    want = {t: max(k for k, r in enumerate(rounds) if t in r) for t in titles if t not in rounds[-1]}
    want |= {t: None for t in lists if t not in titles}
    got = {r.title: r.last_round for r in lost_ranks(pages(spark, lists), str(tmp_path / "lost")).collect()}
    assert got == want and got["red"] == 3 and got["alone"] is None


def test_amounts_and_direct_shares_sum_to_the_rank(spark, tmp_path):
    two = explain_rank(edges_df(spark, [("A", "B"), ("B", "A")]), "A", 1, str(tmp_path / "two"))
    assert {tuple(r) for r in two.collect()} == {("A", 0.15, 0.0), ("B", 0.85, 0.85)}
    edges = edge_set(random_lists(7, 20, 4))
    rounds = drop_rounds(edges, 5)
    page = max(rounds[-1], key=rounds[-1].get)
    got = explain_rank(edges_df(spark, edges), page, 5, str(tmp_path / "many")).collect()
    assert sum(r.amount for r in got) == pytest.approx(rounds[-1][page], abs=1e-12)
    assert 0.15 + sum(r.direct for r in got) == pytest.approx(rounds[-1][page], abs=1e-12)
    # Without what one page brings in, the rank is smaller by just its amount.
    degree = {a: sum(x == a for x, _ in edges) for a, _ in edges}
    origin = max(got, key=lambda r: r.amount).origin
    brought = {t: float(t == origin) for t in rounds[0]}
    for k in range(1, 6):
        passed = defaultdict(float)
        for a, b in edges:
            passed[b] += 0.85 * brought.get(a, 0) / degree[a]
        passed[origin] += 0.15 * (origin in rounds[k])
        brought = passed
    assert brought[page] == pytest.approx(max(r.amount for r in got), abs=1e-12)
    assert explain_rank(edges_df(spark, [("A", "B")]), "A", 2, str(tmp_path / "none")).count() == 0


def test_hubs_and_authorities_equal_a_plain_loop(spark, tmp_path):
    small = hubs_and_authorities(edges_df(spark, [("A", "C"), ("B", "C"), ("B", "D"), ("A", "C")]), str(tmp_path / "small"), 1)
    got = {r.title: (round(r.hub, 12), round(r.authority, 12)) for r in small.collect()}
    assert got == {"A": (0.4, 0), "B": (0.6, 0), "C": (0, round(2 / 3, 12)), "D": (0, round(1 / 3, 12))}
    edges = edge_set(random_lists(8, 30, 5))
    hub = {a: 1.0 for a, _ in edges}
    for _ in range(12):
        authority, new = defaultdict(float), defaultdict(float)
        for a, b in edges:
            authority[b] += hub[a]
        for a, b in edges:
            new[a] += authority[b]
        hub = {a: s / sum(new.values()) for a, s in new.items()}
    for tolerance in (None, 0.0):
        found = hubs_and_authorities(edges_df(spark, edges), str(tmp_path / f"many{tolerance}"), 12, tolerance).collect()
        for r in found:
            assert r.hub == pytest.approx(hub.get(r.title, 0), abs=1e-12)
            assert r.authority == pytest.approx(authority.get(r.title, 0) / sum(authority.values()), abs=1e-12)
    early = hubs_and_authorities(edges_df(spark, edges), str(tmp_path / "early"), 50, 0.01)
    assert early.agg(F.round(F.sum("hub"), 9)).first()[0] == 1 and not (tmp_path / "early" / "hubs=50").exists()


def test_reverts_name_the_revision_restored(spark, monkeypatch):
    monkeypatch.setattr("linkrank.operators.reverts.SPAN", 3)
    rng = random.Random(9)
    states = {"A": ["x", "y", "y", "x", "x"], "B": ["", "x", ""], "C": rng.choices("pqr", k=60)}
    rows = [(t, k, "2005", None, list(s)) for t, line in states.items() for k, s in enumerate(line, 1)]
    want = set()
    for t, line in states.items():
        for k, s in enumerate(line, 1):
            earlier = [j for j in range(1, k) if line[j - 1] == s]
            if earlier and line[k - 2] != s:
                want.add((t, k, earlier[-1], k - earlier[-1] - 1, len(s)))
    table = spark.createDataFrame(rows + rows[:4], "title string, rev_id bigint, ts_text string, rev_date date, links array<string>")
    assert {tuple(r) for r in reverted_edits(table).collect()} == want and ("A", 4, 1, 2, 1) in want


def test_days_in_a_cut_period_add_up(spark):
    held = "src string, dst string, first_cutoff date, last_cutoff date"
    history = spark.createDataFrame(
        [("A", "B", "2005-03-02", "2005-03-10"), ("A", "B", "2005-06-01", None), ("C", "D", "1999-01-01", "2005-01-01")],
        held.replace("date", "string"),
    ).select("src", "dst", F.to_date("first_cutoff").alias("first_cutoff"), F.to_date("last_cutoff").alias("last_cutoff"))
    spans = [("spring", "2005-01-01", "2005-04-30"), ("all", "2000-01-01", "2009-12-31"), ("half", "2000-01-01", "2005-06-30"), ("rest", "2005-07-01", "2009-12-31"), ("back", "2005-02-01", "2005-01-01")]
    periods = spark.createDataFrame(spans, "period string, a string, b string").selectExpr("period", "date(a) first_day", "date(b) last_day")
    got = {(r.period, r.src): r.n_days for r in links_in_periods(history, periods).collect()}
    assert got["spring", "A"] == 9 and got["spring", "C"] == 1 and ("rest", "C") not in got and "back" not in {p for p, _ in got}
    assert got["half", "A"] + got["rest", "A"] == got["all", "A"] == 9 + 1675
