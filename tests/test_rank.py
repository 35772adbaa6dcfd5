"""The damped recurrence: golden values, tiny graphs and random graphs against a plain loop."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from linkrank.operators.rank import iteration_stats, link_ranks, rank_history, rank_mass_by_round
from linkrank.plans.pipelines import rank_as_of, rank_latest, ranks_at_cutoffs
from tests.fixtures import as_map, edges_df, golden_records

AS_OF = {
    1: {"A": 1, "B": 0.575, "C": 1.425, "E": 1, "F": 0.575, "X": 0.575},
    2: {"A": 1.36125, "B": 0.575, "C": 1.244375, "F": 0.575, "X": 0.394375},
    3: {"A": 1.20771875, "B": 0.72853125, "C": 0.97290625, "X": 0.394375},
    10: {"A": 0.747376384871, "B": 0.475877269745, "C": 0.68340208532, "X": 0.357524815576},
}

LATEST = {
    1: {"A": 1.425, "B": 0.716666666667, "C": 1.28333333333, "E": 1, "F": 1, "X": 0.575},
    2: {"A": 1.54541666667, "B": 0.9575, "C": 1.28333333333, "E": 1, "F": 1.12041666667, "X": 0.454583333333},
    3: {"A": 1.54541666667, "B": 1.02573611111, "C": 1.41980555556, "E": 1, "F": 1.12041666667, "X": 0.5569375},
    10: {"A": 1.63487125468, "B": 1.07585316488, "C": 1.4947768089, "E": 1, "F": 1.20987125468, "X": 0.606850226456},
}


def _close(got: dict, want: dict, tol: float = 1e-9) -> bool:
    return got.keys() == want.keys() and all(abs(got[k] - want[k]) <= tol for k in want)


@pytest.mark.parametrize("rounds", sorted(AS_OF))
def test_rank_as_of_golden(spark, rounds):
    got = as_map(rank_as_of(golden_records(spark), "2008-01-01", rounds))
    assert _close(got, AS_OF[rounds], 1e-11)


def test_rank_as_of_order_and_text(spark, tmp_path):
    out = tmp_path / "ranks"
    ordered = rank_as_of(golden_records(spark), "2008-01-01", 1, output_path=str(out))
    assert [r.title for r in ordered.collect()] == ["C", "A", "E", "B", "F", "X"]
    lines = [ln for p in sorted(out.glob("part-*")) for ln in p.read_text().splitlines()]
    # 0.15 + 0.85 * 1.5 is 1.4249999999999998 as a double; the text keeps every digit.
    assert lines == ["C 1.4249999999999998", "A 1.0", "E 1.0", "B 0.575", "F 0.575", "X 0.575"]
    with pytest.raises(Exception):
        rank_as_of(golden_records(spark), "2008-01-01", 1, output_path=str(out))


@pytest.mark.parametrize("rounds", sorted(LATEST))
def test_rank_latest_golden(spark, rounds):
    got = as_map(rank_latest(golden_records(spark), rounds))
    assert _close(got, LATEST[rounds], 1e-11)


def test_rank_latest_writes_rounds_and_text(spark, tmp_path):
    ordered = rank_latest(
        golden_records(spark), 2, output_path=str(tmp_path / "out"), rounds_dir=str(tmp_path / "rounds"),
        link_list_path=str(tmp_path / "lists"),
    )
    rows = ordered.collect()
    assert [r.title for r in rows] == ["A", "B", "C", "E", "F", "X"]
    lines = [ln for p in sorted((tmp_path / "out").glob("part-*")) for ln in p.read_text().splitlines()]
    assert [ln.split("\t")[0] for ln in lines] == [r.title for r in rows]
    assert [float(ln.split("\t")[1]) for ln in lines] == [r.rank for r in rows]
    r1 = spark.read.parquet(str(tmp_path / "rounds" / "iteration=1"))
    assert _close(as_map(r1), LATEST[1], 1e-11)
    lists = sorted(ln for p in (tmp_path / "lists").glob("part-*") for ln in p.read_text().splitlines())
    assert "A\t10 MAIN B B C A" in lists and "F\t60 MAIN" in lists


def test_zero_rounds_give_starting_ranks(spark):
    got = as_map(rank_as_of(golden_records(spark), "2008-01-01", 0))
    assert got == {"A": 1.0, "B": 1.0, "C": 1.0, "D": 1.0, "E": 1.0}
    with pytest.raises(ValueError):
        rank_as_of(golden_records(spark), "2008-01-01", -1)


@pytest.mark.parametrize("unranked", ["drop", "hold"])
def test_small_graphs(spark, unranked):
    assert link_ranks(edges_df(spark, []), 3, unranked).count() == 0
    cycle = edges_df(spark, [("P", "Q"), ("Q", "P")])
    assert as_map(link_ranks(cycle, 5, unranked)) == {"P": 1.0, "Q": 1.0}
    chain = edges_df(spark, [("P", "Q"), ("Q", "R")])
    hist = rank_history(chain, 3, unranked)
    by_round = defaultdict(dict)
    for r in hist.collect():
        by_round[r.iteration][r.title] = r.rank
    if unranked == "drop":
        assert dict(by_round) == {1: {"Q": 1.0, "R": 1.0}, 2: {"R": 1.0}}
    else:
        assert dict(by_round) == {k: {"Q": 1.0, "R": 1.0} for k in (1, 2, 3)}


def test_iteration_stats(spark):
    chain = edges_df(spark, [("P", "Q"), ("Q", "R")])
    rows = [tuple(r) for r in iteration_stats(chain, 3, "hold").orderBy("iteration").collect()]
    assert rows == [(1, 2, 2, 1), (2, 2, 2, 1), (3, 2, 2, 1)]
    drop = [tuple(r) for r in iteration_stats(chain, 3, "drop").orderBy("iteration").collect()]
    assert drop == [(1, 2, 2, 1), (2, 1, 1, 1), (3, 0, 0, 0)]


def test_golden_iteration_stats_hold(spark):
    from linkrank.operators.graph import explode_links
    from linkrank.plans.pipelines import snapshot

    edges = explode_links(snapshot(golden_records(spark)))
    rows = {tuple(r)[1:] for r in iteration_stats(edges, 4, "hold").collect()}
    assert rows == {(6, 11, 2)}


def plain_loop_ranks(edges, rounds, hold, distinct, damping=0.85, offset=0.15):
    """A plain-Python run of the recurrence, for comparison."""
    kept = [(u, v) for u, v in edges if u is not None and v is not None and u != v]
    weight = Counter(set(kept)) if distinct else Counter(kept)
    deg = Counter()
    for (u, _v), w in weight.items():
        deg[u] += w
    ranks = {u: 1.0 for u in deg}
    history = [dict(ranks)]
    for _ in range(rounds):
        sums = {}
        for (u, v), w in weight.items():
            if u in ranks:
                c = ranks[u]
            elif hold:
                c = 1.0
            else:
                continue
            sums[v] = sums.get(v, 0.0) + c * w / deg[u]
        ranks = {v: offset + damping * s for v, s in sums.items()}
        history.append(dict(ranks))
    return history


titles = st.sampled_from(["a", "b", "c", "d", "e", "F", "é", None])
edge_lists = st.lists(st.tuples(titles, titles), max_size=14)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(edges=edge_lists, hold=st.booleans(), distinct=st.booleans(), rounds=st.integers(0, 4))
def test_random_graphs_match_a_plain_loop(spark, edges, hold, distinct, rounds):
    policy = "hold" if hold else "drop"
    got = as_map(link_ranks(edges_df(spark, edges), rounds, policy, distinct=distinct, save_every=2))
    want = plain_loop_ranks(edges, rounds, hold, distinct)[-1]
    assert _close(got, want)
    if rounds >= 1:
        assert all(r > 0.15 for r in got.values())


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(edges=edge_lists)
def test_rank_mass_matches_history(spark, edges):
    df = edges_df(spark, edges)
    mass = {r.iteration: (r.n_ranked, r.total_rank) for r in rank_mass_by_round(df, 3, "drop").collect()}
    hist = plain_loop_ranks(edges, 3, False, True)
    want = {k: (len(h), sum(h.values())) for k, h in enumerate(hist) if h}
    assert mass.keys() == want.keys()
    assert all(mass[k][0] == want[k][0] and abs(mass[k][1] - want[k][1]) < 1e-9 for k in want)


def test_partition_count_does_not_change_ranks(spark):
    edges = [(f"p{i}", f"p{(i * 7 + 3) % 23}") for i in range(40)] + [(f"p{i}", "hub") for i in range(0, 40, 3)]
    want = plain_loop_ranks(edges, 6, True, False)[-1]
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for n in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            assert _close(as_map(link_ranks(edges_df(spark, edges), 6, "hold", save_every=4)), want)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def test_several_cutoffs_in_one_loop_equal_separate_runs(spark):
    recs = golden_records(spark)
    both = ranks_at_cutoffs(recs, ["2007-06-01", "2008-01-01"], 3).collect()
    for day in ("2007-06-01", "2008-01-01"):
        keyed = {r.title: r.rank for r in both if str(r.cutoff) == day}
        assert _close(keyed, as_map(rank_as_of(recs, day, 3)))


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(edges=edge_lists, hold=st.booleans())
def test_rank_convergence_matches_a_plain_loop(spark, edges, hold):
    from linkrank.operators.rank import rank_convergence

    policy = "hold" if hold else "drop"
    got = {r.iteration: (r.n_ranked, r.n_changed, r.max_delta) for r in rank_convergence(edges_df(spark, edges), 4, policy).collect()}
    hist = plain_loop_ranks(edges, 4, hold, not hold)
    for k in range(1, 5):
        prev, cur = hist[k - 1], hist[k]
        both = prev.keys() & cur.keys()
        changed = len(prev.keys() ^ cur.keys()) + sum(abs(cur[t] - prev[t]) > 1e-6 for t in both)
        n_ranked, n_changed, max_delta = got[k]
        assert (n_ranked, n_changed) == (len(cur), changed)
        if both:
            assert abs(max_delta - max(abs(cur[t] - prev[t]) for t in both)) < 1e-9
        else:
            assert max_delta is None


def test_integer_page_ids_rank_like_titles(spark):
    pairs = [(1, 2), (2, 3), (3, 1), (1, 3), (4, 1), (4, 4), (None, 2)]
    ints = spark.createDataFrame(pairs, "src bigint, dst bigint")
    got = as_map(link_ranks(ints, 5, "hold", distinct=False))
    want = plain_loop_ranks(pairs, 5, True, False)[-1]
    assert _close(got, want)
    assert all(isinstance(t, int) for t in got)
