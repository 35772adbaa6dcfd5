"""Page communities against planted groups and a plain Louvain search."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from linkrank.plans.communities import page_communities
from tests.test_page_relations import edge_set, pages


def modularity(pairs: set[frozenset[str]], group: dict[str, str]) -> float:
    inside = sum(len({group[t] for t in p}) == 1 for p in pairs)
    degrees = Counter(group[t] for p in pairs for t in p)
    return inside / len(pairs) - sum((d / 2 / len(pairs)) ** 2 for d in degrees.values())


def louvain(pairs: set[frozenset[str]], seed: int) -> dict[str, str]:
    """Titles, then groups of them, move one by one while that raises the score."""
    group = {t: t for p in pairs for t in p}
    while True:
        weights = defaultdict(Counter)
        for a, b in map(sorted, pairs):
            weights[group[a]][group[b]] += 1
            weights[group[b]][group[a]] += 1
        degree = {a: sum(w.values()) for a, w in weights.items()}
        own, total, order = {a: a for a in weights}, Counter(degree), sorted(weights)
        random.Random(seed).shuffle(order)
        moved = True
        while moved:
            moved = False
            for a in order:
                near = Counter({own[a]: 0})
                for b, n in weights[a].items():
                    if b != a:
                        near[own[b]] += n
                total[own[a]] -= degree[a]
                gain = {c: n - degree[a] * total[c] / 2 / len(pairs) for c, n in near.items()}
                best = max(gain, key=gain.get)
                if gain[best] > gain[own[a]] + 1e-9:
                    own[a], moved = best, True
                total[own[a]] += degree[a]
        if all(a == c for a, c in own.items()):
            return group
        group = {t: own[c] for t, c in group.items()}


def found_groups(spark, lists, path) -> dict[str, str]:
    rows = page_communities(pages(spark, lists), str(path)).collect()
    group = {r.title: r.community for r in rows}
    sizes = Counter(group.values())
    assert len(rows) == len(group)
    for r in rows:
        assert r.n_pages == sizes[r.community]
        assert r.community == min(t for t, c in group.items() if c == r.community)
    return group


def test_planted_groups_are_found(spark, tmp_path):
    """Four groups of eight, each page linked to most of its group; one link leads to the next of the first three."""
    rng = random.Random(1)
    lists = {f"{g}{k}": [f"{g}{j}" for j in range(8) if rng.random() < 0.7] for g in "abcd" for k in range(8)}
    for one, other in ("ab", "bc"):
        lists[f"{one}0"].append(f"{other}1")
    lists |= {"alone": ["alone"], "none": []}
    assert found_groups(spark, lists, tmp_path / "planted") == {f"{g}{k}": f"{g}0" for g in "abcd" for k in range(8)}
    assert page_communities(pages(spark, lists).limit(0), str(tmp_path / "empty")).count() == 0
    # What every round joins holds numbers only.
    assert "string" not in dict(spark.read.parquet(str(tmp_path / "planted" / "links")).dtypes).values()


def test_score_is_close_to_the_best_plain_search(spark, tmp_path):
    """Pages that link mostly at random, with one that a third of all pages link to."""
    rng = random.Random(2)
    lists = {f"p{k:03}": [f"p{(k // 10 * 10 + rng.randrange(10)) if rng.random() < 0.4 else rng.randrange(120):03}" for _ in range(5)] for k in range(120)}
    for k in range(0, 120, 3):
        lists[f"p{k:03}"].append("hub")
    pairs = {frozenset(e) for e in edge_set(lists)}
    group = found_groups(spark, lists, tmp_path / "random")
    assert set(group) == {t for p in pairs for t in p}
    assert modularity(pairs, group) >= 0.9 * max(modularity(pairs, louvain(pairs, seed)) for seed in range(10))
    again = dict(reversed(lists.items()))
    shuffled = spark.createDataFrame(list(again.items()), "title string, links array<string>").repartition(3)
    assert {r.title: r.community for r in page_communities(shuffled, str(tmp_path / "again")).collect()} == group
