"""Periodic runs against a search over every period."""

from __future__ import annotations

import random

from linkrank.llm import periods


def every_run(words: list[str]) -> list[tuple[int, int, int]]:
    """(start, period, length) by comparing all words with those of every period."""
    found: dict[tuple[int, int], int] = {}
    for q in range(1, len(words) // 4 + 1):
        start = 0
        for i in range(len(words) - q + 1):
            if i == len(words) - q or words[i] != words[i + q]:
                if i - start + q >= max(6, 4 * q):
                    found.setdefault((start, i - start + q), q)
                start = i + 1
    return sorted((start, q, length) for (start, length), q in found.items())


def some_text(rng: random.Random) -> str:
    letters = rng.choice(["ab", "abcdefghij"])
    words = rng.choices(letters, k=rng.randrange(80))
    for _ in range(rng.randrange(3)):
        at, loop = rng.randrange(len(words) + 1), rng.choices(letters, k=rng.randrange(1, 40))
        words[at:at] = (loop * 300)[: rng.randrange(1, 300)]
    return rng.choice([" ", "\n ", "\t"]).join(words)


def test_runs_equal_a_search_over_every_period(spark):
    rng = random.Random(4)
    texts = [None, "", " ", "a", "a a a a a", "a a a a a a", *[some_text(rng) for _ in range(400)], "b c " * 40_000]
    rows = [(k, t, "x", 1) for k, t in enumerate(texts)] + [(3, "z " * 9, "x", 1), (4, texts[5], "x", 1), (None, texts[5], "x", 1), (None, texts[5], "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, runs string, period int")
    got = sorted((r.id is None, r.id or 0, r.collapsed, [tuple(x) for x in r.runs]) for r in periods.collapse_runs(docs).collect())
    want = []
    for k, text, *_ in rows:
        words = (text or "").split()
        runs = every_run(words) if len(words) < 9000 else [(0, 2, 80_000)]
        gone = {i for start, q, length in runs for i in range(start + q, start + length)}
        want.append((k is None, k or 0, " ".join(w for i, w in enumerate(words) if i not in gone), runs))
    assert got == sorted(want)
    assert periods.run_report(docs.limit(0)).count() == 0


def test_the_strongest_run_is_reported(spark):
    texts = ["a a a a a a x b b b b b b", "c d " * 5 + "y " + "e f g " * 5, "no run here"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r.doc_id: (r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in periods.run_report(docs).collect()}
    assert got == {0: (2, 0, 6, 1, 6000), 1: (2, 0, 10, 2, 5000), 2: (0, None, None, None, None)}
