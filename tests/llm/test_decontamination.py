"""Benchmark leaks against aligning every item with every text, and with stock phrases."""

from __future__ import annotations

import random

import numpy as np

from linkrank.llm import decontaminate
from linkrank.llm.decontaminate import align, plain_words


def some_words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("abcdefghij", k=4)) for _ in range(n)]


def edited(rng: random.Random, words: list[str], share: float) -> list[str]:
    """A copy with words replaced, left out or put in."""
    made = []
    for word in words:
        change = rng.random() / share
        made += [word] if change >= 1 else [["other"], [], [word, "more"]][int(change * 3)]
    return made


def test_leaks_equal_aligning_everything(spark):
    rng = random.Random(11)
    stock = "which of the following is true about the".split()
    items = [[*stock, *some_words(rng, rng.randrange(8, 40)), *rng.choice([[], stock])] for _ in range(40)]
    texts = [stock * 20, some_words(rng, 300)]
    for item in items[:30]:
        texts.append([*some_words(rng, rng.randrange(30)), *edited(rng, item, 0.12), *stock, *some_words(rng, 60)])
    texts += [edited(rng, items[0], 0.1) for _ in range(20)] + [items[0]] * 30  # one item is everywhere
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id bigint, text string")
    bench = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(items)], "item_id int, text string")
    want = set()
    for d, text in enumerate(texts):
        for i, item in enumerate(items):
            number: dict[str, int] = {}
            a, b = (np.array([number.setdefault(w, len(number)) for w in ws]) for ws in (item, text))
            if align(a, b) >= 0.5 * len(item):
                want.add((d, i, align(a, b) / len(item)))
    got = {tuple(r) for r in decontaminate.find_leaks(docs, bench).collect()}
    assert got == want and len(want) > 70


def test_stock_phrases_are_no_seeds(spark):
    rng = random.Random(12)
    stock = "which of the following".split()
    items = [(k, " ".join([*stock, *some_words(rng, 30)])) for k in range(300)]
    seeds = decontaminate.item_seeds(spark.createDataFrame(items, "number bigint, text string"))
    assert seeds.groupBy("gram").count().agg({"count": "max"}).first()[0] == 1
    assert seeds.groupBy("number").count().agg({"count": "min"}).first()[0] >= 16


def test_quotes_nulls_and_repeated_ids(spark):
    item = "the “quick” brown fox—it jumps over lazy dogs"
    assert plain_words(item) == "the quick brown fox it jumps over lazy dogs".split()
    rows = [(None, item.upper()), (1, None), (1, ""), (1, f"so {item}"), (2, "clean words only"), (2, item), (3, "two words")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id bigint, text string, digest string")
    bench = spark.createDataFrame([(7, item), (7, item), (8, None), (9, "two words")], "item_id bigint, text string")
    assert {tuple(r) for r in decontaminate.find_leaks(docs, bench).collect()} == {(k, 7, 1.0) for k in (None, 1, 2)}
    kept = decontaminate.drop_leaks(docs, bench)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.text or "") for r in kept.collect()) == [(1, ""), (1, ""), (2, "clean words only"), (3, "two words")]
    assert decontaminate.drop_leaks(docs, bench.limit(0)).count() == len(rows)
    assert decontaminate.find_leaks(docs.limit(0), bench).count() == 0
