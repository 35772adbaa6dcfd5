"""Packing: exact token ids, every token once, and all limits at once."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np

from linkrank.llm import packing
from linkrank.llm.packing import Example, Limits, pack


def test_ids_equal_the_tokenizer():
    table = packing.word_ids(packing.tokenizer_json())
    rng = random.Random(1)
    latin = [chr(c) for c in [*range(9, 14), *range(32, 127), *range(0xA1, 0x180), *range(0x2010, 0x2028)]] + ["the", "'s", " "] * 9
    odd = [" ", "\x1c", "\x85", "　", "́", "é", "ΑΣ", "中文", "<|endoftext|>", "<|", "it's", "\U0001f600", "\x00", "İ"]
    for k in range(4000):
        text = "".join(rng.choices(odd if k % 2 else latin, k=9))
        want = table.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(table.encode(text), "<u4").tolist() == want, text


def test_all_limits_hold_and_no_token_is_lost():
    rng = random.Random(2)
    limits = Limits(tokens=64, segments=5, loss_tokens=30)
    sizes = [(n := rng.choice([1, 2, 7, 20, 64, 300]), rng.randrange(n + 1)) for _ in range(700)] + [(0, 0)]
    examples = [Example(k, bytes(4 * n), prompt) for k, (n, prompt) in enumerate(sizes)]
    covered, padding = defaultdict(list), 0
    for sequence in pack(examples, limits, waiting_tokens=2000, waiting=100):
        tokens = sum(size for _, _, size in sequence)
        loss = sum(max(0, start + size - max(start, e.prompt)) for e, start, size in sequence)
        assert 0 < tokens <= 64 and len(sequence) <= 5 and loss <= 30
        padding += 0 if tokens.bit_count() == 1 else 64 - tokens
        for e, start, size in sequence:
            covered[e.id].append((start, start + size))
    assert padding == 0
    for k, (n, _) in enumerate(sizes):
        ends = [0, *(end for _, end in sorted(covered[k]))]
        assert [start for start, _ in sorted(covered[k])] == ends[:-1] and ends[-1] == n


def test_few_examples_are_cut():
    rng = random.Random(3)
    examples = [Example(k, bytes(4 * rng.randrange(20, 900))) for k in range(2000)]
    sequences = list(pack(examples, Limits()))
    assert sum(map(len, sequences)) < 2000 + len(sequences)
    assert sum(sum(p[2] for p in s) == 2048 for s in sequences) > 0.97 * len(sequences)


def test_rows_with_nulls_repeats_and_clashing_names(spark):
    rows = [(1, None, 7), (2, "", 7), (2, "", 7), (None, "a b", 7), (3, "word " * 5000, 7)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, length int")
    got = packing.pack_texts(docs, packing.tokenizer_json()).collect()
    assert sum(r.length for r in got) == 1 + 1 + 1 + 3 + 5001
    places = defaultdict(int)
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == places[r.sequence_id] and len(r.ids) == 4 * r.length
        places[r.sequence_id] += r.length
    assert packing.pack_texts(docs.limit(0), packing.tokenizer_json()).count() == 0
    # Made up for the test: a question bears no loss, its answer does.
    asked = spark.createDataFrame([(k, "what is it", "a stone") for k in range(40)], "doc_id int, question string, text string")
    tight = packing.pack_texts(asked, packing.tokenizer_json(), Limits(loss_tokens=6), prompt_col="question")
    assert tight.groupBy("sequence_id").count().agg({"count": "max"}).first()[0] <= 3
