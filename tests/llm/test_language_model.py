"""Code lengths against a plain implementation that works byte by byte."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest

from linkrank.llm import language


def plain_bits(learned: list[str], text: str) -> float:
    follows = defaultdict(Counter)
    for t in learned:
        data = b"   " + t.lower().encode()
        for k in range(3, len(data)):
            for order in range(4):
                follows[data[k - order : k]][data[k]] += 1
    bits, data = 0.0, b"   " + text.lower().encode()
    for k in range(3, len(data)):
        for order in (3, 2, 1, 0):
            seen = follows.get(data[k - order : k], Counter())
            every = sum(seen.values()) + len(seen)
            if data[k] in seen:
                bits -= math.log2(seen[data[k]] / every)
                break
            if seen:
                bits -= math.log2(len(seen) / every)
        else:
            bits += 8
    return bits


def test_code_lengths_are_exact_in_many_scripts(spark):
    rng = random.Random(13)
    scripts = {"el": "αβγδεζηθικλμνξο", "ru": "абвгдежзиклмноп", "he": "אבגדהוזחטיכלמנ", "ja": "あいうえおかきくけこ中文字", "en": "etaoinshrdlu"}
    say = lambda letters: " ".join("".join(rng.choices(letters, k=4)) for _ in range(30))
    texts = {lang: [say(letters) for _ in range(5)] for lang, letters in scripts.items()}
    table = spark.createDataFrame([(t, lang) for lang, ts in texts.items() for t in ts], "text string, lang string")
    model = language.train(table)
    assert model.languages == sorted(scripts)
    for letters in [*scripts.values(), "zq!é"]:
        text = say(letters)
        want = {lang: plain_bits(ts, text) for lang, ts in texts.items()}
        for lang, tree in model.trees.items():
            assert tree.code_lengths(language._grams(text)).sum() == pytest.approx(want[lang], rel=1e-9)
        assert model.predict(text)[0] == min(want, key=want.get)
    assert model.predict_all(["½ ②", "²", "", None, "_ 1"]) == [("und", 0.0)] * 5
