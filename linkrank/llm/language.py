"""Language identification by prediction by partial matching.

For each language, a tree of byte contexts of up to three bytes holds how
often each byte followed.  The longest context that has a byte predicts
it; a context that lacks the byte passes on to the next shorter one at the
price of an escape, whose probability is the number of different bytes
seen there, over that plus their count.  The language that gives the text
the shortest code wins.

Once trained, the statistics are frozen.  Only contexts that occur are
stored, with the byte that follows: about 1 MB for each language, or 100 MB in
every Python worker for a hundred.  All bytes are told apart.  A batch of
texts looks each different four-byte sequence up once for each language.

Training reads a sample of about ``docs_per_language`` different whole texts
of each language, however often each is copied; prediction reads every whole text.  A text that is null or has
no letter is ``und`` with score 0, and so is every text if no language was
learned.  Of two languages with equal code lengths, the first by name wins.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.batches import slices

DOCS_PER_LANGUAGE = 500
UNKNOWN = "und"
ORDERS = (3, 2, 1, 0)


def _bytes(text: str) -> np.ndarray:
    """The lower-cased text in UTF-8 after three spaces, which give the first bytes a context."""
    return np.frombuffer(b"   " + text.lower().encode(), np.uint8)


def _grams(text: str) -> np.ndarray:
    """Each byte with the three before it, as one number."""
    data = _bytes(text).astype(np.uint32)
    return data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:]


def _found(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted number stands among the sorted keys, and whether it does."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


@dataclass(frozen=True)
class ContextTree:
    """The frozen statistics of one language: for each order, sorted keys and code lengths in bits."""

    followed: list[tuple[np.ndarray, np.ndarray]]  # context and next byte
    escapes: list[tuple[np.ndarray, np.ndarray]]  # context

    @staticmethod
    def build(grams: np.ndarray, times: np.ndarray) -> ContextTree:
        followed, escapes = [], []
        for order in ORDERS:
            keys, own = np.unique(grams & ((1 << 8 * (order + 1)) - 1), return_inverse=True)
            counts = np.bincount(own, times)
            contexts, own = np.unique(keys >> 8, return_inverse=True)
            different = np.bincount(own)
            every = np.bincount(own, counts) + different
            followed.append((keys.astype(np.uint32), -np.log2(counts / every[own])))
            escapes.append((contexts.astype(np.uint32), -np.log2(different / every)))
        return ContextTree(followed, escapes)

    def code_lengths(self, grams: np.ndarray) -> np.ndarray:
        """Bits for the last byte of each four, given the three before."""
        bits, left = np.zeros(len(grams)), np.arange(len(grams))
        for order, (keys, lengths), (contexts, prices) in zip(ORDERS, self.followed, self.escapes, strict=True):
            wanted = grams[left] & np.uint32((1 << 8 * (order + 1)) - 1)
            at, found = _found(keys, wanted)
            bits[left[found]] += lengths[at[found]]
            left, wanted = left[~found], wanted[~found]
            at, found = _found(contexts, wanted >> np.uint32(8))
            bits[left[found]] += prices[at[found]]
        bits[left] += 8  # a byte that the language never showed
        return bits


@dataclass(frozen=True)
class LanguageModel:
    trees: dict[str, ContextTree]

    @property
    def languages(self) -> list[str]:
        return list(self.trees)

    def predict_all(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """For each text (language, its probability if all are equally likely beforehand)."""
        found = [(UNKNOWN, 0.0)] * len(texts)
        known = [k for k, t in enumerate(texts) if t and any(map(str.isalpha, t))]
        if not known or not self.trees:
            return found
        grams = [_grams(texts[k]) for k in known]
        starts = np.cumsum([0, *map(len, grams[:-1])])
        place, different = pd.factorize(np.concatenate(grams))
        total = np.stack([np.add.reduceat(tree.code_lengths(different)[place], starts) for tree in self.trees.values()])
        best = total.argmin(axis=0)
        odds = 1 / np.exp2(np.maximum(total.min(axis=0) - total, -1000)).sum(axis=0)
        for k, n, score in zip(known, best.tolist(), odds.tolist(), strict=True):
            found[k] = self.languages[n], score
        return found

    def predict(self, text: str | None) -> tuple[str, float]:
        return self.predict_all([text])[0]


def build_model(grams: list[tuple[str, int, int]]) -> LanguageModel:
    """The frozen model from (language, four bytes as one number, count)."""
    table = pd.DataFrame(grams, columns=["lang", "gram", "n"])
    return LanguageModel({lang: ContextTree.build(own["gram"].to_numpy(np.int64), own["n"].to_numpy(float)) for lang, own in table.groupby("lang")})


def train(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", docs_per_language: int = DOCS_PER_LANGUAGE) -> LanguageModel:
    """Learn every non-null value of ``lang_col`` from a sample of its texts.

    The sample is chosen by a hash of the text, so it is the same on every
    run.  The counts that reach the driver are bounded by the sample.
    """
    known = docs.select(docs[lang_col].alias("lang"), docs[text_col].alias("text")).where("lang is not null and text is not null")
    sizes = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.countDistinct(F.xxhash64("text")).alias("n")).collect()}
    if not sizes:
        return LanguageModel({})
    top = (1 << 63) - 1
    limits = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(top, top * docs_per_language // n))])
    # Copies of one text share its hash, so they are all in the sample or all out of it.
    sample = known.where(F.shiftrightunsigned(F.xxhash64("text"), 1) <= limits[F.col("lang")]).distinct()

    def count(batches):
        for part in slices(batches):
            for lang, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
                codes, n = np.unique(_grams(text).astype(np.int64), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(n), pa.string()), pa.array(codes), pa.array(n)], ["lang", "gram", "n"])

    grams = sample.mapInArrow(count, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n"))
    return build_model([tuple(r) for r in grams.collect()])


def predict_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id, lang_pred and score for every row; only the text is looked at."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        model = shared.value
        for part in slices(batches):
            found = model.predict_all(part.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                ["id", "lang_pred", "score"],
            )

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")).mapInArrow(run, f"id {kind}, lang_pred string, score double")
