"""Packing of examples into training sequences by vector bin packing.

A sequence has three limits at once: tokens, segments (pieces of examples)
and tokens that bear loss.  One sequence is open at a time.  Of the waiting
examples that fit as a whole, the one whose demands point the same way as
the room left goes in: the largest dot product of the two, each measured
against its limit.  Only when none fits is one cut to fill the rest, so a
sequence holds few parts of examples.

Each task packs its own rows and shuffles nothing.  It holds a bounded
number of waiting tokens besides the text in hand.  Its last tokens, and
those of a sequence closed by another limit, are laid out in sequences whose
lengths are powers of two, which need no padding where a trainer has a
batch shape for each of these lengths.

A null text is empty and leaves its end token alone.  Every row is packed
by itself, also one with a repeated or null id.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from tokenizers import Tokenizer

from linkrank.llm.batches import slices

TOKENIZER_FILE = "word_bpe_49k.json"
END = 1
#: Total length of the words that a task remembers the ids of, and the longest word remembered.
REMEMBERED = 1 << 22
LONGEST_WORD = 64
#: Latin text, and the tokenizer's pattern written for its letters and digits in lower case.
PLAIN = re.compile(r"[\x20-\x7e\x09-\x0d\u00a1-\u00ac\u00ae-\u012f\u0131-\u017f\u2010-\u2027\u20ac]*")
_LETTER, _DIGIT = "a-zªµºß-öø-ſ", "0-9²³¹¼-¾"
PARTS = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[{_LETTER}]+|[{_DIGIT}]|[^\s{_LETTER}{_DIGIT}]+")
#: Byte-level vocabularies write a byte as itself if it is a visible Latin-1 sign, and the others as the signs from 256 on.
_HIDDEN = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or 174 <= b)]
BYTE_SIGNS = {b: 256 + n for n, b in enumerate(_HIDDEN)}


def pack_ids(*ids: int) -> bytes:
    """Token ids as unsigned 32-bit little-endian numbers."""
    return struct.pack(f"<{len(ids)}I", *ids)


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold."""

    tokens: int = 2048
    segments: int = 64
    loss_tokens: int = 2048

    def __post_init__(self):
        if min(self.tokens, self.segments, self.loss_tokens) < 1:
            raise ValueError("every limit must be at least 1")


@dataclass
class Example:
    """Token ids as unsigned 32-bit little-endian numbers, and how many at the start bear no loss."""

    id: object
    ids: bytes
    prompt: int = 0
    used: int = 0

    @property
    def size(self) -> int:
        return len(self.ids) // 4


def tokenizer_json(path: str | None = None) -> str:
    """The tokenizer file; by default the one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        return f.read()


class _Remembered(dict):
    """A text's key -> its ids as bytes, found on demand and kept while there is room."""

    def __init__(self, find: Callable):
        super().__init__()
        self.find = find
        self.size = 0

    def __missing__(self, key):
        ids = self.find(key)
        if len(key) <= LONGEST_WORD:
            if self.size > REMEMBERED:
                self.clear()
                self.size = 0
            self[key] = ids
            self.size += len(key)
        return ids


class WordIds:
    """The ids of texts, exactly as the tokenizer gives them.

    The tokenizer cuts a text into parts by a pattern and merges each part
    by itself.  Latin text is cut here by the same pattern, so that only a
    part not met before is left to the tokenizer's merging.  Any other text
    goes to the tokenizer word by word, since no part reaches across white
    space.
    """

    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.model = self.tokenizer.model
        self.parts = _Remembered(self._part)
        self.words = _Remembered(self._word)

    def _part(self, part: str) -> bytes:
        written = part if part.isascii() else part.encode().decode("latin-1").translate(BYTE_SIGNS)
        return pack_ids(*[t.id for t in self.model.tokenize(written)])

    def _word(self, word: bytes) -> bytes:
        return pack_ids(*self.tokenizer.encode(word.decode(), add_special_tokens=False).ids)

    def encode(self, text: str | None) -> bytes:
        text = text or ""
        if PLAIN.fullmatch(text) and "<|" not in text:  # which may begin a special token
            return b"".join(map(self.parts.__getitem__, PARTS.findall(text.lower())))
        return b"".join(map(self.words.__getitem__, text.encode().split()))


@cache
def word_ids(tokenizer: str) -> WordIds:
    """One table for each Python worker, which many tasks share."""
    return WordIds(tokenizer)


def choose(tokens: np.ndarray, loss: np.ndarray, limits: Limits) -> list[tuple[int, int]]:
    """(place of an example, tokens taken from it) for one sequence; both arrays count what is left."""
    room_tokens, room_segments, room_loss = limits.tokens, limits.segments, limits.loss_tokens
    tokens, loss, chosen = tokens.copy(), loss.copy(), []
    while room_tokens and room_segments and room_loss:
        fits = (tokens > 0) & (tokens <= room_tokens) & (loss <= room_loss)
        if fits.any():
            along = tokens * (room_tokens / limits.tokens**2) + loss * (room_loss / limits.loss_tokens**2)
            k = int(np.where(fits, along + room_segments / limits.segments**2, -1.0).argmax())
            part = int(tokens[k])
        else:
            most = np.minimum(np.minimum(tokens, room_tokens), tokens - loss + room_loss)
            k = int(most.argmax())
            part = int(most[k])
            if part <= 0:
                break
        bearing = max(0, part - int(tokens[k] - loss[k]))
        chosen.append((k, part))
        tokens[k] -= part
        loss[k] -= bearing
        room_tokens, room_segments, room_loss = room_tokens - part, room_segments - 1, room_loss - bearing
    return chosen


def unpadded(pieces: list[tuple], limit: int) -> Iterator[list[tuple]]:
    """One full sequence as it is; any other is split into sequences whose lengths are powers of two."""
    left = sum(size for _, _, size in pieces)
    room = limit if left == limit else 1 << left.bit_length() >> 1
    sequence: list[tuple] = []
    for example, start, size in pieces:
        while size:
            part = min(size, room)
            sequence.append((example, start, part))
            start, size, room, left = start + part, size - part, room - part, left - part
            if not room:
                yield sequence
                sequence, room = [], 1 << left.bit_length() >> 1


def pack(examples: Iterable[Example], limits: Limits, waiting_tokens: int = 1 << 20, waiting: int = 1024) -> Iterator[list[tuple]]:
    """Sequences as lists of (example, start, length); each token of each example is in exactly one."""

    def drain(most_tokens: int, most: int) -> Iterator[list[tuple]]:
        nonlocal pool
        tokens = np.array([e.size - e.used for e in pool], np.int64)
        loss = np.array([e.size - max(e.used, min(e.prompt, e.size)) for e in pool], np.int64)
        left, count = int(tokens.sum()), len(pool)
        while left and (left > most_tokens or count > most):
            pieces = []
            for k, part in choose(tokens, loss, limits):
                pieces.append((pool[k], pool[k].used, part))
                loss[k] -= max(0, part - int(tokens[k] - loss[k]))
                tokens[k] -= part
                pool[k].used += part
                left, count = left - part, count - (tokens[k] == 0)
            yield from unpadded(pieces, limits.tokens)
        pool = [e for e in pool if e.used < e.size]

    pool: list[Example] = []
    held = 0
    for example in examples:
        if example.size:
            pool.append(example)
            held += example.size
        if held > waiting_tokens or len(pool) > waiting:
            yield from drain(waiting_tokens // 2, waiting // 2)
            held = sum(e.size - e.used for e in pool)
    yield from drain(0, 0)


def pack_texts(
    docs: DataFrame,
    tokenizer: str,
    limits: Limits = Limits(),
    id_col: str = "doc_id",
    text_col: str = "text",
    prompt_col: str | None = None,
) -> DataFrame:
    """One row for each piece: id, start, length, ids, doc_tokens, sequence_id, offset.

    ``ids`` are the piece's token ids as unsigned 32-bit little-endian
    numbers, ready to be written one after the other.  ``prompt_col`` holds
    a text that comes before ``text_col`` and bears no loss, as in
    instruction data; without it, every token bears loss.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    prompt = F.lit("") if prompt_col is None else docs[prompt_col]
    rows = docs.select(docs[id_col].alias("id"), prompt.alias("prompt"), docs[text_col].alias("text"))
    end = pack_ids(END)

    def run(batches):
        table = word_ids(tokenizer)
        number = TaskContext.get().partitionId() << 33

        def examples() -> Iterator[Example]:
            for part in slices(batches):
                for row, before, text in zip(*(c.to_pylist() for c in part.columns), strict=True):
                    ids = table.encode(before)
                    yield Example(row, ids + table.encode(text) + end, len(ids) // 4)

        found: list[tuple] = []
        held = 0
        for sequence in pack(examples(), limits):
            offset = 0
            for example, start, length in sequence:
                ids = example.ids[4 * start : 4 * (start + length)]
                found.append((example.id, start, length, ids, example.size, number, offset))
                offset += length
            number, held = number + 1, held + offset
            if held > 1 << 20:
                yield batch(found)
                found, held = [], 0
        yield batch(found)

    types = [to_arrow_type(docs.schema[id_col].dataType), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    names = ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

    def batch(found: list[tuple]) -> pa.RecordBatch:
        columns = zip(*found, strict=True) if found else [[] for _ in names]
        return pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, types, strict=True)], names)

    return rows.mapInArrow(
        run, f"id {kind}, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"
    )
