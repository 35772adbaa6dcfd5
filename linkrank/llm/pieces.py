"""Exact encoding with a merge-type SentencePiece model, by backtracking.

Merging the best pair again and again gives the only sequence of pieces in
which every two neighbours, merged afresh from characters, come out as
themselves.  So the encoder takes the longest piece at each position,
checks it against the piece before, steps back to shorter ones where that
fails, and marks positions from which nothing fits.  All pieces that match
a word come from one pass of an Aho-Corasick automaton.

Runs of spaces follow a rule of their own: the model gives all pieces of
spaces alone the same lowest score, so they merge last, leftmost first.

A null text is empty and has no pieces.  Characters without a piece become
the pieces of their UTF-8 bytes.  Supported are models of type BPE with
byte fallback, identity normalisation and a space put before the text, in
which spaces stand only at the start of a piece.
"""

from __future__ import annotations

import hashlib
import os
from functools import cache
from itertools import chain

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from linkrank.llm.batches import slices

SPACE = "▁"
#: Words and pairs remembered in a task, and the longest word; beyond that, they are worked out again.
REMEMBERED = 300_000
LONGEST_WORD = 64
MODEL_FILE = "piece_bpe_32k.model"


def model_bytes(path: str | None = None) -> bytes:
    """The model file; by default the one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as f:
        return f.read()


class _Words(dict):
    """word -> (ids, the ids as text), filled on demand."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> tuple:
        ids = tuple(self.encode(SPACE + word))
        found = (ids, ",".join(map(str, ids)))
        if len(word) <= LONGEST_WORD:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = found
        return found


class PieceEncoder:
    """Encodes texts as the library does, without its encoder."""

    def __init__(self, model: bytes):
        self.library = lib = sentencepiece.SentencePieceProcessor(model_proto=model)
        plain = [
            i
            for i in range(lib.get_piece_size())
            if not (lib.is_byte(i) or lib.is_control(i) or lib.is_unknown(i) or lib.is_unused(i))
        ]
        self.ids = {lib.id_to_piece(i): i for i in plain}
        self.scores = {p: lib.get_score(i) for p, i in self.ids.items()}
        self.bytes = [lib.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.pieces = {i: p for p, i in self.ids.items()}
        self.automaton = ahocorasick.Automaton()
        # A piece that merging never makes is never used.
        made = {p: i for p, i in self.ids.items() if (p == SPACE or p.strip(SPACE)) and self._merged(p) == [p]}
        self.lengths = [0] * (lib.get_piece_size() + 1)
        #: The longest other piece that a piece starts with, or -1.
        self.shorter = [-1] * len(self.lengths)
        for piece, i in made.items():
            self.automaton.add_word(piece, i)
            self.lengths[i] = len(piece)
            self.shorter[i] = next((made[piece[:n]] for n in range(len(piece) - 1, 0, -1) if piece[:n] in made), -1)
        self.automaton.make_automaton()
        self.fits: dict[tuple[int, int], bool] = {}
        self.words = _Words(self._word)

    def _merged(self, text: str) -> list[str]:
        """Merge the best-scored neighbours, leftmost first, until none are left; for short strings."""
        parts = list(text)
        while True:
            scored = [(-self.scores[p], k) for k in range(len(parts) - 1) if (p := parts[k] + parts[k + 1]) in self.scores]
            if not scored:
                return parts
            _, k = min(scored)
            parts[k : k + 2] = [parts[k] + parts[k + 1]]

    def _fit(self, left: int, right: int) -> bool:
        """Whether the two pieces come out as themselves when merged afresh."""
        if len(self.fits) >= REMEMBERED:
            self.fits.clear()
        pair = [self.pieces[left], self.pieces[right]]
        self.fits[left, right] = fit = self._merged("".join(pair)) == pair
        return fit

    def _word(self, word: str) -> list[int]:
        """The ids of a word with its space."""
        fits, lengths, shorter, longest = self.fits, self.lengths, self.shorter, self.automaton.iter_long
        size = len(word)
        failed = bytearray(size + 1)
        done: list[int] = []
        ids: list[int] = []
        at, before, piece = 0, -1, None
        while at < size:
            if piece is None:
                end, piece = next(longest(word, at), (size - 1, -1))
                start = end + 1 - lengths[piece]
                if start != at:  # characters without a piece, which none reaches across
                    done += ids
                    done += [self.bytes[b] for b in word[at:start].encode()]
                    ids, before, at = [], -1, start
                    if piece < 0:
                        break
            while piece >= 0:
                if not failed[at + lengths[piece]] and (
                    before < 0 or (fit := fits.get((before, piece))) or (fit is None and self._fit(before, piece))
                ):
                    ids.append(piece)
                    at, before, piece = at + lengths[piece], piece, None
                    break
                piece = shorter[piece]
            else:
                failed[at] = 1
                piece = ids.pop()
                at -= lengths[piece]
                before = ids[-1] if ids else -1
        return done + ids

    def _spaces(self, count: int) -> list[int]:
        """The ids of a run of spaces that no word took."""
        runs: list[int] = []
        for _ in range(count):
            runs.append(1)
            while len(runs) > 1 and SPACE * (runs[-2] + runs[-1]) in self.ids:
                runs[-2:] = [runs[-2] + runs[-1]]
        return [self.ids[SPACE * n] for n in runs]

    def parts(self, text: str | None) -> list[tuple]:
        """(ids, ids as text) of each word of the text, in order."""
        if not text:
            return []
        words = text.replace(SPACE, " ").split(" ")
        if "" not in words:
            return list(map(self.words.__getitem__, words))
        found, spaces = [], 0
        for word in words:
            if not word:
                spaces += 1
                continue
            ids, written = self.words[word]
            if spaces:
                own = ids[0] == self.ids[SPACE]  # the word did not take its space
                ids = (*self._spaces(spaces + own), *ids[own:])
                written = ",".join(map(str, ids))
            found.append((ids, written))
            spaces = 0
        if spaces:
            ids = self._spaces(spaces)
            found.append((ids, ",".join(map(str, ids))))
        return found

    def encode(self, text: str | None) -> list[int]:
        return list(chain.from_iterable(ids for ids, _ in self.parts(text)))

    def decode(self, ids: list[int]) -> str:
        return self.library.decode(ids)


@cache
def encoder(model: bytes) -> PieceEncoder:
    """One encoder for each Python worker, which many tasks share."""
    return PieceEncoder(model)


def encode_texts(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id, ids (array of int) for every row of ``docs``."""

    def run(batches):
        pieces = encoder(model)
        for part in slices(batches):
            ids = [pieces.encode(t) for t in part.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.list_(pa.int32()))], ["id", "ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")).mapInArrow(run, f"id {kind}, ids array<int>")


def encoding_digests(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id, n_tokens and SHA-256 digests of the ids and of the text decoded from them.

    Two runs, or two implementations, agree on a corpus if these rows do;
    the ids themselves never leave the task.
    """
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()

    def run(batches):
        pieces = encoder(model)
        for part in slices(batches):
            rows = []
            for text in part.column(1).to_pylist():
                parts = pieces.parts(text)
                ids = list(chain.from_iterable(p[0] for p in parts))
                rows.append((len(ids), sha(",".join([p[1] for p in parts])), sha(pieces.decode(ids))))
            n, ids_sha, text_sha = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(n, pa.int64()), pa.array(ids_sha), pa.array(text_sha)],
                ["id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")).mapInArrow(
        run, f"id {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    )
