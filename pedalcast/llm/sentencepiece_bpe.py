"""Exact merge-type SentencePiece encoding by backtracking, and its decoding.

A merge-type encoder joins, again and again, the neighbouring pair whose
joined piece scores highest (leftmost first). Doing that for every text is
slow. A sequence of pieces is what merging gives exactly when each adjacent
pair is: so the encoder takes the longest piece at each position, checks it
against the piece before it by re-merging just the two (remembered for later
texts), tries shorter pieces where they clash, and steps back where none fits.
A bitfield holds positions from which no valid continuation exists, so no
position fails twice.

Defined results: a null or empty text has no ids and decodes to an empty
text; characters outside the vocabulary become byte pieces.
"""

from __future__ import annotations

import codecs
import heapq
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalcast.session import ship_code_by_value

SPACE = "▁"
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
#: Words longer than this are encoded without being remembered, and so many words are remembered per task.
LONGEST_KEPT, MOST_KEPT = 64, 400_000


@dataclass(frozen=True)
class Vocabulary:
    """Pieces in id order, with scores and kinds."""

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    kinds: tuple[int, ...]
    halves: dict[str, tuple[str, str]]  # of each piece that merging makes: the two that its last merge joins

    @classmethod
    def load(cls, model_file: str) -> Vocabulary:
        """Read a model file; only models this encoder reproduces exactly are accepted."""
        from sentencepiece import sentencepiece_model_pb2 as spec

        model = spec.ModelProto()
        with open(model_file, "rb") as f:
            model.ParseFromString(f.read())
        rule, kinds = model.normalizer_spec, tuple(p.type for p in model.pieces)
        plain = rule.add_dummy_prefix and rule.escape_whitespaces and not rule.remove_extra_whitespaces and not rule.precompiled_charsmap
        if model.trainer_spec.model_type != 2 or not plain or kinds.count(BYTE) != 256 or {*kinds} - {NORMAL, UNKNOWN, CONTROL, BYTE}:
            raise ValueError(f"{model_file}: needs a merge-type model with byte pieces, an initial space and no text normalisation")
        if any(SPACE in p.piece.lstrip(SPACE) for p in model.pieces):
            raise ValueError(f"{model_file}: pieces may hold spaces only at their start")
        pieces, scores = tuple(p.piece for p in model.pieces), tuple(p.score for p in model.pieces)
        known = {p: score for p, score, kind in zip(pieces, scores, kinds, strict=True) if kind == NORMAL}
        halves = {p: tuple(made) for p in known if len(p) > 1 and not p.startswith(SPACE * 2) and len(made := merge(p, known, whole=False)) == 2}
        if any(len(x) > 1 and known[x] <= known[p] for p, both in halves.items() for x in both):
            raise ValueError(f"{model_file}: a piece scores better than one it is merged from")
        return cls(pieces, scores, kinds, halves)


def merge(text: str, score: dict[str, float], whole: bool = True) -> list[str]:
    """The pieces of a text by merging itself: best score first, then leftmost. whole=False leaves out the merge that gives the text itself."""
    pieces: list[str | None] = list(text)
    after, before = list(range(1, len(text) + 1)), list(range(-1, len(text) - 1))
    heap: list[tuple[float, int, str]] = []

    def offer(i: int) -> None:
        if i >= 0 and after[i] < len(pieces) and (found := score.get(joined := pieces[i] + pieces[after[i]])) is not None and (whole or joined != text):
            heapq.heappush(heap, (-found, i, joined))

    for i in range(len(text) - 1):
        offer(i)
    while heap:
        _, i, joined = heapq.heappop(heap)
        if pieces[i] is None or (j := after[i]) >= len(pieces) or len(pieces[i]) + len(pieces[j]) != len(joined):
            continue
        pieces[i], pieces[j], after[i] = joined, None, after[j]
        if after[j] < len(pieces):
            before[after[j]] = i
        offer(before[i])
        offer(i)
    return [p for p in pieces if p is not None]


class Encoder:
    """Encodes and decodes single texts; built once per task."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        entries = list(enumerate(zip(vocabulary.pieces, vocabulary.scores, vocabulary.kinds, strict=True)))
        self.ids = {piece: i for i, (piece, _, kind) in entries if kind == NORMAL}
        self.score = {piece: score for _, (piece, score, kind) in entries if kind == NORMAL}
        self.halves, self.age = vocabulary.halves, {piece: -self.score[piece] for piece in vocabulary.halves}
        bytes_at = [i for i, (_, _, kind) in entries if kind == BYTE]
        self.byte_ids = {int(vocabulary.pieces[i][3:5], 16): i for i in bytes_at}
        self.raw = [piece.replace(SPACE, " ").encode() if kind == NORMAL else b"" if kind == CONTROL else b" \xe2\x81\x87 " for _, (piece, _, kind) in entries]
        for value, i in self.byte_ids.items():
            self.raw[i] = bytes([value])
        self.normal = [kind == NORMAL for kind in vocabulary.kinds]
        self.silent = [kind == CONTROL for kind in vocabulary.kinds]
        self.automaton = ahocorasick.Automaton()
        for piece in self.halves:
            self.automaton.add_word(piece, len(piece))
        self.automaton.make_automaton()
        letters = re.escape("".join(sorted({c for piece in self.ids for c in piece})))
        self.parts = re.compile(f"[{letters}]+|[^{letters}]+")
        self.known: dict[str, tuple[int, ...]] = {}
        self.inner: dict[str, tuple[int, ...]] = {}
        self.fits: dict[tuple[str, str], bool] = {}

    def compatible(self, left: str, right: str) -> bool:
        """Whether merging leaves the two pieces as they are.

        Takes the merges beside the seam back, newest first. The two are
        incompatible if the symbols then at the seam would have been joined
        before the merge that was taken back; of equal merges the left one
        comes first.
        """
        age, halves, newest, equal_too = self.age, self.halves, float("inf"), False
        while True:
            made = age.get(left + right)
            if made is not None and (made < newest or equal_too and made == newest):
                return False
            a, b = (age[left] if left in halves else -1), (age[right] if right in halves else -1)
            if a < 0 and b < 0:
                return True
            if a > b:
                newest, equal_too, left = a, False, halves[left][1]
            else:
                newest, equal_too, right = b, True, halves[right][0]

    def backtrack(self, text: str) -> list[str]:
        """The same pieces as merge() gives, in time that grows with the text's length."""
        size, halves, fits = len(text), self.halves, self.fits
        if size == 1 or text in halves and size < 4:
            return [text]
        longest = [1] * size
        for end, n in self.automaton.iter(text):
            longest[end + 1 - n] = n  # of one start, later ends are longer
        taken: list[str] = []
        shut, at, n, left = bytearray(size + 1), 0, longest[0], ""
        while at < size:
            while n:
                if not shut[at + n] and ((piece := text[at : at + n]) in halves or n == 1):
                    if not left:
                        break
                    if (fit := fits.get(pair := (left, piece))) is None:
                        fit = fits[pair] = self.compatible(left, piece)
                    if fit:
                        break
                n -= 1
            if n:
                taken.append(piece)
                left = piece
                at += n
                n = longest[at] if at < size else 0
            elif taken:
                shut[at] = 1
                n = len(taken.pop())
                at -= n
                left = taken[-1] if taken else ""
            else:
                return merge(text, self.score)
        if len(fits) > 2 * MOST_KEPT:
            fits.clear()
        return taken

    def part(self, text: str) -> tuple[int, ...]:
        """Ids of a stretch that no merge crosses."""
        if (found := self.inner.get(text)) is None:
            ids: list[int] = []
            for piece in merge(text, self.score) if text[:2] == SPACE * 2 else self.backtrack(text):
                if (i := self.ids.get(piece)) is not None:
                    ids.append(i)
                else:
                    ids += [self.byte_ids[b] for b in piece.encode("utf-8", "replace")]
            found = tuple(ids)
        return found

    def word(self, text: str) -> tuple[int, ...]:
        """Ids of a stretch from one space to the next; characters of no piece, such as line ends, cut it into parts."""
        parts = self.parts.findall(text)
        if len(parts) == 1:
            return self.part(text)
        if len(self.inner) >= MOST_KEPT // 4:
            self.inner.clear()
        ids: list[int] = []
        for part in parts:
            found = self.part(part)
            if len(part) <= LONGEST_KEPT:
                self.inner[part] = found
            ids += found
        return tuple(ids)

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of one text."""
        if not text:
            return np.empty(0, np.int32)
        words = text.split(" ")
        if "" in words or SPACE in text:  # runs of spaces stay with the word behind them
            words = [x[1:] for x in re.findall(f"{SPACE}+[^{SPACE}]*", SPACE + text.replace(" ", SPACE))]
        known = self.known
        for w in words:
            if w not in known:
                break
        else:
            return np.fromiter(chain.from_iterable(map(known.__getitem__, words)), np.int32)
        if len(known) >= MOST_KEPT:
            known.clear()
        ids = []
        for w in words:
            if (found := known.get(w)) is None:
                found = self.word(SPACE + w)
                if len(w) <= LONGEST_KEPT:
                    known[w] = found
            ids.append(found)
        return np.fromiter(chain.from_iterable(ids), np.int32)

    def decode(self, ids: list[int]) -> str:
        """The text of ids; the initial space that encoding adds is taken off, broken bytes become U+FFFD."""
        first = next((i for i in ids if not self.silent[i]), None)
        text = b"".join(map(self.raw.__getitem__, ids))
        if first is not None and self.normal[first] and text[:1] == b" ":
            text = text[1:]
        try:
            return text.decode()
        except UnicodeDecodeError:
            codecs.register_error("each-byte", lambda e: ("�", e.start + 1))
            return text.decode("utf-8", "each-byte")


def encode_documents(docs: DataFrame, vocabulary: Vocabulary, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Per row the kept columns, ``ids`` and ``decoded`` (the text that decoding the ids gives back)."""
    ship_code_by_value()
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary.pieces, vocabulary.scores, vocabulary.kinds, vocabulary.halves))  # of a fixed size, whatever the corpus
    rows = docs.select(*keep, F.col(text).alias("_text"))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(Vocabulary(*shared.value))
        for batch in batches:
            for part in (batch.slice(i, 1000) for i in range(0, batch.num_rows, 1000)):
                ids = [encoder.encode(x) for x in part.column("_text").to_pylist()]
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                column = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
                decoded = pa.array([encoder.decode(x.tolist()) for x in ids], pa.string())
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in keep), column, decoded], [*keep, "ids", "decoded"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name != "_text")
    return rows.mapInArrow(encoded, f"{kinds}, ids array<int>, decoded string")
