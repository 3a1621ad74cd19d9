"""Text fingerprints from locally consistent parsing.

A text's characters are grouped into phrases, phrases into longer phrases and
so on. Where a phrase ends is decided by deterministic coin tossing: each
symbol takes the lowest bit in which it differs from its left neighbour as its
label, three times over, until labels are a handful of small numbers; phrases
begin where labels peak. That depends on a few neighbours only, so equal
passages get equal phrases, but for some at their ends, wherever they stand.
Phrases are named by hashing their symbols, which gives equal phrases equal
names in every task.

The fingerprint keeps the smallest phrase names of a text; the likeness of two
fingerprints estimates which part of all their phrases they share, and is exact
for texts of few phrases. Null counts as empty; two texts without phrases are
alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from pedalcast.session import ship_code_by_value

KEPT = 64
#: Levels whose phrases count: about 8 and 20 characters long.
LEVELS = (2, 3)
BREAK = np.uint64(0xFFFFFFFFFFFFFFFF)
#: Characters parsed at once.
CHUNK = 2_000_000


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def coin_labels(symbols: np.ndarray, breaks: np.ndarray) -> np.ndarray:
    """Small labels, different between neighbours, that depend on a few symbols to the left only."""
    labels = symbols
    for _ in range(3):
        before = np.empty_like(labels)
        before[0], before[1:] = 0, labels[:-1]
        differs = labels ^ before
        place = np.bitwise_count((differs & -differs) - labels.dtype.type(1)).astype(labels.dtype)
        labels = (2 * place + ((labels >> np.minimum(place, 8 * labels.itemsize - 1).astype(labels.dtype)) & labels.dtype.type(1))).astype(np.uint8)
        labels[breaks] = 255
    return labels


def next_level(symbols: np.ndarray) -> np.ndarray:
    """Names of the phrases of a symbol sequence; breaks stay as they are and no phrase crosses one."""
    first = np.ones(len(symbols), bool)
    np.not_equal(symbols[1:], symbols[:-1], out=first[1:])
    first |= symbols == BREAK
    starts = np.flatnonzero(first)
    runs = np.diff(starts, append=len(symbols)).astype(np.uint64)
    symbols = np.where(runs > 1, mixed(symbols[starts] + runs * np.uint64(0x9E3779B97F4A7C15)), symbols[starts])
    breaks = symbols == BREAK
    labels = coin_labels(symbols, breaks)
    peak = breaks.copy()
    peak[0] = True
    peak[1:] |= breaks[:-1]
    peak[1:-1] |= (labels[1:-1] > labels[:-2]) & (labels[1:-1] > labels[2:])
    starts = np.flatnonzero(peak)
    place = np.arange(len(symbols)) - np.repeat(starts, np.diff(starts, append=len(symbols)))
    names = mixed(np.add.reduceat(mixed(symbols + place.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)), starts))
    names[names == BREAK] = 0
    names[breaks[starts]] = BREAK
    return names


def fingerprint_all(texts: list[str | None]) -> list[str]:
    """Fingerprints of texts, each independent of the others."""
    joined = [np.frombuffer((t or "").encode("utf-32-le", "surrogatepass"), np.uint32) for t in texts]
    symbols = np.full(sum(map(len, joined)) + len(joined) + 1, BREAK, np.uint64)  # a break before each text and at the end
    at = 1
    for part in joined:
        symbols[at : at + len(part)] = part
        at += len(part) + 1
    symbols = np.where(symbols == BREAK, BREAK, mixed(symbols + np.uint64(1)))
    by_level = []
    for level in range(1, max(LEVELS) + 1):
        symbols = next_level(symbols)
        if level in LEVELS:
            by_level.append((symbols >> np.uint64(32), np.flatnonzero(symbols == BREAK)))
    found = []
    for i in range(len(texts)):
        names = np.concatenate([np.sort(names[ends[i] + 1 : ends[i + 1]]) for names, ends in by_level])
        found.append(np.unique(names)[:KEPT].astype(">u4").tobytes().hex())
    return found


def likeness(one: str, other: str) -> float:
    """Estimated share of common phrases among all phrases of two fingerprinted texts, from 0 to 1."""
    if one == other:
        return 1.0
    a, b = ({f[i : i + 8] for i in range(0, len(f), 8)} for f in (one, other))
    both = sorted(a | b)[:KEPT]
    return sum(x in a and x in b for x in both) / len(both)


def add_fingerprints(rows: DataFrame, texts: dict[str, str], keep: list[str]) -> DataFrame:
    """The kept columns and, for each text column in ``texts``, its fingerprint under the name given there. Rows keep their order."""
    ship_code_by_value()
    rows = rows.select(*keep, *texts)

    def fingerprinted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = sum(np.asarray(pc.fill_null(pc.utf8_length(batch.column(c)), 0)) for c in texts)
            ends = [*np.flatnonzero(np.diff(np.cumsum(sizes) // CHUNK)) + 1, batch.num_rows]
            for a, b in zip([0, *ends], ends):
                part = batch.slice(a, b - a)
                found = fingerprint_all([t for c in texts for t in part.column(c).to_pylist()]) if b > a else []
                columns = [pa.array(found[i * (b - a) : (i + 1) * (b - a)], pa.string()) for i in range(len(texts))]
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in keep), *columns], [*keep, *texts.values()])

    kinds = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name in keep]
    return rows.mapInArrow(fingerprinted, ", ".join([*kinds, *(f"`{c}` string" for c in texts.values())]))
