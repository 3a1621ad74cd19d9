"""Removal of repeated word sequences across a corpus, found by recompression.

Recompression shortens all texts in rounds. Each round first gives every run of
one symbol a name, then splits the symbols in two halves by their names and
gives every pair of a left and a right symbol a name. Names are hashes of what
they stand for, so equal runs and pairs are named alike in all tasks, and equal
passages turn into equal symbols but for some at their ends. Each symbol also
knows the words its name depends on: a symbol whose words all lie in a window
occurs in every copy of that window.

Documents are dealt into buckets, and Spark carries names between them twice:

1. Of each window one interior symbol, of the longest the one with the smallest
   name, is looked up among those of all other buckets. A window whose symbol is unique
   has no copy. Windows without such a symbol (long runs) go on unseen.
2. The remaining windows are verified by a hash of all their words, and each
   bucket learns which of its windows start earlier elsewhere.

A bucket sends each name once, however often it occurs there, so a passage that
stands in a third of all documents makes no task larger than others. Names
travel packed, one row for each pair of buckets.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalcast.session import ship_code_by_value

BREAK = np.uint64(0)
NONE = np.uint64(0xFFFFFFFFFFFFFFFF)
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
#: Rounds of naming, and the most words that a symbol looked up may depend on.
ROUNDS, REACH = 2, 12
#: Bytes hashed at once.
CHUNK = 4_000_000
#: Bytes up to which a word gets a polynomial hash; longer ones get a cryptographic one.
HASHED = 64


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hashes(symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int = BASES[0]) -> np.ndarray:
    """Polynomial hashes of the stretches from starts to ends, which should be short: modulo 2**64 some long ones collide for every base."""
    powers = np.full(len(symbols) + 1, base, np.uint64)
    powers[0] = 1
    sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(symbols * np.multiply.accumulate(powers)[:-1], out=sums[1:])
    powers[1:] = pow(base, -1, 2**64)
    return mixed((sums[ends] - sums[starts]) * np.multiply.accumulate(powers)[starts] + (ends - starts).astype(np.uint64))


class Words:
    """The words of a list of texts: byte positions, and hashes with a break before each text and at the end."""

    def __init__(self, texts: pa.Array) -> None:
        texts = texts.cast(pa.large_binary())
        edges = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        self.data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[edges[0] : edges[-1]] if len(texts) else np.empty(0, np.uint8)
        self.edges = edges - edges[0]
        cut = np.zeros(len(self.data) + 1, bool)
        cut[self.edges] = True
        blank = (self.data == 32) | (self.data - np.uint8(9) < 5)
        first, last = ~blank, ~blank
        first[1:] &= blank[:-1] | cut[1:-1]
        last[:-1] &= blank[1:] | cut[1:-1]
        self.starts, self.ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        self.bounds = np.searchsorted(self.starts, self.edges)  # of each text, among the words
        self.counts = np.diff(self.bounds)
        names, at = np.empty(len(self.starts), np.uint64), 0
        letters = mixed(np.arange(1, 257, dtype=np.uint64))
        while at < len(names):
            to = max(at + 1, int(np.searchsorted(self.ends, self.starts[at] + CHUNK)))
            a, b = self.starts[at], self.ends[to - 1]
            names[at:to] = hashes(letters[self.data[a:b]], self.starts[at:to] - a, self.ends[at:to] - a)
            at = to
        for i in np.flatnonzero(self.ends - self.starts > HASHED):
            names[i] = int.from_bytes(blake2b(self.data[self.starts[i] : self.ends[i]], digest_size=8).digest(), "little")
        names[names == BREAK] = 1
        self.places = np.arange(len(names)) + np.repeat(np.arange(1, len(self.counts) + 1), self.counts)
        self.symbols = np.full(len(names) + len(self.counts) + 1, BREAK, np.uint64)
        self.symbols[self.places] = names

    def windows(self, size: int) -> np.ndarray:
        """Places at which that many words of one text begin."""
        breaks = np.concatenate([[0], np.cumsum(self.symbols == BREAK)])
        return np.flatnonzero(breaks[size:] == breaks[:-size]) if len(breaks) > size else np.empty(0, np.int64)


def recompress(names: np.ndarray, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Symbols after some rounds of naming runs and pairs, from where to where the words lie that each depends on, and how many it stands for."""
    low, high, width = np.arange(len(names)), np.arange(1, len(names) + 1), np.ones(len(names), np.int64)
    for _ in range(rounds):
        new = np.ones(len(names), bool)
        new[1:] = (names[1:] != names[:-1]) | (names[1:] == BREAK)
        starts = np.flatnonzero(new)
        ends = np.append(starts[1:], len(names))
        runs = (ends - starts).astype(np.uint64)
        width = np.add.reduceat(width, starts)
        # a run ends where its neighbours differ, so it depends on them
        low, high = low[np.maximum(starts - 1, 0)], high[np.minimum(ends, len(names) - 1)]
        names = np.where(runs > 1, mixed(names[starts] + runs * np.uint64(BASES[1])), names[starts])
        right = mixed(names ^ np.uint64(BASES[0])) & np.uint64(1) == 1
        real = names != BREAK
        joins = np.zeros(len(names), bool)
        joins[:-1] = ~right[:-1] & right[1:] & real[:-1] & real[1:]
        # whether a left symbol joins depends on the next one, for a right symbol on the one before
        before = np.where(right, low[np.maximum(np.arange(len(names)) - 1, 0)], low)
        after = np.where(right, high, high[np.minimum(np.arange(1, len(names) + 1), len(names) - 1)])
        at = np.flatnonzero(joins)
        names[at] = mixed(names[at] * np.uint64(3) + mixed(names[at + 1]))
        after[at] = np.maximum(after[at], after[at + 1])
        names[at] += names[at] == BREAK
        width[at] += width[at + 1]
        stays = np.ones(len(names), bool)
        stays[at + 1] = False
        names, low, high, width = names[stays], before[stays], after[stays], width[stays]
    return names, low, high, width


def sliding(values: np.ndarray, size: int, smaller=np.minimum) -> np.ndarray:
    """The smallest of each size values in a row; as many results as values, the last ones of fewer."""
    values, done = values.copy(), 1
    while done < size:
        step = min(done, size - done)
        values[:-step] = smaller(values[:-step], values[step:])
        done += step
    return values


def interior_symbols(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows, the interior symbol of each (NONE: it has none), and the symbols of all places that stand for a window."""
    names, low, high, width = recompress(words.symbols)
    fits = (high - low <= min(REACH, size)) & (names != BREAK)
    short_first = np.uint64(7) - np.minimum(width[fits], 7).astype(np.uint64)
    names, low = mixed(names[fits]) >> np.uint64(3) | short_first << np.uint64(61), low[fits]  # long symbols have the smallest names
    at = np.full(len(words.symbols), NONE)
    if len(low):
        first = np.flatnonzero(np.append(True, low[1:] != low[:-1]))
        at[low[first]] = np.minimum.reduceat(names, first)
    windows, span = words.windows(size), size - min(REACH, size) + 1
    chosen = np.zeros(len(at), np.uint64)
    chosen[windows] = sliding(at, span)[windows]
    ends = np.concatenate([np.zeros(span - 1, np.uint64), chosen])
    taken = (sliding(ends, span, np.maximum)[: len(at)] == at) & (at != NONE)
    return windows, chosen[windows], at[taken]


def packed(parts: np.ndarray, columns: list[np.ndarray], count: int) -> list[tuple[int, list[bytes]]]:
    """Values by the part that each goes to, as bytes."""
    order = np.argsort(parts, kind="stable")
    ends = np.searchsorted(parts[order], np.arange(count + 1))
    columns = [c[order] for c in columns]
    return [(i, [c[a:b].tobytes() for c in columns]) for i, (a, b) in enumerate(zip(ends[:-1], ends[1:], strict=True)) if b > a]


def short(names: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """The part that compares a name, and the half of the name that it sees."""
    return (names >> np.uint64(32)) % np.uint64(parts), names.astype(np.uint32)


def remove_repeats(docs: DataFrame, size: int = 20, key: str = "doc_id", text: str = "text", buckets: int | None = None, counts: bool = True) -> DataFrame:
    """All columns of docs with the kept words as text, joined by one space, and with ``counts`` n_words and n_removed, in place of any columns so named.

    A word goes if a window of ``size`` consecutive words covers it whose words
    also start earlier: in a document with a smaller key, or before it in the
    same one. Words are what ASCII white space separates, unchanged. Null and
    empty texts have no words; a null key counts as smallest; rows of one key
    are compared in the order of their texts. ``buckets`` (two per shuffle
    partition) should grow with the corpus: a task holds one at a time.
    """
    ship_code_by_value()
    told = ["n_words", "n_removed"] if counts else []
    parts = buckets or 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rest = [c for c in docs.columns if c != text]
    rows = docs.select(
        F.pmod(F.xxhash64(key), F.lit(parts)).cast("int").alias("bucket"),
        F.coalesce(F.col(key).cast("long"), F.lit(-(2**63))).alias("key"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
        F.struct(*(F.col(f"`{c}`") for c in rest)).alias("rest"),
    )
    empty = lambda kinds: pa.table({c: pa.array([], k) for c, k in kinds.items()})
    sent = {"part": pa.int32(), "bucket": pa.int32(), "names": pa.binary(), "keys": pa.binary()}
    back = {"bucket": pa.int32(), "part": pa.int32(), "names": pa.binary()}

    def ordered(group: pa.Table) -> tuple[pa.Table, Words]:
        group = group.take(pc.sort_indices(group.select(["key", "text"]), [("key", "ascending"), ("text", "ascending")]))
        return group, Words(group["text"].combine_chunks() if group.num_rows else pa.array([], pa.string()))

    def to_parts(bucket: int, where: np.ndarray, *columns: np.ndarray) -> pa.Table:
        found = packed(where, list(columns), parts)
        values = [[i for i, _ in found], [bucket] * len(found), [x[0] for _, x in found], [x[1] if len(x) > 1 else None for _, x in found]]
        return pa.table([pa.array(v, k) for v, k in zip(values, sent.values(), strict=True)], [*sent])

    def symbols(group: pa.Table) -> pa.Table:
        _, words = ordered(group)
        return to_parts(group["bucket"][0].as_py(), *short(np.unique(interior_symbols(words, size)[2]), parts))

    def received(group: pa.Table, kind: type) -> tuple[np.ndarray, np.ndarray]:
        blobs = [np.frombuffer(x, kind) for x in group["names"].to_pylist()]
        return np.concatenate(blobs), np.repeat(np.arange(len(blobs)), [len(x) for x in blobs])

    def to_buckets(group: pa.Table, sender: np.ndarray, names: np.ndarray) -> pa.Table:
        found = packed(sender, [names], group.num_rows)
        buckets = group["bucket"].to_pylist()
        values = [[buckets[i] for i, _ in found], [group["part"][0].as_py()] * len(found), [x for _, (x,) in found]]
        return pa.table([pa.array(v, k) for v, k in zip(values, back.values(), strict=True)], [*back])

    def shared(group: pa.Table) -> pa.Table:
        names, sender = received(group, np.uint32)
        order = np.argsort(names, kind="stable")
        same = names[order][1:] == names[order][:-1]
        many = order[np.append(same, False) | np.append(False, same)]
        return to_buckets(group, sender[many], names[many])

    def candidates(group: pa.Table, known: pa.Table) -> pa.Table:
        if not group.num_rows:
            return empty(sent)
        group, words = ordered(group)
        windows, chosen, taken = interior_symbols(words, size)
        if not len(windows):
            return empty(sent)
        part, half = short(chosen, parts)
        whole = lambda part, half: part.astype(np.uint64) << np.uint64(32) | half
        elsewhere = [whole(np.uint64(p), np.frombuffer(x, np.uint32)) for p, x in zip(known["part"].to_pylist(), known["names"].to_pylist(), strict=True)]
        own, times = np.unique(taken, return_counts=True)
        many = np.unique(np.concatenate([*elsewhere, whole(*short(own[times > 1], parts))]))
        turns = np.flatnonzero(np.append(True, chosen[1:] != chosen[:-1]))  # neighbouring windows mostly have the same symbol
        found = np.isin(whole(part, half)[turns], many, kind="sort") | (chosen[turns] == NONE)
        windows = windows[np.repeat(found, np.diff(turns, append=len(chosen)))]
        names, first = np.unique(hashes(words.symbols, windows, windows + size), return_index=True)
        windows = windows[first]
        where = hashes(words.symbols, windows, windows + size, BASES[1]) % np.uint64(parts)
        return to_parts(group["bucket"][0].as_py(), where, names, group["key"].to_numpy()[text_of(words, windows)])

    def earlier(group: pa.Table) -> pa.Table:
        names, sender = received(group, np.uint64)
        keys = np.concatenate([np.frombuffer(x, np.int64) for x in group["keys"].to_pylist()])
        order = np.lexsort((keys, names))
        later = order[1:][names[order][1:] == names[order][:-1]]
        return to_buckets(group, sender[later], names[later])

    def cleaned(group: pa.Table, known: pa.Table) -> pa.Table:
        if not group.num_rows:
            return empty({"text": pa.string(), "n_words": pa.int64(), "n_removed": pa.int64()}).append_column("rest", pa.array([], group.schema.field("rest").type))
        group, words = ordered(group)
        windows = words.windows(size)
        names = hashes(words.symbols, windows, windows + size)
        again = np.ones(len(windows), bool)
        again[np.unique(names, return_index=True)[1]] = False
        if known.num_rows:
            again |= np.isin(names, np.concatenate([np.frombuffer(x, np.uint64) for x in known["names"].to_pylist()]), kind="sort")
        covered = np.zeros(len(words.symbols) + 1, np.int32)
        covered[windows[again]] += 1
        covered[windows[again] + size] -= 1
        gone = np.cumsum(covered)[words.places] > 0
        kept, removed = joined(words, ~gone)
        return pa.table({"text": kept, "n_words": pa.array(words.counts, pa.int64()), "n_removed": pa.array(removed, pa.int64()), "rest": group["rest"]})

    by_bucket, by_part = (lambda df: df.groupBy("bucket")), (lambda df: df.groupBy("part"))
    to, fro = "part int, bucket int, names binary, keys binary", "bucket int, part int, names binary"
    known_symbols = by_part(by_bucket(rows).applyInArrow(symbols, to)).applyInArrow(shared, fro)
    known_windows = by_part(by_bucket(rows).cogroup(by_bucket(known_symbols)).applyInArrow(candidates, to)).applyInArrow(earlier, fro)
    result = by_bucket(rows).cogroup(by_bucket(known_windows)).applyInArrow(cleaned, f"text string, n_words long, n_removed long, rest {rows.schema['rest'].dataType.simpleString()}")
    return result.select(*(F.col(f"rest.`{c}`") if c != text else F.col("text").alias(text) for c in docs.columns if c not in told), *told)


def text_of(words: Words, places: np.ndarray) -> np.ndarray:
    """The text that each place belongs to."""
    return np.cumsum(words.symbols == BREAK)[places] - 1


def joined(words: Words, keep: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The kept words of each text joined by one space, and how many words are gone."""
    kept = np.add.reduceat(np.append(keep, False).astype(np.int64), np.minimum(words.bounds[:-1], len(keep))) * (words.counts > 0)
    starts, ends = words.starts[keep], words.ends[keep]
    of = np.repeat(np.arange(len(words.counts)), words.counts)[keep]
    last = np.append(of[1:] != of[:-1], True)[: len(of)]
    lengths = ends - starts + ~last  # each word with the space behind it
    to = np.concatenate([[0], np.cumsum(lengths)])
    out = np.full(to[-1], 32, np.uint8)
    inside = np.zeros(len(words.data) + 1, np.int8)
    inside[starts] += 1
    inside[ends] -= 1
    filled = np.zeros(to[-1] + 1, np.int8)
    filled[to[:-1]] += 1
    np.subtract.at(filled, to[:-1] + (ends - starts), 1)
    out[np.cumsum(filled[:-1]).astype(bool)] = words.data[np.cumsum(inside[:-1], dtype=np.int8).astype(bool)]
    edges = np.zeros(len(words.counts) + 1, np.int64)
    edges[1:] = to[np.cumsum(kept)]
    return pa.LargeStringArray.from_buffers(len(words.counts), pa.py_buffer(edges), pa.py_buffer(out)).cast(pa.string()), words.counts - kept
