"""Ranked word search over bit-sliced Bloom signatures.

The index keeps, for blocks of up to 1024 documents of similar size, one bitmap
of documents per signature bit. A term sets bits once for each level that its
count in the document reaches, so the bitmaps of a term never miss a document
and never understate how often it holds the term. Weighted sums of these slices
are upper bounds of all scores. The documents with the highest bounds give each
query a score that its results must reach; every document whose bound reaches it
is then scored exactly from its text.

Terms are maximal runs of ASCII letters, digits and non-ASCII characters, with
A to Z lower-cased. Texts that are null or hold no term are no documents. Rows
that share a document id count as documents of their own, and the best of them
stands for the id in results. Rows that share a query id are one query.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from pedalcast.session import run_folder, ship_code_by_value

#: Byte by byte: capitals become small letters, anything that ends a term a blank.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))
#: A block holds at most this many documents, and fewer where signatures are long.
DOCS_PER_BLOCK, BITS_PER_BLOCK = 1024, 2**23
#: Signature bits for each term and level, and how many of them it sets.
BITS_PER_ENTRY, BITS_SET = 16, 8
#: A term sets bits for each of these counts that it reaches in a document.
LEVELS = (1, 2, 3, 4, 5, 6, 8, 10, 13, 17, 25, 50)
#: Queries that meet a block together.
QUERIES_PER_PART = 500
#: Larger query sets aren't sent to every task, but dealt with the blocks.
MOST_BROADCAST_BYTES = 2**26

INDEX_SCHEMA = "width long, doc_ids array<long>, lengths array<long>, slices binary, terms array<string>, holders array<long>"


def terms_of(text: bytes) -> list[bytes]:
    return text.translate(TERM_BYTES).split()


def entries(names: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """The BITS_SET positions, before they are cut to a signature's width, of each hashed term at a level."""
    mixed = (names ^ (levels.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))) * np.uint64(0xFF51AFD7ED558CCD)
    mixed ^= mixed >> np.uint64(32)
    step = (mixed * np.uint64(0xC4CEB9FE1A85EC53)) >> np.uint64(20) | np.uint64(1)
    return (mixed[:, None] + np.arange(BITS_SET, dtype=np.uint64) * step[:, None]) >> np.uint64(3)


def names_of(terms: list) -> np.ndarray:
    return pd.util.hash_array(np.array(terms, dtype=object), categorize=False) if terms else np.empty(0, np.uint64)


class Block:
    """Documents of one signature width that wait to be written."""

    def __init__(self, width: int):
        self.width, self.most = width, max(1, min(DOCS_PER_BLOCK, BITS_PER_BLOCK // width))
        self.marked = np.zeros((width, -(-self.most // 8)), np.uint8)
        self.ids: list[int] = []
        self.lengths: list[int] = []
        self.holders: Counter = Counter()

    def add(self, doc_id: int, length: int, bits: np.ndarray, terms: list[bytes]) -> None:
        at = len(self.ids)
        self.marked[bits, at // 8] |= np.uint8(128 >> at % 8)
        self.ids.append(doc_id)
        self.lengths.append(length)
        self.holders.update(terms)

    def row(self) -> dict:
        slices = self.marked[:, : -(-len(self.ids) // 8)].tobytes()
        return {"width": self.width, "doc_ids": self.ids, "lengths": self.lengths, "slices": slices, "terms": [t.decode() for t in self.holders], "holders": list(self.holders.values())}


def write_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index rows (INDEX_SCHEMA) of documents (doc_id, text as bytes)."""
    schema = pa.schema([("width", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("slices", pa.binary()), ("terms", pa.list_(pa.string())), ("holders", pa.list_(pa.int64()))])
    open_blocks: dict[int, Block] = {}
    for batch in batches:
        for doc_id, text in zip(batch.column(0), batch.column(1)):
            terms = terms_of(text.as_py())
            if not terms:
                continue
            counts = Counter(terms)
            often = np.fromiter(counts.values(), np.int64, len(counts))
            names = names_of(list(counts))
            reached = np.searchsorted(LEVELS, often, "right")
            levels = np.arange(reached.sum()) - np.repeat(np.cumsum(reached) - reached, reached)
            width = BITS_PER_ENTRY * 2 ** int(np.ceil(np.log2(max(16, len(levels)))))
            block = open_blocks.get(width) or open_blocks.setdefault(width, Block(width))
            bits = entries(np.repeat(names, reached), levels) % np.uint64(width)
            block.add(doc_id.as_py(), len(terms), bits.astype(np.int64), list(counts))
            if len(block.ids) == block.most:
                yield pa.RecordBatch.from_pylist([open_blocks.pop(width).row()], schema)
    for block in open_blocks.values():
        yield pa.RecordBatch.from_pylist([block.row()], schema)


def build_index(docs: DataFrame, folder: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Write the signatures of all documents to a new folder and return them."""
    ship_code_by_value()
    texts = docs.where(F.col(text).isNotNull() & F.col(key).isNotNull()).select(F.col(key).cast("long").alias("doc_id"), F.col(text).cast("binary").alias("text"))
    texts.mapInArrow(write_blocks, INDEX_SCHEMA).write.parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each term of each text: the text's key, its hash, the number of all its terms, the term and how often it occurs."""
    for batch in batches:
        for key, text in zip(batch.column(0), batch.column(1)):
            counts = Counter(terms_of(text.as_py()))
            n, copy = len(counts), names_of([text.as_py()]).view(np.int64)[0]
            terms, times = pa.array(list(counts), pa.binary()).cast(pa.string()), np.fromiter(counts.values(), np.int64, n)
            if n:
                yield pa.RecordBatch.from_arrays([pa.array(np.full(n, x)) for x in (key.as_py(), copy, times.sum())] + [terms, pa.array(times)], ["id", "copy", "length", "term", "times"])


def term_rows(table: DataFrame, key: str, text: str) -> DataFrame:
    """id, copy (a hash of the text), length, term and times: a row for each term of each text."""
    texts = table.where(F.col(text).isNotNull() & F.col(key).isNotNull()).select(F.col(key).cast("long").alias("id"), F.col(text).cast("binary").alias("text"))
    return texts.mapInArrow(count_terms, "id long, copy long, length long, term string, times long")


def gain(times: np.ndarray, norm: np.ndarray) -> np.ndarray:
    """What a term that occurs so many times adds for each unit of its weight."""
    return (1_000_000_000 * times) // (1000 * times + 8 * norm)


def upper_bounds(slices: np.ndarray, names: np.ndarray, weights: np.ndarray, lengths: np.ndarray, norm: np.ndarray) -> np.ndarray:
    """Bounds (query, document) from slice sums; weights are (query, term) and the slices (bit, document / 8)."""
    total = np.zeros((len(weights), len(lengths)))
    alive, shown, before = np.arange(len(names)), None, np.zeros(len(lengths), np.int64)
    for level, top in enumerate([*(x - 1 for x in LEVELS[1:]), None]):
        bits = (entries(names[alive], np.full(len(alive), level)) % np.uint64(len(slices))).astype(np.int64)
        marked = np.bitwise_and.reduce(slices[bits], axis=1)
        marked = marked if shown is None else marked & shown
        held = marked.any(axis=1)
        alive, shown = alive[held], marked[held]
        if not len(alive):
            break
        most = lengths if top is None else np.minimum(lengths, top)
        now = np.maximum(before, gain(most, norm))
        total += weights[:, alive] @ np.unpackbits(shown, axis=1, count=len(lengths)).astype(float) * (now - before)
        before = now
    return total * (1 + 1e-9)


def bound_documents(n_docs: int, n_terms: int, k: int | None):
    """A function over rows of a block and a part of the queries: each query's k highest bounds, or all that reach its least score."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict[int, tuple] = {}
        for batch in batches:
            for i in range(batch.num_rows):
                row = {c: batch.column(c)[i] for c in batch.schema.names}
                part = row["part"].as_py()
                if part not in parts:
                    asked = pd.DataFrame(row["asked"].as_py())
                    items, at = np.unique(asked["item_id"], return_inverse=True)
                    terms, column = np.unique(asked["term"].to_numpy(dtype=object), return_inverse=True)
                    weights = np.zeros((len(items), len(terms)))
                    weights[at, column] = asked["weight"] * asked["times"]
                    least = np.ones(len(items))
                    least[at] = asked["least"]
                    parts = {part: (items, names_of([t.encode() for t in terms]), weights, least)}
                items, names, weights, least = parts[part]
                ids, lengths = row["doc_ids"].values.to_numpy(), row["lengths"].values.to_numpy()
                slices = np.frombuffer(row["slices"].as_buffer(), np.uint8).reshape(row["width"].as_py(), -1)
                bounds = upper_bounds(slices, names, weights, lengths, 25 + (75 * lengths * n_docs) // n_terms)
                wanted = (bounds > 0) & (bounds >= least[:, None])
                if k is not None and len(ids) > k:
                    wanted &= bounds >= -np.partition(-bounds, k - 1, axis=1)[:, k - 1 : k]
                    wanted &= np.cumsum(wanted, axis=1) <= k
                query, doc = np.nonzero(wanted)
                yield pa.RecordBatch.from_arrays([pa.array(items[query]), pa.array(ids[doc]), pa.array(bounds[query, doc])], ["item_id", "doc_id", "bound"])

    return run


def search(docs: DataFrame, queries: DataFrame, k: int = 10, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text", folder: str | None = None) -> DataFrame:
    """The k best documents of each query: item_id, rank (from 1), doc_id, score; equal scores by smaller doc_id.

    A query without a term that some document holds has no rows. The index and
    small tables of the search are written to ``folder`` (default: one of the
    run's own under the shared checkpoint folder).
    """
    ship_code_by_value()
    spark, folder = docs.sparkSession, folder or run_folder(docs.sparkSession, "word-search")
    index = build_index(docs, f"{folder}/index", key, text)
    size = index.select(F.size("doc_ids").alias("n"), F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x).alias("l")).agg(F.sum("n").alias("n"), F.sum("l").alias("l")).first()
    n_docs, n_terms = size.n or 0, max(1, size.l or 0)

    asked = term_rows(queries, item, item_text).groupBy(F.col("id").alias("item_id"), "term").agg(F.sum("times").alias("times"))
    held = index.select(F.explode(F.arrays_zip("terms", "holders")).alias("t")).select(F.col("t.terms").alias("term"), F.col("t.holders").alias("n"))
    held = held.join(asked.select("term").distinct(), "term").groupBy("term").agg(F.sum("n").alias("df"))
    weight = F.floor(1000 * F.log((2 * F.lit(n_docs) + 2) / (2 * F.col("df") + 1)))
    parts = -(-queries.count() // QUERIES_PER_PART) or 1
    part = F.pmod(F.xxhash64("item_id"), F.lit(parts)).cast("int")
    asked.join(held, "term").select(part.alias("part"), "item_id", "term", "times", weight.alias("weight")).write.parquet(f"{folder}/asked")
    asked = spark.read.parquet(f"{folder}/asked")
    vocabulary = asked.select("term").distinct()
    query_bytes = asked.agg(F.sum(F.length("term") * 4 + 60)).first()[0] or 0
    salts = 1 if query_bytes <= MOST_BROADCAST_BYTES else int(spark.conf.get("spark.sql.shuffle.partitions"))

    def candidates(least: DataFrame | None, k: int | None, name: str) -> DataFrame:
        some = asked.withColumn("least", F.lit(1)) if least is None else asked.join(least, "item_id", "left").fillna(1, "least")
        packed = some.groupBy("part").agg(F.collect_list(F.struct("item_id", "term", "times", "weight", F.col("least").cast("double").alias("least"))).alias("asked"))
        salt = F.pmod(F.xxhash64("doc_ids"), F.lit(salts)).cast("int").alias("salt")
        blocks = index.select("width", "doc_ids", "lengths", "slices", salt, F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
        packed = packed.select("*", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("salt"))
        found = blocks.join(F.broadcast(packed) if salts == 1 else packed.hint("merge"), ["part", "salt"]).mapInArrow(bound_documents(n_docs, n_terms, k), "item_id long, doc_id long, bound double")
        if k is not None:
            found = found.withColumn("place", F.row_number().over(W.partitionBy("item_id").orderBy(F.col("bound").desc(), "doc_id"))).where(F.col("place") <= k)
        found.select("item_id", "doc_id").distinct().write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def exact(pairs: DataFrame) -> DataFrame:
        some = docs.join(pairs.select(F.col("doc_id").alias(key)).distinct(), key, "left_semi")
        terms = term_rows(some, key, text).join(vocabulary, "term", "left_semi").distinct()
        norm = 25 + F.expr(f"(75 * length * {n_docs}L) div {n_terms}L")
        gains = terms.select(F.col("id").alias("doc_id"), "copy", "term", F.col("times").alias("tf"), norm.alias("m"))
        matched = pairs.join(asked.drop("part"), "item_id").join(gains, ["doc_id", "term"])
        scored = matched.groupBy("item_id", "doc_id", "copy").agg(F.sum(F.expr("weight * times * ((1000000000L * tf) div (1000L * tf + 8L * m))")).alias("score"))
        best = scored.groupBy("item_id", "doc_id").agg(F.max("score").alias("score")).where("score > 0")
        return best.withColumn("rank", F.row_number().over(W.partitionBy("item_id").orderBy(F.col("score").desc(), "doc_id"))).where(F.col("rank") <= k)

    least = exact(candidates(None, k, "first")).where(F.col("rank") == k).select("item_id", F.col("score").alias("least"))
    return exact(candidates(least, None, "possible")).select("item_id", "rank", "doc_id", "score")
