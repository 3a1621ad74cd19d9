"""Near-duplicate classes of documents by DartMinHash.

A document is a weighted set: its sequences of five words, each weighted by how
often it occurs. Every unit of weight is a region at which darts are thrown in
the order of their rank; each dart also hits one of the signature's
coordinates. All darts come from hashes, so a region that two documents share
gets the same darts in both. A coordinate keeps its earliest dart, and two
documents agree in a coordinate with a probability equal to their weighted
Jaccard similarity. Only as many darts are thrown as it takes to hit all
coordinates: heavy documents stop at lower ranks.

Signatures are cut into bands. Documents that share a band meet at its
smallest and its largest document, and such pairs are verified on their whole
texts. Classes are the connected components of verified pairs. Where more than
three documents share a band and this leaves several classes, the documents of
different classes are compared with each other too, in blocks of bounded size
that return no more links than it takes to join the classes. Equal texts are
one document throughout, so large groups of copies cost nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalcast.llm.recompression import Words, hashes, mixed, text_of
from pedalcast.session import ensure_checkpoint_dir, ship_code_by_value

BANDS, BAND_SIZE = 32, 4
COORDINATES = BANDS * BAND_SIZE
#: Bytes of text turned into signatures at once.
CHUNK = 4_000_000
#: Bytes of text, on average, of a block of documents that are compared with each other.
BLOCK = 8_000_000
#: Bytes that each document of a block counts for beside its text: no more than a thousand short ones meet.
COST = 8_000


def regions(texts: pa.Array, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """The unit regions of each text's weighted set: the text's number and the region's name.

    The n-th occurrence of a word sequence is a region of its own. A text of
    fewer words than ``size`` has one region, all its words.
    """
    words = Words(texts)
    places = words.windows(size)
    owner, names = text_of(words, places), hashes(words.symbols, places, places + size)
    few = np.flatnonzero((words.counts > 0) & (words.counts < size))
    first = words.places[words.bounds[few]]
    owner, names = np.append(owner, few), np.append(names, hashes(words.symbols, first, first + words.counts[few]))
    order = np.lexsort((names, owner))
    owner, names = owner[order], names[order]
    new = np.ones(len(names), bool)
    new[1:] = (names[1:] != names[:-1]) | (owner[1:] != owner[:-1])
    starts = np.flatnonzero(new)
    nth = np.arange(len(names)) - np.repeat(starts, np.diff(starts, append=len(names)))
    return owner, mixed(names + nth.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def signatures(owner: np.ndarray, names: np.ndarray, count: int) -> np.ndarray:
    """The earliest dart of each coordinate of each text; owner ascends. Texts without regions keep the highest value."""
    found = np.full((count, COORDINATES), 0xFFFFFFFFFFFFFFFF, np.uint64)
    weight = np.bincount(owner, minlength=count)
    limit = (np.log(COORDINATES) + 3) / np.maximum(weight, 1)  # the rank by which all coordinates are most likely hit
    open_texts = weight > 0
    while open_texts.any():
        mine = open_texts[owner]
        text, region, rank = owner[mine], names[mine], np.zeros(mine.sum())
        throw = 0
        while len(text):
            throw += 1
            luck = mixed(region + np.uint64(throw * 0xD1B54A32D192ED03 % 2**64))
            rank = rank - np.log((luck >> np.uint64(11)).astype(np.float64) * 2.0**-53 + 2.0**-54) / COORDINATES
            near = rank < limit[text]
            text, region, rank, luck = text[near], region[near], rank[near], mixed(luck[near])
            dart = (rank / limit[text] * 2.0**32).astype(np.uint64) << np.uint64(32) | luck >> np.uint64(32)
            np.minimum.at(found.reshape(-1), text * COORDINATES + (luck % np.uint64(COORDINATES)).astype(np.int64), dart)
        open_texts &= (found == 0xFFFFFFFFFFFFFFFF).any(axis=1)
        found[open_texts] = 0xFFFFFFFFFFFFFFFF
        limit[open_texts] *= 2
    return found & np.uint64(0xFFFFFFFF)


def band_names(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A name for each band of each text's signature, and which texts have any words."""
    owner, names = regions(texts)
    darts = signatures(owner, names, len(texts)).reshape(len(texts), BANDS, BAND_SIZE)
    bands = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), (len(texts), BANDS))
    for i in range(BAND_SIZE):
        bands = mixed(bands * np.uint64(0x9E3779B97F4A7C15) + darts[:, :, i])
    return bands.view(np.int64), np.bincount(owner, minlength=len(texts)) > 0


def similarity(one: tuple[np.ndarray, np.ndarray], other: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two texts by their regions."""
    both = len(np.intersect1d(one[1], other[1], assume_unique=True))
    return both / max(1, len(one[1]) + len(other[1]) - both)


def banded(docs: DataFrame) -> DataFrame:
    """doc, digest, size in bytes and bands of documents (doc, digest, text)."""

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            sizes = np.diff(np.frombuffer(texts.cast(pa.large_binary()).buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1])
            ends = [*np.flatnonzero(np.diff(np.cumsum(sizes) // CHUNK)) + 1, len(texts)]
            for a, b in zip([0, *ends], ends):
                if b > a:
                    bands, worded = band_names(texts.slice(a, b - a))
                    edges = pa.array(np.arange(0, (b - a + 1) * BANDS, BANDS, dtype=np.int32))
                    column = pa.ListArray.from_arrays(edges, pa.array(bands.reshape(-1)))
                    part = pa.RecordBatch.from_arrays([batch.column("doc").slice(a, b - a), batch.column("digest").slice(a, b - a), pa.array(sizes[a:b]), column], ["doc", "digest", "size", "bands"])
                    yield part.filter(pa.array(worded))

    return docs.mapInArrow(signed, "doc long, digest binary, size long, bands array<long>")


def verified(pairs: DataFrame, least: float) -> DataFrame:
    """Of pairs (a, b, text_a, text_b) those whose texts are similar enough."""

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, known = None, None
        for batch in batches:
            keep = []
            for i, b in enumerate(batch.column("b").to_pylist()):
                if b != last:
                    last, known = b, regions(batch.column("text_b").slice(i, 1))
                keep.append(similarity(regions(batch.column("text_a").slice(i, 1)), known) >= least)
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return pairs.select("a", "b", "text_a", "text_b").mapInArrow(compared, "a long, b long")


def joined_classes(block: pa.Table, least: float) -> list[tuple[int, int]]:
    """Pairs of classes that similar documents of one band join, without those that earlier pairs imply.

    Rows have band, one, two, part, class, bands and text. A pair of documents
    is compared in the first band that they share, and there in the block of
    their two parts.
    """
    owner, names = regions(block.column("text").combine_chunks())
    sets = np.split(names, np.searchsorted(owner, np.arange(1, len(block))))
    sizes = np.array([len(s) for s in sets])
    bands = block.column("bands").combine_chunks().flatten().to_numpy().reshape(len(block), BANDS)
    part, group = block.column("part").to_numpy(), block.column("class").to_numpy().copy()
    place = int(np.argmax(bands[0] == block.column("band")[0].as_py()))
    within = block.column("one")[0] == block.column("two")[0]
    found = []
    for i in range(len(block) - 1):
        rest = slice(i + 1, None)
        asked = (group[rest] != group[i]) & ~(bands[rest, :place] == bands[i, :place]).any(axis=1)
        asked &= np.minimum(sizes[rest], sizes[i]) >= least * np.maximum(sizes[rest], sizes[i])
        if not within:
            asked &= part[rest] != part[i]
        for j in np.flatnonzero(asked) + i + 1:
            if group[i] != group[j] and similarity((None, sets[i]), (None, sets[j])) >= least:
                found.append((int(group[i]), int(group[j])))
                group[group == group[j]] = group[i]
    return found


def missed_links(meetings: DataFrame, classes: DataFrame, texts: DataFrame, bands: DataFrame, least: float) -> DataFrame:
    """Pairs (a, b) of classes that belong together by documents that met neither end of their bands.

    In a band of up to three documents every document has met every other.
    """
    crowds = meetings.where("n > 3").join(classes, "doc", "left").select("band", "doc", "parts", F.coalesce("class", "doc").alias("class"))
    divided = crowds.groupBy("band").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low < high").select("band")
    parted = crowds.join(divided, "band", "left_semi").withColumn("part", F.pmod(F.xxhash64("doc"), "parts"))
    sided = parted.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    placed = sided.select("doc", "band", "class", "part", F.least("part", "other").alias("one"), F.greatest("part", "other").alias("two"))

    def joined(block: pa.Table) -> pa.Table:
        pairs = np.array(joined_classes(block, least), np.int64).reshape(-1, 2)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    members = placed.join(texts.join(bands.select("doc", "bands"), "doc"), "doc")
    return members.groupBy("band", "one", "two").applyInArrow(joined, "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """For each document in a link (a, b) the smallest document it is connected with: doc, class."""
    links = links.union(links.select("b", "a")).distinct().checkpoint()
    classes = links.groupBy(F.col("a").alias("doc")).agg(F.least(F.min("b"), F.col("a")).alias("class")).checkpoint()
    while True:
        near = links.join(classes, links.b == classes.doc).groupBy("a").agg(F.min("class").alias("near"))
        lower = classes.join(near, classes.doc == near.a).select("doc", "class", F.least("class", "near").alias("lower"))
        roots = classes.select(F.col("doc").alias("lower"), F.col("class").alias("root"))
        moved = lower.join(roots, "lower").select("doc", "class", F.least("lower", "root").alias("next")).checkpoint()
        if moved.where("next < class").isEmpty():
            return classes
        classes = moved.select("doc", F.col("next").alias("class"))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", least: float = 0.8) -> DataFrame:
    """One row per document: its key and ``class_id``, the smallest key among its near-duplicates (its own if it has none).

    Documents belong together if their texts are equal, or if their weighted
    sets of five-word sequences are similar to ``least`` or more, directly or
    through others. Null counts as an empty text; texts without words are
    only ever like equal texts; texts of fewer than five words are alike only
    if their words are equal. Rows with a null key are left out, and rows that
    share a key stay in the class of the smallest one they belong to.
    """
    ship_code_by_value()
    spark = docs.sparkSession
    folder = f"{ensure_checkpoint_dir(spark)}/near-duplicates-{uuid.uuid4().hex}"
    content = F.coalesce(F.col(text), F.lit(""))
    docs = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("doc"), F.unhex(F.md5(content.cast("binary"))).alias("digest"), content.alias("text"))

    first = [F.first(c).alias(c) for c in ("size", "bands")]
    banded(docs).groupBy("digest").agg(F.min("doc").alias("doc"), *first).drop("digest").write.parquet(f"{folder}/bands")
    signed = spark.read.parquet(f"{folder}/bands")
    bands = signed.select("doc", "size", F.explode("bands").alias("band"))
    parts = (F.floor(F.sum(F.col("size") + COST) / BLOCK) + 1).alias("parts")
    meeting = bands.groupBy("band").agg(F.min("doc").alias("low"), F.max("doc").alias("high"), F.count("doc").alias("n"), parts).where("low < high")
    bands.drop("size").join(meeting, "band").write.parquet(f"{folder}/meetings")
    meetings = spark.read.parquet(f"{folder}/meetings")
    met = meetings.select(F.col("doc").alias("a"), F.explode(F.array("low", "high")).alias("b")).where("a != b")
    met.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().write.parquet(f"{folder}/pairs")

    pairs = spark.read.parquet(f"{folder}/pairs")
    asked = pairs.select(F.explode(F.array("a", "b")).alias("doc")).distinct()
    docs.select("doc", "text").join(asked.hint("merge"), "doc", "left_semi").dropDuplicates(["doc"]).write.parquet(f"{folder}/texts")
    texts = spark.read.parquet(f"{folder}/texts")
    sided = lambda c: texts.select(F.col("doc").alias(c), F.col("text").alias(f"text_{c}"))
    verified(pairs.join(sided("a"), "a").join(sided("b"), "b"), least).write.parquet(f"{folder}/links")

    classes = components(spark.read.parquet(f"{folder}/links"))
    missed_links(meetings, classes, texts, signed, least).write.parquet(f"{folder}/missed")
    wider = components(spark.read.parquet(f"{folder}/missed")).select(F.col("doc").alias("class_id"), F.col("class").alias("wider"))
    firsts = docs.groupBy("digest").agg(F.min("doc").alias("first"))
    first_classes = firsts.join(classes, firsts["first"] == classes.doc, "left").select("digest", F.coalesce("class", "first").alias("class_id"))
    first_classes = first_classes.join(wider, "class_id", "left").select("digest", F.coalesce("wider", "class_id").alias("class_id"))
    return docs.select("doc", "digest").join(first_classes, "digest").select(F.col("doc").alias(key), "class_id")
