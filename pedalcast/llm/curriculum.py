"""Mix sources to target weights along a curriculum that changes over training time.

Each source has a weight schedule over training time t from 0 to 1: the line
``weight * (1 + ramp * (2t - 1))``. Its integral over the whole run gives the
source's share of all words, and its integral up to t how many of those words
training has asked for by then. A source's documents stand in a fixed shuffled
order; inverting that demand tells when the word at which a document starts is
due, which is the document's training position. A source whose share exceeds
its words is read again from the start, up to ``most_passes`` times; what it
cannot give is shared anew among the others by weight.

All steps are joins, aggregates and windows. Running sums are taken within
blocks of a source and then over the block totals, so that a source holding
most rows is spread over as many tasks as it has blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
BLOCKS = 1024


def word_count(text: str) -> Column:
    """Number of words of a text column; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def cycled_weights(sources: DataFrame) -> DataFrame:
    """Weights 1, 2, 3, repeating over the sources by code point, null last. Heavier sources grow towards the end of training, lighter ones fade."""
    place = F.row_number().over(W.orderBy(F.col("named").desc(), "name"))
    return sources.withColumn("weight", (1 + (place - 1) % 3).cast("double")).withColumn("ramp", (F.col("weight") - 2) / 2)


def source_targets(sources: DataFrame, most_passes: int) -> DataFrame:
    """Add ``target``: each source's words in the mix, of sources with ``source_size``, ``weight`` and ``ramp``.

    Shares are proportional to the weights, except that sources stop at
    most_passes times their size. A source is full if raising all shares to
    the level at which it fills takes no more words than there are.
    """
    cap = most_passes * F.col("source_size")
    up_to = W.orderBy("level").rangeBetween(W.unboundedPreceding, 0)
    everything = W.partitionBy()
    return (
        sources.withColumn("level", cap / F.col("weight"))
        .withColumn("below", F.sum(cap).over(up_to) + F.col("level") * (F.sum("weight").over(everything) - F.sum("weight").over(up_to)))
        .withColumn("full", F.col("below") <= F.sum("source_size").over(everything))
        .withColumn("left", F.sum("source_size").over(everything) - F.sum(F.when(F.col("full"), cap).otherwise(0)).over(everything))
        .withColumn("open", F.sum(F.when(~F.col("full"), F.col("weight"))).over(everything))
        .withColumn("target", F.when(F.col("full"), cap.cast("double")).otherwise(F.least(cap.cast("double"), F.col("left") * F.col("weight") / F.col("open"))))
        .drop("level", "below", "full", "left", "open")
    )


def due(share: Column, ramp: Column) -> Column:
    """Training time at which a source has given this share of its words: the inverse of t + ramp * (t * t - t)."""
    slope = 1 - ramp
    return F.when(share <= 0, F.lit(0.0)).otherwise(2 * share / (slope + F.sqrt(slope * slope + 4 * ramp * share)))


def mix(docs: DataFrame, keep: list[str], key: str = "doc_id", text: str = "text", source: str = "source", weights=cycled_weights, most_passes: int = 3, seed: int = 17) -> DataFrame:
    """One row per document: the kept columns in ``row``, and what the mix takes of it.

    ``size`` words of the document, ``source_size`` and ``target`` words of its
    source, ``taken`` words that the mix takes (repeats counted), ``passes``
    whole copies plus the first ``cut`` words of one more, ``position`` the
    training time of its first word (null if nothing is taken) and ``ramp``.
    ``weights`` adds columns weight and ramp to a table of sources.

    Null texts have no words; null sources form one source of their own;
    repeated rows count as documents of their own. Sources without words have
    target 0. At most one document of a source is cut.
    """
    shuffled = F.xxhash64(F.col(key), F.lit(seed))
    rows = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in keep)).alias("row"),
        F.col(source).isNotNull().alias("named"),
        F.coalesce(F.col(source), F.lit("")).alias("name"),
        F.pmod(F.shiftright(shuffled, 20), F.lit(BLOCKS)).cast("int").alias("block"),
        shuffled.alias("turn"),
        F.col(key).alias("key"),
        word_count(text).alias("size"),
    )
    by_source = ["named", "name"]
    blocks = rows.groupBy(*by_source, "block").agg(F.sum("size").alias("block_size"))
    targets = source_targets(weights(blocks.groupBy(*by_source).agg(F.sum("block_size").alias("source_size"))), most_passes)
    before = F.sum("block_size").over(W.partitionBy(*by_source).orderBy("block")) - F.col("block_size")
    offsets = blocks.withColumn("offset", before).join(targets, by_source).drop("block_size")
    running = F.sum("size").over(W.partitionBy(*by_source, "block").orderBy("turn", "key", "size").rowsBetween(W.unboundedPreceding, 0)) - F.col("size")
    words = F.floor("target")
    whole = F.when(F.col("source_size") > 0, F.floor(words / F.col("source_size"))).otherwise(0).cast("long")
    return (
        rows.withColumn("running", running)
        .join(offsets, [*by_source, "block"])
        .withColumn("start", F.col("offset") + F.col("running"))
        .withColumn("passes", whole)
        .withColumn("cut", F.greatest(F.lit(0), F.least(F.col("size"), words - F.col("passes") * F.col("source_size") - F.col("start"))).cast("long"))
        .withColumn("taken", F.col("passes") * F.col("size") + F.col("cut"))
        .withColumn("position", F.when(F.col("taken") > 0, due(F.col("start") / F.col("target"), F.col("ramp"))))
        .select("row", "size", "source_size", "target", "taken", "passes", "cut", "start", "position", "ramp")
    )


def in_training_order(mixed: DataFrame) -> DataFrame:
    """Range-sort documents by position; those the mix leaves out follow, in their source's order."""
    return mixed.orderBy(F.coalesce("position", 1 + F.col("start") / F.greatest(F.col("source_size"), F.lit(1))))


def training_rows(docs: DataFrame, text: str = "text", **options) -> DataFrame:
    """The mix itself, in the columns of docs: each document as often as it is taken, range-sorted by the position of each copy.

    The one document of a source at which its target is reached keeps its
    first words only, joined by one space.
    """
    mixed = mix(docs, docs.columns, text=text, **options)
    copy = F.explode(F.sequence(F.lit(0), F.col("passes") - F.when(F.col("cut") > 0, 0).otherwise(1)))
    copies = mixed.where("taken > 0").select("*", copy.alias("copy"))
    at = due((F.col("copy") * F.col("source_size") + F.col("start")) / F.col("target"), F.col("ramp"))
    cut_here = (F.col("copy") == F.col("passes")) & (F.col("cut") < F.col("size"))
    first_words = F.array_join(F.slice(F.regexp_extract_all(F.col(f"row.`{text}`"), F.lit(f"({WORD})")), F.lit(1), F.col("cut").cast("int")), " ")
    columns = [F.when(cut_here, first_words).otherwise(F.col(f"row.`{c}`")).alias(c) if c == text else F.col(f"row.`{c}`").alias(c) for c in docs.columns]
    return copies.withColumn("at", at).orderBy("at").select(*columns)
