"""Documents beside the one that follows them, in descending order of doc_id; the last is followed by the first."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalcast.llm.phrase_fingerprints import add_fingerprints, likeness
from pedalcast.session import ship_code_by_value


def with_next(docs: DataFrame, parts: int) -> DataFrame:
    """doc_id, text and copy, range-partitioned and in descending order of doc_id.

    Each range ends with a copy of the document that follows it (own = false),
    so neighbours always meet in one task. The bounds of the ranges are ids of
    the table, at equal distances by rank.
    """
    shares = [i / parts for i in range(1, parts)] or [0.5]
    bounds = docs.agg(F.percentile_approx("doc_id", shares, 20 * parts).alias("at"), F.max("doc_id").alias("top")).first()
    at = sorted({x for x in bounds.at or [] if x < bounds.top})
    below = F.coalesce(F.size(F.filter(F.array(*map(F.lit, at)), lambda x: x < F.col("doc_id"))), F.lit(0)) if at else F.lit(0)
    again = F.when(F.col("doc_id") == F.lit(bounds.top), 0).when(F.col("doc_id").isin(at), F.col("range") + 1) if at else F.when(F.col("doc_id") == F.lit(bounds.top), 0)
    placed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), below.alias("range"))
    spread = placed.select("doc_id", "text", F.posexplode(F.filter(F.array("range", again), lambda x: x.isNotNull())).alias("copy", "range"))
    return spread.repartition(parts, "range").sortWithinPartitions("range", "copy", F.col("doc_id").desc())


def changed_by_next(docs: DataFrame, change: Callable[[str, str], str], parts: int) -> DataFrame:
    """doc_id, own, text and edited: what ``change`` makes of each text and the next one.

    Ranges follow each other as ``with_next`` leaves them, and each ends with
    the text that follows it (own = false, not edited). Null texts are empty.
    Rows with one doc_id follow each other in any order.
    """
    ship_code_by_value()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[int, str]] = []

        def packed(rows: list[tuple]) -> pa.RecordBatch:
            kinds = pa.int64(), pa.bool_(), pa.string(), pa.string()
            return pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows), kinds)], ["doc_id", "own", "text", "edited"])

        for batch in batches:
            rows = []
            for doc_id, text, copy in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "copy")), strict=True):
                if held:
                    before, own = held.pop()
                    rows.append((before, True, own, change(own, text)))
                if copy:
                    rows.append((doc_id, False, text, ""))
                else:
                    held.append((doc_id, text))
                if len(rows) == 500:
                    yield packed(rows)
                    rows = []
            if rows:
                yield packed(rows)

    return with_next(docs, parts).mapInArrow(run, "doc_id long, own boolean, text string, edited string")


def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Likeness of each fingerprint to the edited text's and to the next row's."""
    held: list[dict] = []
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint"]
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            if held:
                one = held.pop()
                rows.append(one | {"near_edited": likeness(one["fingerprint"], one["edited_fingerprint"]), "near_next": likeness(one["fingerprint"], row["fingerprint"])})
            if row["own"]:
                held.append(row)
        if rows:
            kinds = [pa.int64(), pa.int64(), *[pa.string()] * 3, pa.float64(), pa.float64()]
            names_all = [*names, "near_edited", "near_next"]
            yield pa.RecordBatch.from_arrays([pa.array([r[c] for r in rows], k) for c, k in zip(names_all, kinds)], names_all)


def fingerprints_beside_next(edited: DataFrame) -> DataFrame:
    """Fingerprints of each text and its edited form (see ``changed_by_next``), and how alike they and the next text's are."""
    told = edited.select("*", F.length("text").cast("long").alias("n_chars"), F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"))
    prints = add_fingerprints(told, {"text": "fingerprint", "edited": "edited_fingerprint"}, ["doc_id", "own", "n_chars", "edited_sha256"])
    return prints.mapInArrow(compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")
