"""Labelled documents for training classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(key: str = "doc_id") -> Column:
    """One of five folds, by the checksum of the key as text; fold 0 is held out from training."""
    return F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(5))


def training_sample(docs: DataFrame, labels: DataFrame, label: str, most_rows: int) -> DataFrame:
    """text, label (0 or 1) and fold of about ``most_rows`` labelled documents outside fold 0, or of all if there are fewer.

    Keys are chosen by hash, so reruns choose alike. Rows without a label or text are left out.
    """
    known = labels.where(F.col(label).isNotNull() & (fold() != 0)).select("doc_id", F.col(label).cast("int").alias("label")).dropDuplicates(["doc_id"])
    share = min(1.0, most_rows / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(1_000_000)) < int(share * 1_000_000))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where("text is not null").select("doc_id", "text", "label", fold().cast("int").alias("fold"))
