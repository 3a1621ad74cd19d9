"""Turns raw documents into a tokenised training mix.

Run with ``run(spark, folder)``, where the folder holds the tables documents
and labels. Each stage's result is written as Parquet to the shared folder
before the next one reads it, so a lost executor never repeats earlier stages.
The tokenizer's model lies in the folder named by TOKENIZER_DIR.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalcast.llm import curriculum, dart_minhash, noisy_toxicity, recompression, sentencepiece_bpe
from pedalcast.session import ensure_checkpoint_dir


def with_length(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The given columns, n_chars made to fit the changed text."""
    return docs.select(*(F.length("text").cast("long").alias(c) if c == "n_chars" else F.col(f"`{c}`") for c in columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are less likely toxic than not, by a model fitted to the labels; all if the labels don't suffice for one."""
    model = noisy_toxicity.train(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    if not model[2].any():
        return docs
    return noisy_toxicity.score(docs, model, name="_toxicity").where("_toxicity < 0.5").select(*(F.col(f"`{c}`") for c in docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each near-duplicate class. Rows with a null doc_id stay."""
    copies = dart_minhash.near_duplicates(docs).where("class_id < doc_id").select("doc_id")
    return docs.join(copies.hint("merge"), "doc_id", "left_anti").select(*(F.col(f"`{c}`") for c in docs.columns))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages of 20 words or more that stand in earlier ones."""
    return with_length(recompression.remove_repeats(docs, counts=False), docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the weighted mix takes them, in training order."""
    return with_length(curriculum.training_rows(docs), docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The subword ids of each document of the mix, and its position in training.

    The mix lies in files that are numbered in training order. Spark may read
    them in another one, so rows are told apart by their place in the files.
    """
    vocabulary = sentencepiece_bpe.Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    number = F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).cast("long")
    placed = docs.select("doc_id", "source", "text", (F.shiftleft(number, 33) + F.col("_metadata.row_index")).alias("position"))
    encoded = sentencepiece_bpe.encode_documents(placed, vocabulary, keep=("doc_id", "source", "position"))
    return encoded.select("doc_id", "source", "position", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents and return the tokenised mix."""
    folder = f"{ensure_checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
