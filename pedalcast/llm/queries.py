"""Jobs over the corpus tables: each applies one operator of this package to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalcast.llm import bit_sliced_search, byte_convolution, curriculum, dart_minhash, html_regions, noisy_toxicity, recompression, sentencepiece_bpe, topk
from pedalcast.llm.labelled import fold


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def subword_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document the number of subword ids, and digests of the ids and of the text they decode to."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = sentencepiece_bpe.encode_documents(table(spark, data_dir, "documents"), sentencepiece_bpe.Vocabulary.load(model))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best inner-product matches of every fiftieth vector among all others."""
    vectors = topk.whole_vectors(table(spark, data_dir, "embeddings"), "vec_id", "embedding")
    return topk.top_k(vectors, vectors.where("id % 50 = 0"), k=5)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a weighted training mix takes of each document, in training order."""
    mixed = curriculum.in_training_order(curriculum.mix(table(spark, data_dir, "documents"), ["doc_id"]))
    return mixed.select("row.doc_id", "size", "source_size", "target", "taken", "position")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_regions.extract(table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document its words, those removed as repeats of earlier 20-word sequences, and a digest of the rest."""
    kept = recompression.remove_repeats(table(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return dart_minhash.near_duplicates(table(spark, data_dir, "documents"))


def predictions(scored: DataFrame, name: str, least: float) -> DataFrame:
    """Scores of documents with the label that they predict, and whether a document was held out from training."""
    return scored.select("doc_id", (fold() == 0).alias("held_out"), F.col(name).alias("score"), (F.col(name) >= least).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, disguised spelling included."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return predictions(noisy_toxicity.score(docs, noisy_toxicity.train(docs, table(spark, data_dir, "labels"))), "toxicity", 0.5)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is of good quality."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return predictions(byte_convolution.score(docs, byte_convolution.train(docs, table(spark, data_dir, "labels"))), "quality", 0.3)


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match the words of each benchmark item best."""
    return bit_sliced_search.search(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
