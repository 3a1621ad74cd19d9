"""Exact top-k inner-product search by tiled matrix products.

Query vectors and candidate shards are packed into blocks. Each tile is one
matrix product of a query block with a shard; only the best k per query leave
a tile, shards of one task merge into a running list, and Spark merges the
lists of the tasks.

Components are turned into whole numbers, so products are exact: in double
precision while no sum can pass 2**53, else in Python integers.
"""

from __future__ import annotations


import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from pedalcast.session import ship_code_by_value

QUERIES_PER_BLOCK, ROWS_PER_SHARD = 2048, 8192
#: The lowest score that can be negated.
LOWEST = -(2**63) + 1


def whole_vectors(vectors: DataFrame, key: str, vector: str, scale: int = 256) -> DataFrame:
    """Columns id and v: floor(scale * x) per component. Vectors that are null, or hold null or non-finite components, are left out."""
    sound = F.col(vector).isNotNull() & F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))), F.lit(False)))
    return vectors.where(sound & F.col(key).isNotNull()).select(F.col(key).cast("long").alias("id"), F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("v"))


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions (query, row) of each query's k best scores, ties to the smaller id; ids ascend."""
    if scores.shape[1] > k:
        bound = -np.partition(-scores, k - 1, axis=1)[:, k - 1 : k]
        keep = scores > bound
        tied = scores == bound
        keep |= tied & (np.cumsum(tied, axis=1) <= k - keep.sum(axis=1, keepdims=True))
        return np.nonzero(keep)
    return np.nonzero(np.ones(scores.shape, bool))


def product(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-number vectors."""
    if np.abs(queries).max(initial=0) * np.abs(rows).max(initial=0) * queries.shape[1] < 2.0**53:
        return (queries @ rows.T).astype(np.int64)
    exact = np.array([[int(x) for x in q] for q in queries], object) @ np.array([[int(x) for x in r] for r in rows], object).T
    return np.clip(exact, LOWEST + 1, 2**63 - 1).astype(np.int64)


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, shards: int | None = None, queries_per_group: int = 100_000) -> DataFrame:
    """For each query its k highest-scoring rows but itself: query_id, rank, vec_id, score; ties go to the smaller vec_id.

    Both tables have columns id and v (see whole_vectors). Rows of another
    length than the query are no candidates; of repeated rows each takes a
    place. Queries are dealt into sets of about ``queries_per_group``, and each
    set meets each shard in a group of its own. ``shards`` (default: one per
    shuffle partition) should grow with the table, so that a shard stays in a
    task's memory.
    """
    ship_code_by_value()
    spark = vectors.sparkSession
    groups = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sets = 1 + queries.count() // queries_per_group
    dealt = lambda seed, parts: F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    asked = queries.select(dealt(1, sets).alias("set"), every(groups).alias("shard"), "id", "v")
    rows = vectors.select(every(sets).alias("set"), dealt(2, groups).alias("shard"), "id", "v")

    def search(asked: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = [np.empty((0, 3), np.int64)]
        for size in set(map(len, asked.v)) & set(map(len, rows.v)):
            some, all_rows = asked[asked.v.map(len) == size], rows[rows.v.map(len) == size].sort_values("id", kind="stable")
            ids, matrix = all_rows.id.to_numpy(), np.stack(all_rows.v.to_numpy()) if size else np.zeros((len(all_rows), 0))
            for a in range(0, len(some), QUERIES_PER_BLOCK):
                block = some.iloc[a : a + QUERIES_PER_BLOCK]
                asking, left = block.id.to_numpy(), np.stack(block.v.to_numpy()) if size else np.zeros((len(block), 0))
                for b in range(0, len(ids), ROWS_PER_SHARD):
                    scores = product(left, matrix[b : b + ROWS_PER_SHARD])
                    own = asking[:, None] == ids[None, b : b + ROWS_PER_SHARD]
                    q, r = best(np.where(own, LOWEST, scores), ids[b : b + ROWS_PER_SHARD], k)
                    q, r = q[~own[q, r]], r[~own[q, r]]
                    found.append(np.column_stack([asking[q], ids[b + r], scores[q, r]]))
        out = pd.DataFrame(np.concatenate(found), columns=["query_id", "vec_id", "score"])
        out = out.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
        return out.groupby("query_id").head(k)

    lists = asked.groupBy("set", "shard").cogroup(rows.groupBy("set", "shard")).applyInPandas(search, "query_id long, vec_id long, score long")
    ranked = lists.withColumn("rank", F.row_number().over(W.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
