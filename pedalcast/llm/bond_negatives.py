"""Hard negatives for training embeddings, by branch and bound over decomposed vectors.

Vectors are stored by dimension. For each anchor the dimensions are read in
descending order of the anchor's own magnitude. After every few of them, the
least and the most that the unread ones can still add bound every row's inner
product, and rows that can no longer be among those asked for leave the set of
candidates. What is left at the end has its exact score.

Anchors and rows meet in groups of one block of anchors and one shard of rows,
so a task's memory does not grow with the tables, nor with the rows of a label.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from pedalcast.session import run_folder, ship_code_by_value

ANCHORS_PER_BLOCK, ROWS_PER_SHARD = 4096, 65536
#: Dimensions read between two looks at the bounds.
DIMENSIONS_PER_STEP = 8
#: Scores are 64-bit numbers; larger ones are cut to this.
HIGHEST = 2**63 - 1


def scan(columns: np.ndarray, least: np.ndarray, most: np.ndarray, anchor: np.ndarray, alive: np.ndarray, windows: list[tuple], k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows, and their exact scores, among which are the k highest scores of each window (low, high).

    ``columns`` is (dimension, row), ``least`` and ``most`` hold each dimension's
    range over all rows, and ``alive`` the candidates at the start.
    """
    order = np.argsort(-np.abs(anchor), kind="stable")
    a = anchor[order]
    ends = np.stack([a * least[order], a * most[order]])
    rest = [np.append(np.cumsum(side[::-1])[::-1], 0) for side in (ends.min(axis=0), ends.max(axis=0))]
    scores = np.zeros(len(alive), columns.dtype)
    for start in range(0, len(a), DIMENSIONS_PER_STEP):
        read = order[start : start + DIMENSIONS_PER_STEP]
        scores = scores + anchor[read] @ columns[np.ix_(read, alive)]
        low, high = (scores + side[start + len(read)] for side in rest)
        keep = np.zeros(len(alive), bool)
        for bottom, top in windows:
            possible = (high >= bottom) & (low <= top)
            sure = low[(low >= bottom) & (high <= top)]
            if len(sure) > k:
                possible &= high >= np.partition(sure, len(sure) - k)[len(sure) - k]
            keep |= possible
        alive, scores = alive[keep], scores[keep]
        if not len(alive):
            break
    return alive, scores


def first(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, ties by smaller id."""
    return np.lexsort((ids, -scores))[:k]


def in_range(score) -> int:
    return max(-HIGHEST, min(HIGHEST, int(score)))


def in_groups(anchors: DataFrame, rows: DataFrame, search: Callable, schema: str, n_anchors: int, n_rows: int) -> DataFrame:
    """Run ``search(block of anchors, columns, ids, labels)`` for each block of anchors against each shard of rows."""
    blocks = -(-n_anchors // ANCHORS_PER_BLOCK) or 1
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shards = max(-(-n_rows // ROWS_PER_SHARD), -(-partitions // blocks))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    left = anchors.select("*", dealt(blocks).alias("block"), every(shards).alias("shard"))
    right = rows.select("*", dealt(shards).alias("shard"), every(blocks).alias("block"))

    def run(asked: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for size in sorted(set(map(len, asked.v)) & set(map(len, rows.v))):
            some, shard = asked[asked.v.map(len) == size], rows[rows.v.map(len) == size]
            columns, a = np.stack(shard.v.to_numpy()).T.copy(), np.stack(some.v.to_numpy())
            if size and np.abs(columns).max() * np.abs(a).max() * size >= 2.0**53:
                columns, a = (np.frompyfunc(int, 1, 1)(x) for x in (columns, a))
            found += search(some.assign(v=list(a)), columns, shard.id.to_numpy(), shard.label.to_numpy())
        return pd.DataFrame(found, columns=[c.split()[0] for c in schema.split(", ")])

    return left.groupBy("block", "shard").cogroup(right.groupBy("block", "shard")).applyInPandas(run, schema)


def best_of(lists: DataFrame, groups: list[str], score: str, row: str, k: int) -> DataFrame:
    """The k first rows of each group, with their rank."""
    return lists.withColumn("rank", F.row_number().over(W.partitionBy(*groups).orderBy(F.col(score).desc(), row))).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, anchors: str, key: str = "vec_id", vector: str = "embedding", label: str = "label", positives: int = 5, negatives: int = 5, least_percent: int = 80) -> DataFrame:
    """For each anchor and positive, the best rows of other labels that score almost as high.

    ``anchors`` is a condition over ``id``. An anchor's positives are the rows
    of its label with the highest inner products. A negative scores at most as
    high as the positive, and at least ``least_percent`` of it. Columns:
    anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    Components become floor(256 x). Rows take no part if the label, the key, the
    vector or one of its components is missing or not finite, or against anchors
    of another length. Repeated rows count one by one; where rows share an
    anchor's id, the smallest one is the anchor.
    """
    ship_code_by_value()
    spark, folder = vectors.sparkSession, run_folder(vectors.sparkSession, "hard-negatives")
    sound = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))), F.lit(False)))
    floored = F.transform(vector, lambda x: F.floor(x.cast("double") * 256).cast("double"))
    known = vectors.where(sound & F.col(label).isNotNull() & F.col(key).isNotNull())
    known.select(F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), floored.alias("v")).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    asked = rows.where(anchors).groupBy("id").agg(F.min(F.struct("label", "v")).alias("a")).select("id", "a.label", "a.v")
    sizes = asked.count(), rows.count()

    def same_label(some, columns, ids, labels):
        least, most = columns.min(axis=1), columns.max(axis=1)
        for one in some.itertuples():
            alive = np.flatnonzero((labels == one.label) & (ids != one.id))
            alive, scores = scan(columns, least, most, one.v, alive, [(-np.inf, np.inf)], positives)
            yield from ((one.id, ids[alive[i]], in_range(scores[i])) for i in first(ids[alive], scores, positives))

    def other_labels(some, columns, ids, labels):
        least, most = columns.min(axis=1), columns.max(axis=1)
        for one in some.itertuples():
            windows = [(-(-least_percent * int(w["score"]) // 100), int(w["score"])) for w in one.windows]
            alive, scores = scan(columns, least, most, one.v, np.flatnonzero(labels != one.label), windows, negatives)
            for window, (low, high) in zip(one.windows, windows):
                inside = np.flatnonzero((scores >= low) & (scores <= high))
                for i in inside[first(ids[alive[inside]], scores[inside], negatives)]:
                    yield one.id, window["positive_id"], window["place"], ids[alive[i]], high, in_range(scores[i])

    nearest = in_groups(asked, rows, same_label, "anchor_id long, positive_id long, score long", *sizes)
    nearest = best_of(nearest, ["anchor_id"], "score", "positive_id", positives)
    windows = nearest.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("positive_id", F.col("rank").alias("place"), "score")).alias("windows"))
    asked.join(windows, "id").write.parquet(f"{folder}/windows")
    found = in_groups(spark.read.parquet(f"{folder}/windows"), rows, other_labels, "anchor_id long, positive_id long, place long, negative_id long, positive_score long, negative_score long", *sizes)
    ranked = best_of(found, ["anchor_id", "place"], "negative_score", "negative_id", negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
