"""Text quality by a convolutional network over bytes.

The whole text is cut into chunks of 32 bytes that overlap by half. Each byte
has a learned vector; learned filters weigh the bytes of a chunk, and how well
the chunk repeats what stands a few bytes before. Each filter keeps its highest
value over all chunks, and those values are combined into one probability. All
of it is matrix products in NumPy, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from pedalcast.llm.labelled import training_sample
from pedalcast.session import ship_code_by_value

STEP, DEPTH, FILTERS = 16, 6, 32
LAGS = range(2, 18)
#: Bytes in one block.
BLOCK = 1_000_000
Model = dict[str, np.ndarray]


def new_model(seed: int = 3) -> Model:
    """Random first values: byte vectors, filters of a chunk's two halves and of its repetition, offsets, and the combination."""
    r = np.random.default_rng(seed)
    shapes = {"bytes": (256, DEPTH), "left": (STEP * DEPTH, FILTERS), "right": (STEP * DEPTH, FILTERS), "again": (1, FILTERS), "offset": (FILTERS,), "mix": (FILTERS,), "base": (1,)}
    sizes = {"bytes": 1.0, "left": 0.07, "right": 0.07, "again": 1.0, "offset": 0.0, "mix": 0.2, "base": 0.0}
    return {k: r.normal(size=s).astype(np.float32) * np.float32(sizes[k]) for k, s in shapes.items()}


def rows_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes in rows of half a chunk, the repetition seen in each row, and each text's first row. A row of zeros ends each text."""
    counts = [len(t) // STEP + 2 for t in texts]
    starts = np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)
    data = np.zeros(starts[-1] * STEP, np.uint8)
    for t, at in zip(texts, starts * STEP):
        data[at : at + len(t)] = np.frombuffer(t, np.uint8)
    best = np.zeros(starts[-1], np.uint8)
    for lag in LAGS:
        same = np.zeros(len(data), np.uint8)
        np.equal(data[lag:], data[:-lag], out=same[lag:], casting="unsafe")
        np.maximum(best, same.reshape(-1, STEP).sum(axis=1, dtype=np.uint8), out=best)
    rows = data.reshape(-1, STEP)
    return rows, (best * (rows[:, -1] > 0)).astype(np.float32) / STEP, starts


def forward(model: Model, rows: np.ndarray, again: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Filter values of all chunks, and their highest per text. The chunk that begins at a text's last row is left out."""
    seen = model["bytes"][rows].reshape(len(rows), -1)
    values = seen @ model["left"]
    values[:-1] += (seen @ model["right"])[1:]
    values += again[:, None] * model["again"] + model["offset"]
    values[starts[1:] - 1] = -np.inf
    return values, np.maximum(np.maximum.reduceat(values, starts[:-1], axis=0), 0)


def probability(model: Model, top: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(top @ model["mix"] + model["base"], -30, 30)))


def gradients(model: Model, texts: list[bytes], labels: np.ndarray) -> Model:
    """Of the mean log loss. Each filter learns from the one chunk of a text where it is highest."""
    rows, again, starts = rows_of(texts)
    values, top = forward(model, rows, again, starts)
    error = ((probability(model, top) - labels) / len(labels)).astype(np.float32)
    back = np.where(top > 0, error[:, None] * model["mix"], 0)
    at = np.array([a + values[a:b].argmax(axis=0) for a, b in zip(starts[:-1], starts[1:])])
    out = {"mix": top.T @ error, "base": np.array([error.sum()]), "offset": back.sum(axis=0), "again": (back * again[at]).sum(axis=0)[None], "bytes": np.zeros_like(model["bytes"])}
    for side, move in (("left", 0), ("right", 1)):
        near = rows[at + move]
        seen = model["bytes"][near].reshape(*at.shape, -1)
        out[side] = np.einsum("tfd,tf->df", seen, back)
        np.add.at(out["bytes"], near.reshape(-1), (back[:, :, None] * model[side].T[None]).reshape(-1, DEPTH))
    return out


def fit(texts: list[bytes], labels: np.ndarray, passes: int = 14, batch: int = 48, rate: float = 0.01, seed: int = 3) -> Model:
    """Train by Adam on shuffled batches, with a falling rate."""
    model, r = new_model(seed), np.random.default_rng(seed)
    mean, square, step = ({k: np.zeros_like(v) for k, v in model.items()} for _ in range(2)), None, 0
    mean, square = mean
    total = passes * -(-len(texts) // batch)
    model["base"][:] = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    for _ in range(passes):
        order = r.permutation(len(texts))
        for i in range(0, len(order), batch):
            step += 1
            some = order[i : i + batch]
            for k, g in gradients(model, [texts[j] for j in some], labels[some]).items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g * g
                model[k] -= (rate * (1 - step / (total + 1)) * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-7)).astype(np.float32)
    return model


def train(docs: DataFrame, labels: DataFrame, most_rows: int = 3000, longest: int = 200_000) -> Model | None:
    """A model fitted in one task to about ``most_rows`` labelled documents outside fold 0; None without labels of both kinds.

    Texts of more than ``longest`` bytes are no training rows, which bounds the task's memory.
    """
    ship_code_by_value()
    sample = training_sample(docs, labels, "quality", most_rows).where(F.octet_length("text") <= longest).select("doc_id", F.col("text").cast("binary").alias("text"), "label", F.lit(1).alias("all"))

    def fitted(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("doc_id")
        y = np.array(rows["label"].to_pylist(), np.float32)
        model = fit(rows["text"].to_pylist(), y) if 0 < y.sum() < len(y) else {}
        return pa.table({"name": pa.array([*model], pa.string()), "value": pa.array([v.astype(np.float32).tobytes() for v in model.values()], pa.binary())})

    found = {r.name: np.frombuffer(r.value, np.float32) for r in sample.groupBy("all").applyInArrow(fitted, "name string, value binary").collect()}
    return {k: found[k].reshape(v.shape) for k, v in new_model().items()} if found else None


def score_texts(model: Model, texts: list[bytes]) -> np.ndarray:
    """Probabilities of good quality; texts longer than a block are scored in overlapping blocks whose highest values are joined."""
    top, at = np.zeros((len(texts), FILTERS), np.float32), 0
    while at < len(texts):
        to, size = at, 0
        while to < len(texts) and (to == at or size + len(texts[to]) <= BLOCK):
            size += len(texts[to])
            to += 1
        if to == at + 1 and size > BLOCK:
            parts = [texts[at][i : i + BLOCK + STEP] for i in range(0, size, BLOCK)]
            top[at] = np.max([forward(model, *rows_of([p]))[1][0] for p in parts], axis=0)
        else:
            top[at:to] = forward(model, *rows_of(texts[at:to]))[1]
        at = to
    return probability(model, top)


def score(docs: DataFrame, model: Model | None, text: str = "text", name: str = "quality") -> DataFrame:
    """All columns of docs and the probability of good quality. Null counts as empty; without a model all texts score 0.5."""
    ship_code_by_value()
    docs = docs.drop(name)
    columns = docs.columns

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [x or b"" for x in batch.column(text).cast(pa.binary()).to_pylist()]
            p = np.full(len(texts), 0.5) if model is None else score_texts(model, texts)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(p.astype(np.float64))], [*columns, name])

    return docs.mapInArrow(scored, StructType([*docs.schema, StructField(name, DoubleType())]))
