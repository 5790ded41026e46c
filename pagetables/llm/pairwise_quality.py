"""Quality classifier by Bradley-Terry pairwise ranking.

Each preference pair is a document of good and one of poor quality, and all such pairs count.  The logistic loss
on the difference of their features gives every document a strength; the threshold is a
quantile of the strengths of labelled documents, and a document's score is the
probability that it would be preferred to a document exactly at the threshold.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetables.llm.words import id_remainder, slices, text_bytes
from pagetables.operators.pages import stored

#: Character classes for pairs of neighbours: lower, upper, digit, space, line end, mark, symbol, beyond ASCII.
CLASSES = np.full(256, 7, np.uint8)
CLASSES[:128] = 6
for _class, _characters in enumerate((
        b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\r\v\f", b"\n", b".,;:'\"?!()-")):
    CLASSES[list(_characters)] = _class
N_FEATURES = 128 + 64 + 2
#: Text read at once; counting its characters takes some thirty times as much memory.
SLICE_BYTES = 1_000_000
#: Strengths at which documents are counted; beyond them every pair is decided.
STRENGTHS = np.linspace(-40, 40, 1601)


class Ranker(NamedTuple):
    """Weights over standardised features and the strength of a document at the threshold."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    threshold: float

    def standard(self, features: np.ndarray) -> np.ndarray:
        return np.clip((features - self.mean) / self.scale, -5, 5)

    def strength(self, features: np.ndarray) -> np.ndarray:
        return self.standard(features) @ self.weights

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.strength(features) - self.threshold, -50, 50)))


def features(texts: pa.Array) -> np.ndarray:
    """Features of each text: shares of ASCII characters and of neighbouring character classes, and its size."""
    data, starts = text_bytes(texts)
    n, sizes = len(texts), np.diff(starts)
    row = np.repeat(np.arange(n, dtype=np.int64), sizes)
    single = np.bincount(row * 128 + np.minimum(data, 127), minlength=n * 128).reshape(n, 128)
    classes = CLASSES[data]
    same = row[1:] == row[:-1]
    pair = np.bincount((row[1:] * 64 + classes[:-1] * np.uint8(8) + classes[1:])[same], minlength=n * 64).reshape(n, 64)
    size = np.maximum(sizes, 1)[:, None]
    spaces = single[:, [9, 10, 11, 12, 13, 32]].sum(1, keepdims=True)
    return np.hstack([np.sqrt(single / size), np.sqrt(pair / size), np.log1p(sizes)[:, None], sizes[:, None] / (spaces + 1) / 100])


def _total(rows: DataFrame, measure: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray | None:
    """Sum of ``measure(x, label)`` over all slices of ``rows``, added up on the executors; None without rows."""
    def part(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = None
        for batch in batches:
            if batch.num_rows:
                x = batch.column("x").flatten().to_numpy().reshape(-1, N_FEATURES).astype(float)
                here = measure(x, batch.column("label").to_numpy())
                found = here if found is None else found + here
        if found is not None:
            yield pa.RecordBatch.from_arrays([pa.array([found.tobytes()])], ["found"])

    sums = rows.mapInArrow(part, "found binary").rdd.map(lambda r: np.frombuffer(r.found))
    return sums.treeAggregate(None, _add, _add)


def _add(a: np.ndarray | None, b: np.ndarray | None) -> np.ndarray | None:
    return b if a is None else a if b is None else a + b


def _threshold(rows: DataFrame, ranker: Ranker, below: int) -> float:
    """The strength that ``below`` of the documents in ``rows`` do not reach, by ever finer counts."""
    low, high = (np.abs(ranker.weights).sum() * 5 + 1) * np.array([-1, 1])
    for _ in range(4):
        edges = np.linspace(low, high, 4097)
        counts = _total(rows, lambda x, _: np.bincount(np.searchsorted(edges, ranker.strength(x), "right"), minlength=4098).astype(float))
        place = int(np.searchsorted(np.cumsum(counts), below, "right"))
        if not 0 < place < 4097:
            break
        low, high = edges[place - 1:place + 1]
    return float(low)


def fit(rows: DataFrame, steps: int = 12, decay: float = 0.01) -> Ranker:
    """Rank the documents in ``rows`` (x, label) by the preference of every good one over every poor one.

    How often a document loses its pairs depends only on its own strength and on how those of
    the other class are spread.  So each step counts the strengths of both classes, and
    then sums what each document adds to the slope and curvature of the loss over all pairs.
    The threshold is the strength below which the poor documents' share of all lies.
    Without examples of both classes every document scores the good share.
    """
    def moments(x: np.ndarray, label: np.ndarray) -> np.ndarray:
        return np.concatenate([[(label == 0).sum(), (label == 1).sum()], x.sum(0), (x**2).sum(0)])

    sums = _total(rows, moments)
    poor, good = (0, 0) if sums is None else (int(n) for n in sums[:2])
    if not poor or not good:
        share = (good + 1) / (poor + good + 2)
        return Ranker(np.zeros(N_FEATURES), np.ones(N_FEATURES), np.zeros(N_FEATURES), -np.log(share / (1 - share)))
    mean, square = sums[2:].reshape(2, -1) / (poor + good)
    ranker = Ranker(mean, np.sqrt(np.maximum(square - mean**2, 0)) + 1e-3, np.zeros(N_FEATURES), 0.0)
    wins = 1 / (1 + np.exp(STRENGTHS[:, None] - STRENGTHS))  # of the column's strength over the row's
    for _ in range(steps):
        def spread(x: np.ndarray, label: np.ndarray, ranker: Ranker = ranker) -> np.ndarray:
            place = np.rint(np.interp(ranker.strength(x), STRENGTHS, np.arange(len(STRENGTHS)))).astype(int)
            return np.bincount(place + label * len(STRENGTHS), minlength=2 * len(STRENGTHS)).astype(float)

        held = _total(rows, spread).reshape(2, -1) / np.array([[poor], [good]])
        # By strength: how often a poor document beats good ones and a good one loses to poor ones, and how fast that changes.
        lost = np.stack([held[1] @ wins, wins @ held[0]])
        change = np.stack([held[1] @ (wins * (1 - wins)), (wins * (1 - wins)) @ held[0]])

        def slopes(x: np.ndarray, label: np.ndarray, ranker: Ranker = ranker, lost: np.ndarray = lost, change: np.ndarray = change) -> np.ndarray:
            z, strength = ranker.standard(x), ranker.strength(x)
            size = np.where(label == 1, good, poor)
            push, bend = (np.where(label == 1, np.interp(strength, STRENGTHS, t[1]), np.interp(strength, STRENGTHS, t[0])) / size for t in (lost, change))
            return np.vstack([np.where(label == 1, -push, push) @ z, (z * bend[:, None]).T @ z]).ravel()

        found = _total(rows, slopes).reshape(-1, N_FEATURES)
        # Twice the classes' own curvature is at least that of their pairs, so no step goes too far.
        ranker = ranker._replace(weights=ranker.weights - np.linalg.solve(
            2 * found[1:] + decay * np.eye(N_FEATURES), found[0] + decay * ranker.weights))
    return ranker._replace(threshold=_threshold(rows, ranker, poor))


def learn_quality(docs: DataFrame, labels: DataFrame, learn: Column) -> Ranker:
    """Ranker fitted on ``labels.quality`` of every document that ``learn`` allows by its doc_id.

    Features are computed once and stored under the checkpoint folder; texts are never shuffled.
    """
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, limit=SLICE_BYTES):
            x = features(part.column("text")).astype(np.float32)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.FixedSizeListArray.from_arrays(x.ravel(), N_FEATURES).cast(pa.list_(pa.float32()))], ["doc_id", "x"])

    usable = labels.where(learn & F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").cast("int").alias("label"))
    docs = docs.select("doc_id", "text").where(learn)
    measured = docs.mapInArrow(rows, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, x array<float>")
    return fit(stored(measured.join(usable, "doc_id").select("x", "label"), "quality-features"))


def score_quality(docs: DataFrame, ranker: Ranker) -> DataFrame:
    """(doc_id, score, predicted) of every row; a null text scores as an empty one."""
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, limit=SLICE_BYTES):
            score = ranker.score(features(part.column("text")))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(score), pa.array((score >= 0.5).astype(np.int32))], ["doc_id", "score", "predicted"])

    docs = docs.select("doc_id", "text")
    return docs.mapInArrow(rows, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double, predicted int")


def keep_preferred(docs: DataFrame, ranker: Ranker) -> DataFrame:
    """The rows of ``docs`` that score 0.5 or more, with their columns as they are."""
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, limit=SLICE_BYTES):
            yield part.filter(pc.greater_equal(pa.array(ranker.score(features(part.column("text")))), 0.5))

    return docs.mapInArrow(rows, docs.schema)


def learns(doc_id: Column) -> Column:
    """Whether the default split learns from a document's label; the rest is held out."""
    return id_remainder(doc_id, 3) != 1


def pairwise_quality_job(spark, data_dir: str) -> DataFrame:
    """Quality score of every row of ``documents``, learned from two thirds of the labels."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels"))
    ranker = learn_quality(docs, labels, learns(F.col("doc_id")))
    return score_quality(docs, ranker).select("doc_id", (~learns(F.col("doc_id"))).alias("held_out"), "score", "predicted")
