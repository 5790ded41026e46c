"""Nearest neighbours by inner product, from randomly rotated one-bit codes.

Every vector is rotated at random and kept as the signs of its components, packed into
bits, with two scalars: its length, and how closely the signs follow it.  Short vectors are
first filled up with zeros, since more bits make better estimates.  From these, the inner
product with a rotated query is estimated without bias, and with a bound on the error.  The
vectors of best estimate give a query's provisional neighbours.  Every vector whose bound
reaches beyond them is then compared exactly.

Queries and vectors meet block against block, so that no task holds more than one block of
each, whatever their numbers.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagetables.session import work_path

#: Numbers in a block of vectors.
BLOCK_VALUES = 1 << 21
LEAST_BITS = 256
#: Estimates are trusted to this many standard deviations of their error.
TRUSTED = 3.0


def rotation(size: int) -> np.ndarray:
    """The random rotation for vectors of ``size`` components, a row for each and a column for each bit."""
    return np.linalg.qr(np.random.default_rng([12, size]).standard_normal((max(size, LEAST_BITS), size)))[0].T


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().reshape(len(column), -1)


def index_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, size, vector, code, length, fit) of every usable row of ``vectors`` (vec_id, embedding).

    Left out are rows without vec_id, and vectors that are null, empty, zero or have a
    component that is null or not finite.
    """
    v = F.col("embedding").cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & (F.size(v) > 0) & finite & F.exists(v, lambda x: x != 0))
    usable = usable.select("vec_id", F.size(v).alias("size"), v.alias("vector"))

    def coded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes).tolist():
                part = batch.filter(pa.array(sizes == size))
                vector = _matrix(part.column("vector"))
                largest = np.abs(vector).max(1, keepdims=True)
                scaled = vector / largest
                length = np.linalg.norm(scaled, axis=1)
                turned = scaled @ rotation(size)
                fit = np.abs(turned).sum(1) / (length * np.sqrt(turned.shape[1]))
                codes = [c.tobytes() for c in np.packbits(turned > 0, axis=1)]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(codes, pa.binary()), pa.array(length * largest[:, 0]), pa.array(fit)], names)

    names = ["vec_id", "size", "vector", "code", "length", "fit"]
    return usable.mapInArrow(coded, f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, size int, vector array<double>, code binary, length double, fit double")


def _first_copies(ids: np.ndarray, vector: np.ndarray, most: int) -> np.ndarray:
    """Rows of each distinct id, less those with more than ``most`` equal vectors of smaller id before them.

    The latter are never among the ``most`` nearest to anything, as ties go to the smaller id.
    """
    _, copy = np.unique(vector.view(np.uint64) if vector.shape[1] == 1 else np.ascontiguousarray(vector).view(f"V{8 * vector.shape[1]}"), return_inverse=True)
    order = np.lexsort((copy.ravel(), ids))
    order = order[np.concatenate([[True], np.diff(ids[order]) != 0])]  # of rows that share an id, one
    order = order[np.lexsort((ids[order], copy.ravel()[order]))]
    group = copy.ravel()[order]
    first = np.searchsorted(group, group)
    return order[np.arange(len(order)) - first <= most]


def nearest(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, codes: np.ndarray,
            length: np.ndarray, fit: np.ndarray, count: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(query's place, places of its ``count`` nearest vectors, their inner products) for each query.

    A vector with the query's own id is no neighbour.
    """
    turned = (queries @ rotation(vectors.shape[1])).astype(np.float32)
    bits = turned.shape[1]
    signs = np.unpackbits(codes, axis=1, count=bits).astype(np.float32) * 2 - 1
    scale = (length / (fit * np.sqrt(bits))).astype(np.float32)
    spread = (length * np.sqrt(np.maximum(1 - fit**2, 0)) / fit * TRUSTED / np.sqrt(bits - 1) + 1e-5 * length).astype(np.float32)
    lengths = np.linalg.norm(queries, axis=1)
    step = max(1, 4_000_000 // len(vectors))
    for start in range(0, len(queries), step):
        estimates = (turned[start:start + step] @ signs.T) * scale
        for row, estimate in enumerate(estimates, start):
            own = np.searchsorted(ids, query_ids[row])
            if own < len(ids) and ids[own] == query_ids[row]:
                estimate[own] = -np.inf
            others = len(ids) - int(own < len(ids) and ids[own] == query_ids[row])
            if others > count:
                first = np.argpartition(estimate, -count)[-count:]
                least = (vectors[first] * queries[row]).sum(1).min()
                near = np.flatnonzero(estimate + spread * np.float32(lengths[row]) >= least)
            else:
                near = np.flatnonzero(estimate > -np.inf)
            score = (vectors[near] * queries[row]).sum(1)
            if len(near) > count:
                kept = score >= np.partition(score, -count)[-count]
                near, score = near[kept], score[kept]
            best = np.lexsort((ids[near], -score))[:count]
            yield row, near[best], score[best]


def search(index: DataFrame, queries: DataFrame, count: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score) of the ``count`` vectors of largest inner product with each query.

    Both tables come from ``index_vectors``; ``index`` should be stored, as it is read more than once.  Vectors are compared if they
    have equally many components.  A query finds all others if they are fewer than ``count``,
    and never the vector of its own id.  Equal scores go to the smaller vec_id.  Rows that share
    a vec_id count as one.
    """
    def blocks(frame: DataFrame, name: str) -> DataFrame:
        return frame.groupBy("size").agg((1 + F.floor(F.count("*") * F.col("size") / BLOCK_VALUES)).cast("int").alias(name))

    def dealt(frame: DataFrame, own: str, other: str) -> DataFrame:
        place = F.pmod(F.xxhash64("vec_id"), F.col(own)).cast("int")
        return frame.join(F.broadcast(numbers), "size").withColumn(own, place).withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other) - 1)))

    # One row for each length of vector.
    numbers = blocks(index, "part").join(blocks(queries, "asked"), "size").checkpoint()
    kind = index.schema["vec_id"].dataType.simpleString()

    def compare(some: pa.Table, asked: pa.Table) -> pa.Table:
        found = []
        if some.num_rows and asked.num_rows:
            ids, vectors = some.column("vec_id").to_numpy(), _matrix(some.column("vector"))
            rows = _first_copies(ids, vectors, count)
            rows = rows[np.argsort(ids[rows])]
            codes = np.frombuffer(b"".join(some.column("code").to_pylist()), np.uint8).reshape(len(ids), -1)
            length, fit = (some.column(c).to_numpy()[rows] for c in ("length", "fit"))
            wanted, first = np.unique(asked.column("query_id").to_numpy(), return_index=True)
            ids = ids[rows]
            for row, near, score in nearest(_matrix(asked.column("query"))[first], wanted, vectors[rows], ids, codes[rows], length, fit, count):
                found.append((np.full(len(near), wanted[row]), ids[near], score))
        query, near, score = (np.concatenate(x) for x in zip(*found)) if found else np.zeros((3, 0))
        return pa.table({"query_id": pa.array(query).cast(asked.schema.field("query_id").type), "vec_id": pa.array(near).cast(asked.schema.field("query_id").type), "score": pa.array(score)})

    group = ["size", "part", "asked"]
    some = dealt(index.select("vec_id", "size", "vector", "code", "length", "fit"), "part", "asked").groupBy(*group)
    asked = dealt(queries.select("vec_id", "size", "vector"), "asked", "part").select(
        F.col("vec_id").alias("query_id"), F.col("vector").alias("query"), *[F.col(c).alias(f"to_{c}") for c in group]).groupBy(*[f"to_{c}" for c in group])
    found = some.cogroup(asked).applyInArrow(compare, f"query_id {kind}, vec_id {kind}, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def vector_search_job(spark, data_dir: str) -> DataFrame:
    """The 20 nearest of all ``embeddings`` to each one whose id is divisible by 20."""
    index, path = index_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet")), work_path(spark, "vector-index")
    index.write.parquet(path)
    index = spark.read.schema(index.schema).parquet(path)
    return search(index, index.where(F.col("vec_id") % 20 == 0))
