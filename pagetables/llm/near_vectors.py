"""Near-duplicate embeddings by sorted projection passes.

Equal vectors are linked first, and one of them stands for all.  Each pass has its own random
projections.  The signs of a vector's projections, written one after another, are its hash
in that pass; vectors of a label are sorted by it, and each is compared with a window of
neighbours.  Where more vectors than a window holds begin with the same signs, as in a crowd
of related vectors, all of them are compared, block against block.  A pair that one pass
keeps apart is together in another; larger labels get more passes, as their vectors are told
apart by more signs.  Verified pairs of all passes are united.  Links are then counted
exactly within each group, again by blocks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import acos, ceil, log, log2, pi

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from pagetables.llm.components import connected_components, local_roots
from pagetables.session import work_path

SIMILAR = 0.98
LEAST_PASSES, BITS, NEIGHBOURS = 12, 48, 40
#: Chance that no pass brings a pair of cosine ``SIMILAR`` together.
MISSED = 1e-4
BLOCK = 1000


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, label, unit) of the vectors that can link: unit vectors in double precision.

    Left out are rows without id or label, and vectors that are null, empty, zero or have a
    component that is null or not finite.
    """
    v = F.col("embedding").cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    largest = F.array_max(F.transform(v, F.abs))
    scaled = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size(v) > 0) & finite & (largest > 0)).select(
        "vec_id", "label", F.transform(v, lambda x: x / largest).alias("unit"))

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, ends = batch.column("unit").flatten().to_numpy(), batch.column("unit").offsets.to_numpy()
            ends = ends - ends[0]
            lengths = np.sqrt(np.add.reduceat(data * data, ends[:-1])) if len(batch) else np.zeros(0)
            unit = pa.ListArray.from_arrays(pa.array(ends), pa.array(data / np.repeat(lengths, np.diff(ends))))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), unit], ["vec_id", "label", "unit"])

    return scaled.mapInArrow(rows, scaled.schema)


def plan_passes(largest: int) -> tuple[int, int]:
    """Number of passes for labels of up to ``largest`` vectors, and of first signs that vectors compared in a pass share.

    So many signs leave fewer unrelated vectors together than a window holds.
    """
    depth = min(BITS, 1 + max(0, ceil(log2(max(1, largest) / NEIGHBOURS))))
    together = (1 - acos(SIMILAR) / pi) ** depth
    return max(LEAST_PASSES, ceil(log(MISSED) / log(1 - together))), depth


def _block_pairs(rows: DataFrame, *group: str) -> GroupedData:
    """Each two blocks of about ``BLOCK`` rows (column own) of every group, and each block by itself."""
    sizes = rows.groupBy(*group).agg((1 + F.count("*") / BLOCK).cast("int").alias("blocks"))
    placed = rows.join(sizes, [*group]).withColumn("own", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return placed.groupBy(*group, F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))


def _copy_links(vectors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One vector of each set of equal ones in a label, and edges (a, b) from the others to it."""
    first = vectors.groupBy("label", "unit").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
    links = vectors.join(first.where("copies > 1"), ["label", "unit"]).select(F.col("vec_id").alias("a"), F.col("first").alias("b"))
    return first.select(F.col("first").alias("vec_id"), "label", "unit"), links


def _crowd_links(vectors: DataFrame, crowded: DataFrame) -> DataFrame:
    """Edges (a, b) that unite similar vectors of each crowd: rows of ``crowded`` (vec_id, pass, start) that agree in pass, start and label."""
    def compare(table: pa.Table) -> pa.Table:
        own, unit, ids = table.column("own").to_numpy(), _matrix(table.column("unit").combine_chunks()), table.column("vec_id").combine_chunks()
        low = own == own.min()
        one, two = (np.flatnonzero(x) for x in ((low, low) if low.all() else (low, ~low)))
        a, b = np.nonzero(unit[one] @ unit[two].T >= SIMILAR)
        roots = local_roots(len(own), one[a], two[b])
        moved = np.flatnonzero(roots != np.arange(len(own)))
        return pa.table({"a": ids.take(pa.array(moved)), "b": ids.take(pa.array(roots[moved]))})

    kind = vectors.schema["vec_id"].dataType.simpleString()
    members = vectors.join(crowded, "vec_id").withColumn("size", F.size("unit"))
    return _block_pairs(members, "pass", "size", "label", "start").applyInArrow(compare, f"a {kind}, b {kind}")


def _neighbour_links(vectors: DataFrame, passes: int, depth: int) -> DataFrame:
    """Edges (a, b) that unite what the windows of any pass find similar, and members of crowds.

    A member of a crowd is a row (a, null, pass, start); ``start`` is the first ``depth``
    signs of its hash.  What is cut by the border of a partition counts as a crowd.
    """
    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.diff(batch.column("unit").offsets.to_numpy())
            for size in np.unique(sizes).tolist():
                part = batch.filter(pa.array(sizes == size))
                unit = _matrix(part.column("unit"))
                planes = np.random.default_rng([3, size]).standard_normal((size, passes * BITS))
                signs = (unit @ planes > 0).reshape(len(part), passes, BITS)
                code = signs @ (1 << np.arange(BITS - 1, -1, -1, dtype=np.int64))
                for number in range(passes):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(part), number, np.int32)), pa.array(np.full(len(part), size, np.int32)), pa.array(code[:, number]), *part.columns],
                        ["pass", "size", "code", "vec_id", "label", "unit"])

    def crowd(table: pa.Table, rows: np.ndarray) -> pa.RecordBatch:
        some = table.select(["vec_id", "pass", "code"]).take(pa.array(rows)).combine_chunks()
        ids, number, code = (some.column(c).combine_chunks() for c in some.column_names)
        return pa.RecordBatch.from_arrays([ids, pa.nulls(len(ids), ids.type), number, pa.array(code.to_numpy() >> (BITS - depth))], names)

    def windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, seen = None, 0
        for batch in batches:
            table = pa.Table.from_batches([batch] if before is None else [before, batch]).combine_chunks()
            if not len(table):
                continue
            before = table.slice(max(0, len(table) - NEIGHBOURS)).to_batches()[0]
            group = np.stack([table.column(c).to_numpy() for c in ("pass", "size")] + [table.column("label").combine_chunks().dictionary_encode().indices.to_numpy()])
            changes = (group[:, 1:] != group[:, :-1]).any(0)
            cuts = [0, *(np.flatnonzero(changes) + 1).tolist(), len(table)]
            start = table.column("code").to_numpy() >> (BITS - depth)
            ends = np.concatenate([[0], np.flatnonzero(changes | (start[1:] != start[:-1])) + 1, [len(table)]])
            many = np.diff(ends) > NEIGHBOURS
            many[0] |= seen <= NEIGHBOURS
            seen += len(batch)
            yield crowd(table, np.flatnonzero(np.repeat(many, np.diff(ends))))
            last = crowd(table, np.arange(max(ends[-2], len(table) - NEIGHBOURS), len(table)))
            ids, unit = table.column("vec_id").combine_chunks(), table.column("unit").combine_chunks()
            for first, end in zip(cuts, cuts[1:]):
                if end - first < 2:
                    continue
                own = _matrix(unit.slice(first, end - first))
                found = []
                for step in range(1, min(NEIGHBOURS, len(own) - 1) + 1):
                    a = np.flatnonzero(np.einsum("ij,ij->i", own[step:], own[:-step]) >= SIMILAR)
                    found.append(np.stack([a, a + step]))
                a, b = np.concatenate(found, 1)
                roots = local_roots(len(own), a, b)
                moved = np.flatnonzero(roots != np.arange(len(own)))
                none = pa.nulls(len(moved))
                yield pa.RecordBatch.from_arrays([ids.take(pa.array(first + moved)), ids.take(pa.array(first + roots[moved])), none.cast(pa.int32()), none.cast(pa.int64())], names)
        if seen:
            yield last

    names = ["a", "b", "pass", "start"]
    kinds = {f.name: f.dataType.simpleString() for f in vectors.schema}
    coded = vectors.mapInArrow(hashed, f"pass int, size int, code long, vec_id {kinds['vec_id']}, label {kinds['label']}, unit array<double>")
    order = ["pass", "size", "label", "code", "vec_id"]
    return coded.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(windows, f"a {kinds['vec_id']}, b {kinds['vec_id']}, pass int, start long")


def _link_counts(grouped: DataFrame) -> DataFrame:
    """(vec_id, n_links): how many vectors of its component each is similar to."""
    def count(table: pa.Table) -> pa.Table:
        own, unit = table.column("own").to_numpy(), _matrix(table.column("unit").combine_chunks())
        low = own == own.min()
        one, two = (unit, unit) if low.all() else (unit[low], unit[~low])
        similar = np.zeros((len(one), len(two)), bool)
        for at in range(0, len(one), 500):
            similar[at:at + 500] = one[at:at + 500] @ two.T >= SIMILAR
        links = np.zeros(len(own), np.int64)
        if low.all():
            np.fill_diagonal(similar, False)
            links[:] = similar.sum(1)
        else:
            links[low], links[~low] = similar.sum(1), similar.sum(0)
        return pa.table({"vec_id": table.column("vec_id"), "n_links": links})

    counted = _block_pairs(grouped, "component").applyInArrow(count, f"vec_id {grouped.schema['vec_id'].dataType.simpleString()}, n_links long")
    return counted.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))


def _similar_links(vectors: DataFrame) -> DataFrame:
    """Edges (a, b) that unite similar vectors of a label."""
    distinct, copies = _copy_links(vectors)
    largest = vectors.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    found, path = _neighbour_links(distinct, *plan_passes(largest)), work_path(vectors.sparkSession, "vector-links")
    found.write.parquet(path)
    found = vectors.sparkSession.read.schema(found.schema).parquet(path)
    crowded = found.where("b is null").select(F.col("a").alias("vec_id"), "pass", "start").distinct()
    return found.where("b is not null").select("a", "b").union(copies).union(_crowd_links(vectors, crowded))


def near_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of every row of ``vectors`` (vec_id, embedding, label).

    Vectors are linked if they have one label, which is not null, and a cosine of 0.98 or
    more.  ``component_id`` is the smallest vec_id that links reach; that vector is kept.
    Unusable vectors (see ``usable_vectors``) link with nothing.  Rows without vec_id are
    kept and have no component.
    """
    vectors, path = vectors.select("vec_id", "embedding", "label"), work_path(vectors.sparkSession, "vectors")
    usable = usable_vectors(vectors)
    usable.write.parquet(path)
    usable = vectors.sparkSession.read.schema(usable.schema).parquet(path)
    united = connected_components(_similar_links(usable)).withColumnRenamed("id", "vec_id")
    united = united.union(united.select("component", "component").distinct())
    counts = _link_counts(usable.join(united, "vec_id"))
    found = vectors.select("vec_id").join(united, "vec_id", "left").join(counts, "vec_id", "left")
    component = F.coalesce("component", "vec_id")
    return found.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
                        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))


def near_vectors_job(spark, data_dir: str) -> DataFrame:
    """Near-duplicate group of every row of ``embeddings``."""
    return near_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
