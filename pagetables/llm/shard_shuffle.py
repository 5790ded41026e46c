"""Uniform shuffle of a corpus into equal shards, larger than memory.

Two passes: a seeded hash scatters the rows over buckets that fit in a task's memory,
then each bucket is put in a random order (Fisher-Yates) and written.  The buckets, one
after another, are one random order of the corpus; shards are equal stretches of it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetables.session import work_path


def write_shards(docs: DataFrame, path: str, shards: int = 16, seed: int = 7, bucket_bytes: int = 48_000_000) -> int:
    """Write (doc_id, text, slot) of every row to ``path``, one folder ``shard=N`` a shard; returns the row count.

    Shards differ by one row at most, and slots count from 0 in each.  ``path`` must not
    exist.  The order depends only on the rows and ``seed``, so a task that runs again
    writes the same rows.  Rows with equal doc_id share a bucket.
    """
    docs = docs.select("doc_id", "text")
    size = docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 32)).first()[0] or 0
    buckets = 1 + size // bucket_bytes
    bucket = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(buckets)).cast("int")
    counts = np.zeros(buckets, np.int64)
    for row in docs.groupBy(bucket.alias("bucket")).count().toLocalIterator():
        counts[row["bucket"]] = row["count"]
    starts, total = np.cumsum(counts) - counts, int(counts.sum())
    edges = np.arange(shards + 1) * total // shards

    def shuffled(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if table is None or not table.num_rows:
            return
        number = table.column("bucket")[0].as_py()
        table = table.take(pc.sort_indices(table, [("doc_id", "ascending"), ("text", "ascending")]))
        order = np.random.default_rng([seed, number]).permutation(table.num_rows)
        place = starts[number] + np.arange(table.num_rows)
        shard = np.searchsorted(edges, place, side="right") - 1
        for at in range(0, len(order), 2000):
            part = slice(at, at + 2000)
            rows = table.select(["doc_id", "text"]).take(pa.array(order[part])).combine_chunks()
            rows = rows.append_column("slot", pa.array(place[part] - edges[shard[part]]))
            yield from rows.append_column("shard", pa.array(shard[part].astype(np.int32))).to_batches()

    kind = docs.schema["doc_id"].dataType.simpleString()
    scattered = docs.withColumn("bucket", bucket).repartitionById(buckets, F.col("bucket"))
    scattered.mapInArrow(shuffled, f"doc_id {kind}, text string, slot long, shard int").write.partitionBy("shard").parquet(path)
    return total


def shard_shuffle_job(spark, data_dir: str) -> DataFrame:
    """Shuffle ``documents`` into 16 shards and list what was written: each row's shard, slot, size and checksum."""
    path = work_path(spark, "shards")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    write_shards(docs, path)
    kind = docs.schema["doc_id"].dataType.simpleString()
    text = F.coalesce(F.col("text"), F.lit(""))
    return spark.read.schema(f"doc_id {kind}, text string, slot long, shard int").parquet(path).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
