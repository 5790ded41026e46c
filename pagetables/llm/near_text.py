"""Near-duplicate documents: multi-index Hamming join over b-bit MinHash signatures.

A document's signature has ``SLOTS`` slots of 16 bits.  Two documents whose signatures
differ in at most ``FAR`` slots agree, in at least one of ``CHUNKS`` chunks, in all
slots but one (pigeonhole), so one key for each chunk and each slot left out of it finds
every such pair.  A pair of similarity 0.8 differs in more slots with a probability
below one in a hundred thousand.  All links are confirmed on the full shingle sets.

Groups of copies are never compared pair by pair: equal sets are one representative,
each document first meets one member of one of its keys, in later rounds the member with
the most links of every key that is not united yet, and only members that this leaves
apart are then compared with one another.  Of the links found there, a task returns only
those that unite its members.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetables.llm.components import connected_components, free_shuffles
from pagetables.llm.words import slices, split_words
from pagetables.session import work_path

SHINGLE = 4
SLOTS, CHUNKS, ERRORS = 48, 12, 1
CHUNK = SLOTS // CHUNKS
FAR = CHUNKS * (ERRORS + 1) - 1
SIMILAR_PERCENT = 80
STAR_ROUNDS = 3
BLOCK = 1000
SKETCH = 512
SKETCH_FAR = int(SKETCH * 0.2 + 4.75 * (SKETCH * 0.2 * 0.8) ** 0.5)
_MULTIPLIERS = np.random.default_rng(11).integers(0, 1 << 31, SLOTS + SKETCH, np.uint32) * np.uint32(2) + np.uint32(1)


def shingle_sets(texts: pa.Array, words: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of each text's distinct word shingles, ascending, and where each text's start (with the end).

    A text with fewer words has its whole sequence as its one shingle; one without words has none.
    """
    offsets, codes, distinct = split_words(texts)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, distinct.cast(pa.binary()).to_pylist()), np.uint64, len(distinct))[codes]
    factor = np.uint64(0x9E3779B97F4A7C15)

    def mixed(x: np.ndarray) -> np.ndarray:
        x = (x ^ (x >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
        return x ^ (x >> np.uint64(32))

    whole = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
    for k in range(words):
        whole = whole * factor + hashes[k:k + len(whole)]
    whole, sets = mixed(whole), []
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        if end - start >= words:
            sets.append(np.unique(whole[start:end - words + 1]))
        elif end > start:
            short = np.array([end - start], np.uint64)
            for h in hashes[start:end]:
                short = short * factor + h
            sets.append(mixed(short))
        else:
            sets.append(whole[:0])
    return (np.concatenate(sets) if sets else whole), np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int64)


def signatures(shingles: np.ndarray, starts: np.ndarray, first: int = 0, slots: int = SLOTS, kind: type = np.uint16) -> np.ndarray:
    """A row of ``slots`` MinHash values, cut to ``kind``, for each set; all sets must have a member."""
    base = (shingles >> np.uint64(32)).astype(np.uint32)
    found = np.empty((len(starts) - 1, slots), kind)
    for slot, factor in enumerate(_MULTIPLIERS[first:first + slots]):
        found[:, slot] = np.minimum.reduceat(base * factor, starts[:-1]).astype(kind)
    return found


def document_signatures(docs: DataFrame, words: int = SHINGLE) -> DataFrame:
    """(doc_id, n_shingles, set_a, set_b, signature); equal (n_shingles, set_a, set_b) mean equal sets."""
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            shingles, starts = shingle_sets(part.column("text"), words)
            sizes = np.diff(starts)
            filled = np.flatnonzero(sizes)
            sums, found = np.zeros((2, len(sizes)), np.uint64), np.zeros((len(sizes), SLOTS), np.uint16)
            if len(filled):
                at = np.append(starts[filled], starts[-1])
                found[filled] = signatures(shingles, at)
                sums[0, filled] = np.add.reduceat(shingles, at[:-1])
                sums[1, filled] = np.add.reduceat(shingles * (shingles >> np.uint64(7)), at[:-1])
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(sizes), pa.array(sums[0].view(np.int64)), pa.array(sums[1].view(np.int64)),
                 pa.array([x.tobytes() for x in found], pa.binary())], ["doc_id", "n_shingles", "set_a", "set_b", "signature"])

    return docs.select("doc_id", "text").mapInArrow(rows, f"doc_id {_kind(docs)}, n_shingles long, set_a long, set_b long, signature binary")


def _kind(docs: DataFrame) -> str:
    return docs.schema["doc_id"].dataType.simpleString()


def _keys(signed: DataFrame) -> DataFrame:
    """(key, doc_id, n_shingles) for every chunk and every slot left out of it."""
    holes = [[c * CHUNK + s for s in range(CHUNK) if s != hole] for c in range(CHUNKS) for hole in range(CHUNK)]

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint16).reshape(-1, SLOTS).astype(np.int64)
            keys = np.stack([sum((found[:, s] << 16 * i for i, s in enumerate(hole)), np.int64(k) << 48) for k, hole in enumerate(holes)], 1)
            row = pa.array(np.repeat(np.arange(len(found)), len(holes)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.ravel()), batch.column("doc_id").take(row), batch.column("n_shingles").take(row)], ["key", "doc_id", "n_shingles"])

    return signed.select("signature", "doc_id", "n_shingles").mapInArrow(rows, f"key long, doc_id {_kind(signed)}, n_shingles long")


def _alike_sizes(a: Column, b: Column) -> Column:
    return 100 * F.least(a, b) >= SIMILAR_PERCENT * F.greatest(a, b)


def _first_hole(same: np.ndarray, hole: int) -> np.ndarray:
    """Whether ``hole`` is the first slot of a chunk without which all slots agree, for rows of agreements."""
    differs = ~same
    return np.where(differs.any(1), differs.argmax(1), 0) == hole


def _crowd_links(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Links (a, b) that unite all members of a key that are similar and of different components.

    ``members`` has key, doc_id and component.  Members of a key are compared in blocks,
    each pair of blocks by a task.  Signatures and a longer sketch rule out most pairs, and
    full sets confirm the rest.  Pairs that other links unite already are skipped, so a task
    returns fewer links than it has members.  Of the keys that a pair shares only the first one compares it.
    """
    sizes = members.groupBy("key").agg((1 + F.count("*") / BLOCK).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    placed = members.join(sizes, "key").join(sets, "doc_id").withColumn("own", block.cast("int"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))

    def compare(table: pa.Table) -> pa.Table:
        ids, component, size, own = (table.column(c).to_numpy() for c in ("doc_id", "component", "n_shingles", "own"))
        found = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint16).reshape(-1, SLOTS)
        sketch = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint8).reshape(-1, SKETCH)
        shingles = table.column("shingles").combine_chunks()
        full, ends = shingles.flatten().to_numpy(), shingles.offsets.to_numpy() - shingles.offsets[0].as_py()
        chunk, hole = divmod(table.column("key")[0].as_py() >> 48, CHUNK)
        group = np.unique(component, return_inverse=True)[1]
        links = []
        for i in range(len(ids)):
            near = np.flatnonzero((group != group[i]) & (ids > ids[i]) & ((own != own[i]) | (own.min() == own.max()))
                                  & (100 * np.minimum(size, size[i]) >= SIMILAR_PERCENT * np.maximum(size, size[i])))
            same = found[near] == found[i]
            first = same.reshape(-1, CHUNKS, CHUNK).sum(2) >= CHUNK - ERRORS
            near = near[(same.sum(1) >= SLOTS - FAR) & (first.argmax(1) == chunk) & _first_hole(same[:, chunk * CHUNK:(chunk + 1) * CHUNK], hole)]
            for j in near[(sketch[near] != sketch[i]).sum(1) <= SKETCH_FAR].tolist():
                if group[i] != group[j]:
                    common = len(np.intersect1d(full[ends[i]:ends[i + 1]], full[ends[j]:ends[j + 1]], assume_unique=True))
                    if 100 * common >= SIMILAR_PERCENT * (size[i] + size[j] - common):
                        links.append((i, j))
                        group[group == group[j]] = group[i]
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        return pa.table({"a": ids[a], "b": ids[b]})

    groups = placed.groupBy("key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    return groups.applyInArrow(compare, f"a {_kind(sets)}, b {_kind(sets)}")


def _mixed_members(shared: DataFrame, united: DataFrame) -> DataFrame:
    """(key, doc_id, n_shingles, component) of the keys whose members are not all united yet."""
    members = shared.join(united.withColumnRenamed("id", "doc_id"), "doc_id", "left").select(
        "key", "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component"))
    mixed = members.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    return members.join(mixed.select("key"), "key", "left_semi")


def _star_pairs(members: DataFrame, links: DataFrame) -> DataFrame:
    """Pairs (a, b) of each key's most linked member with those that it is not united with."""
    degree = links.select(F.explode(F.array("a", "b")).alias("doc_id")).groupBy("doc_id").agg(F.count("*").alias("degree"))
    ranked = members.join(degree, "doc_id", "left").groupBy("key").agg(F.max(F.struct(
        F.coalesce("degree", F.lit(0)).alias("degree"), F.xxhash64("doc_id"), "doc_id", "n_shingles", "component")).alias("center"))
    far = (F.col("component") != F.col("center.component")) & _alike_sizes(F.col("n_shingles"), F.col("center.n_shingles"))
    return members.join(ranked, "key").where(far).select(F.col("center.doc_id").alias("a"), F.col("doc_id").alias("b")).distinct()


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    one, two = (sets.select(F.col("doc_id").alias(x), F.col("shingles").alias(f"set_{x}")) for x in "ab")
    common = F.size(F.array_intersect("set_a", "set_b"))
    union = F.size("set_a") + F.size("set_b") - common
    return pairs.join(one, "a").join(two, "b").where(100 * common.cast("long") >= SIMILAR_PERCENT * union).select("a", "b")


def near_duplicates(docs: DataFrame, words: int = SHINGLE) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) of every row of ``docs``.

    Documents are linked if their sets of distinct shingles of ``words`` words have a Jaccard
    similarity of 0.8 or more; ``component_id`` is the smallest doc_id that links reach,
    and that document is the one kept.  Texts without words link with nothing.  Rows
    without a doc_id are kept and have no component; rows that share one are one document.
    """
    spark, folder = docs.sparkSession, work_path(docs.sparkSession, "near-text")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        free_shuffles(spark)
        return spark.read.schema(frame.schema).parquet(f"{folder}/{name}")

    everything = stored(document_signatures(docs, words), "signatures")
    same = ["n_shingles", "set_a", "set_b"]
    filled = everything.where("n_shingles > 0 and doc_id is not null")
    signed = stored(filled.groupBy(*same).agg(F.min(F.struct("doc_id", "signature")).alias("first")).select(*same, "first.*"), "distinct")

    keys = _keys(signed)
    first = keys.groupBy("key").agg(F.min(F.struct(F.xxhash64("doc_id"), "doc_id", "n_shingles")).alias("first"), F.count("*").alias("members")).where("members > 1")
    shared = stored(keys.join(first, "key").select(
        "key", "doc_id", "n_shingles", "members", F.col("first.doc_id").alias("center"), F.col("first.n_shingles").alias("center_size")), "shared")
    crowded = shared.where("members > 2")

    def shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found, starts = shingle_sets(part.column("text"), words)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(found.view(np.int64))),
                 pa.array([x.tobytes() for x in signatures(found, starts)], pa.binary()),
                 pa.array([x.tobytes() for x in signatures(found, starts, SLOTS, SKETCH, np.uint8)], pa.binary())], ["doc_id", "shingles", "signature", "sketch"])

    wanted = shared.select("doc_id").distinct()
    texts = docs.select("doc_id", "text").join(wanted.hint("shuffle_hash"), "doc_id", "left_semi")
    sets = stored(texts.mapInArrow(shingles, f"doc_id {_kind(docs)}, shingles array<long>, signature binary, sketch binary").dropDuplicates(["doc_id"]), "sets")

    stars = shared.where((F.col("doc_id") != F.col("center")) & _alike_sizes(F.col("n_shingles"), F.col("center_size")))
    nearest = stars.groupBy("doc_id").agg(F.min(F.struct(F.xxhash64("center"), "center")).alias("first"))
    links = stored(_confirmed(nearest.select(F.col("first.center").alias("a"), F.col("doc_id").alias("b")), sets), "star-links")
    united = connected_components(links)
    for number in range(1, STAR_ROUNDS):
        # The second round settles keys of two members: it compares their only pair.
        pairs = _star_pairs(_mixed_members(shared if number == 1 else crowded, united), links)
        links = stored(links.union(_confirmed(pairs, sets)), f"star-links-{number}")
        united = connected_components(links)
    more = stored(_crowd_links(_mixed_members(crowded, united), sets), "crowd-links")
    united = connected_components(links.union(more))

    groups = signed.join(united.withColumnRenamed("id", "doc_id"), "doc_id", "left").select(
        *same, F.coalesce("component", "doc_id").alias("component_id"))
    linked = everything.join(groups, same, "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return linked.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def keep_one_of_each(docs: DataFrame, words: int = SHINGLE) -> DataFrame:
    """``docs`` without the documents that repeat another one; columns stay as they are."""
    return docs.join(near_duplicates(docs, words).where("not kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def near_text_job(spark, data_dir: str) -> DataFrame:
    """Near-duplicate group of every row of ``documents``."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
