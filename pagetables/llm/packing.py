"""Pack tokenised documents into as few fixed-size training sequences as possible.

What matters to a packing is only how many pieces have each length, so the instance has
one number per length however large the corpus is.  The Martello-Toth reduction fixes
sets that dominate every alternative, best fit decreasing packs the rest, and the plan
is then applied to the pieces by their rank within their length.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagetables.llm.words import slices, split_words
from pagetables.session import work_path

CAPACITY = 2048
MARK = " \x01 "


class Placement(NamedTuple):
    """``bins`` sequences from ``sequence`` on take ``each`` pieces of ``length``, of rank ``rank`` on, from ``offset`` on."""

    length: int
    rank: int
    bins: int
    each: int
    sequence: int
    offset: int


def plan_packing(counts: np.ndarray, capacity: int = CAPACITY) -> list[Placement]:
    """Placements for ``counts[n]`` pieces of each length n.

    Reduction: a piece that fills a sequence, alone or with one other piece, is fixed
    with it, and so is a piece with the longest one that still fits when no two others
    would: any other company could be exchanged for it without needing more sequences.
    """
    left, used, plan, sequences = [int(c) for c in counts], [0] * len(counts), [], 0

    def place(length: int, bins: int, each: int, sequence: int, offset: int) -> None:
        plan.append(Placement(length, used[length], bins, each, sequence, offset))
        used[length] += bins * each
        left[length] -= bins * each

    for length in range(capacity, 0, -1):
        rest = capacity - length
        if rest == length:
            if bins := left[length] // 2:
                place(length, bins, 2, sequences, 0)
                sequences += bins
        elif bins := min(left[length], left[rest]) if rest else left[length]:
            place(length, bins, 1, sequences, 0)
            if rest:
                place(rest, bins, 1, sequences, length)
            sequences += bins
    for length in range(capacity, 0, -1):
        while left[length]:
            others = list(left)
            others[length] -= 1
            low = next((n for n, c in enumerate(others) if c), None)
            two = low if low is not None and others[low] > 1 else next((n for n in range((low or 0) + 1, capacity + 1) if others[n]), None)
            if low is not None and low + (two or capacity) <= capacity - length:
                break
            mate = next((n for n in range(capacity - length, 0, -1) if others[n]), 0)
            bins = left[length] if not mate else 1 if mate == length else min(left[length], left[mate])
            place(length, bins, 1, sequences, 0)
            if mate:
                place(mate, bins, 1, sequences, length)
            sequences += bins

    rooms: list[int] = []  # free room of open sequences, ascending
    open_at: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room: (first sequence, how many)

    def put_back(room: int, sequence: int, bins: int) -> None:
        if room and bins:
            if not open_at[room]:
                insort(rooms, room)
            open_at[room].append((sequence, bins))

    for length in range(capacity, 0, -1):
        while left[length]:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                room, sequence = capacity, sequences
                bins = -(-left[length] // (capacity // length))
                sequences += bins
            else:
                room = rooms[at]
                sequence, bins = open_at[room].pop()
                if not open_at[room]:
                    rooms.pop(at)
            each = room // length
            full = min(bins, left[length] // each)
            if full:
                place(length, full, each, sequence, capacity - room)
                put_back(room - each * length, sequence, full)
            if full < bins and (last := left[length]):
                place(length, 1, last, sequence + full, capacity - room)
                put_back(room - last * length, sequence + full, 1)
                full += 1
            put_back(room, sequence + full, bins - full)
    return plan


class WordTokenizer:
    """Token ids of whole texts, with each distinct word encoded once.

    Valid for lower-case vocabularies whose tokens never span white space.  The names of special
    tokens in a text become those tokens, or ordinary text if ``special_as_text``.  Words are
    remembered by a 64-bit hash, which takes a tenth of the memory that they would.
    """

    def __init__(self, path: str, end: int = 0, remembered: int = 1_000_000, special_as_text: bool = False):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.mark, = self.tokenizer.encode(MARK, add_special_tokens=False).ids
        self.special = [] if special_as_text else [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.end, self.remembered = end, remembered
        self.forget()

    def forget(self) -> None:
        self.hashes, self.places = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.ids, self.starts = np.array([self.end], np.uint32), np.array([0, 1])

    def remember(self, hashes: np.ndarray, ids: np.ndarray, sizes: np.ndarray) -> None:
        order = np.argsort(hashes)
        at = np.searchsorted(self.hashes, hashes[order])
        self.places = np.insert(self.places, at, len(self.starts) - 1 + order)
        self.hashes = np.insert(self.hashes, at, hashes[order])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(sizes)])
        self.ids = np.concatenate([self.ids, ids])

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The place of each hash among the remembered ones, or their number if it is new."""
        at = np.searchsorted(self.hashes, hashes)
        return np.where(np.append(self.hashes, np.uint64(0))[at] == hashes, at, len(self.hashes))

    def learn(self, words: list[str], hashes: np.ndarray) -> None:
        """Encode ``words`` in long texts, with a mark that none of them has between them."""
        joined = [MARK.join(words[at:at + 500]) + MARK for at in range(0, len(words), 500)]
        found = [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(joined, add_special_tokens=False)]
        ids = np.concatenate([np.zeros(0, np.uint32), *found])
        ends = np.flatnonzero(ids == self.mark)
        self.remember(hashes, ids[ids != self.mark], np.diff(ends, prepend=-1) - 1)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids, each text's followed by the end id, and where each text starts (with the end)."""
        whole = [i for name in self.special for i in np.flatnonzero(pc.fill_null(pc.match_substring(texts, name), False).to_numpy(zero_copy_only=False)).tolist()]
        ids, bounds = self.encode_words(texts)
        if not whole:
            return ids, bounds
        parts = np.split(ids, bounds[1:-1])
        self.tokenizer.encode_special_tokens = False
        for i in set(whole):
            parts[i] = np.array([*self.tokenizer.encode(texts[i].as_py(), add_special_tokens=False).ids, self.end], np.uint32)
        self.tokenizer.encode_special_tokens = True
        return np.concatenate(parts), np.cumsum([0, *map(len, parts)])

    def encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if len(self.hashes) > self.remembered:
            self.forget()
        offsets, codes, distinct = split_words(texts, lower=False)
        distinct = [w.lower() if w.isascii() else w for w in distinct.to_pylist()]
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct))
        new = np.flatnonzero(self.find(hashes) == len(self.hashes))
        new = new[np.unique(hashes[new], return_index=True)[1]].tolist()
        plain = [i for i in new if MARK[1] not in distinct[i]]
        self.learn([distinct[i] for i in plain], hashes[plain])
        for i in new if len(plain) < len(new) else ():
            if MARK[1] in distinct[i]:
                ids = np.array(self.tokenizer.encode(distinct[i], add_special_tokens=False).ids, np.uint32)
                self.remember(hashes[[i]], ids, np.array([len(ids)]))
        numbers = self.places[self.find(hashes)]
        words = np.insert(numbers[codes], offsets[1:], 0)  # entry 0 is the end id
        sizes = (self.starts[1:] - self.starts[:-1])[words]
        ends = np.cumsum(sizes)
        ids = self.ids[np.repeat(self.starts[words] - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)]
        bounds = np.concatenate([[0], ends])[offsets + np.arange(len(offsets))]
        return ids, bounds


@lru_cache(maxsize=1)
def shared_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of this worker process, with the words that its earlier tasks encoded."""
    return WordTokenizer(path)


def tokenize_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, keep_ids: bool = False) -> DataFrame:
    """Pieces of every document: (doc_id, piece, start, length, ids_crc32), and their ``ids`` if ``keep_ids``.

    A document is its token ids and an end id 0, so a null or empty text is one piece of
    length 1.  Only documents longer than ``capacity`` are cut.
    """
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_tokenizer(tokenizer)
        for part in slices(batches):
            ids, bounds = encoder.encode(part.column("text"))
            pieces = -(-np.diff(bounds) // capacity)
            row = np.repeat(np.arange(part.num_rows), pieces)
            number = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            first = bounds[row] + number * capacity
            last = np.minimum(first + capacity, bounds[row + 1])
            data = memoryview(ids.astype("<u4", copy=False)).cast("B")
            columns = [part.column("doc_id").take(pa.array(row)), pa.array(number.astype(np.int32)), pa.array(number * capacity),
                       pa.array(last - first), pa.array([zlib.crc32(data[4 * a:4 * b]) for a, b in zip(first.tolist(), last.tolist())], pa.int64())]
            if keep_ids:
                columns.append(pa.ListArray.from_arrays(pa.array(np.append(first, bounds[-1]).astype(np.int32)), pa.array(ids.astype(np.int32))))
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32", "ids"][:len(columns)])

    docs = docs.select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(rows, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * keep_ids)


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY, rows_per_group: int = 500_000) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` of each.

    ``pieces`` is read twice and should be a stored table.  A length held by very many
    pieces is numbered in groups of about ``rows_per_group``.  One count for each length and group
    reaches the driver.
    """
    groups = pieces.groupBy("length").agg((1 + F.floor(F.count("*") / rows_per_group)).alias("_groups"))  # at most one row for each length
    group = F.pmod(F.xxhash64("doc_id", "piece"), F.col("_groups"))
    grouped = pieces.join(F.broadcast(groups), "length").select(*pieces.columns, group.alias("_group"))
    found = np.array([tuple(r) for r in grouped.groupBy("length", "_group").count().collect()], np.int64).reshape(-1, 3)
    found = found[np.lexsort((found[:, 1], found[:, 0]))]
    totals = np.bincount(found[:, 0], found[:, 2], capacity + 1).astype(np.int64)
    lengths_before = np.cumsum(totals) - totals
    group_keys = found[:, 0] * (1 << 32) + found[:, 1]
    group_starts = np.cumsum(found[:, 2]) - found[:, 2] - lengths_before[found[:, 0]]
    plan = np.array(sorted(plan_packing(totals, capacity)), np.int64).reshape(-1, 6)
    plan_keys = lengths_before[plan[:, 0]] + plan[:, 1]

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, number, place = (batch.column(c).to_numpy() for c in ("length", "_group", "_place"))
            rank = group_starts[np.searchsorted(group_keys, length * (1 << 32) + number)] + place - 1
            _, start, _, each, sequence, offset = plan[np.searchsorted(plan_keys, lengths_before[length] + rank, side="right") - 1].T
            bins, within = np.divmod(rank - start, each)
            batch = batch.select(names)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(sequence + bins), pa.array(offset + within * length)], [*names, "sequence_id", "offset"])

    names = pieces.columns
    order = Window.partitionBy("length", "_group").orderBy("doc_id", "piece")
    schema = T.StructType([*pieces.schema, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    return grouped.withColumn("_place", F.row_number().over(order)).mapInArrow(rows, schema)


def build_sequences(packed: DataFrame) -> DataFrame:
    """(sequence_id, ids) of each packed sequence, from pieces that carry their ``ids``."""
    placed = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(placed, lambda x: x["ids"])).alias("ids"))


def pack_documents(spark, docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY, keep_ids: bool = False) -> DataFrame:
    """Tokenise and pack ``docs``; one row per piece.

    ``tokenizer`` is a vocabulary file; by default ``word_bpe_49k.json`` in the folder
    that the environment variable TOKENIZER_DIR names.
    """
    path = work_path(spark, "pieces")
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = tokenize_pieces(docs, tokenizer, capacity, keep_ids)
    pieces.write.parquet(path)
    return pack_pieces(spark.read.schema(pieces.schema).parquet(path), capacity)


def packing_job(spark, data_dir: str) -> DataFrame:
    """Pack every row of ``documents`` into sequences of at most 2,048 tokens."""
    return pack_documents(spark, spark.read.parquet(f"{data_dir}/documents.parquet"))
