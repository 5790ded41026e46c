"""Shared helpers of the text operators: Arrow slices, word tables and hold-out rules.

A word is a run of characters other than ASCII white space (space, tab to carriage
return).  Words are split and numbered by Arrow, so Python never loops over them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_BYTES = 4_000_000


class Words(NamedTuple):
    """Words of several texts: text i has ``codes[offsets[i]:offsets[i + 1]]``, numbers into ``distinct``."""

    offsets: np.ndarray
    codes: np.ndarray
    distinct: pa.Array

    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)


def split_words(texts: pa.Array, lower: bool = True) -> Words:
    """Word table of ``texts``; A-Z are lower-cased if ``lower``.  A null text has no words."""
    texts = pc.fill_null(texts, "")
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    words, ends = lists.flatten(), lists.offsets.to_numpy().astype(np.int64)
    filled = pc.not_equal(pc.binary_length(words), 0)
    before = np.concatenate([[0], np.cumsum(filled.to_numpy(zero_copy_only=False))])
    coded = words.filter(filled).dictionary_encode()
    return Words(before[ends - ends[0]], coded.indices.to_numpy(zero_copy_only=False), coded.dictionary)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of ``texts`` after one another, and where each text starts (with the end)."""
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[starts[0]:starts[-1]], starts - starts[0]


def slices(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices of about ``limit`` bytes of ``column``; a longer text is a slice of its own."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        groups = np.cumsum(sizes, dtype=np.int64) // limit
        cuts = [0, *(np.flatnonzero(np.diff(groups)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def id_remainder(doc_id: Column, modulus: int) -> Column:
    """CRC-32 of the id's decimal text, modulo ``modulus``: a split that depends on the id alone."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % modulus
