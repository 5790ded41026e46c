"""N-best segmentation of texts into the pieces of a SentencePiece vocabulary.

The lattice of a text falls apart between its words, as no piece spans the end of one and
the start of the next.  Forward and backward Viterbi scores, computed for all distinct
words of a batch at once, give each word's best path and what its next best one loses.
Only the words that lose least can differ in a text's N best segmentations; their own
N best paths are found by a backward A* search with the forward scores as its exact
heuristic, and are then combined.

A byte-pair vocabulary stores merge ranks in place of scores.  They become log-probabilities
by Zipf's law, so that a common word stays one piece.  The result is the most probable
segmentation, not the one that merging pairs by rank would give.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from heapq import heappop, heappush
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagetables.llm.words import slices

SPACE = "▁"
UNKNOWN_COST = 10.0
LONG = 1000
DECODED_AT_ONCE = 500_000
_BASE = np.uint64(0x9E3779B97F4A7C15)


class Segmenter:
    """Pieces and scores of a SentencePiece model file; the best segmentation has the highest sum of scores."""

    def __init__(self, path: str, remembered_bytes: int = 64_000_000):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        size, m = self.model.get_piece_size(), self.model
        plain = [i for i in range(size) if not (m.is_control(i) or m.is_unknown(i) or m.is_unused(i) or m.is_byte(i))]
        ranks = all(m.get_score(i).is_integer() for i in plain)
        # Scores are multiples of 2**-20, so that sums are exact and equal paths stay equal.
        self.pieces = {m.id_to_piece(i): (i, round((-log(10 * (1 - m.get_score(i))) if ranks else m.get_score(i)) * 2**20) / 2**20) for i in plain}
        self.bytes = {int(m.id_to_piece(i)[3:5], 16): i for i in range(size) if m.is_byte(i)}
        self.unknown, self.unknown_score = m.unk_id(), min(s for _, s in self.pieces.values()) - UNKNOWN_COST
        self.longest = max(map(len, self.pieces))
        self.splits = not any(SPACE in p.lstrip(SPACE) for p in self.pieces)
        names = list(self.pieces)
        hashes = np.zeros(len(names), np.uint64)
        codes = np.array([[ord(c) for c in p.ljust(self.longest, "\0")] for p in names], np.uint64)
        lengths = np.array([len(p) for p in names])
        for k in range(self.longest):
            hashes = np.where(k < lengths, hashes * _BASE + codes[:, k] + np.uint64(1), hashes)
        order = np.argsort(hashes)
        self.hashes, self.scores = hashes[order], np.array([self.pieces[names[i]][1] for i in order])
        self.numbers = np.array([self.pieces[names[i]][0] for i in order], np.int32)
        self.likely = np.zeros(1 << 20, bool)  # by the first bits of a hash, whether a piece may have it
        self.likely[self.hashes >> np.uint64(44)] = True
        self.remembered_bytes = remembered_bytes
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.held = 0  # about the bytes that known words and their paths take
        self.paths: dict[tuple[str, int], list] = {}
        self.ids, self.starts = np.zeros(0, np.int32), np.zeros(1, np.int64)
        self.best, self.gap = np.zeros(0), np.zeros(0)

    def words(self, text: str) -> list[str]:
        """``text`` as the model reads it, cut where a space follows something else."""
        text = self.model.normalize(text)
        if not self.splits:
            return [text] if text else []
        parts = text.split(SPACE)
        if "" not in parts[1:]:
            return ([parts[0]] if parts[0] else []) + [SPACE + p for p in parts[1:]]
        found, spaces = [parts[0]] if parts[0] else [], ""
        for part in parts[1:]:
            spaces += SPACE
            if part:
                found.append(spaces + part)
                spaces = ""
        return found + ([spaces] if spaces else [])

    def _read(self, texts: list[str]) -> tuple[list[np.ndarray], list[str]]:
        """The words of each text as numbers, and the distinct words.

        Texts with single spaces only, most of all, are split and numbered by Arrow.
        """
        parts = pc.split_pattern(pa.array(map(self.model.normalize, texts), pa.string()), SPACE)
        coded, ends = parts.flatten().dictionary_encode(), parts.offsets.to_numpy()
        codes, distinct = coded.indices.to_numpy(zero_copy_only=False), [SPACE + w for w in coded.dictionary.to_pylist()]
        empty = np.concatenate([[0], np.cumsum(codes == (distinct.index(SPACE) if SPACE in distinct else -1))])
        plain = (empty[ends[:-1] + 1] > empty[ends[:-1]]) & (empty[ends[1:]] - empty[ends[:-1]] == 1) & self.splits
        places, read = {w: i for i, w in enumerate(distinct)} if not plain.all() else {}, []
        for text, start, end, simple in zip(texts, ends[:-1].tolist(), ends[1:].tolist(), plain.tolist()):
            read.append(codes[start + 1:end] if simple else np.array([places.setdefault(w, len(places)) for w in self.words(text)], np.int64))
        return read, list(places) or distinct

    def _edges(self, codes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each length, score and id of the piece from each place (axis 0) of each word; -inf where there is none."""
        hashes, found, places = np.zeros(codes.shape, np.uint64), [], len(codes)
        for length in range(1, min(self.longest, places) + 1):
            hashes = hashes[:places - length + 1] * _BASE + codes[length - 1:] + np.uint64(1)
            likely = np.nonzero(self.likely[hashes >> np.uint64(44)])
            at = np.minimum(np.searchsorted(self.hashes, hashes[likely]), len(self.hashes) - 1)
            there = self.hashes[at] == hashes[likely]
            score = np.full(hashes.shape, self.unknown_score if length == 1 else -np.inf)
            number = np.full(hashes.shape, -1, np.int32)
            score[likely], number[likely] = np.where(there, self.scores[at], score[likely]), np.where(there, self.numbers[at], -1)
            found.append((score, number))
        return found

    def learn(self, words: list[str]) -> None:
        """Best path, its score and the loss of the next best one, for new words of about equal length.

        Among equal paths, the one with the longer last piece is taken.
        """
        lengths, width = np.array([len(w) for w in words]), max(map(len, words))
        codes = np.frombuffer("".join(w.ljust(width, "\0") for w in words).encode("utf-32-le"), np.uint32).reshape(len(words), width)
        edges, row = self._edges(np.ascontiguousarray(codes.T).astype(np.uint64)), np.arange(len(words))
        ahead, behind = np.full((2, width + 1, len(words)), -np.inf)
        ahead[0], behind[lengths, row] = 0, 0
        back = np.zeros((width + 1, len(words)), np.int64)
        for end in range(1, width + 1):
            for length in range(min(len(edges), end), 0, -1):
                score = ahead[end - length] + edges[length - 1][0][end - length]
                better = score > ahead[end]
                np.copyto(ahead[end], score, where=better)
                np.copyto(back[end], length, where=better)
        for start in range(width - 1, -1, -1):
            for length in range(1, min(len(edges), width - start) + 1):
                np.maximum(behind[start], behind[start + length] + edges[length - 1][0][start], out=behind[start])
        best, second = ahead[lengths, row], np.full(len(words), -np.inf)
        place, numbers, on_path = lengths.copy(), np.full((len(words), width), -2, np.int32), []
        while (left := np.flatnonzero(place > 0)).size:
            length = back[place[left], left]
            place[left] -= length
            on_path.append((length, place[left], left))
        taken, at, word = np.concatenate(on_path, 1) if on_path else np.zeros((3, 0), np.int64)
        for length, (score, number) in enumerate(edges, 1):
            own = taken == length
            numbers[word[own], at[own]] = number[at[own], word[own]]
            through = ahead[:width - length + 1] + score + behind[length:]
            through[at[own], word[own]] = -np.inf
            np.maximum(second, through.max(0), out=second)
        used = numbers != -2
        sizes, ids = used.sum(1), numbers[used]
        if (ids == -1).any():
            which, where = np.nonzero(used)
            spelled = [self.spell(words[w][p]) if i == -1 else [i] for w, p, i in zip(which.tolist(), where.tolist(), ids.tolist())]
            sizes = np.bincount(which, [len(s) for s in spelled], len(words)).astype(np.int64)
            ids = np.array([i for s in spelled for i in s], np.int32)
        self.remember(words, ids, sizes, best, best - second)

    def learn_long(self, word: str) -> None:
        """The same for one long word, by search: arrays with a column for each word would hold little but it."""
        (best, ids), *others = self.search(word, 2)
        self.remember([word], np.array(ids, np.int32), np.array([len(ids)]), np.array([best]), np.array([best - others[0][0] if others else np.inf]))

    def remember(self, words: list[str], ids: np.ndarray, sizes: np.ndarray, best: np.ndarray, gap: np.ndarray) -> None:
        self.known.update(zip(words, range(len(self.best), len(self.best) + len(words))))
        self.held += 200 * len(words) + 6 * sum(map(len, words))
        self.ids, self.starts = np.concatenate([self.ids, ids]), np.concatenate([self.starts, self.starts[-1] + np.cumsum(sizes)])
        self.best, self.gap = np.concatenate([self.best, best]), np.concatenate([self.gap, gap])

    def spell(self, character: str) -> list[int]:
        """Ids for a character that no piece has: its bytes', if the model has those."""
        return [self.bytes[b] for b in character.encode()] if self.bytes else [self.unknown]

    def search(self, word: str, count: int) -> list[tuple[float, list[int]]]:
        """(score, ids) of the ``count`` best paths of a word, by A* from its end.

        What a partial path still needs is known exactly, so every path popped at the
        start is the next best one.  Of equal paths the newest goes first, so that a run of
        one character doesn't make all its equal paths grow side by side.
        """
        if (word, count) in self.paths:
            return self.paths[word, count]
        into, ahead = [[] for _ in range(len(word) + 1)], [0.0] + [-np.inf] * len(word)
        for end in range(1, len(word) + 1):
            for start in range(max(0, end - self.longest), end):
                number, score = self.pieces.get(word[start:end], (-1, self.unknown_score))
                if number >= 0 or end - start == 1:
                    into[end].append((start, score, number))
                    ahead[end] = max(ahead[end], ahead[start] + score)
        found, order, queue = [], 0, [(-ahead[-1], 0, len(word), 0.0, None)]
        while queue and len(found) < count:
            _, _, place, done, path = heappop(queue)
            if not place:
                ids = []
                while path:
                    (start, number), path = path
                    ids += self.spell(word[start]) if number < 0 else [number]
                found.append((done, ids))
                continue
            for start, score, number in reversed(into[place]):  # the longest piece last, so that it is popped first
                order += 1
                heappush(queue, (-(ahead[start] + score + done), -order, start, done + score, ((start, number), path)))
        self.paths[word, count] = found
        self.held += 200 + sum(100 + 40 * len(ids) for _, ids in found)
        return found

    def encode(self, texts: list[str], count: int) -> Iterator[tuple[int, int, float, np.ndarray]]:
        """(text, rank, score, ids) of the up to ``count`` best segmentations of each text."""
        if self.held > self.remembered_bytes:
            self.forget()
        read, distinct = self._read(texts)
        new: dict[int, list[str]] = {}
        for word in distinct:
            if word not in self.known and len(word) > LONG:
                self.learn_long(word)
            elif word not in self.known:
                new.setdefault((len(word) - 1).bit_length() if len(word) > 16 else -(-len(word) // 4) - 5, []).append(word)
        for words in new.values():
            step = max(1, 50_000 // max(map(len, words)))
            for at in range(0, len(words), step):
                self.learn(words[at:at + step])
        known = np.fromiter((self.known[w] for w in distinct), np.int64, len(distinct))
        for text, codes in enumerate(read):
            numbers = known[codes]
            sizes = self.starts[numbers + 1] - self.starts[numbers]
            ends = np.cumsum(sizes)
            ids = self.ids[np.repeat(self.starts[numbers] - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)]
            best, gap = float(self.best[numbers].sum()), self.gap[numbers]
            yield text, 1, best, ids
            if count == 1 or not len(numbers):
                continue
            near = np.argpartition(gap, count - 2)[:count - 1] if len(gap) >= count else np.arange(len(gap))
            near = np.sort(near[np.isfinite(gap[near])]).tolist()
            choices = [self.search(distinct[codes[i]], count) for i in near]
            queue, seen = [(0.0, (0,) * len(near))], set()
            for rank in range(1, count + 1):
                if not queue:
                    break
                loss, picks = heappop(queue)
                for i, paths in enumerate(choices):
                    more = (*picks[:i], picks[i] + 1, *picks[i + 1:])
                    if more[i] < len(paths) and more not in seen:
                        seen.add(more)
                        heappush(queue, (loss + paths[picks[i]][0] - paths[more[i]][0], more))
                if rank > 1:
                    parts, done = [], 0
                    for i, pick, paths in zip(near, picks, choices):
                        if pick:
                            parts += [ids[done:ends[i] - sizes[i]], np.array(paths[pick][1], np.int32)]
                            done = ends[i]
                    yield text, rank, best - loss, np.concatenate([*parts, ids[done:]])


def encode_texts(docs: DataFrame, model: str, count: int = 3) -> DataFrame:
    """(doc_id, rank, score, ids) of the up to ``count`` best segmentations of every row's text.

    Rank 1 is the best.  A null or empty text has one segmentation, without pieces.
    """
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segmenter = Segmenter(model)
        for part in slices(batches, limit=1_000_000):
            text, rank, score, ids = zip(*segmenter.encode(pc.fill_null(part.column("text"), "").to_pylist(), count))
            ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id").take(pa.array(text)), pa.array(rank, pa.int32()), pa.array(score, pa.float64()),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids).astype(np.int32)))], ["doc_id", "rank", "score", "ids"])

    docs = docs.select("doc_id", "text")
    return docs.mapInArrow(rows, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, rank int, score double, ids array<int>")


def decode_texts(encoded: DataFrame, model: str) -> DataFrame:
    """``encoded`` with the ``text`` that its ``ids`` stand for.

    Arrow joins the pieces of many rows at once.  Ids that don't form whole characters are left to the model.
    """
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from sentencepiece import SentencePieceProcessor

        m = SentencePieceProcessor(model_file=model)
        spelled = pa.array([bytes([int(m.id_to_piece(i)[3:5], 16)]) if m.is_byte(i) else b"" if m.is_control(i) else m.decode([i]).encode() if m.is_unknown(i)
                            else m.id_to_piece(i).replace(SPACE, " ").encode() for i in range(m.get_piece_size())], pa.binary())
        for batch in batches:
            sizes = pc.fill_null(pc.list_value_length(batch.column("ids")), 0).to_numpy(zero_copy_only=False)
            cuts = [0, *(np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // DECODED_AT_ONCE)) + 1).tolist(), batch.num_rows]
            for start, end in zip(cuts, cuts[1:]):
                part, ends = batch.slice(start, end - start), np.concatenate([[0], np.cumsum(sizes[start:end])]).astype(np.int32)
                joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends), spelled.take(part.column("ids").flatten())), b"")
                try:
                    text = pc.replace_substring_regex(joined.cast(pa.string()), r"\A ", "")
                except pa.ArrowInvalid:
                    text = pa.array(m.decode([x or [] for x in part.column("ids").to_pylist()]), pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns, text], [*part.schema.names, "text"])

    return encoded.mapInArrow(rows, T.StructType([*encoded.schema, T.StructField("text", T.StringType())]))


def segmentation_job(spark, data_dir: str) -> DataFrame:
    """The three best segmentations of every row of ``documents``, with the checksum of what each decodes to."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    decoded = decode_texts(encode_texts(docs, model), model)
    return decoded.select("doc_id", "rank", "score", F.size("ids").alias("n_pieces"), "ids", F.crc32(F.col("text").cast("binary")).alias("text_crc32"))
