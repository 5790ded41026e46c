"""Log-bilinear language model of a corpus, and the log-probability of each text under it.

Up to ``WORDS`` of the most frequent words have vectors of their own; all others share those of
their shape.  The model predicts the next word from the words before it in two steps: first its
class, then the word within the class, so that normalising takes a few hundred products
instead of one for every word.  Words that share a vector divide its probability by their
counts, less a discount that is left for the unknown word of each shape.  The probabilities
of all words of the corpus and of these unknown words therefore add up to one at every position.

Counts cover all training texts, and so does training by noise-contrastive estimation,
which predicts every word of them in each round: each task trains a copy of the model on its
texts, and the copies are averaged, each word's vectors by how often a task met the word.

The counts of the ``KNOWN`` most frequent words are broadcast, and those of rarer words looked up
by a join; this changes the work, not the scores.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetables.llm.words import Words, id_remainder, slices, split_words, text_bytes
from pagetables.session import work_path

KNOWN = 1_000_000
#: Words with own vectors, how many of them are a class each, and the size of the other classes.
WORDS, ALONE, CLASS = 32_000, 128, 250
SHAPES = 32
VECTORS = WORDS + SHAPES
CLASS_OF = np.concatenate([np.arange(ALONE), ALONE + np.arange(WORDS - ALONE) // CLASS, ALONE - (ALONE - WORDS) // CLASS + np.arange(SHAPES)]).astype(np.int16)
CLASSES = int(CLASS_OF[-1]) + 1
CONTEXT, WIDTH = 6, 16
ROUNDS, BATCH, NOISE = 2, 2048, 64
#: Rows of a matrix product that are worked on at a time, so that they stay in the processor's cache.
CACHED = 256
#: Taken off the count of each word that shares a vector, for the unknown word of its shape.
DISCOUNT = 0.75
END = "\n"


class Vocabulary(NamedTuple):
    """Sorted word hashes with each word's vector, log10 share of it and log10 of its smoothed count."""

    hashes: np.ndarray
    vectors: np.ndarray
    shares: np.ndarray
    counts: np.ndarray
    #: Share of each vector in the training tokens, and log10 share of the unknown word in each shape's vector.
    vector_shares: np.ndarray
    unknown: np.ndarray
    #: log10 of the tokens of each shape's vector.
    shape_tokens: np.ndarray
    end: int


class Model(NamedTuple):
    """A word scores ``(sum of scale[i] * context[word i before], 1) @ word[it]``, a class likewise by ``group``."""

    context: np.ndarray
    word: np.ndarray
    group: np.ndarray
    scale: np.ndarray


def _hashes(words: pa.Array) -> np.ndarray:
    """64-bit hash of each word; the last five bits are its shape."""
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words.cast(pa.binary()).to_pylist()), np.uint64, len(words)).view(np.int64)
    return hashes & -SHAPES | _shapes(words)


def _shapes(words: pa.Array) -> np.ndarray:
    """Shape of each word: its last character's code and whether it has characters beyond ASCII."""
    data, starts = text_bytes(words)
    beyond = np.concatenate([[0], np.cumsum(data > 127)])
    return (data[starts[1:] - 1] & 15) + 16 * (beyond[starts[1:]] > beyond[starts[:-1]])


def _tokens(texts: pa.Array) -> Words:
    """Words of each text, and an end after them."""
    offsets, codes, distinct = split_words(texts)
    return Words(offsets + np.arange(len(offsets)), np.insert(codes, offsets[1:], len(distinct)), pa.concat_arrays([distinct, pa.array([END])]))


def count_words(docs: DataFrame) -> DataFrame:
    """(word, count) of all words in ``docs.text``; ``word`` is a 64-bit hash."""
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, limit=16_000_000):
            _, codes, distinct = _tokens(part.column("text"))
            yield pa.RecordBatch.from_arrays([pa.array(_hashes(distinct)), pa.array(np.bincount(codes, minlength=len(distinct)))], ["word", "count"])

    return docs.select("text").mapInArrow(rows, "word long, count long").where("count > 0").groupBy("word").agg(F.sum("count").alias("count"))


def _least_count(frequencies: dict[int, int], limit: int) -> int:
    """Smallest count so that at most ``limit`` words are seen as often or more."""
    least, held = max(frequencies, default=0) + 1, 0
    for c in sorted(frequencies, reverse=True):
        held += frequencies[c]
        if held > limit:
            break
        least = c
    return least


def build_vocabulary(counts: DataFrame, frequencies: dict[int, int]) -> tuple[Vocabulary, int]:
    """Vocabulary with the most frequent words, and the count from which on it holds all words.

    Words seen once never have vectors of their own: they show how unknown words behave.
    """
    least = _least_count(frequencies, KNOWN)
    found = counts.where(F.col("count") >= least).toArrow()
    word, count = (found.column(c).to_numpy() for c in ("word", "count"))
    order = np.lexsort((word, -count))
    word, count = word[order], count[order]
    own = int((count >= max(2, _least_count(frequencies, WORDS))).sum())
    vectors = np.concatenate([np.arange(own), WORDS + (word[own:] & SHAPES - 1)])

    tokens, kinds = np.zeros(SHAPES), np.zeros(SHAPES)
    for shape, n, distinct in counts.groupBy(F.col("word").bitwiseAND(SHAPES - 1)).agg(F.sum("count"), F.count("*")).collect():
        tokens[shape], kinds[shape] = n, distinct
    tokens += 1 - np.bincount(word[:own] & SHAPES - 1, count[:own], SHAPES)
    kinds -= np.bincount(word[:own] & SHAPES - 1, minlength=SHAPES)
    shares = np.zeros(len(word))
    shares[own:] = np.log10((count[own:] - DISCOUNT) / tokens[word[own:] & SHAPES - 1])
    mass = np.concatenate([count[:own], np.zeros(WORDS - own), tokens])
    order = np.argsort(word)
    end = vectors[word == _hashes(pa.array([END]))[0]]
    return Vocabulary(
        word[order], vectors[order].astype(np.int16), shares[order], np.log10(count + 0.1)[order], mass / mass.sum(), np.log10((DISCOUNT * kinds + 1) / tokens),
        np.log10(tokens), int(end[0]) if len(end) else WORDS + int(_shapes(pa.array([END]))[0])), least


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Each text as vector numbers, sums over its words in the vocabulary, and the hashes of its other words."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v = shared.value
        for part in slices(batches):
            offsets, codes, distinct = _tokens(part.column("text"))
            hashes = _hashes(distinct)
            at = np.minimum(np.searchsorted(v.hashes, hashes), max(0, len(v.hashes) - 1))
            found = v.hashes[at] == hashes if len(v.hashes) else np.zeros(len(hashes), bool)
            vector = (WORDS + (hashes & SHAPES - 1)).astype(np.int16)
            sums = np.zeros((3, len(hashes)))
            vector[found] = v.vectors[at[found]]
            sums[:, found] = np.ones(found.sum()), v.counts[at[found]], v.shares[at[found]]
            known, base, share = (np.add.reduceat(s[codes], offsets[:-1]) for s in sums)
            data, rest = vector[codes].tobytes(), ~found[codes]
            others = np.concatenate([[0], np.cumsum(rest)])[offsets].astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id"), part.column("learn"), pa.array(np.diff(offsets)), pa.array(known.astype(np.int64)), pa.array(base), pa.array(share),
                pa.array([data[2 * a:2 * b] for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())], pa.binary()),
                pa.ListArray.from_arrays(pa.array(others), pa.array(hashes[codes[rest]]))], names)

    names = ["doc_id", "learn", "n_tokens", "known", "base", "share", "tokens", "others"]
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", "learn").mapInArrow(
        rows, f"doc_id {kind}, learn boolean, n_tokens long, known long, base double, share double, tokens binary, others array<long>")


def _padded(texts: Iterable[bytes], end: int) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of several texts with ``CONTEXT`` ends before each, and the places of the texts' own."""
    before = np.full(CONTEXT, end, np.int16)
    parts = [np.concatenate([before, np.frombuffer(t, np.int16)]) for t in texts]
    own = np.concatenate([np.arange(len(p)) >= CONTEXT for p in parts])
    return np.concatenate(parts), np.flatnonzero(own)


def new_model(vector_shares: np.ndarray) -> Model:
    """Untrained model that gives each vector about its share; a share of zero stays zero."""
    rng = np.random.default_rng(5)

    def table(shares: np.ndarray) -> np.ndarray:
        bias = np.log(np.maximum(shares, 1e-300)) - 1e9 * (shares == 0)
        return np.column_stack([rng.normal(0, 0.1, (len(shares), WIDTH)), bias]).astype(np.float32)

    return Model(rng.normal(0, 0.1, (VECTORS, WIDTH)).astype(np.float32), table(vector_shares), table(np.bincount(CLASS_OF, vector_shares)),
                 np.ones((CONTEXT, WIDTH), np.float32))


def _states(context: np.ndarray, scale: np.ndarray, tokens: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What the model knows before each place (ascending), the context vectors (as columns) of the stretch around them, and the rows in it."""
    first, last = places[0], places[-1] + 1
    vectors, rows = context.take(tokens[first - CONTEXT:last - 1], axis=0), places - first
    columns, n = np.ascontiguousarray(vectors.T), last - first
    state = np.ones((WIDTH + 1, n), np.float32)
    np.multiply(columns[:, :n], scale[-1][:, None], out=state[:-1])
    for i in range(CONTEXT - 1):
        state[:-1] += columns[:, CONTEXT - 1 - i:CONTEXT - 1 - i + n] * scale[i][:, None]
    return np.ascontiguousarray(state.T).take(rows, axis=0), columns, rows


def _step(table: np.ndarray, seen: np.ndarray, rows: np.ndarray, change: np.ndarray, rate: float) -> None:
    """AdaGrad step on the ``rows`` of ``table``, which may repeat."""
    order = np.argsort(rows, kind="stable")
    rows = rows[order]
    starts = np.concatenate([[0], np.flatnonzero(rows[1:] != rows[:-1]) + 1])
    touched, g = rows[starts], np.add.reduceat(change.take(order, axis=0), starts, axis=0)
    squares = seen.take(touched, axis=0) + g * g
    seen[touched] = squares
    table[touched] = table.take(touched, axis=0) + rate * g / np.sqrt(squares)


def _against_noise(state: np.ndarray, other: np.ndarray, offset: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Changes to each state and to each noise vector for how likely the model takes the noise for real.

    That likelihood is a logistic function, which is ``(1 + tanh(x / 2)) / 2``; a few states at a time stay in the processor's cache.
    """
    half, pull = other.T / 2, other[:, :-1] / -2
    half[-1] -= offset / 2
    back, change = np.empty((len(state), WIDTH), np.float32), np.zeros_like(other)
    for at in range(0, len(state), CACHED):
        some = state[at:at + CACHED]
        taken = some @ half
        np.tanh(taken, out=taken)
        taken += 1
        np.matmul(taken, pull, out=back[at:at + CACHED])
        change -= taken.T @ some
    return back, change / 2


def train(model: Model, batches: Iterable[tuple[np.ndarray, np.ndarray]], vector_shares: np.ndarray, seed: int, rate: float = 0.1) -> Model:
    """``model`` after noise-contrastive steps on (tokens, targets' places) of each batch."""
    context, scale = model.context.copy(), model.scale.copy()
    table = np.concatenate([model.word, model.group])
    seen = [np.ones_like(x) for x in (context, table, scale)]
    rng = np.random.default_rng(seed)
    shares = [vector_shares, np.bincount(CLASS_OF, vector_shares)]
    sums = [np.cumsum(x) for x in shares]
    offset = np.log(np.maximum(NOISE * np.concatenate(shares), 1e-30)).astype(np.float32)
    for tokens, places in batches:
        state, columns, rows = _states(context, scale, tokens, places)
        own = tokens[places]
        real = np.stack([own, VECTORS + CLASS_OF[own]])
        noise = np.concatenate([first + np.searchsorted(x, rng.random(NOISE) * x[-1], side="right") for first, x in zip((0, VECTORS), sums)]).astype(np.int16)
        target = table.take(real, axis=0)
        true = 1 / (1 + np.exp(np.minimum(np.einsum("ij,kij->ki", state, target) - offset[real], 30)))
        total, false = _against_noise(state, table[noise], offset[noise])
        target *= true[:, :, None]
        total += target[0, :, :-1]
        total += target[1, :, :-1]
        _step(table, seen[1], np.concatenate([*real, noise]), np.concatenate([*(true[:, :, None] * state), false]), rate)
        change = np.zeros((rows[-1] + 1, WIDTH), np.float32)
        change[rows] = total
        change = np.ascontiguousarray(change.T)
        back, change_of_scale = np.zeros_like(columns), np.empty_like(scale)
        for i in range(CONTEXT):
            before = slice(CONTEXT - 1 - i, columns.shape[1] - i)
            back[:, before] += change * scale[i][:, None]
            change_of_scale[i] = np.einsum("ij,ij->i", change, columns[:, before])
        _step(context, seen[0], tokens[places[0] - CONTEXT:places[-1]], np.ascontiguousarray(back.T), rate)
        seen[2] += change_of_scale ** 2
        scale += rate * change_of_scale / np.sqrt(seen[2])
    return Model(context, table[:VECTORS], table[VECTORS:], scale)


def training_batches(texts: Iterable[bytes], end: int, rng: np.random.Generator) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(tokens, targets' places) of stretches in random order; every token of the texts is a target once."""
    tokens, places = _padded(texts, end)
    for at in rng.permutation(np.arange(0, len(places), BATCH)).tolist():
        yield tokens, places[at:at + BATCH]


def _merge(models: DataFrame, model: Model) -> Model:
    """Average of trained copies: rows (part, weights, values), where ``part`` numbers a table of ``model``."""
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[int, int], list[np.ndarray]] = {}
        for batch in batches:
            for part, start, weights, values in zip(*(c.to_pylist() for c in batch.columns)):
                weights = np.frombuffer(weights, np.float32).astype(float)
                values = np.frombuffer(values, np.float32).reshape(len(weights), -1) * weights[:, None]
                total = sums.setdefault((part, start), [np.zeros_like(weights), np.zeros_like(values)])
                total[0] += weights
                total[1] += values
        for (part, start), (weights, values) in sums.items():
            mean = (values / np.maximum(weights, 1e-9)[:, None]).astype(np.float32)
            yield pa.RecordBatch.from_pylist([{"part": part, "start": start, "weights": weights.astype(np.float32).tobytes(), "values": mean.tobytes()}], batch.schema)

    merged = Model(*[x.copy() for x in model])
    for part, start, weights, values in models.repartition("part", "start").mapInArrow(rows, models.schema).toLocalIterator():
        met = np.flatnonzero(np.frombuffer(weights, np.float32))
        merged[part][start + met] = np.frombuffer(values, np.float32).reshape(-1, model[part].shape[1])[met]
    return merged


def train_round(encoded: DataFrame, model: Model, vocabulary: Vocabulary, number: int) -> Model:
    """Average of the models that the tasks reach from ``model``."""
    shared = encoded.sparkSession.sparkContext.broadcast((model, vocabulary.vector_shares, vocabulary.end))

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, shares, end = shared.value
        met, rng = np.zeros(VECTORS), np.random.default_rng(number)

        def parts() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for part in slices(batches, "tokens"):
                for tokens, places in training_batches(part.column("tokens").to_pylist(), end, rng):
                    met[:] += np.bincount(tokens[places], minlength=VECTORS)
                    yield tokens, places

        trained = train(model, parts(), shares, number)
        if not met.any():
            return
        for part, (table, weights) in enumerate(zip(trained, (met, met, np.bincount(CLASS_OF, met), np.full(CONTEXT, met.sum())))):
            for start in range(0, len(table), 4000):
                some = slice(start, start + 4000)
                yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([start], pa.int32()), pa.array([weights[some].astype(np.float32).tobytes()]),
                                                  pa.array([table[some].tobytes()])], ["part", "start", "weights", "values"])

    return _merge(encoded.where("learn").select("tokens").mapInArrow(rows, "part int, start int, weights binary, values binary"), model)


def log_probabilities(model: Model, tokens: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Natural log-probability of the vector at each place (ascending), normalised over all vectors."""
    def normalised(state: np.ndarray, table: np.ndarray, own: np.ndarray) -> np.ndarray:
        scores, ones = state @ table.T, np.ones(len(table), np.float32)
        found = scores[np.arange(len(own)), own]
        with np.errstate(over="ignore"):
            total = np.exp(scores, out=scores) @ ones
        far = np.flatnonzero(~((total > 1e-30) & (total < 1e30)))
        if len(far):  # too large or small for a sum of plain exponentials
            scores = state[far] @ table.T
            highest = scores.max(1)
            found[far] -= highest
            total[far] = np.exp(scores - highest[:, None]) @ ones
        return found - np.log(total)

    found = np.empty(len(places))
    for at in range(0, len(places), 32_768):
        here = places[at:at + 32_768]
        (state, _, _), own = _states(model.context, model.scale, tokens, here), tokens[here]
        group = CLASS_OF[own]
        score = np.concatenate([normalised(state[i:i + CACHED], model.group, group[i:i + CACHED]) for i in range(0, len(here), CACHED)])
        several = np.flatnonzero((own >= ALONE) & (own < WORDS))
        several = several[np.argsort(group[several], kind="stable")]
        for rows in np.split(several, np.flatnonzero(np.diff(group[several])) + 1) if len(several) else []:
            first = ALONE + (group[rows[0]] - ALONE) * CLASS
            score[rows] += normalised(state[rows], model.word[first:min(first + CLASS, WORDS)], own[rows] - first)
        found[at:at + 32_768] = score
    return found


def _model_scores(encoded: DataFrame, model: Model, end: int) -> DataFrame:
    """``encoded`` without its tokens, but with the log10 probability of them (``model``)."""
    keep = ["row", "doc_id", "n_tokens", "known", "base", "share"]
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "tokens"):
            tokens, places = _padded(part.column("tokens").to_pylist(), end)
            starts = np.cumsum(part.column("n_tokens").to_numpy()) - part.column("n_tokens").to_numpy()
            score = np.add.reduceat(log_probabilities(shared.value, tokens, places), starts) / np.log(10)
            yield pa.RecordBatch.from_arrays([*part.select(keep).columns, pa.array(score)], [*keep, "model"])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in encoded.select(keep).schema)
    return encoded.select(*keep, "tokens").mapInArrow(rows, fields + ", model double")


def score_texts(docs: DataFrame, learn: Column) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) of every row of ``docs``.

    The model learns from the rows for which ``learn`` is true.  ``score`` is the log10
    probability of the text's lower-cased words and its end, ``base_score`` that by smoothed
    word counts alone.  A null text is empty: only its end is scored.  Without any text to
    learn from, every word is unknown.
    """
    spark: SparkSession = docs.sparkSession
    folder = work_path(spark, "language-model")
    docs = docs.select("doc_id", "text", F.coalesce(learn, F.lit(False)).alias("learn"))
    count_words(docs.where("learn")).write.parquet(f"{folder}/counts")
    counts = spark.read.schema("word long, count long").parquet(f"{folder}/counts")
    frequencies = {r["count"]: r["n"] for r in counts.groupBy("count").agg(F.count("*").alias("n")).collect()}
    total, distinct = sum(c * n for c, n in frequencies.items()), sum(frequencies.values())
    vocabulary, least = build_vocabulary(counts, frequencies)

    encoded = encode(docs, vocabulary)
    encoded.withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{folder}/encoded")
    encoded = spark.read.schema(encoded.schema.add("row", "long")).parquet(f"{folder}/encoded")
    model = new_model(vocabulary.vector_shares)
    for number in range(ROUNDS):
        model = train_round(encoded, model, vocabulary, number)

    def of_shape(values: np.ndarray) -> Column:
        return F.array(*map(F.lit, values.tolist()))[F.col("word").bitwiseAND(SHAPES - 1).cast("int")]

    others = encoded.select("row", F.explode("others").alias("word")).join(counts.where(F.col("count") < least), "word", "left")
    share = F.when(F.col("count") > 0, F.log10(F.col("count") - DISCOUNT) - of_shape(vocabulary.shape_tokens)).otherwise(of_shape(vocabulary.unknown))
    rare = others.groupBy("row").agg(
        F.count("count").alias("more_known"), F.sum(F.log10(F.coalesce("count", F.lit(0)) + 0.1)).alias("more_base"), F.sum(share).alias("more_share"))
    scored = _model_scores(encoded, model, vocabulary.end).join(rare, "row", "left")
    none = F.lit(0)
    return scored.select(
        "doc_id", "n_tokens", (F.col("known") + F.coalesce("more_known", none)).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("more_base", none) - F.col("n_tokens") * float(np.log10(total + 0.1 * (distinct + 1)))).alias("base_score"),
        (F.col("model") + F.col("share") + F.coalesce("more_share", none)).alias("score"))


def language_model_job(spark, data_dir: str) -> DataFrame:
    """Log-probability of every text in ``documents`` under a model of nine tenths of them."""
    learn = id_remainder(F.col("doc_id"), 10) != 0
    scored = score_texts(spark.read.parquet(f"{data_dir}/documents.parquet"), learn)
    return scored.select("doc_id", (~learn).alias("held_out"), *scored.columns[1:])
