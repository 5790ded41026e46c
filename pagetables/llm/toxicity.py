"""Toxicity classifier: a bidirectional gated recurrent network with attention pooling.

Each word enters as its own vector, if the labelled documents know it, next to the mean
of its short character runs' vectors.  A document is read in overlapping windows, so one toxic
passage counts however long the rest is: its score is that of its most toxic window.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetables.llm.labels import class_counts, labelled_sample
from pagetables.llm.words import Words, id_remainder, slices, split_words, text_bytes

WINDOW, STRIDE = 32, 24
WORD, CHARACTERS, STATE = 12, 12, 12
RUN, RUN_BITS = 4, 14


class Network(NamedTuple):
    """Weights; axis 0 of ``inputs``, ``bias`` and ``states`` is the reading direction, the last one holds update, reset and candidate."""

    words: np.ndarray
    runs: np.ndarray
    inputs: np.ndarray
    bias: np.ndarray
    states: np.ndarray
    attention: np.ndarray
    output: np.ndarray
    offset: np.ndarray


class Classifier(NamedTuple):
    """Network, its vocabulary (word i has vector i + 1; vector 0 is for others) and the calibration of its logit."""

    network: Network
    vocabulary: pa.Array
    slope: float
    shift: float


def new_network(words: int) -> Network:
    rng = np.random.default_rng(1)

    def random(*shape: int, scale: float = 0.2) -> np.ndarray:
        return rng.normal(0, scale, shape).astype(np.float32)

    return Network(random(words + 1, WORD, scale=0.05), random(1 << RUN_BITS, CHARACTERS, scale=0.05), random(2, WORD + CHARACTERS, 3 * STATE, scale=0.3), np.zeros((2, 3 * STATE), np.float32),
                   random(2, STATE, 3 * STATE), random(2 * STATE), random(2 * STATE), np.zeros(1, np.float32))


def plain_words(texts: pa.Array) -> Words:
    """Lower-cased words of ``texts`` without the marks around them."""
    offsets, codes, distinct = split_words(texts)
    plain = pc.ascii_trim(distinct, "!\"#$%&'()*+,-./:;<=>?@[]^_`{|}~").dictionary_encode()
    return Words(offsets, plain.indices.to_numpy(zero_copy_only=False)[codes], plain.dictionary)


def character_runs(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of each word's runs of ``RUN`` neighbouring bytes, its ends included, and where each word's start."""
    data, starts = text_bytes(pc.binary_join_element_wise(" " * (RUN - 1), words.cast(pa.string()), " ", ""))
    code = np.zeros(max(0, len(data) - RUN + 1), np.uint32)
    for k in range(RUN):
        code = code * np.uint32(257) + data[k:k + len(code)]
    inside = np.ones(len(data), bool)
    for k in range(1, RUN):
        inside[starts[1:] - k] = False
    code = code * np.uint32(2654435761) >> np.uint32(32 - RUN_BITS)
    return code[inside[:len(code)]].astype(np.int64), starts[:-1] - np.arange(len(words)) * (RUN - 1)


def word_inputs(network: Network, numbers: np.ndarray, runs: np.ndarray, starts: np.ndarray) -> np.ndarray:
    sizes = np.diff(np.append(starts, len(runs)))[:, None]
    return np.hstack([network.words[numbers], np.add.reduceat(network.runs[runs], starts) / sizes]).astype(np.float32)


def projected(network: Network, inputs: np.ndarray) -> np.ndarray:
    """What each word adds to the gates of either direction; the last row is padding, which keeps the state as it is."""
    padding = np.repeat(np.float32([30, 0, 0]), STATE)
    return np.stack([np.vstack([inputs @ w + b, padding]) for w, b in zip(network.inputs, network.bias)])


def windows(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers of all windows (window, place), padded with ``len(words.distinct)``, and each text's first window."""
    sizes = words.counts()
    count = np.maximum(1, -(-(sizes - WINDOW) // STRIDE) + 1)
    first = np.cumsum(count) - count
    text = np.repeat(np.arange(len(sizes)), count)
    places = (words.offsets[text] + (np.arange(len(text)) - first[text]) * STRIDE)[:, None] + np.arange(WINDOW)
    codes = np.append(words.codes, len(words.distinct)).astype(np.int32)
    return codes[np.where(places < words.offsets[text + 1][:, None], places, len(codes) - 1)], first


def forward(network: Network, gates: np.ndarray, batch: np.ndarray, remember: bool = False) -> tuple[np.ndarray, tuple]:
    """Logit of each window in ``batch``, and what the gradient needs if ``remember``."""
    codes, steps = np.ascontiguousarray(batch.T), []
    states = np.empty((WINDOW, len(batch), 2 * STATE), np.float32)
    for way, order in enumerate((range(WINDOW), range(WINDOW - 1, -1, -1))):
        state = np.zeros((len(batch), STATE), np.float32)
        for t in order:
            given, own = gates[way][codes[t]], state @ network.states[way]
            both = 1 / (1 + np.exp(-(given[:, :2 * STATE] + own[:, :2 * STATE])))
            update, reset, inner = both[:, :STATE], both[:, STATE:], own[:, 2 * STATE:]
            candidate = np.tanh(given[:, 2 * STATE:] + reset * inner)
            new = candidate + update * (state - candidate)
            if remember:
                steps.append((way, t, state, update, reset, inner, candidate))
            states[t, :, way * STATE:(way + 1) * STATE] = state = new
    weight = states @ network.attention
    weight[codes == gates.shape[1] - 1] = -1e4
    weight = np.exp(weight - weight.max(0))
    weight /= weight.sum(0)
    pooled = np.einsum("tb,tbh->bh", weight, states)
    return pooled @ network.output + network.offset, (codes, steps, states, weight, pooled)


def backward(network: Network, gates: np.ndarray, memory: tuple, error: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Gradients of the weights above the words' gates, and of those gates, for the logits' ``error``."""
    codes, steps, states, weight, pooled = memory
    to_pooled = error[:, None] * network.output
    to_weight = weight * ((states - pooled) * to_pooled).sum(2)
    to_states = weight[:, :, None] * to_pooled + to_weight[:, :, None] * network.attention
    found = {"output": error @ pooled, "offset": error.sum(keepdims=True), "attention": np.einsum("tb,tbh->h", to_weight, states), "states": np.zeros_like(network.states)}
    to_gates, carried = np.zeros((2, WINDOW, len(error), 3 * STATE), np.float32), [0, 0]
    for way, t, state, update, reset, inner, candidate in reversed(steps):
        change = to_states[t, :, way * STATE:(way + 1) * STATE] + carried[way]
        to_candidate = change * (1 - update) * (1 - candidate**2)
        to_update = change * (state - candidate) * update * (1 - update)
        to_reset = to_candidate * inner * reset * (1 - reset)
        to_gates[way, t] = np.hstack([to_update, to_reset, to_candidate])
        to_own = np.hstack([to_update, to_reset, to_candidate * reset])
        found["states"][way] += state.T @ to_own
        carried[way] = change * update + to_own @ network.states[way].T
    places = (codes.astype(np.int64).ravel()[:, None] * (3 * STATE) + np.arange(3 * STATE)).ravel()
    summed = np.stack([np.bincount(places, g.ravel(), gates.shape[1] * 3 * STATE).reshape(-1, 3 * STATE)[:-1] for g in to_gates])
    return found, summed.astype(np.float32)


def _logits(network: Network, gates: np.ndarray, batches: np.ndarray) -> np.ndarray:
    return np.concatenate([forward(network, gates, batches[at:at + 1024])[0] for at in range(0, len(batches), 1024)])


def fit(texts: pa.Array, label: np.ndarray, counts: tuple[int, int], epochs: int = 8, rate: float = 0.01) -> Classifier:
    """Train on whole labelled texts.

    Labels hold for documents, not passages, so each epoch learns from the window of each
    document that looks most toxic so far, and from any other window of the clean ones.
    The first choice goes by how much more often toxic documents have a window's words.
    Without examples of both classes every text scores the toxic share.
    """
    words = plain_words(texts)
    share = (counts[1] + 1) / (sum(counts) + 2)
    if not (label == 1).any() or not (label == 0).any():
        return Classifier(new_network(0), pa.array([], pa.string()), 0.0, float(np.log(share / (1 - share))))
    text = np.repeat(np.arange(len(texts)), words.counts())
    seen = np.unique(text * len(words.distinct) + words.codes)
    held = [np.bincount((seen % len(words.distinct))[label[seen // len(words.distinct)] == c], minlength=len(words.distinct)) for c in (0, 1)]
    known = np.flatnonzero(held[0] + held[1] > 2)
    numbers = np.zeros(len(words.distinct), np.int64)
    numbers[known] = np.arange(len(known)) + 1
    odds = np.log((held[1] + 1) / ((label == 1).sum() + 2)) - np.log((held[0] + 1) / ((label == 0).sum() + 2))
    runs, starts = character_runs(words.distinct)
    run_ends = np.append(starts, len(runs))
    every, first = windows(words)
    owner = np.repeat(np.arange(len(texts)), np.diff(np.append(first, len(every))))
    logit = np.append(np.maximum(odds, 0)**2, 0)[every].sum(1)

    network, rng, step = new_network(len(known)), np.random.default_rng(2), 0
    moments = [[np.zeros_like(x) for x in network] for _ in range(2)]
    for _ in range(epochs):
        order = np.lexsort((-logit, owner))
        worst = order[first]
        clean = np.flatnonzero(label[owner] == 0)
        chosen = rng.permutation(np.concatenate([worst, rng.choice(clean, min(len(clean), len(texts)), replace=False)]))
        for _ in range(max(1, 4000 // len(chosen))):
            for at in range(0, len(chosen), 128):
                batch = chosen[at:at + 128]
                used, own = np.unique(every[batch], return_inverse=True)
                own = own.reshape(len(batch), WINDOW)
                if used[-1] == len(words.distinct):
                    used = used[:-1]
                if not len(used):
                    continue
                sizes = np.diff(run_ends)[used]
                begins = np.cumsum(sizes) - sizes
                own_runs = runs[np.repeat(starts[used] - begins, sizes) + np.arange(sizes.sum())]
                number = np.where(rng.random(len(used)) < 0.1, 0, numbers[used])
                inputs = word_inputs(network, number, own_runs, begins)
                gates = projected(network, inputs)
                score, memory = forward(network, gates, own, remember=True)
                error = ((1 / (1 + np.exp(-score)) - label[owner[batch]]) / len(batch)).astype(np.float32)
                found, to_gates = backward(network, gates, memory, error)
                to_inputs = sum(g @ w.T for g, w in zip(to_gates, network.inputs))
                found |= {"inputs": np.stack([inputs.T @ g for g in to_gates]), "bias": to_gates.sum(1), "words": np.zeros_like(network.words), "runs": np.zeros_like(network.runs)}
                np.add.at(found["words"], number, to_inputs[:, :WORD])
                np.add.at(found["runs"], own_runs, np.repeat(to_inputs[:, WORD:] / sizes[:, None], sizes, 0))
                step += 1
                for weights, mean, square, name in zip(network, *moments, Network._fields):
                    gradient = found[name] + 1e-5 * weights
                    mean += 0.1 * (gradient - mean)
                    square += 0.01 * (gradient**2 - square)
                    weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
        gates = projected(network, word_inputs(network, numbers, runs, starts))
        logit = _logits(network, gates, every)
    top = np.maximum.reduceat(logit, first).astype(float)
    weight = np.where(label == 1, counts[1] / (label == 1).sum(), counts[0] / (label == 0).sum()) / sum(counts)
    slope, shift = 1.0, 0.0
    for _ in range(500):
        error = weight * (1 / (1 + np.exp(-np.clip(slope * top + shift, -50, 50))) - label)
        slope, shift = max(0.1, slope - 0.1 * (error @ top + 0.01 * (slope - 1))), shift - 0.5 * error.sum()
    return Classifier(network, words.distinct.take(pa.array(known)), slope, shift)


def score(classifier: Classifier, texts: pa.Array) -> np.ndarray:
    """Probability that each text is toxic, by its most toxic window."""
    words = plain_words(texts)
    network, _, slope, shift = classifier
    if len(words.distinct):
        numbers = pc.fill_null(pc.add(pc.index_in(words.distinct, classifier.vocabulary), 1), 0).to_numpy()
        inputs = word_inputs(network, numbers, *character_runs(words.distinct))
    else:
        inputs = np.zeros((0, WORD + CHARACTERS), np.float32)
    batches, first = windows(words)
    logit = np.maximum.reduceat(_logits(network, projected(network, inputs), batches), first)
    return 1 / (1 + np.exp(-np.clip(slope * logit.astype(float) + shift, -50, 50)))


def learn_toxicity(docs: DataFrame, labels: DataFrame, learn: Column, rows_per_class: int = 2500, longest: int = 100_000) -> Classifier:
    """Classifier fitted on ``labels.toxic`` of at most ``rows_per_class`` documents of each class.

    Documents over ``longest`` characters are not learned from, which bounds what the driver holds.
    """
    sample = labelled_sample(docs, labels, "toxic", learn, rows_per_class).where(F.coalesce(F.length("text"), F.lit(0)) <= longest)
    found = sample.orderBy("doc_id").select("text", "label").toArrow()
    return fit(found.column("text").combine_chunks(), found.column("label").to_numpy(), class_counts(labels, "toxic", learn))


def score_toxicity(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """(doc_id, score, predicted) of every row; a null text scores as an empty one."""
    shared = docs.sparkSession.sparkContext.broadcast(classifier)

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = score(shared.value, part.column("text"))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(found), pa.array((found >= 0.5).astype(np.int32))], ["doc_id", "score", "predicted"])

    docs = docs.select("doc_id", "text")
    return docs.mapInArrow(rows, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double, predicted int")


def toxicity_job(spark, data_dir: str) -> DataFrame:
    """Toxicity score of every row of ``documents``, learned from four fifths of the labels."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels"))
    learn = id_remainder(F.col("doc_id"), 5) != 0
    classifier = learn_toxicity(docs, labels, learn)
    return score_toxicity(docs, classifier).select("doc_id", (~learn).alias("held_out"), "score", "predicted")
