"""The text operators against plain Python models, on small invented texts."""

import os
import re
import time
import tracemalloc
import zlib
from collections import Counter, defaultdict
from math import log10

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pagetables.llm import near_text, neural_lm, packing, pairwise_quality, pieces, quality_rules, shard_shuffle, toxicity
from pagetables.llm.words import split_words

LINE = "the quick brown fox jumps over the lazy dog and runs to the river with a friend of the old man"
TEXTS = [None, "", " \n\t", "one", "The one two three", "the ONE two three", LINE, LINE + " again", LINE.upper(), f"{LINE}\n{LINE}\n\n{LINE} end",
         "\x1cpart\x85of a\xa0word", "é 😀 ## $$ |", " ".join(f"w{i}" for i in range(3000)), "x" * 50_000, "<|endoftext|> \x01 a\x01b"]
SCHEMA = "doc_id long, text string, kept string, score string, n_words string"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash", None, "clash") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows + [(None, LINE, None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text, lower=True):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "") if lower else text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def test_words_are_split_at_ascii_white_space_only():
    found = split_words(pa.array(TEXTS))
    for i, text in enumerate(TEXTS):
        assert [found.distinct[c].as_py() for c in found.codes[found.offsets[i]:found.offsets[i + 1]]] == words(text)


def test_quality_measures_equal_a_plain_count(docs, empty):
    found = {r.doc_id: r for r in quality_rules.score_rules(docs).collect() if r.doc_id is not None}
    for i, text in enumerate(TEXTS):
        own = words(text, lower=False)
        lines = [x for x in (text or "").split("\n") if words(x)]
        seen = Counter(tuple(own[j:j + 8]) for j in range(len(own) - 7))
        covered = {k for j in range(len(own) - 7) if seen[tuple(own[j:j + 8])] > 1 for k in range(j, j + 8)}
        expected = (len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))
        assert tuple(found[i][1:6]) == expected
        assert found[i].base_failed == (len(own) < 20 or 100 * len(covered) > 30 * len(own))
    assert found[7].kept and not found[12].kept
    assert quality_rules.keep_good(docs).columns == docs.columns
    assert quality_rules.score_rules(empty).count() == 0


def test_near_duplicates_equal_all_pairs(spark, docs, empty):
    rng = np.random.default_rng(0)
    vocabulary = [f"v{i}" for i in range(400)]
    texts = list(TEXTS)
    for _ in range(12):
        base = rng.choice(vocabulary, 80).tolist()
        for _ in range(15):
            changed = list(base)
            for place in rng.integers(0, 80, rng.integers(0, 5)):
                changed[place] = str(rng.choice(vocabulary))
            texts.append(" ".join(changed))
    sets = []
    for text in texts:
        own = words(text)
        sets.append({tuple(own[j:j + 4]) for j in range(len(own) - 3)} if len(own) > 3 else {tuple(own)} - {()})
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r for r in near_text.near_duplicates(frame).collect()}
    assert [(found[i].n_shingles, found[i].component_id, found[i].kept) for i in range(len(texts))] == [
        (len(s), g, g == i) for i, (s, g) in enumerate(zip(sets, group))]
    assert near_text.keep_one_of_each(docs).columns == docs.columns
    assert near_text.near_duplicates(empty).count() == 0


def test_corpus_keeps_documents_that_are_alike_only_in_short_shingles(spark):
    base = [f"w{i}" for i in range(1000)]
    changed = [f"x{i}" if i % 40 == 20 else w for i, w in enumerate(base)]
    frame = spark.createDataFrame([(1, " ".join(base)), (2, " ".join(changed)), (3, " ".join(base[1:]))], "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.drop_near_copies(spark, frame, "").collect()} == {1, 2}
    assert {r.doc_id for r in near_text.keep_one_of_each(frame).collect()} == {1}


def test_packing_places_every_token_once(spark, docs, empty):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    docs = docs.where("doc_id is not null")
    packed = packing.pack_documents(spark, docs, capacity=256, keep_ids=True).cache()
    sequences, built = defaultdict(list), {r.sequence_id: r.ids for r in packing.build_sequences(packed).collect()}
    for row in packed.collect():
        ids = [*tokenizer.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids, 0][row.start:row.start + row.length]
        assert row.ids == ids == built[row.sequence_id][row.offset:row.offset + row.length]
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        sequences[row.sequence_id].append((row.offset, row.length))
    for places in sequences.values():
        assert [o for o, _ in sorted(places)] == np.cumsum([0, *[n for _, n in sorted(places)]])[:-1].tolist()
    assert max(map(len, built.values())) <= 256
    assert packing.pack_documents(spark, empty).count() == 0


def test_packing_plans_use_each_piece_once_and_few_sequences():
    rng = np.random.default_rng(1)
    for size in (0, 1, 5, 400):
        counts = np.bincount(rng.integers(1, 101, size), minlength=101)
        plan, room = packing.plan_packing(counts, 100), Counter()
        for p in plan:
            for b in range(p.bins):
                room[p.sequence + b] += p.each * p.length
        assert [sum(p.bins * p.each for p in plan if p.length == n) for n in range(101)] == counts.tolist()
        assert max(room.values(), default=0) <= 100
        assert len(room) <= 1.1 * (counts @ np.arange(101)) / 100 + 3


def test_shards_hold_every_row_and_differ_by_one(spark, docs, empty, tmp_path):
    path = f"{tmp_path}/shards"
    assert shard_shuffle.write_shards(docs, path, shards=3, bucket_bytes=20_000) == len(TEXTS) + 1
    rows = spark.read.parquet(path).collect()
    assert sorted((str(r.doc_id), str(r.text)) for r in rows) == sorted((str(r.doc_id), str(r.text)) for r in docs.collect())
    counts = Counter(r.shard for r in rows)
    assert max(counts.values()) - min(counts.values()) <= 1
    assert all(sorted(r.slot for r in rows if r.shard == s) == list(range(n)) for s, n in counts.items())
    assert shard_shuffle.write_shards(empty, f"{tmp_path}/none") == 0


def test_language_model_counts_and_normalisation(docs, empty):
    rows = neural_lm.score_texts(docs, F.col("doc_id") % 3 != 0).collect()
    tokens = {i: [*words(t), "\n"] for i, t in enumerate(TEXTS)}
    counts = Counter(w for i, own in tokens.items() if i % 3 for w in own)
    total = sum(counts.values())
    for row in rows:
        own = tokens.get(row.doc_id, [*words(LINE), "\n"])
        base = sum(log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in own)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(w in counts for w in own), total)
        assert row.base_score == pytest.approx(base) and row.score < 0
    assert neural_lm.score_texts(empty, F.lit(True)).count() == 0


def plain_log10_probabilities(model, vocabulary, counts, tokens):
    """log10 probability of every known word and each shape's unknown one after ``tokens``, word by word."""
    def softmax(scores):
        return np.exp(scores - scores.max()) / np.exp(scores - scores.max()).sum()

    def vector(word):
        code = neural_lm._hashes(pa.array([word]))[0]
        at = np.flatnonzero(vocabulary.hashes == code)
        return int(vocabulary.vectors[at[0]]) if len(at) else neural_lm.WORDS + int(code) % neural_lm.SHAPES

    before = [vocabulary.end] * neural_lm.CONTEXT + [vector(w) for w in tokens]
    state = np.append(sum(model.context[before[-1 - i]].astype(float) * model.scale[i] for i in range(neural_lm.CONTEXT)), 1)
    groups = softmax(model.group.astype(float) @ state)
    sharing = defaultdict(list)
    for word in counts:
        sharing[vector(word)].append(word)
    found = {}
    for number, group in enumerate(groups):
        vectors = np.flatnonzero(neural_lm.CLASS_OF == number)
        for v, p in zip(vectors.tolist(), group * softmax(model.word[vectors].astype(float) @ state) if len(vectors) > 1 else [group]):
            own = sharing[v]
            if v < neural_lm.WORDS:
                assert len(own) <= 1
                found.update({w: p for w in own})
            else:
                weights = {w: counts[w] - neural_lm.DISCOUNT for w in own} | {v: neural_lm.DISCOUNT * len(own) + 1}
                found.update({w: p * n / sum(weights.values()) for w, n in weights.items()})
    return found, vector


@pytest.mark.parametrize("joined", [False, True])
def test_language_model_equals_one_that_goes_word_by_word(spark, monkeypatch, joined):
    used, train_round = {}, neural_lm.train_round

    def recorded(encoded, model, vocabulary, number):
        used["model"] = train_round(encoded, model, vocabulary, number)
        return used["model"]

    def built(counts, frequencies):
        if "vocabulary" not in used:
            with monkeypatch.context() as patch:
                patch.setattr(neural_lm, "KNOWN", 1_000_000)
                used["vocabulary"] = build_vocabulary(counts, frequencies)[0]
        return build_vocabulary(counts, frequencies)

    build_vocabulary = neural_lm.build_vocabulary
    monkeypatch.setattr(neural_lm, "train_round", recorded)
    monkeypatch.setattr(neural_lm, "build_vocabulary", built)
    texts = [LINE, f"{LINE} seen once é", "", "the fox and the dog", "a new man jumps é é"]
    counts = Counter(w for text in texts[:4] for w in [*words(text), "\n"])
    if joined:  # words seen once are then looked up by a join
        monkeypatch.setattr(neural_lm, "KNOWN", sum(n > 1 for n in counts.values()))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    scores = {r.doc_id: r.score for r in neural_lm.score_texts(docs, F.col("doc_id") < 4).collect()}
    for number, text in enumerate(texts):
        score, own = 0, [*words(text), "\n"]
        for i, word in enumerate(own):
            each, vector = plain_log10_probabilities(used["model"], used["vocabulary"], counts, own[:i])
            assert sum(each.values()) == pytest.approx(1)
            score += log10(each[word] if word in counts else each[vector(word)])
        assert scores[number] == pytest.approx(score, rel=1e-4)


def test_training_step_equals_a_plain_one_in_little_memory(monkeypatch):
    monkeypatch.setattr(neural_lm, "NOISE", 1024)
    tokens = np.random.default_rng(1).integers(0, 300, 20_000).astype(np.int16)
    places = np.delete(np.arange(neural_lm.CONTEXT, len(tokens)), slice(50, 60))
    shares = np.bincount(tokens, minlength=neural_lm.VECTORS) / len(tokens)
    model, own = neural_lm.new_model(shares), tokens[places]
    tracemalloc.start()
    trained = neural_lm.train(model, [(tokens, places)], shares, seed=7)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 4 * len(places) * neural_lm.NOISE / 2  # never every target against every noise word at once

    def stepped(table, *changes):
        g = np.zeros(table.shape)
        for rows, change in changes:
            np.add.at(g, rows, change)
        return pytest.approx(table + 0.1 * g / np.sqrt(1 + g * g), abs=2e-4)

    rng, change = np.random.default_rng(7), 0
    before = np.stack([model.context[tokens[places - 1 - i]].astype(float) for i in range(neural_lm.CONTEXT)])
    state = np.column_stack([(before * model.scale[:, None]).sum(0), np.ones(len(places))])
    for table, found, share, y in ((model.word, trained.word, shares, own), (model.group, trained.group, np.bincount(neural_lm.CLASS_OF, shares), neural_lm.CLASS_OF[own])):
        noise = np.searchsorted(np.cumsum(share), rng.random(neural_lm.NOISE) * share.sum(), side="right")
        true = 1 / (1 + np.exp((state * table[y]).sum(1) - np.log(neural_lm.NOISE * share[y])))[:, None]
        false = 1 / (1 + np.exp(np.log(neural_lm.NOISE * share[noise]) - state @ table[noise].T))
        assert found == stepped(table, (y, true * state), (noise, -false.T @ state))
        change = change + true * table[y, :-1] - false @ table[noise, :-1]
    assert trained.context == stepped(model.context, *((tokens[places - 1 - i], change * model.scale[i]) for i in range(neural_lm.CONTEXT)))
    assert trained.scale == stepped(model.scale, (slice(None), (change * before).sum(1)))


@pytest.mark.parametrize("shift", [-300, 0, 300])
def test_probabilities_hold_for_very_high_and_low_scores(shift):
    model = neural_lm.new_model(np.full(neural_lm.VECTORS, 1 / neural_lm.VECTORS))
    tokens, places = np.arange(40, dtype=np.int16), np.arange(neural_lm.CONTEXT, 40)
    expected = neural_lm.log_probabilities(model, tokens, places)
    model.group[:, -1] += shift
    assert neural_lm.log_probabilities(model, tokens, places) == pytest.approx(expected, abs=1e-3)


@pytest.mark.parametrize("learn, score, label", [
    (toxicity.learn_toxicity, toxicity.score_toxicity, "toxic"), (pairwise_quality.learn_quality, pairwise_quality.score_quality, "quality")])
def test_classifiers_tell_unseen_texts_apart(spark, docs, empty, learn, score, label):
    rng = np.random.default_rng(3)
    rows = []
    for i in range(400):
        own = [f"w{n}" for n in rng.integers(0, 60, rng.integers(20, 90))]
        if i % 4 == 0:
            own[rng.integers(len(own))] = "bad!!"  # made up: marks the texts of the rarer class
            own[rng.integers(len(own))] = "bad!!"
        rows.append((i, " ".join(own), int(i % 4 == 0) if label == "toxic" else int(i % 4 != 0)))
    frame = spark.createDataFrame(rows, f"doc_id long, text string, {label} int")
    model = learn(frame, frame.select("doc_id", label), F.col("doc_id") < 300)
    found = score(frame.where("doc_id >= 300"), model).join(frame, "doc_id").collect()
    assert np.mean([r.predicted == r[label] for r in found]) >= 0.9
    assert all(0 <= r.score <= 1 for r in score(docs, model).collect()) and score(empty, model).count() == 0
    untaught = learn(docs, frame.select("doc_id", label).limit(0), F.lit(True))
    assert score(docs, untaught).count() == docs.count()


def test_segmentations_are_the_best_of_all(docs, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    segmenter = pieces.Segmenter(path)

    def every(text):
        if not text:
            yield 0.0
        for end in range(1, min(len(text), segmenter.longest) + 1):
            number, score = segmenter.pieces.get(text[:end], (-1, segmenter.unknown_score))
            if number >= 0 or end == 1:
                yield from (score + rest for rest in every(text[end:]))

    for text in ("an other", "the tion  of", "é\n", "aaa bbb", "xxxxxxxx"):
        best = list(segmenter.encode([text], 4))
        found = [score for _, _, score, _ in best]
        assert len({tuple(ids.tolist()) for _, _, _, ids in best}) == len(best)
        assert found == pytest.approx(sorted(every(segmenter.model.normalize(text)), reverse=True)[:4])
    texts = dict(docs.where("doc_id is not null").select("doc_id", "text").collect())
    for row in pieces.decode_texts(pieces.encode_texts(docs.where("doc_id is not null"), path), path).collect():
        assert row.text == (texts[row.doc_id] or "")
    assert pieces.encode_texts(empty, path).count() == 0


def test_training_predicts_every_token():
    texts = [np.arange(1, n + 1, dtype=np.int16).tobytes() for n in (1, 20, 700)]
    targets = np.concatenate([units[places] for units, places in neural_lm.training_batches(texts, 0, np.random.default_rng(0))])
    assert sorted(targets.tolist()) == sorted([1, *range(1, 21), *range(1, 701)])


def test_common_words_stay_whole_and_long_runs_take_no_time():
    segmenter = pieces.Segmenter(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    (_, _, _, ids), = segmenter.encode(["This document is the best"], 1)
    assert segmenter.model.id_to_piece(ids.tolist()) == ["▁This", "▁document", "▁is", "▁the", "▁best"]
    started = time.monotonic()
    assert len({tuple(ids.tolist()) for _, _, _, ids in segmenter.encode(["x" * 50_000], 3)}) == 3
    assert time.monotonic() - started < 5


def test_quality_ranking_is_the_best_over_all_pairs(spark):
    rng = np.random.default_rng(5)
    texts = ["".join(rng.choice(list("ab c,\n" if i % 3 else "abc d!"), 40)) for i in range(90)]
    frame = spark.createDataFrame([(i, t, int(i % 3 > 0)) for i, t in enumerate(texts)], "doc_id long, text string, quality int")
    ranker = pairwise_quality.learn_quality(frame, frame, F.lit(True))
    x, good = ranker.standard(pairwise_quality.features(pa.array(texts))), np.arange(90) % 3 > 0
    pairs = (x[good][:, None] - x[~good]).reshape(-1, x.shape[1])
    wrong = 1 / (1 + np.exp(pairs @ ranker.weights))
    assert np.abs(0.01 * ranker.weights - wrong @ pairs / len(pairs)).max() < 1e-3
    assert (x @ ranker.weights >= ranker.threshold - 1e-4).sum() == good.sum()
