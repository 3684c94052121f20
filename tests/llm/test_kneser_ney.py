import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.rows import documents, lower, odd_texts, prose, words
from wardline.llm import kneser_ney
from wardline.llm.common import bucket, shared_folder


def tokens(text):
    return [*words(lower(text)), None]


def plain_model(training, cuts):
    """The same model with dictionaries: the chance of a word after the words before it."""
    order = len(cuts)
    counts = [Counter() for _ in range(order + 1)]
    for own in map(tokens, training):
        for i, text in enumerate([["", *own]] * len(own), 1):
            counts[order][tuple(text[max(i - order + 1, 0):i + 1])] += 1
    for length in range(order, 1, -1):
        # Those at the start of a text have nothing before them, so they keep their counts.
        for gram in [g for g in counts[length] if len(g) < length]:
            counts[length - 1][gram] += counts[length].pop(gram)
        for gram in counts[length]:
            counts[length - 1][gram[1:]] += 1
    after = [{} for _ in range(order + 1)]
    for length in range(1, order + 1):
        for gram, n in counts[length].items():
            after[length].setdefault(gram[:-1], []).append(n)
    cut = lambda length, n: cuts[length - 1][min(n, 3)]

    def chance(before, word):
        result = 1 / (len(counts[1]) + 1)
        for length in range(1, order + 1):
            context = tuple(before[len(before) - length + 1:])
            if len(before) >= length - 1 and (seen := after[length].get(context)):
                n = counts[length][(*context, word)]
                result = (max(n - cut(length, n), 0) + sum(cut(length, x) for x in seen) * result) / sum(seen)
        return result

    return chance, [word for word, in counts[1]]


@pytest.fixture(scope="module")
def small_texts():
    return [t and t[:400] for t in odd_texts()] + [prose(i % 7, 30) for i in range(40)]


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_scores_equal_a_plain_model(spark, small_texts, monkeypatch, order):
    monkeypatch.setattr(kneser_ney, "SHARD_TOKENS", 300)
    docs = documents(spark, small_texts)
    held_out = bucket(F.col("doc_id"), 10) == 0
    flags = {r["doc_id"]: r["h"] for r in docs.select("doc_id", held_out.alias("h")).collect()}
    training = [t for i, t in enumerate(small_texts) if not flags[i]]
    model = kneser_ney.fit(docs.where(~held_out), kneser_ney.local_path(shared_folder(spark, "model")), order)
    assert model.shards > 1
    counts = Counter(w for t in training for w in tokens(t))
    assert (model.total, model.words) == (sum(counts.values()), len(counts))
    chance, vocabulary = plain_model(training, model.cuts)
    for r in kneser_ney.score(docs, model).collect():
        own = tokens(small_texts[r["doc_id"]])
        base = sum(math.log10((counts[w] + 0.1) / (model.total + 0.1 * (model.words + 1))) for w in own)
        assert (r["n_tokens"], r["n_known"]) == (len(own), sum(counts[w] > 0 for w in own))
        assert r["base_score"] == pytest.approx(base)
        assert r["score"] == pytest.approx(sum(math.log10(chance(["", *own[:i]], w)) for i, w in enumerate(own)))
    # The chances of all words that may follow, an unknown one included, add up to one.
    some = tokens(training[-1])[:4]
    for context in [[""], ["neverseen"], ["", *some], some, *([w] for w in vocabulary[:5])]:
        assert sum(chance(context, w) for w in [*vocabulary, "unknown"]) == pytest.approx(1)


def test_a_frequent_context_is_spread_over_the_shards(spark):
    docs = documents(spark, [" ".join(f"often w{i}" for i in range(4000))])
    folder = kneser_ney.local_path(shared_folder(spark, "words"))
    kneser_ney.write_words(kneser_ney.counted_words(docs), folder, 8)
    sizes = [kneser_ney.unpacked(r["block"], 3).shape[1] for r in kneser_ney.counted(docs, 2, folder, 8).collect()]
    assert len(sizes) == 8 and max(sizes) < 1.5 * sum(sizes) / 8


def test_blocks_give_back_their_rows():
    rng = np.random.default_rng(1)
    values = np.array([np.sort(rng.integers(0, 1 << 40, 500)), rng.integers(-5, 1 << 60, 500)])
    assert (kneser_ney.unpacked(kneser_ney.packed(values), 2) == values).all()


def test_keys_that_differ_in_their_last_bits_only_are_sorted():
    keys = np.random.default_rng(2).permutation(np.append(np.arange(3000), np.arange(3000) << 40).astype(np.uint64))
    order, in_order = kneser_ney.ascending(keys)
    assert (in_order == np.sort(keys)).all() and (keys[order] == in_order).all()


def test_each_shard_is_asked_once_for_many_texts(monkeypatch):
    asked = []
    monkeypatch.setattr(kneser_ney, "mapped", lambda folder, name: asked.append(name))
    batch = pa.record_batch({"text": [f"a{i} b{i} c{i}" * 20000 for i in range(20)]})  # several chunks of bytes
    for words, _ in kneser_ney.in_chunks([batch], kneser_ney.SCORED_TOKENS):
        kneser_ney.known_words("model", 4, words)
    assert sorted(asked) == [f"words-{i}" for i in range(4)]


def test_held_out_texts_score_better_than_by_single_words(spark, small_dir):
    rows = kneser_ney.language_model_job(spark, small_dir).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert rows[0] > rows[1]


def test_no_training_texts(spark):
    docs = documents(spark, ["a b", None])
    rows = kneser_ney.score_documents(docs, F.lit(True)).collect()
    assert [(r["n_known"], r["score"], r["train_tokens"]) for r in rows] == [(0, 0.0, 0)] * 2
    assert kneser_ney.score_documents(documents(spark, []), F.lit(False)).collect() == []


def test_folders_that_workers_cannot_open_are_refused():
    with pytest.raises(ValueError):
        kneser_ney.local_path("store://bucket/models")
