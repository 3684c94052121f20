import random

import numpy as np
import pyarrow as pa

from tests.llm.rows import documents, lower, odd_texts, prose, words
from tests.llm.test_components import expected
from wardline.llm import jaccard_join, vectors


def shingles(text):
    w = words(lower(text))
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def links(sets):
    ids = [i for i, s in enumerate(sets) if s]
    return [(i, j) for i in ids for j in ids if i < j and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])]


def varied(base, changes, seed):
    draw, w = random.Random(seed), base.split()
    for _ in range(changes):
        w[draw.randrange(len(w))] = f"new{draw.randrange(10**6)}"
    return " ".join(w)


def corpus():
    texts = odd_texts() + ["one", "ONE", "a b c d e", "a b c d e f", "A b C d e f g"]
    passage = prose(99, 60)
    for i, size in enumerate((6, 9, 20, 40, 90, 200, 400)):
        base = prose(200 + i, size)
        texts += [varied(base, max(1, size * k // 60), k) for k in range(5)] + [base, base + " " + prose(300 + i, size // 8 + 1)]
    texts += [passage + "\n" + prose(400 + i, 10 + 3 * i) for i in range(30)]
    return texts


def test_groups_equal_all_pairs_compared(spark):
    texts = corpus()
    sets = [shingles(t) for t in texts]
    groups = expected(links(sets))
    rows = jaccard_join.near_duplicates(documents(spark, texts)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert r["n_shingles"] == len(sets[r["doc_id"]])
        assert r["component_id"] == groups.get(r["doc_id"], r["doc_id"]), texts[r["doc_id"]]


def test_similar_sets_share_an_index_key():
    # Sets at the very limit of similarity, of many sizes, also where subsets of segments are small.
    draw = np.random.default_rng(5)
    for size in [*range(1, 60), 100, 333, 1000, 2500]:
        for larger in {size, size + size // 6, size * 4 // 3}:
            common = -(-75 * (size + larger) // 175)
            pool = draw.integers(1, 2**63, size + larger, dtype=np.uint64)
            sets = object.__new__(jaccard_join.ShingleSets)
            parts = [np.sort(pool[:size]), np.sort(np.concatenate([pool[:common], pool[size:size + larger - common]]))]
            sets.elements, sets.sizes = np.concatenate(parts), np.array([size, larger])
            sets.owner, sets.bounds = np.repeat([0, 1], sets.sizes), np.array([0, size, size + larger])
            keys, doc = sets.keys(np.ones(2, bool))
            assert set(keys[doc == 0]) & set(keys[doc == 1]), (size, larger)


def test_comparison_in_blocks_finds_the_same(spark, monkeypatch):
    # Unlike centres in one group: every variant differs from the centre by more than from its neighbours.
    monkeypatch.setattr(jaccard_join, "BLOCK", 4)
    w = prose(7, 120).split()
    texts = [" ".join(w[i:i + 60]) for i in range(0, 60, 4)] + [prose(8, 40)]
    groups = expected(links([shingles(t) for t in texts]))
    rows = jaccard_join.near_duplicates(documents(spark, texts)).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == {i: groups.get(i, i) for i in range(len(texts))}


def test_one_document_of_each_group_stays(spark):
    docs = documents(spark, ["a b c d e f", "x y z", "A b c d e f", None, "", "x y z"])
    kept = jaccard_join.keep_one_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 1, 3, 4]


def test_one_row_stays_of_each_group_whatever_the_ids(spark):
    one, near, other, lone = "a b c d e f g h i j k l", "a b c d e f g h i j k l m", "other words entirely", "no id at all"
    rows = [(4, one), (5, one), (5, other), (None, near), (None, one), (7, other), (8, "x y z"), (8, "x y z"), (None, lone), (None, lone),
            (None, lone + " one two three four five six seven eight"), (None, lone + " one two three four five six seven eight nine"), (9, None), (9, None)]
    kept = jaccard_join.keep_one_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    long = [r for r in kept if r["text"] and r["text"].startswith(lone + " one")]
    assert len(long) == 1
    assert sorted((str(r["doc_id"]), str(r["text"])) for r in kept if r not in long) == [
        ("4", one), ("5", other), ("8", "x y z"), ("9", "None"), ("9", "None"), ("None", lone)]


def test_null_and_repeated_ids(spark):
    rows = [(None, "a b c d e f"), (5, "a b c d e f"), (5, "a b c d e f"), (4, "a b c d e f"), (5, "other words entirely")]
    found = jaccard_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r["doc_id"]), r["n_shingles"], str(r["component_id"])) for r in found) == [
        ("4", 2, "4"), ("5", 1, "5"), ("5", 2, "4"), ("5", 2, "4"), ("None", 2, "None")]


def test_empty_table(spark):
    assert jaccard_join.near_duplicates(documents(spark, [])).collect() == []


def test_word_hashes_do_not_depend_on_place():
    (_, _, texts), = vectors.chunks(pa.array(["Some word", None, "  word\tsome", "", "word"]))
    hashes, lengths, bounds = texts.words()
    assert bounds.tolist() == [0, 2, 2, 4, 4, 5]
    assert hashes[0] == hashes[3] and hashes[1] == hashes[2] == hashes[4] != hashes[0]
    assert lengths.tolist() == [4, 4, 4, 4, 4]


def test_kept_rows_may_have_any_column_names(spark):
    text = prose(3, 50)
    data = [(1, text, 5, "a", 1, 2), (2, text, 6, "b", 3, 4), (2, text, 6, "b", 3, 4), (3, prose(4, 50), 7, "c", 5, 6)]
    docs = spark.createDataFrame(data, "doc_id long, text string, other_id int, other_key string, whole int, id int")
    kept = jaccard_join.keep_one_each(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == [data[0], data[3]]
    assert jaccard_join.keep_one_each(docs.limit(0)).collect() == []


def test_documents_that_share_a_passage_leave_its_keys(spark, monkeypatch):
    # A passage in unlike documents, some with near copies: the copies are found, the rest does not meet.
    monkeypatch.setattr(jaccard_join, "CROWD", 3)
    passage = prose(5, 30)
    texts = [f"{prose(600 + i, 150 + 5 * i)} {passage}" for i in range(25)]
    texts += [varied(t, 2, 1) for t in texts[::3]] + [varied(passage, 1, i) for i in range(6)] + corpus()
    sets = [shingles(t) for t in texts]
    groups = expected(links(sets))
    found = jaccard_join.near_duplicates(documents(spark, texts)).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == {i: groups.get(i, i) for i in range(len(texts))}
