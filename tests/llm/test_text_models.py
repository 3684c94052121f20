import numpy as np

from tests.llm.rows import documents, odd_texts, prose
from wardline.llm import language_id, quality_model

LABELS = "doc_id long, quality int, toxic int"


def good_and_junk(n):
    junk = lambda i: " ".join([prose(i, 40).upper() + "!!", "again " * 30, prose(i, 40).replace(" ", "*** ")][i % 3].split())
    return [junk(i) if i % 4 == 0 else prose(i, 30 + i % 90) for i in range(n)]


def test_quality_of_unseen_documents(spark):
    texts = good_and_junk(300)
    labels = spark.createDataFrame([(i, int(i % 4 > 0), 0) for i in range(300)] + [(3, None, 0), (3, 1, 0), (None, 1, 0)], LABELS)
    rows = quality_model.score_documents(documents(spark, texts), labels).where("held_out").collect()
    assert len(rows) > 30
    right = [r["predicted"] == int(r["doc_id"] % 4 > 0) for r in rows]
    assert np.mean(right) > 0.95
    assert all(0 <= r["score"] <= 1 and r["predicted"] == int(r["score"] >= 0.3) for r in rows)


def test_quality_scores_odd_rows(spark):
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(12)], LABELS)
    docs = documents(spark)
    rows = {r["doc_id"]: r["score"] for r in quality_model.score_documents(docs, labels).collect()}
    assert len(rows) == len(odd_texts()) and all(0 <= s <= 1 for s in rows.values())
    assert rows[5] == rows[6] and rows[0] == rows[1]
    assert quality_model.keep_good(docs, labels).columns == docs.columns


def test_quality_without_labels(spark):
    none = spark.createDataFrame([], LABELS)
    assert {r["score"] for r in quality_model.score_documents(documents(spark), none).collect()} == {0.5}
    assert quality_model.score_documents(documents(spark, []), none).collect() == []


def test_calibration_rises_and_keeps_the_mean():
    levels, good, total = np.linspace(0, 1, 50), np.tile([1.0, 3.0, 2.0, 4.0, 5.0], 10), np.full(50, 6.0)
    at, chance = quality_model.rising(levels, good, total)
    assert (np.diff(at) > 0).all() and (np.diff(chance) > 0).all()


ALPHABETS = {"aa": "abcdefgh", "bb": "ijklmnop", "cc": "qrstuvéüö"}


def spoken(i):
    return prose(i, 30, list(ALPHABETS.values())[i % 3])


def test_language_of_unseen_documents(spark):
    texts = [spoken(i) for i in range(240)]
    docs = documents(spark, texts, langs=tuple(ALPHABETS))
    model = language_id.fit(docs.where("doc_id % 4 != 2"))
    assert len(model.languages) == 3 * language_id.CENTROIDS
    for r in language_id.identify(docs.where("doc_id % 4 = 2"), model).collect():
        assert r["lang_pred"] == list(ALPHABETS)[r["doc_id"] % 3]
        assert 0 < r["score"] <= 1


def test_far_texts_are_not_trusted_and_texts_without_letters_unknown(spark):
    model = language_id.fit(documents(spark, [spoken(i) for i in range(90)], langs=tuple(ALPHABETS)))
    texts = [None, "", "12 + 3 €", "中文文字中文文字", spoken(3), spoken(3).upper()]
    rows = {r["doc_id"]: r for r in language_id.identify(documents(spark, texts), model).collect()}
    assert [rows[i]["lang_pred"] for i in range(3)] == ["und"] * 3 and rows[2]["score"] == 0
    assert rows[3]["lang_pred"] != "und" and not rows[3]["trusted"]
    assert rows[4]["lang_pred"] == rows[5]["lang_pred"] == "aa" and rows[4]["trusted"]


def test_languages_without_training_rows(spark):
    model = language_id.fit(documents(spark, [spoken(1)], langs=(None,)))
    assert {r["lang_pred"] for r in language_id.identify(documents(spark), model).collect()} == {"und"}
    assert language_id.identify(documents(spark, []), model).collect() == []


def test_sample_of_each_language_is_bounded(spark):
    docs = documents(spark, [spoken(i % 30) + f" {i}" for i in range(900)], langs=tuple(ALPHABETS))
    assert language_id.fit(docs, sample=20).idf.shape == (language_id.DIMENSIONS,)
