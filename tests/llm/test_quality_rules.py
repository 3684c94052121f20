import re
from collections import Counter

from tests.llm.rows import documents, odd_texts, prose, words
from wardline.llm import quality_rules


def counts(text):
    w, text = words(text), text or ""
    windows = [tuple(w[i:i + 8]) for i in range(len(w) - 7)]
    seen = Counter(windows)
    covered = {j for i, x in enumerate(windows) if seen[x] > 1 for j in range(i, i + 8)}
    lines = [x for x in text.split("\n") if words(x)]
    return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_counts_equal_a_plain_count(spark):
    texts = odd_texts() + ["a b c d e f g h " * 3, "q w e r t y u i o q w e r t y u i o p", "z " * 9, "k " * 8]
    rows = quality_rules.judge(documents(spark, texts)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        expected = counts(texts[r["doc_id"]])
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == expected
        assert r["base_failed"] == (expected[0] < 20 or 100 * expected[4] > 30 * expected[0])
        assert not (r["kept"] and r["base_failed"])


def test_limits_reject_junk_and_keep_prose(spark):
    good = [prose(i, 60 + i) for i in range(60)]
    junk = [" ".join(w + "***" for w in prose(i, 60).split()) for i in range(6)]
    docs = documents(spark, good + junk)
    kept = {r["doc_id"] for r in quality_rules.keep_good(docs).collect()}
    assert kept == set(range(60))
    assert quality_rules.keep_good(docs).columns == docs.columns


def test_limits_differ_between_sources(spark):
    # Tables full of bars are usual in source b and junk in source a.
    bars = lambda i: " | ".join(prose(i, 60).split())
    texts = [prose(i, 60) if i % 2 == 0 else bars(i) for i in range(600)] + [bars(1000)]
    docs = documents(spark, texts, langs=("en",), sources=("a", "b"))
    kept = {r["doc_id"] for r in quality_rules.judge(docs).where("kept").collect()}
    assert 600 not in kept and len(kept) == 600


def test_empty_table(spark):
    assert quality_rules.judge(documents(spark, [])).collect() == []
    assert quality_rules.keep_good(documents(spark, [])).collect() == []
