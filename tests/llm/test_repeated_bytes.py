import random

import pyarrow as pa

from tests.llm import rows
from wardline.llm import repeated_bytes, vectors


def by_hand(texts, length):
    """What stays of each text, with the number of removed bytes and runs, from a set of all strings seen."""
    seen, out = set(), []
    for text in texts:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - length + 1):
            part = data[at:at + length]
            if part in seen:
                gone[at:at + length] = b"\1" * length
            seen.add(part)
        out.append((bytes(b for b, g in zip(data, gone) if not g), sum(gone), len([r for r in bytes(gone).split(b"\0") if r])))
    return out


def check(spark, texts, length=100):
    found = {r["doc_id"]: r for r in repeated_bytes.remove_repeats(rows.documents(spark, texts).repartition(5), length).collect()}
    assert len(found) == len(texts)
    for i, (kept, removed, runs) in enumerate(by_hand(texts, length)):
        row = found[i]
        assert (bytes(row["kept"]), row["n_bytes"], row["n_removed"], row["n_spans"]) == (kept, len((texts[i] or "").encode()), removed, runs), i


def passages():
    """Texts made up of shared passages, cut and edited at random places."""
    draw = random.Random(5)
    stock = [rows.prose(100 + i, 60) for i in range(6)]
    texts = []
    for i in range(60):
        parts = [rows.prose(i, draw.randint(1, 50))]
        for passage in draw.sample(stock, 2):
            low = draw.randint(0, 80)
            part = passage[low:low + draw.randint(60, 400)]
            if draw.random() < 0.5:
                at = draw.randrange(len(part))
                part = part[:at] + "é!" + part[at + 1:]
            parts += [part, rows.prose(1000 + i, draw.randint(0, 9))]
        texts.append(" ".join(parts))
    return texts + [texts[3], texts[3][:150], stock[0] * 3, "ab" * 300, "a" * 99, "a" * 100, "a" * 101, "a" * 400]


def test_equals_a_set_of_all_strings(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        check(spark, passages() + rows.odd_texts())
        check(spark, passages(), length=33)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_every_string_lies_in_one_piece(monkeypatch):
    monkeypatch.setattr(vectors, "CHUNK_BYTES", 300)
    monkeypatch.setattr(repeated_bytes, "CHUNK_BYTES", 300)
    texts = passages() + rows.odd_texts()
    found = [(r, s, data[p:p + 100].tobytes()) for data, places, row, start in repeated_bytes.pieces(pa.array(texts), 100)
             for p, r, s in zip(places, row.tolist(), start.tolist())]
    data = [(t or "").encode() for t in texts]
    assert found == [(r, s, d[s:s + 100]) for r, d in enumerate(data) for s in range(len(d) - 99)]


def test_repeated_and_null_ids(spark):
    one, two = rows.prose(1, 40), rows.prose(2, 40)
    data = [(None, one), (7, one), (7, one), (7, two), (9, two)]
    found = repeated_bytes.remove_repeats(spark.createDataFrame(data, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 99, r["n_removed"]) for r in found) == sorted(
        [(99, len(one)), (7, 0), (7, 0), (7, 0), (9, len(two))])


def test_empty_table(spark):
    assert repeated_bytes.remove_repeats(rows.documents(spark, [])).collect() == []
