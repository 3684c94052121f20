import random
import struct

import numpy as np
import sentencepiece

from tests.llm.rows import documents, odd_texts, prose
from wardline.llm import sentence_pieces

TEXTS = ["Hello  world", " a\n\tb ", "  ", "<s> </s> <0x0A>", "日本語 テスト 😀😀", "-------- ====", " " * 37 + "a" + " " * 19, "aaa aaaa"]


def number(n):
    out = b""
    while n > 127:
        out, n = out + bytes([n & 127 | 128]), n >> 7
    return out + bytes([n])


def field(key, value):
    if isinstance(value, int):
        return number(key << 3) + number(value)
    if isinstance(value, float):
        return number(key << 3 | 5) + struct.pack("<f", value)
    return number(key << 3 | 2) + number(len(value)) + value


def unigram_model():
    """A small made-up unigram model with bytes for unknown characters."""
    draw = random.Random(2)
    pieces = [("<unk>", 0.0, 2), ("<s>", 0.0, 3), ("</s>", 0.0, 3), *((f"<0x{b:02X}>", 0.0, 6) for b in range(256))]
    parts = ["▁", *"abcdefghi", "▁a", "ab", "abc", "cd", "▁de", "efg", "hi", "▁hi", "ihg", "▁▁"]
    pieces += [(p, -draw.uniform(2, 9), 1) for p in parts]
    body = b"".join(field(1, field(1, p.encode()) + field(2, s) + field(3, k)) for p, s, k in pieces)
    trainer = field(3, 1) + field(4, len(pieces)) + field(35, 1)
    return body + field(2, trainer) + field(3, field(1, b"identity") + field(3, 1) + field(4, 0) + field(5, 1))


def test_bpe_model_agrees_with_the_original_library(spark):
    path = sentence_pieces.default_model()
    texts = odd_texts() + TEXTS + [prose(i, 40) for i in range(20)]
    rows = sentence_pieces.verify(documents(spark, texts), path).collect()
    assert len(rows) == len(texts) and all(r["parity"] and r["round_trip"] for r in rows)
    assert [r["n_tokens"] for r in rows if r["doc_id"] < 2] == [0, 0]
    original = sentencepiece.SentencePieceProcessor(model_file=path)
    assert all(r["ids"] == original.encode(texts[r["doc_id"]] or "") for r in rows)


def test_encoded_documents_decode_to_their_texts(spark):
    path = sentence_pieces.default_model()
    texts = odd_texts() + TEXTS
    back = sentence_pieces.decode(sentence_pieces.encode(documents(spark, texts), path), path).collect()
    assert {r["doc_id"]: r["text"] for r in back} == {i: t or "" for i, t in enumerate(texts)}


def test_unigram_model_agrees_with_the_original_library():
    content = unigram_model()
    original = sentencepiece.SentencePieceProcessor(model_proto=content)
    draw = random.Random(1)
    texts = ["".join(draw.choices("abcdefghi  é", k=draw.randint(1, 60))) for _ in range(200)]
    pieces = sentence_pieces.Pieces(content)
    ids = pieces.encode(texts)
    assert all(np.array_equal(a, b) for a, b in zip(ids, original.encode(texts)))
    assert pieces.decode(ids) == texts


def test_empty_table(spark):
    assert sentence_pieces.verify(documents(spark, []), sentence_pieces.default_model()).collect() == []
