import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.rows import documents, odd_texts, prose
from wardline.llm import byte_tokens, packing


@pytest.fixture(scope="module")
def texts():
    return odd_texts() + [prose(i, 5 + i * 3) for i in range(120)] + [None, "repeated", "repeated", "one<|endoftext|>two"]


def test_ids_equal_the_tokenizers_library(texts):
    path = packing.default_tokenizer()
    library = Tokenizer.from_file(path)
    for text in [*(t or "" for t in texts), "a <|endoftext|> b", "<|endoftext|><|endoftext|> I'll   go\n\n 12345 £ 中文 👩‍🚀"]:
        assert byte_tokens.load(path).encode(text, allowed_special="all") == library.encode(text, add_special_tokens=False).ids


def test_every_token_lies_in_one_place(spark, texts):
    rows = packing.pack(documents(spark, texts), packing.default_tokenizer()).collect()
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append(r)
    for i, text in enumerate(texts):
        own = sorted(pieces[i], key=lambda r: r["start"])
        ids = np.concatenate([np.frombuffer(r["ids"], "<u4") for r in own])
        assert ids.tolist() == [*library.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
        assert [r["start"] for r in own] == np.cumsum([0, *(r["length"] for r in own[:-1])]).tolist()
        assert {r["doc_tokens"] for r in own} == {len(ids)}
    padding = 0
    for own in sequences.values():
        own.sort(key=lambda r: r["offset"])
        size = sum(r["length"] for r in own)
        assert [r["offset"] for r in own] == np.cumsum([0, *(r["length"] for r in own[:-1])]).tolist()
        assert size <= 1024 and {r["sequence_tokens"] for r in own} == {size}
        padding += 0 if size & (size - 1) == 0 else 1024 - size
    assert padding <= 1024 * documents(spark, texts).rdd.getNumPartitions()


def test_step_groups_fill_across_partitions(spark, texts, monkeypatch):
    monkeypatch.setattr(packing, "STEP_TOKENS", 4096)
    docs = documents(spark, texts * 3).repartition(7)
    windows = packing.pack(docs, packing.default_tokenizer()).select("sequence_id", "sequence_tokens", "step_id").distinct().collect()
    steps = defaultdict(list)
    for w in windows:
        steps[w["step_id"]].append(max(w["sequence_tokens"], packing.SHORTEST))
    short = [sizes[0] for sizes in steps.values() if sum(sizes) != 4096]
    assert all(len(set(sizes)) == 1 for sizes in steps.values())
    assert len(short) == len(set(short)) and len(short) < len(steps)


def test_short_documents_stay_whole_in_short_windows():
    packer = packing.Packer()
    for i in range(40):
        packer.add(i, 128)
    packer.finish()
    windows = packer.take()
    assert all(len(w) == 2 and sum(p[2] for p in w) == 256 for w in windows) and len(windows) == 20


def test_gaps_of_long_windows_take_shorter_documents():
    packer = packing.Packer()
    for i, size in enumerate([1000, 24, 700, 300, 24]):
        packer.add(i, size)
    packer.finish()
    assert packer.take() == [[(0, 0, 1000), (4, 0, 24)], [(2, 0, 700), (3, 0, 300), (1, 0, 24)]]


def test_empty_table(spark):
    assert packing.pack(documents(spark, []), packing.default_tokenizer()).collect() == []
