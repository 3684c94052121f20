"""SentencePiece encoding and decoding through the tokenizers library.

The model file is read directly: its pieces with scores, its normaliser settings and
its kind of model. From them an equal tokenizer is built: unigram scores as they are,
or for a BPE model the merges that the scores imply, with bytes standing in for
characters without a piece, and the marker for spaces. Batches are encoded and
decoded by the library's threads.

No piece reaches over the start of a new word, so each batch encodes its distinct
words once and joins their ids. Where a model has pieces that do, whole texts are
encoded.

Defined results: null texts count as empty and have no ids. A text that holds the
marker character itself decodes with a space in its place, as the format has it.
Repeated rows are encoded alike, extra columns are ignored, and an empty table gives
an empty result.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, decoders, models, normalizers

from wardline.llm.common import read

MARK = "▁"
#: Numbers by which the model file tells kinds of pieces and of models apart.
UNKNOWN, BYTE = 2, 6
UNIGRAM, BPE = 1, 2
#: Characters of text encoded at once.
CHUNK_CHARACTERS = 4 << 20
#: Words whose ids a task remembers before it starts anew.
KNOWN_WORDS = 300_000


def fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and values of a protobuf message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        tag = number()
        kind = tag & 7
        if kind == 0:
            yield tag >> 3, number()
        else:
            size = number() if kind == 2 else {1: 8, 5: 4}[kind]
            yield tag >> 3, message[at:at + size]
            at += size


class Pieces:
    """A SentencePiece model file as a tokenizer of the tokenizers library."""

    def __init__(self, content: bytes):
        parts = list(fields(content))
        pieces = [dict(fields(v)) for k, v in parts if k == 1]
        trainer, normaliser = (dict(f for k, v in parts if k == n for f in fields(v)) for n in (2, 3))
        names = [p[1].decode() for p in pieces]
        scores = [struct.unpack("<f", p[2])[0] if 2 in p else 0.0 for p in pieces]
        kinds = [p.get(3, 1) for p in pieces]
        unknown = kinds.index(UNKNOWN)
        bytes_stand_in = BYTE in kinds
        if trainer.get(3, UNIGRAM) == UNIGRAM:
            model = models.Unigram(list(zip(names, scores)), unknown, bytes_stand_in)
        elif trainer[3] == BPE:
            ids = {n: i for i, n in enumerate(names)}
            usual = sorted((i for i, k in enumerate(kinds) if k == 1), key=lambda i: (-scores[i], i))
            merges = [
                (names[i][:cut], names[i][cut:]) for i in usual for cut in range(1, len(names[i]))
                if names[i][:cut] in ids and names[i][cut:] in ids
            ]
            model = models.BPE(ids, merges, unk_token=names[unknown], fuse_unk=True, byte_fallback=bytes_stand_in)
        else:
            raise ValueError("only unigram and BPE models are supported")

        self.tokenizer = Tokenizer(model)
        self.prefix = " " if normaliser.get(3, 1) else ""
        strip = [decoders.Strip(" ", 1, 0)] if self.prefix else []
        self.tokenizer.decoder = decoders.Sequence([decoders.Replace(MARK, " "), decoders.ByteFallback(), decoders.Fuse(), *strip])
        #: What each piece stands for in a text.
        self.spelled = [bytes([int(n[3:5], 16)]) if k == BYTE else n.replace(MARK, " ").encode() for n, k in zip(names, kinds)]
        table = normaliser.get(2, b"")
        tidy = [normalizers.Precompiled(table)] if table else []
        if normaliser.get(4, 1):  # extra spaces go
            tidy += [normalizers.Replace(Regex(" +"), " "), normalizers.Replace(Regex("^ | $"), "")]
        self.tidy = normalizers.Sequence(tidy) if tidy else None
        within_words = not any(MARK in n.lstrip(MARK) for n in names)
        self.known: dict[str, list[int]] = {}
        self.words = re.compile(" *[^ ]+| +" if within_words else r"(?s:.+)")

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        texts = [self.tidy.normalize_str(t) if self.tidy else t for t in texts]
        cut = [self.words.findall(self.prefix + t.replace(MARK, " ")) if t else [] for t in texts]
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        new = list(set().union(*cut).difference(self.known))
        marked = [word.replace(" ", MARK) for word in new]
        self.known.update(zip(new, (e.ids for e in self.tokenizer.encode_batch_fast(marked, add_special_tokens=False))))
        ids_of = self.known.__getitem__
        return [np.fromiter(chain.from_iterable(map(ids_of, words)), np.int32) for words in cut]

    def decode(self, ids: list[np.ndarray]) -> list[str]:
        """The text of each list of ids; only where bytes form no valid text does the library decide how it reads."""
        texts = []
        for own in ids:
            spelled = b"".join(map(self.spelled.__getitem__, own.tolist()))
            try:
                text = spelled.decode()
                texts.append(text[1:] if self.prefix and text.startswith(" ") else text)
            except UnicodeDecodeError:
                texts.append(self.tokenizer.decode(own.tolist(), skip_special_tokens=False))
        return texts


@lru_cache(maxsize=2)
def load(path: str) -> Pieces:
    os.environ["TOKENIZERS_PARALLELISM"] = "true"
    with open(path, "rb") as file:
        return Pieces(file.read())


@lru_cache(maxsize=2)
def original(path: str) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_file=path)


def runs(texts: list[str]) -> Iterator[slice]:
    """Cut a batch into runs of about ``CHUNK_CHARACTERS``."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= CHUNK_CHARACTERS or i == len(texts) - 1:
            yield slice(start, i + 1)
            start, size = i + 1, 0


def encode(docs: DataFrame, model: str) -> DataFrame:
    """``doc_id`` and ``ids`` (array of int) of every row, by the model file at ``model``."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            for run in runs(texts):
                ids = pa.array(load(model).encode(texts[run]), pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[run], ids], ["doc_id", "ids"])

    return _mapped(docs, work, "ids array<int>")


def decode(encoded: DataFrame, model: str) -> DataFrame:
    """``doc_id`` and ``text`` of rows of ``doc_id`` and ``ids``."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [np.array(i or [], np.int32) for i in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(load(model).decode(ids), pa.string())], ["doc_id", "text"])

    key = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(work, f"doc_id {key}, text string")


def verify(docs: DataFrame, model: str) -> DataFrame:
    """Encode and decode every text: its ids with their number and checksum, whether it comes back, and whether the original library agrees."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            for run in runs(texts):
                own = texts[run]
                ids = load(model).encode(own)
                back = load(model).decode(ids)
                expected = original(model).encode(own, num_threads=1)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id")[run], pa.array(ids, pa.list_(pa.int32())), pa.array([len(i) for i in ids], pa.int64()),
                    pa.array([zlib.crc32(i.astype("<u4").tobytes()) for i in ids], pa.int64()),
                    pa.array([b == t.replace(MARK, " ") for b, t in zip(back, own)], pa.bool_()),
                    pa.array([np.array_equal(i, e) for i, e in zip(ids, expected)], pa.bool_()),
                ], ["doc_id", "ids", "n_tokens", "ids_crc32", "round_trip", "parity"])

    return _mapped(docs, work, "ids array<int>, n_tokens long, ids_crc32 long, round_trip boolean, parity boolean")


def _mapped(docs: DataFrame, work, columns: str) -> DataFrame:
    frame = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return frame.mapInArrow(work, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {columns}")


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def sentence_pieces_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ids, round trip and parity of every document in ``documents``."""
    return verify(read(spark, source_dir, "documents"), default_model())
