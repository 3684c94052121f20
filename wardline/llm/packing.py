"""Packing of tokenised documents into training sequences of several lengths, almost without padding.

Long documents fill whole windows of the longest context size. What remains of them,
and the shorter documents, go to the smallest context size (tier) that holds them.
Each tier's windows are packed longest piece first, and their gaps filled from
shorter tiers; where nothing fits, a piece is cut to close the window exactly. At
the end of a partition the rest goes into windows of halving length. Windows of one
length, from all partitions, form step groups with equal numbers of tokens; only the
last group of a length may be short.

Each task packs its own rows, holding only a pool of pending pieces, and no text is
shuffled. The packed pieces are stored before the step groups are numbered, because
the numbers follow from how many windows each partition made.

Defined results: null texts count as empty and give the end id alone. Repeated rows
and null ids are packed like any others. Extra columns are ignored. An empty table
gives an empty result.
"""

from __future__ import annotations

import os
from bisect import bisect_right, insort
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.llm import byte_tokens
from wardline.llm.common import read, stored, tidy

TIERS = (256, 512, 1024)
#: Windows of fewer tokens are not worth having: a shorter rest becomes one padded window.
SHORTEST = 16
END_ID = 0
#: Pending tokens at which a task starts to build windows, and those it keeps to choose from.
POOL = 1 << 18
KEEP = 1 << 15
STEP_TOKENS = 1 << 16

PIECES = (
    "doc_id {key}, start long, length long, ids binary, doc_tokens long, "
    "sequence_id long, offset long, sequence_tokens long, step_id long"
)


class Packer:
    """Packs pieces (document, first token, length) into windows."""

    def __init__(self, tiers: tuple[int, ...] = TIERS):
        self.tiers = tiers
        self.pool: list[tuple[int, int, int]] = []  # length, document, start; sorted
        self.pending = 0
        self.windows: list[list[tuple[int, int, int]]] = []

    def add(self, document: int, tokens: int) -> None:
        longest = self.tiers[-1]
        for start in range(0, tokens - longest + 1, longest):
            self.windows.append([(document, start, longest)])
        if rest := tokens % longest:
            insort(self.pool, (rest, document, tokens - rest))
            self.pending += rest

    def window(self, size: int) -> None:
        """Fill one window of ``size`` tokens; the pool must hold as many."""
        pieces = []
        self.pending -= size
        while size:
            at = bisect_right(self.pool, (size, float("inf"))) - 1
            length, document, start = self.pool.pop(max(at, 0))
            used = min(length, size)
            if used < length:
                insort(self.pool, (length - used, document, start + used))
            pieces.append((document, start, used))
            size -= used
        self.windows.append(pieces)

    def pack(self, keep: int) -> None:
        """Build windows, longest pieces first, as long as ``keep`` tokens stay pending."""
        while self.pool:
            size = next(t for t in self.tiers if t >= self.pool[-1][0])
            if self.pending - size < keep:
                break
            self.window(size)

    def finish(self) -> None:
        self.pack(0)
        while self.pending >= SHORTEST:
            self.window(min(1 << (self.pending.bit_length() - 1), self.tiers[-1]))
        if self.pending:
            self.window(self.pending)

    def take(self) -> list[list[tuple[int, int, int]]]:
        done, self.windows = self.windows, []
        return done


def pack(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Pieces of all documents with their place in a sequence.

    ``ids`` holds the token ids as little-endian unsigned 32-bit numbers,
    ``doc_tokens`` the document's number of ids with the end id, ``sequence_tokens``
    the window's length and ``step_id`` the step group it belongs to.
    """

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_tokens.load(tokenizer)
        first_id = TaskContext.get().partitionId() << 36
        packer, made = Packer(), Counter()
        ids: dict[int, np.ndarray] = {}  # documents with pieces still to place
        keys: dict[int, object] = {}
        left: dict[int, int] = {}

        def written() -> pa.RecordBatch:
            rows = []
            for pieces in packer.take():
                size = sum(p[2] for p in pieces)
                length_class = max(size, SHORTEST)
                place_in_class = made[length_class]
                sequence = first_id + made["all"]
                made[length_class] += 1
                made["all"] += 1
                offset = 0
                for document, start, length in pieces:
                    own = ids[document]
                    rows.append((keys[document], start, length, own[start:start + length].tobytes(), len(own), sequence, offset, size, place_in_class))
                    offset += length
                    left[document] -= length
                    if not left[document]:
                        del ids[document], keys[document], left[document]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 9, types)], names)

        names, types = None, None
        count = 0
        for batch in batches:
            names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset", "sequence_tokens", "step_id"]
            types = [batch.schema.field("doc_id").type, pa.int64(), pa.int64(), pa.binary(), *[pa.int64()] * 5]
            for key, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                own = np.array([*encoder.encode(text.as_py() or "", allowed_special="all"), END_ID], np.dtype("<u4"))
                ids[count], keys[count], left[count] = own, key, len(own)
                packer.add(count, len(own))
                count += 1
                if packer.pending > POOL or len(packer.windows) > POOL // TIERS[-1]:
                    packer.pack(KEEP)
                    yield written()
        packer.finish()
        if names:
            yield written()

    frame = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    pieces = frame.mapInArrow(tidy(place), PIECES.format(key=docs.schema["doc_id"].dataType.simpleString()))
    return in_steps(stored(pieces, "packed-pieces"))


def in_steps(pieces: DataFrame) -> DataFrame:
    """``pieces`` with ``step_id`` turned from a window's place among those of its length and partition into its step group."""
    partition, size = F.shiftright("sequence_id", 36), F.greatest("sequence_tokens", F.lit(SHORTEST))
    made = pieces.groupBy(partition.alias("of_partition"), size.alias("of_size")).agg((F.max("step_id") + 1).alias("windows"))
    # One row per partition and length.
    earlier = Window.partitionBy("of_size").orderBy("of_partition").rowsBetween(Window.unboundedPreceding, -1)
    before = made.select("of_partition", "of_size", F.coalesce(F.sum("windows").over(earlier), F.lit(0)).alias("before"))
    a_step = F.greatest(F.floor(F.lit(STEP_TOKENS) / F.col("of_size")), F.lit(1))
    step = F.shiftleft("of_size", 40) + F.floor((F.col("before") + F.col("step_id")) / a_step)
    joined = pieces.join(F.broadcast(before), (partition == F.col("of_partition")) & (size == F.col("of_size")))
    return joined.withColumn("step_id", step).select(pieces.columns)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packing_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where every token of every document in ``documents`` lies, with a checksum of each piece's ids."""
    pieces = pack(read(spark, source_dir, "documents"), default_tokenizer())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset",
        "sequence_tokens", "step_id",
    )
