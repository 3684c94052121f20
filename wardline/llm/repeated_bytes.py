"""Removal of byte strings that repeat an earlier one, by prefix doubling over sorted positions.

A byte goes when a string of ``length`` bytes around it also starts earlier: in a document
with a smaller id, or further up in the same one. As in the building of a suffix array,
positions are ranked by ever longer strings. A round sorts pairs of ranks, of a string and of
the one that follows it, gives equal pairs one rank and goes on with positions that are not
unique. Two facts keep the rounds small:

- A task holds whole texts, so it can name the first half, ``length / 2`` bytes, directly;
  rounds over shorter strings would only find the same. One doubling then reaches ``length``.
- Every string of ``length`` bytes has an anchor: of the halves inside it, the one with the
  smallest name. Neighbours share anchors, and equal strings have theirs at the same place. So
  the first round sorts only anchors (one in about 25 positions). If an anchor is unique, so
  are all strings around it. If all of what its strings cover was there before, they all
  repeat. Only where neither holds, at the edges of repeated passages, does the second round
  rank every position.

Repeats within one batch are settled there and the first of them alone is sorted on, so a
passage that very many documents share never gathers in one task.

Defined results: texts are taken as UTF-8 bytes, null ones as empty. Null ids come after all
others, and documents of one id are ordered by their texts' checksum. Rows that repeat both
id and text count as one document and get the same result. Extra columns are ignored. An
empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.common import read, stored
from wardline.llm.vectors import CHUNK_BYTES, Names, chunks, mix

#: A string's start and its document's checksum in one number, in this order: checksum, start.
START_BITS = 31
LAST_ID = np.iinfo(np.int64).max

#: ``count`` strings from ``at`` on. ``first`` and ``second`` are the ranks to sort by. ``known``: an earlier copy was found.
RANKED = "doc_id long, at long, count int, first long, second long, known boolean"
FOUND = ["doc_id", "at", "count", "known"]


def pieces(column: pa.Array, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of text of about ``CHUNK_BYTES``: their bytes, and for every string of ``length`` bytes its place, row and start in the text.

    Long texts are cut into overlapping pieces, so that each string lies in exactly one.
    """
    for low, high, texts in chunks(column):
        if high - low == 1:
            for at in range(0, max(len(texts.data) - length + 1, 0), CHUNK_BYTES):
                data = texts.data[at:at + CHUNK_BYTES + length - 1]
                places = np.arange(len(data) - length + 1)
                yield data, places, np.full(len(places), low), places + at
            continue
        places = np.arange(max(len(texts.data) - length + 1, 0))
        row = np.repeat(np.arange(len(texts)), np.diff(texts.offsets))[:len(places)]
        whole = places + length <= texts.offsets[row + 1]
        places, row = places[whole], row[whole]
        yield texts.data, places, row + low, places - texts.offsets[row]


def anchors(names: np.ndarray, width: int) -> np.ndarray:
    """For every place, which of the ``width`` names from there on is the smallest, the first of a tie."""
    least = names & np.uint64(0xFFFFFFFF00000000) | np.arange(len(names), dtype=np.uint64)
    span = 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < width:
        least = np.minimum(least[:span - width], least[width - span:])
    return (least & np.uint64(0xFFFFFFFF)).astype(np.int64)


def compared(first: np.ndarray, second: np.ndarray, doc_id: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For sorted rows: the row at which each pair of ranks begins, and whether a row repeats that one from another place."""
    begins = np.ones(len(first), bool)
    begins[1:] = (first[1:] != first[:-1]) | (second[1:] != second[:-1])
    begin = np.maximum.accumulate(np.where(begins, np.arange(len(first)), 0))
    return begin, (doc_id != doc_id[begin]) | (at != at[begin])


def ids(batch: pa.RecordBatch) -> np.ndarray:
    return np.asarray(pc.fill_null(batch.column("doc_id"), LAST_ID))


def ranked(batch: pa.RecordBatch, rows: np.ndarray, starts: np.ndarray, counts: np.ndarray, first: np.ndarray, second: np.ndarray) -> pa.RecordBatch:
    """Rows to sort, repeats among them marked as known; these need no common place and are spread by their position."""
    at = np.asarray(batch.column("checksum"))[rows] << START_BITS | starts
    doc_id = ids(batch)[rows]
    order = np.lexsort((at, doc_id, second, first))
    known = np.zeros(len(order), bool)
    known[order] = compared(first[order], second[order], doc_id[order], at[order])[1]
    first = np.where(known, mix(at.astype(np.uint64)), first)
    return pa.RecordBatch.from_arrays([
        batch.column("doc_id").take(pa.array(rows)), pa.array(at), pa.array(counts.astype(np.int32)),
        pa.array(first.view(np.int64)), pa.array(second.view(np.int64)), pa.array(known),
    ], ["doc_id", "at", "count", "first", "second", "known"])


def anchor_ranks(length: int):
    """The first round's rows: an anchor's name and that of all that its strings cover."""
    half = length // 2

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for data, places, rows, starts in pieces(batch.column("text"), length):
                if not len(places):
                    continue
                names = Names(data)
                halves = names.each(half)
                anchor = anchors(halves, length - half + 1)[places]
                begin = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (rows[1:] != rows[:-1])]))
                counts = np.diff(np.append(begin, len(places)))
                anchor, low = anchor[begin], places[begin]
                extent = ((anchor - low) << 32 | counts).astype(np.uint64)
                covered = mix(names.of(low, low + counts - 1 + length) ^ mix(extent))
                found.append((rows[begin], starts[begin], counts, halves[anchor], covered))
            if found:
                yield ranked(batch, *(np.concatenate(c) for c in zip(*found)))

    return rank


def string_ranks(length: int):
    """The second round's rows: the names of both halves of every string that is still open."""
    half = length // 2

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ranges = batch.column("ranges")
            owner = np.repeat(np.arange(len(batch)), np.diff(np.asarray(ranges.offsets)))
            start, count = (np.asarray(ranges.flatten().field(f)).astype(np.int64) for f in ("start", "count"))
            found = []
            for data, places, rows, starts in pieces(batch.column("text"), length):
                if not len(places):
                    continue
                # Strings of one piece are numbered by row and start; so are the open ranges.
                key, low = rows << START_BITS | starts, owner << START_BITS | start
                change = np.zeros(len(key) + 1, np.int64)
                np.add.at(change, np.searchsorted(key, low), 1)
                np.add.at(change, np.searchsorted(key, low + count), -1)
                wanted = np.cumsum(change[:-1]) > 0
                places, rows, starts = places[wanted], rows[wanted], starts[wanted]
                names = Names(data)
                found.append((rows, starts, np.ones(len(rows), np.int64), names.of(places, places + half), names.of(places + half, places + length)))
            if found:
                yield ranked(batch, *(np.concatenate(c) for c in zip(*found)))

    return rank


def reranked(pairs: DataFrame, go_on: bool) -> DataFrame:
    """Sort the pairs of ranks; return those that repeat an earlier one (``known``) and, to ``go_on``, those that share only the first rank."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None  # the row to compare the next ones with, and whether it still waits for its verdict
        for batch in batches:
            done = batch.filter(batch.column("known"))
            batch = batch.filter(pc.invert(batch.column("known")))
            if len(done):
                yield done.select(FOUND)
            if not len(batch):
                continue
            new = np.ones(len(batch), bool)
            if before is not None:
                row, waiting = before
                new = np.concatenate([[waiting], new])
                batch = pa.Table.from_batches([row, batch]).combine_chunks().to_batches()[0]
            first = np.asarray(batch.column("first"))
            begin, known = compared(first, *(np.asarray(c) for c in (batch.column("second"), ids(batch), batch.column("at"))))
            group = np.cumsum(np.concatenate([[0], first[1:] != first[:-1]]))
            several = np.bincount(group, begin == np.arange(len(begin))) > 1
            if before is not None and not waiting:
                several[0] = True
            out = known | (several[group] & new) if go_on else known
            # Of the last group, only the row to compare with is carried over. It waits if its first rank is still its own.
            at = begin[-1]
            before = batch.slice(at, 1), bool(go_on and not several[group[-1]] and new[at])
            found = [*batch.select(FOUND[:-1]).columns, pa.array(known)]
            yield pa.RecordBatch.from_arrays(found, FOUND).filter(pa.array(out))

    together = pairs.repartition("first").sortWithinPartitions("first", "second", F.asc_nulls_last("doc_id"), "at")
    return together.mapInArrow(judge, "doc_id long, at long, count int, known boolean")


def by_document(found: DataFrame) -> DataFrame:
    """The ranges of strings found in each document."""
    start = F.col("at").bitwiseAND((1 << START_BITS) - 1).cast("int").alias("start")
    return found.groupBy(F.col("doc_id").alias("of"), F.shiftright("at", START_BITS).alias("of_checksum")).agg(
        F.collect_list(F.struct(start, "count")).alias("ranges")
    )


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """``doc_id``, ``kept`` (the bytes that stay), ``n_bytes``, ``n_removed`` and ``n_spans`` (removed runs) of every document."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.crc32(text.cast("binary")).alias("checksum"), text.alias("text"))
    halves = stored(reranked(texts.mapInArrow(anchor_ranks(length), RANKED), go_on=True), "ranked-anchors")
    same = F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("checksum") == F.col("of_checksum"))
    still_open = texts.join(by_document(halves.where("not known")), same).select("doc_id", "checksum", "text", "ranges")
    strings = reranked(still_open.mapInArrow(string_ranks(length), RANKED), go_on=False)
    repeats = by_document(halves.where("known").union(strings))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for content, ranges in zip(batch.column("text"), batch.column("ranges")):
                data = np.frombuffer(content.as_buffer(), np.uint8)
                change = np.zeros(len(data) + 1, np.int64)
                if ranges.is_valid:
                    start, count = (np.asarray(ranges.values.field(f)) for f in ("start", "count"))
                    np.add.at(change, start, 1)
                    np.add.at(change, start + count - 1 + length, -1)
                gone = np.cumsum(change[:-1]) > 0
                runs = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                rows.append((data[~gone].tobytes(), len(data), int(gone.sum()), runs))
            kinds = (pa.binary(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(zip(*rows) if rows else [()] * 4, kinds))],
                ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    judged = texts.join(repeats, same, "left").select("doc_id", "text", "ranges")
    return judged.mapInArrow(cut, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")


def repeated_bytes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """What stays of every document in ``documents`` once strings of 100 bytes that repeat earlier ones are gone."""
    found = remove_repeats(read(spark, source_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
