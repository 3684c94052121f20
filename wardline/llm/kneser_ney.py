"""Language-model scores from an interpolated modified Kneser-Ney n-gram model counted over the corpus.

Tasks count n-grams in large chunks before the shuffle. The counts are dealt to
shards by the whole n-gram, so that a frequent word or context is spread over all of
them, and travel as compressed blocks. Each shard is merged by one task, which writes
it as sorted arrays to a folder that all workers share and hands on its part of the
counts of the n-grams one word shorter, down to single words. Scoring tasks map these
files into memory and look up only what their texts need, so neither the driver nor a
worker ever holds the model.

Words are told apart by 64-bit hashes and then numbered, frequent ones first, since
small numbers compress well. N-grams are told apart by 48 bits of a hash within their
shard. Tokens are lower-cased words and one end per text; a text starts in a context
of its own.

Defined results: null texts count as empty and consist of the end alone. Repeated
rows count as often as they occur and score alike. Rows with a null id are scored
and belong to the training side that the empty id does. Extra columns are ignored.
Without training texts every score is the uniform one over an empty vocabulary, 0.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm import vectors
from wardline.llm.common import bucket, read, release_memory, shared_folder, stored, tidy

#: Hash of the end of a text.
END = np.uint64(0xE7D5C3B1A9F80716)
#: Numbers of words that the training texts lack, of the start of a text, and of the first word.
UNKNOWN, START, FIRST = 0, 1, 2
#: Words of the longest n-grams.
ORDER = 3
#: Tokens that a task counts before it hands them on, and training tokens of one shard.
CHUNK_TOKENS = 1 << 21
SHARD_TOKENS = 1 << 21
#: Tokens that are scored at once: every shard is asked once for all of them.
SCORED_TOKENS = 1 << 20
#: Counted words handed on at once.
ROWS = 1 << 16
#: Leading bits of an n-gram's hash that the model has an index for; the next 32 are stored.
INDEX_BITS = 16
ADDED = 0.1
#: An n-gram's count; as a context, the sum of what follows it and how many of that have counts of 1, 2 and 3 or more.
COUNTS = ("n", "total", "once", "twice", "more")
BLOCKS = "shard int, block binary"


def tokens(texts: vectors.Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens of the texts in order, an end after each text, and where each text begins."""
    words, _, at = texts.words()
    bounds = at + np.arange(len(at))
    out = np.empty(len(words) + len(texts), np.uint64)
    last = np.zeros(len(out), bool)
    last[bounds[1:] - 1] = True
    out[last], out[~last] = END, words
    return out, bounds


def grams(words: np.ndarray, bounds: np.ndarray, order: int) -> list[np.ndarray]:
    """The n-gram that ends at each token, as one array per place."""
    place = np.arange(len(words)) - np.repeat(bounds[:-1], np.diff(bounds))
    columns = [words]
    for back in range(1, order):
        before = np.full_like(words, START)
        before[back:] = np.where(place[back:] >= back, words[:-back], START)
        columns.insert(0, before)
    return columns


def key_of(gram: list[np.ndarray], size: int) -> np.ndarray:
    """One hash for each of ``size`` rows of numbers."""
    key = np.zeros(size, np.uint64)
    for word in gram:
        key = vectors.mix(key + word.astype(np.uint64))
    return key


def shard_of(keys: np.ndarray, shards: int) -> np.ndarray:
    """As ``pmod`` of the signed hash in Spark."""
    return keys.view(np.int64) % shards


def ascending(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts 64-bit ``keys``, and the sorted keys.

    Leading bits with the row number behind them sort faster than ``argsort`` does.
    Rows that differ further back only are put right afterwards.
    """
    behind = np.uint64((1 << len(keys).bit_length()) - 1)
    order = (np.sort(keys & ~behind | np.arange(len(keys), dtype=np.uint64)) & behind).astype(np.int64)
    keys = keys[order]
    if (keys[1:] < keys[:-1]).any():
        late = np.argsort(keys, kind="stable")  # fast on rows that are nearly in order
        order, keys = order[late], keys[late]
    return order, keys


def summed(gram: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """Keys of the distinct n-grams in order, these n-grams, and the sums of their counts."""
    order, keys = ascending(key_of(gram, len(counts[0])))
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[starts], [g[order[starts]] for g in gram], [smallest(np.add.reduceat(c[order], starts, dtype=np.int64)) for c in counts]


def packed(values: np.ndarray) -> bytes:
    """Rows of integers in compressed form: the first one, which mostly rises, as steps, and all of them byte by byte."""
    values = np.array(values, "<i8", order="C")
    values[0, 1:] -= values[0, :-1].copy()
    planes = values.view(np.uint8).reshape(*values.shape, 8).transpose(0, 2, 1)
    return zstandard.ZstdCompressor(level=3).compress(np.ascontiguousarray(planes).reshape(-1))


def unpacked(block: bytes, width: int) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(block), np.uint8).reshape(width, 8, -1)
    values = np.array(planes.transpose(0, 2, 1), order="C").view("<i8")[:, :, 0]
    values[0] = np.cumsum(values[0])
    return values


def blocks(gram: list[np.ndarray], counts: list[np.ndarray], shards: int) -> Iterator[pa.RecordBatch]:
    """Counted n-grams as one block for each shard that has some of them."""
    shard = shard_of(key_of(gram, len(counts[0])), shards)
    place = shard
    for word, bits in zip(gram[:2], (24, 20)):  # rarer words share a place; only the compression suffers
        place = place << bits | np.minimum(word.astype(np.int64), (1 << bits) - 1)
    order = np.argsort(place)
    shard = shard[order]
    starts = np.flatnonzero(np.diff(shard, prepend=-1))
    for start, end in zip(starts, [*starts[1:], len(shard)]):
        yield block(shard[start], np.array([c[order[start:end]] for c in (*gram, *counts)], np.int64))


def from_blocks(table: pa.Table, width: int) -> list[np.ndarray]:
    """The rows of all blocks of a shard, one array per column."""
    return [np.concatenate(c) for c in zip(*([smallest(v) for v in unpacked(b.as_py(), width)] for b in table.column("block")))]


def block(shard: int, values: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"shard": pa.array([shard], pa.int32()), "block": pa.array([packed(values)], pa.binary())})


def in_chunks(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The ``tokens`` of all texts, about ``size`` at once."""
    held, bounds, end = [], [np.array([0])], 0
    for batch in batches:
        for _, _, texts in vectors.chunks(batch.column("text")):
            words, own = tokens(texts)
            held.append(words)
            bounds.append(own[1:] + end)
            end += len(words)
            if end >= size:
                yield np.concatenate(held), np.concatenate(bounds)
                held, bounds, end = [], [np.array([0])], 0
    if held:
        yield np.concatenate(held), np.concatenate(bounds)


def counted_words(docs: DataFrame) -> DataFrame:
    """``word``, its hash, and ``n`` for the tokens of all texts, summed per chunk of a task."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, _ in in_chunks(batches, CHUNK_TOKENS):
            words, n = np.unique(words, return_counts=True)
            yield from pa.table({"word": words.view(np.int64), "n": n.astype(np.int64)}).to_batches(max_chunksize=ROWS)

    return docs.select(F.col("text").cast("string").alias("text")).mapInArrow(tidy(count), "word long, n long")


def counted(docs: DataFrame, order: int, folder: str, shards: int) -> DataFrame:
    """Blocks of the n-grams of all texts with their counts, summed per chunk of a task; the words are in ``folder``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, bounds in in_chunks(batches, CHUNK_TOKENS):
            known, place = known_words(folder, shards, words)
            gram = grams(smallest(known[:, 1])[place], bounds, order)
            del known, place, words
            _, gram, n = summed(gram, [np.ones(len(gram[0]), bool)])
            yield from blocks(gram, n, shards)

    return docs.select(F.col("text").cast("string").alias("text")).mapInArrow(tidy(count), BLOCKS)


def save(folder: str, name: str, array: np.ndarray) -> None:
    """Write an array under its final name in one step, so that a repeated task does no harm."""
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, f"{name}.npy")
    part = f"{path}.{os.getpid()}.part"
    with open(part, "wb") as file:
        np.save(file, array)
    os.replace(part, path)


def discounts(of_counts: list[int]) -> np.ndarray:
    """Amounts taken from counts of 0, 1, 2 and 3 or more, from how many n-grams have counts of 1 to 4."""
    n = [0, *of_counts]
    share = n[1] / (n[1] + 2 * n[2]) if n[1] and n[2] else 0.5
    taken = [0.0]
    for i in (1, 2, 3):
        amount = i - (i + 1) * share * n[i + 1] / n[i] if n[i] else share * i
        taken.append(min(max(amount, 0.05 * i), 0.95 * i))
    return np.array(taken)


def write_words(words: DataFrame, folder: str, shards: int) -> None:
    """Write hash, count and number of every word. Each shard numbers its own by falling count, in steps of ``shards``."""

    def write(table: pa.Table) -> pa.Table:
        shard = table.column("shard")[0].as_py()
        keys, n = np.array(table.column("word")).view(np.uint64), np.array(table.column("n"))
        by_key = np.argsort(keys)
        keys, n = keys[by_key], n[by_key]
        number = np.empty_like(n)
        number[np.argsort(-n, kind="stable")] = FIRST + shard + shards * np.arange(len(n))
        save(folder, f"words-{shard}", keys)
        save(folder, f"numbers-{shard}", smallest(np.column_stack([n, number])))
        return pa.table({"written": [len(keys)]})

    dealt = words.withColumn("shard", F.pmod("word", F.lit(shards)))
    dealt.groupBy("shard").applyInArrow(write, "written long").agg(F.sum("written")).collect()


def write_grams(parts: DataFrame, folder: str, shards: int, order: int, names: tuple[str, ...]) -> DataFrame:
    """Write the n-grams of ``order`` words; return parts of the counts of those one word shorter.

    An n-gram counts in the shorter one that it ends with as one context, and in the
    one that it begins with as something that follows. Blocks of shard ``-order`` have
    how many n-grams have a count of 1 to 4, and are only passed on. At the start of a
    text there is nothing before the shorter n-gram that could vary, so that one keeps
    its full count.
    """

    def merge(table: pa.Table) -> pa.Table:
        shard = table.column("shard")[0].as_py()
        if shard < 0:
            return table
        values = from_blocks(table, order + len(names))
        keys, gram, counts = summed(values[:order], values[order:])
        del values
        opening = (gram[0] == START) & (gram[1 % order] == START) & (order > 2)
        at_start, n_at_start = [g[opening] for g in gram[1:]], counts[0][opening]
        keys, gram, counts = keys[~opening], [g[~opening] for g in gram], [c[~opening] for c in counts]
        save_grams(folder, f"{order}-{shard}", keys, counts)
        n = counts[0]
        none, none_at_start = np.zeros(len(n), bool), np.zeros(len(n_at_start), bool)
        ending = [n > 0, *[none] * 4]
        beginning = [none, n, n == 1, n == 2, n >= 3]
        _, gram, counts = summed(
            [np.concatenate(g) for g in zip(gram[1:], gram[:-1], at_start)],
            [np.concatenate(c) for c in zip(ending, beginning, [n_at_start, *[none_at_start] * 4])],
        )
        of_counts = np.array([[0], *([(n == i).sum()] for i in range(1, 5))])
        return pa.Table.from_batches([*blocks(gram, counts, shards), block(-order, of_counts)])

    def run(table: pa.Table) -> pa.Table:
        try:
            return merge(table)
        finally:
            release_memory()

    return parts.groupBy("shard").applyInArrow(run, BLOCKS)


def save_grams(folder: str, name: str, keys: np.ndarray, counts: list[np.ndarray]) -> None:
    """Write the counts of n-grams in the order of their hashes; equal rows of counts are stored once."""
    _, first, row = np.unique(key_of(counts, len(keys)), return_index=True, return_inverse=True)
    save(folder, f"counts-{name}", np.column_stack(counts)[first])
    save(folder, f"rows-{name}", smallest(row))
    save(folder, f"keys-{name}", stored_bits(keys))
    save(folder, f"index-{name}", np.searchsorted(leading_bits(keys), np.arange((1 << INDEX_BITS) + 1)).astype(np.uint32))


def leading_bits(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(64 - INDEX_BITS)).astype(np.int64)


def stored_bits(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(32 - INDEX_BITS)).astype(np.uint32)


def smallest(values: np.ndarray) -> np.ndarray:
    """``values`` in the smallest type that holds them."""
    return values.astype(np.min_scalar_type(values.max(initial=0)))


@lru_cache(maxsize=4096)
def mapped(folder: str, name: str) -> np.ndarray | None:
    """An array of the model, mapped into memory; None if the shard is empty."""
    path = os.path.join(folder, f"{name}.npy")
    return np.asarray(np.load(path, mmap_mode="r")) if os.path.exists(path) else None


def from_shards(keys: np.ndarray, shards: int, width: int, find: Callable[[int, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """What ``find`` returns for the keys of each shard, ``width`` numbers for each distinct key, and the row of every key in it."""
    order, keys = ascending(keys)
    first = np.append(True, keys[1:] != keys[:-1])[:len(keys)]
    place = np.empty(len(keys), np.int64)
    place[order] = np.cumsum(first) - 1
    keys = keys[first]
    shard = shard_of(keys, shards)
    order = np.argsort(smallest(shard), kind="stable")  # much faster for 16 bits and less
    row = np.empty(len(keys), np.int64)
    row[order] = np.arange(len(keys))
    keys, shard = keys[order], shard[order]
    out = np.zeros((len(keys), width), np.int64)
    starts = np.flatnonzero(np.diff(shard, prepend=-1))
    for start, end in zip(starts, [*starts[1:], len(keys)]):
        out[start:end] = find(int(shard[start]), keys[start:end])
    place = row[place]
    return out, place


def known_words(folder: str, shards: int, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Count and number of each distinct word, zeros for those that the training texts lack, and the row of every word."""

    def find(shard: int, keys: np.ndarray) -> np.ndarray:
        known = mapped(folder, f"words-{shard}")
        if known is None:
            return np.zeros((len(keys), 2), np.int64)
        at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
        return np.where((known[at] == keys)[:, None], mapped(folder, f"numbers-{shard}")[at], UNKNOWN)

    return from_shards(words, shards, 2, find)


def known_grams(folder: str, shards: int, gram: list[np.ndarray], width: int = len(COUNTS)) -> tuple[np.ndarray, np.ndarray]:
    """The first ``width`` counts of each distinct n-gram, zeros for those that the model does not have, and the row of every n-gram."""

    def find(shard: int, keys: np.ndarray) -> np.ndarray:
        name = f"{len(gram)}-{shard}"
        known = mapped(folder, f"keys-{name}")
        if known is None or not len(known):
            return np.zeros((len(keys), 1), np.int64)
        index, wanted = mapped(folder, f"index-{name}"), stored_bits(keys)
        low, end = (index[leading_bits(keys) + i].astype(np.int64) for i in (0, 1))
        high = end
        while (low < high).any():  # halve all ranges at once
            middle = (low + high) // 2
            less = (low < high) & (known[np.minimum(middle, len(known) - 1)] < wanted)
            low, high = np.where(less, middle + 1, low), np.where(less, high, middle)
        at = np.minimum(low, len(known) - 1)
        hit = (low < end) & (known[at] == wanted)
        counts = mapped(folder, f"counts-{name}")
        return np.where(hit[:, None], counts[mapped(folder, f"rows-{name}")[at], :width], 0)

    return from_shards(key_of(gram, len(gram[0])), shards, width, find)


class Model:
    """The written model as scoring tasks see it: totals, discounts and the folder of arrays.

    ``cuts`` has the discounts per length of n-gram, ``whole`` the counts of the empty context.
    """

    def __init__(self, folder: str, shards: int, total: int, words: int, cuts: list[np.ndarray], whole: np.ndarray):
        self.folder, self.shards, self.total, self.words = folder, shards, total, words
        self.cuts, self.whole = cuts, whole

    def context(self, counts: np.ndarray, length: int) -> np.ndarray:
        """What n-grams of ``length`` words need of their contexts' ``counts``: the total, and the share left to shorter ones."""
        total = np.maximum(counts[:, 1], 1)
        return np.column_stack([total, np.where(counts[:, 1] > 0, counts[:, 2:] @ self.cuts[length - 1][1:] / total, 1.0)])

    def chances(self, words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The chance of each token after those before it, from the shortest context to the longest."""
        gram = grams(words, bounds, len(self.cuts))
        chance = np.full(len(words), 1 / (self.words + 1))
        context = self.context(self.whole[None], 1)
        for length, cuts in enumerate(self.cuts, 1):
            counts, place = known_grams(self.folder, self.shards, gram[-length:], len(COUNTS) if length < len(self.cuts) else 1)
            n = counts[:, 0]
            chance = np.maximum(n - cuts[np.minimum(n, 3)], 0)[place] / context[:, 0] + context[:, 1] * chance
            if length < len(self.cuts):
                # The next longer context of a token is the n-gram that ends before it.
                context = np.roll(self.context(counts, length + 1)[place], 1, axis=0)
                before = known_grams(self.folder, self.shards, [np.array([START])])[0] if length == 1 else np.zeros((1, len(COUNTS)), np.int64)
                context[bounds[:-1]] = self.context(before, length + 1)
        return chance

    def score(self, words: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
        """Sums over the tokens of each text."""
        sums = lambda x: vectors.spans_sum(x, bounds[:-1], bounds[1:])
        known, place = known_words(self.folder, self.shards, words)
        count, number = known.T
        base = np.log10((count + ADDED) / (self.total + ADDED * (self.words + 1)))
        score = sums(np.log10(self.chances(number[place], bounds))) if self.total else np.zeros(len(bounds) - 1)
        return {"n_tokens": np.diff(bounds), "n_known": sums((count > 0)[place]), "base_score": sums(base[place]), "score": score}


def local_path(folder: str) -> str:
    """The path of a shared folder as workers open it."""
    url = urlparse(folder)
    if url.scheme not in ("", "file"):
        raise ValueError(f"workers cannot map files in {folder}; name a folder that is mounted on all of them")
    return url.path


def fit(docs: DataFrame, folder: str, order: int = ORDER) -> Model:
    """Count the n-grams of up to ``order`` words in ``docs`` and write the model's arrays to ``folder``, which all workers must share."""
    if order < 1:
        raise ValueError("an n-gram has at least one word")
    words = stored(counted_words(docs).groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    shards = max(-(-total // SHARD_TOKENS), 1)
    write_words(words, folder, shards)

    parts, names = counted(docs, order, folder, shards), COUNTS[:1]
    for length in range(order, 0, -1):
        parts, names = write_grams(parts, folder, shards, length, names), COUNTS

    def add(table: pa.Table) -> pa.Table:
        sums = {name: [int(c.sum())] for name, c in zip(COUNTS, from_blocks(table, len(COUNTS)))}
        return pa.table({"shard": table.column("shard")[:1], **sums})

    # One row for the empty context and one per length.
    rows = parts.groupBy("shard").applyInArrow(add, ", ".join(["shard int", *(f"{c} long" for c in COUNTS)])).collect()
    sums = {r["shard"]: [r[c] for c in COUNTS] for r in rows}
    none = [0] * len(COUNTS)
    cuts = [discounts(sums.get(-length, none)[1:]) for length in range(1, order + 1)]
    return Model(folder, shards, total, distinct, cuts, np.array(sums.get(0, none)))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Per row ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` (single words, smoothed) and ``score`` (the model)."""

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for words, bounds in in_chunks([batch], SCORED_TOKENS):
                found = model.score(words, bounds)
                columns = [pa.array(found[c].astype(np.int64)) for c in ("n_tokens", "n_known")]
                columns += [pa.array(found[c].astype(float)) for c in ("base_score", "score")]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(at, len(bounds) - 1), *columns], ["doc_id", "n_tokens", "n_known", "base_score", "score"]
                )
                at += len(bounds) - 1

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        tidy(rate), f"doc_id {key}, n_tokens long, n_known long, base_score double, score double"
    )


def score_documents(docs: DataFrame, held_out: Column, folder: str | None = None, order: int = ORDER) -> DataFrame:
    """Score every document with a model of those that are not ``held_out``."""
    model = fit(docs.where(~held_out), folder or local_path(shared_folder(docs.sparkSession, "kneser-ney")), order)
    return score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.total).cast("long").alias("train_tokens"),
        "base_score", "score", F.pow(10.0, -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )


def language_model_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log-probability of every document in ``documents`` under a model of nine tenths of them."""
    return score_documents(read(spark, source_dir, "documents"), bucket(F.col("doc_id"), 10) == 0)
