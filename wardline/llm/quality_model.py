"""Quality classifier: a kernel ridge score over document statistics, calibrated to a probability.

Each text is reduced to a few statistics (sizes, character classes, repetition).
Random Fourier features approximate a Gaussian kernel over them. Every partition
sums its part of the normal equations, the sums are merged in a tree and the ridge
weights solved from the total. The same sums, kept per fold, give out-of-fold
scores, on which isotonic regression fits the calibration.

Defined results: null and blank texts get the score of their statistics (all zero).
Repeated rows get equal scores; of repeated labels the largest counts. Rows with a
null label teach nothing. Without both labels among the training rows every score
is the training rate of label 1, or 0.5 without any row. Only the id and the text
are read, extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm import vectors
from wardline.llm.common import bucket, read, stored, tidy

FEATURES = 256
FOLDS = 5
#: Kernel width in standard deviations of a statistic, and the weight of the ridge penalty.
WIDTH = 4.0
RIDGE = 0.3
#: Steps between 0 and 1 by which scores are counted for the calibration.
STEPS = 2000
#: From this score on a document is predicted to be good.
GOOD_FROM = 0.3

CLASSES = {
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "stops": b".,;:",
    "marks": b"!?",
    "symbols": b"#*$%&|<>",
    "signs": b"()[]{}/\\_=+-@~^\"'`",
    "breaks": b"\n",
    "blanks": b" \t",
    "wide": bytes(range(128, 256)),
}


def text_statistics(texts: vectors.Texts) -> np.ndarray:
    """One row of statistics per text."""
    size = np.maximum(np.diff(texts.offsets), 1)
    shares = []
    for characters in CLASSES.values():
        table = np.zeros(256, np.uint8)
        table[list(characters)] = 1
        shares.append(texts.totals(table[texts.data]) / size)
    hashes, lengths, bounds = texts.words()
    n_words = np.diff(bounds)
    many = np.maximum(n_words, 1)
    doc = np.repeat(np.arange(len(texts)), n_words)
    per_doc = lambda x: np.bincount(doc, x, minlength=len(texts))
    mean_length = per_doc(lengths) / many
    spread = np.sqrt(np.maximum(per_doc(lengths.astype(float) ** 2) / many - mean_length**2, 0))
    same = lambda gap: np.concatenate([np.zeros(min(gap, len(doc)), bool), (hashes[gap:] == hashes[:-gap]) & (doc[gap:] == doc[:-gap])])
    order = np.lexsort((hashes, doc))
    new = np.ones(len(doc), bool)
    new[1:] = (np.diff(hashes[order]) != 0) | (np.diff(doc[order]) != 0)
    distinct = np.bincount(doc[order], new, minlength=len(texts)) / np.sqrt(many)
    return np.column_stack([
        *(np.sqrt(s) for s in shares), np.log1p(n_words), mean_length, spread,
        np.sqrt(per_doc(same(1)) / many), np.sqrt(per_doc(same(2)) / many), np.log1p(distinct),
    ])


def statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``stats`` (array of doubles) of every row."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, to, texts in vectors.chunks(batch.column("text")):
                stats = text_statistics(texts)
                flat = pa.ListArray.from_arrays(np.arange(0, stats.size + 1, stats.shape[1], dtype=np.int32), stats.ravel())
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(at, to - at), flat], ["doc_id", "stats"])

    frame = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return frame.mapInArrow(tidy(measure), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, stats array<double>")


@dataclass
class QualityModel:
    """Standardisation, random features, ridge weights (per left-out fold, last the whole) and calibration."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    levels: np.ndarray
    chances: np.ndarray

    def features(self, stats: np.ndarray) -> np.ndarray:
        return random_features((stats - self.mean) / self.scale)

    def score(self, stats: np.ndarray) -> np.ndarray:
        raw = self.features(stats) @ self.weights[-1]
        return np.interp(raw, self.levels, self.chances)


def random_features(x: np.ndarray) -> np.ndarray:
    """Cosines along random directions, whose products approximate a Gaussian kernel; the last column is constant."""
    draw = np.random.default_rng(7)
    directions = draw.standard_normal((x.shape[1], FEATURES)) / WIDTH
    shifts = draw.uniform(0, 2 * np.pi, FEATURES)
    z = np.cos(np.clip(x, -8, 8) @ directions + shifts) * np.sqrt(2 / FEATURES)
    return np.column_stack([z, np.ones(len(x))])


def rising(levels: np.ndarray, good: np.ndarray, total: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Isotonic regression of the share of good rows on ordered levels: mean level and share of each pooled block."""
    blocks: list[list[float]] = []
    for level, g, n in zip(levels, good, total):
        blocks.append([level * n, g, n])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    pooled = np.array(blocks)
    return pooled[:, 0] / pooled[:, 2], (pooled[:, 1] + 0.01) / (pooled[:, 2] + 0.02)


def train(labelled: DataFrame) -> QualityModel:
    """Fit on rows of ``stats``, ``good`` (0 or 1) and ``fold``."""
    width = len(CLASSES) + 6
    means = [F.avg(F.col("stats")[i]) for i in range(width)] + [F.stddev_pop(F.col("stats")[i]) for i in range(width)]
    moments = labelled.agg(*means, F.count("*"), F.avg("good")).first()
    count, rate = moments[-2], moments[-1]
    known = [0.0 if x is None else x for x in moments[:-2]]
    mean, scale = np.array(known[:width]), np.maximum(known[width:], 1e-3)
    if not count or rate in (0.0, 1.0):
        level = 0.5 if not count else rate
        return QualityModel(mean, scale, np.zeros((1, FEATURES + 1)), np.array([0.0]), np.array([level]))

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FOLDS, FEATURES + 1, FEATURES + 2))
        for batch in batches:
            stats = np.array(batch.column("stats").flatten()).reshape(-1, width)
            fold, good = (np.array(batch.column(c)) for c in ("fold", "good"))
            z = random_features((stats - mean) / scale)
            for k in range(FOLDS):
                own = z[fold == k]
                total[k] += own.T @ np.column_stack([own, good[fold == k]])
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sums"])

    parts = labelled.mapInArrow(tidy(sums), "sums binary").rdd.map(lambda r: np.frombuffer(r["sums"]))
    total = parts.treeReduce(np.add, depth=3).reshape(FOLDS, FEATURES + 1, FEATURES + 2)
    penalty = np.eye(FEATURES + 1) * RIDGE
    penalty[-1, -1] = 1e-6
    solve = lambda s: np.linalg.solve(s[:, :-1] + penalty, s[:, -1])
    whole = total.sum(axis=0)
    weights = np.array([*(solve(whole - total[k]) for k in range(FOLDS)), solve(whole)])

    def levels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stats = np.array(batch.column("stats").flatten()).reshape(-1, width)
            raw = (random_features((stats - mean) / scale) * weights[np.array(batch.column("fold"))]).sum(axis=1)
            step = np.round(np.clip(raw, -1, 2) * STEPS).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(step), batch.column("good")], ["step", "good"])

    counted = labelled.mapInArrow(tidy(levels), "step int, good int").groupBy("step").agg(F.sum("good"), F.count("*"))
    step, good, n = np.array(counted.orderBy("step").collect(), float).T  # at most 3 * STEPS + 1 rows
    at, chances = rising(step / STEPS, good, n)
    return QualityModel(mean, scale, weights, at, chances)


def fit(stats: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on the documents of ``stats`` that ``labels`` (``doc_id``, ``quality``) marks as 0 or 1."""
    known = labels.where(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.max("quality").cast("int").alias("good"))
    fold = F.pmod(F.xxhash64("doc_id"), F.lit(FOLDS)).cast("int").alias("fold")
    return train(stored(stats.join(known, "doc_id").select("stats", "good", fold), "quality-training"))


def with_scores(stats: DataFrame, model: QualityModel, keep: str) -> DataFrame:
    """Columns ``keep`` (one name) and ``score`` for rows of ``stats``."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array(batch.column("stats").flatten()).reshape(-1, len(model.mean))
            yield pa.RecordBatch.from_arrays([batch.column(keep), pa.array(model.score(rows))], [keep, "score"])

    return stats.mapInArrow(tidy(score), f"{keep} {stats.schema[keep].dataType.simpleString()}, score double")


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that a model fitted on all ``labels`` predicts to be good, with all their columns."""
    model = fit(stored(statistics(docs), "quality-statistics"), labels)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = [model.score(text_statistics(t)) >= GOOD_FROM for _, _, t in vectors.chunks(batch.column("text"))]
            if good:
                yield batch.filter(pa.array(np.concatenate(good)))

    return docs.mapInArrow(tidy(keep), docs.schema)


def score_documents(docs: DataFrame, labels: DataFrame, held_out_fold: int = 0, folds: int = 5) -> DataFrame:
    """Score every document with a model that has not seen the labels of the held-out ones."""
    stats = stored(statistics(docs), "quality-statistics")
    held_out = bucket(F.col("doc_id"), folds) == held_out_fold
    model = fit(stats.where(~held_out), labels)
    return with_scores(stats, model, "doc_id").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted")
    )


def quality_model_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document in ``documents``, learned from ``labels``."""
    return score_documents(read(spark, source_dir, "documents"), read(spark, source_dir, "labels"))
