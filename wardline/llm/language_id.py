"""Language identification by the nearest of several centroids per language.

A text becomes a normalised TF-IDF vector of hashed byte n-grams. For each
language a bounded sample of labelled texts is clustered into a few centroids by
spherical k-means, so that a language may have several kinds of text. A text gets
the language of the centroid with the highest cosine. It is ``trusted`` unless it
lies further from that centroid than almost all of the centroid's own texts did.

Defined results: null texts and texts without a letter are ``und`` with score 0.
Rows with null language teach nothing. Repeated rows are predicted alike. Only the
id, the text and, for learning, the language are read; extra columns are ignored.
Without any learned language every text is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm import vectors
from wardline.llm.common import bucket, read, stored

DIMENSIONS = 4096
NGRAMS = (1, 2, 3, 4)
UNKNOWN = "und"
#: Texts to learn from per language, about. The sample is drawn by a hash of the id.
SAMPLE = 1000
CENTROIDS = 3
#: Share of a centroid's own texts that lie beyond its trusted distance.
BEYOND = 0.005


def term_counts(texts: vectors.Texts) -> np.ndarray:
    """Damped counts of hashed n-grams, one row of ``DIMENSIONS`` per text. Anything but letters counts as a space."""
    data = vectors.LOWER[texts.data]
    wide = data >= 128
    data = np.where(wide | ((data >= 97) & (data <= 122)), data, 32).astype(np.uint32)
    # Capitals of the Latin supplement follow the byte C3 and lie 32 below their small letters.
    accented = np.zeros(len(data), bool)
    accented[1:] = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)
    data[accented] += 32
    doc = np.repeat(np.arange(len(texts)), np.diff(texts.offsets))
    counts = np.zeros(len(texts) * DIMENSIONS)
    gram = np.zeros(len(data), np.uint32)
    for n in NGRAMS:
        gram = gram[: len(data) - n + 1] * np.uint32(257) + data[n - 1:] if len(data) >= n else gram[:0]
        slot = (gram * np.uint32(2654435761)) >> np.uint32(20)
        first, last = doc[: len(gram)], doc[n - 1:]
        inside = (first == last) & ((data[: len(gram)] != 32) | (data[n - 1:] != 32))
        counts += np.bincount((first * DIMENSIONS + slot)[inside], minlength=len(counts))
    return np.log1p(counts.reshape(len(texts), DIMENSIONS)).astype(np.float32)


def unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)


@dataclass
class LanguageModel:
    """Inverse document frequencies and the unit centroids with their language and trusted cosine."""

    idf: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    least: np.ndarray

    def predict(self, texts: vectors.Texts) -> tuple[list[str], np.ndarray, np.ndarray]:
        cosine = unit(term_counts(texts) * self.idf) @ self.centroids.T
        best = cosine.argmax(axis=1)
        top = np.clip(cosine[np.arange(len(best)), best], 0, 1).astype(float)
        return [self.languages[i] for i in best], top, top >= self.least[best]


def cluster(x: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Spherical k-means of unit rows, started from rows that are far from each other."""
    chosen = [unit(x.mean(axis=0, keepdims=True))[0]]
    for _ in range(min(k, len(x)) - 1):
        nearest = np.max(x @ np.array(chosen).T, axis=1)
        chosen.append(x[np.argsort(nearest)[len(x) // 20]])  # not the very furthest, which may be an outlier
    centroids = np.array(chosen)
    for _ in range(rounds):
        own = (x @ centroids.T).argmax(axis=1)
        centroids = unit(np.array([x[own == i].mean(axis=0) if (own == i).any() else c for i, c in enumerate(centroids)]))
    return centroids


def fit(labelled: DataFrame, sample: int = SAMPLE) -> LanguageModel:
    """Learn from rows of ``doc_id``, ``text`` and ``lang``."""
    known = labelled.where(F.col("lang").isNotNull() & F.coalesce(F.col("text"), F.lit("")).rlike(r"\p{L}"))
    sizes = known.groupBy("lang").count().select(F.col("lang").alias("of_lang"), "count")
    share = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    drawn = known.join(sizes, F.col("lang") == F.col("of_lang")).where(share * F.col("count") < sample)

    def vectorise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, to, texts in vectors.chunks(batch.column("text")):
                rows = [x.tobytes() for x in term_counts(texts)]
                yield pa.RecordBatch.from_arrays([batch.column("lang").slice(at, to - at), pa.array(rows, pa.binary())], ["lang", "vector"])

    terms = stored(drawn.select("lang", "text").mapInArrow(vectorise, "lang string, vector binary"), "language-sample")

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(DIMENSIONS + 1)
        for batch in batches:
            for row in batch.column("vector"):
                total[:-1] += np.frombuffer(row.as_py(), np.float32) > 0
                total[-1] += 1
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["seen"])

    seen = terms.select("vector").mapInArrow(present, "seen binary").rdd.map(lambda r: np.frombuffer(r["seen"]))
    seen = seen.treeReduce(np.add)
    idf = (np.log((seen[-1] + 1) / (seen[:-1] + 1)) + 0.1).astype(np.float32)

    def centroids(group: pd.DataFrame) -> pd.DataFrame:  # one language's sample
        x = unit(np.array([np.frombuffer(v, np.float32) for v in group["vector"]]) * idf)
        found = cluster(x, CENTROIDS)
        cosine = x @ found.T
        own = cosine.argmax(axis=1)
        least = [np.quantile(cosine[own == i, i], BEYOND) if (own == i).any() else 1.0 for i in range(len(found))]
        return pd.DataFrame({"lang": group["lang"].iloc[0], "centroid": [c.astype(np.float32).tobytes() for c in found], "least": least})

    rows = terms.groupBy("lang").applyInPandas(centroids, "lang string, centroid binary, least double").orderBy("lang", "centroid").collect()
    return LanguageModel(
        idf, [r["lang"] for r in rows], np.array([np.frombuffer(r["centroid"], np.float32) for r in rows]).reshape(-1, DIMENSIONS),
        np.array([r["least"] for r in rows]),
    )


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` (cosine to the nearest centroid) and ``trusted`` of every row."""

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, to, texts in vectors.chunks(batch.column("text")):
                part = batch.slice(at, to - at)
                readable = np.array(part.column("readable"))
                if model.languages:
                    language, score, trusted = model.predict(texts)
                else:
                    readable = np.zeros(to - at, bool)
                    language, score, trusted = [UNKNOWN] * (to - at), np.zeros(to - at), readable
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.where(readable, language, UNKNOWN).tolist(), pa.string()),
                     pa.array(np.where(readable, score, 0.0)), pa.array(trusted & readable)],
                    ["doc_id", "lang_pred", "score", "trusted"],
                )

    readable = F.coalesce(F.col("text"), F.lit("")).rlike(r"\p{L}").alias("readable")
    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", readable).mapInArrow(
        predict, f"doc_id {key}, lang_pred string, score double, trusted boolean"
    )


def language_id_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document in ``documents``, learned from three quarters of its labelled rows."""
    docs = read(spark, source_dir, "documents")
    held_out = bucket(F.col("doc_id"), 4) == 2
    return identify(docs, fit(docs.where(~held_out))).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "trusted")
