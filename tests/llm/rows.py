"""Small made-up documents with odd rows for the tests of the corpus operators."""

from __future__ import annotations

import random
import re

from pyspark.sql import types as T

DOCUMENTS = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()), T.StructField("lang", T.StringType()),
    T.StructField("source", T.StringType()), T.StructField("n_chars", T.LongType()),
    # Names that operators might use for columns of their own.
    T.StructField("node", T.StringType()), T.StructField("row", T.StringType()), T.StructField("spans", T.StringType()),
])


def prose(seed: int, words: int, alphabet: str = "abcdefghijklmnoprstu") -> str:
    draw = random.Random(seed)
    vocabulary = ["".join(draw.choices(alphabet, k=draw.randint(2, 8))) for _ in range(max(words // 2, 5))]
    return " ".join(draw.choice(vocabulary) for _ in range(words)).capitalize() + "."


def odd_texts() -> list[str | None]:
    long = prose(1, 6000)
    return [
        None, "", " \t\n ", "one", "One two THREE", prose(2, 80), prose(2, 80), prose(3, 300) + "\n" + prose(4, 30),
        long, long + " and more", "Ünïcode — 数据 😀 " * 12, "a\x0bb\x0cc\rd\x85e f", "\n\n same line\n same line\n\nother line\n",
        "x" * 5000, "<|end|> \\ <|turn|> \\\\", prose(5, 40) + " ### $$$ ||| ***",
    ]


def documents(spark, texts=None, langs=("en", None, "de"), sources=("a", None)):
    texts = odd_texts() if texts is None else texts
    rows = [(i, t, langs[i % len(langs)], sources[i % len(sources)], len(t or ""), "n", "r", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
