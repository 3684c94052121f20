"""Quality rules whose limits follow the corpus instead of fixed cutoffs.

Every document is measured once with native expressions. Mergeable KLL quantile
sketches of the measures are built per language and source, merged upwards to
languages and to the whole corpus, and turned into upper fences. A document is
kept when it passes two fixed base rules and stays below every fence of its
group. Groups with few documents use the fences of their language, rare
languages those of the corpus.

Defined results: null, empty and blank texts count as zero words and fail the
base rules. Null languages and sources form groups of their own. Repeated rows
are judged alike. Extra columns of the input are ignored by :func:`judge` and
carried by :func:`keep_good`. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.common import let, read, stored, words

WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

#: Shares that get adaptive limits, with the least distance of a fence from the upper quartile.
#: The distance keeps ordinary variation inside the fence where almost all documents have the same value.
MARGINS = {
    "symbol_share": 0.05,
    "capital_share": 0.25,
    "mark_share": 0.10,
    "echo_share": 0.10,
    "dup_line_share": 0.40,
}


def repeated_words(tokens: Column, window: int = WINDOW) -> Column:
    """How many words lie in a window of ``window`` words that occurs twice or more in the same text."""

    def covered(hashes: Column) -> Column:
        by_hash = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def starts(s: Column) -> Column:
            same = lambda x, k: F.coalesce(F.get(s, k)["h"] == x["h"], F.lit(False))
            twice = F.filter(s, lambda x, k: same(x, k - 1) | same(x, k + 1))
            return F.sort_array(F.transform(twice, lambda x: x["i"]))

        # Each repeated window adds the words up to the next repeated window, at most its own length.
        steps = lambda p: F.transform(
            p, lambda x, k: F.least(F.lit(window), F.coalesce(F.get(p, k + 1) - x, F.lit(window)))
        )
        return let(by_hash, lambda s: let(starts(s), lambda p: F.aggregate(steps(p), F.lit(0), lambda a, x: a + x)))

    hashes = lambda t: F.transform(
        F.sequence(F.lit(1), F.size(t) - (window - 1)), lambda i: F.xxhash64(F.slice(t, i, window))
    )
    some = lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(covered(h))
    return let(tokens, lambda t: F.when(F.size(t) <= window, F.lit(0)).otherwise(let(hashes(t), some)))


def measures(text: Column) -> Column:
    """Struct of the counts that the rules use, for one text."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    count = lambda pattern: (F.size(F.split(text, pattern)) - 1).cast("long")
    return let(
        F.struct(words(text).alias("words"), lines.alias("lines")),
        lambda x: F.struct(
            F.size(x["words"]).cast("long").alias("n_words"),
            F.length(F.array_join(x["words"], "")).cast("long").alias("word_chars"),
            count(r"[#*$%&|<>]").alias("n_symbols"),
            (F.size(x["lines"]) - F.size(F.array_distinct(x["lines"]))).cast("long").alias("n_dup_lines"),
            repeated_words(x["words"]).cast("long").alias("n_repeat_words"),
            count(r"\p{Lu}").alias("n_capitals"),
            count(r"[!?]").alias("n_marks"),
            F.size(F.filter(x["words"], lambda w, i: F.get(x["words"], i - 1) == w)).cast("long").alias("n_echoes"),
            F.size(x["lines"]).cast("long").alias("n_lines"),
        ),
    )


def base_failed(m: Column) -> Column:
    """The fixed rules: too few words, or too many words in repeated passages."""
    return (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEAT_PERCENT * m["n_words"])


def shares(m: Column) -> dict[str, Column]:
    """The measures as shares of the text's size, comparable between short and long documents."""
    part = lambda a, b: F.coalesce(F.try_divide(m[a].cast("double"), m[b].cast("double")), F.lit(0.0))
    return {
        "symbol_share": part("n_symbols", "word_chars"),
        "capital_share": part("n_capitals", "word_chars"),
        "mark_share": part("n_marks", "word_chars"),
        "echo_share": part("n_echoes", "n_words"),
        "dup_line_share": part("n_dup_lines", "n_lines"),
    }


def fences(measured: DataFrame, min_group: int = 200, spread: float = 3.0) -> DataFrame:
    """Upper limits of each share per (``lang``, ``source``), from a frame with these columns and ``m``.

    A limit is the upper quartile plus ``spread`` interquartile ranges, or plus
    the share's margin where that is more. The quantiles come from the smallest
    of source, language and corpus that has at least ``min_group`` documents
    (the corpus if none has).
    """
    names = list(MARGINS)
    frame = measured.select("lang", "source", *(c.alias(n) for n, c in shares(F.col("m")).items()))
    by_source = stored(frame.groupBy("lang", "source").agg(*(F.kll_sketch_agg_double(n).alias(n) for n in names)),
                       "quality-sketches")
    by_lang = by_source.groupBy("lang").agg(*(F.kll_merge_agg_double(n).alias(n) for n in names))
    overall = by_source.agg(*(F.kll_merge_agg_double(n).alias(n) for n in names))

    packed = lambda df, name, *keys: df.select(*keys, F.struct(*names).alias(name))
    levels = (
        packed(by_source, "own", "lang", "source").alias("s")
        .join(packed(by_lang, "language", F.col("lang").alias("of_lang")), F.col("lang").eqNullSafe(F.col("of_lang")))
        .join(F.broadcast(packed(overall, "corpus")))  # one row
    )
    size = lambda level: F.kll_sketch_get_n_double(F.col(level)[names[0]])
    used = (F.when(size("own") >= min_group, F.col("own"))
            .when(size("language") >= min_group, F.col("language")).otherwise(F.col("corpus")))

    def fence(sketches: Column, name: str) -> Column:
        low, high = (F.kll_sketch_get_quantile_double(sketches[name], F.lit(q)) for q in (0.25, 0.75))
        return high + F.greatest(F.lit(MARGINS[name]), spread * (high - low))

    limits = levels.select(F.col("lang").alias("at_lang"), F.col("source").alias("at_source"), used.alias("used"))
    return limits.select("at_lang", "at_source", F.struct(*(fence(F.col("used"), n).alias(n) for n in names)).alias("limits"))


def with_verdict(measured: DataFrame, limits: DataFrame) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to a frame with ``lang``, ``source`` and ``m``."""
    matched = measured.join(
        limits,
        F.col("lang").eqNullSafe(F.col("at_lang")) & F.col("source").eqNullSafe(F.col("at_source")),
        "left",
    )
    inside = [c <= F.coalesce(F.col("limits")[n], F.lit(1.0)) for n, c in shares(F.col("m")).items()]
    good = inside[0]
    for c in inside[1:]:
        good = good & c
    failed = base_failed(F.col("m"))
    return matched.withColumns({"base_failed": failed, "kept": ~failed & good}).drop("at_lang", "at_source", "limits")


def judge(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, its counts, ``base_failed`` and ``kept``."""
    measured = stored(docs.select("doc_id", "lang", "source", measures(F.col("text")).alias("m")), "quality-measures")
    verdict = with_verdict(measured, stored(fences(measured), "quality-fences"))
    return verdict.select(
        "doc_id", "m.n_words", "m.word_chars", "m.n_symbols", "m.n_dup_lines", "m.n_repeat_words",
        "base_failed", "kept", "m.n_capitals", "m.n_marks", "m.n_echoes", "m.n_lines",
    )


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with all their columns."""
    measured = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), "lang", "source",
        measures(F.col("text")).alias("m"),
    )
    limits = stored(fences(stored(measured.drop("row"), "quality-measures")), "quality-fences")
    return with_verdict(measured, limits).where("kept").select("row.*")


def quality_rules_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and verdict of every document in ``documents``."""
    return judge(read(spark, source_dir, "documents"))
