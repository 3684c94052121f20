"""Secret scans that use a trigram inverted index to decide which texts each rule must read.

From every rule's regular expression a Boolean trigram query is derived: the
literal pieces that any match must contain, as an AND over pieces of an OR over
their alternatives. One pass over the texts builds postings of the trigrams that
the rules ask for. Intersecting the postings gives the candidate texts of each
rule, and only those are searched with the expression. Rules without a mandatory
trigram read every text.

Defined results: a null text counts as empty and holds nothing. Texts are keyed
by a hash of their content, so repeated rows share one posting and null or
repeated ids do no harm (a hash shared by two texts only adds a candidate).
Positions count code points, ends are exclusive. Extra columns are carried along.
An empty table gives an empty result.
"""

from __future__ import annotations

import itertools
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.common import let, read, stored


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its expression, and how long the whole match or one of its groups must be."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


ASSIGNMENT = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

#: A line break, as such or spelled out as in JSON.
BREAK = r"(?:[\r\n]|\\[rn])"
#: A private key from its first line to its last. Where the last line is missing, the key ends with its lines of base64.
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:"
    r"[^-]*+(?:-{1,4}+[^-]++)*+-----END [A-Z ]*PRIVATE KEY-----|"
    rf"(?:{BREAK}++(?:Proc-Type|DEK-Info):[^\r\n\\]*+)*+"
    rf"(?:(?:\s|{BREAK})++[A-Za-z0-9+/]{{32,}}+={{0,2}}+)*+"
    rf"(?:[ \t]*+{BREAK}++[ \t]*+[A-Za-z0-9+/]++={{0,2}}+(?=[ \t]*+(?:{BREAK}|$)))?+)"
)

#: The three kinds every scan reports, in the order in which equal positions are listed.
BASE_RULES = (
    Rule("assign", ASSIGNMENT, group=2, least=6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)

#: Credentials with a recognisable prefix of their own.
PREFIX_RULES = (
    Rule("private_key", PRIVATE_KEY),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)

RULES = BASE_RULES + PREFIX_RULES

#: Pieces with more alternatives than this put no condition on a text.
MAX_ALTERNATIVES = 64


def mandatory_pieces(pattern: str) -> list[set[str]]:
    """Sets of literals, in lower case: every match of ``pattern`` contains one literal of each set."""
    pieces: list[set[str]] = []

    def spellings(kind: str, value) -> set[str] | None:
        """All texts that one element of the expression can match, or None when they are too many."""
        if kind == "LITERAL":
            return {chr(value).lower()}
        if kind == "IN" and all(str(k) == "LITERAL" for k, _ in value):
            return {chr(v).lower() for _, v in value}
        if kind == "SUBPATTERN":
            return sequence(value[3])
        if kind == "BRANCH":
            options = [sequence(x) for x in value[1]]
            return None if None in options else set().union(*options)
        if kind == "MAX_REPEAT" and value[1] == 1:
            once = sequence(value[2])
            return once if once is None or value[0] else once | {""}
        return None

    def sequence(elements) -> set[str] | None:
        """Spellings of a whole sequence, or None."""
        texts = {""}
        for kind, value in elements:
            more = spellings(str(kind), value)
            if more is None or len(texts) * len(more) > MAX_ALTERNATIVES:
                return None
            texts = {a + b for a, b in itertools.product(texts, more)}
        return texts

    run = {""}
    for kind, value in re._parser.parse(pattern):
        more = spellings(str(kind), value)
        if more is None or len(run) * len(more) > MAX_ALTERNATIVES:
            pieces.append(run)
            run = more if more and len(more) <= MAX_ALTERNATIVES else {""}
        else:
            run = {a + b for a, b in itertools.product(run, more)}
    pieces.append(run)
    # An alternative that contains a shorter one asks for nothing more.
    fewest = [{s for s in p if not any(o != s and o in s for o in p)} for p in pieces]
    return [p for p in fewest if min(map(len, p)) >= 3]


def trigrams(literal: str) -> list[str]:
    return sorted({literal[i:i + 3] for i in range(len(literal) - 2)})


def needed_trigrams(rules: tuple[Rule, ...]) -> list[str]:
    """Every trigram that some rule's query asks for."""
    return sorted({t for r in rules for p in mandatory_pieces(r.pattern) for s in p for t in trigrams(s)})


def text_key(text: Column) -> Column:
    return F.xxhash64(F.coalesce(text, F.lit("")))


def postings(docs: DataFrame, wanted: list[str]) -> DataFrame:
    """The inverted index of the ``wanted`` trigrams: one row per ``trigram`` and ``text_key`` of a text holding it."""
    lower = F.lower(F.coalesce(F.col("text"), F.lit("")))
    present = let(lower, lambda t: F.filter(F.array(*map(F.lit, wanted)), lambda x: F.contains(t, x)))
    return docs.select(text_key(F.col("text")).alias("text_key"), F.explode(present).alias("trigram")).distinct()


def candidates(index: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Per ``text_key`` the ``rules`` whose trigram query its postings satisfy."""
    found = index.groupBy("text_key").agg(F.collect_set("trigram").alias("found"))  # at most the wanted trigrams

    def satisfied(rule: Rule) -> Column:
        condition = F.lit(True)
        for piece in mandatory_pieces(rule.pattern):
            holds = [F.size(F.array_except(F.array(*map(F.lit, trigrams(s))), F.col("found"))) == 0 for s in sorted(piece)]
            condition = condition & F.array_contains(F.array(*holds), True)
        return condition

    named = F.array(*(F.when(satisfied(r), F.lit(r.kind)) for r in rules if mandatory_pieces(r.pattern)))
    return found.select("text_key", F.array_compact(named).alias("rules")).where(F.size("rules") > 0)


def spans(text: Column, rule: Rule, order: int) -> Column:
    """Array of (start, order, end, kind) for the leftmost non-overlapping matches of ``rule`` that are long enough."""
    found = lambda t, group: F.regexp_extract_all(t, F.lit(rule.pattern), F.lit(group))
    empty = F.array().cast("array<struct<start:int,ord:int,end:int,kind:string>>")

    def located(t: Column) -> Column:
        # The texts between matches and the matches themselves alternate, so their lengths add up to positions.
        pieces = F.arrays_zip(
            F.split(t, rule.pattern).alias("before"), found(t, 0).alias("match"), found(t, rule.group).alias("part")
        )
        step = lambda acc, p: F.struct(
            (acc["at"] + F.length(p["before"]) + F.coalesce(F.length(p["match"]), F.lit(0))).alias("at"),
            F.when(
                F.length(p["part"]) >= rule.least,
                F.array_append(acc["spans"], F.struct(
                    (acc["at"] + F.length(p["before"])).alias("start"),
                    F.lit(order).alias("ord"),
                    (acc["at"] + F.length(p["before"]) + F.length(p["match"])).alias("end"),
                    F.lit(rule.kind).alias("kind"),
                )),
            ).otherwise(acc["spans"]).alias("spans"),
        )
        return F.aggregate(pieces, F.struct(F.lit(0).alias("at"), empty.alias("spans")), step, lambda acc: acc["spans"])

    return F.when(text.rlike(rule.pattern), let(text, located)).otherwise(empty)


def scan(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` as column ``row``, with ``spans``: all secrets of the row's text by start, then by order of the rules."""
    index = stored(postings(docs, needed_trigrams(rules)), "secret-postings")
    allowed = stored(candidates(index, rules), "secret-candidates").select(F.col("text_key").alias("found_key"), "rules")
    rows = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"),
        F.coalesce(F.col("text"), F.lit("")).alias("scanned"), text_key(F.col("text")).alias("text_key"),
    )
    matched = rows.join(allowed, F.col("text_key") == F.col("found_key"), "left")

    def of_rule(order: int, rule: Rule) -> Column:
        every = spans(F.col("scanned"), rule, order)
        if not mandatory_pieces(rule.pattern):
            return every
        return F.when(F.array_contains("rules", rule.kind), every)

    found = F.array_compact(F.array(*(of_rule(i, r) for i, r in enumerate(rules))))
    return matched.select("row", F.sort_array(F.flatten(found)).alias("spans"))


def listed(found: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(docs: DataFrame, mask: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; all other text and columns stay.

    ``n_chars`` follows the new text where the table has it. Overlapping spans are masked once.
    """
    text = F.coalesce(F.col("row.text"), F.lit(""))
    piece = lambda t, start, end: F.substring(t, start + 1, F.greatest(end - start, F.lit(0)))
    cut = F.aggregate(
        "spans", F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("kept")),
        lambda acc, s: F.struct(
            F.greatest(acc["at"], s["end"]).alias("at"),
            F.when(s["start"] >= acc["at"], F.array_append(acc["kept"], piece(text, acc["at"], s["start"])))
            .otherwise(acc["kept"]).alias("kept"),
        ),
        lambda acc: F.array_join(F.array_append(acc["kept"], piece(text, acc["at"], F.length(text))), mask),
    )
    cleaned = F.when(F.size("spans") > 0, cut).otherwise(F.col("row.text"))
    out = scan(docs).withColumn("row", F.col("row").withField("text", cleaned))
    if "n_chars" in docs.columns:
        changed = F.when(F.size("spans") > 0, F.length("row.text").cast(docs.schema["n_chars"].dataType))
        out = out.withColumn("row", F.col("row").withField("n_chars", F.coalesce(changed, F.col("row.n_chars"))))
    return out.select("row.*")


def secret_scan_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets in every document: counts and a digest of the three base kinds, and all spans."""
    docs = read(spark, source_dir, "documents").select("doc_id", "text")
    base = [r.kind for r in BASE_RULES]
    of = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    in_base = F.filter("spans", lambda s: s["kind"].isin(*base))
    return scan(docs).select(
        "row.doc_id", *(of(k).alias(f"n_{k}") for k in base),
        F.sha2(listed(in_base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
    )
