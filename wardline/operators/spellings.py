"""Groups of spellings that mean the same, proposed from their letters and from how they are used."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline import session

#: Least share of the shorter spelling's letter triples that both must have.
LEAST_LETTERS = 0.5
#: Most by which the usage of two spellings may differ, as a share of rows, beyond what chance explains.
MOST_USAGE = 0.05


def triples(text: Column) -> Column:
    """The distinct runs of three letters of a text, with a space at both ends; hyphens count as spaces."""
    padded = F.concat(F.lit(" "), F.translate(text, "-", " "), F.lit(" "))
    return F.array_distinct(F.transform(F.sequence(F.lit(1), F.length(padded) - 2), lambda i: F.substring(padded, i, F.lit(3))))


def similar_spellings(known: DataFrame) -> DataFrame:
    """Pairs ``one``, ``two`` of spellings that share letters and are used alike.

    ``known`` has ``spelling``, ``rows``, ``letters`` (triples) and ``shares`` (of rows per use).
    Half of a spelling's triples must recur in a similar longer one, so one of its rarer
    half does: only these are looked up, and triples that very many spellings have are
    hardly ever.
    """
    each = known.select("spelling", F.size("letters").alias("size"), F.explode("letters").alias("triple"))
    common = each.groupBy("triple").agg(F.count(F.lit(1)).alias("spellings"))
    by_rarity = F.sort_array(F.collect_list(F.struct("spellings", "triple")))
    rare = each.join(common, "triple").groupBy("spelling", "size").agg(by_rarity.alias("found")).select(
        F.col("spelling").alias("one"), F.col("size").alias("one_size"),
        F.explode(F.slice("found", F.lit(1), F.floor(F.col("size") * (1 - LEAST_LETTERS)).cast("int") + 1)).alias("rare"))
    met = rare.join(each, (F.col("rare.triple") == F.col("triple")) & (F.col("one") != F.col("spelling")) & (F.col("one_size") <= F.col("size")))
    pairs = met.select("one", F.col("spelling").alias("two")).distinct()
    side = lambda name: known.select(F.col("spelling").alias(name), F.struct("rows", "letters", "shares").alias(f"{name}_known"))
    a, b = F.col("one_known"), F.col("two_known")
    letters = F.size(F.array_intersect(a["letters"], b["letters"])) >= LEAST_LETTERS * F.size(a["letters"])
    alike = F.aggregate(
        F.map_keys(a["shares"]), F.lit(0.0),
        lambda total, use: total + F.least(F.try_element_at(a["shares"], use), F.coalesce(F.try_element_at(b["shares"], use), F.lit(0.0))))
    chance = 0.6 * F.sqrt(1 / a["rows"] + 1 / b["rows"])
    return pairs.join(side("one"), "one").join(side("two"), "two").where(letters & (1 - alike <= MOST_USAGE + chance)).select("one", "two")


def propose_labels(rows: DataFrame, text: Column, use: str) -> DataFrame:
    """``spelling``, ``rows`` and ``proposed_label`` (its group's most frequent spelling) of every distinct ``text``.

    ``use`` is a column whose values are spread alike for spellings of one meaning.
    """
    counts = rows.select(text.alias("spelling"), F.coalesce(use, F.lit("")).alias("use")).where("spelling != ''").groupBy("spelling", "use").count()
    total = F.sum("count")
    entries = F.collect_list(F.struct("use", "count"))
    known = session.materialize(counts.groupBy("spelling").agg(total.alias("rows"), entries.alias("uses")).select(
        "spelling", "rows", triples(F.col("spelling")).alias("letters"),
        F.map_from_entries(F.transform("uses", lambda u: F.struct(u["use"], u["count"] / F.col("rows")))).alias("shares")))
    pairs = similar_spellings(known)
    pairs = session.materialize(pairs.union(pairs.select("two", "one")).distinct())
    # The leader of a group has the most rows; it is handed from neighbour to neighbour until nothing changes.
    leader = F.struct((-F.col("rows")).alias("order"), F.col("spelling").alias("label"))
    led = session.materialize(known.select("spelling", "rows", leader.alias("leader")))
    while True:
        heard = pairs.join(led.select(F.col("spelling").alias("two"), "leader"), "two").groupBy(F.col("one").alias("spelling")).agg(F.min("leader").alias("heard"))
        after = session.materialize(led.join(heard, "spelling", "left").select(
            "spelling", "rows", F.least("leader", "heard").alias("leader"), (F.col("heard") < F.col("leader")).alias("changed")))
        led = after.drop("changed")
        if after.where("changed").isEmpty():
            return led.select("spelling", "rows", F.col("leader.label").alias("proposed_label"))
