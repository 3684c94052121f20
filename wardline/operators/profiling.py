"""Profiling and data-quality audits of raw tables.

Each audit is one aggregate over all requested columns of a table (never a job
per column), returned in long form: one row per (table, column) or per value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardline.functions import strip_ws, title_case, with_parsed_dates
from wardline.operators import stats

# Text that stands in for a missing value in the raw extracts (after trimming; case-sensitive).
PLACEHOLDERS = ["", "?", "NULL", "None", "nan"]


def _explode_pairs(wide: DataFrame, table: str, names: list[str], fields: dict[str, str]) -> DataFrame:
    """Turn a one-row aggregate with columns ``{field}__{name}`` into one row per name."""
    structs = [
        F.struct(
            F.lit(table).alias("table_name"),
            F.lit(n).alias("column_name"),
            *[F.col(f"`{f}__{n}`").alias(f) for f in fields],
        )
        for n in names
    ]
    exploded = wide.select(F.explode(F.array(*structs)).alias("r")).select("r.*")
    return exploded.select("table_name", "column_name", *[F.col(f).cast(t).alias(f) for f, t in fields.items()])


def table_profile(df: DataFrame, table: str) -> DataFrame:
    """Rows, columns, type and non-null count per column (NaN and empty text count as values)."""
    aggs = [F.count(F.lit(1)).alias("rows")] + [F.count(F.col(c)).alias(f"non_null__{c}") for c in df.columns]
    wide = df.agg(*aggs)
    types = {f.name: f.dataType.simpleString().lower() for f in df.schema.fields}
    structs = [
        F.struct(
            F.lit(table).alias("table_name"),
            F.lit(c).alias("column_name"),
            F.col("rows").alias("row_count"),
            F.lit(len(df.columns)).alias("column_count"),
            F.lit(types[c]).alias("data_type"),
            F.col(f"`non_null__{c}`").alias("non_null"),
        )
        for c in df.columns
    ]
    return wide.select(F.explode(F.array(*structs)).alias("r")).select(
        "r.table_name", "r.column_name", F.col("r.row_count").cast("bigint").alias("row_count"),
        F.col("r.column_count").cast("int").alias("column_count"), "r.data_type",
        F.col("r.non_null").cast("bigint").alias("non_null"),
    )


def _is_missing(df: DataFrame, c: str) -> Column:
    dtype = df.schema[c].dataType
    missing = F.col(c).isNull()
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        missing = missing | F.isnan(c)
    return missing


def null_counts(df: DataFrame, table: str) -> DataFrame:
    """Nulls per column; NaN in a floating column counts as null, empty text does not."""
    wide = df.agg(*[F.count_if(_is_missing(df, c)).alias(f"nulls__{c}") for c in df.columns])
    return _explode_pairs(wide, table, df.columns, {"nulls": "bigint"})


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def is_placeholder(c: str, tokens: list[str] | None = None) -> Column:
    return F.col(c).isNull() | strip_ws(c).isin(tokens or PLACEHOLDERS)


def placeholder_counts(df: DataFrame, table: str, tokens: list[str] | None = None) -> DataFrame:
    """Per text column, rows that are null or hold a placeholder token after trimming."""
    cols = string_columns(df)
    wide = df.agg(*[F.count_if(is_placeholder(c, tokens)).alias(f"placeholders__{c}") for c in cols])
    return _explode_pairs(wide, table, cols, {"placeholders": "bigint"})


def duplicate_counts(df: DataFrame, table: str, key: str) -> DataFrame:
    """Rows, surplus whole rows (nulls equal) and surplus values of the key column.

    One shuffle groups identical rows; the totals are summed over the groups, and
    since the key is one of the grouped columns its distinct count is taken there too.
    """
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    totals = groups.agg(
        F.sum("_n").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_distinct(F.col(key)).alias("distinct_keys"),
    )
    return totals.select(
        F.lit(table).alias("table_name"),
        F.lit(key).alias("key_column"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.col("rows") - F.col("distinct_rows"), F.lit(0)).cast("bigint").alias("surplus_rows"),
        F.coalesce(F.col("rows") - F.col("distinct_keys"), F.lit(0)).cast("bigint").alias("surplus_ids"),
    )


def category_consistency(df: DataFrame, table: str, cols: list[str]) -> DataFrame:
    """Distinct values as stored versus after trim and title case; inconsistent when they differ."""
    aggs = []
    for c in cols:
        aggs += [
            F.count_distinct(F.col(c)).alias(f"raw_distinct__{c}"),
            F.count_distinct(title_case(strip_ws(c))).alias(f"normalised_distinct__{c}"),
        ]
    long = _explode_pairs(df.agg(*aggs), table, cols, {"raw_distinct": "bigint", "normalised_distinct": "bigint"})
    return long.withColumn("inconsistent", F.col("raw_distinct") != F.col("normalised_distinct"))


def id_format_audit(df: DataFrame, prefixes: dict[str, str]) -> DataFrame:
    """Length distribution of id columns and whether every value carries the column's prefix.

    The per-column result is combined over the (column, length) groups, whose
    number is bounded by the distinct id lengths.
    """
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.length(F.col(c)).alias("id_length"),
            F.coalesce(F.col(c).startswith(F.lit(p)), F.lit(False)).alias("prefixed"),
        )
        for c, p in prefixes.items()
    ]
    long = df.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
    grouped = long.groupBy("column_name", "id_length").agg(
        F.count(F.lit(1)).alias("rows"), F.bool_and("prefixed").alias("group_prefixed")
    )
    w = Window.partitionBy("column_name")
    return grouped.select(
        "column_name",
        F.col("id_length").cast("int").alias("id_length"),
        F.col("rows").cast("bigint").alias("rows"),
        F.bool_and("group_prefixed").over(w).alias("all_prefixed"),
    )


def distinct_values(df: DataFrame, table: str, cols: list[str]) -> DataFrame:
    """Each value of each column exactly as stored (null included) with its row count."""
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols]
    long = df.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(
        F.lit(table).alias("table_name"), "column_name", "value", "rows"
    )


def describe_numeric(df: DataFrame, cols: list[str]) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles (linear interpolation) and max per column."""
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in cols]
    long = df.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
    found = stats.described(stats.value_counts(long, "v", ["column_name"]), ["column_name"])
    every = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return every.join(found, "column_name", "left").withColumn("n", F.coalesce("n", F.lit(0).cast("bigint")))


def date_parse_audit(df: DataFrame, table: str, cols: list[str]) -> DataFrame:
    """Per date column: rows, missing, readable and unreadable values, earliest and latest date."""
    parsed = with_parsed_dates(df.select(*cols), {f"__parsed_{c}": c for c in cols})
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in cols:
        p = F.col(f"__parsed_{c}")
        aggs += [
            F.count_if(F.col(c).isNull()).alias(f"missing__{c}"),
            F.count(p).alias(f"parsed__{c}"),
            F.min(p).alias(f"min_date__{c}"),
            F.max(p).alias(f"max_date__{c}"),
        ]
    wide = parsed.agg(*aggs)
    structs = [
        F.struct(
            F.lit(table).alias("table_name"),
            F.lit(c).alias("column_name"),
            F.col("rows").alias("rows"),
            F.col(f"`missing__{c}`").alias("missing"),
            F.col(f"`parsed__{c}`").alias("parsed"),
            (F.col("rows") - F.col(f"`missing__{c}`") - F.col(f"`parsed__{c}`")).alias("unreadable"),
            F.col(f"`min_date__{c}`").alias("min_date"),
            F.col(f"`max_date__{c}`").alias("max_date"),
        )
        for c in cols
    ]
    return wide.select(F.explode(F.array(*structs)).alias("r")).select(
        "r.table_name", "r.column_name",
        *[F.col(f"r.{f}").cast("bigint").alias(f) for f in ("rows", "missing", "parsed", "unreadable")],
        "r.min_date", "r.max_date",
    )


def provider_audit(raw: DataFrame) -> DataFrame:
    """The roster audit before cleaning, as (check, column, value) rows.

    Checks: row count, nulls per column, placeholders per text column, repeated
    whole rows, repeated raw ids, rule breaks of the numeric columns (values at
    or below zero; overbooking below zero) and category spellings that differ
    only by padding or case.
    """
    from wardline.operators.cleaning import normalize_providers

    text_cols = string_columns(raw)
    norm = normalize_providers(raw)
    rules = {
        "years_experience": norm["years_experience"] <= 0,
        "provider_panel_size": norm["provider_panel_size"] <= 0,
        "avg_visit_duration_min": norm["avg_visit_duration_min"] <= 0,
        "overbooking_index": norm["overbooking_index"] < 0,
    }
    numeric = norm.select(*[F.when(cond, 1).alias(c) for c, cond in rules.items()])
    counts = numeric.agg(*[F.count(c).alias(c) for c in rules])
    rule_rows = counts.select(
        F.explode(F.array(*[F.struct(F.lit("rule").alias("check"), F.lit(c).alias("column"),
                                     F.col(c).cast("bigint").alias("value")) for c in rules])).alias("r")
    ).select("r.*")

    def as_check(df: DataFrame, check: str, value: str) -> DataFrame:
        return df.select(F.lit(check).alias("check"), F.col("column_name").alias("column"),
                         F.col(value).cast("bigint").alias("value"))

    dup = duplicate_counts(raw, "providers", "provider_id")
    shape = dup.select(
        F.explode(F.array(
            F.struct(F.lit("rows").alias("check"), F.lit(None).cast("string").alias("column"),
                     F.col("rows").alias("value")),
            F.struct(F.lit("repeated_rows").alias("check"), F.lit(None).cast("string").alias("column"),
                     F.col("surplus_rows").alias("value")),
            F.struct(F.lit("repeated_ids").alias("check"), F.lit("provider_id").alias("column"),
                     F.col("surplus_ids").alias("value")),
        )).alias("r")
    ).select("r.*")
    categories = category_consistency(raw, "providers", text_cols).select(
        F.lit("categories").alias("check"), F.col("column_name").alias("column"),
        (F.col("raw_distinct") - F.col("normalised_distinct")).cast("bigint").alias("value"),
    )
    return (
        shape.unionByName(as_check(null_counts(raw, "providers"), "nulls", "nulls"))
        .unionByName(as_check(placeholder_counts(raw, "providers"), "placeholders", "placeholders"))
        .unionByName(rule_rows)
        .unionByName(categories)
    )
