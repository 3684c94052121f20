"""Data-quality audits of the raw extracts, run before cleaning to design and check its rules."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.operators import profiling
from wardline.operators.date_checks import DateCheck, check_dates
from wardline.plans import common, sql_text
from wardline.sources.raw import RAW_SCHEMAS, RAW_TABLES

FACT_TABLES = ["providers", "patients", "appointments", "workflow_tasks"]

# First column of each raw table: the id the source means to be unique.
KEY_COLUMNS = {t: RAW_SCHEMAS[t].fields[0].name for t in RAW_TABLES}

# Free-text categorical columns checked for spellings that differ only by padding or case.
CATEGORY_COLUMNS = [
    ("providers", "specialty"), ("providers", "department_id"), ("patients", "gender"),
    ("patients", "region"), ("patients", "insurance_type"), ("appointments", "visit_type"),
    ("appointments", "status"), ("workflow_tasks", "task_type"), ("workflow_tasks", "system_used"),
]

# Id columns of the raw appointments and the prefix each must carry.
APPOINTMENT_ID_PREFIXES = {"appointment_id": "A", "provider_id": "PR", "department_id": "D"}

# Raw code columns whose domains guide the normalisation rules.
CODE_COLUMNS = [
    ("appointments", "status"), ("appointments", "visit_type"), ("workflow_tasks", "error_flag"),
    ("workflow_tasks", "task_type"), ("workflow_tasks", "system_used"), ("patients", "gender"),
]

# Raw date text columns.
DATE_COLUMNS = [
    ("patients", "dob"), ("patients", "registration_date"), ("appointments", "scheduled_date"),
    ("appointments", "appointment_date"), ("workflow_tasks", "created_date"), ("workflow_tasks", "completed_date"),
]

PROVIDER_NUMBERS = ["years_experience", "provider_panel_size", "avg_visit_duration_min", "overbooking_index"]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _by_table(pairs: list[tuple[str, str]]) -> dict[str, list[str]]:
    out: dict[str, list[str]] = {}
    for t, c in pairs:
        out.setdefault(t, []).append(c)
    return out


def table_profile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shape, column types and non-null counts of every raw table."""
    return _union([profiling.table_profile(common.raw(spark, source_dir, t), t) for t in RAW_TABLES])


def null_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null count per column of every raw table (NaN counts as null)."""
    return _union([profiling.null_counts(common.raw(spark, source_dir, t), t) for t in RAW_TABLES])


def placeholder_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per raw text column, rows holding a placeholder or null instead of a value."""
    return _union([profiling.placeholder_counts(common.raw(spark, source_dir, t), t) for t in FACT_TABLES])


def duplicate_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Surplus whole rows and surplus first-column ids of each raw table."""
    return _union([
        profiling.duplicate_counts(common.raw(spark, source_dir, t), t, KEY_COLUMNS[t]) for t in RAW_TABLES
    ])


def category_consistency_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Categorical columns whose spellings vary only by padding or case."""
    return _union([
        profiling.category_consistency(common.raw(spark, source_dir, t), t, cols)
        for t, cols in _by_table(CATEGORY_COLUMNS).items()
    ])


def id_format_audit_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Id lengths and prefix checks of the raw appointment ids."""
    return profiling.id_format_audit(common.raw(spark, source_dir, "appointments"), APPOINTMENT_ID_PREFIXES)


def distinct_values_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Domains of the raw code columns with counts, padding and case kept."""
    return _union([
        profiling.distinct_values(common.raw(spark, source_dir, t), t, cols)
        for t, cols in _by_table(CODE_COLUMNS).items()
    ])


def describe_numeric_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count, mean, deviation, quartiles and range of the cleaned provider numbers."""
    return profiling.describe_numeric(common.clean_providers(spark, source_dir), PROVIDER_NUMBERS)


def date_parse_audit_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per raw date column, missing, readable and unreadable values with the parsed range."""
    return _union([
        profiling.date_parse_audit(common.raw(spark, source_dir, t), t, cols)
        for t, cols in _by_table(DATE_COLUMNS).items()
    ])


def provider_audit_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The provider roster's quality audit before cleaning, as one long report."""
    return profiling.provider_audit(common.raw(spark, source_dir, "providers"))


# Reference SQL (over the raw tables as views) stating what each audit returns.
_q = sql_text.q


def _string_cols(t: str) -> list[str]:
    return [f.name for f in RAW_SCHEMAS[t].fields if f.dataType.simpleString() == "string"]


def _is_placeholder(c: str) -> str:
    return f"({c} IS NULL OR {sql_text.strip(c)} IN ('', '?', 'NULL', 'None', 'nan'))"


TABLE_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, count(*) AS row_count, "
    f"CAST({len(RAW_SCHEMAS[t].fields)} AS INTEGER) AS column_count, '{f.dataType.simpleString()}' AS data_type, "
    f"count({f.name}) AS non_null FROM {t}"
    for t in RAW_TABLES for f in RAW_SCHEMAS[t].fields
)

NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, "
    + (f"count_if({f.name} IS NULL OR isnan({f.name}))" if f.dataType.simpleString() == "double"
       else f"count_if({f.name} IS NULL)")
    + f" AS nulls FROM {t}"
    for t in RAW_TABLES for f in RAW_SCHEMAS[t].fields
)

PLACEHOLDER_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count_if({_is_placeholder(c)}) AS placeholders FROM {t}"
    for t in FACT_TABLES for c in _string_cols(t)
)

DUPLICATE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{KEY_COLUMNS[t]}' AS key_column, (SELECT count(*) FROM {t}) AS rows, "
    f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS surplus_rows, "
    f"(SELECT count(*) FROM {t}) - (SELECT count(DISTINCT {KEY_COLUMNS[t]}) FROM {t}) AS surplus_ids"
    for t in RAW_TABLES
)

CATEGORY_CONSISTENCY_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(DISTINCT {c}) AS raw_distinct, "
    f"count(DISTINCT {sql_text.title(sql_text.strip(c))}) AS normalised_distinct, "
    f"count(DISTINCT {c}) <> count(DISTINCT {sql_text.title(sql_text.strip(c))}) AS inconsistent FROM {t}"
    for t, c in CATEGORY_COLUMNS
)

ID_FORMAT_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(length({c}) AS INTEGER) AS id_length, count(*) AS rows, "
    f"(SELECT bool_and(coalesce(starts_with({c}, {_q(p)}), false)) FROM appointments) AS all_prefixed "
    f"FROM appointments GROUP BY length({c})"
    for c, p in APPOINTMENT_ID_PREFIXES.items()
)

DISTINCT_VALUES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS value, count(*) AS rows FROM {t} GROUP BY {c}"
    for t, c in CODE_COLUMNS
)

DESCRIBE_NUMERIC_SQL = f"WITH cleaned_providers AS ({sql_text.CLEANED_PROVIDERS}) " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS n, avg({c}) AS mean, "
    f"CASE WHEN count({c}) >= 2 THEN stddev_samp({c}) END AS std, CAST(min({c}) AS DOUBLE) AS min, "
    f"quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.5) AS median, quantile_cont({c}, 0.75) AS q3, "
    f"CAST(max({c}) AS DOUBLE) AS max FROM cleaned_providers"
    for c in PROVIDER_NUMBERS
)

DATE_PARSE_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS rows, count_if({c} IS NULL) AS missing, "
    f"count({sql_text.parse_dates(c)}) AS parsed, "
    f"count(*) - count_if({c} IS NULL) - count({sql_text.parse_dates(c)}) AS unreadable, "
    f"min({sql_text.parse_dates(c)}) AS min_date, max({sql_text.parse_dates(c)}) AS max_date FROM {t}"
    for t, c in DATE_COLUMNS
)

_PROVIDER_TEXT = _string_cols("providers")
_NORM = {
    "years_experience": sql_text.whole("years_experience"),
    "provider_panel_size": sql_text.whole("provider_panel_size"),
    "avg_visit_duration_min": sql_text.decimal("avg_visit_duration_min"),
    "overbooking_index": sql_text.decimal("overbooking_index"),
}
PROVIDER_AUDIT_SQL = " UNION ALL ".join(
    ["SELECT 'rows' AS check, NULL AS column, count(*) AS value FROM providers"]
    + [f"SELECT 'nulls', '{f.name}', count_if({f.name} IS NULL) FROM providers" for f in RAW_SCHEMAS["providers"].fields]
    + [f"SELECT 'placeholders', '{c}', count_if({_is_placeholder(c)}) FROM providers" for c in _PROVIDER_TEXT]
    + ["SELECT 'repeated_rows', NULL, (SELECT count(*) FROM providers) - "
       "(SELECT count(*) FROM (SELECT DISTINCT * FROM providers))"]
    + ["SELECT 'repeated_ids', 'provider_id', count(*) - count(DISTINCT provider_id) FROM providers"]
    + [f"SELECT 'rule', '{c}', count_if(({_NORM[c]}) <= 0) FROM providers"
       for c in ["years_experience", "provider_panel_size", "avg_visit_duration_min"]]
    + [f"SELECT 'rule', 'overbooking_index', count_if(({_NORM['overbooking_index']}) < 0) FROM providers"]
    + [f"SELECT 'categories', '{c}', count(DISTINCT {c}) - count(DISTINCT {sql_text.title(sql_text.strip(c))}) "
       f"FROM providers" for c in _PROVIDER_TEXT]
)


def date_order_audit_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dates that contradict each other, the wait or the load time, and how many a day-first reading explains."""
    in_order = lambda first, second: first <= second
    loaded = lambda day: day <= F.to_date("ingested_at")
    wait = F.when((F.col("wait_days") >= 0) & ~F.isnan("wait_days"), F.col("wait_days"))
    checks = {
        "appointments": [
            DateCheck("scheduled_order", ("scheduled_date", "appointment_date"), in_order),
            DateCheck("wait", ("scheduled_date", "appointment_date"), lambda first, second: F.date_diff(second, first) == wait),
            DateCheck("appointment_load", ("appointment_date",), loaded),
        ],
        "workflow_tasks": [
            DateCheck("completed_order", ("created_date", "completed_date"), in_order),
            DateCheck("created_load", ("created_date",), loaded),
            DateCheck("completed_load", ("completed_date",), loaded),
        ],
        "patients": [DateCheck("registration_order", ("dob", "registration_date"), in_order)],
    }
    found = [check_dates(common.raw(spark, source_dir, table), table, own) for table, own in checks.items()]
    return found[0].union(found[1]).union(found[2])
