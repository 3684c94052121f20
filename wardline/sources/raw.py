"""Fixed schemas of the raw extracts and their readers.

Raw text stays text: cleaning decides how to read it. Only values the source
system types itself (flags, wait days, minutes, load times) are typed on read.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, D, L, I, TS = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "departments": _schema(
        ("department_id", S), ("department_name", S), ("location", S), ("annual_budget", D),
        ("base_wait_days", L), ("manual_workload_multiplier", D), ("claim_denial_risk", D),
        ("lab_delay_risk", D),
    ),
    "profile_actions": _schema(("profile_name", S), ("action_rank", I), ("action_text", S)),
    "providers": _schema(
        ("provider_id", S), ("department_id", S), ("specialty", S), ("years_experience", S),
        ("provider_panel_size", S), ("avg_visit_duration_min", S), ("overbooking_index", S),
        ("source_line", L),
    ),
    "patients": _schema(
        ("patient_id", S), ("first_name", S), ("last_name", S), ("gender", S), ("dob", S),
        ("registration_date", S), ("postal_code", S), ("region", S), ("insurance_type", S),
        ("chronic_diabetes", I), ("chronic_hypertension", I),
    ),
    "appointments": _schema(
        ("appointment_id", S), ("patient_id", S), ("provider_id", S), ("department_id", S),
        ("scheduled_date", S), ("appointment_date", S), ("visit_type", S), ("wait_days", D),
        ("status", S), ("future_no_show_flag", I), ("ingested_at", TS),
    ),
    "workflow_tasks": _schema(
        ("task_id", S), ("department_id", S), ("task_type", S), ("system_used", S),
        ("manual_minutes", D), ("created_date", S), ("completed_date", S), ("error_flag", S),
        ("ingested_at", TS),
    ),
}

RAW_TABLES = list(RAW_SCHEMAS)

# Text that a CSV export writes for a missing value; read back as null.
MISSING_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]


#: How CSV files are written and read, so that no value changes on the way.
CSV_FORMAT = {
    "header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def raw_path(source_dir: str, table: str) -> str:
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def read_raw(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read one raw extract from Parquet with its fixed schema."""
    return spark.read.schema(RAW_SCHEMAS[table]).parquet(raw_path(source_dir, table))


def read_csv(spark: SparkSession, path: str, schema: T.StructType, missing: Collection[str] = MISSING_TOKENS) -> DataFrame:
    """Read a header CSV with a fixed schema; texts in ``missing`` and NaN numbers become null.

    Values are compared untrimmed, as an exporter writes them. An empty field is
    null, a quoted empty one is the empty text.
    """
    df = spark.read.options(**CSV_FORMAT).option("multiLine", True).option("nullValue", "\0").schema(schema).csv(path)
    cols = []
    for field in schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, T.StringType) and missing:
            c = F.when(~c.isin(list(missing)), c)
        elif isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            c = F.when(~F.isnan(c), c)
        cols.append(c.alias(field.name))
    return df.select(*cols)
