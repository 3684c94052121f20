"""Loading of CSV extracts that may hold malformed records: each record is loaded or set aside with its reason."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardline.sources.raw import CSV_FORMAT
from wardline.sources.sinks import write_table

RECORD = "_record"
#: A quoted field, with doubled quotes inside.
QUOTED = '"(?:[^"]++|"")*+"'


def split_records(spark: SparkSession, path: str, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """The readable records of a header CSV, and the malformed ones.

    Malformed records keep what could be read of them, their original text as
    ``_record``, and a ``reason``: 'missing field', 'extra field', 'bad number' or, for
    other types, 'bad value'. A line break inside quotes belongs to its value. An empty
    field is null, a quoted empty one the empty text.
    """
    with_record = T.StructType([*schema.fields, T.StructField(RECORD, T.StringType())])
    records = (
        spark.read.options(**CSV_FORMAT).option("multiLine", True).option("nullValue", "\0")
        .option("columnNameOfCorruptRecord", RECORD).schema(with_record).csv(path)
    )
    as_text = ", ".join(f"`{f.name}` string" for f in schema)
    fields = F.size(F.split(F.regexp_replace(RECORD, QUOTED, ""), ",", -1))
    text = F.from_csv(RECORD, as_text, {"escape": '"'})
    numbers = [f for f in schema if isinstance(f.dataType, T.NumericType)]
    bad_number = F.exists(
        F.array(*(text[f.name].isNotNull() & text[f.name].try_cast(f.dataType).isNull() for f in numbers)), lambda bad: bad
    ) if numbers else F.lit(False)
    reason = (
        F.when(fields < len(schema), "missing field").when(fields > len(schema), "extra field")
        .when(bad_number, "bad number").otherwise("bad value")
    )
    return records.where(F.col(RECORD).isNull()).drop(RECORD), records.where(F.col(RECORD).isNotNull()).withColumn("reason", reason)


def load_extract(spark: SparkSession, path: str, schema: T.StructType, root: str) -> tuple[DataFrame, DataFrame]:
    """Write an extract's readable records to the table ``loaded`` under ``root`` and the others to ``quarantine``; return both."""
    loaded, malformed = split_records(spark, path, schema)
    return (spark.read.parquet(write_table(loaded, f"{root}/loaded")), spark.read.parquet(write_table(malformed, f"{root}/quarantine")))
