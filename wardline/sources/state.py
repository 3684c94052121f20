"""Tables that only grow: every load is appended as plain Parquet, and readers pick the rows that count."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_appended(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All rows appended at ``path``; an empty table before the first load. Any other failure is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], schema)
        raise


def append_new(rows: DataFrame, path: str, loaded_at: str = "ingested_at") -> None:
    """Append the distinct ``rows`` that are not there yet, so that a load that comes again adds nothing.

    Equal rows have equal load times; of the stored rows, only those from the load's own time span are read.
    """
    first, last = rows.agg(F.min(loaded_at), F.max(loaded_at)).first()
    if first is not None:
        stored = read_appended(rows.sparkSession, path, rows.schema).where(F.col(loaded_at).between(F.lit(first), F.lit(last)))
        rows.subtract(stored).write.mode("append").parquet(path)
