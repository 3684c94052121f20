"""Helpers shared by the corpus operators: reading tables, storing intermediate results, native word splitting."""

from __future__ import annotations

import ctypes
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline import session

#: Words are runs of characters other than the space and the ASCII control blanks (tab to carriage return).
BLANKS = r"[\x20\x09-\x0D]"


BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def bound_batches(spark: SparkSession) -> None:
    """Hand rows to Python in batches of a few MB, unless the session says otherwise: texts may be long."""
    if spark.conf.get(BATCH_BYTES, None) is None:
        spark.conf.set(BATCH_BYTES, "8m")


def read(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """The Parquet table ``table`` of a source folder."""
    bound_batches(spark)
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{table}.parquet")


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder path for this run in the folder that all executors share."""
    return f"{session.checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared folder and return the written table.

    Later steps read the stored rows, so a lost executor never makes the plan
    behind them run again, and Spark knows the table's true size when it picks
    a join.
    """
    spark = df.sparkSession
    bound_batches(spark)
    path = shared_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def release_memory() -> None:
    """Hand the memory that this process has freed back to the system."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only in the GNU library
    if trim:
        trim(0)


def tidy(work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]):
    """``work`` for ``mapInArrow`` that ends by handing the memory it has freed back to the system.

    Spark keeps Python workers for later tasks; without this each of them holds on to
    what its largest task once needed.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            yield from work(batches)
        finally:
            release_memory()

    return run


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body refers to it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def words(text: Column) -> Column:
    """The words of ``text`` in order (empty array for null text)."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BLANKS + "+"), "")


def bucket(key: Column, modulus: int) -> Column:
    """``crc32`` of the key's text form modulo ``modulus``; null keys count as the empty text."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % modulus
