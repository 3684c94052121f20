"""Session helpers: time zone, output locations and the checkpoint folder.

Jobs never create their own session; they take the caller's session and only
adjust runtime settings that make results independent of the machine (UTC time
zone) or let the JVM compile long cleaning rules. Where a job writes tables or models, the location comes from the
session, so the same code runs on a laptop and on a cluster with a shared file
system.
"""

from __future__ import annotations

import hashlib
import os
import re

from pyspark.sql import SparkSession

OUTPUT_DIR_KEY = "spark.wardline.outputDir"

#: The JVM never compiles a method of more than 8,000 bytes of bytecode. Cleaning rules generate
#: longer ones; with this limit Spark runs them as several short methods instead.
METHOD_LIMIT_KEY, METHOD_LIMIT = "spark.sql.codegen.hugeMethodLimit", "8000"


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC so text dates parse to stable wall-clock values.

    Also limits the length of generated methods, unless the session names a limit of its own.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    if spark.conf.get(METHOD_LIMIT_KEY, None) is None:
        spark.conf.set(METHOD_LIMIT_KEY, METHOD_LIMIT)
    return spark


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables and models.

    ``spark.wardline.outputDir`` when set, otherwise a ``wardline`` folder in the
    session's warehouse directory. Spark's default warehouse, below the working
    directory, may exist on one machine only; on a cluster the folder for checkpoints,
    which all executors share, takes its place when the session names one.
    """
    root = spark.conf.get(OUTPUT_DIR_KEY, None)
    if not root:
        parent = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        on_one_machine = re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master)
        if not on_one_machine and parent.removeprefix("file:") == os.path.join(os.getcwd(), "spark-warehouse"):
            parent = _named_checkpoint_dir(spark) or parent
        root = parent.rstrip("/") + "/wardline"
    return root.rstrip("/")


def _named_checkpoint_dir(spark: SparkSession) -> str | None:
    """The folder that the session's settings name for checkpoints."""
    return spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir")


def dataset_tag(source_dir: str) -> str:
    """Short, stable folder name for one source location, so outputs of different sources never mix."""
    clean = source_dir.rstrip("/")
    base = re.sub(r"[^A-Za-z0-9_.-]", "_", os.path.basename(clean)) or "data"
    digest = hashlib.sha1(clean.encode("utf-8")).hexdigest()[:8]
    return f"{base}-{digest}"


def output_path(spark: SparkSession, source_dir: str, name: str) -> str:
    """Location of the output table or model ``name`` derived from ``source_dir``."""
    return f"{output_root(spark)}/{dataset_tag(source_dir)}/{name}"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for reliable checkpoints.

    The cluster names it in ``spark.checkpoint.dir``; only when neither that
    setting nor the context's folder is set does this fall back to a
    ``_checkpoints`` folder under :func:`output_root`.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    sc.setCheckpointDir(_named_checkpoint_dir(spark) or output_root(spark) + "/_checkpoints")
    return sc.getCheckpointDir()


def materialize(df):
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    For small intermediate results that several later steps read: they read the
    stored rows instead of re-running the plan that produced them, and a lost
    executor does not force that plan to run again.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
