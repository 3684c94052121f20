"""The unified patient register: one record per patient, with conflicting entries set aside for review."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardline.plans import common, sql_text

UNKNOWN = "Unknown"
#: A recorded condition stands against a record without it.
CHRONIC_FLAGS = ["chronic_diabetes", "chronic_hypertension"]


def unify_patients(patients: DataFrame) -> DataFrame:
    """One row per ``patient_id``: each column settled on its own, with ``source_rows`` and the names of ``conflicts``.

    Null and 'Unknown' are no values. Of several values the smallest is taken, of the
    chronic flags the largest.
    """
    fields = [f for f in patients.schema if f.name != "patient_id"]
    known = {f.name: F.when(F.col(f.name) != UNKNOWN, F.col(f.name)) if isinstance(f.dataType, T.StringType) else F.col(f.name) for f in fields}
    found = patients.groupBy("patient_id").agg(
        *(F.min(c).alias(f"_low_{name}") for name, c in known.items()), *(F.max(c).alias(f"_high_{name}") for name, c in known.items()),
        F.count(F.lit(1)).alias("source_rows"))
    settled = []
    for f in fields:
        value = F.col(f"_high_{f.name}" if f.name in CHRONIC_FLAGS else f"_low_{f.name}")
        settled.append((F.coalesce(value, F.lit(UNKNOWN)) if isinstance(f.dataType, T.StringType) else value).alias(f.name))
    differing = F.array(*(F.when(F.col(f"_low_{name}") != F.col(f"_high_{name}"), name) for name in sorted(known)))
    return found.select("patient_id", *settled, "source_rows", F.array_compact(differing).alias("conflicts"))


def unify_patients_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the unified register, and all cleaned rows of patients with conflicts to a review table."""
    patients = common.clean_patients(spark, source_dir)
    unified = common.publish(unify_patients(patients), spark, source_dir, "unified_patients")
    in_conflict = unified.where(F.size("conflicts") > 0).select("patient_id")
    common.publish(patients.join(in_conflict, "patient_id", "left_semi"), spark, source_dir, "patient_conflicts")
    return unified


_COLUMNS = {"first_name": "text", "last_name": "text", "gender": "text", "dob": "date", "registration_date": "date", "postal_code": "text",
            "region": "text", "insurance_type": "text", "chronic_diabetes": "flag", "chronic_hypertension": "flag"}
_VALUE = {"text": "coalesce(min(nullif({0}, 'Unknown')), 'Unknown')", "date": "min({0})", "flag": "max({0})"}
_KNOWN = {"text": "nullif({0}, 'Unknown')", "date": "{0}", "flag": "{0}"}

UNIFY_PATIENTS_SQL = f"""
SELECT patient_id, {", ".join(_VALUE[kind].format(c) + " AS " + c for c, kind in _COLUMNS.items())}, count(*) AS source_rows,
       list_filter([{", ".join(f"CASE WHEN count(DISTINCT {_KNOWN[_COLUMNS[c]].format(c)}) > 1 THEN '{c}' END" for c in sorted(_COLUMNS))}],
                   lambda c: c IS NOT NULL) AS conflicts
FROM ({sql_text.CLEANED_PATIENTS}) p GROUP BY patient_id"""
