"""Column expressions used by the cleaning jobs and reports.

Every function takes and returns a :class:`pyspark.sql.Column` built only from
Spark's built-in expressions, so it runs inside whole-stage code generation and
needs no Python worker.
"""

from wardline.functions.dates import (
    age_at_event,
    age_band,
    age_years,
    elapsed_days,
    month_of,
    parse_dates,
    with_parsed_dates,
)
from wardline.functions.numbers import (
    coerce_decimal,
    coerce_whole,
    flag,
    overall_risk,
    round_half_even,
)
from wardline.functions.text import (
    comorbidity_segment,
    feature_label,
    normalize_error_flag,
    normalize_gender,
    normalize_patient_id,
    normalize_postal_code,
    normalize_status,
    normalize_task_type,
    strip_ws,
    title_case,
)

__all__ = [
    "age_at_event",
    "age_band",
    "age_years",
    "coerce_decimal",
    "coerce_whole",
    "comorbidity_segment",
    "elapsed_days",
    "feature_label",
    "flag",
    "month_of",
    "normalize_error_flag",
    "normalize_gender",
    "normalize_patient_id",
    "normalize_postal_code",
    "normalize_status",
    "normalize_task_type",
    "overall_risk",
    "parse_dates",
    "round_half_even",
    "strip_ws",
    "title_case",
    "with_parsed_dates",
]
