"""SQL text of the cleaning rules, for the reference queries that check the Spark jobs.

The reference queries are plain SQL over the raw tables registered as views
under their own names; these helpers write the same rules as the column
functions in :mod:`wardline.functions`, independently, as SQL expressions.
"""

from __future__ import annotations

from wardline.functions.text import (
    ERROR_FLAG_NO,
    ERROR_FLAG_YES,
    FEATURE_LABEL_OVERRIDES,
    GENDER_ALIASES,
    TASK_TYPE_ALIASES,
    WHITE_SPACE,
)

# Each date form as a full-match pattern and the strptime format that reads it.
DATE_FORMS_SQL = [
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "%Y-%m-%d"),
    (r"^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}$", "%Y/%m/%d"),
    (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "%m/%d/%Y"),
    (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "%d/%m/%Y"),
    (r"^[0-9]{2}-[0-9]{2}-[0-9]{4}$", "%d-%m-%Y"),
    (r"^[A-Za-z]{3} [0-9]{1,2}, [0-9]{4}$", "%b %d, %Y"),
    (r"^[0-9]{1,2} [A-Za-z]{3} [0-9]{4}$", "%d %b %Y"),
]
_DATE_TIME = r"^(.+?)(?: ([0-9]{1,2}):([0-9]{2})(?::([0-9]{2}))?)?$"


def q(text: str) -> str:
    """SQL string literal."""
    return "'" + text.replace("'", "''") + "'"


def strip(expr: str) -> str:
    return f"regexp_replace({expr}, {q('^' + WHITE_SPACE + '+|' + WHITE_SPACE + '+$')}, '', 'g')"


def title(expr: str) -> str:
    runs = f"regexp_extract_all({expr}, '(\\p{{L}}+|\\P{{L}}+)', 1)"
    return (
        f"CASE WHEN {expr} IS NOT NULL THEN array_to_string(list_transform({runs}, "
        f"lambda t: upper(t[1]) || lower(t[2:])), '') END"
    )


def parse_dates(expr: str) -> str:
    s = strip(expr)
    day_text = f"regexp_extract({s}, {q(_DATE_TIME)}, 1)"
    parts = [f"regexp_extract({s}, {q(_DATE_TIME)}, {g})" for g in (2, 3, 4)]
    nums = [f"(CASE WHEN {p} = '' THEN 0 ELSE CAST({p} AS INTEGER) END)" for p in parts]
    attempts = ", ".join(
        f"CASE WHEN regexp_full_match({day_text}, {q(rx)}) THEN try_strptime({day_text}, {q(fmt)}) END"
        for rx, fmt in DATE_FORMS_SQL
    )
    h, m, sec = nums
    return (
        f"(CASE WHEN {h} <= 23 AND {m} <= 59 AND {sec} <= 59 THEN "
        f"coalesce({attempts}) + to_seconds({h} * 3600 + {m} * 60 + {sec}) END)"
    )


def patient_id(expr: str) -> str:
    digits = f"regexp_replace({expr}, '[^0-9]', '', 'g')"
    return (
        f"CASE WHEN length({digits}) > 0 THEN 'P' || CASE WHEN length({digits}) < 7 "
        f"THEN lpad({digits}, 7, '0') ELSE {digits} END END"
    )


def status(expr: str) -> str:
    s = f"lower({strip(expr)})"
    return (
        f"CASE WHEN {s} IN ('completed', 'complete', 'done') THEN 'Completed' "
        f"WHEN contains({s}, 'no') AND contains({s}, 'show') THEN 'No Show' "
        f"WHEN contains({s}, 'cancel') THEN 'Cancelled' "
        f"WHEN contains({s}, 'resched') OR contains({s}, 're-sched') OR contains({s}, 'moved') THEN 'Rescheduled' END"
    )


def _in_list(values: list[str]) -> str:
    return ", ".join(q(v) for v in values)


def error_flag(expr: str) -> str:
    return (
        f"CASE WHEN {expr} IN ({_in_list(ERROR_FLAG_YES)}) THEN 'Y' "
        f"WHEN {expr} IN ({_in_list(ERROR_FLAG_NO)}) THEN 'N' ELSE 'Unknown' END"
    )


def _mapped(key: str, mapping: dict[str, str], default: str) -> str:
    whens = " ".join(f"WHEN {q(k)} THEN {q(v)}" for k, v in mapping.items())
    return f"CASE {key} {whens} ELSE {default} END"


def task_type(expr: str) -> str:
    key = f"lower({strip(expr)})"
    return _mapped(key, TASK_TYPE_ALIASES, key)


def gender(expr: str) -> str:
    return _mapped(f"lower({strip(expr)})", GENDER_ALIASES, "'Unknown'")


def postal_code(expr: str) -> str:
    s = f"upper({strip(expr)})"
    compact = f"replace({s}, ' ', '')"
    formatted = f"(substr({compact}, 1, 3) || ' ' || substr({compact}, 4, 3))"
    return (
        f"CASE WHEN regexp_full_match({s}, '^[A-Z][0-9][A-Z] ?[0-9][A-Z][0-9]$') "
        f"AND {formatted} <> 'A1A 1A1' THEN {formatted} END"
    )


def decimal(expr: str) -> str:
    v = f"TRY_CAST({strip(expr)} AS DOUBLE)"
    return f"CASE WHEN NOT isnan({v}) THEN {v} END"


def whole(expr: str) -> str:
    v = decimal(expr)
    return f"CASE WHEN {v} = floor({v}) AND abs({v}) < 9.2e18 THEN CAST({v} AS BIGINT) END"


def elapsed_days(start: str, end: str) -> str:
    return f"CAST(floor((epoch_us({end}) - epoch_us({start})) / 86400000000.0) AS BIGINT)"


def round_even(expr: str, digits: int = 2) -> str:
    scale = 10**digits
    return f"(round_even(({expr}) * {scale}.0, 0) / {scale}.0)"


def feature_label(expr: str) -> str:
    bare = f"replace(replace({expr}, 'task_type_', ''), 'system_used_', '')"
    titled = title(f"replace({bare}, '_', ' ')")
    return _mapped(titled, FEATURE_LABEL_OVERRIDES, titled)


# Cleaned tables as CTE bodies over the raw views.
CLEANED_APPOINTMENTS = f"""
SELECT * FROM (
  SELECT appointment_id, {patient_id('patient_id')} AS patient_id, provider_id, department_id,
         {parse_dates('scheduled_date')} AS scheduled_date, {parse_dates('appointment_date')} AS appointment_date,
         visit_type, CASE WHEN wait_days >= 0 THEN wait_days END AS wait_days, {status('status')} AS status,
         future_no_show_flag, ingested_at
  FROM appointments
) a
WHERE appointment_id IS NOT NULL AND patient_id IS NOT NULL AND provider_id IS NOT NULL
  AND department_id IS NOT NULL AND scheduled_date IS NOT NULL AND appointment_date IS NOT NULL
  AND visit_type IS NOT NULL AND wait_days IS NOT NULL AND status IS NOT NULL
  AND future_no_show_flag IS NOT NULL AND ingested_at IS NOT NULL
"""

CLEANED_PATIENTS = f"""
SELECT patient_id,
       coalesce({title('first_name')}, 'Unknown') AS first_name,
       coalesce({title('last_name')}, 'Unknown') AS last_name,
       {gender('gender')} AS gender,
       {parse_dates('dob')} AS dob,
       {parse_dates('registration_date')} AS registration_date,
       coalesce({postal_code('postal_code')}, 'Unknown') AS postal_code,
       coalesce(region, 'Unknown') AS region,
       coalesce(insurance_type, 'Unknown') AS insurance_type,
       chronic_diabetes, chronic_hypertension
FROM (
  SELECT DISTINCT replace(patient_id, 'PAT-', 'P') AS patient_id, {strip('first_name')} AS first_name,
         {strip('last_name')} AS last_name, {strip('gender')} AS gender, dob, registration_date, postal_code,
         {strip('region')} AS region, {strip('insurance_type')} AS insurance_type,
         chronic_diabetes, chronic_hypertension
  FROM patients
) p
"""

CLEANED_PROVIDERS = f"""
SELECT provider_id, department_id, specialty, years_experience, provider_panel_size,
       avg_visit_duration_min, overbooking_index,
       CASE WHEN overbooking_index > 1.5 THEN 1 ELSE 0 END AS high_admin_strain_flag, source_line
FROM (
  SELECT *, row_number() OVER (PARTITION BY provider_id ORDER BY source_line) AS rn
  FROM (
    SELECT upper({strip('provider_id')}) AS provider_id, upper({strip('department_id')}) AS department_id,
           {title(strip('specialty'))} AS specialty,
           {whole('years_experience')} AS years_experience, {whole('provider_panel_size')} AS provider_panel_size,
           {decimal('avg_visit_duration_min')} AS avg_visit_duration_min,
           {decimal('overbooking_index')} AS overbooking_index, source_line
    FROM providers
  ) n
) r
WHERE rn = 1
"""

CLEANED_WORKFLOW_TASKS = f"""
SELECT task_id, department_id, task_type, system_used, manual_minutes, created_date, completed_date,
       error_flag, ingested_at, {elapsed_days('created_date', 'completed_date')} AS processing_days
FROM (
  SELECT task_id, department_id, {task_type('task_type')} AS task_type, system_used, manual_minutes,
         {parse_dates('created_date')} AS created_date, {parse_dates('completed_date')} AS completed_date,
         {error_flag('error_flag')} AS error_flag, ingested_at
  FROM (SELECT DISTINCT * FROM workflow_tasks WHERE manual_minutes BETWEEN 0 AND 720 AND NOT isnan(manual_minutes)) d
) t
"""
