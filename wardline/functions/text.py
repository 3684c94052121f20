"""Text normalisation: padding, case, identifiers and coded values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space (the White_Space property): tab to carriage return, space,
# next line, no-break space, ogham space, the typographic spaces U+2000 to U+200A,
# line and paragraph separators, narrow no-break, medium mathematical and
# ideographic space. Spark's trim() without arguments removes only the ASCII space.
WHITE_SPACE_CHARS = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)
# The same set as a regular-expression class, for patterns that need it.
WHITE_SPACE = (
    r"[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

# Task-type spellings (after trim and lower case) and the label each one means.
TASK_TYPE_ALIASES = {
    "spreadsheet": "Excel Report",
    "excel report": "Excel Report",
    "manual report": "Excel Report",
    "excel": "Excel Report",
    "claim": "Claim Review",
    "claim review": "Claim Review",
    "claims review": "Claim Review",
    "patient follow-up": "Patient Follow-Up",
    "patient followup": "Patient Follow-Up",
    "followup": "Patient Follow-Up",
    "follow-up": "Patient Follow-Up",
    "lab": "Lab Follow-Up",
    "lab followup": "Lab Follow-Up",
    "lab follow-up": "Lab Follow-Up",
    "diagnostic followup": "Lab Follow-Up",
    "data entry": "Data Entry",
    "data-entry": "Data Entry",
    "entry": "Data Entry",
    "manual entry": "Data Entry",
    "scheduling": "Scheduling",
    "schedule": "Scheduling",
    "sched": "Scheduling",
    "booking": "Scheduling",
    "billing review": "Billing Review",
}

# Error-flag spellings, matched exactly (case-sensitive, untrimmed).
ERROR_FLAG_YES = ["Y", "Yes", "TRUE", "1", "Error"]
ERROR_FLAG_NO = ["N", "No", "FALSE", "0"]

# Gender spellings (after trim and lower case) and the value each one means.
GENDER_ALIASES = {
    "female": "Female",
    "f": "Female",
    "woman": "Female",
    "male": "Male",
    "m": "Male",
    "man": "Male",
    "other": "Other",
}

# Canadian-style postal code: letter, digit, letter, optional space, digit, letter, digit.
POSTAL_CODE_PATTERN = r"^[A-Z][0-9][A-Z] ?[0-9][A-Z][0-9]$"
# Placeholder postal code written by the source system when none was given.
DEFAULT_POSTAL_CODE = "A1A 1A1"

# Display names for importance features whose title-cased name reads badly.
FEATURE_LABEL_OVERRIDES = {
    "Emr": "EMR",
    "Paper Form": "Paper Forms",
    "Manual Minutes": "Manual Processing Time",
    "Manual Workload Multiplier": "Workload Pressure",
}


def _lookup(mapping: dict[str, str]) -> Column:
    return F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])


def strip_ws(col: Column | str) -> Column:
    """Remove Unicode white space at both ends; null stays null."""
    return F.trim(F.col(col) if isinstance(col, str) else col, F.lit(WHITE_SPACE_CHARS))


def title_case(col: Column | str) -> Column:
    """Capitalise the first letter after every non-letter and lower-case the rest.

    ``o'neil-SMITH`` becomes ``O'Neil-Smith``; accented letters count as letters.
    ``initcap`` starts a word only after a space, so a space is put after every
    non-letter, ``initcap`` applied, and exactly those spaces removed again
    (each non-letter is followed by its own inserted space, so the pairs are
    matched in order).
    """
    c = F.col(col) if isinstance(col, str) else col
    spaced = F.regexp_replace(c, r"(\P{L})", "$1 ")
    return F.regexp_replace(F.initcap(spaced), r"(\P{L}) ", "$1")


def normalize_patient_id(col: Column | str) -> Column:
    """All digits of the text, zero-padded to at least seven, prefixed ``P``; no digit gives null."""
    c = F.col(col) if isinstance(col, str) else col
    digits = F.regexp_replace(c, r"[^0-9]", "")
    padded = F.when(F.length(digits) < 7, F.lpad(digits, 7, "0")).otherwise(digits)
    return F.when(F.length(digits) > 0, F.concat(F.lit("P"), padded))


def normalize_status(col: Column | str) -> Column:
    """Map free-text appointment status to Completed, No Show, Cancelled, Rescheduled or null.

    Rules apply to the trimmed, lower-cased text in order; the first that holds wins.
    """
    s = F.lower(strip_ws(col))
    return (
        F.when(s.isin("completed", "complete", "done"), F.lit("Completed"))
        .when(s.contains("no") & s.contains("show"), F.lit("No Show"))
        .when(s.contains("cancel"), F.lit("Cancelled"))
        .when(s.contains("resched") | s.contains("re-sched") | s.contains("moved"), F.lit("Rescheduled"))
    )


def normalize_error_flag(col: Column | str) -> Column:
    """Y, N or Unknown from the exact error-flag spelling."""
    c = F.col(col) if isinstance(col, str) else col
    return (
        F.when(c.isin(ERROR_FLAG_YES), F.lit("Y"))
        .when(c.isin(ERROR_FLAG_NO), F.lit("N"))
        .otherwise(F.lit("Unknown"))
    )


def normalize_task_type(col: Column | str) -> Column:
    """Trim, lower-case and map a task-type spelling to its label; unknown text stays lower-cased."""
    key = F.lower(strip_ws(col))
    return F.coalesce(F.try_element_at(_lookup(TASK_TYPE_ALIASES), key), key)


def normalize_gender(col: Column | str) -> Column:
    """Female, Male, Other or Unknown from a free spelling."""
    key = F.lower(strip_ws(col))
    return F.coalesce(F.try_element_at(_lookup(GENDER_ALIASES), key), F.lit("Unknown"))


def normalize_postal_code(col: Column | str) -> Column:
    """Valid codes written as ``K1A 0B1``; invalid codes and the default placeholder give null."""
    s = F.upper(strip_ws(col))
    compact = F.replace(s, F.lit(" "), F.lit(""))
    formatted = F.concat(F.substring(compact, 1, 3), F.lit(" "), F.substring(compact, 4, 3))
    return F.when(s.rlike(POSTAL_CODE_PATTERN) & (formatted != F.lit(DEFAULT_POSTAL_CODE)), formatted)


def comorbidity_segment(diabetes: Column | str, hypertension: Column | str) -> Column:
    """Both, Diabetes only, Hypertension only or Neither; null when a flag is null."""
    d = F.col(diabetes) if isinstance(diabetes, str) else diabetes
    h = F.col(hypertension) if isinstance(hypertension, str) else hypertension
    return (
        F.when(d.isNull() | h.isNull(), F.lit(None).cast("string"))
        .when((d == 1) & (h == 1), F.lit("Both"))
        .when(d == 1, F.lit("Diabetes only"))
        .when(h == 1, F.lit("Hypertension only"))
        .otherwise(F.lit("Neither"))
    )


def feature_label(col: Column | str) -> Column:
    """Display label of a model feature: prefixes removed, words title-cased, known names replaced."""
    c = F.col(col) if isinstance(col, str) else col
    bare = F.replace(F.replace(c, F.lit("task_type_"), F.lit("")), F.lit("system_used_"), F.lit(""))
    titled = title_case(F.replace(bare, F.lit("_"), F.lit(" ")))
    return F.coalesce(F.try_element_at(_lookup(FEATURE_LABEL_OVERRIDES), titled), titled)
