"""Date parsing and elapsed-time arithmetic on timestamps without zone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions.text import strip_ws

# Date forms tried in this order; the first that yields a real date wins.
# Each may be followed by a time of day, " H:mm" or " H:mm:ss".
DATE_FORMATS = [
    "yyyy-MM-dd",
    "yyyy/M/d",
    "M/d/yyyy",
    "d/M/yyyy",
    "dd-MM-yyyy",
    "MMM d, yyyy",
    "d MMM yyyy",
]

# A form can only match text whose start has this shape; checking the shape first
# skips parse attempts that are bound to fail (a failed parse is costly).
def _form_start(fmt: str, day_text: Column) -> Column | None:
    first = F.substring(day_text, 1, 1)
    is_letter = F.upper(first) != F.lower(first)
    slash = F.instr(day_text, "/")
    space = F.instr(day_text, " ")
    return {
        "yyyy-MM-dd": F.substring(day_text, 5, 1) == "-",
        "yyyy/M/d": slash == 5,
        "M/d/yyyy": slash.between(2, 3),
        "d/M/yyyy": slash.between(2, 3),
        "dd-MM-yyyy": F.substring(day_text, 3, 1) == "-",
        "MMM d, yyyy": is_letter,
        "d MMM yyyy": space.between(2, 3),
    }.get(fmt)


# A time of day: hour of one or two digits, minutes, optional seconds.
_TIME = r"^[0-9]{1,2}:[0-9]{2}(:[0-9]{2})?$"

MICROS_PER_DAY = 86_400_000_000


def _date_parts(col: Column | str) -> tuple[Column, Column, Column, Column]:
    """Date text and hour, minute, second (0 when absent) of trimmed date-time text.

    A time of day is the last space-separated word when it has the ``H:mm`` or
    ``H:mm:ss`` shape; the date text is what comes before it.
    """
    s = strip_ws(col)
    last_word = F.substring_index(s, " ", -1)
    has_time = F.instr(s, ":") > 0
    timed = has_time & last_word.rlike(_TIME) & (F.length(s) > F.length(last_word))
    day_text = F.when(timed, F.substring(s, F.lit(1), F.length(s) - F.length(last_word) - 1)).otherwise(s)
    parts = F.split(last_word, ":")
    nums = []
    for i in range(3):
        part = F.when(timed & (F.size(parts) > i), parts[i].cast("int"))
        nums.append(F.coalesce(part, F.lit(0)))
    return day_text, nums[0], nums[1], nums[2]


def _compose(day_text: Column, h: Column, m: Column, sec: Column, formats: list[str] | None) -> Column:
    attempts = []
    for fmt in formats or DATE_FORMATS:
        parsed = F.try_to_date(day_text, fmt)
        start = _form_start(fmt, day_text)
        attempts.append(F.when(start, parsed) if start is not None else parsed)
    day = F.coalesce(*attempts)
    valid_time = (h <= 23) & (m <= 59) & (sec <= 59)
    return F.when(valid_time, day.cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), h, m, sec))


def parse_dates(col: Column | str, formats: list[str] | None = None) -> Column:
    """Read mixed-form date text as ``timestamp_ntz``; unreadable or impossible dates give null.

    The text is trimmed of Unicode white space. The date part is read by the
    first matching form; a time of day, when present, must be a real time
    (hour 0-23, minutes and seconds 0-59) or the value is unreadable.
    """
    return _compose(*_date_parts(col), formats)


def with_parsed_dates(df: DataFrame, columns: dict[str, str], formats: list[str] | None = None) -> DataFrame:
    """Add parsed timestamps ``{output: source text column}``, as :func:`parse_dates` reads them.

    The date text and time parts are projected first and then parsed, so each
    regular expression runs once per value and the generated code stays small
    enough for whole-stage code generation.
    """
    parts = {}
    for out, src in columns.items():
        for name, expr in zip(("day", "h", "m", "s"), _date_parts(src)):
            parts[f"__{out}__{name}"] = expr
    staged = df.withColumns(parts)
    parsed = {
        out: _compose(*[F.col(f"__{out}__{n}") for n in ("day", "h", "m", "s")], formats) for out in columns
    }
    return staged.withColumns(parsed).drop(*parts)


def elapsed_days(start: Column | str, end: Column | str) -> Column:
    """Whole 24-hour days from ``start`` to ``end``, rounded down (so possibly negative)."""
    a = F.col(start) if isinstance(start, str) else start
    b = F.col(end) if isinstance(end, str) else end
    micros = F.timestamp_diff("MICROSECOND", a, b)
    day = F.lit(MICROS_PER_DAY)
    return ((micros - F.pmod(micros, day)) / day).cast("bigint")


def age_at_event(dob: Column | str, event: Column | str) -> Column:
    """Age in whole years at an event: elapsed days floor-divided by 365."""
    days = elapsed_days(dob, event)
    return ((days - F.pmod(days, F.lit(365))) / F.lit(365)).cast("bigint")


def age_years(dob: Column | str, as_of: Column) -> Column:
    """Fractional age: elapsed whole days divided by 365.25."""
    return elapsed_days(dob, as_of) / F.lit(365.25)


# Right-closed age bands: (lower, upper] and their labels, in order.
AGE_BANDS = [(0, 18, "0-18"), (18, 35, "19-35"), (35, 50, "36-50"), (50, 65, "51-65"), (65, 120, "65+")]


def age_band(age: Column) -> Column:
    """Label of the right-closed band holding ``age``; ages <= 0 or > 120 give null."""
    expr = None
    for lo, hi, label in AGE_BANDS:
        cond = (age > lo) & (age <= hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def month_of(col: Column | str) -> Column:
    """First day of the calendar month."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trunc(c.cast("date"), "month")
