"""Numeric coercion, rounding and flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardline.functions.text import strip_ws

_LONG_LIMIT = 9.2e18
_DECIMAL = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def coerce_decimal(col: Column | str) -> Column:
    """Trimmed text read as a double; anything but a decimal number (``12d``, ``NaN``) gives null."""
    text = strip_ws(col)
    return F.when(text.rlike(_DECIMAL), text.try_cast("double"))


def coerce_whole(col: Column | str) -> Column:
    """Trimmed text read as a whole number (``12.0`` gives 12); fractions and junk give null."""
    x = coerce_decimal(col)
    whole = (x == F.floor(x)) & (F.abs(x) < F.lit(_LONG_LIMIT))
    return F.when(whole, x.cast("bigint"))


def flag(condition: Column) -> Column:
    """1 when the condition holds, else 0 (a null condition gives 0)."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))


def round_half_even(col: Column | str, digits: int = 2) -> Column:
    """Round half to even at ``digits`` decimals, as NumPy rounds percentages."""
    c = F.col(col) if isinstance(col, str) else col
    scale = float(10**digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def overall_risk(multiplier: Column | str, denial: Column | str, lab_delay: Column | str) -> Column:
    """Workload multiplier plus claim denial risk plus lab delay risk; null if any is null."""
    cols = [F.col(c) if isinstance(c, str) else c for c in (multiplier, denial, lab_delay)]
    return cols[0] + cols[1] + cols[2]
