"""Checks of dates against each other, with the share of contradictions that another reading of the text would explain."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions import flag, with_parsed_dates

#: ``5/4/2023`` reads month first; these forms read it day first.
DAY_FIRST = ["d/M/yyyy"]


@dataclass(frozen=True)
class DateCheck:
    """``holds`` gets the days read from the text columns ``dates`` and is null where a value it needs is missing."""

    name: str
    dates: tuple[str, ...]
    holds: Callable[..., Column]


def check_dates(df: DataFrame, table: str, checks: list[DateCheck]) -> DataFrame:
    """Per check: rows ``compared``, ``conflicts`` among them, and those ``explained`` if dates are read day first.

    One pass over the table, whatever the number of checks.
    """
    columns = sorted({c for check in checks for c in check.dates})
    read = with_parsed_dates(with_parsed_dates(df, {f"_usual_{c}": c for c in columns}), {f"_other_{c}": c for c in columns}, DAY_FIRST)
    counts = []
    for check in checks:
        readings = product(*([F.to_date(f"_usual_{c}"), F.to_date(f"_other_{c}")] for c in check.dates))
        usual, *others = (check.holds(*days) for days in readings)
        explained = reduce(lambda a, b: a | b, (F.coalesce(o, F.lit(False)) for o in others))
        total = lambda condition: F.coalesce(F.sum(flag(condition)), F.lit(0)).cast("bigint")
        counts.append(F.struct(
            F.lit(table).alias("table_name"), F.lit(check.name).alias("check_name"), total(usual.isNotNull()).alias("compared"),
            total(~usual).alias("conflicts"), total(~usual & explained).alias("explained")))
    return read.agg(F.array(*counts).alias("checks")).select(F.explode("checks").alias("c")).select("c.*")
