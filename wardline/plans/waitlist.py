"""What an automatic waitlist would save: cancelled appointments go to patients who wait for the same provider."""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.streaming.appointments import upsert_appointments_job

CALENDAR = ["provider_id", "department_id"]
FILLED = "slot_id string, moved_id string, patient_id string, provider_id string, department_id string, slot_day date, days_saved long"


def fill_slots(current: DataFrame) -> DataFrame:
    """One row per cancelled appointment in ``current`` whose slot a waiting patient could have taken.

    Slots are offered by day, then id, each to the longest waiting patient whose own
    appointment is later. A moved appointment moves once, and its old slot stays empty.
    Rows without an id, patient, provider, department or day take no part.

    Every provider's calendar is read in order of days, as slots and as patients who
    begin to wait, so that a task holds only those who wait at the time.
    """
    day, asked = F.to_date("appointment_date"), F.to_date("scheduled_date")
    is_slot = F.col("status") == "Cancelled"
    events = current.where(is_slot | ((F.col("status") == "Completed") & (asked < day))).select(
        *CALENDAR, F.when(is_slot, day).otherwise(asked).alias("at"), (~is_slot).alias("waits"), "appointment_id", "patient_id", day.alias("day")
    ).dropna()

    def offer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        calendar, waiting = None, []
        for batch in batches:
            filled = []
            for provider, department, at, waits, own_id, patient, own_day in batch.itertuples(index=False, name=None):
                if calendar != (provider, department):
                    calendar, waiting = (provider, department), []
                if waits:
                    heappush(waiting, (at, own_id, patient, own_day))
                    continue
                same_patient = []
                while waiting:
                    first = heappop(waiting)
                    if first[3] <= at:  # seen by now
                        continue
                    if first[2] != patient:
                        filled.append((own_id, first[1], first[2], provider, department, at, (first[3] - at).days))
                        break
                    same_patient.append(first)
                for one in same_patient:
                    heappush(waiting, one)
            yield pd.DataFrame(filled, columns=[c.split()[0] for c in FILLED.split(", ")])

    # On a day, slots come before the patients who begin to wait.
    ordered = events.repartition(*CALENDAR).sortWithinPartitions(*CALENDAR, "at", "waits", "appointment_id")
    return ordered.mapInPandas(offer, FILLED)


def fill_cancelled_slots_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cancelled slots that waiting patients could have taken, with the days of waiting saved."""
    return fill_slots(upsert_appointments_job(spark, source_dir))
