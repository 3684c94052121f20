import random
from datetime import date, timedelta

from wardline.plans import waitlist

SCHEMA = "appointment_id string, patient_id string, provider_id string, department_id string, scheduled_date date, appointment_date date, status string"


def one_by_one(rows):
    """Every slot in turn looks at all appointments."""
    rows = [r for r in rows if None not in r[:4] and r[5] is not None]
    moved, out = set(), set()
    for slot in sorted((r for r in rows if r[6] == "Cancelled"), key=lambda r: (r[5], r[0])):
        free = [r for r in rows if r[6] == "Completed" and r[2:4] == slot[2:4] and r[1] != slot[1] and r[0] not in moved
                and r[4] is not None and r[4] < slot[5] < r[5]]
        if free:
            best = min(free, key=lambda r: (r[4], r[0]))
            moved.add(best[0])
            out.add((slot[0], best[0], best[1], *slot[2:4], slot[5], (best[5] - slot[5]).days))
    return out


def test_slots_go_to_the_longest_waiting(spark):
    draw = random.Random(11)
    some = lambda values: draw.choice(values)
    rows = []
    for i in range(1200):
        asked = date(2024, 1, 1) + timedelta(draw.randrange(40))
        rows.append((f"A{i:04d}", some(["p1", "p2", "p3", "p4", None]), some(["x", "y", "z", None]), some(["d", "e"]),
                     some([asked] * 9 + [None]), some([asked + timedelta(draw.randrange(-2, 20))] * 9 + [None]),
                     some(["Cancelled", "Completed", "Completed", "No Show", None])))
    want = one_by_one(rows)
    draw.shuffle(rows)
    found = [tuple(r) for r in waitlist.fill_slots(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert len(want) > 50 and len(found) == len(want) and set(found) == want
    assert waitlist.fill_slots(spark.createDataFrame([], SCHEMA)).collect() == []


def test_no_appointment_appears_twice(spark, odd_dir):
    rows = waitlist.fill_cancelled_slots_job(spark, odd_dir).collect()
    ids = [i for r in rows for i in (r["slot_id"], r["moved_id"])]
    assert rows and len(set(ids)) == len(ids) and all(r["days_saved"] >= 1 for r in rows)
