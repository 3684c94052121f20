"""Every record of an extract is either loaded unchanged or set aside with its reason."""

from pathlib import Path

from pyspark.sql.types import StructType

from wardline.sources.extracts import load_extract

# An extract made up for the test, damaged on purpose.
EXTRACT = '''id,minutes,note,at
1,2.5,"two
lines, ""quoted""",2024-01-02T03:04:05.000000
2,abc,"x, y",2024-01-02T03:04:05.000000
3,1.0,short
4,NaN,"a,b",2024-01-02T03:04:05.000000,x
5,,"",
6,1.0,z,yesterday
,NaN,last,2024-01-02T03:04:05.000000
'''


def test_records_are_loaded_or_set_aside(spark, scratch_dir):
    path = Path(scratch_dir, "extract.csv")
    path.write_text(EXTRACT)
    schema = StructType.fromDDL("id int, minutes double, note string, at timestamp_ntz")
    loaded, malformed = load_extract(spark, str(path), schema, scratch_dir + "/tables")
    rows = {r["id"]: r for r in loaded.collect()}
    assert rows.keys() == {1, 5, None}
    assert rows[1]["note"] == 'two\nlines, "quoted"' and rows[1]["minutes"] == 2.5
    assert (rows[5]["minutes"], rows[5]["note"], rows[5]["at"]) == (None, "", None)
    assert rows[None]["minutes"] != rows[None]["minutes"]
    assert {r["id"]: r["reason"] for r in malformed.collect()} == {
        2: "bad number", 3: "missing field", 4: "extra field", 6: "bad value"}
    assert {r["_record"] for r in malformed.collect()} <= {line for line in EXTRACT.split("\n")}
