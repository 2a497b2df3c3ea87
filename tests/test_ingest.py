"""Raw JSON-line ingest: reference SQL, incremental runs and edge cases on made-up lines."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime

import pytest

from sensorlake.plans import ingest
from sensorlake.session import scratch_dir
from sensorlake.sources import raw_lines as R
from sensorlake.sources.ingest_log import IngestLog

QUERIES = [
    "customer_landing_ingest",
    "accelerometer_landing_ingest",
    "step_trainer_landing_ingest",
    "landing_quarantine",
    "landing_cast_failures",
    "landing_key_spellings",
    "landing_lines_incremental_ingest",
]


# Lines below are made up for the test; several are malformed on purpose.
T0 = datetime(2025, 3, 1, 6, 0, 0)
MADE_UP_LINES = [
    ("customer/landing/2025-03-01/a.json", 1, '{"customerName":"A", "serialNumber":" SN-1 ", "shareWithResearchAsOfDate":"2025-03-01"}'),
    ("customer/landing/2025-03-01/a.json", 2, '{"email":"a@x.test", "Email":"b@x.test"}'),
    ("customer/landing/2025-03-01/a.json", 3, '{"phone": 5551234567, "registrationDate":"1700000000000", "lastUpdateDate": 1.5}'),
    ("customer/landing/2025-03-01/a.json", 4, '{"sharewithresearchasofdate":"2025-03-01T00:00:01.5Z", "birthday": "1990-02-30"}'),
    ("customer/landing/2025-03-01/a.json", 5, "   \t "),
    ("accelerometer/landing/2025-03-01/b.json", 1, '{"user":"u@x.test","timestamp":1} {"user":"v@x.test"}'),
    ("accelerometer/landing/2025-03-01/b.json", 2, '[{"user":"u@x.test"}]'),
    ("accelerometer/landing/2025-03-01/b.json", 3, '{"user":"u@x.test","timestamp":"17'),
    ("accelerometer/landing/2025-03-01/b.json", 4, '\t{" USER ":"u@x.test", "timestamp":" 1741 ", "x":"0.5", "y":2, "z":true}  '),
    ("accelerometer/landing/2025-03-01/b.json", 5, '{"user":"u@x.test","user":"v@x.test"}'),
    ("step_trainer/landing/2025-03-01/c.json", 1, '{"sensorReadingTime":"1741", "serialNumber":"SN-1", "distanceFromObject":"12.5"}'),
]


def made_up_lines(spark):
    return spark.createDataFrame(
        [(p, n, line, T0) for p, n, line in MADE_UP_LINES],
        "file_path string, line_no bigint, line string, file_modified timestamp",
    )


def test_line_classification(spark):
    c = {(r.file_path[0], r.line_no): (r.status, r.reason) for r in R.classify(made_up_lines(spark)).collect()}
    assert c[("c", 1)] == ("loaded", None)
    assert c[("c", 2)] == ("quarantined", "key_collision")
    assert c[("c", 5)] == ("skipped", None)
    assert c[("a", 1)] == ("quarantined", "not_json")
    assert c[("a", 2)] == ("quarantined", "not_object")
    assert c[("a", 3)] == ("quarantined", "not_json")
    assert c[("a", 4)] == ("loaded", None)
    assert c[("a", 5)] == ("quarantined", "key_collision")


def test_typed_conversions(spark):
    lines = R.classify(made_up_lines(spark))
    cust = {r.line_no: r for r in R.typed_rows(lines, "customer").collect()}
    assert cust[1].serialnumber == " SN-1 "
    assert cust[1].sharewithresearchasofdate == 1740787200000  # 2025-03-01 at midnight UTC
    assert cust[3].phone is None  # a JSON number is not a string
    assert cust[3].registrationdate == 1700000000000
    assert cust[3].lastupdatedate is None  # not an integer
    assert cust[4].sharewithresearchasofdate == 1740787201500
    assert cust[4].birthday is None  # no such date
    acc = R.typed_rows(lines, "accelerometer").collect()
    assert [(r.user, r.timestamp, r.x, r.y, r.z) for r in acc] == [("u@x.test", 1741, 0.5, 2.0, None)]
    step = R.typed_rows(lines, "step_trainer").collect()
    assert [(r.sensorreadingtime, r.distancefromobject) for r in step] == [(1741, 12.5)]


def test_customer_birthday_is_a_date(spark):
    lines = spark.createDataFrame(
        [("customer/landing/d/x.json", 1, '{"birthday":"1990-01-02"}', T0)],
        "file_path string, line_no bigint, line string, file_modified timestamp",
    )
    (row,) = R.typed_rows(R.classify(lines), "customer").collect()
    assert row.birthday == date(1990, 1, 2)


def test_keys_repeated_inside_an_ignored_object_cost_no_value(spark):
    # a made-up line
    text = '{"serialNumber":"SN-1","distanceFromObject":2,"meta":{"a":1,"a":{"b":1,"b":2}}}'
    schema = "file_path string, line_no bigint, line string, file_modified timestamp"
    lines = R.classify(spark.createDataFrame([("step_trainer/landing/d/x.json", 1, text, T0)], schema))
    assert [r.status for r in lines.collect()] == ["loaded"]
    (row,) = R.typed_rows(lines, "step_trainer").collect()
    assert (row.serialnumber, row.distancefromobject) == ("SN-1", 2.0)
    present = {r.column_name: r.present for r in R.cast_failures(lines).collect() if r.entity == "step_trainer"}
    assert present == {"sensorreadingtime": 0, "serialnumber": 1, "distancefromobject": 1}
    assert {r.column_name for r in R.inferred_schema(lines).collect()} == {"serialNumber", "distanceFromObject", "meta"}


def test_incremental_runs_load_every_line_once(spark, small_dir):
    from sensorlake.sources.tables import read_table

    lines = read_table(spark, small_dir, "landing_lines")
    log = IngestLog(spark, scratch_dir(spark, "test-ingest"))
    first = lines.where(lines.file_path.startswith("customer"))
    assert log.run(first) > 0
    assert log.run(first) == 0  # nothing new: a rerun takes no file twice
    log.run(lines)
    status = Counter((r.file_path, r.line_no) for r in log.read("landing_status").collect())
    assert set(status.values()) == {1}
    assert sum(status.values()) == lines.count()
    loaded = Counter(map(tuple, log.read("customer_landing").collect()))
    assert loaded == Counter(map(tuple, ingest.customer_landing_ingest(spark, small_dir).collect()))


def test_reading_landing_files_gives_the_same_rows(spark, small_dir, tmp_path):
    from sensorlake.sources.tables import read_table

    lines = read_table(spark, small_dir, "landing_lines").collect()
    files = {}
    for r in lines:
        files.setdefault(r.file_path, []).append((r.line_no, r.line))
    for path, numbered in files.items():
        target = tmp_path / path
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_text("".join(text + "\n" for _, text in sorted(numbered)), encoding="utf-8")
    read = R.read_landing_files(spark, str(tmp_path))
    got = Counter((r.file_path, r.line_no, r.line) for r in read.collect())
    assert got == Counter((r.file_path, r.line_no, r.line) for r in lines)
    typed = Counter(map(tuple, R.typed_rows(R.classify(read), "customer").collect()))
    assert typed == Counter(map(tuple, ingest.customer_landing_ingest(spark, small_dir).collect()))


def test_inferred_types_are_those_of_the_json_reader(spark, tmp_path):
    # made-up lines: fractions, whole numbers, mixed and missing values
    texts = ['{"a":1,"b":0.5,"c":1,"d":null,"e":{"f":1.5}}', '{"a":2,"b":3,"c":"x","d":null,"e":{"f":2}}']
    rows = [("customer/landing/d/x.json", i, t, T0) for i, t in enumerate(texts)]
    lines = spark.createDataFrame(rows, "file_path string, line_no bigint, line string, file_modified timestamp")
    (tmp_path / "x.json").write_text("\n".join(texts))
    read = {f.name: f.dataType.simpleString() for f in spark.read.json(str(tmp_path / "x.json")).schema}
    got = {r.column_name: r.inferred_type.replace(": ", ":") for r in R.inferred_schema(R.classify(lines)).collect()}
    assert got == read


def test_quarantine_is_stored_and_counted(spark):
    folder = scratch_dir(spark, "test-quarantine")
    stored = R.store_quarantine(R.classify(made_up_lines(spark)), folder)
    counts = {r.entity: r.lines for r in spark.read.parquet(f"{folder}/quarantine_counts").collect()}
    assert counts == Counter(r.entity for r in stored.collect())
    assert counts["accelerometer"] == 4
