"""What counts as a JSON value and as a number in text, on lines made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F

from sensorlake.functions.json_values import as_bigint, as_double, single_json_value


def test_only_standard_json_is_one_value(spark):
    lines = {
        '{"user":"a"}': True, "[1, 2]": True, '"x"': True, "{'user':'a'}": False, '{"x":NaN}': False, '{"x":Infinity}': False,
        '{"a":1} {"b":2}': False, '{"a":1': False, "": False,
    }
    rows = spark.createDataFrame([(line,) for line in lines], "line string")
    assert {r.line: r.one for r in rows.select("line", single_json_value(F.col("line")).alias("one")).collect()} == lines


def test_numbers_in_text_follow_json(spark):
    numbers = {"12": (12, 12.0), "-0": (0, -0.0), "1.5e3": (None, 1500.0), "0.5": (None, 0.5)}
    numbers |= dict.fromkeys([".5", "5.", "+5", "007", "0x1", "", "1,5", "NaN"], (None, None))
    rows = spark.createDataFrame([(n,) for n in numbers], "n string")
    value = F.try_parse_json(F.concat(F.lit('"'), "n", F.lit('"')))
    kind = F.lit("STRING")
    found = rows.select("n", as_bigint(value, kind, F.col("n")).alias("i"), as_double(value, kind, F.col("n")).alias("d")).collect()
    assert {r.n: (r.i, r.d) for r in found} == numbers
