"""Cell cleaning, date parsing and text formats."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from scanlake.functions.cells import digits_bigint, is_ipv4, is_missing, severity_level
from scanlake.functions.dates import parse_qid_date, parse_r7_date
from scanlake.functions.text import (clock_text, csv_record, hhmmss_digits, hhmmss_to_clock,
                                     hhmmss_to_seconds, pad_label)


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("x")).first()["x"]


def test_missing_tokens_and_digits(spark):
    for v in [None, "", "  ", "N/A", " NULL ", "nan", "None", "NA"]:
        assert one(spark, is_missing, v) is True
    assert one(spark, is_missing, "0") is False
    assert one(spark, digits_bigint, " 0042 ") == 42
    assert one(spark, digits_bigint, "12a") is None
    assert one(spark, digits_bigint, "N/A") is None
    assert one(spark, severity_level, " 5") == 5
    assert one(spark, severity_level, "6") is None


def test_ipv4(spark):
    assert one(spark, is_ipv4, "10.0.0.255") is True
    assert one(spark, is_ipv4, "10.0.0.256") is False
    assert one(spark, is_ipv4, "10.0.0") is False
    assert one(spark, is_ipv4, "") is False


def test_dates_parse_known_formats_only(spark):
    assert one(spark, parse_qid_date, "02/28/2026 10:00:01") == dt.datetime(2026, 2, 28, 10, 0, 1)
    assert one(spark, parse_qid_date, "2026-03-01T10:11:12Z") == dt.datetime(2026, 3, 1, 10, 11, 12)
    assert one(spark, parse_qid_date, "2026-03-01") == dt.datetime(2026, 3, 1)
    assert one(spark, parse_qid_date, "02/30/2026 10:00:00") is None
    assert one(spark, parse_qid_date, "2026-03-01 10:11:12") is None
    assert one(spark, parse_qid_date, "N/A") is None
    assert one(spark, parse_r7_date, "2026-10-16 03:32:54.123") == dt.datetime(2026, 10, 16, 3, 32, 54, 123000)
    assert one(spark, parse_r7_date, "2026-10-16") is None


def test_elapsed_formats_wrap_at_a_day(spark):
    assert one(spark, hhmmss_digits, 90000, "v long") == "010000"
    assert one(spark, clock_text, 5652, "v long") == "01:34:12"
    assert one(spark, hhmmss_to_seconds, 13412, "v long") == 5652
    assert one(spark, hhmmss_to_clock, 1234567, "v long") == "123:45:67"


def test_pad_label_counts_code_points_and_never_truncates(spark):
    assert one(spark, pad_label, "db") == " " * 28 + "db"
    assert one(spark, pad_label, None) == " " * 30
    assert one(spark, pad_label, "é" * 3) == " " * 27 + "é" * 3
    long = "x" * 35
    assert one(spark, pad_label, long) == long


def test_csv_record_quotes_only_when_needed(spark):
    # Made-up field values for the test.
    df = spark.createDataFrame([(["a", "b,c", 'say "hi"', "two\nlines", None, " sp "],)], "f array<string>")
    assert df.select(csv_record(F.col("f"))).first()[0] == 'a,"b,c","say ""hi""","two\nlines",, sp '


def test_command_line_parameters():
    from scanlake.__main__ import find_job, parameter
    assert [parameter(x) for x in ("store=/data/a=b", "delivery_id=7", "reload=true")] == [("store", "/data/a=b"), ("delivery_id", 7), ("reload", True)]
    assert find_job("load_export_folder").__module__ == "scanlake.plans.inbox"
