"""Column functions: lenient number parsing, UTC calendar fields, key parsing."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from candlelake.functions.calendar import iso_day, utc_date
from candlelake.functions.numeric import lenient_double, lenient_epoch_ms


@pytest.mark.parametrize(
    "text, millis, fractional",
    [
        ("1706231400000", 1706231400000, False),
        ("1706231400000.0", 1706231400000, False),
        ("  1706231400000 ", 1706231400000, False),
        ("1.7062314e12", 1706231400000, False),
        ("1706231400000.5", None, True),
        ("x", None, False),
        ("n/a", None, False),
        ("", None, False),
        (None, None, False),
        ("NaN", None, False),
    ],
)
def test_lenient_times(spark, text, millis, fractional):
    m, f = lenient_epoch_ms(F.col("t"))
    row = spark.createDataFrame([(text,)], "t string").select(m.alias("m"), f.alias("f")).first()
    assert (row["m"], row["f"]) == (millis, fractional)


@pytest.mark.parametrize(
    "text, value",
    [("42.5", 42.5), (" 42.5", 42.5), ("4.25e1", 42.5), ("-3", -3.0), ("0", 0.0), ("bad", None), ("#VALUE!", None),
     ("-", None), ("", None), ("NaN", None), ("nan", None), ("1d", None), ("Infinity", None)],
)
def test_lenient_closes(spark, text, value):
    row = spark.createDataFrame([(text,)], "t string").select(lenient_double(F.col("t")).alias("v")).first()
    assert row["v"] == value


def test_utc_dates_ignore_the_session_time_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        row = spark.createDataFrame([(1704153599999,), (1704153600000,), (-1,)], "t bigint").select(
            utc_date(F.col("t")).alias("d"), iso_day(utc_date(F.col("t"))).alias("s")
        ).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert [r["d"] for r in row] == [dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(1969, 12, 31)]
    assert [r["s"] for r in row] == ["2024-01-01", "2024-01-02", "1969-12-31"]


def test_command_line_arguments():
    from candlelake.__main__ import _parser

    args = _parser().parse_args(["labels", "--tables", "t", "--target", "o", "--end", "2024-01-02", "--overwrite"])
    assert (args.job, args.end, args.overwrite, args.horizon) == ("labels", "2024-01-02", True, 120)
    args = _parser().parse_args(["stream-labels", "--typed", "in", "--root", "r", "--final"])
    assert args.final and args.text is None
