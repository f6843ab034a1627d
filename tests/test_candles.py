"""Candle cleaning and labels on small hand-built inputs."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from candlelake.operators import cleaning, labels
from candlelake.sources.candles import landed_candles

LANDED = (
    "source string, symbol string, interval string, date date, file_id bigint, row_index bigint, "
    "open_time bigint, fractional boolean, close double"
)


def typed(spark, rows, symbol="AAA", interval="1m"):
    """Landed rows from (date, open_time, close) in file order."""
    data = [("typed", symbol, interval, d, 1, i, t, False, c) for i, (d, t, c) in enumerate(rows)]
    return spark.createDataFrame(data, LANDED)


def returns_by_time(df):
    return {r["open_time"]: list(r["returns"]) for r in df.collect()}


D1, D2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
GAPS = [
    (D1, 1704153420000, 100.0),
    (D1, 1704153480000, 110.0),
    (D2, 1704153600000, 121.0),
    (D2, 1704153660000, 0.0),
    (D2, 1704153720000, 50.0),
    (D2, 1704160620000, 200.0),
    (D2, 1704160680000, 55.0),
]


def test_gaps_midnight_and_last_horizon(spark):
    clean = cleaning.clean_candles(typed(spark, GAPS))
    got = returns_by_time(labels.forward_returns(clean))
    assert len(got) == 7
    first = got[1704153420000]
    expect = {1: 0.1, 3: 0.21, 4: -1.0, 5: -0.5, 120: 1.0}
    for h in range(1, 121):
        assert first[h - 1] == pytest.approx(expect.get(h, 0.0), abs=1e-6), h
    second = got[1704153480000]
    for h, v in {2: 0.1, 3: -1.0, 4: -0.545455, 119: 0.818182, 120: -0.5}.items():
        assert second[h - 1] == pytest.approx(v, abs=1e-6)
    assert all(v == 0.0 for v in got[1704153660000])
    assert got[1704153720000][114] == pytest.approx(3.0) and got[1704153720000][115] == pytest.approx(0.1)
    assert all(len(v) == 120 and all(x is not None for x in v) for v in got.values())


def test_other_symbols_change_nothing(spark):
    alone = returns_by_time(labels.forward_returns(cleaning.clean_candles(typed(spark, GAPS))))
    both = typed(spark, GAPS).unionByName(typed(spark, [(d, t, c * 3 + 1) for d, t, c in GAPS], symbol="BBB"))
    mixed = labels.forward_returns(cleaning.clean_candles(both)).where("symbol = 'AAA'")
    assert returns_by_time(mixed) == alone


def test_result_independent_of_partitioning(spark):
    base = typed(spark, GAPS)
    a = returns_by_time(labels.forward_returns(cleaning.clean_candles(base)))
    b = returns_by_time(labels.forward_returns(cleaning.clean_candles(base.repartition(5))))
    assert a == b


def test_five_minute_candles_only_move_at_multiples_of_five(spark):
    day = dt.date(2024, 3, 1)
    start = 1709251200000
    rows = [(day, start + i * 300_000, 100.0 + i) for i in range(30)]
    got = returns_by_time(labels.forward_returns(cleaning.clean_candles(typed(spark, rows, interval="5m"))))
    last = max(got)
    for t, values in got.items():
        assert all(v == 0.0 for h, v in enumerate(values, start=1) if h % 5)
        assert (t == last) or any(v != 0.0 for v in values)


def test_dirty_text_candles_keep_first_copy(spark):
    # made-up text candles for the test: junk, duplicates and a decimal-looking time
    schema = "symbol string, interval string, date date, file_id bigint, row_index bigint, open_time string, close string"
    raw = [("120000", "3"), ("60000", "bad"), ("60000", "2"), ("x", "9"), (None, "9"), ("180000.0", "4")]
    text = spark.createDataFrame(
        [("AAA", "1m", dt.date(1970, 1, 1), 7, i, t, c) for i, (t, c) in enumerate(raw)], schema
    )
    clean = cleaning.clean_candles(landed_candles(None, text))
    got = sorted((r["open_time"], r["close"]) for r in clean.collect())
    assert got == [(60000, None), (120000, 3.0), (180000, 4.0)]


@pytest.mark.parametrize(
    "bad_time, reason",
    [(60001, "off_minute"), (61000, "off_minute"), (86_400_000 + 60_000, "off_day")],
)
def test_failing_days_are_reported_not_fatal(spark, bad_time, reason):
    day = dt.date(1970, 1, 1)
    rows = [(day, 0, 1.0), (day, bad_time, 2.0)]
    other = typed(spark, [(day, 0, 5.0), (day, 60000, 6.0)], symbol="OK")
    landed = typed(spark, rows).unionByName(other)
    report = {r["symbol"]: r for r in cleaning.file_report(landed).collect()}
    assert report["AAA"]["reason"] == reason and not report["AAA"]["valid"]
    clean = cleaning.clean_candles(landed)
    assert {r["symbol"] for r in clean.collect()} == {"OK"}


def test_fractional_time_invalidates_the_day(spark):
    schema = "symbol string, interval string, date date, file_id bigint, row_index bigint, open_time string, close string"
    text = spark.createDataFrame(
        [("AAA", "1m", dt.date(1970, 1, 1), 1, 0, "60000.5", "1"), ("AAA", "1m", dt.date(1970, 1, 1), 1, 1, "0", "1")],
        schema,
    )
    report = cleaning.file_report(landed_candles(None, text)).collect()
    assert report[0]["reason"] == "fractional_time"


@pytest.mark.parametrize(
    "base, future, expected",
    [
        (0.0, 5.0, 0.0),
        (None, 5.0, 0.0),
        (float("nan"), 5.0, 0.0),
        (float("inf"), 5.0, 0.0),
        (5.0, None, 0.0),
        (5.0, float("nan"), 0.0),
        (5.0, float("inf"), 0.0),
        (5.0, 0.0, -1.0),
        (-2.0, -1.0, -0.5),
        (1e-30, 1e30, math.inf),
    ],
)
def test_safe_return_edges(spark, base, future, expected):
    from candlelake.functions.numeric import safe_return, to_label

    df = spark.createDataFrame([(base, future)], "c double, f double")
    ret = safe_return(F.col("c"), F.col("f"))
    got = df.select(to_label(ret).alias("v")).first()["v"]
    assert got == expected


@pytest.mark.parametrize("bad", [0, 1441, 2.5, True])
def test_horizon_must_be_whole_minutes_within_a_day(spark, bad):
    with pytest.raises(ValueError):
        labels.check_horizon(bad)


def test_custom_horizon_reaches_into_next_day(spark):
    day1, day2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    t0 = 1704153600000 - 60_000
    rows = [(day1, t0, 10.0), (day2, t0 + 179 * 60_000, 20.0)]
    got = returns_by_time(labels.forward_returns(cleaning.clean_candles(typed(spark, rows)), 180))
    assert got[t0][178] == pytest.approx(1.0) and len(got[t0]) == 180


def test_grid_labels_equal_one_offset_lookup(spark):
    clean = cleaning.clean_candles(typed(spark, GAPS))
    grid = returns_by_time(labels.forward_returns(clean))
    for h in (1, 2, 3, 117, 120):
        single = {r["open_time"]: r["label"] for r in labels.return_at(clean, h).collect()}
        assert {t: v[h - 1] for t, v in grid.items()} == pytest.approx(single)


def test_look_ahead_ends_before_a_day_that_is_not_listed(spark):
    days = [dt.date(2024, 1, day) for day in (1, 2, 3, 4)]
    clean = spark.createDataFrame(
        [("AAA", "1m", day, number, 1.0) for number, day in enumerate(days)],
        "symbol string, interval string, date date, open_time long, close double",
    )
    usable = clean.where(F.col("date") != F.lit(days[2])).select("symbol", "interval", "date")
    rows = labels.forward_context(clean, usable, rows_needed=3).collect()
    got = {(r["base_date"].day, r["date"].day) for r in rows}
    assert got == {(1, 1), (1, 2), (2, 2), (3, 3), (3, 4), (4, 4)}
