"""First touches and return forecasts against plain-Python versions over the landed candles."""

import datetime as dt
import math

import pytest

from candlelake.operators import cleaning, first_touch, forecast
from candlelake.plans import candles, outlook
from candlelake.session import fresh_location

from .test_candles import D1, GAPS, typed

CLEAN = "symbol string, interval string, date date, open_time long, close double"


def plain_touches(rows, move):
    """{(symbol, interval, time): (touch, minutes, known)} of (symbol, interval, time, close) rows."""
    closes = {row[:3]: row[3] for row in rows}
    out = {}
    for (symbol, interval, time), close in closes.items():
        touch, minutes, known = 0, None, 0
        for h in range(1, 121):
            later = closes.get((symbol, interval, time + h * 60_000))
            if close and later is not None and math.isfinite((later - close) / close):
                known += 1
                if minutes is None and abs((later - close) / close) >= move:
                    touch, minutes = int(math.copysign(1, (later - close) / close)), h
        out[symbol, interval, time] = (touch, minutes, known)
    return out


def touches(frame):
    return {(r["symbol"], r["interval"], r["open_time"]): (r["touch"], r["minutes"], r["known"]) for r in frame.collect()}


def test_touches_of_small_series(spark):
    odd = GAPS + [(D1, GAPS[0][1] + 120_000, None), (D1, GAPS[0][1] - 60_000, 1e-320)]
    frame = cleaning.clean_candles(typed(spark, odd).unionByName(typed(spark, GAPS[:2], "aaa")))
    rows = [("AAA", "1m", t, c) for _, t, c in odd] + [("aaa", "1m", t, c) for _, t, c in GAPS[:2]]
    for move in (0.1, 0.5, 5.0):
        assert touches(first_touch.first_touch(frame, move)) == plain_touches(rows, move)
    assert first_touch.first_touch(frame.limit(0), 0.1).isEmpty()


@pytest.mark.parametrize("move", [0, -0.1, math.nan, math.inf])
def test_a_move_is_above_zero(spark, move):
    with pytest.raises(ValueError):
        first_touch.first_touch(spark.createDataFrame([], CLEAN), move)


def test_touches_of_the_landed_candles(spark, sf001):
    clean = candles.kline_clean(spark, sf001).select("symbol", "interval", "open_time", "close").collect()
    found = outlook.first_touch_labels(spark, sf001)
    assert touches(found) == plain_touches([tuple(r) for r in clean], 0.01)


def assert_forecasts(run, clean, horizon=60):
    closes = {tuple(r)[:3]: r["close"] for r in clean.select("symbol", "interval", "open_time", "close").collect()}
    actual = {}
    for (symbol, interval, time), close in closes.items():
        later = closes.get((symbol, interval, time + horizon * 60_000))
        if close and later is not None and math.isfinite((later - close) / close):
            actual[symbol, interval, time] = (later - close) / close
    days = sorted({time // 86_400_000 for _, _, time in actual})
    tested = len(days) // 5
    first = days[-tested] * 86_400_000 if tested else math.inf
    parts = {k: "test" if k[2] >= first else "train" for k in actual if k[2] >= first or k[2] + horizon * 60_000 < first}
    rows = run.forecasts.collect()
    assert {(r["symbol"], r["interval"], r["open_time"]): r["part"] for r in rows} == parts and len(rows) == len(parts)
    assert all(r["actual"] == actual[r["symbol"], r["interval"], r["open_time"]] and math.isfinite(r["forecast"]) for r in rows)
    train = [r["actual"] for r in rows if r["part"] == "train"]
    mean = math.fsum(train) / len(train)
    worth = {}
    for part, limit in (("train", 1.0), ("test", 1.1)):
        own = [r for r in rows if r["part"] == part]
        ours, plain = (math.fsum((r["actual"] - f) ** 2 for r, f in zip(own, fs)) for fs in ([r["forecast"] for r in own], [mean] * len(own)))
        worth[part] = (ours, plain * limit)
    return worth


def test_forecasts_of_the_landed_candles(spark, sf001):
    clean = candles.kline_clean(spark, sf001)
    run = outlook.run_forecast(clean, 60, fresh_location(spark, "model-test"))
    worth = assert_forecasts(run, clean)
    assert worth["train"][0] < worth["train"][1] and worth["test"][0] <= worth["test"][1]
    reported = {r["part"]: r for r in run.errors.collect()}
    assert reported["train"]["forecast_error"] < reported["train"]["mean_error"]
    # The stored model gives the same forecasts later.
    model = forecast.ReturnModel.load(spark, run.model_path)
    again = forecast.examples(clean, 60).select("symbol", "interval", "open_time", model.forecast().alias("again"))
    both = run.forecasts.join(again, ["symbol", "interval", "open_time"])
    assert both.where("abs(forecast - again) > 1e-15").isEmpty() and both.count() == run.forecasts.count()


def test_a_lasting_pattern_is_learned(spark):
    # An invented price that swings once every four hours, over ten days.
    start = dt.date(2024, 3, 1)
    rows = [
        ("A", "5m", start + dt.timedelta(days=k // 288), 1709251200000 + k * 300_000, 100 + 2 * math.sin(k * math.pi / 24))
        for k in range(2880)
    ]
    clean = spark.createDataFrame(rows, CLEAN)
    worth = assert_forecasts(outlook.run_forecast(clean, 60, fresh_location(spark, "model-test")), clean)
    assert worth["test"][0] < 0.5 * worth["test"][1]


def test_few_days_are_all_trained_on(spark):
    rows = [("A", "1m", D1, 1704067200000 + k * 60_000, 5.0) for k in range(90)]
    run = outlook.run_forecast(spark.createDataFrame(rows, CLEAN), 60, fresh_location(spark, "model-test"))
    assert [tuple(r) for r in run.forecasts.select("part", "forecast").distinct().collect()] == [("train", 0.0)]
    empty = outlook.run_forecast(spark.createDataFrame([], CLEAN), 60, fresh_location(spark, "model-test"))
    assert empty.forecasts.isEmpty()
