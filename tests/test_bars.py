"""Bars and repaired series against plain-Python versions over the landed archives."""

import csv
import datetime as dt
import io
import math
import re
import zipfile
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from candlelake.operators import bars, rollup
from candlelake.plans import bars as bar_plans
from candlelake.plans import candles, trades
from candlelake.session import fresh_location

TRADES = "symbol string, line_no long, transact_time long, price double, quantity double, is_buyer_maker boolean"


def plain_bars(rows):
    """Bars of (symbol, line_no, time, price, quantity, maker) rows, one at a time."""
    minutes = defaultdict(list)
    for symbol, line_no, time, price, quantity, maker in rows:
        minutes[symbol, time // 60000 * 60000].append((time, line_no, price, quantity, maker))
    out = {}
    for (symbol, minute), found in minutes.items():
        prices = [p for _, _, p, _, _ in sorted(found, key=lambda r: r[:2]) if p is not None]
        sized = [(p, q, m) for _, _, p, q, m in found if q is not None]
        out[symbol, minute] = (
            *((prices[0], max(prices), min(prices), prices[-1]) if prices else (None,) * 4),
            sum(q for _, q, _ in sized),
            sum(p * q for p, q, _ in sized if p is not None),
            sum(q for _, q, m in sized if not m),
            len(found),
        )
    return out


def as_dict(frame):
    fields = ("open", "high", "low", "close", "volume", "quote_volume", "taker_buy_base", "trades")
    return {(r["symbol"], r["open_time"]): tuple(r[f] for f in fields) for r in frame.collect()}


def assert_close(found, expected):
    assert set(found) == set(expected)
    for key, values in expected.items():
        assert [v is None for v in found[key]] == [v is None for v in values], key
        assert [v or 0 for v in found[key]] == pytest.approx([v or 0 for v in values], rel=1e-9, abs=1e-12), key


def test_bars_follow_time_then_line_order(spark):
    rows = [
        ("A", 1, 60_500, 5.0, 1.0, True),
        ("A", 2, 60_100, 7.0, 2.0, False),
        ("A", 3, 60_100, 6.0, None, False),
        ("A", 4, 119_999, None, 4.0, False),
        ("A", 4, 119_999, None, 4.0, False),
        ("A", 5, 120_000, None, None, True),
        ("B", 1, -1, 3.0, 1.0, True),
        ("a", 1, 60_500, 1.0, 1.0, True),
    ]
    found = as_dict(bars.minute_bars(spark.createDataFrame(rows, TRADES)))
    assert_close(found, plain_bars(rows))
    assert found["A", 60_000] == (7.0, 7.0, 5.0, 5.0, 11.0, 19.0, 10.0, 5)
    assert found["A", 120_000] == (None, None, None, None, 0.0, 0.0, 0.0, 1)


def test_bars_of_the_landed_archives(spark, sf001):
    target = fresh_location(spark, "bars-test")
    run = bar_plans.run_minute_bars(spark, trades.archives(spark, sf001), target)
    rejected = {row["path"] for row in run.rejected.collect()}
    assert all(row["reason"] for row in run.rejected.collect())
    rows = []
    for archive in pq.read_table(f"{sf001}/trade_archives.parquet").to_pylist():
        if archive["path"] not in rejected:
            content = zipfile.ZipFile(io.BytesIO(archive["content"]))
            text = content.read(next(n for n in content.namelist() if n.endswith(".csv"))).decode()
            for number, line in enumerate(csv.reader(text.splitlines()), start=1):
                price, quantity = (float(v) if v else None for v in line[1:3])
                rows.append((archive["symbol"], number, int(line[5]), price, quantity, line[6].lower() == "true"))
    assert rows
    assert_close(as_dict(run.bars), plain_bars(rows))
    lines = trades.trade_archive_validation(spark, sf001).where("status = 'ok'").agg(F.sum("lines")).first()[0]
    assert run.bars.agg(F.sum("trades")).first()[0] == lines


def test_candles_keep_their_close_and_bars_fill_the_rest(spark):
    series = "symbol string, open_time long, close double"
    own = spark.createDataFrame([("A", 0, 1.0), ("A", 60_000, None), ("A", 120_000, 0.0), ("A", 180_000, None)], series)
    made = spark.createDataFrame([("A", 0, 9.0), ("A", 60_000, 8.0), ("A", 180_000, None), ("A", 240_000, 7.0)], series)
    day = dt.date(1970, 1, 1)
    assert sorted(map(tuple, bars.repaired_series(own, made).collect())) == [
        ("A", day, 0, 1.0, "candle"),
        ("A", day, 60_000, 8.0, "trades"),
        ("A", day, 120_000, 0.0, "candle"),
        ("A", day, 180_000, None, "candle"),
        ("A", day, 240_000, 7.0, "trades"),
    ]
    unchanged = bars.repaired_series(own, made.limit(0))
    assert sorted(r["open_time"] for r in unchanged.where("source = 'candle'").collect()) == [0, 60_000, 120_000, 180_000]


def test_repair_keeps_every_cleaned_candle(spark, sf001):
    repaired = bar_plans.kline_trade_repair(spark, sf001)
    clean = candles.kline_clean(spark, sf001).where("interval = '1m'").select("symbol", "open_time", "close")
    both = clean.join(repaired.withColumnRenamed("close", "repaired"), ["symbol", "open_time"], "left")
    assert both.where("source is null or (close is not null and (source = 'trades' or close <> repaired))").isEmpty()
    assert both.count() == clean.count()
    assert repaired.groupBy("symbol", "open_time").count().where("count > 1").isEmpty()


VALUES = ("open", "high", "low", "volume", "quote_volume", "taker_buy_base", "trade_count")


def kept_minutes(spark, folder):
    """{(symbol, time): (date, close, the other landed values)} of the cleaned one-minute candles."""
    first = {}
    for row in pq.read_table(f"{folder}/klines.parquet").to_pylist():
        values = {name: None if row[name] is None or math.isnan(row[name]) else row[name] for name in VALUES}
        first.setdefault((row["symbol"], row["interval"], row["open_time"]), values)
    for row in pq.read_table(f"{folder}/klines_text.parquet").to_pylist():
        time, volume = (
            float(text) if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", (text or "").strip()) else None
            for text in (row["open_time"], row["volume"])
        )
        first.setdefault((row["symbol"], row["interval"], time), dict.fromkeys(VALUES) | {"volume": volume})
    clean = candles.kline_clean(spark, folder).where("interval = '1m'").collect()
    return {(r["symbol"], r["open_time"]): (r["date"], r["close"], first[r["symbol"], "1m", r["open_time"]]) for r in clean}


def test_rolled_candles_of_the_landed_minutes(spark, sf001):
    periods = defaultdict(list)
    for (symbol, time), (_, close, values) in sorted(kept_minutes(spark, sf001).items()):
        for interval, minutes in rollup.PERIODS.items():
            periods[symbol, interval, time - time % (minutes * 60_000)].append(values | {"close": close})
    expected = {}
    for key, found in periods.items():
        some = {name: [v[name] for v in found if v[name] is not None] for name in (*VALUES, "close")}
        picked = {"open": lambda v: v[0], "high": max, "low": min, "close": lambda v: v[-1]}
        picked |= dict.fromkeys(VALUES[3:], sum)
        expected[key] = [pick(some[name]) if some[name] else None for name, pick in picked.items()] + [len(found)]
    rolled = bar_plans.kline_rollup(spark, sf001)
    assert rolled.where("date <> date_from_unix_date(int(floor(open_time / 86400000)))").isEmpty()
    rows = rolled.collect()
    assert len(rows) == len(expected)
    assert_close({(r["symbol"], r["interval"], r["open_time"]): tuple(r)[4:] for r in rows}, expected)


def test_candles_are_checked_against_bars(spark):
    day, schema = dt.date(1970, 1, 1), "symbol string, date date, open_time long, close double, volume double"
    own = [(0, 2.0, 1.0), (1, 0.0, None), (2, None, 4.0), (3, 5.0, 0.0), (4, 5.0, None), (5, 5.0, 2.0)]
    made = [(0, 3.0, 1.5), (1, 1.0, 7.0), (2, 9.0, 4.0), (6, 1.0, 1.0)]
    frames = [spark.createDataFrame([("A", day, k * 60_000, c, v) for k, c, v in rows], schema) for rows in (own, made)]
    assert [tuple(r) for r in bars.agreement(*frames).collect()] == [("A", day, 3, 2, 1, 2, 0.5, 5.0, 5.5)]
    assert bars.agreement(frames[0], frames[1].limit(0)).isEmpty()


def test_landed_candles_are_checked_against_trades(spark, sf001):
    own = kept_minutes(spark, sf001)
    made = {(r["symbol"], r["open_time"]): r for r in bar_plans.trade_minute_bars(spark, sf001).collect()}
    days = defaultdict(lambda: [0, 0, 0, 0, None, 0.0, 0.0])
    for key in own.keys() | made.keys():
        found = days[key[0], dt.date(1970, 1, 1) + dt.timedelta(days=key[1] // 86_400_000)]
        if key not in made:
            found[1] += own[key][2]["volume"] != 0
        elif key not in own:
            found[2] += 1
        else:
            (_, close, values), bar = own[key], made[key]
            found[0] += 1
            if close is not None and bar["close"] is not None:
                found[3] += close != bar["close"]
                if close:
                    found[4] = max(found[4] or 0.0, abs(bar["close"] - close) / abs(close))
            if values["volume"] is not None:
                found[5] += values["volume"]
                found[6] += bar["volume"]
    both = {(s, dt.date(1970, 1, 1) + dt.timedelta(days=t // 86_400_000)) for s, t in own}
    both &= {(s, dt.date(1970, 1, 1) + dt.timedelta(days=t // 86_400_000)) for s, t in made}
    result = {(r["symbol"], r["date"]): tuple(r)[2:] for r in bar_plans.candle_trade_check(spark, sf001).collect()}
    assert_close(result, {key: days[key] for key in both})
