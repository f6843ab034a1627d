"""Statistics per horizon against a plain-Python version, candle by candle."""

import math
import statistics
from collections import defaultdict

import duckdb
import pytest

from candlelake.operators import cleaning, horizon_stats
from candlelake.plans import candles

from .test_candles import GAPS, typed


def known_returns(rows):
    """{(symbol, interval, horizon): [(place, return)]} and candles per series, one horizon at a time."""
    closes = {(s, i, t): c for s, i, t, c in rows}
    found, count = defaultdict(list), defaultdict(int)
    for (symbol, interval, time), close in closes.items():
        count[symbol, interval] += 1
        for h in range(1, 121):
            later = closes.get((symbol, interval, time + h * 60_000))
            if close and later is not None and math.isfinite((later - close) / close):
                found[symbol, interval, h].append(((symbol, interval, time), (later - close) / close))
    return found, count


def assert_profile(frame, rows):
    found, count = known_returns(rows)
    result = {tuple(r)[:3]: tuple(r)[3:] for r in frame.collect()}
    assert set(result) == {(*series, h) for series in count for h in range(1, 121)}
    for key, (n_candles, known, flat, up, mean, stddev, lowest, highest) in result.items():
        own = [r for _, r in found[key]]
        assert (n_candles, known) == (count[key[:2]], len(own))
        assert (flat, up) == (own.count(0), sum(r > 0 for r in own))
        if not own:
            assert (mean, stddev, lowest, highest) == (None,) * 4
            continue
        assert (lowest, highest) == (min(own), max(own)) and mean == pytest.approx(statistics.fmean(own), rel=1e-9, abs=1e-15)
        assert stddev == (None if len(own) == 1 else pytest.approx(statistics.stdev(own), rel=1e-9, abs=1e-15))


def test_profile_of_small_series(spark, monkeypatch):
    constant = [(d, t - k * 60_000, 100.0) for d, t, _ in GAPS[:1] for k in range(5)]
    frame = typed(spark, GAPS).unionByName(typed(spark, constant, "BBB")).unionByName(typed(spark, GAPS[:1], "aaa"))
    rows = [(s, "1m", t, c) for s, part in (("AAA", GAPS), ("BBB", constant), ("aaa", GAPS[:1])) for _, t, c in part]
    assert_profile(horizon_stats.horizon_profile(cleaning.clean_candles(frame)), rows)
    monkeypatch.setattr(horizon_stats, "SERIES_HELD", 1)
    assert_profile(horizon_stats.horizon_profile(cleaning.clean_candles(frame)), rows)
    assert horizon_stats.horizon_profile(cleaning.clean_candles(frame.limit(0))).count() == 0


def test_profile_of_the_landed_candles(spark, sf001):
    clean = candles.kline_clean(spark, sf001).select("symbol", "interval", "open_time", "close").collect()
    assert_profile(candles.label_horizon_profile(spark, sf001), [tuple(r) for r in clean])


def test_correlation_of_the_landed_candles(spark, sf001):
    clean = [tuple(r) for r in candles.kline_clean(spark, sf001).select("symbol", "interval", "open_time", "close").collect()]
    found, _ = known_returns(clean)
    # The first row of each time in file order, as the cleaning keeps it.
    first = duckdb.sql(
        f"select symbol, interval, open_time, arg_min(struct_pack(b := taker_buy_base, v := volume), file_row_number) x "
        f"from read_parquet('{sf001}/klines.parquet', file_row_number = true) where open_time is not null group by all"
    ).fetchall()
    times = {row[:3] for row in clean}
    shares, series = {}, set()
    for symbol, interval, time, x in first:
        if (symbol, interval, time) in times:
            series.add((symbol, interval))
            if None not in x.values() and all(map(math.isfinite, x.values())) and x["v"] > 0:
                shares[symbol, interval, time] = x["b"] / x["v"]
    result = {tuple(r)[:3]: tuple(r)[3:] for r in candles.flow_return_correlation(spark, sf001).collect()}
    assert set(result) == {(*s, h) for s in series for h in range(1, 121)}
    for key, (pairs, correlation) in result.items():
        own = [(shares[place], r) for place, r in found[key] if place in shares]
        assert pairs == len(own)
        if len(own) < 2 or any(len(set(side)) == 1 for side in zip(*own)):
            assert correlation is None
        else:
            assert correlation == pytest.approx(statistics.correlation(*zip(*own)), abs=1e-9)


def test_moments_survive_a_mean_far_above_the_spread():
    import numpy as np

    values = 1e6 + np.random.default_rng(1).normal(size=(4000, 1))
    parts = [horizon_stats.Moments.of(part, part[:, 0] * 2) for part in np.split(values, 8)]
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.merged(part)
    assert whole.spread[0, 0] / 3999 == pytest.approx(values.var(ddof=1), rel=1e-9)
    assert whole.spread[2, 0] == pytest.approx(2 * whole.spread[0, 0], rel=1e-9)
