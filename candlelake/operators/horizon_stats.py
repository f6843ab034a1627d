"""Statistics of forward returns per series and horizon.

A stored label is 0 both for an unchanged price and for a missing one.  Here a
return counts only if it is known: both closes exist, the first is not 0 and the
result is finite.

A day of candles is a matrix of returns, candles by horizons.  It is reduced to
moments by numpy in the task that holds the day, and the days of a series are merged
there too, so a task hands on one row per series and horizon instead of one per
candle and horizon.  Moments are kept around their own mean and merged by the
difference of means, which stays exact where sums of squares would cancel out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .labels import DEFAULT_HORIZON, day_buckets

SERIES = ["symbol", "interval"]
# Series whose moments one task holds before it hands them on.
SERIES_HELD = 4096

_COUNTS = ("candles", "known", "flat", "up")
_MOMENTS = (
    "mean", "driver_mean", "spread", "driver_spread", "joint_spread", "lowest", "driver_lowest", "highest",
    "driver_highest",
)
PARTIAL_SCHEMA = ", ".join(
    ["symbol string, interval string, horizon int"] + [f"{c} long" for c in _COUNTS] + [f"{m} double" for m in _MOMENTS]
)


@dataclass
class Moments:
    """Moments per horizon of known returns and of what is held against them, the driver.

    ``mean``, ``low`` and ``high`` have a row for the returns and one for the driver;
    ``spread`` has the summed squared deviations of both and their summed products.
    """

    counts: np.ndarray
    mean: np.ndarray
    spread: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of(cls, returns: np.ndarray, driver: np.ndarray) -> Moments:
        """Moments of a matrix, candles by horizons; unknown returns and drivers are not finite."""
        known = np.isfinite(returns) & np.isfinite(driver)[:, None]
        n = known.sum(axis=0)
        pair = np.where(known, np.stack([returns, np.broadcast_to(driver[:, None], returns.shape)]), 0)
        mean = pair.sum(axis=1) / np.maximum(n, 1)
        off = np.where(known, pair - mean[:, None], 0)
        flat, up = (known & (returns == 0)).sum(axis=0), (known & (returns > 0)).sum(axis=0)
        return cls(
            np.stack([np.full_like(n, len(returns)), n, flat, up]),
            mean,
            np.stack([(off[0] ** 2).sum(axis=0), (off[1] ** 2).sum(axis=0), (off[0] * off[1]).sum(axis=0)]),
            np.where(known, pair, np.inf).min(axis=1, initial=np.inf),
            np.where(known, pair, -np.inf).max(axis=1, initial=-np.inf),
        )

    def merged(self, other: Moments) -> Moments:
        n, m = self.counts[1], other.counts[1]
        share = m / np.maximum(n + m, 1)
        gap = other.mean - self.mean
        return Moments(
            self.counts + other.counts,
            self.mean + gap * share,
            self.spread + other.spread + np.stack([gap[0] ** 2, gap[1] ** 2, gap[0] * gap[1]]) * n * share,
            np.minimum(self.low, other.low),
            np.maximum(self.high, other.high),
        )


def day_returns(grid: np.ndarray, slots: np.ndarray, closes: np.ndarray) -> np.ndarray:
    """Returns of a day's candles by horizon; not finite where they are not known.

    ``grid`` has a close for every minute of the day and its look-ahead.
    """
    horizon = len(grid) - 1440
    futures = np.lib.stride_tricks.sliding_window_view(grid, horizon + 1)[slots, 1:]
    with np.errstate(all="ignore"):
        return (futures - closes[:, None]) / closes[:, None]


def _doubles(values: pa.Array) -> np.ndarray:
    return values.cast(pa.float64()).to_numpy(zero_copy_only=False)


def partial_moments(clean: DataFrame, max_horizon: int = DEFAULT_HORIZON, driver: str | None = None) -> DataFrame:
    """Moments per series and horizon, in one or more parts.

    ``driver`` names a column of ``clean`` to hold against the returns.  Candles where
    it is null or not finite then only serve as later prices, and ``candles`` counts
    those with ``has_driver``; without a driver every candle counts.
    """
    carried = () if driver is None else (driver, "has_driver")

    def rows(held: dict[tuple[str, str], Moments]) -> pa.RecordBatch:
        columns = [[key[k] for key in held for _ in range(max_horizon)] for k in (0, 1)]
        columns.append(np.tile(np.arange(1, max_horizon + 1, dtype=np.int32), len(held)))
        columns += list(np.concatenate([m.counts for m in held.values()], axis=1))
        parts = [np.concatenate([m.mean, m.spread, m.low, m.high]) for m in held.values()]
        columns += list(np.concatenate(parts, axis=1))
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [*SERIES, "horizon", *_COUNTS, *_MOMENTS])

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[str, str], Moments] = {}
        for batch in batches:
            for symbol, interval, grid, own in zip(*(batch[name] for name in (*SERIES, "grid", "rows"))):
                own = own.values
                if driver is not None:
                    own = own.filter(own.field("has_driver"))
                if not len(own):
                    continue
                returns = day_returns(_doubles(grid.values), own.field("slot").to_numpy(), _doubles(own.field("close")))
                values = np.zeros(len(own)) if driver is None else _doubles(own.field(driver))
                found, key = Moments.of(returns, values), (symbol.as_py(), interval.as_py())
                held[key] = held[key].merged(found) if key in held else found
                if len(held) >= SERIES_HELD:
                    yield rows(held)
                    held = {}
        if held:
            yield rows(held)

    buckets = day_buckets(clean, max_horizon, carried)
    return buckets.select(*SERIES, "grid", "rows").mapInArrow(reduce, PARTIAL_SCHEMA)


def _whole(parts: DataFrame) -> DataFrame:
    """Merge the parts of every series and horizon around their common mean."""
    keys = [*SERIES, "horizon"]
    every = Window.partitionBy(*keys)

    def common(mean: str):
        return F.try_divide(F.sum(F.col("known") * F.col(mean)).over(every), F.sum("known").over(every))

    placed = parts.withColumns({"all_mean": common("mean"), "all_driver_mean": common("driver_mean")})
    gap, driver_gap = F.col("mean") - F.col("all_mean"), F.col("driver_mean") - F.col("all_driver_mean")
    return placed.groupBy(*keys).agg(
        *(F.sum(c).alias(c) for c in _COUNTS),
        F.max("all_mean").alias("mean"),
        F.sum(F.col("spread") + F.col("known") * gap * gap).alias("spread"),
        F.sum(F.col("driver_spread") + F.col("known") * driver_gap * driver_gap).alias("driver_spread"),
        F.sum(F.col("joint_spread") + F.col("known") * gap * driver_gap).alias("joint_spread"),
        *(F.min(c).alias(c) for c in ("lowest", "driver_lowest")),
        *(F.max(c).alias(c) for c in ("highest", "driver_highest")),
    )


def horizon_profile(clean: DataFrame, max_horizon: int = DEFAULT_HORIZON) -> DataFrame:
    """Per series and horizon: candles, known, flat and rising returns, and statistics of the known ones."""
    whole = _whole(partial_moments(clean, max_horizon))
    some = F.col("known") > 0
    deviation = F.when(F.col("lowest") == F.col("highest"), 0.0).otherwise(F.sqrt(F.col("spread") / (F.col("known") - 1)))
    return whole.select(
        *SERIES,
        "horizon",
        *_COUNTS,
        F.when(some, F.col("mean")).alias("mean"),
        F.when(F.col("known") > 1, deviation).alias("stddev"),
        F.when(some, F.col("lowest")).alias("lowest"),
        F.when(some, F.col("highest")).alias("highest"),
    )


def horizon_correlation(clean: DataFrame, driver: str, max_horizon: int = DEFAULT_HORIZON) -> DataFrame:
    """Per series and horizon, Pearson's correlation of ``driver`` with the known return that follows.

    Null with fewer than two pairs, and when all drivers or all returns are equal.
    """
    whole = _whole(partial_moments(clean, max_horizon, driver))
    varied = (F.col("lowest") < F.col("highest")) & (F.col("driver_lowest") < F.col("driver_highest"))
    ratio = F.try_divide(F.col("joint_spread"), F.sqrt("spread") * F.sqrt("driver_spread"))
    bounded = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), ratio))
    return whole.select(
        *SERIES, "horizon", F.col("known").alias("pairs"), F.when(varied & ratio.isNotNull(), bounded).alias("correlation")
    )
