"""Which way a price first moves by a given share, and when."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .labels import DEFAULT_HORIZON, day_buckets


def first_touch(clean: DataFrame, move: float, max_horizon: int = DEFAULT_HORIZON) -> DataFrame:
    """Per cleaned candle: ``touch`` (1 up, -1 down, 0 neither), ``minutes`` until then and ``known`` returns.

    A return is known when both closes exist, the first is not 0 and the result is
    finite; a later close of 0 is a price.  ``minutes`` is null without a touch.
    Candles are grouped by day with their look-ahead, as for the return labels.
    """
    if not (math.isfinite(move) and move > 0):
        raise ValueError(f"move must be a share above 0, got {move!r}")

    def known_returns(row):
        base = F.nullif(row["close"], F.lit(0.0))
        ratios = F.transform(F.slice("grid", row["slot"] + 2, max_horizon), lambda later: (later - base) / base)
        return F.transform(ratios, lambda r: F.when(F.abs(r) < float("inf"), r))

    rows = day_buckets(clean, max_horizon).select(
        "symbol",
        "interval",
        "date",
        F.inline(F.transform("rows", lambda r: F.struct(r["open_time"].alias("open_time"), known_returns(r).alias("returns")))),
    )
    reached = F.array_position(F.transform("returns", lambda r: F.abs(r) >= move), True)
    found = rows.select(
        "*",
        F.nullif(reached, F.lit(0)).cast("int").alias("minutes"),
        F.size(F.array_compact("returns")).alias("known"),
    )
    direction = F.signum(F.get("returns", F.col("minutes") - 1)).cast("int")
    return found.select(
        "symbol", "interval", "date", "open_time", F.coalesce(direction, F.lit(0)).alias("touch"), "minutes", "known"
    )
