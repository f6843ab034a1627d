"""Longer candles from shorter ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.calendar import MS_PER_MINUTE

# Minutes of each interval that candles are rolled up to; every one divides a day.
PERIODS = {"1h": 60, "1d": 1440}
SUMMED = ("volume", "quote_volume", "taker_buy_base", "trade_count")


def roll_up(candles: DataFrame, interval: str) -> DataFrame:
    """One candle per symbol and period of ``interval`` that holds any of ``candles``.

    ``candles`` has symbol, date, open_time, the four prices, the summed columns and
    ``candles``, the number of candles behind each row, so that results can be rolled
    up again.  Nulls are passed over; NaN must have been turned into null.  Rows that
    are already clustered by symbol, interval and date are not shuffled again.
    """
    start = F.col("open_time") - F.pmod("open_time", F.lit(PERIODS[interval] * MS_PER_MINUTE))
    rolled = candles.groupBy("symbol", "interval", "date", start.alias("start")).agg(
        F.min_by("open", F.when(F.col("open").isNotNull(), F.col("open_time"))).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", F.when(F.col("close").isNotNull(), F.col("open_time"))).alias("close"),
        *(F.sum(column).alias(column) for column in (*SUMMED, "candles")),
    )
    return rolled.select(
        "symbol", F.lit(interval).alias("interval"), "date", F.col("start").alias("open_time"), *rolled.columns[4:]
    )
