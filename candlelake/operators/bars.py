"""One-minute bars from trades, and candle series completed with or checked against them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.calendar import MS_PER_MINUTE, utc_date

# Line numbers take the lower bits of a trade's place within its minute.
_LINE_BITS = 40


def minute_bars(trades: DataFrame) -> DataFrame:
    """One bar per symbol and UTC minute with a trade; silent minutes have none.

    ``trades`` has symbol, line_no, transact_time, price, quantity and
    is_buyer_maker.  The first and last price follow trade time and, at equal times,
    line order; trades without a price are passed over for the four prices, and
    trades without a needed value for the sums, which are then 0.

    A day of one symbol comes from one archive, so its trades are reduced to bars in
    the task that parses them and only bars are shuffled.  The place within the
    minute is a single number, which keeps the aggregation in hash tables.
    """
    into_minute = F.pmod("transact_time", F.lit(MS_PER_MINUTE))
    place = F.when(F.col("price").isNotNull(), F.shiftleft(into_minute, _LINE_BITS) + F.col("line_no"))
    placed = trades.select(
        "symbol",
        (F.col("transact_time") - into_minute).alias("open_time"),
        place.alias("place"),
        "price",
        "quantity",
        (F.col("price") * F.col("quantity")).alias("value"),
        F.when(~F.col("is_buyer_maker"), F.col("quantity")).alias("bought"),
    )
    bars = placed.groupBy("symbol", "open_time").agg(
        F.min_by("price", "place").alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", "place").alias("close"),
        *(
            F.coalesce(F.sum(column), F.lit(0.0)).alias(name)
            for column, name in (("quantity", "volume"), ("value", "quote_volume"), ("bought", "taker_buy_base"))
        ),
        F.count(F.lit(1)).alias("trades"),
    )
    return bars.select("symbol", utc_date(F.col("open_time")).alias("date"), *bars.columns[1:])


def repaired_series(candles: DataFrame, bars: DataFrame) -> DataFrame:
    """Every minute found in ``candles`` or ``bars``, with the candle's close where it has one.

    ``candles`` (symbol, open_time, close) hold a minute at most once, as do
    ``bars``.  ``source`` is 'trades' where the close is the bar's.  Nothing is
    interpolated.  Both series are grouped together, so neither needs to be small.
    """
    both = candles.select("symbol", "open_time", F.col("close").alias("candle"), F.lit(None).cast("double").alias("bar"))
    both = both.unionByName(
        bars.where("close is not null").select(
            "symbol", "open_time", F.lit(None).cast("double").alias("candle"), F.col("close").alias("bar")
        )
    )
    merged = both.groupBy("symbol", "open_time").agg(F.max("candle").alias("candle"), F.max("bar").alias("bar"))
    from_trades = F.col("candle").isNull() & F.col("bar").isNotNull()
    return merged.select(
        "symbol",
        utc_date(F.col("open_time")).alias("date"),
        "open_time",
        F.coalesce("candle", "bar").alias("close"),
        F.when(from_trades, F.lit("trades")).otherwise(F.lit("candle")).alias("source"),
    )


def agreement(candles: DataFrame, bars: DataFrame) -> DataFrame:
    """Per symbol and day found in both: minutes missing on either side, and how far closes and volumes differ.

    ``candles`` and ``bars`` have symbol, date, open_time, close and volume, each minute
    at most once.  A candle without volume had no trades, so it needs no bar.
    """
    minute = ["symbol", "date", "open_time"]
    own = candles.select(*minute, F.struct("close", "volume").alias("candle"))
    both = own.join(bars.select(*minute, F.struct("close", "volume").alias("bar")), minute, "full")
    has_candle, has_bar = F.col("candle").isNotNull(), F.col("bar").isNotNull()
    shared = has_candle & has_bar
    gap = F.abs(F.col("bar.close") - F.col("candle.close")) / F.abs(F.nullif(F.col("candle.close"), F.lit(0.0)))
    measured = shared & F.col("candle.volume").isNotNull()
    days = both.groupBy("symbol", "date").agg(
        F.count_if(shared).alias("shared"),
        F.count_if(has_candle & ~has_bar & ~F.col("candle.volume").eqNullSafe(0.0)).alias("candles_only"),
        F.count_if(has_bar & ~has_candle).alias("bars_only"),
        F.count_if(F.col("bar.close") != F.col("candle.close")).alias("close_differs"),
        F.max(gap).alias("largest_gap"),
        *(
            F.coalesce(F.sum(F.when(measured, F.col(f"{side}.volume"))), F.lit(0.0)).alias(name)
            for side, name in (("candle", "candle_volume"), ("bar", "trade_volume"))
        ),
        (F.max(has_candle) & F.max(has_bar)).alias("in_both"),
    )
    return days.where("in_both").drop("in_both")
