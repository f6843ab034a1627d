"""Bars from trade archives, one-minute series repaired with or checked against them, and longer candles."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import backfill, bars, cleaning, rollup
from ..session import ensure_checkpoint_dir, fresh_location
from ..sources.candles import KEY_COLUMNS
from ..sources.lake_files import stored_partitions
from . import candles as candle_plans
from . import trades as trade_plans

SERIES_DAY = ["symbol", "date"]
MINUTE = "1m"


@dataclass
class BarRun:
    """Bars of all sound archives as stored, and the archives left out with their reason."""

    bars: DataFrame
    rejected: DataFrame


def run_minute_bars(spark: SparkSession, landed: DataFrame, target_root: str) -> BarRun:
    """Turn landed trade archives into one-minute bars under ``target_root``.

    Archives that fail validation are left out, and so are all archives of a
    symbol-day that has more than one ('several_archives').
    """
    ensure_checkpoint_dir(spark)
    several = backfill.archive_counts(landed).select("symbol", F.col("day_text").alias("day"), "archives")
    reason = F.when(F.col("archives") > 1, F.lit("several_archives")).otherwise(F.col("reason"))
    judged = trade_plans.validated(landed).join(several, SERIES_DAY[:1] + ["day"])
    judged = judged.select("path", "symbol", "day", reason.alias("reason")).checkpoint()
    found = bars.minute_bars(trade_plans.sound_trades(landed, judged.where("reason is null")))
    return BarRun(stored_partitions(found, target_root, SERIES_DAY), judged.where("reason is not null"))


def trade_minute_bars(spark: SparkSession, tables_dir: str, target_root: str | None = None) -> DataFrame:
    """One-minute bars of all valid trade archives, stored by symbol and day."""
    target = target_root or fresh_location(spark, "minute-bars")
    return run_minute_bars(spark, trade_plans.archives(spark, tables_dir), target).bars


def kline_trade_repair(spark: SparkSession, tables_dir: str, target_root: str | None = None) -> DataFrame:
    """One-minute series with missing closes filled from trades, stored apart from the landed candles.

    Series are those with any landed one-minute candle.  Days that fail the candle
    checks consist of bars alone.
    """
    target = target_root or fresh_location(spark, "repaired-candles")
    landed = candle_plans.landed(spark, tables_dir).where(F.col("interval") == MINUTE)
    made = trade_minute_bars(spark, tables_dir, f"{target}/bars")
    known = made.join(landed.select("symbol").distinct(), "symbol", "left_semi")
    repaired = bars.repaired_series(cleaning.clean_candles(landed), known)
    return stored_partitions(repaired, f"{target}/series", SERIES_DAY)


def _minutes(spark: SparkSession, tables_dir: str, *values: str) -> DataFrame:
    """Cleaned one-minute candles with further landed ``values`` of the rows that the cleaning keeps."""
    rows = candle_plans.landed_with(spark, tables_dir, *values).where(F.col("interval") == MINUTE)
    return cleaning.clean_candles(rows, ("landed",)).select(*KEY_COLUMNS, "open_time", "close", "landed.*")


def candle_trade_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol and day with candles and trades: lost minutes and disagreeing closes and volumes."""
    return bars.agreement(_minutes(spark, tables_dir, "volume"), trade_minute_bars(spark, tables_dir))


def kline_rollup(spark: SparkSession, tables_dir: str, target_root: str | None = None) -> DataFrame:
    """Hourly and daily candles of every one-minute series, stored apart from the landed candles.

    Days are rolled up from the stored hours, so the minutes are read once.
    """
    target = target_root or fresh_location(spark, "rolled-candles")
    minutes = _minutes(spark, tables_dir, "open", "high", "low", *rollup.SUMMED).withColumn("candles", F.lit(1).cast("bigint"))
    hours = stored_partitions(rollup.roll_up(minutes, "1h"), f"{target}/hours", list(KEY_COLUMNS))
    days = stored_partitions(rollup.roll_up(hours, "1d"), f"{target}/days", list(KEY_COLUMNS))
    return hours.unionByName(days)
