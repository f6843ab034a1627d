"""Lake queries over a data folder's object listing (and candle tables where needed)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import keys
from ..operators import cleaning, lake
from ..sources import tables
from . import candles


def listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_table(spark, tables_dir, tables.OBJECT_LISTING)


def object_key_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct listed key split into dataset, symbol, interval, day and file name."""
    return lake.key_table(listing(spark, tables_dir)).select(
        "key", "dataset", "symbol", "interval", "day_text", "date", "file_name", "valid"
    )


def partition_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every dataset partition holding at least one Parquet object."""
    return lake.inventory(listing(spark, tables_dir))


def candle_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed candle partitions: symbol, interval, date, files, bytes, last_modified."""
    return lake.dataset_days(partition_inventory(spark, tables_dir), keys.KLINES)


def lake_junk_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed objects no reader should pick up (with the reason) and repeated keys."""
    return lake.junk_keys(listing(spark, tables_dir))


def partition_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Storage keys and archive path belonging to each listed candle day."""
    days = candle_days(spark, tables_dir)
    s, i, d = F.col("symbol"), F.col("interval"), F.col("date")
    return days.select(
        "symbol",
        "interval",
        "date",
        keys.candle_key(s, i, d).alias("raw_key"),
        keys.target_key(s, i, d).alias("target_key"),
        keys.trade_key(s, d).alias("trade_key"),
        keys.archive_path(s, d).alias("archive_path"),
    )


def date_range_filter(
    spark: SparkSession, tables_dir: str, start: dt.date | str | None = None, end: dt.date | str | None = None
) -> DataFrame:
    """Listed candle days within optional inclusive bounds (errors on reversed or empty)."""
    return lake.select_days(candle_days(spark, tables_dir), start, end).select("symbol", "interval", "date")


def pending_partitions(
    spark: SparkSession,
    tables_dir: str,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Selected candle days still waiting for labels (all of them when overwriting)."""
    selected = date_range_filter(spark, tables_dir, start, end)
    if overwrite:
        return selected
    built = lake.dataset_days(partition_inventory(spark, tables_dir), keys.TARGETS).select(
        "symbol", "interval", "date"
    )
    return selected.join(built, ["symbol", "interval", "date"], "left_anti")


def stale_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label days written before their next candle day landed."""
    return lake.stale_days(partition_inventory(spark, tables_dir)).select(
        "symbol", "interval", "date", "target_modified", "next_modified"
    )


def orphan_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label partitions whose candle partition is not in the lake."""
    inv = partition_inventory(spark, tables_dir)
    targets = lake.dataset_days(inv, keys.TARGETS)
    klines = lake.dataset_days(inv, keys.KLINES).select("symbol", "interval", "date")
    return targets.join(klines, ["symbol", "interval", "date"], "left_anti").select(
        "symbol", "interval", "date", "files", "last_modified"
    )


def missing_trade_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symbol-days with candles but no trade partition, and whether an archive has landed."""
    inv = partition_inventory(spark, tables_dir)
    candle = lake.dataset_days(inv, keys.KLINES).select("symbol", "date").distinct()
    trades = lake.dataset_days(inv, keys.TRADES).select("symbol", "date")
    archives = (
        tables.read_table(spark, tables_dir, tables.TRADE_ARCHIVES)
        .select("symbol", F.col("day").alias("day_text"))
        .distinct()
        .withColumn("archive_landed", F.lit(True))
    )
    missing = candle.join(trades, ["symbol", "date"], "left_anti").withColumn(
        "day_text", F.date_format("date", "yyyy-MM-dd")
    )
    return missing.join(archives, ["symbol", "day_text"], "left").select(
        "symbol", "date", F.coalesce("archive_landed", F.lit(False)).alias("archive_landed")
    )


def _landed_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days that have at least one candle row in either candle table."""
    typed = tables.read_table(spark, tables_dir, tables.CANDLES).select("symbol", "interval", "date")
    text = tables.read_table(spark, tables_dir, tables.TEXT_CANDLES).select("symbol", "interval", "date")
    return typed.unionByName(text).select(
        F.col("symbol").cast("string"), F.col("interval").cast("string"), F.col("date").cast("date")
    ).distinct()


def empty_candle_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed candle days whose files hold no rows."""
    days = candle_days(spark, tables_dir)
    return days.join(_landed_days(spark, tables_dir), ["symbol", "interval", "date"], "left_anti").select(
        "symbol", "interval", "date", "bytes"
    )


def kline_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per candle series: span, listed, candle, empty, invalid and missing days, and candles."""
    days = candle_days(spark, tables_dir)
    series = days.groupBy("symbol", "interval").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("listed_days"),
    )
    empty = empty_candle_days(spark, tables_dir).groupBy("symbol", "interval").agg(
        F.count(F.lit(1)).alias("empty_days")
    )
    # Per landed day: the checks and the number of distinct candle times (the
    # cleaned candles of a valid day) -- aggregates only, no copy of the candles.
    landed = candles.landed(spark, tables_dir)
    distinct_times = landed.where(F.col("open_time").isNotNull()).groupBy("symbol", "interval", "date").agg(
        F.count_distinct("open_time").alias("candles")
    )
    per_day = cleaning.day_validity(landed).join(distinct_times, ["symbol", "interval", "date"], "left")
    verdicts = per_day.groupBy("symbol", "interval").agg(F.count_if(~F.col("valid")).alias("invalid_days"))
    clean = (
        per_day.where(F.col("valid") & (F.col("candles") > 0))
        .groupBy("symbol", "interval")
        .agg(F.count(F.lit(1)).alias("candle_days"), F.sum("candles").alias("candles"))
    )
    out = series.join(clean, ["symbol", "interval"], "left").join(empty, ["symbol", "interval"], "left").join(
        verdicts, ["symbol", "interval"], "left"
    )
    return out.select(
        "symbol",
        "interval",
        "first_date",
        "last_date",
        F.col("listed_days").cast("bigint").alias("listed_days"),
        F.coalesce("candle_days", F.lit(0)).cast("bigint").alias("candle_days"),
        F.coalesce("empty_days", F.lit(0)).cast("bigint").alias("empty_days"),
        F.coalesce("invalid_days", F.lit(0)).cast("bigint").alias("invalid_days"),
        (F.datediff("last_date", "first_date") + 1 - F.col("listed_days")).cast("bigint").alias("missing_days"),
        F.coalesce("candles", F.lit(0)).cast("bigint").alias("candles"),
    )
