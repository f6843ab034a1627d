"""Candle queries over a data folder: scans, cleaning, checks, reports, labels.

Every function takes ``(spark, tables_dir)`` plus optional parameters and
returns a lazy DataFrame over the folder's ``klines`` (typed) and
``klines_text`` (text-landed) tables.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.calendar import MS_PER_MINUTE, following_day, iso_day, utc_date, utc_instant
from ..functions.numeric import lenient_double, lenient_epoch_ms, nan_to_null
from ..functions import keys
from ..operators import cleaning, horizon_stats, labels, lake
from ..session import ensure_checkpoint_dir
from ..sources import tables
from ..sources.candles import (
    FILE_KEY,
    KEY_COLUMNS,
    landed_candles,
    missing_columns,
    read_candle_files,
    text_rows,
    typed_rows,
    with_file_position,
)


def _typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_candle_files(spark, tables.table_path(tables_dir, tables.CANDLES))


def _text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_candle_files(spark, tables.table_path(tables_dir, tables.TEXT_CANDLES))


def landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed and text-landed candle rows in one shape (see ``sources.candles``)."""
    return landed_candles(_typed(spark, tables_dir), _text(spark, tables_dir))


def landed_with(spark: SparkSession, tables_dir: str, *values: str) -> DataFrame:
    """Landed candle rows with a struct ``landed`` of further columns; NaN is null.

    Candles that landed as text have only a volume.
    """

    def typed(name: str) -> Column:
        return F.col(name).cast("bigint") if name == "trade_count" else nan_to_null(F.col(name).cast("double"))

    def text(name: str) -> Column:
        if name == "volume":
            return nan_to_null(lenient_double(F.col(name)))
        return F.lit(None).cast("bigint" if name == "trade_count" else "double")

    def together(read) -> Column:
        return F.struct(*(read(name).alias(name) for name in values)).alias("landed")

    rows = typed_rows(_typed(spark, tables_dir), together(typed))
    return rows.unionByName(text_rows(_text(spark, tables_dir), together(text)))


def kline_scan(
    spark: SparkSession,
    tables_dir: str,
    symbols: Iterable[str] | None = None,
    interval: str = "1m",
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
) -> DataFrame:
    """Typed candle rows of chosen symbols, one interval and a date range, as landed.

    Filters sit on the file keys only, so they reach the Parquet scan and whole
    files drop out before the per-file position is numbered.
    """
    df = _typed(spark, tables_dir)
    cond = F.col("interval") == F.lit(interval)
    if symbols is not None:
        cond = cond & F.col("symbol").isin(list(symbols))
    if start is not None:
        cond = cond & (F.col("date") >= F.lit(start).cast("date"))
    if end is not None:
        cond = cond & (F.col("date") <= F.lit(end).cast("date"))
    rows = with_file_position(typed_rows(df.where(cond)))
    return rows.select(*KEY_COLUMNS, "pos", "open_time", "close")


def union_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed row of both sources with common types and its file position."""
    rows = with_file_position(landed(spark, tables_dir))
    return rows.select(*FILE_KEY, "pos", "open_time", "close")


def required_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per candle table lacking ``open_time`` or ``close`` (sorted names)."""
    found = []
    for name in (tables.CANDLES, tables.TEXT_CANDLES):
        cols = spark.read.parquet(tables.table_path(tables_dir, name)).columns
        gone = sorted({"open_time", "close"} - set(cols))
        if gone:
            found.append((name, gone))
    return spark.createDataFrame(found, "table string, missing array<string>")


def assert_required_columns(spark: SparkSession, tables_dir: str) -> None:
    """Stop a label build when a candle table lacks a needed column."""
    for name in (tables.CANDLES, tables.TEXT_CANDLES):
        gone = missing_columns(spark.read.parquet(tables.table_path(tables_dir, name)))
        if gone:
            raise ValueError(f"candle table {name} lacks required columns {gone}")


def lenient_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text-landed candles converted to numbers, with fractional times flagged."""
    df = _text(spark, tables_dir)
    millis, fractional = lenient_epoch_ms(F.col("open_time"))
    rows = df.select(
        F.lit("text").alias("source"),
        F.col("symbol").cast("string").alias("symbol"),
        F.col("interval").cast("string").alias("interval"),
        F.col("date").cast("date").alias("date"),
        "file_id",
        "row_index",
        millis.alias("open_time"),
        fractional.alias("fractional"),
        lenient_double(F.col("close")).alias("close_raw"),
    )
    rows = with_file_position(rows)
    return rows.select(
        *KEY_COLUMNS,
        "pos",
        "open_time",
        "fractional",
        F.when(~F.isnan("close_raw"), F.col("close_raw")).alias("close"),
    )


def drop_null_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed rows with a usable open time; rows with a missing close stay."""
    return union_partitions(spark, tables_dir).where(F.col("open_time").isNotNull())


def dedupe_keep_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One candle per open time per daily file: the first in file order."""
    return cleaning.keep_first(with_file_position(landed(spark, tables_dir)))


def minute_alignment_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose open time is off a whole UTC minute, with the remainder."""
    rows = drop_null_time(spark, tables_dir)
    remainder = F.pmod(F.col("open_time"), F.lit(MS_PER_MINUTE))
    return rows.where(remainder != 0).select(*FILE_KEY, "pos", "open_time", remainder.alias("remainder_ms"))


def kline_day_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily files holding candles of another UTC day, with every date seen."""
    report = cleaning.file_report(landed(spark, tables_dir))
    return report.where(F.col("off_day_rows") > 0).select(*FILE_KEY, "off_day_rows", "dates_seen")


def kline_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed daily file: defect counts, rows kept, verdict and first failing check."""
    return cleaning.file_report(landed(spark, tables_dir)).drop("dates_seen")


def kline_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned candles of valid days: the input of every label computation."""
    return cleaning.clean_candles(landed(spark, tables_dir))


def invalid_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days the cleaning rejects, with the first failing check."""
    return cleaning.day_verdicts(landed(spark, tables_dir)).where(~F.col("valid")).drop("valid")


def duplicate_candle_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per repeated open time in a daily file: copies, disagreement and the close kept."""
    return cleaning.repeated_times(with_file_position(landed(spark, tables_dir)))


def kline_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per valid day with candles: missing candle slots between its candles and the longest gap.

    The window is per daily file (bounded), ordered by open time.
    """
    clean = kline_clean(spark, tables_dir)
    step = F.when(F.col("interval") == "5m", F.lit(300_000)).otherwise(F.lit(MS_PER_MINUTE))
    w = Window.partitionBy(*KEY_COLUMNS).orderBy("open_time")
    gaps = clean.withColumn("prev", F.lag("open_time").over(w)).withColumn(
        "missing",
        F.when(
            F.col("prev").isNotNull() & ((F.col("open_time") - F.col("prev")) > step),
            ((F.col("open_time") - F.col("prev")) / step).cast("bigint") - 1,
        ),
    )
    return gaps.groupBy(*KEY_COLUMNS).agg(
        F.count(F.lit(1)).cast("bigint").alias("candles"),
        F.count("missing").cast("bigint").alias("gaps"),
        F.coalesce(F.sum("missing"), F.lit(0)).cast("bigint").alias("missing_slots"),
        F.coalesce(F.max("missing"), F.lit(0)).cast("bigint").alias("longest_gap_slots"),
    )


def utc_calendar_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UTC instant, date, date text and following day of every cleaned candle."""
    clean = kline_clean(spark, tables_dir)
    day = utc_date(F.col("open_time"))
    return clean.select(
        "symbol",
        "interval",
        "open_time",
        utc_instant(F.col("open_time")).alias("ts"),
        day.alias("utc_date"),
        iso_day(day).alias("day_text"),
        following_day(day).alias("next_date"),
    )


def forward_returns(spark: SparkSession, tables_dir: str, max_horizon: int = labels.DEFAULT_HORIZON) -> DataFrame:
    """Per cleaned candle, the simple returns 1..H minutes ahead as ARRAY<FLOAT>."""
    labels.check_horizon(max_horizon)
    return labels.forward_returns(kline_clean(spark, tables_dir), max_horizon)


def forward_returns_custom_horizon(spark: SparkSession, tables_dir: str, max_horizon: int = 180) -> DataFrame:
    """Forward returns with a chosen maximum horizon (180 minutes by default here)."""
    return forward_returns(spark, tables_dir, max_horizon)


def offset_lookup(spark: SparkSession, tables_dir: str, minutes: int = 1) -> DataFrame:
    """Per cleaned candle, whether a candle exists exactly ``minutes`` later and its close."""
    return labels.offset_lookup(kline_clean(spark, tables_dir), minutes).drop("close")


def safe_return(spark: SparkSession, tables_dir: str, minutes: int = 1) -> DataFrame:
    """The safe simple return at one horizon, before and after narrowing to FLOAT."""
    return labels.return_at(kline_clean(spark, tables_dir), minutes)


def cleaned_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict-tagged candle rows of the folder, computed once and checkpointed.

    Queries that need both the cleaned candles and the day verdicts read this
    instead of cleaning (and shuffling) the raw candles once per use.
    """
    ensure_checkpoint_dir(spark)
    return cleaning.verdict_rows(landed(spark, tables_dir)).checkpoint()


def forward_context(spark: SparkSession, tables_dir: str, rows_needed: int = labels.DEFAULT_HORIZON) -> DataFrame:
    """Each valid candle day's cleaned candles plus the following days serving as its look-ahead."""
    prepared = cleaned_once(spark, tables_dir)
    listing = tables.read_table(spark, tables_dir, tables.OBJECT_LISTING)
    listed = lake.dataset_days(lake.inventory(listing), keys.KLINES).select(*KEY_COLUMNS)
    summary = cleaning.day_summary_from_verdicts(prepared)
    invalid = summary.where(~F.col("valid")).select(*KEY_COLUMNS)
    usable = listed.join(invalid, list(KEY_COLUMNS), "left_anti")
    return labels.forward_context(cleaning.clean_from_verdicts(prepared), usable, rows_needed)


def label_horizon_profile(spark: SparkSession, tables_dir: str, max_horizon: int = labels.DEFAULT_HORIZON) -> DataFrame:
    """Per series and horizon: how many labels are real returns, how many stand in for a missing price, and their spread."""
    return horizon_stats.horizon_profile(cleaning.clean_candles(landed(spark, tables_dir)), max_horizon)


def flow_return_correlation(
    spark: SparkSession, tables_dir: str, max_horizon: int = labels.DEFAULT_HORIZON
) -> DataFrame:
    """Per series and horizon: correlation of a candle's taker-buy share of volume with the return after it.

    Only candles that landed typed have volumes; the others serve as later prices.
    """
    bought, volume = F.col("taker_buy_base").cast("double"), F.col("volume").cast("double")
    infinity = F.lit(float("inf"))
    usable = (F.abs(bought) < infinity) & (volume > 0) & (volume < infinity)
    typed = typed_rows(
        _typed(spark, tables_dir), F.when(usable, bought / volume).alias("share"), F.lit(True).alias("has_driver")
    )
    text = text_rows(_text(spark, tables_dir))
    rows = typed.unionByName(text.select("*", F.lit(None).cast("double").alias("share"), F.lit(False).alias("has_driver")))
    clean = cleaning.clean_candles(rows, ("share", "has_driver"))
    return horizon_stats.horizon_correlation(clean, "share", max_horizon)
