"""Candle cleaning and per-file checks.

Order of operations: coerce values, drop rows without a time, keep the first
row per open time within its daily file, then check the file.  A daily file
fails when a time is fractional, off a whole UTC minute, or of another UTC day;
a failing file drops out whole (and is reported) while every other day is
built.

Execution plan: the landed rows are hash-partitioned once by the day key
(symbol, interval, date).  Keep-first, the per-file verdict (a window over the
same key) and the reports all reuse that partitioning, so cleaning costs a
single shuffle.  A daily file holds at most a day of candles plus repeats, so
no task sees more than one bounded group per day, whatever a symbol's share of
the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.calendar import MS_PER_MINUTE, utc_date
from ..sources.candles import FILE_KEY, KEY_COLUMNS, file_order

def off_minute(open_time: Column) -> Column:
    """True for a time that is not on a whole UTC minute."""
    return F.pmod(open_time, F.lit(MS_PER_MINUTE)) != 0


def off_day(open_time: Column, date: Column) -> Column:
    """True for a time whose UTC date is not the file's date."""
    day = utc_date(open_time)
    return day.isNull() | (day != date)


def by_day(landed: DataFrame) -> DataFrame:
    """Cluster landed rows by daily file: the one shuffle of the cleaning."""
    return landed.repartition(*KEY_COLUMNS)


def per_time(landed: DataFrame, carried: tuple[str, ...] = ()) -> DataFrame:
    """One row per (file, open_time) with its copies and the first row's close.

    ``carried`` names further columns to take from that first row.
    Rows without a time form one group per file (kept for counting only).
    The day keys lead the grouping so that its sort order also serves the
    per-day window after it.
    """
    order = file_order()
    return by_day(landed).groupBy(*KEY_COLUMNS, "source", "open_time").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_if("fractional").alias("fractional_rows"),
        *(F.min_by(column, order).alias(column) for column in ("close", *carried)),
    )


def with_day_verdict(times: DataFrame) -> DataFrame:
    """Attach each file's counts of failing rows and its verdict to every time row."""
    timed = F.col("open_time").isNotNull()
    w = Window.partitionBy(*KEY_COLUMNS)
    counted = times.select(
        "*",
        F.sum("fractional_rows").over(w).alias("fractional_in_day"),
        F.sum(F.when(timed & off_minute(F.col("open_time")), F.col("copies")).otherwise(0))
        .over(w)
        .alias("off_minute_in_day"),
        F.sum(F.when(timed & off_day(F.col("open_time"), F.col("date")), F.col("copies")).otherwise(0))
        .over(w)
        .alias("off_day_in_day"),
    )
    reason = (
        F.when(F.col("fractional_in_day") > 0, F.lit("fractional_time"))
        .when(F.col("off_minute_in_day") > 0, F.lit("off_minute"))
        .when(F.col("off_day_in_day") > 0, F.lit("off_day"))
    )
    return counted.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())


def verdict_rows(landed: DataFrame) -> DataFrame:
    """Per (file, open_time) rows with their file's verdict: the shared input of plans and builds."""
    return with_day_verdict(per_time(landed))


def clean_from_verdicts(rows: DataFrame) -> DataFrame:
    """Cleaned candles from ``verdict_rows`` output."""
    return rows.where(F.col("valid") & F.col("open_time").isNotNull()).select(*KEY_COLUMNS, "open_time", "close")


def day_summary_from_verdicts(rows: DataFrame) -> DataFrame:
    """Per landed day: valid and the number of cleaned candles (0 for a failing day)."""
    return rows.groupBy(*KEY_COLUMNS).agg(
        F.min(F.col("valid").cast("int")).cast("boolean").alias("valid"),
        F.count_if(F.col("valid") & F.col("open_time").isNotNull()).cast("bigint").alias("candles"),
    )


def clean_candles(landed: DataFrame, carried: tuple[str, ...] = ()) -> DataFrame:
    """Cleaned candles of valid days: symbol, interval, date, open_time, close, and ``carried`` columns.

    ``close`` may be null, zero or negative but is never NaN.  The key is
    (symbol, interval, open_time): valid files only hold their own day.
    """
    return (
        with_day_verdict(per_time(landed, carried))
        .where(F.col("valid") & F.col("open_time").isNotNull())
        .select(*KEY_COLUMNS, "open_time", "close", *carried)
    )


def file_report(landed: DataFrame) -> DataFrame:
    """Per daily file: counts of each defect, rows kept and the verdict."""
    timed = F.col("open_time").isNotNull()
    return (
        per_time(landed)
        .groupBy(*FILE_KEY)
        .agg(
            F.sum("copies").alias("landed_rows"),
            F.sum(F.when(~timed, F.col("copies")).otherwise(0)).alias("null_time_rows"),
            F.sum("fractional_rows").alias("fractional_rows"),
            F.sum(F.when(timed, F.col("copies") - 1).otherwise(0)).alias("duplicate_rows"),
            F.sum(F.when(timed & off_minute(F.col("open_time")), F.col("copies")).otherwise(0)).alias(
                "off_minute_rows"
            ),
            F.sum(F.when(timed & off_day(F.col("open_time"), F.col("date")), F.col("copies")).otherwise(0)).alias(
                "off_day_rows"
            ),
            F.count("open_time").alias("kept_rows"),
            F.count_if(timed & F.col("close").isNull()).alias("null_close_rows"),
            F.count_if(timed & (F.col("close") == 0)).alias("zero_close_rows"),
            F.sort_array(F.collect_set(utc_date(F.col("open_time")))).alias("dates_seen"),
        )
        .withColumn(
            "reason",
            F.when(F.col("fractional_rows") > 0, F.lit("fractional_time"))
            .when(F.col("off_minute_rows") > 0, F.lit("off_minute"))
            .when(F.col("off_day_rows") > 0, F.lit("off_day")),
        )
        .withColumn("valid", F.col("reason").isNull())
        .select(
            *FILE_KEY,
            *(
                F.col(c).cast("bigint").alias(c)
                for c in (
                    "landed_rows",
                    "null_time_rows",
                    "fractional_rows",
                    "duplicate_rows",
                    "off_minute_rows",
                    "off_day_rows",
                    "kept_rows",
                    "null_close_rows",
                    "zero_close_rows",
                )
            ),
            "valid",
            "reason",
            "dates_seen",
        )
    )


def day_verdicts(landed: DataFrame) -> DataFrame:
    """Per landed day: symbol, interval, date, valid, reason (one small row per day)."""
    return file_report(landed).select(*KEY_COLUMNS, "valid", "reason")


def keep_first(positioned_rows: DataFrame) -> DataFrame:
    """One row per (file, open_time): the first in file order, whatever its close."""
    return (
        positioned_rows.where(F.col("open_time").isNotNull())
        .groupBy(*FILE_KEY, "open_time")
        .agg(F.min_by("close", "pos").alias("close"), F.min("pos").alias("pos"))
        .select(*KEY_COLUMNS, "open_time", "close", "pos")
    )


def repeated_times(positioned_rows: DataFrame) -> DataFrame:
    """Per open time that a daily file repeats: copies, disagreement, kept close."""
    timed = positioned_rows.where(F.col("open_time").isNotNull())
    return (
        timed.groupBy(*FILE_KEY, "open_time")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            (
                F.count_distinct("close") + F.max(F.col("close").isNull().cast("int"))
            ).alias("distinct_closes"),
            F.min_by("close", "pos").alias("kept_close"),
        )
        .where(F.col("copies") > 1)
        .select(
            *KEY_COLUMNS,
            "open_time",
            F.col("copies").cast("bigint").alias("copies"),
            F.col("distinct_closes").cast("bigint").alias("distinct_closes"),
            "kept_close",
            (F.col("distinct_closes") > 1).alias("conflicting"),
        )
    )



def day_validity(landed: DataFrame) -> DataFrame:
    """Per landed day: valid, first failing check and how many rows have a time.

    Every check counts single rows, so this is a plain aggregate by day that
    Spark combines map-side: the shuffle carries one small row per day per
    task, not the candles.  A valid day with timed rows has cleaned candles.
    """
    timed = F.col("open_time").isNotNull()
    counts = landed.groupBy(*KEY_COLUMNS).agg(
        F.count_if("fractional").alias("fractional_rows"),
        F.count_if(timed & off_minute(F.col("open_time"))).alias("off_minute_rows"),
        F.count_if(timed & off_day(F.col("open_time"), F.col("date"))).alias("off_day_rows"),
        F.count_if(timed).alias("timed_rows"),
    )
    reason = (
        F.when(F.col("fractional_rows") > 0, F.lit("fractional_time"))
        .when(F.col("off_minute_rows") > 0, F.lit("off_minute"))
        .when(F.col("off_day_rows") > 0, F.lit("off_day"))
    )
    return counts.select(
        *KEY_COLUMNS, reason.isNull().alias("valid"), reason.alias("reason"), F.col("timed_rows").cast("bigint")
    )
