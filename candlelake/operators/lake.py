"""The lake as seen through its object listing.

The listing (key, size, last write, tag) is the only view of what the lake
holds; these operators turn it into partitions per dataset and answer which
days are built, pending, stale, orphaned, empty or missing.  A listing is
metadata -- one row per object -- so every table here is small next to the
data, but nothing assumes it fits on one machine: joins are equi-joins on
partition keys and the adaptive planner decides at run time whether a side is
small enough to broadcast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import keys
from ..functions.calendar import parse_iso_day

PARTITION_COLUMNS = ("dataset", "symbol", "interval", "date")


def _layout(key: Column, pattern: str, name: str, groups: dict[str, int]) -> dict[str, Column]:
    fits = key.rlike(pattern)
    out = {"dataset": F.when(fits, F.lit(name))}
    for field in ("symbol", "interval", "day_text", "file_name"):
        out[field] = F.when(fits, F.regexp_extract(key, pattern, groups[field])) if field in groups else None
    return out


def parse_keys(listing: DataFrame) -> DataFrame:
    """Each listing row with its key split into dataset, symbol, interval, day and file.

    Fields are null for keys that fit no layout; ``valid`` is true for a key
    that fits, has a real YYYY-MM-DD date and names a ``.parquet`` file.
    """
    key = F.col("key")
    layouts = [
        _layout(key, keys.CANDLE_KEY_PATTERN, keys.KLINES, {"symbol": 1, "interval": 2, "day_text": 3, "file_name": 4}),
        _layout(key, keys.TARGET_KEY_PATTERN, keys.TARGETS, {"symbol": 1, "interval": 2, "day_text": 3, "file_name": 4}),
        _layout(key, keys.TRADE_KEY_PATTERN, keys.TRADES, {"symbol": 1, "day_text": 2, "file_name": 3}),
    ]

    def pick(field: str) -> Column:
        cols = [lay[field] for lay in layouts if lay[field] is not None]
        return F.coalesce(*cols) if len(cols) > 1 else cols[0]

    parsed = listing.select(
        "*",
        pick("dataset").alias("dataset"),
        pick("symbol").alias("symbol"),
        pick("interval").cast("string").alias("interval"),
        pick("day_text").alias("day_text"),
        pick("file_name").alias("file_name"),
    )
    return parsed.withColumn("date", parse_iso_day(F.col("day_text"))).withColumn(
        "valid",
        F.col("dataset").isNotNull() & F.col("date").isNotNull() & F.col("file_name").endswith(".parquet"),
    )


def distinct_keys(listing: DataFrame) -> DataFrame:
    """One row per key with how often the listing repeats it (repeats are copies)."""
    return listing.groupBy("key").agg(
        F.count(F.lit(1)).alias("listed"),
        F.max("size_bytes").alias("size_bytes"),
        F.max("last_modified").alias("last_modified"),
    )


def key_table(listing: DataFrame) -> DataFrame:
    """Distinct keys, parsed."""
    return parse_keys(distinct_keys(listing))


def inventory(listing: DataFrame) -> DataFrame:
    """Partitions holding at least one Parquet object, per dataset.

    dataset, symbol, interval (null for trades), date, files, bytes, last_modified.
    """
    return (
        key_table(listing)
        .where("valid")
        .groupBy(*PARTITION_COLUMNS)
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.sum("size_bytes").cast("bigint").alias("bytes"),
            F.max("last_modified").alias("last_modified"),
        )
    )


def junk_keys(listing: DataFrame) -> DataFrame:
    """Keys no dataset reader should pick up, with the first reason, and repeated keys."""
    parsed = key_table(listing)
    reason = (
        F.when(F.col("key").endswith("/"), F.lit("directory"))
        .when(F.col("dataset").isNull(), F.lit("no_layout"))
        .when(F.col("date").isNull(), F.lit("bad_date"))
        .when(~F.col("file_name").endswith(".parquet"), F.lit("not_parquet"))
        .when(F.col("listed") > 1, F.lit("repeated"))
    )
    return parsed.select("key", reason.alias("reason"), F.col("listed").cast("bigint").alias("listed")).where(
        F.col("reason").isNotNull()
    )


def dataset_days(inv: DataFrame, dataset: str) -> DataFrame:
    return inv.where(F.col("dataset") == dataset).drop("dataset")


def select_days(candle_days: DataFrame, start: dt.date | str | None = None, end: dt.date | str | None = None) -> DataFrame:
    """Candle days within optional inclusive bounds.

    Reversed bounds are an error before any data is read; an empty selection
    is an error naming the bounds.
    """
    start_d = _as_date(start)
    end_d = _as_date(end)
    if start_d and end_d and start_d > end_d:
        raise ValueError(f"start date {start_d} is after end date {end_d}")
    cond = F.lit(True)
    if start_d:
        cond = cond & (F.col("date") >= F.lit(start_d))
    if end_d:
        cond = cond & (F.col("date") <= F.lit(end_d))
    selected = candle_days.where(cond)
    if selected.isEmpty():
        raise LookupError(f"no candle day found within start={start_d} end={end_d}")
    return selected


def _as_date(value: dt.date | str | None) -> dt.date | None:
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def stale_days(inv: DataFrame) -> DataFrame:
    """Label days written before their next candle day was (last) written."""
    targets = dataset_days(inv, keys.TARGETS).select(
        "symbol", "interval", "date", F.col("last_modified").alias("target_modified")
    )
    nxt = dataset_days(inv, keys.KLINES).select(
        "symbol",
        "interval",
        F.date_sub(F.col("date"), 1).alias("date"),
        F.col("last_modified").alias("next_modified"),
    )
    return targets.join(nxt, ["symbol", "interval", "date"]).where(
        F.col("next_modified") > F.col("target_modified")
    )
