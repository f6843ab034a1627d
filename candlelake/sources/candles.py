"""Candle files as landed, with each row's place in its daily file.

Candles arrive as daily files, one per (symbol, interval, date).  Older files
hold their values as text.  Both kinds are read here into one shape:

    source, symbol, interval, date, file_id, row_index,
    open_time BIGINT, fractional BOOLEAN, close DOUBLE

``file_id`` (the file path) and ``row_index`` (the row's position in
its Parquet file, from the ``_metadata`` column) give the file order that
"keep the first copy" needs, without carrying path strings through shuffles.
Text values are converted leniently: unparsable text becomes null, and a
fractional time is flagged rather than truncated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.numeric import lenient_double, lenient_epoch_ms, nan_to_null

REQUIRED_COLUMNS = ("open_time", "close")
KEY_COLUMNS = ("symbol", "interval", "date")
FILE_KEY = ("source", "symbol", "interval", "date")

TYPED = "typed"
TEXT = "text"


def missing_columns(df: DataFrame, required=REQUIRED_COLUMNS) -> list[str]:
    """Sorted names of required columns the frame lacks (exact names)."""
    return sorted(set(required) - set(df.columns))


def read_candle_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one candle dataset with its file-position metadata."""
    df = spark.read.parquet(path)
    return df.select(
        *df.columns,
        F.col("_metadata.file_path").alias("file_id"),
        F.col("_metadata.row_index").alias("row_index"),
    )


def _keys(df: DataFrame) -> list[Column]:
    return [
        F.col("symbol").cast("string").alias("symbol"),
        F.col("interval").cast("string").alias("interval"),
        F.col("date").cast("date").alias("date"),
    ]


def typed_rows(df: DataFrame, *extra: Column) -> DataFrame:
    """Candle rows whose values landed typed (BIGINT time, DOUBLE close), with ``extra`` columns."""
    return df.select(
        F.lit(TYPED).alias("source"),
        *_keys(df),
        "file_id",
        "row_index",
        F.col("open_time").cast("bigint").alias("open_time"),
        F.lit(False).alias("fractional"),
        nan_to_null(F.col("close").cast("double")).alias("close"),
        *extra,
    )


def text_rows(df: DataFrame, *extra: Column) -> DataFrame:
    """Candle rows whose values landed as text, converted leniently, with ``extra`` columns."""
    millis, fractional = lenient_epoch_ms(F.col("open_time"))
    return df.select(
        F.lit(TEXT).alias("source"),
        *_keys(df),
        "file_id",
        "row_index",
        millis.alias("open_time"),
        fractional.alias("fractional"),
        nan_to_null(lenient_double(F.col("close"))).alias("close"),
        *extra,
    )


def landed_candles(typed: DataFrame | None, text: DataFrame | None) -> DataFrame:
    """All landed candle rows in one shape; either input may be absent."""
    parts = []
    if typed is not None:
        parts.append(typed_rows(typed))
    if text is not None:
        parts.append(text_rows(text))
    if not parts:
        raise ValueError("no candle input given")
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def file_order() -> Column:
    """Sort key of a row within its daily file (typed files before text ones)."""
    return F.struct(F.col("source"), F.col("file_id"), F.col("row_index"))


def with_file_position(df: DataFrame) -> DataFrame:
    """Add ``pos``: the 0-based position of each row within its daily file.

    The window is per daily file, so it never spans more than one day of one
    series and cannot skew however large a symbol's history is.
    """
    w = Window.partitionBy(*FILE_KEY).orderBy("file_id", "row_index")
    return df.withColumn("pos", (F.row_number().over(w) - 1).cast("bigint"))
