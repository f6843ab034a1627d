"""Readers for the landed tables of a data folder.

A data folder holds one Parquet dataset per table (``klines.parquet``,
``object_listing.parquet``, ...).  Every reader is lazy: column pruning and
filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CANDLES = "klines"
TEXT_CANDLES = "klines_text"
TRADE_ARCHIVES = "trade_archives"
BACKFILL_REQUESTS = "backfill_requests"
OBJECT_LISTING = "object_listing"
SNAPSHOT_PAGES = "snapshot_pages"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))
