"""Streaming loads of landed trade archives and fetched ranking pages.

Archives are validated whole as they land: a passing archive's trades are
appended to the trade dataset (by symbol and day), a failing one goes to a
quarantine table with its reason.  Pages are triaged as they arrive; ok pages
append their ranking rows, the others only their triage status, and no page
stops the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import rankings, trades
from ..session import ensure_checkpoint_dir, fresh_location
from ..sources import tables
from ..sources.archives import unpack_archives
from .files import BatchFolders, run_until_caught_up, stream_table

TRADE_SCHEMA = T.StructType(
    [
        T.StructField("transact_time", T.LongType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("quantity", T.DoubleType()),
        T.StructField("is_buyer_maker", T.BooleanType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("date", T.DateType()),
    ]
)
QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("day", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)
TRIAGE_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("edition", T.StringType()),
        T.StructField("snapshot_date", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("entries", T.IntegerType()),
    ]
)
RANKING_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("edition", T.StringType()),
        T.StructField("snapshot_date", T.StringType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("rank", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("market_cap", T.DoubleType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("volume24h", T.DoubleType()),
        T.StructField("percent_change_24h", T.DoubleType()),
        T.StructField("percent_change_7d", T.DoubleType()),
        T.StructField("circulating_supply", T.DoubleType()),
    ]
)


class ArchiveLoader:
    """Validate and load each micro-batch of landed archives exactly once."""

    def __init__(self, root: str) -> None:
        self.trades = BatchFolders(f"{root}/trades", TRADE_SCHEMA, partition_by=("symbol", "date"))
        self.quarantine = BatchFolders(f"{root}/quarantine", QUARANTINE_SCHEMA)

    def add(self, batch: DataFrame, batch_id: int) -> None:
        ensure_checkpoint_dir(batch.sparkSession)
        verdicts = trades.validate(unpack_archives(batch, verify_first=False)).checkpoint()
        self.quarantine.write(verdicts.where(F.col("status") == "failed"), batch_id)
        sound = unpack_archives(batch, verify_first=False, only=verdicts.where(F.col("status") == "ok"))
        self.trades.write(trades.normalized_trades(sound), batch_id)


def trade_archive_stream(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Load trade archives as they land; returns the trades loaded."""
    base = root or fresh_location(spark, "stream-trades")
    loader = ArchiveLoader(base)
    source = stream_table(spark, tables_dir, tables.TRADE_ARCHIVES)
    run_until_caught_up(source, loader.add, f"{base}/_checkpoint")
    return loader.trades.read(spark).select("symbol", "date", "transact_time", "price", "quantity", "is_buyer_maker")


class PageLoader:
    """Triage each micro-batch of pages; ok pages append their ranking rows."""

    def __init__(self, root: str) -> None:
        self.triage = BatchFolders(f"{root}/triage", TRIAGE_SCHEMA)
        self.rankings = BatchFolders(f"{root}/rankings", RANKING_SCHEMA)

    def add(self, batch: DataFrame, batch_id: int) -> None:
        ensure_checkpoint_dir(batch.sparkSession)
        triaged = rankings.triage(batch.drop("file_id", "row_index")).checkpoint()
        self.triage.write(triaged, batch_id)
        self.rankings.write(rankings.flatten(rankings.listing_entries(triaged)), batch_id)


def page_stream_rankings(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Ranking rows appended as fetched pages stream in; returns the rows."""
    base = root or fresh_location(spark, "stream-pages")
    loader = PageLoader(base)
    source = stream_table(spark, tables_dir, tables.SNAPSHOT_PAGES)
    run_until_caught_up(source, loader.add, f"{base}/_checkpoint")
    return loader.rankings.read(spark).drop("batch_id")
