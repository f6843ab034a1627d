"""Trade-archive queries and the backfill jobs over a data folder.

Tables used: ``trade_archives`` (landed ZIP archives with their bytes),
``backfill_requests`` and ``object_listing``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import keys
from ..functions.calendar import parse_iso_day
from ..operators import backfill, lake, trades
from ..session import ensure_checkpoint_dir, fresh_location
from ..sources import tables
from ..sources.archives import unpack_archives
from ..sources.commits import GROUP_ROWS, CommitLog, date_groups
from ..sources.lake_files import (
    list_parquet_objects,
    read_partitioned,
    write_empty_partitions,
    write_partitions,
)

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
TRADE_DAY = ("symbol", "date")
STORED_TRADE = T.StructType(TRADE_SCHEMA.fields[:4])
TRADE_COLUMNS = ("symbol", "date", "transact_time", "price", "quantity", "is_buyer_maker")


def archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_table(spark, tables_dir, tables.TRADE_ARCHIVES)


def zip_csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of the single CSV member of each landed archive."""
    return trades.archive_lines(unpack_archives(archives(spark, tables_dir)))


def trade_csv_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight positional trade fields of every archive line, strictly parsed."""
    return trades.parse_lines(zip_csv_scan(spark, tables_dir)).drop("symbol", "day")


def partition_day_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per single-CSV archive: trades off the archive's UTC day and every day seen."""
    return trades.day_checks(unpack_archives(archives(spark, tables_dir), verify_first=False))


def trade_archive_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed archive validated whole: loadable or not, and why."""
    return validated(archives(spark, tables_dir))


def validated(landed: DataFrame, only: DataFrame | None = None) -> DataFrame:
    """The verdict on each landed archive, reduced to a row in the task that opens it."""
    return trades.validate(unpack_archives(landed, verify_first=False, only=only))


def sound_trades(landed: DataFrame, sound: DataFrame) -> DataFrame:
    """Typed trades of the archives whose ``path`` is in ``sound``, straight from the archives."""
    return trades.normalized_trades(unpack_archives(landed, verify_first=False, only=sound))


def normalize_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed trades of the archives that pass every check; repeats kept, no sort.

    Archives are opened once to judge them and, where they pass, once more to load
    them, so no line is stored or moved before its archive is known to be sound.
    """
    landed = archives(spark, tables_dir)
    return sound_trades(landed, validated(landed).where(F.col("status") == "ok"))


def partitioned_parquet_sink(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Write normalized trades by symbol and date (twice: the second replaces the first) and read back."""
    target = root or fresh_location(spark, "trades")
    rows = normalize_trades(spark, tables_dir).select(*TRADE_COLUMNS)
    write_partitions(rows, target, ["symbol", "date"])
    write_partitions(rows, target, ["symbol", "date"])
    back = read_partitioned(spark, target, TRADE_SCHEMA)
    if back is None:
        return spark.createDataFrame([], TRADE_SCHEMA).select(*TRADE_COLUMNS)
    return back.select(*TRADE_COLUMNS)


def request_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill requests with canonical symbol and day, and a flag for unreadable days."""
    return backfill.normalize_requests(tables.read_table(spark, tables_dir, tables.BACKFILL_REQUESTS))


def backfill_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dry run: each requested symbol-day, its key and whether it already exists."""
    return backfill.plan(
        tables.read_table(spark, tables_dir, tables.BACKFILL_REQUESTS),
        backfill.existing_trade_days(tables.read_table(spark, tables_dir, tables.OBJECT_LISTING)),
    )


@dataclass
class LoadResult:
    decided: DataFrame
    validation: DataFrame
    written_rows: DataFrame


def written_days(spark: SparkSession, target_root: str) -> DataFrame:
    """(symbol, day_text) of the complete trade days under ``target_root``, from a fresh listing."""
    unfinished = CommitLog(spark, target_root, TRADE_DAY).unfinished()
    listed = backfill.written_trade_days(list_parquet_objects(spark, target_root))
    broken = unfinished.select("symbol", F.date_format("date", "yyyy-MM-dd").alias("day_text"))
    return listed.join(broken, ["symbol", "day_text"], "left_anti")


def load_days(
    spark: SparkSession,
    decided: DataFrame,
    landed: DataFrame,
    target_root: str,
    group_rows: int = GROUP_ROWS,
    on_commit: Callable[[dt.date, dt.date], None] | None = None,
) -> LoadResult:
    """Open, validate and load the archives of the days marked 'load'.

    Every archive is validated whole before anything is written; only passing
    archives are written, by symbol and date (zstd), replacing exactly those days.
    Days go in groups of about ``group_rows`` trades, so a stopped run keeps the
    groups it finished; ``on_commit`` hears the first and last date of each.
    """
    ensure_checkpoint_dir(spark)
    decided = decided.checkpoint()
    validation = validated(landed, decided.where(F.col("action") == "load")).checkpoint()
    # Every line of a sound archive is a trade.
    sound = validation.where(F.col("status") == "ok").select(
        "path", "symbol", parse_iso_day(F.col("day")).alias("date"), F.col("lines").alias("rows")
    )
    log = CommitLog(spark, target_root, TRADE_DAY)
    for first, last in date_groups(sound, group_rows):
        days = sound.where(F.col("date").between(F.lit(first), F.lit(last)))
        log.begin(days)
        write_partitions(sound_trades(landed, days).select(*TRADE_COLUMNS), target_root, list(TRADE_DAY))
        write_empty_partitions(days.where("rows = 0").select(*TRADE_DAY), target_root, STORED_TRADE)
        log.finish(days)
        if on_commit is not None:
            on_commit(first, last)
    return LoadResult(decided, validation, sound.select("path", "rows"))


def _run(
    spark: SparkSession, days: DataFrame, landed: DataFrame, listing: DataFrame, target_root: str, **options
) -> DataFrame:
    """Load planned days and report each, with existence checked afresh after the write."""
    result = load_days(spark, backfill.decide(days, backfill.archive_counts(landed)), landed, target_root, **options)
    after = written_days(spark, target_root).unionByName(backfill.existing_trade_days(listing))
    return backfill.manifest(result.decided, result.validation, result.written_rows, after)


def run_backfill(
    spark: SparkSession,
    requests: DataFrame,
    landed: DataFrame,
    listing: DataFrame,
    target_root: str,
    **options,
) -> DataFrame:
    """Backfill requested trade days into ``target_root``; returns the manifest.

    Plan (with existence) before any write -> per-day decision -> whole-archive
    validation -> partitioned write -> existence re-checked from a fresh listing.
    A day exists when the given listing or ``target_root`` itself has it.
    ``options`` go to ``load_days``.
    """
    existing = backfill.existing_trade_days(listing).unionByName(written_days(spark, target_root))
    return _run(spark, backfill.plan(requests, existing), landed, listing, target_root, **options)


def run_backfill_days(
    spark: SparkSession,
    days: DataFrame | Iterable[tuple[str, str]],
    landed: DataFrame,
    listing: DataFrame,
    target_root: str,
    force_overwrite: bool = False,
) -> DataFrame:
    """Backfill named symbol-days (``symbol``, ``day``) without a request table; returns the manifest.

    Symbols and days are taken exactly as given.  A day that the listing or
    ``target_root`` has, even one without trades, is loaded again only with
    ``force_overwrite``, and then replaced whole.
    """
    if not isinstance(days, DataFrame):
        days = spark.createDataFrame(list(days), "symbol string, day string")
    named = days.select(
        "symbol",
        F.col("day").alias("day_text"),
        parse_iso_day(F.col("day")).alias("date"),
        F.lit(force_overwrite).alias("force"),
    ).distinct()
    existing = backfill.existing_trade_days(listing).unionByName(written_days(spark, target_root))
    report = _run(spark, backfill.plan_days(named, existing), landed, listing, target_root)
    return report.select(
        "symbol",
        F.col("day_text").alias("day"),
        "key",
        F.coalesce("already_exists", F.lit(False)).alias("already_exists"),
        "status",
        "reason",
        "rows",
        "exists_after_run",
    ).checkpoint()


def backfill_days(spark: SparkSession, tables_dir: str, target_root: str | None = None) -> DataFrame:
    """Load every landed symbol-day by name three times: plainly, again, and forced; returns all reports.

    The second run finds every day in place and loads nothing; the forced one
    replaces each day.
    """
    landed, target = archives(spark, tables_dir), target_root or fresh_location(spark, "backfill-days")
    listing = tables.read_table(spark, tables_dir, tables.OBJECT_LISTING)
    days = landed.select("symbol", "day").distinct()
    runs = [
        run_backfill_days(spark, days, landed, listing, target, force).select(F.lit(number).alias("run"), "*")
        for number, force in enumerate((False, False, True), start=1)
    ]
    return runs[0].unionByName(runs[1]).unionByName(runs[2])


def backfill_job(spark: SparkSession, tables_dir: str, target_root: str | None = None) -> DataFrame:
    """Load the requested trade days into a trade dataset; returns the manifest."""
    return run_backfill(
        spark,
        tables.read_table(spark, tables_dir, tables.BACKFILL_REQUESTS),
        archives(spark, tables_dir),
        tables.read_table(spark, tables_dir, tables.OBJECT_LISTING),
        target_root or fresh_location(spark, "backfill"),
    )


def backfill_verify(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the backfill, then check from a fresh listing that each requested day exists."""
    target = fresh_location(spark, "backfill")
    listing = tables.read_table(spark, tables_dir, tables.OBJECT_LISTING)
    run_backfill(
        spark,
        tables.read_table(spark, tables_dir, tables.BACKFILL_REQUESTS),
        archives(spark, tables_dir),
        listing,
        target,
    ).count()
    planned = backfill_plan(spark, tables_dir)
    present = (
        written_days(spark, target)
        .unionByName(backfill.existing_trade_days(listing))
        .distinct()
        .withColumn("_present", F.lit(True))
    )
    return planned.join(present, ["symbol", "day_text"], "left").select(
        "symbol",
        "day_text",
        "date",
        "key",
        (F.col("date").isNotNull() & F.coalesce(F.col("_present"), F.lit(False))).alias("exists_after_run"),
    )


def run_gap_backfill(spark: SparkSession, listing: DataFrame, landed: DataFrame, target_root: str) -> DataFrame:
    """Backfill every candle day lacking trades that has a landed archive; never touches existing days."""
    inv = lake.inventory(listing)
    candle = lake.dataset_days(inv, keys.KLINES).select("symbol", "date").distinct()
    # Trade days count as present when the listing has them or an earlier run
    # already wrote them under the target, so a rerun only retries what failed.
    written = written_days(spark, target_root).select(
        "symbol", F.try_to_date("day_text", "yyyy-MM-dd").alias("date")
    )
    have = lake.dataset_days(inv, keys.TRADES).select("symbol", "date").unionByName(written)
    missing = candle.join(have, ["symbol", "date"], "left_anti").withColumn(
        "day_text", F.date_format("date", "yyyy-MM-dd")
    )
    counts = backfill.archive_counts(landed)
    days = missing.join(counts, ["symbol", "day_text"], "inner")
    decided = days.select(
        "symbol",
        "day_text",
        "date",
        keys.trade_key(F.col("symbol"), F.col("date")).alias("key"),
        F.lit(False).alias("already_exists"),
        "archives",
        "path",
        F.when(F.col("archives") > 1, F.lit("several_archives")).otherwise(F.lit("load")).alias("action"),
    )
    result = load_days(spark, decided, landed, target_root)
    after = written_days(spark, target_root)
    m = backfill.manifest(result.decided, result.validation, result.written_rows, after)
    return m.select("symbol", "date", "key", "status", "reason", "rows")


def trade_gap_backfill(spark: SparkSession, tables_dir: str, target_root: str | None = None) -> DataFrame:
    """Backfill missing trade days that have a landed archive, without a request list."""
    return run_gap_backfill(
        spark,
        tables.read_table(spark, tables_dir, tables.OBJECT_LISTING),
        archives(spark, tables_dir),
        target_root or fresh_location(spark, "trade-gaps"),
    )
