"""Streaming candle jobs: cleaned candles, running quality counts and forward-return labels.

Candle files of both physical types stream in, in any order.  A daily file
arrives whole within one micro-batch, so its checks are final when it
arrives; a failing day emits nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.calendar import MS_PER_MINUTE, day_start_ms
from ..operators import cleaning, labels
from ..session import ensure_checkpoint_dir, fresh_location
from ..sources import tables
from ..sources.candles import KEY_COLUMNS, text_rows, typed_rows
from .files import BatchFolders, run_until_caught_up, stream_files, stream_table

DAY = list(KEY_COLUMNS)
KEY = [*DAY, "open_time"]
# Series-days whose labels one task computes and sorts for writing.
DAYS_PER_TASK = 100

CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("interval", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("open_time", T.LongType()),
        T.StructField("close", T.DoubleType()),
    ]
)
DAYS_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("interval", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("valid", T.BooleanType()),
    ]
)
LABEL_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("interval", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("open_time", T.LongType()),
        T.StructField("returns", T.ArrayType(T.FloatType())),
    ]
)
QUALITY_COLUMNS = (
    "source",
    "symbol",
    "interval",
    "date",
    "landed_rows",
    "null_time_rows",
    "fractional_rows",
    "duplicate_rows",
    "off_minute_rows",
    "off_day_rows",
    "kept_rows",
    "null_close_rows",
    "zero_close_rows",
    "valid",
    "reason",
)
QUALITY_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in ("source", "symbol", "interval")]
    + [T.StructField("date", T.DateType())]
    + [T.StructField(c, T.LongType()) for c in QUALITY_COLUMNS[4:13]]
    + [T.StructField("valid", T.BooleanType()), T.StructField("reason", T.StringType())]
)


def landing_stream(
    spark: SparkSession, typed_dir: str, text_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Candle files landing in folders (typed, and optionally text-landed) as one stream of rows.

    Each folder must already hold at least one file, whose schema the stream uses.
    """
    typed_schema = spark.read.parquet(typed_dir).schema
    stream = typed_rows(stream_files(spark, typed_dir, typed_schema, "*.parquet", max_files_per_trigger))
    if text_dir:
        text_schema = spark.read.parquet(text_dir).schema
        stream = stream.unionByName(
            text_rows(stream_files(spark, text_dir, text_schema, "*.parquet", max_files_per_trigger))
        )
    return stream


def landed_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed and text candle files as one stream of landed rows."""
    typed = typed_rows(stream_table(spark, tables_dir, tables.CANDLES))
    text = text_rows(stream_table(spark, tables_dir, tables.TEXT_CANDLES))
    return typed.unionByName(text)


def restrict_to_days(stored: DataFrame, days: DataFrame) -> DataFrame:
    """Rows of ``stored`` (partitioned by date) on the given days.

    The distinct dates a micro-batch touches are a short list, so they become a
    literal filter on the ``date`` partition column: Spark then lists and reads
    only those partitions.  The semi-join keeps exactly the given series-days.
    """
    dates = [r["date"] for r in days.select("date").distinct().collect()]
    pruned = stored.where(F.col("date").isin(dates)) if dates else stored.limit(0)
    return pruned.join(days.select(*DAY).distinct(), DAY, "left_semi")


class CleanStore:
    """Cleaned candles and day verdicts kept up to date as candle files stream in.

    The candle store is partitioned by date inside each batch folder, so a
    micro-batch reads back only the days it touches (dynamic partition
    pruning on ``date``), not the whole history.
    """

    def __init__(self, root: str) -> None:
        self.clean = BatchFolders(f"{root}/clean", CLEAN_SCHEMA, partition_by=("date",))
        self.days = BatchFolders(f"{root}/days", DAYS_SCHEMA)

    def rows_of(self, spark: SparkSession, days: DataFrame, before: int | None = None) -> DataFrame:
        """Stored candles of the given days (only their date partitions are read)."""
        return restrict_to_days(self.clean.read(spark, before=before), days)

    def add(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Clean a micro-batch of whole files; keep only candles not seen in earlier batches.

        Returns the days the batch brought (one small row each).
        """
        spark = batch.sparkSession
        verdicts = cleaning.day_verdicts(batch).select(*DAY, "valid").checkpoint()
        clean = cleaning.clean_candles(batch)
        seen = self.rows_of(spark, verdicts, before=batch_id).select(*KEY)
        self.clean.write(clean.join(seen, KEY, "left_anti"), batch_id)
        self.days.write(verdicts, batch_id)
        return verdicts.select(*DAY)


def kline_stream_clean(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Cleaned candles kept up to date as candle files stream in; returns the store."""
    base = root or fresh_location(spark, "stream-clean")
    store = CleanStore(base)
    ensure_checkpoint_dir(spark)

    def handle(batch: DataFrame, batch_id: int) -> None:
        store.add(batch, batch_id)

    run_until_caught_up(landed_stream(spark, tables_dir), handle, f"{base}/_checkpoint")
    return store.clean.read(spark).drop("batch_id")


def kline_stream_quality(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Per-file defect counts appended as candle files stream in; returns the counts."""
    base = root or fresh_location(spark, "stream-quality")
    sink = BatchFolders(f"{base}/quality", QUALITY_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        sink.write(cleaning.file_report(batch).drop("dates_seen"), batch_id)

    run_until_caught_up(landed_stream(spark, tables_dir), handle, f"{base}/_checkpoint")
    return sink.read(spark).drop("batch_id").select(*QUALITY_COLUMNS)


PENDING_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("interval", T.StringType()),
        T.StructField("date", T.DateType()),
    ]
)


class LabelStream:
    """Forward-return labels emitted once per candle, as soon as its look-ahead is known.

    A candle at t of day D is ready when t + H minutes is still inside D (its
    day is whole once its file has arrived) or when the file of D + 1 has
    arrived, valid or not.  Whatever is still waiting when the stream ends is
    emitted by ``finish`` with the look-ahead that exists then.

    Each micro-batch looks only at the days it brought, the day before each,
    and the days still waiting after the previous batch (kept as a small
    table), so its cost does not grow with the history already labelled.
    """

    def __init__(self, root: str, max_horizon: int = labels.DEFAULT_HORIZON) -> None:
        self.horizon = labels.check_horizon(max_horizon)
        self.store = CleanStore(root)
        self.out = BatchFolders(f"{root}/labels", LABEL_SCHEMA, partition_by=("date",))
        self.pending = BatchFolders(f"{root}/pending", PENDING_SCHEMA)

    def _emit(self, spark: SparkSession, ready: DataFrame, batch_id: int) -> None:
        """Write the labels of the ``ready`` candles.

        Candles are chosen and days are brought together by date before the returns
        are computed, because a candle's labels take many times its own space.
        """
        wanted = ready.select(*DAY).distinct()
        around = wanted.unionByName(wanted.select("symbol", "interval", F.date_add("date", 1).alias("date")))
        clean = self.store.rows_of(spark, around).drop("batch_id")
        marked = clean.join(ready.select(*KEY).distinct().withColumn("ready", F.lit(True)), KEY, "left")
        buckets = labels.day_buckets(marked, self.horizon, ("ready",)).withColumn(
            "rows", F.filter("rows", lambda row: row["ready"])
        )
        tasks = 1 + wanted.count() // DAYS_PER_TASK
        by_date = buckets.where(F.size("rows") > 0).repartitionByRange(tasks, "date", "symbol", "interval")
        self.out.write(labels.returns_in_buckets(by_date, self.horizon), batch_id, gathered=True)

    def _last_pending(self, spark: SparkSession, before: int) -> DataFrame:
        earlier = self.pending.read(spark, before=before)
        last = earlier.agg(F.max("batch_id")).first()[0]
        return earlier.where(F.col("batch_id") == F.lit(last)).select(*DAY) if last is not None else earlier.select(*DAY)

    def _waiting(self, spark: SparkSession, days: DataFrame, batch_id: int) -> DataFrame:
        clean = self.store.rows_of(spark, days).drop("batch_id")
        emitted = restrict_to_days(self.out.read(spark, before=batch_id), days)
        return clean.join(emitted.select(*KEY), KEY, "left_anti")

    def add(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        arrived_now = self.store.add(batch, batch_id)
        relevant = (
            arrived_now.unionByName(arrived_now.select("symbol", "interval", F.date_sub("date", 1).alias("date")))
            .unionByName(self._last_pending(spark, batch_id))
            .distinct()
            .checkpoint()
        )
        waiting = self._waiting(spark, relevant, batch_id).checkpoint()
        arrived = (
            self.store.days.read(spark)
            .select("symbol", "interval", F.date_sub("date", 1).alias("date"))
            .distinct()
            .withColumn("_next", F.lit(True))
        )
        inside = F.col("open_time") + F.lit(self.horizon * MS_PER_MINUTE) < day_start_ms(F.col("date")) + F.lit(
            86_400_000
        )
        marked = waiting.join(arrived, DAY, "left").withColumn("_ready", inside | F.col("_next").isNotNull())
        self._emit(spark, marked.where("_ready").select(*KEY), batch_id)
        self.pending.write(marked.where(~F.col("_ready")).select(*DAY).distinct(), batch_id)

    def finish(self, spark: SparkSession) -> None:
        """End of stream: emit every candle still waiting (its look-ahead is final now)."""
        # The last batch may have left candles waiting without emitting any label.
        ids = [store.read(spark).agg(F.max("batch_id")).first()[0] for store in (self.out, self.pending)]
        final_id = max((own for own in ids if own is not None), default=-1) + 1
        days = self._last_pending(spark, final_id)
        self._emit(spark, self._waiting(spark, days, final_id).select(*KEY), final_id)


def kline_stream_labels(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Labels maintained over streaming candle files; returns every label emitted."""
    base = root or fresh_location(spark, "stream-labels")
    ensure_checkpoint_dir(spark)
    job = LabelStream(base)
    run_until_caught_up(landed_stream(spark, tables_dir), job.add, f"{base}/_checkpoint")
    job.finish(spark)
    return job.out.read(spark).drop("batch_id")
