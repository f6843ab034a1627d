"""Streaming jobs over candle files landing day by day, across a restart."""

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from candlelake.operators import cleaning, labels
from candlelake.session import fresh_location
from candlelake.sources.candles import typed_rows
from candlelake.streaming import candles as candle_streams
from candlelake.streaming.files import run_until_caught_up, stream_files

from .support import data_dir
from .test_candles import GAPS, typed


def land_days(src, folder, days):
    """Copy the given days of the candle table into one Parquet file per day, in file order."""
    table = pq.read_table(f"{src}/klines.parquet")
    frame = table.to_pandas()
    for (symbol, interval, date), part in frame.groupby(["symbol", "interval", "date"], sort=False):
        if str(date) in days:
            pq.write_table(
                table.from_pandas(part, preserve_index=False).cast(table.schema),
                f"{folder}/{symbol}_{interval}_{date}.parquet",
            )


def test_labels_stream_over_daily_files_and_restart(spark, tmp_path):
    src = data_dir("sf0.01")
    landing = tmp_path / "landing"
    landing.mkdir()
    frame = pq.read_table(f"{src}/klines.parquet", columns=["date"]).to_pandas()
    days = sorted({str(d) for d in frame["date"]})
    first, second = set(days[::2]), set(days[1::2])
    schema = spark.read.parquet(f"{src}/klines.parquet").schema
    root = fresh_location(spark, "stream-test")
    job = candle_streams.LabelStream(root)

    def run():
        stream = typed_rows(stream_files(spark, str(landing), schema, max_files_per_trigger=3))
        run_until_caught_up(stream, job.add, f"{root}/_checkpoint")

    land_days(src, landing, first)
    run()
    land_days(src, landing, second)
    run()
    job.finish(spark)
    got = job.out.read(spark).drop("batch_id")
    assert job.out.read(spark).select("batch_id").distinct().count() > 2

    batch = spark.read.parquet(f"{src}/klines.parquet")
    batch = batch.select(*batch.columns, F.lit(0).cast("bigint").alias("file_id"), F.col("_metadata.row_index").alias("row_index"))
    expected = labels.forward_returns(cleaning.clean_candles(typed_rows(batch)))
    assert got.count() == expected.count()
    assert got.exceptAll(expected).isEmpty() and expected.exceptAll(got).isEmpty()


def _same(a, b):
    b = b.select(*a.columns)
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_streams_end_equal_to_batch_jobs(spark, sf001):
    from candlelake.plans import candles, rankings, trades
    from candlelake.streaming import landing

    assert _same(candle_streams.kline_stream_clean(spark, sf001), candles.kline_clean(spark, sf001))
    assert _same(candle_streams.kline_stream_quality(spark, sf001), candles.kline_quality_report(spark, sf001))
    assert _same(landing.page_stream_rankings(spark, sf001), rankings.ranking_rows(spark, sf001))
    loaded = landing.trade_archive_stream(spark, sf001)
    assert _same(loaded, trades.normalize_trades(spark, sf001).select(*trades.TRADE_COLUMNS))


def test_replayed_batch_replaces_its_own_output(spark, sf001):
    from candlelake.streaming.files import BatchFolders
    from candlelake.streaming.landing import TRIAGE_SCHEMA

    sink = BatchFolders(fresh_location(spark, "replay"), TRIAGE_SCHEMA)
    rows = spark.createDataFrame([(1, "e", "20240101", "ok", 3)], TRIAGE_SCHEMA)
    sink.write(rows, 0)
    sink.write(rows, 0)
    assert sink.read(spark).count() == 1


def test_streamed_labels_are_neither_joined_nor_moved(spark, monkeypatch):
    written, write = [], candle_streams.BatchFolders.write

    def watched(sink, rows, *place, **options):
        if sink.root.endswith("/labels"):
            written.append((rows._jdf.queryExecution().executedPlan().toString(), options))
        write(sink, rows, *place, **options)

    monkeypatch.setattr(candle_streams.BatchFolders, "write", watched)
    job = candle_streams.LabelStream(fresh_location(spark, "stream-test"))
    job.add(typed(spark, GAPS), 0)
    job.finish(spark)
    assert _same(job.out.read(spark).drop("batch_id"), labels.forward_returns(cleaning.clean_candles(typed(spark, GAPS))))
    for plan, options in written:
        after_returns = plan.split("Generate explode(rows")[0]
        assert "Join" not in after_returns and "Exchange" not in after_returns and options == {"gathered": True}
