"""Ranking-history queries and jobs over a data folder's ``snapshot_pages`` table."""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass
from itertools import accumulate

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import rankings
from ..session import ensure_checkpoint_dir, fresh_location
from ..sources import tables

DEFAULT_ASSET = "QZX"
CALENDAR_START = dt.date(2020, 2, 1)
CALENDAR_END = dt.date(2026, 2, 1)
CALENDAR_STEP_DAYS = 7

ROW_COLUMNS = (
    "page_id",
    "edition",
    "snapshot_date",
    "pos",
    "rank",
    "name",
    "symbol",
    "market_cap",
    "price",
    "volume24h",
    "percent_change_24h",
    "percent_change_7d",
    "circulating_supply",
)


def pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_table(spark, tables_dir, tables.SNAPSHOT_PAGES)


def triaged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rankings.triage(pages(spark, tables_dir))


def triaged_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Triaged pages, parsed once and checkpointed, for queries that need both
    page statuses and ranking rows (parsing the HTML is the costly step)."""
    ensure_checkpoint_dir(spark)
    return triaged(spark, tables_dir).drop("html").checkpoint()


def rows_of(t: DataFrame) -> DataFrame:
    """Ranking rows of already triaged pages."""
    return rankings.flatten(rankings.listing_entries(t)).select(*ROW_COLUMNS)


def page_triage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each fetched page with whether it yields a listing, or why it is skipped."""
    return triaged(spark, tables_dir).select("page_id", "edition", "snapshot_date", "status", "entries")


def extract_embedded_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text of the embedded page-data script of every successfully fetched page."""
    p = pages(spark, tables_dir).where((F.col("status_code") == 200) & F.col("html").isNotNull())
    return p.select("page_id", rankings.embedded_script(F.col("html")).alias("script_text"))


def decode_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listing element of every ok page as JSON text, in array order."""
    entries = rankings.listing_entries(triaged(spark, tables_dir))
    return entries.select("page_id", "pos", F.to_json("entry").alias("entry_json"))


def _entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rankings.listing_entries(triaged(spark, tables_dir))


def flatten_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing entries with a USD quote object as ten-column ranking rows."""
    flat = rankings.flatten(_entries(spark, tables_dir))
    return flat.select("page_id", "snapshot_date", "pos", *rankings.RANKING_COLUMNS[1:])


def listing_entry_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing entries dropped while flattening, with the reason."""
    return rankings.rejects(_entries(spark, tables_dir))


def ranking_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ranking history: one row per usable listing entry of every ok page."""
    return rankings.flatten(_entries(spark, tables_dir)).select(*ROW_COLUMNS)


def _ranking_rows_with_fetch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rankings.flatten(_entries(spark, tables_dir)).select(*ROW_COLUMNS, "fetched_at")


def latest_rankings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranking rows of the latest ok page of each edition and snapshot date."""
    t = triaged_once(spark, tables_dir)
    chosen = rankings.latest_ok_pages(t).select("page_id")
    return rows_of(t.join(chosen, "page_id", "left_semi"))


def asset_filter(spark: SparkSession, tables_dir: str, asset: str = DEFAULT_ASSET) -> DataFrame:
    """Ranking rows of one ticker, matched exactly (case and spaces count)."""
    return ranking_rows(spark, tables_dir).where(F.col("symbol") == F.lit(asset))


def rank_summary(spark: SparkSession, tables_dir: str, asset: str = DEFAULT_ASSET) -> DataFrame:
    """One ticker's observations, best, worst and median rank."""
    stats = rankings.rank_statistics(asset_filter(spark, tables_dir, asset))
    return stats.select("symbol", "observations", "best", "worst", "median")


def top_n_share(
    spark: SparkSession, tables_dir: str, asset: str = DEFAULT_ASSET, n1: int = 10, n2: int = 20
) -> DataFrame:
    """Percentage of one ticker's observations ranked within the top n1 and n2."""
    stats = rankings.rank_statistics(asset_filter(spark, tables_dir, asset), (n1, n2))
    return stats.select("symbol", "top10_pct", "top20_pct")


def rank_summary_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank statistics of every ticker in one pass."""
    return rankings.rank_statistics(ranking_rows(spark, tables_dir))


def approx_rank_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th-percentile rank of every ticker (rank error about 1/accuracy)."""
    rows = ranking_rows(spark, tables_dir).where(F.col("symbol").isNotNull() & F.col("rank").isNotNull())
    q = F.percentile_approx("rank", [0.5, 0.9], accuracy)
    return (
        rows.groupBy("symbol")
        .agg(F.count(F.lit(1)).cast("bigint").alias("observations"), q.alias("q"))
        .select(
            "symbol",
            "observations",
            F.col("q")[0].cast("bigint").alias("approx_median"),
            F.col("q")[1].cast("bigint").alias("approx_p90"),
        )
    )


def approx_distinct_assets(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate number of distinct tickers per edition and snapshot date (latest ok fetch)."""
    rows = latest_rankings(spark, tables_dir)
    return rows.groupBy("edition", "snapshot_date").agg(
        F.approx_count_distinct("symbol", rsd).cast("bigint").alias("approx_tickers")
    )


def rankings_preview(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """First rows in snapshot, edition, fetch time, page and listing order (a top-n report)."""
    rows = _ranking_rows_with_fetch(spark, tables_dir)
    ordered = rows.orderBy("snapshot_date", "edition", "fetched_at", "page_id", "pos").limit(n)
    return ordered.select(*ROW_COLUMNS)


def snapshot_calendar(
    spark: SparkSession,
    tables_dir: str,
    start: dt.date | str = CALENDAR_START,
    end: dt.date | str = CALENDAR_END,
    step_days: int = CALENDAR_STEP_DAYS,
) -> DataFrame:
    """Weekly snapshot dates, each flagged by whether any page was fetched for it."""
    cal = rankings.calendar(spark, start, end, step_days)
    fetched = pages(spark, tables_dir).select("snapshot_date").distinct().withColumn("fetched", F.lit(True))
    return cal.join(fetched, "snapshot_date", "left").select(
        "seq", "snapshot_date", F.coalesce("fetched", F.lit(False)).alias("fetched")
    )


def snapshot_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and ok pages per calendar snapshot date, plus a total row (snapshot_date null)."""
    cal = rankings.calendar(spark, CALENDAR_START, CALENDAR_END, CALENDAR_STEP_DAYS)
    t = triaged_once(spark, tables_dir)
    per_page = rows_of(t).groupBy("snapshot_date", "page_id").agg(F.count(F.lit(1)).alias("rows"))
    ok_pages = t.where(F.col("status") == "ok").select("snapshot_date", "page_id")
    per_date_pages = ok_pages.groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("pages_ok"))
    per_date_rows = per_page.groupBy("snapshot_date").agg(F.sum("rows").alias("rows"))
    dated = (
        cal.join(per_date_rows, "snapshot_date", "left")
        .join(per_date_pages, "snapshot_date", "left")
        .select(
            "snapshot_date",
            F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
            F.coalesce("pages_ok", F.lit(0)).cast("bigint").alias("pages_ok"),
        )
    )
    total = dated.agg(
        F.lit(None).cast("string").alias("snapshot_date"),
        F.sum("rows").cast("bigint").alias("rows"),
        F.sum("pages_ok").cast("bigint").alias("pages_ok"),
        F.count_if(F.col("rows") > 0).cast("bigint").alias("snapshots"),
    )
    return dated.withColumn("snapshots", F.lit(None).cast("bigint")).unionByName(total)


def page_fetch_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per edition and snapshot date: fetches, triage outcomes and the chosen page's rows."""
    t = triaged_once(spark, tables_dir)
    report = t.groupBy("edition", "snapshot_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("fetches"),
        F.count_if(F.col("status") == "ok").cast("bigint").alias("ok_fetches"),
        F.sort_array(F.collect_set("status")).alias("statuses"),
        F.min("fetched_at").alias("first_fetch"),
        F.max("fetched_at").alias("last_fetch"),
    )
    chosen = rankings.latest_ok_pages(t)
    chosen_rows = (
        rows_of(t.join(chosen.select("page_id"), "page_id", "left_semi"))
        .groupBy("edition", "snapshot_date")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return report.join(chosen_rows, ["edition", "snapshot_date"], "left").select(
        "edition",
        "snapshot_date",
        "fetches",
        "ok_fetches",
        "statuses",
        "first_fetch",
        "last_fetch",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        (F.col("ok_fetches") > 0).alias("has_ok"),
    )


def snapshot_gaps(
    spark: SparkSession,
    tables_dir: str,
    start: dt.date | str = CALENDAR_START,
    end: dt.date | str = CALENDAR_END,
    step_days: int = CALENDAR_STEP_DAYS,
) -> DataFrame:
    """Weekly dates within each edition's covered span that have no usable page.

    An edition's span runs between its first and last calendar date with an
    ok page; the weeks inside it are generated with ``sequence`` from those two
    calendar dates (no join against the calendar is needed).
    """
    cal = rankings.calendar(spark, start, end, step_days)
    t = triaged(spark, tables_dir).select("edition", "snapshot_date", "status")
    ok_on_cal = t.where(F.col("status") == "ok").join(cal, "snapshot_date", "left_semi")
    spans = ok_on_cal.groupBy("edition").agg(
        F.min("snapshot_date").alias("first"), F.max("snapshot_date").alias("last")
    )
    weeks = F.sequence(
        F.to_date("first", "yyyyMMdd"), F.to_date("last", "yyyyMMdd"), F.expr(f"INTERVAL {step_days} DAYS")
    )
    inside = spans.select("edition", F.explode(weeks).alias("week")).select(
        "edition", F.date_format("week", "yyyyMMdd").alias("snapshot_date")
    )
    seen = t.groupBy("edition", "snapshot_date").agg(
        F.lit(True).alias("fetched"), F.max((F.col("status") == "ok").cast("int")).alias("has_ok")
    )
    return (
        inside.join(seen, ["edition", "snapshot_date"], "left")
        .where(F.coalesce(F.col("has_ok"), F.lit(0)) == 0)
        .select("edition", "snapshot_date", F.coalesce("fetched", F.lit(False)).alias("fetched"))
    )


# ---------------------------------------------------------------- CSV exports

SNAPSHOT_ORDER = ("snapshot_date", "edition", "fetched_at", "page_id", "pos")
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
}


def write_csv(rows: DataFrame, path: str) -> bool:
    """Write the ten ranking columns as CSV with a header; nothing when there are no rows.

    A null is an empty field; a field holding a comma, quote or line break is
    quoted with doubled quotes; spaces are kept.  Sorted rows keep their order from
    one part file to the next.
    """
    if rows.isEmpty():
        return False
    rows.select(*rankings.RANKING_COLUMNS).write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)
    return True


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read an export back as text, one row per data line, header excluded."""
    # Stands for an unquoted empty field, which is a null; no text can be expected to equal it.
    null = uuid.uuid4().hex
    schema = T.StructType([T.StructField(c, T.StringType()) for c in rankings.RANKING_COLUMNS])
    return (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS | {"nullValue": null, "emptyValue": "", "multiLine": "true"})
        .csv(path)
    )


def csv_export(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Export the ranking history as CSV and return the written lines read back as text."""
    target = path or fresh_location(spark, "rankings-csv")
    if not write_csv(ranking_rows(spark, tables_dir), target):
        return spark.createDataFrame(
            [], T.StructType([T.StructField(c, T.StringType()) for c in rankings.RANKING_COLUMNS])
        )
    return read_csv_text(spark, target)


def in_snapshot_order(rows: DataFrame) -> DataFrame:
    """Rows sorted across all partitions and numbered from 0 in ``seq``.

    The sort leaves consecutive ranges in consecutive partitions.  A row's number is
    its place in its partition plus the rows of the partitions before it, so no task
    sees more than one range and the driver only one count per partition.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    ordered = rows.orderBy(*SNAPSHOT_ORDER).checkpoint()
    part = F.spark_partition_id()
    counts = dict(ordered.groupBy(part.alias("part")).count().collect())
    before = list(accumulate((counts.get(k, 0) for k in range(max(counts, default=0))), initial=0))
    # The lower 33 bits of this id are the row's place in its partition.
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    return ordered.withColumn("seq", place + F.get(F.lit(before), part).cast("bigint"))


def asset_rank_history(
    spark: SparkSession, tables_dir: str, asset: str = DEFAULT_ASSET, path: str | None = None
) -> DataFrame:
    """One ticker's ranking rows in snapshot order, numbered, exported as its own CSV."""
    rows = _ranking_rows_with_fetch(spark, tables_dir).where(F.col("symbol") == F.lit(asset))
    ordered = in_snapshot_order(rows)
    write_csv(ordered, path or fresh_location(spark, f"asset-{asset}-csv"))
    return ordered.select("seq", *rankings.RANKING_COLUMNS)


def top_n_turnover(spark: SparkSession, tables_dir: str, sizes: tuple[int, ...] = (10, 20)) -> DataFrame:
    """Tickers that entered or left the top of an edition's ranking since its previous snapshot."""
    return rankings.turnover(latest_rankings(spark, tables_dir), sizes)


def top_n_index(spark: SparkSession, tables_dir: str, sizes: tuple[int, ...] = (10, 20)) -> DataFrame:
    """What a basket of each edition's top assets, weighted by market cap, would have earned so far."""
    return rankings.basket_index(latest_rankings(spark, tables_dir), sizes)


@dataclass
class RankingRun:
    rows: DataFrame
    all_csv: str | None
    asset_csv: str | None
    asset_summary: DataFrame
    asset_shares: DataFrame


def run_ranking_job(
    spark: SparkSession, tables_dir: str, asset: str = DEFAULT_ASSET, out_dir: str | None = None
) -> RankingRun:
    """Pages -> ranking history -> CSV exports and one asset's rank statistics.

    The rows feed several outputs, so they are checkpointed once (the lineage
    back to the HTML is cut) rather than re-parsed per output.
    """
    ensure_checkpoint_dir(spark)
    base = out_dir or fresh_location(spark, "ranking-job")
    rows = _ranking_rows_with_fetch(spark, tables_dir).checkpoint()
    all_csv = f"{base}/rankings"
    wrote_all = write_csv(rows, all_csv)
    asset_rows = rows.where(F.col("symbol") == F.lit(asset))
    asset_csv = f"{base}/asset"
    wrote_asset = write_csv(asset_rows.orderBy(*SNAPSHOT_ORDER), asset_csv)
    stats = rankings.rank_statistics(asset_rows)
    return RankingRun(
        rows=rows.select(*ROW_COLUMNS),
        all_csv=all_csv if wrote_all else None,
        asset_csv=asset_csv if wrote_asset else None,
        asset_summary=stats.select("symbol", "observations", "best", "worst", "median"),
        asset_shares=stats.select("symbol", "top10_pct", "top20_pct"),
    )


def ranking_job(spark: SparkSession, tables_dir: str, asset: str = DEFAULT_ASSET) -> DataFrame:
    """Run the ranking job into a fresh folder and return the ranking history."""
    return run_ranking_job(spark, tables_dir, asset).rows


# ------------------------------------------------------------ upsert table

STORED_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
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
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("edition", T.StringType()),
        T.StructField("snapshot_date", T.StringType()),
    ]
)


def _read_stored(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.schema(STORED_SCHEMA).parquet(path)
    except AnalysisException:
        return None


def read_rankings_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The ranking rows of the upsert table (header rows left out)."""
    stored = _read_stored(spark, path)
    return None if stored is None else stored.where(F.col("pos").isNotNull())


def merge_pages(spark: SparkSession, table_path: str, batch: DataFrame) -> int:
    """Upsert a batch of fetched pages into the rankings table at ``table_path``.

    The table is partitioned by (edition, snapshot_date).  Each partition holds
    a header row naming the chosen page (``pos`` null) and that page's ranking
    rows: the latest ok fetch (ties: larger page_id).  A batch replaces a
    snapshot's partition only when it brings a later ok page -- even one with
    no usable entry, whose partition then holds just its header; failed pages
    never remove rows, and merging a batch twice changes nothing.  Returns the
    number of snapshots replaced.
    """
    ensure_checkpoint_dir(spark)
    t = rankings.triage(batch).drop("html").checkpoint()
    best = rankings.latest_ok_pages(t).join(t.select("page_id", "fetched_at"), "page_id")
    existing = _read_stored(spark, table_path)
    if existing is not None:
        held = (
            existing.where(F.col("pos").isNull())
            .groupBy("edition", "snapshot_date")
            .agg(F.max(F.struct("fetched_at", "page_id")).alias("held"))
        )
        best = best.join(held, ["edition", "snapshot_date"], "left").where(
            F.col("held").isNull() | (F.struct("fetched_at", "page_id") > F.col("held"))
        )
    winners = best.select("page_id", "edition", "snapshot_date", "fetched_at").checkpoint()
    count = winners.count()
    if count == 0:
        return 0
    entries = rankings.listing_entries(t.join(winners.select("page_id"), "page_id", "left_semi"))
    names = [f.name for f in STORED_SCHEMA.fields]
    rows = rankings.flatten(entries).select(*names)
    headers = winners.select(
        *[
            F.col(n) if n in ("page_id", "edition", "snapshot_date", "fetched_at") else F.lit(None).cast(f.dataType).alias(n)
            for n, f in zip(names, STORED_SCHEMA.fields)
        ]
    )
    (
        rows.unionByName(headers)
        .repartition("edition", "snapshot_date")
        .sortWithinPartitions("edition", "snapshot_date", "pos")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "zstd")
        .partitionBy("edition", "snapshot_date")
        .parquet(table_path)
    )
    return count


def rankings_upsert(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Merge the fetched pages into a rankings table (twice, to show idempotence) and return it."""
    target = table_path or fresh_location(spark, "rankings-table")
    batch = pages(spark, tables_dir)
    merge_pages(spark, target, batch)
    merge_pages(spark, target, batch)
    table = read_rankings_table(spark, target)
    if table is None:
        return spark.createDataFrame([], STORED_SCHEMA).select(*ROW_COLUMNS)
    return table.select(*ROW_COLUMNS)
