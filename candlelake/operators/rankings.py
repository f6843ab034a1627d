"""Weekly ranking pages -> ranking history -> per-ticker rank statistics.

A fetched page carries its data in an embedded ``__NEXT_DATA__`` script: a
JSON document whose ``props.initialState`` is itself JSON (usually as a
string, rarely as an object) holding ``cryptocurrency.listingHistorical.data``,
the listing array.  Everything is decoded with Spark's VARIANT functions, in
the JVM: a page that cannot be used gets a triage status instead of stopping
the job, and a bad listing element loses only itself.

Statistics group by ticker with partial (map-side) aggregation, so a ticker
present on every page costs one small partial row per task, not a hot group.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# First <script> element whose id attribute is __NEXT_DATA__ (tag and attribute
# names in any case; the value double-quoted, single-quoted or bare; other
# attributes before or after; data-id does not count).  Group 1 is its text.
NEXT_DATA_SCRIPT = (
    r"(?s)<(?i:script)\b[^>]*?\s(?i:id)\s*=\s*"
    r"""(?:"__NEXT_DATA__"[^>]*|'__NEXT_DATA__'[^>]*|__NEXT_DATA__(?:\s[^>]*)?)>"""
    r"(.*?)</(?i:script)\s*>"
)

LISTING_PATH = "$.cryptocurrency.listingHistorical.data"

RANKING_COLUMNS = (
    "snapshot_date",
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


def embedded_script(html: Column) -> Column:
    """Text of the first ``__NEXT_DATA__`` script element, or null."""
    return F.get(F.regexp_extract_all(html, F.lit(NEXT_DATA_SCRIPT), F.lit(1)), 0)


def _vtype(v: Column) -> Column:
    return F.schema_of_variant(v)


def _is_object(v: Column) -> Column:
    return F.coalesce(_vtype(v).startswith("OBJECT<"), F.lit(False))


def strict_json(text: Column) -> Column:
    """A whole text as one JSON value; null when it is invalid or anything follows the value.

    The parser stops at the end of the first value.  Here the text is the first of
    two array elements, and the second, the text's own hash, must be reached too.
    """
    seal = F.xxhash64(text)
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), seal.cast("string"), F.lit("]")))
    whole = (F.try_variant_get(pair, "$[1]", "bigint") == seal) & F.try_variant_get(pair, "$[2]", "variant").isNull()
    return F.when(whole, F.try_variant_get(pair, "$[0]", "variant"))


def triage(pages: DataFrame) -> DataFrame:
    """Every page with ``status`` (why it is skipped, or 'ok'), ``entries`` and ``listing``.

    ``listing`` is the listing array as ARRAY<VARIANT> for 'ok' pages.  The
    first matching status wins: http_error, no_script, bad_json, empty_state,
    bad_state, no_listing, ok.  An object that repeats a key keeps the last value;
    the session is set to read such objects, so that one entry never costs its page.
    """
    pages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    script = embedded_script(F.col("html"))
    staged = pages.withColumn("_script", F.when(F.col("status_code") == 200, script))
    staged = staged.withColumn(
        "_doc",
        F.when(F.col("_script").rlike(r"^\s*\{"), strict_json(F.col("_script"))),
    )
    staged = staged.withColumn("_st", F.try_variant_get("_doc", "$.props.initialState", "variant"))
    staged = staged.withColumn("_st_type", _vtype(F.col("_st")))
    st_text = F.try_variant_get("_st", "$", "string")
    staged = staged.withColumn(
        "_empty",
        F.col("_st").isNull()
        | (F.col("_st_type") == "VOID")
        | ((F.col("_st_type") == "BOOLEAN") & (st_text == "false"))
        | ((F.col("_st_type") == "STRING") & (st_text == ""))
        | (F.col("_st_type") == "OBJECT<>"),
    )
    staged = staged.withColumn(
        "_state",
        F.when(F.col("_st_type") == "STRING", strict_json(st_text)).otherwise(F.col("_st")),
    )
    staged = staged.withColumn("listing", F.try_variant_get("_state", LISTING_PATH, "array<variant>"))
    status = (
        F.when(F.col("status_code") != 200, F.lit("http_error"))
        .when(F.col("_script").isNull(), F.lit("no_script"))
        .when(F.col("_doc").isNull() | ~_is_object(F.col("_doc")), F.lit("bad_json"))
        .when(F.col("_empty"), F.lit("empty_state"))
        .when((F.col("_st_type") == "STRING") & F.col("_state").isNull(), F.lit("bad_state"))
        .when(F.col("listing").isNull(), F.lit("no_listing"))
        .otherwise(F.lit("ok"))
    )
    out = staged.withColumn("status", status)
    ok = F.col("status") == "ok"
    verdict = F.struct(
        F.col("status").alias("status"),
        F.when(ok, F.size("listing")).cast("int").alias("entries"),
        F.when(ok, F.col("listing")).alias("listing"),
    )
    # Emit the verdict through a one-row generator: later filters on the status
    # stop at the generator instead of being pushed down into the scan, where
    # Catalyst would inline (and so repeat) the regex and JSON parsing.
    return out.select(*pages.columns, F.inline(F.array(verdict)))


def listing_entries(triaged: DataFrame) -> DataFrame:
    """One row per element of each ok page's listing: page columns, ``pos`` and ``entry`` (VARIANT)."""
    ok = triaged.where(F.col("status") == "ok")
    page_cols = [c for c in triaged.columns if c not in ("listing", "html")]
    return ok.select(*page_cols, F.posexplode("listing").alias("pos", "entry")).withColumn(
        "pos", F.col("pos").cast("int")
    )


def _is_number(v: Column) -> Column:
    return _vtype(v).isin("BIGINT", "DOUBLE", "FLOAT") | _vtype(v).startswith("DECIMAL")


def _integer(v: Column) -> Column:
    """A whole number however it is written, such as 12, 12.0 or 1.2e1."""
    whole = F.try_variant_get(v, "$", "bigint")
    return F.when(_is_number(v) & (whole == F.try_variant_get(v, "$", "double")), whole)


def _number(v: Column) -> Column:
    return F.when(_is_number(v), F.try_variant_get(v, "$", "double"))


def _text(v: Column) -> Column:
    return F.when(~F.is_variant_null(v), F.try_variant_get(v, "$", "string"))


def _field(entry: Column, path: str) -> Column:
    return F.try_variant_get(entry, path, "variant")


def usd_quote(entry: Column) -> Column:
    return _field(entry, "$.quote.USD")


def flatten(entries: DataFrame) -> DataFrame:
    """Entries that are objects with a USD quote object, as typed ranking columns.

    Absent, null or non-numeric values are null; text is kept exactly; the rank
    is read from the page, never computed.
    """
    e = F.col("entry")
    usd = usd_quote(e)
    kept = entries.where(_is_object(e) & _is_object(usd))
    page_cols = [c for c in entries.columns if c != "entry"]
    return kept.select(
        *page_cols,
        _integer(_field(e, "$.cmcRank")).alias("rank"),
        _text(_field(e, "$.name")).alias("name"),
        _text(_field(e, "$.symbol")).alias("symbol"),
        _number(_field(usd, "$.marketCap")).alias("market_cap"),
        _number(_field(usd, "$.price")).alias("price"),
        _number(_field(usd, "$.volume24h")).alias("volume24h"),
        _number(_field(usd, "$.percentChange24h")).alias("percent_change_24h"),
        _number(_field(usd, "$.percentChange7d")).alias("percent_change_7d"),
        _number(_field(e, "$.circulatingSupply")).alias("circulating_supply"),
    )


def rejects(entries: DataFrame) -> DataFrame:
    """Entries that flattening drops, with the first reason and the entry as JSON text."""
    e = F.col("entry")
    quote = _field(e, "$.quote")
    usd = usd_quote(e)
    reason = (
        F.when(~_is_object(e), F.lit("not_object"))
        .when(quote.isNull() | ~_is_object(quote), F.lit("no_quote"))
        .when(usd.isNull(), F.lit("no_usd"))
        .when(~_is_object(usd), F.lit("usd_null"))
    )
    return entries.select("page_id", "pos", reason.alias("reason"), F.to_json(e).alias("entry_json")).where(
        F.col("reason").isNotNull()
    )


def latest_ok_pages(triaged: DataFrame) -> DataFrame:
    """Per (edition, snapshot_date), the ok page fetched last (ties: larger page_id)."""
    ok = triaged.where(F.col("status") == "ok")
    chosen = ok.groupBy("edition", "snapshot_date").agg(
        F.max(F.struct("fetched_at", "page_id"))["page_id"].alias("page_id")
    )
    return chosen


def calendar(spark, start: dt.date | str, end: dt.date | str, step_days: int = 7) -> DataFrame:
    """Dates start, start + step, ... not after end: seq and yyyyMMdd text."""
    start_d = start if isinstance(start, dt.date) else dt.date.fromisoformat(start)
    end_d = end if isinstance(end, dt.date) else dt.date.fromisoformat(end)
    if step_days < 1:
        raise ValueError("step_days must be at least 1")
    count = 0 if end_d < start_d else (end_d - start_d).days // step_days + 1
    return spark.range(count).select(
        F.col("id").cast("int").alias("seq"),
        F.date_format(F.date_add(F.lit(start_d), (F.col("id") * step_days).cast("int")), "yyyyMMdd").alias(
            "snapshot_date"
        ),
    )


def rank_statistics(rows: DataFrame, top: tuple[int, int] = (10, 20)) -> DataFrame:
    """Per ticker: observations (null ranks included), best, worst, exact median and top-n shares."""
    n1, n2 = top
    return (
        rows.where(F.col("symbol").isNotNull())
        .groupBy("symbol")
        .agg(
            F.count(F.lit(1)).alias("observations"),
            F.min("rank").alias("best"),
            F.max("rank").alias("worst"),
            F.median("rank").cast("double").alias("median"),
            (F.lit(100.0) * F.count_if(F.col("rank") <= n1) / F.count(F.lit(1))).alias("top10_pct"),
            (F.lit(100.0) * F.count_if(F.col("rank") <= n2) / F.count(F.lit(1))).alias("top20_pct"),
        )
        .withColumn("observations", F.col("observations").cast("bigint"))
    )


def neighbouring_snapshots(rows: DataFrame) -> DataFrame:
    """Every edition's snapshots with the dates before and after each, one small row a snapshot."""
    snapshots = Window.partitionBy("edition").orderBy("snapshot_date")
    return rows.select("edition", "snapshot_date").distinct().select(
        "*",
        F.lag("snapshot_date").over(snapshots).alias("previous_date"),
        F.lead("snapshot_date").over(snapshots).alias("next_date"),
    )


def turnover(rows: DataFrame, sizes: tuple[int, ...]) -> DataFrame:
    """Tickers whose membership in the top N changed since the edition's previous snapshot.

    ``rows`` has one fetch per edition and snapshot.  A ticker ranks by the best of its
    rows, since two assets may share it.  Every rank is counted for its own snapshot
    and, as the previous rank, for the next one; both then meet in one grouping.
    """
    dates = neighbouring_snapshots(rows)
    ranks = rows.where("symbol is not null and rank is not null").groupBy("edition", "snapshot_date", "symbol")
    ranks = ranks.agg(F.min("rank").alias("rank")).join(dates, ["edition", "snapshot_date"])
    none = F.lit(None).cast("bigint")
    now = ranks.select("edition", "snapshot_date", "previous_date", "symbol", "rank", none.alias("previous_rank"))
    before = ranks.select(
        "edition",
        F.col("next_date").alias("snapshot_date"),
        F.col("snapshot_date").alias("previous_date"),
        "symbol",
        none.alias("rank"),
        F.col("rank").alias("previous_rank"),
    )
    both = now.unionByName(before).where("snapshot_date is not null and previous_date is not null")
    both = both.groupBy("edition", "snapshot_date", "previous_date", "symbol").agg(
        F.max("rank").alias("rank"), F.max("previous_rank").alias("previous_rank")
    )
    sized = both.withColumn("top_n", F.explode(F.lit(list(sizes))))
    is_in = F.coalesce(F.col("rank") <= F.col("top_n"), F.lit(False))
    was_in = F.coalesce(F.col("previous_rank") <= F.col("top_n"), F.lit(False))
    return sized.where(is_in != was_in).select(
        "edition",
        F.col("top_n").cast("int").alias("top_n"),
        "snapshot_date",
        "symbol",
        "previous_date",
        F.when(is_in, F.lit("entered")).otherwise(F.lit("left")).alias("change"),
        "rank",
        "previous_rank",
    )


def basket_index(rows: DataFrame, sizes: tuple[int, ...]) -> DataFrame:
    """Growth of a basket of each edition's top N assets, renewed at every snapshot.

    ``rows`` has one fetch per edition and snapshot.  The assets that were in the top N
    of the previous snapshot are held with weights by their market cap there.  Of rows
    that share a ticker the best ranked counts, then the first listed.  Assets without
    a usable price in both snapshots are not held.  ``log_level`` adds up the logarithms
    of the growths so far.
    """
    dates = neighbouring_snapshots(rows)
    best = F.struct(F.col("rank").isNull(), "rank", "pos")
    quotes = rows.where("symbol is not null").groupBy("edition", "snapshot_date", "symbol")
    quotes = quotes.agg(F.min_by(F.struct("rank", "price", "market_cap"), best).alias("quote"))
    quotes = quotes.select("edition", "snapshot_date", "symbol", "quote.*")

    def usable(name: str) -> Column:
        return (F.col(name) > 0) & (F.col(name) < float("inf"))

    held = quotes.where((F.col("rank") <= max(sizes)) & usable("price") & usable("market_cap"))
    held = held.join(dates, ["edition", "snapshot_date"]).select(
        "edition",
        F.col("next_date").alias("snapshot_date"),
        "symbol",
        "rank",
        F.col("price").alias("price_before"),
        "market_cap",
    )
    now = quotes.where(usable("price")).select("edition", "snapshot_date", "symbol", "price")
    pairs = held.join(now, ["edition", "snapshot_date", "symbol"]).withColumn("top_n", F.explode(F.lit(list(sizes))))
    grown = pairs.where("rank <= top_n").groupBy("edition", "snapshot_date", "top_n").agg(
        F.count(F.lit(1)).alias("held"),
        (F.sum(F.col("market_cap") * (F.col("price") / F.col("price_before"))) / F.sum("market_cap")).alias("growth"),
    )
    every = dates.select("edition", "snapshot_date", F.explode(F.lit(list(sizes))).alias("top_n"))
    so_far = Window.partitionBy("edition", "top_n").orderBy("snapshot_date")
    return every.join(grown, ["edition", "snapshot_date", "top_n"], "left").select(
        "edition",
        F.col("top_n").cast("int").alias("top_n"),
        "snapshot_date",
        F.coalesce("held", F.lit(0)).cast("bigint").alias("held"),
        "growth",
        F.coalesce(F.sum(F.ln("growth")).over(so_far), F.lit(0.0)).alias("log_level"),
    )
