"""Trade archives: strict CSV parsing, day checks, validation and normalized trades.

A line is ``agg_trade_id, price, quantity, first_trade_id, last_trade_id,
transact_time, is_buyer_maker, is_best_match`` with no header and no quoting.
An archive loads only whole: exactly one CSV member, every line parsing
strictly, and every trade time inside the archive's UTC day.  All checks are
Spark expressions and per-archive aggregates (map-side combined, so a large
archive is reduced inside the task that opened it).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.calendar import MS_PER_DAY, day_start_ms, utc_date
from ..functions.numeric import DECIMAL_LITERAL, INTEGER_LITERAL

FIELDS = (
    "agg_trade_id",
    "price",
    "quantity",
    "first_trade_id",
    "last_trade_id",
    "transact_time",
    "is_buyer_maker",
    "is_best_match",
)


def archive_lines(unpacked: DataFrame) -> DataFrame:
    """Lines of single-CSV archives: path, symbol, day, member, line_no, line."""
    return unpacked.where(F.col("line_no").isNotNull()).select("path", "symbol", "day", "member", "line_no", "line")


def _optional_number(text: Column) -> Column:
    return (text == "") | text.rlike(DECIMAL_LITERAL)


def _time_field(text: Column) -> Column:
    return F.when(text.rlike(INTEGER_LITERAL), text.try_cast("bigint"))


def _line_ok(f: Column) -> Column:
    """Strict parse of split fields: eight fields, numbers or empty, an integer time, a boolean side."""
    ok = (
        (F.size(f) == 8)
        & _optional_number(F.get(f, 1))
        & _optional_number(F.get(f, 2))
        & _time_field(F.get(f, 5)).isNotNull()
        & F.lower(F.get(f, 6)).isin("true", "false")
    )
    return F.coalesce(ok, F.lit(False))


def parse_lines(lines: DataFrame) -> DataFrame:
    """The eight positional fields of each line, all null unless ``parse_ok``."""
    f = F.split(F.col("line"), ",", -1)
    field = {name: F.get(f, i) for i, name in enumerate(FIELDS)}
    time = _time_field(field["transact_time"])
    side = F.lower(field["is_buyer_maker"])
    ok = _line_ok(f)

    def number(text: Column) -> Column:
        return F.when(text != "", text.try_cast("double"))

    return lines.select(
        "path",
        "symbol",
        "day",
        "line_no",
        ok.alias("parse_ok"),
        F.when(ok, field["agg_trade_id"]).alias("agg_trade_id"),
        F.when(ok, number(field["price"])).alias("price"),
        F.when(ok, number(field["quantity"])).alias("quantity"),
        F.when(ok, field["first_trade_id"]).alias("first_trade_id"),
        F.when(ok, field["last_trade_id"]).alias("last_trade_id"),
        F.when(ok, time).alias("transact_time"),
        F.when(ok, side == "true").alias("is_buyer_maker"),
        F.when(ok, field["is_best_match"]).alias("is_best_match"),
    )


def line_time(lines: DataFrame) -> Column:
    """The sixth field as an integer, when it is one."""
    return _time_field(F.get(F.split(F.col("line"), ",", -1), 5))


def archive_facts(unpacked: DataFrame) -> DataFrame:
    """Everything the checks need, per archive, in one pass over the unpacked rows.

    path, symbol, day, csv_members, lines, bad_lines, timed_rows,
    off_day_rows, dates_seen.  One aggregation keyed by path: the rows of an
    archive all come from the task that opened it, so the map-side partial
    aggregate already reduces each archive to one row before the shuffle.
    Lines of an archive without exactly one readable member say nothing.
    """
    is_line = F.col("line_no").isNotNull()
    f = F.split(F.col("line"), ",", -1)
    t = line_time(unpacked)
    start = day_start_ms(F.try_to_date(F.col("day"), "yyyy-MM-dd"))
    off = F.coalesce((t < start) | (t >= start + F.lit(MS_PER_DAY)), F.lit(True))
    seen = F.coalesce(F.date_format(utc_date(t), "yyyy-MM-dd"), F.lit("out_of_range"))
    return unpacked.groupBy("path", "symbol", "day").agg(
        F.max("csv_members").alias("csv_members"),
        F.count_if(is_line).cast("bigint").alias("lines"),
        F.count_if(is_line & ~_line_ok(f)).cast("bigint").alias("bad_lines"),
        F.count_if(is_line & t.isNotNull()).cast("bigint").alias("timed_rows"),
        F.count_if(is_line & t.isNotNull() & off).cast("bigint").alias("off_day_rows"),
        F.sort_array(F.collect_set(F.when(is_line & t.isNotNull(), seen))).alias("dates_seen"),
    )


def day_checks(unpacked: DataFrame) -> DataFrame:
    """Per single-CSV archive: timed lines, lines off the archive's UTC day, days seen, ok."""
    facts = archive_facts(unpacked).where(F.col("csv_members") == 1)
    return facts.select(
        "path", "symbol", "day", "timed_rows", "off_day_rows", "dates_seen", (F.col("off_day_rows") == 0).alias("ok")
    )


def validate(unpacked: DataFrame) -> DataFrame:
    """One row per archive: counts, status 'ok' or 'failed' and the first reason."""
    facts = archive_facts(unpacked)
    single = F.col("csv_members") == 1
    reason = (
        F.when(~single, F.lit("csv_members"))
        .when(F.col("bad_lines") > 0, F.lit("bad_value"))
        .when(F.col("off_day_rows") > 0, F.lit("wrong_day"))
    )
    return facts.select(
        "path",
        "symbol",
        "day",
        F.col("csv_members").cast("int").alias("csv_members"),
        F.when(single, F.col("lines")).alias("lines"),
        F.when(single, F.col("bad_lines")).alias("bad_lines"),
        F.when(single, F.col("off_day_rows")).alias("off_day_rows"),
        F.when(reason.isNull(), F.lit("ok")).otherwise(F.lit("failed")).alias("status"),
        reason.alias("reason"),
    )


def normalized_trades(unpacked: DataFrame, validation: DataFrame | None = None) -> DataFrame:
    """Trades of archives that pass every check: four typed fields, repeats kept, no sort.

    Without ``validation`` all unpacked archives are known to pass.
    """
    parsed = parse_lines(archive_lines(unpacked))
    if validation is not None:
        parsed = parsed.join(validation.where(F.col("status") == "ok").select("path"), "path", "left_semi")
    return parsed.select(
        "path",
        "symbol",
        F.try_to_date(F.col("day"), "yyyy-MM-dd").alias("date"),
        "line_no",
        "transact_time",
        "price",
        "quantity",
        "is_buyer_maker",
    )
