"""Forward-return labels over cleaned candles.

For a candle at t with close c, the label at horizon h (minutes) is the simple
return to the close of the same series at exactly t + h minutes, taken from
any valid day (the next one included).  A missing future, a null or zero base,
or a non-finite result gives 0; a gap only zeroes its own horizon.

Plan (the "day grid"): every cleaned candle is sent to its own day's bucket,
and candles in the first H minutes of a day are also sent to the previous
day's bucket as look-ahead.  One group per (symbol, interval, day) then holds
at most 1,440 + H minutes, which are laid onto a minute-indexed array; each of
the day's own candles reads its H futures by position.  This is one shuffle of
the cleaned rows (plus H/1440 of them again), bounded groups whatever the
symbol's share of the data, and no per-horizon self-joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.calendar import MS_PER_MINUTE, day_start_ms
from ..functions.numeric import safe_return, to_label

DEFAULT_HORIZON = 120
MINUTES_PER_DAY = 1440


def check_horizon(max_horizon: int) -> int:
    """Horizons are whole minutes from 1 up to one day."""
    if isinstance(max_horizon, bool) or not isinstance(max_horizon, int):
        raise ValueError(f"max_horizon must be a whole number of minutes, got {max_horizon!r}")
    if not 1 <= max_horizon <= MINUTES_PER_DAY:
        raise ValueError(f"max_horizon must be within 1..{MINUTES_PER_DAY} minutes, got {max_horizon}")
    return max_horizon


def day_buckets(
    clean: DataFrame, max_horizon: int, carried: tuple[str, ...] = (), tasks: int | None = None
) -> DataFrame:
    """Group cleaned candles per (symbol, interval, day) with their look-ahead.

    ``tasks`` fixes over how many tasks the days are dealt; otherwise Spark
    decides by the size of the candles.

    Returns symbol, interval, date, ``grid`` (close per minute slot from the
    day's midnight, 1,440 + H slots, null where no candle) and ``rows`` (the
    day's own candles: open_time, slot, close and the ``carried`` columns).
    """
    horizon = check_horizon(max_horizon)
    slots = MINUTES_PER_DAY + horizon
    slot = ((F.col("open_time") - day_start_ms(F.col("date"))) / F.lit(MS_PER_MINUTE)).cast("int")
    own = F.struct(F.col("date").alias("bucket"), slot.alias("slot"), F.lit(True).alias("own"))
    ahead = F.struct(
        F.date_sub(F.col("date"), 1).alias("bucket"),
        (slot + F.lit(MINUTES_PER_DAY)).alias("slot"),
        F.lit(False).alias("own"),
    )
    placed = clean.select(
        "symbol",
        "interval",
        "open_time",
        "close",
        *carried,
        F.explode(F.when(slot < horizon, F.array(own, ahead)).otherwise(F.array(own))).alias("b"),
    ).withColumn("date", F.col("b.bucket"))
    if tasks is not None:
        placed = placed.repartition(tasks, "symbol", "interval", "date")
    grouped = placed.groupBy("symbol", "interval", "date").agg(
        F.collect_list(F.struct(F.col("b.slot").alias("slot"), F.lit(0).alias("kind"), F.col("close"))).alias(
            "present"
        ),
        F.collect_list(
            F.when(
                F.col("b.own"),
                F.struct(F.col("open_time"), F.col("b.slot").alias("slot"), F.col("close"), *carried),
            )
        ).alias("rows"),
    )
    return with_grid(grouped, slots)


def with_grid(grouped: DataFrame, slots: int) -> DataFrame:
    """Turn ``present`` (slot, kind 0, close) entries into ``grid``, a close per slot.

    The present minutes are sorted together with one placeholder per slot
    (placeholders sort after a present minute of the same slot); a placeholder
    is kept only where no minute is present.  Sorting makes this
    O(n log n) per day, where per-slot map lookups would be quadratic.
    """
    placeholders = F.transform(
        F.sequence(F.lit(0), F.lit(slots - 1)),
        lambda i: F.struct(i.alias("slot"), F.lit(1).alias("kind"), F.lit(None).cast("double").alias("close")),
    )
    merged = grouped.select(
        "symbol", "interval", "date", "rows", F.sort_array(F.concat("present", placeholders)).alias("merged")
    )
    grid = F.transform(
        F.filter(
            "merged",
            lambda x, j: (x["kind"] == 0) | (j == 0) | (F.col("merged")[j - 1]["slot"] != x["slot"]),
        ),
        lambda x: x["close"],
    )
    return merged.select("symbol", "interval", "date", "rows", grid.alias("grid"))


def returns_from_futures(futures: Column, base: Column, horizon: int) -> Column:
    """Safe returns of one base close against an array of future closes, as ARRAY<FLOAT>.

    Same rule as ``functions.numeric.safe_return``, arranged for speed: the
    base is checked once per row (null, zero or non-finite gives all zeros);
    one pass divides, a second turns non-finite or missing results into 0 and
    narrows to FLOAT, so no expression is evaluated twice per element.
    """
    inf = float("inf")
    usable = base.isNotNull() & (base != 0) & (F.abs(base) < inf)
    zero = F.lit(0.0).cast("float")
    ratios = F.transform(futures, lambda f: (f - base) / base)
    labelled = F.transform(ratios, lambda r: F.coalesce(to_label(F.when(F.abs(r) < inf, r)), zero))
    return F.when(usable, labelled).otherwise(F.array_repeat(zero, horizon))


def forward_returns(
    clean: DataFrame,
    max_horizon: int = DEFAULT_HORIZON,
    only_days: DataFrame | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Per cleaned candle: symbol, interval, date, open_time, returns ARRAY<FLOAT>.

    Element h (from 1) is the return h minutes ahead; no element is null.
    ``only_days`` (symbol, interval, date) restricts the output to those days;
    the restriction is applied to the day buckets (one row per day, already
    partitioned by day) rather than to the 120-times larger label rows.
    ``tasks`` is as in ``day_buckets``.
    """
    horizon = check_horizon(max_horizon)
    buckets = day_buckets(clean, horizon, tasks=tasks)
    if only_days is not None:
        buckets = buckets.join(only_days.select("symbol", "interval", "date"), ["symbol", "interval", "date"], "left_semi")
    return returns_in_buckets(buckets, horizon)


def returns_in_buckets(buckets: DataFrame, horizon: int) -> DataFrame:
    """The returns of every candle in ``rows`` of the ``day_buckets``."""
    rows = buckets.select("symbol", "interval", "date", "grid", F.explode("rows").alias("r"))
    # The H slots after the candle's own slot are its futures, in horizon order.
    futures = F.slice("grid", F.col("r.slot") + F.lit(2), F.lit(horizon))
    returns = returns_from_futures(futures, F.col("r.close"), horizon)
    return rows.select(
        "symbol",
        "interval",
        "date",
        F.col("r.open_time").alias("open_time"),
        returns.alias("returns"),
    )


def offset_lookup(clean: DataFrame, minutes: int = 1) -> DataFrame:
    """Per cleaned candle, the close exactly ``minutes`` later in its series.

    An equi-join on (symbol, interval, open_time + minutes): nearby times never
    substitute.  ``found`` tells a present future with a null close from a
    missing one.
    """
    if isinstance(minutes, bool) or not isinstance(minutes, int) or not 1 <= minutes <= MINUTES_PER_DAY:
        raise ValueError(f"offset must be a whole number of minutes within 1..{MINUTES_PER_DAY}, got {minutes!r}")
    base = clean.select("symbol", "interval", "open_time", "close")
    future = clean.select(
        "symbol",
        "interval",
        (F.col("open_time") - F.lit(minutes * MS_PER_MINUTE)).alias("open_time"),
        F.col("close").alias("future_close"),
        F.lit(True).alias("found"),
    )
    return base.join(future, ["symbol", "interval", "open_time"], "left").select(
        "symbol",
        "interval",
        "open_time",
        "close",
        F.coalesce(F.col("found"), F.lit(False)).alias("found"),
        "future_close",
    )


def return_at(clean: DataFrame, minutes: int = 1) -> DataFrame:
    """The safe return at one horizon, in DOUBLE (``ret``) and as stored (``label``)."""
    looked = offset_lookup(clean, minutes)
    ret = safe_return(F.col("close"), F.col("future_close"))
    return looked.select("symbol", "interval", "open_time", ret.alias("ret"), to_label(ret).alias("label"))


def label_columns(returns_col: str = "returns", max_horizon: int = DEFAULT_HORIZON) -> list:
    """The stored label layout: one FLOAT column ``return_{h}m`` per horizon."""
    return [F.col(returns_col)[h - 1].alias(f"return_{h}m") for h in range(1, max_horizon + 1)]


def returns_without_lookahead(clean: DataFrame, max_horizon: int = DEFAULT_HORIZON) -> DataFrame:
    """Forward returns computed as if no candle after each row's own day existed."""
    horizon = check_horizon(max_horizon)
    slot = ((F.col("open_time") - day_start_ms(F.col("date"))) / F.lit(MS_PER_MINUTE)).cast("int")
    # No row is copied to the previous day's bucket: each day sees only itself.
    own_only = clean.withColumn("_slot", slot)
    buckets = own_only.groupBy("symbol", "interval", "date").agg(
        F.collect_list(F.struct(F.col("_slot").alias("slot"), F.lit(0).alias("kind"), F.col("close"))).alias(
            "present"
        ),
        F.collect_list(F.struct(F.col("open_time"), F.col("_slot").alias("slot"), F.col("close"))).alias("rows"),
    )
    gridded = with_grid(buckets, MINUTES_PER_DAY + horizon)
    rows = gridded.select("symbol", "interval", "date", "grid", F.explode("rows").alias("r"))
    futures = F.slice("grid", F.col("r.slot") + F.lit(2), F.lit(horizon))
    return rows.select(
        "symbol",
        "interval",
        "date",
        F.col("r.open_time").alias("open_time"),
        returns_from_futures(futures, F.col("r.close"), horizon).alias("returns"),
    )


def forward_context(clean: DataFrame, usable_days: DataFrame, rows_needed: int = DEFAULT_HORIZON) -> DataFrame:
    """Each day with candles plus the following days that serve as its look-ahead.

    Starting from day D, following days D+1, D+2, ... are added while each is
    usable (listed and valid; an empty day adds nothing and the walk goes on)
    until at least ``rows_needed`` rows after D are in hand.  ``usable_days``
    lists (symbol, interval, date) of listed, valid days; any other day with
    candles only starts a walk and never continues one.

    Plan: per series, days become one small row each; a running row count P
    and a run id (a first day and the usable days right after it) come from one window per series
    over day rows only.  The last day D needs is the first day of its run with
    P >= P(D) + rows_needed -- an as-of lookup done with a second window over
    the run, not a pairwise join -- and the context days are then expanded
    with ``sequence`` and equi-joined to the candles.
    """
    day = ["symbol", "interval", "date"]
    counts = clean.groupBy(*day).agg(F.count(F.lit(1)).alias("rows"))
    usable = usable_days.select(*day).distinct().withColumn("usable", F.lit(True))
    days = usable.join(counts, day, "full").select(
        *day, F.coalesce("usable", F.lit(False)).alias("usable"), F.coalesce("rows", F.lit(0)).alias("rows")
    )
    series = Window.partitionBy("symbol", "interval").orderBy("date")
    running = series.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = days.withColumn(
        "run",
        F.sum(
            F.when(F.col("usable") & (F.datediff("date", F.lag("date").over(series)) == 1), 0).otherwise(1)
        ).over(running),
    ).withColumn("p", F.sum("rows").over(running))
    targets = days.where(F.col("rows") > 0).select(
        "symbol", "interval", "run", F.col("date").alias("base_date"), (F.col("p") + rows_needed).alias("v"),
        F.lit(0).alias("kind"), F.lit(None).cast("date").alias("date"),
    )
    marks = days.select(
        "symbol", "interval", "run", F.lit(None).cast("date").alias("base_date"), F.col("p").alias("v"),
        F.lit(1).alias("kind"), "date",
    )
    in_run = Window.partitionBy("symbol", "interval", "run")
    after = in_run.orderBy("v", "kind", "date").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    ends = (
        targets.unionByName(marks)
        .withColumn("reached", F.first("date", ignorenulls=True).over(after))
        .withColumn("run_end", F.max("date").over(in_run))
        .where(F.col("kind") == 0)
        .select("symbol", "interval", "base_date", F.coalesce("reached", "run_end").alias("last"))
    )
    following = ends.where(F.col("last") > F.col("base_date")).select(
        "symbol", "interval", "base_date",
        F.explode(F.sequence(F.date_add("base_date", 1), F.col("last"))).alias("date"),
    )
    own = clean.select("symbol", "interval", F.col("date").alias("base_date"), "date", "open_time", "close")
    ahead = following.join(clean, day).select("symbol", "interval", "base_date", "date", "open_time", "close")
    return own.unionByName(ahead)

