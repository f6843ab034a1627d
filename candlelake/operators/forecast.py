"""A linear forecast of a candle's return from the price moves before it.

The model is a short table of weights, so it is stored as Parquet and applied with
plain column arithmetic.  Moves are bounded before they are weighted, which keeps a
single damaged price from producing an absurd forecast.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.calendar import MS_PER_MINUTE, day_start_ms
from .labels import day_buckets

# How many minutes the price moves look back, within the candle's own UTC day.
LOOKBACKS = (5, 15, 60, 240)
LARGEST_MOVE = 0.05
FEATURES = (*(f"move_{k}m" for k in LOOKBACKS), "day_sine", "day_cosine")

TRAIN, TEST = "train", "test"


def examples(clean: DataFrame, horizon: int) -> DataFrame:
    """Cleaned candles with a known return ``horizon`` minutes ahead (``actual``) and their features.

    A feature uses the candle itself and earlier ones of its day only; a move from a
    missing or zero price counts as 0.
    """

    def change(before: Column, after: Column) -> Column:
        base = F.nullif(before, F.lit(0.0))
        return (after - base) / base

    def example(row: Column) -> Column:
        close, slot = row["close"], row["slot"]
        moves = [change(F.get("grid", slot - k), close) for k in LOOKBACKS]
        bounded = [F.greatest(F.lit(-LARGEST_MOVE), F.least(F.lit(LARGEST_MOVE), F.nanvl(m, F.lit(0.0)))) for m in moves]
        angle = slot * (2 * math.pi / 1440)
        values = [*(F.when(m.isNotNull(), b).otherwise(0.0) for m, b in zip(moves, bounded)), F.sin(angle), F.cos(angle)]
        return F.struct(
            row["open_time"].alias("open_time"),
            change(close, F.get("grid", slot + horizon)).alias("actual"),
            *(value.alias(name) for value, name in zip(values, FEATURES)),
        )

    rows = day_buckets(clean, horizon).select("symbol", "interval", "date", F.inline(F.transform("rows", example)))
    return rows.where(F.abs("actual") < float("inf"))


def split_by_day(rows: DataFrame, horizon: int, share: float = 0.2) -> DataFrame:
    """Mark the latest ``share`` of the dates, rounded down, as 'test' and earlier rows as 'train'.

    Rows before the first test day whose later price falls into it are left out.  The
    driver sees one row per calendar date.
    """
    dates = sorted(row["date"] for row in rows.select("date").distinct().collect())
    tested = int(len(dates) * share)
    if not tested:
        return rows.withColumn("part", F.lit(TRAIN))
    first = F.lit(dates[-tested])
    ends = F.col("open_time") + horizon * MS_PER_MINUTE
    part = F.when(F.col("date") >= first, F.lit(TEST)).when(ends < day_start_ms(first), F.lit(TRAIN))
    return rows.withColumn("part", part).where("part is not null")


@dataclass
class ReturnModel:
    """``mean`` return plus a weight for each feature's distance from its ``centre``."""

    mean: float
    weights: dict[str, float]
    centres: dict[str, float]

    def forecast(self) -> Column:
        """The forecast for rows that hold the features."""
        terms = ((F.col(name) - self.centres[name]) * weight for name, weight in self.weights.items())
        return sum(terms, F.lit(self.mean))

    def save(self, spark: SparkSession, path: str) -> None:
        rows = [(name, weight, self.centres[name]) for name, weight in self.weights.items()]
        schema = "feature string, weight double, centre double"
        spark.createDataFrame([("", self.mean, 0.0), *rows], schema).coalesce(1).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ReturnModel:
        rows = {row["feature"]: row for row in spark.read.parquet(path).collect()}
        mean = rows.pop("")["weight"]
        return cls(mean, {n: r["weight"] for n, r in rows.items()}, {n: r["centre"] for n, r in rows.items()})


def _fitted(train: DataFrame) -> ReturnModel:
    """Ridge regression over all rows; without rows the forecast is 0."""
    found = train.agg(F.avg("actual").alias("actual"), *(F.avg(name).alias(name) for name in FEATURES)).first().asDict()
    mean = found.pop("actual")
    if mean is None:
        return ReturnModel(0.0, {}, {})
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(train)
    model = LinearRegression(labelCol="actual", regParam=0.01, solver="normal").fit(vectors.select("features", "actual"))
    return ReturnModel(mean, dict(zip(FEATURES, map(float, model.coefficients))), found)


def train_model(train: DataFrame, horizon: int) -> ReturnModel:
    """Fit on all ``train`` rows, with weights scaled by what they were worth on later days.

    A model of the earlier days forecasts the last fifth of the training days.  The
    factor that would have suited those forecasts best, between a hundredth and 1,
    scales the final weights: patterns that don't last leave little more than the mean.
    """
    parts = split_by_day(train, horizon)
    earlier = _fitted(parts.where(F.col("part") == TRAIN))
    signal = earlier.forecast() - earlier.mean
    product, square = (
        parts.where(F.col("part") == TEST)
        .agg(F.sum(signal * (F.col("actual") - earlier.mean)), F.sum(signal * signal))
        .first()
    )
    worth = min(1.0, max(0.01, product / square)) if square else 0.01
    model = _fitted(train)
    return ReturnModel(model.mean, {name: weight * worth for name, weight in model.weights.items()}, model.centres)


def errors(forecasts: DataFrame, mean: float) -> DataFrame:
    """Per part: rows, and the mean squared error of the forecasts and of always forecasting ``mean``."""
    return forecasts.groupBy("part").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg((F.col("actual") - F.col("forecast")) ** 2).alias("forecast_error"),
        F.avg((F.col("actual") - mean) ** 2).alias("mean_error"),
    )
