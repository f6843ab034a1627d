"""What follows a candle: the first large move, and a trained forecast of the return."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import first_touch, forecast
from ..operators.labels import check_horizon
from ..session import ensure_checkpoint_dir, fresh_location
from ..sources.candles import KEY_COLUMNS
from ..sources.lake_files import stored_partitions
from .candles import kline_clean


def first_touch_labels(
    spark: SparkSession, tables_dir: str, move: float = 0.01, target_root: str | None = None
) -> DataFrame:
    """Whether each candle's price first rises or first falls by ``move`` within two hours, stored by day."""
    found = first_touch.first_touch(kline_clean(spark, tables_dir), move)
    return stored_partitions(found, target_root or fresh_location(spark, "first-touch"), list(KEY_COLUMNS))


@dataclass
class ForecastRun:
    """Forecasts of all training and test rows, their errors beside those of the mean, and the stored model."""

    forecasts: DataFrame
    errors: DataFrame
    model_path: str


def run_forecast(clean: DataFrame, horizon: int, model_path: str) -> ForecastRun:
    """Train on the earlier days of ``clean`` candles, store the model and forecast every example."""
    spark = clean.sparkSession
    ensure_checkpoint_dir(spark)
    rows = forecast.split_by_day(forecast.examples(clean, check_horizon(horizon)).checkpoint(), horizon)
    model = forecast.train_model(rows.where(F.col("part") == forecast.TRAIN), horizon)
    model.save(spark, model_path)
    made = rows.select(*KEY_COLUMNS, "open_time", "part", "actual", model.forecast().alias("forecast"))
    return ForecastRun(made, forecast.errors(made, model.mean), model_path)


def return_forecast(
    spark: SparkSession, tables_dir: str, horizon: int = 60, model_path: str | None = None
) -> DataFrame:
    """Forecast returns ``horizon`` minutes ahead, for the days trained on and the later ones kept for the test.

    The errors of each part are stored beside the model, in ``<model_path>-errors``.
    """
    path = model_path or fresh_location(spark, "return-model")
    run = run_forecast(kline_clean(spark, tables_dir), horizon, path)
    run.errors.write.parquet(f"{path}-errors")
    return run.forecasts
