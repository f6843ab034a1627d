"""Restart drills: break a job off by an error after its first commit, run it again, and show the second run.

They prove on real tables that a stopped run keeps the days it finished and that
the next run builds only the rest.
"""

from __future__ import annotations

import datetime as dt
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from ..session import fresh_location
from ..sources import tables
from ..sources.commits import LEAST_DAY_ROWS
from . import label_jobs, trades


class Interruption(RuntimeError):
    """The made-up failure that stops the first run."""


def _fail(first: dt.date, last: dt.date) -> None:
    raise Interruption(f"stopped after the days from {first} to {last}")


def label_job_resume(spark: SparkSession, tables_dir: str, target_root: str | None = None) -> DataFrame:
    """Label job stopped after about a third of its candles, then run again; returns the second manifest."""
    inputs = label_jobs.LabelInputs.from_folder(spark, tables_dir)
    target = target_root or fresh_location(spark, "labels-resume")
    with suppress(Interruption):
        label_jobs.run_label_job(spark, inputs, target, group_rows=inputs.landed.count() // 3, on_commit=_fail)
    return label_jobs.run_label_job(spark, inputs, target).manifest


def backfill_resume(spark: SparkSession, tables_dir: str, target_root: str | None = None) -> DataFrame:
    """Trade backfill stopped after its first days, then run again; returns the second manifest."""
    sources = [
        tables.read_table(spark, tables_dir, name)
        for name in (tables.BACKFILL_REQUESTS, tables.TRADE_ARCHIVES, tables.OBJECT_LISTING)
    ]
    target = target_root or fresh_location(spark, "backfill-resume")
    with suppress(Interruption):
        trades.run_backfill(spark, *sources, target, group_rows=LEAST_DAY_ROWS, on_commit=_fail)
    return trades.run_backfill(spark, *sources, target)
