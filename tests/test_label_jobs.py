"""Incremental label runs on a made-up lake of two days plus an empty day."""

import datetime as dt
import subprocess
import sys
from pathlib import Path

import pytest
from candlelake.session import fresh_location
from candlelake.sources.claims import SharedClaims

LISTING = "key string, size_bytes bigint, last_modified timestamp, etag string"


def manifest(run):
    return {str(r["date"]): (r["status"], r["rows"]) for r in run.manifest.collect()}


def test_claims_give_each_day_one_owner(spark):
    root = fresh_location(spark, "claims-test")
    days = [("A", "1m", dt.date(2024, 1, d)) for d in range(1, 7)]
    schema = "symbol string, interval string, date date"
    taken = []
    for wanted in (days[:4], days[2:], days):
        found = SharedClaims(spark, root).taken(spark.createDataFrame(wanted, schema))
        taken.append({tuple(r) for r in found.collect()} & set(wanted))
    assert taken == [set(), set(days[2:4]), set(days)]


APPLICATION = """
import sys
from candlelake.plans import label_jobs
from candlelake.session import build_session
from candlelake.sources.claims import SharedClaims

tables, target, claims, checkpoints = sys.argv[1:]
spark = build_session(master="local[2]", **{"spark.ui.enabled": "false", "spark.checkpoint.dir": checkpoints,
                                            "spark.sql.shuffle.partitions": "4"})
inputs = label_jobs.LabelInputs.from_folder(spark, tables)
run = label_jobs.run_label_job(spark, inputs, target, skip_existing=False, claims=SharedClaims(spark, claims))
for row in run.manifest.where("status = 'uploaded'").collect():
    print("built", row["symbol"], row["interval"], row["date"], row["rows"])
"""
