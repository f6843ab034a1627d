"""candlelake: market time-series preparation on Spark.

The package turns raw crypto market data into analysis-ready datasets with
plain DataFrame operations that cover every symbol in one job:

* candles (``klines``) are cleaned, checked per daily file and labelled with
  their simple returns 1..H minutes ahead (``operators.cleaning``,
  ``operators.labels``), then written incrementally as a date-partitioned
  Parquet dataset (``plans.label_jobs``);
* zipped daily trade archives are unpacked, strictly parsed, checked against
  their day and loaded idempotently (``operators.trades``,
  ``plans.backfill``);
* saved weekly ranking pages are triaged and flattened into a ranking history
  with per-ticker rank statistics (``operators.rankings``).

Layout:

``sources``    readers for the landed tables and the archive unpacker
``functions``  column expressions (number parsing, UTC calendar, keys, returns)
``operators``  DataFrame -> DataFrame building blocks
``plans``      end-to-end queries and jobs of (spark, tables_dir)
``streaming``  Structured Streaming variants of the batch jobs
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
