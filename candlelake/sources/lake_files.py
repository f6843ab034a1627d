"""Listing and writing date-partitioned Parquet datasets.

Outputs are written with Spark's dynamic partition overwrite: a write replaces
exactly the partitions present in its input and leaves every other partition
alone, and it becomes visible only when the job commits, so a stopped run
never leaves a half-written day behind.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LISTED_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("last_modified", T.TimestampType()),
    ]
)


def no_rows(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """A table without rows, made by Spark alone: one made from a Python list starts Python on every core."""
    return spark.range(0).select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in schema))


def list_parquet_objects(spark: SparkSession, root: str) -> DataFrame:
    """A fresh listing of the Parquet objects under ``root`` (file contents are not read)."""
    try:
        listed = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .option("pathGlobFilter", "*.parquet")
            .load(root)
        )
    except AnalysisException:
        return no_rows(spark, LISTED_SCHEMA)
    return listed.select(
        "path", F.col("length").alias("size_bytes"), F.col("modificationTime").alias("last_modified")
    )


def write_partitions(
    df: DataFrame,
    root: str,
    partition_by: list[str],
    sort_within: list[str] | None = None,
) -> None:
    """Write ``df`` under ``root`` partitioned by ``partition_by``, zstd, replacing only those partitions.

    A REBALANCE by the partition keys gathers each partition's rows into few
    tasks (so a day is a few files, not one per upstream task); adaptive
    execution coalesces small partitions and splits an oversized one.
    """
    out = df.hint("rebalance", *partition_by)
    if sort_within:
        out = out.sortWithinPartitions(*partition_by, *sort_within)
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "zstd")
        .partitionBy(*partition_by)
        .parquet(root)
    )


def _escape(value: str) -> str:
    """Escape a partition value the way Spark names partition directories."""
    specials = set('"#%\'*/:=?\\\x7f{[]^')
    return "".join(f"%{ord(c):02X}" if c in specials or ord(c) < 0x20 else c for c in value)


def write_empty_partitions(partitions: DataFrame, root: str, schema: T.StructType) -> None:
    """Give each partition a zero-row file in place of what it held.

    Spark writes nothing for a partition without rows.  ``partitions`` has the
    partition columns in directory order; its rows pass through one at a time.
    """
    empty = partitions.sparkSession.createDataFrame([], schema).coalesce(1)

    def write(row) -> None:
        folders = [f"{name}={_escape(str(value))}" for name, value in row.asDict().items()]
        empty.write.mode("overwrite").option("compression", "zstd").parquet("/".join([root, *folders]))

    with ThreadPoolExecutor(max_workers=8) as pool:
        for _ in pool.map(write, partitions.toLocalIterator()):
            pass


def read_partitioned(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame | None:
    """Read a partitioned dataset back with declared types (partition values included)."""
    try:
        return spark.read.schema(schema).parquet(root)
    except AnalysisException:
        return None


def stored_partitions(rows: DataFrame, root: str, partition_by: list[str]) -> DataFrame:
    """Write rows under ``root``, ascending in open_time within each partition, and read the dataset back.

    ``partition_by`` holds text columns and ``date``.
    """
    write_partitions(rows, root, partition_by, ["open_time"])
    fields = [field for field in rows.schema if field.name not in partition_by]
    keys = [T.StructField(name, T.DateType() if name == "date" else T.StringType()) for name in partition_by]
    back = read_partitioned(rows.sparkSession, root, T.StructType(fields + keys))
    return rows.limit(0) if back is None else back.select(*rows.columns)
