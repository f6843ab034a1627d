"""Shared pieces of the streaming jobs: file-stream sources and batch-folder sinks.

Every streaming job here reads landed files with Spark's file stream source
and handles each micro-batch in ``foreachBatch``.  A file is never split
across micro-batches, so a daily candle file, an archive or a page always
arrives whole.

Exactly once: micro-batch ``N`` writes only into ``<sink>/batch_id=N`` and
replaces that folder, so a batch replayed after a restart (same id, same
files, as recorded in the stream's checkpoint) rewrites its own output instead
of adding to it.  Readers see the union of all batch folders.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources import tables


def stream_table(
    spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A streaming read of one landed table's files in a data folder, with file metadata."""
    schema = spark.read.parquet(tables.table_path(tables_dir, name)).schema
    # As a glob, the path may name one file or a folder of part files.
    return stream_files(spark, tables.table_path(tables_dir, name)[:-1] + "[t]", schema, max_files_per_trigger=max_files_per_trigger)


def stream_files(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A streaming read of the Parquet files landing in ``folder``, with file metadata."""
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    df = reader.parquet(folder)
    return df.select(
        *df.columns,
        F.col("_metadata.file_path").alias("file_id"),
        F.col("_metadata.row_index").alias("row_index"),
    )


def run_until_caught_up(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now in micro-batches, then stop (restartable from ``checkpoint``)."""
    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


class BatchFolders:
    """A sink where micro-batch N owns ``<root>/batch_id=N`` (replaced on replay)."""

    def __init__(self, root: str, schema: T.StructType, partition_by: tuple[str, ...] = ()) -> None:
        self.root = root
        self.schema = schema
        self.partition_by = partition_by

    def write(self, df: DataFrame, batch_id: int, gathered: bool = False) -> None:
        """Replace batch ``batch_id`` by ``df``; ``gathered`` rows already lie together by partition."""
        out = df.select(*[f.name for f in self.schema.fields])
        if self.partition_by and not gathered:
            out = out.hint("rebalance", *self.partition_by)
        writer = out.write.mode("overwrite").option("compression", "zstd")
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.parquet(f"{self.root}/batch_id={batch_id}")

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """All rows written so far (only batches before ``before`` when given)."""
        data = [f for f in self.schema.fields if f.name not in self.partition_by]
        parts = [f for f in self.schema.fields if f.name in self.partition_by]
        full = T.StructType(data + [T.StructField("batch_id", T.LongType())] + parts)
        try:
            df = spark.read.schema(full).parquet(self.root)
        except AnalysisException:
            return spark.createDataFrame([], full)
        if before is not None:
            df = df.where(F.col("batch_id") < before)
        return df.select(*[f.name for f in self.schema.fields], "batch_id")
