"""Who builds which day when several runs, also of separate applications, start together.

Every run stores the list of days that it wants and then takes the next free number.
A number is taken by renaming a small file to it, which fails if the file is there, so
no two runs share one.  A day belongs to the run with the lowest number that wants it.
The lists are compared in Spark and never pass through the driver.

HDFS renames in one step.  A local disk checks first and renames then, so runs of one
application take turns; runs of separate applications that come within a few microseconds
of each other could both succeed there.
"""

from __future__ import annotations

import threading
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

_TURN = threading.Lock()


class SharedClaims:
    """Claims of the runs that are given the same ``root``, a folder of its own in shared storage.

    A stopped run keeps its claims.  Later runs use a new folder and find its finished
    days in the dataset itself.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def taken(self, wanted: DataFrame) -> DataFrame:
        """Claim the ``wanted`` days; returns the days that runs before this one have claimed."""
        run = f"run-{uuid.uuid4().hex}"
        wanted.write.parquet(f"{self.root}/{run}")
        earlier = [f"{self.root}/{name}" for name in self._queue(run)]
        if not earlier:
            return wanted.limit(0)
        return self.spark.read.schema(wanted.schema).parquet(*earlier).distinct()

    def _queue(self, run: str) -> list[str]:
        """Take the next number for ``run``; returns the runs with lower ones."""
        files = self.spark._jvm.org.apache.hadoop.fs
        settings = self.spark._jsc.hadoopConfiguration()
        note = files.Path(f"{self.root}/{run}.name")
        stream = note.getFileSystem(settings).create(note)
        stream.writeBytes(run)
        stream.close()
        folder = files.FileContext.getFileContext(note.toUri(), settings)
        never_replace = self.spark._sc._gateway.new_array(getattr(files, "Options$Rename"), 0)
        earlier: list[str] = []
        while True:
            number = f"{self.root}/number-{len(earlier)}"
            try:
                with _TURN:
                    folder.rename(note, files.Path(number), never_replace)
                return earlier
            except Py4JJavaError as error:
                if not error.java_exception.getClass().getName().endswith("FileAlreadyExistsException"):
                    raise
                earlier.append(self.spark.read.text(number).first()[0])
