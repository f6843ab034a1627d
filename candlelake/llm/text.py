"""Words, word windows and row-wise Arrow passes shared by the text operators.

A word is a run of characters other than ASCII white space, so accented letters
and punctuation belong to words.  Word and window hashes are 64-bit and equal in
every process, which lets them serve as join keys.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from ..session import ensure_checkpoint_dir

WINDOW = 5
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_ROWS_PER_SLICE = 256
# Up to so many 8-byte keys are sent to every executor instead of shuffling the texts.
BROADCAST_KEYS = 1_000_000


def words(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8 bytes; none for a null text."""
    return text.encode().split() if text else []


def lower_words(text: str | None) -> list[bytes]:
    """The words with the letters A-Z lower-cased and all others left alone."""
    return text.encode().lower().split() if text else []


def word_hashes(tokens: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, so that their order is a random order."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def window_hashes(hashes: np.ndarray, size: int = WINDOW) -> np.ndarray:
    """One hash per run of ``size`` words; none when there are fewer words."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    rolled = hashes[:count].copy()
    for k in range(1, size):
        rolled = rolled * _MULTIPLIER + hashes[k : k + count]
    return mixed(rolled)


def shingles(text: str | None, size: int = WINDOW) -> np.ndarray:
    """Sorted distinct window hashes of the lower-cased words.

    A text with fewer words than a window has one shingle, its whole sequence;
    a text without words has none.
    """
    tokens = lower_words(text)
    if not tokens:
        return np.empty(0, np.uint64)
    return np.unique(window_hashes(word_hashes(tokens), min(size, len(tokens))))


def map_rows(
    frame: DataFrame, schema: StructType | str, work: Callable[[dict[str, list]], dict[str, Iterable]]
) -> DataFrame:
    """Apply ``work`` to small slices of rows, given and returned as columns.

    Slices are small so that a few very long texts never add up to a large
    batch in a Python worker.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    fields = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS_PER_SLICE):
                columns = work(batch.slice(start, _ROWS_PER_SLICE).to_pydict())
                yield pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) for f in fields], schema=fields)

    return frame.mapInArrow(run, schema)


def documents_of(docs: DataFrame) -> DataFrame:
    """The two columns every text operator reads."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))


def fold(doc_id: str, folds: int) -> F.Column:
    """The fold of a document: CRC-32 of its id written as text, modulo ``folds``.

    A null id has a null fold."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(folds))


def prepare(spark: SparkSession) -> None:
    """Make a session ready for operators that save intermediate results.

    Results go to the cluster's shared checkpoint folder, so the shuffle files
    behind them are of no more use; Spark then removes them after each execution.
    """
    ensure_checkpoint_dir(spark)
    spark.conf.set("spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")


def row_key() -> F.Column:
    """What tells one document from another: its id and text together."""
    return F.xxhash64(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")))


def keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with the row key in place of the id, so that results can be matched to rows."""
    return docs.withColumn("doc_id", row_key())


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the rows whose key is in the ``doc_id`` column of ``rejected``."""
    prepare(docs.sparkSession)
    keys = rejected.select(F.col("doc_id").alias("rejected_key")).distinct().checkpoint()
    if keys.count() <= BROADCAST_KEYS:
        keys = F.broadcast(keys)
    return docs.join(keys, row_key() == keys["rejected_key"], "left_anti")
