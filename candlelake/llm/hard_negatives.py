"""Hard negatives: for an anchor and one of its positives, the most similar rows of other labels.

Similar means a high inner product.  Vectors are scanned by column.  For each
anchor the columns come in the order of its components, largest first, and after
every few columns each row has bounds: the sum so far, plus the least and the most
that the remaining columns can add.  Rows whose bounds cannot reach a result are
dropped from the anchor's candidates, so later columns are read for few rows.

The anchors are saved as a table once.  A task holds a block of rows in memory and
lets the anchors pass by in batches, so neither side is ever shuffled against the
other and memory does not depend on the number of anchors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.dataset
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import fresh_location
from .shared_files import open_folder

SCALE = 256
POSITIVES, NEGATIVES = 5, 3
# A negative's score lies between these percentages of the positive's.
LEAST_PERCENT, MOST_PERCENT = 50, 95
# Numbers that a task holds at once, and anchors that pass by in one batch.
BLOCK_CELLS = 1 << 23
ANCHORS_PER_BATCH = 1024
_COLUMNS_PER_STEP = 8


def scaled(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``label`` and the whole-number ``vector`` of every row that can take part.

    Left out are rows with a null id or label, a null or empty vector, a component
    that is null or not finite, and those whose scores could exceed 64 bits.
    """
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    limit = F.sqrt(F.lit(2.0**62) / F.greatest(F.size("embedding"), F.lit(1)))
    usable = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double") * SCALE) < limit) & ~F.isnan(x))
    usable &= F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0)
    rows = vectors.where(usable)
    return rows.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), vector.alias("vector"))


class Block:
    """Rows of equal vector length, held by column."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray):
        self.ids, self.labels, self.columns = ids, labels, np.ascontiguousarray(rows.T)
        self.low, self.high = self.columns.min(axis=1), self.columns.max(axis=1)

    def scan(self, anchor: np.ndarray, alive: np.ndarray, keep) -> tuple[np.ndarray, np.ndarray]:
        """Rows of ``alive`` that survive every step, with their exact scores.

        After each step ``keep(least, most)`` says by the bounds which rows stay.
        """
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.sort([anchor * self.low, anchor * self.high], axis=0)[:, order]
        # What the columns from each place on can add at least and at most.
        rest = np.append(np.cumsum(ends[:, ::-1], axis=1)[:, ::-1], [[0], [0]], axis=1)
        sums = np.zeros(len(alive), np.int64)
        for start in range(0, len(order), _COLUMNS_PER_STEP):
            columns = order[start : start + _COLUMNS_PER_STEP]
            sums += anchor[columns] @ self.columns[np.ix_(columns, alive)]
            least, most = rest[:, start + len(columns)]
            stay = keep(sums + least, sums + most)
            alive, sums = alive[stay], sums[stay]
            if not len(alive):
                break
        return alive, sums

    def best(self, rows: np.ndarray, scores: np.ndarray, count: int) -> list[tuple[int, int]]:
        """Ids and scores of the first ``count`` rows: highest score, then smallest id."""
        order = np.lexsort((self.ids[rows], -scores))[:count]
        return list(zip(self.ids[rows[order]].tolist(), scores[order].tolist()))


def _nth_largest(values: np.ndarray, n: int) -> int | None:
    return np.partition(values, -n)[-n] if len(values) >= n else None


def positives_in(block: Block, anchor: dict, count: int) -> list[dict]:
    """The anchor's best rows of its own label within a block."""

    def keep(least: np.ndarray, most: np.ndarray) -> np.ndarray:
        bar = _nth_largest(least, count)
        return np.ones(len(most), bool) if bar is None else most >= bar

    same = np.flatnonzero((block.labels == anchor["label"]) & (block.ids != anchor["vec_id"]))
    found = block.best(*block.scan(anchor["vector"], same, keep), count)
    return [
        {"anchor_id": anchor["vec_id"], "positive_id": row, "positive_score": score} for row, score in found
    ]


def negatives_in(block: Block, anchor: dict, count: int) -> list[dict]:
    """The best rows of other labels within a block, for each positive of the anchor."""
    # The whole scores that the percentages allow.
    windows = [
        (p, -(-LEAST_PERCENT * p["positive_score"] // 100), MOST_PERCENT * p["positive_score"] // 100)
        for p in anchor["positives"]
    ]

    def keep(least: np.ndarray, most: np.ndarray) -> np.ndarray:
        stay = np.zeros(len(most), bool)
        for _, low, high in windows:
            bar = _nth_largest(least[(least >= low) & (most <= high)], count)
            stay |= (most >= (low if bar is None else bar)) & (least <= high)
        return stay

    other = np.flatnonzero(block.labels != anchor["label"])
    rows, scores = block.scan(anchor["vector"], other, keep)
    found = []
    for positive, low, high in windows:
        inside = (scores >= low) & (scores <= high)
        for row, score in block.best(rows[inside], scores[inside], count):
            found.append({"anchor_id": anchor["vec_id"], **positive, "negative_id": row, "negative_score": score})
    return found


def _search(rows: DataFrame, anchors: DataFrame, find, count: int, schema: str) -> DataFrame:
    """``find(block, anchor, count)`` for every saved anchor and every block of rows."""
    location = fresh_location(rows.sparkSession, "anchors")
    anchors.write.parquet(location)
    names = [column.split(" ")[0] for column in schema.split(", ")]
    fields = pa.schema([(name, pa.int64()) for name in names])

    def against(block: Block) -> Iterator[pa.RecordBatch]:
        files, path = open_folder(location)
        saved = pyarrow.dataset.dataset(path, filesystem=files, format="parquet")
        for batch in saved.to_batches(batch_size=ANCHORS_PER_BATCH, batch_readahead=1, fragment_readahead=1):
            found = []
            for anchor in batch.to_pylist():
                anchor["vector"] = np.array(anchor["vector"], np.int64)
                if len(anchor["vector"]) == len(block.columns):
                    found += find(block, anchor, count)
            yield pa.RecordBatch.from_pylist(found, fields)

    def blocks(held: list[pa.RecordBatch]) -> Iterator[Block]:
        table = pa.Table.from_batches(held).combine_chunks()
        widths = pc.list_value_length(table["vector"]).to_numpy()
        for width in np.unique(widths).tolist():
            own = table.filter(pa.array(widths == width))
            vectors = pc.list_flatten(own["vector"]).to_numpy().reshape(-1, width)
            yield Block(own["vec_id"].to_numpy(), own["label"].to_numpy(), vectors)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, cells = [], 0
        for batch in batches:
            held.append(batch)
            cells += len(batch["vector"].flatten())
            if cells >= BLOCK_CELLS:
                for block in blocks(held):
                    yield from against(block)
                held, cells = [], 0
        if cells:
            for block in blocks(held):
                yield from against(block)

    return rows.mapInArrow(run, schema)


def _first(found: DataFrame, keys: list[str], score: str, row: str, count: int) -> DataFrame:
    place = F.row_number().over(Window.partitionBy(keys).orderBy(F.desc(score), row))
    return found.withColumn("rank", place).where(F.col("rank") <= count)


def mine(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES) -> DataFrame:
    """The hard negatives of every anchor and each of its positives, by ``rank`` from 1.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; ``is_anchor`` is a
    condition on its ``vec_id``.  Components are multiplied by 256 and rounded down, and
    a score is the inner product of two such vectors; vectors of different length have
    none.  An anchor's positives are its highest-scoring other rows of the same label;
    the negatives of a positive are the highest-scoring rows of other labels with 50
    to 95 percent of its score.  Equal scores rank by ascending id.  Rows that
    ``scaled`` leaves out take no part.  Rows that repeat an id fill as many ranks as
    they are; an anchor that repeats is searched for once, with its smallest vector.
    """
    rows = scaled(vectors)
    anchors = rows.where(is_anchor).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("own"))
    anchors = anchors.select("vec_id", "own.*")
    found = _search(
        rows, anchors, positives_in, positives, "anchor_id long, positive_id long, positive_score long"
    )
    found = _first(found, ["anchor_id"], "positive_score", "positive_id", positives)
    own = found.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_set(F.struct("positive_id", "positive_score")).alias("positives")
    )
    fields = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    found = _search(rows, anchors.join(own, "vec_id"), negatives_in, negatives, fields)
    found = _first(found, ["anchor_id", "positive_id", "positive_score"], "negative_score", "negative_id", negatives)
    return found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
