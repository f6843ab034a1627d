"""Rank all documents for every item of a query set.

Only terms that some item holds can score, so a document is reduced to its bag of
those terms and to ``m``, the part of the formula that depends on its length.
Documents with the same bag and the same ``m`` have the same score for every item:
they form one class, which is scored once.  Classes are found by hash and told
apart by their content, and only the smallest ids of a class can reach a result,
so a text copied a million times costs as much as one copied ten times.

The texts are read twice, once for the counts and once for the bags, which is
cheaper than storing the bags.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TOP = 10
# Items are ranked in blocks, each of which reads the documents anew; a block's
# postings are held by every task.  An item with more terms is a block of its own.
ITEMS_PER_BLOCK = 4096
TERMS_PER_BLOCK = 200_000
_CLASSES_PER_SLICE = 256

# Terms are runs of ASCII letters and digits and of all characters beyond ASCII.
_FOLDED = bytes(
    code if code > 127 else ord(chr(code).lower()) if chr(code).isalnum() else ord(" ") for code in range(256)
)


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text in order, with A-Z lower-cased."""
    return text.translate(_FOLDED).split() if text else []


class Items:
    """A block of items with their vocabulary and, for each term, the items that hold it."""

    def __init__(self, items: list[tuple[int | None, set[bytes]]]):
        self.ids = pa.array([item_id for item_id, _ in items], pa.int64())
        self.vocabulary = {term: k for k, term in enumerate(sorted(set(chain.from_iterable(own for _, own in items))))}
        holders: list[list[int]] = [[] for _ in self.vocabulary]
        for item, (_, own) in enumerate(items):
            for term in own:
                holders[self.vocabulary[term]].append(item)
        self.held = np.array([len(h) for h in holders], np.int64)
        self.first = np.cumsum(self.held) - self.held
        self.items = np.fromiter(chain.from_iterable(holders), np.int64)

    def scores(self, term_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Sum of the values of each item's terms; sums stay exact below 2**53."""
        held = self.held[term_ids]
        within = np.arange(held.sum()) - np.repeat(np.cumsum(held) - held, held)
        items = self.items[np.repeat(self.first[term_ids], held) + within]
        return np.bincount(items, np.repeat(values, held), len(self.ids)).astype(np.int64)


def blocks(items: DataFrame) -> Iterator[Items]:
    """The distinct items in blocks of limited size; items without terms are left out."""
    block, size = [], 0
    rows = items.select(F.col("item_id").cast("long"), F.col("text").cast("string").cast("binary")).distinct()
    for item_id, text in rows.toLocalIterator():
        own = set(terms(bytes(text or b"")))
        if block and (len(block) == ITEMS_PER_BLOCK or size + len(own) > TERMS_PER_BLOCK):
            yield Items(block)
            block, size = [], 0
        if own:
            block.append((item_id, own))
            size += len(own)
    if block:
        yield Items(block)


def _statistics(texts: DataFrame, items: Items) -> tuple[int, int, np.ndarray]:
    """Documents with a term, terms of all documents, and the documents holding each vocabulary term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding, documents, length = Counter(), 0, 0
        for batch in batches:
            for text in batch["text"]:
                found = terms(text.as_py())
                documents += bool(found)
                length += len(found)
                holding.update(items.vocabulary.keys() & found)
        yield pa.RecordBatch.from_pydict(
            {
                "term": pa.array([None, *map(items.vocabulary.get, holding)], pa.int32()),
                "documents": pa.array([documents, *holding.values()], pa.int64()),
                "length": pa.array([length] + [0] * len(holding), pa.int64()),
            }
        )

    counts = texts.select("text").mapInArrow(count, "term int, documents long, length long")
    holders, documents, length = np.zeros(len(items.vocabulary), np.int64), 0, 0
    for row in counts.groupBy("term").agg(F.sum("documents").alias("documents"), F.sum("length").alias("length")).collect():
        if row["term"] is None:
            documents, length = row["documents"], row["length"]
        else:
            holders[row["term"]] = row["documents"]
    return documents, length, holders


def _bags(texts: DataFrame, items: Items) -> DataFrame:
    """Vocabulary terms of every document that has any, with their counts and the document's length."""

    def bag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = items.vocabulary
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                found = terms(text.as_py())
                own = sorted((known[term], count) for term, count in Counter(filter(known.__contains__, found)).items())
                if own:
                    rows.append((doc_id, len(found), *zip(*own)))
            columns = zip(*rows) if rows else ([], [], [], [])
            kinds = pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(values, kind) for values, kind in zip(columns, kinds)], ["doc_id", "n", "terms", "counts"]
            )

    return texts.mapInArrow(bag, "doc_id long, n long, terms array<int>, counts array<long>")


class _Best:
    """The best documents of every item so far: highest score first, then smallest id."""

    def __init__(self, items: int, top: int):
        self.top, self.least = top, np.ones(items, np.int64)
        self.item, self.score, self.doc_id = (np.empty(0, np.int64) for _ in range(3))

    def add(self, scores: np.ndarray, members: list[np.ndarray]) -> None:
        """Take classes by items of scores, and the documents of each class."""
        if len(scores) >= self.top:
            self.least = np.maximum(self.least, np.partition(scores, -self.top, axis=0)[-self.top])
        group, item = np.nonzero(scores >= self.least)
        if not len(group):
            return
        sizes = np.array([len(m) for m in members])[group]
        self.item = np.concatenate([self.item, np.repeat(item, sizes)])
        self.score = np.concatenate([self.score, np.repeat(scores[group, item], sizes)])
        self.doc_id = np.concatenate([self.doc_id, *(members[g] for g in group)])
        order = np.lexsort((self.doc_id, -self.score, self.item))
        starts = np.searchsorted(self.item[order], self.item[order])
        place = np.arange(len(order)) - starts
        order, place = order[place < self.top], place[place < self.top]
        self.item, self.score, self.doc_id = self.item[order], self.score[order], self.doc_id[order]
        full = place == self.top - 1
        self.least[self.item[full]] = np.maximum(self.least[self.item[full]], self.score[full])


def _rank_block(texts: DataFrame, items: Items, top: int) -> DataFrame:
    documents, length, holders = _statistics(texts, items)
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df in holders.tolist()])

    # 100-90+((90*n*N) div L), with a product that may pass 64 bits.
    m = F.expr(f"10 + (cast(90 * n as decimal(19,0)) * cast({documents} as decimal(19,0))) div {max(length, 1)}")
    bags = _bags(texts, items).where("doc_id is not null").select("doc_id", m.alias("m"), "terms", "counts")
    same = ["hash", "m", "terms", "counts"]
    place = F.row_number().over(Window.partitionBy(same).orderBy("doc_id"))
    members = bags.withColumn("hash", F.xxhash64("m", "terms", "counts")).withColumn("place", place)
    classes = members.where(F.col("place") <= top).groupBy(same).agg(F.collect_list("doc_id").alias("members"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = _Best(len(items.ids), top)
        for batch in batches:
            for start in range(0, batch.num_rows, _CLASSES_PER_SLICE):
                scores, documents_of_class = [], []
                rows = batch.slice(start, _CLASSES_PER_SLICE)
                for m, ids, counts, own in zip(*(rows[name] for name in ("m", "terms", "counts", "members"))):
                    ids, counts = ids.values.to_numpy(), counts.values.to_numpy()
                    values = weights[ids] * ((1_000_000_000 * counts) // (1000 * counts + 8 * m.as_py()))
                    scores.append(items.scores(ids, values))
                    documents_of_class.append(own.values.to_numpy())
                best.add(np.array(scores), documents_of_class)
        found = [pa.array(values) for values in (best.item, best.doc_id, best.score)]
        yield pa.RecordBatch.from_arrays([items.ids.take(found[0]), *found], ["item_id", "item", "doc_id", "score"])

    found = classes.select("m", "terms", "counts", "members").mapInArrow(
        score, "item_id long, item long, doc_id long, score long"
    )
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` highest-scoring documents of every item, by ``rank`` from 1.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``;
    other columns are ignored.  Scores are whole numbers; equal scores rank by
    ascending ``doc_id``.  Null and empty texts have no terms: such documents are
    never found and don't count, such items find nothing.  Documents without an id
    count but are not returned, repeated documents are returned as often as they
    occur, repeated items are ranked once, and items that share an id but not a
    text are ranked each on its own.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary").alias("text"))
    ranked = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for block in blocks(items):
        ranked = ranked.unionByName(_rank_block(texts, block, top))
    return ranked
