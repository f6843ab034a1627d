"""Score texts with a class-based bigram model.

The most frequent words are put into classes by exchange clustering: each word in turn
moves to the class that makes the training text's class bigrams most likely.  Then every
word with at least ``LEAST_COUNT`` occurrences takes part: in each sweep all words at
once move to the class that fits the classes beside them best.  A text's probability is
the product of its class transitions and of each word given its class, both smoothed.
Rarer words share one class, which also has room for unseen words.

Texts are turned into word hashes once and saved.  The classed words are a table in
shared storage that tasks read by themselves, so the driver only ever sees the class
bigrams.  A task holds at most ``HELD_WORDS`` words; where a corpus repeats more, the
least frequent of them count as rare.  Rare words are joined with the table of word
counts, so counts are exact for every word.  More text gives more classed words, and
classes grow in number with each tenfold of it.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.dataset
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import fresh_location
from .shared_files import open_folder
from .text import lower_words, map_rows, prepare, word_hashes

LEAST_COUNT = 5
HELD_WORDS = 20_000_000
# So many words start the classes; then all others move with them.
FIRST_WORDS = 1000
CLASSES_PER_TENFOLD = 6
SWEEPS = 6
JOINT_SWEEPS = 2
# Counted keys that a task adds up before it hands them on.
KEYS_HELD = 1_000_000
_TEXTS_PER_STEP = 1024
_WORDS_PER_STEP = 8192


def tokens(text: str | None) -> np.ndarray:
    """Hashes of a text's lower-cased words and of the end."""
    return word_hashes([*lower_words(text), b"\n"]).view(np.int64)


# A line break is never part of a word, so it can stand for the end of a text.
END = tokens(None)[0]


def _saved(frame: DataFrame, name: str) -> str:
    """Write ``frame`` to shared storage; returns its location."""
    location = fresh_location(frame.sparkSession, name)
    frame.write.parquet(location)
    return location


def tokenised(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out`` and the ``tokens`` of every row, saved once for all passes."""

    def work(columns: dict[str, list]) -> dict[str, list]:
        return columns | {"tokens": [tokens(text) for text in columns["text"]]}

    found = map_rows(docs, "doc_id long, held_out boolean, tokens array<long>", work)
    return docs.sparkSession.read.parquet(_saved(found, "tokens"))


def _steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in small batches, so that work on their tokens stays small too."""
    for batch in batches:
        for start in range(0, batch.num_rows, _TEXTS_PER_STEP):
            yield batch.slice(start, _TEXTS_PER_STEP)


def _flat(batch: pa.RecordBatch) -> np.ndarray:
    """All tokens of a batch in a row; each text's end also begins the next text."""
    return batch["tokens"].flatten().to_numpy()


def _added(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = map(np.concatenate, zip(*parts))
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.diff(keys, prepend=keys[0] - 1))
    return keys[starts], np.add.reduceat(counts[order], starts)


def _tally(texts: DataFrame, keys: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """How often ``keys`` of the tokens occur; a key may come in several rows, at most a few per task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in _steps(batches):
            found = np.unique(keys(_flat(batch)), return_counts=True)
            if not len(found[0]):
                continue
            parts.append(found)
            held += len(found[0])
            if held > KEYS_HELD:
                parts = [_added(parts)]
                held = len(parts[0][0])
                if held > KEYS_HELD // 2:
                    yield pa.RecordBatch.from_arrays([pa.array(a) for a in parts[0]], ["key", "count"])
                    parts, held = [], 0
        if parts:
            yield pa.RecordBatch.from_arrays([pa.array(a) for a in _added(parts)], ["key", "count"])

    return texts.select("tokens").mapInArrow(run, "key long, count long")


def count_words(texts: DataFrame) -> DataFrame:
    """``token`` and ``count`` over all texts, ends included."""
    return _tally(texts, lambda flat: flat).groupBy(F.col("key").alias("token")).agg(F.sum("count").alias("count"))


def least_count(counts: DataFrame) -> int:
    """The occurrences from which on a word has a class: ``LEAST_COUNT``, or more where memory demands it."""
    held = 0
    sizes = counts.where(F.col("count") >= LEAST_COUNT).groupBy("count").agg(F.count("*").alias("words"))
    for count, words in sizes.orderBy(F.desc("count")).toLocalIterator():
        held += words
        if held > HELD_WORDS:
            return count + 1
    return LEAST_COUNT


def _h(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1e-300))


def exchange(pairs: np.ndarray, classes: int, sweeps: int = SWEEPS) -> np.ndarray:
    """Classes of the words whose bigram counts are ``pairs``.

    The last two rows stand for all other words and for the end; they keep classes
    of their own, numbered behind the rest.
    """
    words = len(pairs) - 2
    owner = np.concatenate([np.arange(words) % classes, [classes, classes + 1]])
    member = np.eye(classes + 2)[owner]
    table = member.T @ pairs @ member
    for _ in range(sweeps):
        moved = 0
        for word in range(words):
            old = owner[word]
            own = pairs[word, word]
            after = pairs[word] @ member
            before = pairs[:, word] @ member
            after[old] -= own
            before[old] -= own
            table[old] -= after
            table[:, old] -= before
            table[old, old] -= own
            known = _h(table)
            gain = (_h(table + after) - known).sum(axis=1) + (_h(table + before[:, None]) - known).sum(axis=0)
            inner = np.diag(table)
            gain -= _h(inner + after) + _h(inner + before) - _h(inner) - _h(inner + after + before + own)
            for sums, more in ((table.sum(axis=1), after), (table.sum(axis=0), before)):
                gain -= _h(sums + more.sum() + own) - _h(sums)
            new = int(np.argmax(gain[:classes]))
            moved += new != old
            table[new] += after
            table[:, new] += before
            table[new, new] += own
            member[word, old], member[word, new] = 0, 1
            owner[word] = new
        if not moved:
            break
    return owner


class Vocabulary:
    """The classed words as a task holds them: sorted hashes with their counts and classes."""

    def __init__(self, words: str, owners: str | None, classes: int) -> None:
        def read(location: str) -> list[np.ndarray]:
            files, path = open_folder(location)
            table = pyarrow.dataset.dataset(path, filesystem=files, format="parquet").to_table()
            return [column.to_numpy() for column in table.columns]

        self.words, self.counts = read(words)
        order = np.argsort(self.words)
        self.words, self.counts = self.words[order], self.counts[order]
        self.rest, self.end = classes, classes + 1
        self.owner = np.full(len(self.words), self.rest, np.int16)
        if owners is not None:
            moved, own = read(owners)
            self.owner[np.searchsorted(self.words, moved)] = own
        self.owner[self.words == END] = self.end

    def place(self, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Position of each token among the classed words, and whether it is one."""
        if not len(self.words):
            return np.zeros(len(found), int), np.zeros(len(found), bool)
        at = np.minimum(np.searchsorted(self.words, found), len(self.words) - 1)
        return at, self.words[at] == found

    def classes(self, found: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Class of each token and of the one before it, and the tokens' positions (-1: not classed)."""
        at, known = self.place(found)
        own = np.full(len(found), self.rest, np.int64)
        own[known] = self.owner[at[known]]
        own[found == END] = self.end
        return own, np.concatenate([[self.end], own[:-1]]), np.where(known, at, -1)


_HELD: dict[tuple, Vocabulary] = {}


@dataclass
class ClassModel:
    """What the driver knows of the model; tasks read the words from storage."""

    words: str  # location of the classed words
    classes: int
    least: int  # occurrences from which on a word is classed
    total: int = 0  # training tokens
    distinct: int = 0  # distinct training tokens
    owners: str | None = None  # location of the words' classes
    table: np.ndarray = field(default_factory=lambda: np.zeros((0, 0)))  # class bigrams

    def vocabulary(self) -> Vocabulary:
        """The words and classes, read once per worker."""
        key = self.words, self.owners, self.classes
        if key not in _HELD:
            _HELD.clear()
            _HELD[key] = Vocabulary(*key)
        return _HELD[key]


def _pairs(texts: DataFrame, model: ClassModel) -> np.ndarray:
    """Counts of adjacent tokens by class."""
    size = model.classes + 2

    def keys(flat: np.ndarray) -> np.ndarray:
        own, before, _ = model.vocabulary().classes(flat)
        return before * size + own

    table = np.zeros(size * size)
    for key, count in _tally(texts, keys).groupBy("key").agg(F.sum("count")).collect():
        table[key] = count
    return table.reshape(size, size)


def _move(texts: DataFrame, model: ClassModel) -> str:
    """Where every classed word belongs by the classes beside it; location of ``token`` and ``class``."""
    size = model.classes + 2
    smooth = model.table + 0.5
    total = np.log(smooth.sum(axis=1))
    # What a neighbour of each class before or behind a word adds to each class of the word.
    fit_of = np.concatenate([np.log(smooth), np.log(smooth).T - total - total])[:, : model.classes]

    def keys(flat: np.ndarray) -> np.ndarray:
        own, before, at = model.vocabulary().classes(flat)
        word = np.flatnonzero((at >= 0) & (flat != END))
        first = at[word] * 2 * size
        return np.concatenate([first + before[word], first + size + own[word + 1]])

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(batch["key"].to_numpy(), batch["count"].to_numpy()) for batch in batches if batch.num_rows]
        if not parts:
            return
        key, count = _added(parts)
        word, side = np.divmod(key, 2 * size)
        words, row = np.unique(word, return_inverse=True)
        for start in range(0, len(words), _WORDS_PER_STEP):
            own = words[start : start + _WORDS_PER_STEP]
            cells = slice(*np.searchsorted(row, [start, start + len(own)]))
            at = (row[cells] - start) * 2 * size + side[cells]
            near = np.bincount(at, count[cells], len(own) * 2 * size).reshape(len(own), -1)
            columns = model.vocabulary().words[own], (near @ fit_of).argmax(axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], ["token", "class"])

    # As many parts as the session sets: a task holds the counts of its words at once.
    parts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counted = _tally(texts, keys).repartition(parts, F.floor(F.col("key") / (2 * size)))
    return _saved(counted.mapInArrow(best, "token long, class long"), "word-classes")


def fit(texts: DataFrame, counts: DataFrame) -> ClassModel:
    """Fit the model on ``texts`` (see ``tokenised``) with their word counts."""
    spark = texts.sparkSession
    total, distinct = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    classes = CLASSES_PER_TENFOLD * max(2, math.ceil(math.log10(total + 1)))
    least = least_count(counts)
    words = _saved(counts.where(F.col("count") >= least).select("token", "count"), "words")
    model = ClassModel(words, classes, least, total, distinct)
    # The most frequent words begin, each as a class of its own in the table of bigrams.
    first = spark.read.parquet(words).where(F.col("token") != int(END)).orderBy(F.desc("count"), "token")
    first = [row["token"] for row in first.limit(FIRST_WORDS).collect()]

    def owners(own: list[int]) -> str:
        rows = spark.createDataFrame(list(zip(first, own)), "token long, class long")
        return _saved(rows, "word-classes")

    alone = ClassModel(words, len(first), least, owners=owners(list(range(len(first)))))
    pairs = _pairs(texts, alone)
    model.owners = owners(exchange(pairs, classes)[: len(first)].tolist())
    model.table = _pairs(texts, model)
    for _ in range(JOINT_SWEEPS if first else 0):
        model.owners = _move(texts, model)
        model.table = _pairs(texts, model)
    return model


def score(docs: DataFrame, held_out: F.Column) -> DataFrame:
    """Log10 probabilities of every row of ``docs`` under a word-count model and the class model.

    Both learn from the rows where ``held_out`` is not true.  A null text counts as
    empty: it has the end as its only token.  With nothing to learn from, all words
    are unseen.  Repeated rows are scored and learned from as often as they occur.
    """
    prepare(docs.sparkSession)
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("text").cast("string").alias("text"),
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
    )
    saved = tokenised(rows)
    training = saved.where("NOT held_out")
    counts = count_words(training).checkpoint()
    model = fit(training, counts)
    base_size = math.log10(model.total + model.distinct + 1)
    smooth = model.table + 0.5
    transition = np.log10(smooth / smooth.sum(axis=1, keepdims=True))
    class_total = model.table.sum(axis=0)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = model.vocabulary()
        class_words = np.bincount(known.owner, minlength=model.classes + 2)
        emission = np.log10((known.counts + 1) / (class_total[known.owner] + class_words[known.owner]))
        base = np.log10(known.counts + 1)
        # Rarer and unseen words share what the class of the rest has.
        rest = math.log10(class_total[known.rest] + max(model.distinct - len(known.words), 0) + 1)
        for batch in _steps(batches):
            flat, lengths = _flat(batch), batch["tokens"].value_lengths().to_numpy()
            starts = np.cumsum(lengths) - lengths
            own, before, at = known.classes(flat)
            classed = at >= 0
            steps = transition[before, own] - np.where(classed, 0, rest)
            steps[classed] += emission[at[classed]]
            bases = np.full(len(flat), -base_size)
            bases[classed] += base[at[classed]]
            n_known = np.add.reduceat(classed.astype(np.int64), starts)
            rare_ends = np.concatenate([[0], np.cumsum(lengths - n_known)]).astype(np.int32)
            columns = [
                lengths.astype(np.int64), n_known, np.add.reduceat(bases, starts), np.add.reduceat(steps, starts),
                pa.ListArray.from_arrays(rare_ends, flat[~classed]),
            ]
            kept = [batch[name] for name in ("row", "doc_id", "held_out")]
            names = ["row", "doc_id", "held_out", "n_tokens", "n_known", "base_score", "score", "rare"]
            yield pa.RecordBatch.from_arrays(kept + [c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names)

    scored = saved.withColumn("row", F.monotonically_increasing_id()).mapInArrow(
        work,
        "row long, doc_id long, held_out boolean, n_tokens long, n_known long,"
        " base_score double, score double, rare array<long>",
    ).checkpoint()
    # An unseen word adds log10(0 + 1) = 0, so only words with a count need a partner.
    rarer = counts.where(F.col("count") < model.least)
    more = (
        scored.select("row", F.explode("rare").alias("token"))
        .join(rarer, "token")
        .groupBy("row")
        .agg(F.count("*").alias("more_known"), F.sum(F.log10(F.col("count") + 1)).alias("more"))
    )
    more_score = F.coalesce("more", F.lit(0.0))
    return scored.drop("rare").join(more, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(model.total).cast("long").alias("train_tokens"),
        (F.col("base_score") + more_score).alias("base_score"),
        (F.col("score") + more_score).alias("score"),
    )
