"""Pack tokenised documents into fixed-length training sequences.

Best-fit decreasing: documents go from longest to shortest, each into the open
sequence with the least room that still holds it.  Documents of equal length are
interchangeable, so the plan needs only the number of documents of each length, at
most one row per token of the sequence length, however large the corpus.  A segment
tree over the room left finds the tightest open sequence in logarithmic time, and a
run of equal documents is placed in one step per group of equal sequences.

Every document then looks up its own place: its rank among the documents of its
length (counted within the task that tokenised it, plus an offset for that task)
falls into one run of the plan.
"""

from __future__ import annotations

import os
from array import array
from zlib import crc32

import numpy as np
import tokenizers
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .text import documents_of, map_rows, prepare

SEQUENCE_LENGTH = 2048
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 0
PUNCTUATION = ".,;:!?"
# Bytes of words remembered by one Python worker, at about so much for each besides
# its characters; beyond it the memory starts anew.
REMEMBERED = 300_000_000
ENTRY_SIZE = 200
# A character that no ordinary text holds, and the words it parts in one library call.
MARK = "\x01"
WORDS_TOGETHER = 500


class WordTokenizer:
    """Ids of whole texts, word by word, as little-endian unsigned 32-bit numbers.

    The vocabulary never joins text across white space, so a word always has the
    same ids and is tokenised once.  Special tokens, such as one that ends a text, are
    recognised within words as the library does.
    """

    def __init__(self, definition: str) -> None:
        # Spark already runs a worker per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.library = tokenizers.Tokenizer.from_str(definition)
        special = [token.content for token in self.library.get_added_tokens_decoder().values()]
        if any(char.isspace() for char in "".join(special)):
            raise ValueError("special tokens that hold white space are not supported")
        # Words with these characters may hold a special token, which only counts in its own spelling.
        self.special = {content[0] for content in special}
        self.mark = self.library.encode(MARK, add_special_tokens=False).ids
        self.known: dict[str, bytes] = {}
        self.held = 0

    def _ids(self, words: list[str]) -> list[bytes]:
        """Ids of each word.  The library takes words faster together, so most go in one text, with marks between."""
        alone = len(self.mark) != 1
        apart = [word for word in words if alone or MARK in word or not self.special.isdisjoint(word)]
        known = dict(zip(apart, (array("I", own.ids).tobytes() for own in self._library_ids(apart))))
        together = [word for word in words if word not in known]
        for start in range(0, len(together), WORDS_TOGETHER):
            part = together[start : start + WORDS_TOGETHER]
            ids = np.array(self._library_ids([f" {MARK} ".join(part)])[0].ids, np.uint32)
            marks = np.flatnonzero(ids == self.mark[0]).tolist()
            data = ids.tobytes()
            places = zip(part, [0, *(4 * k + 4 for k in marks)], [*(4 * k for k in marks), len(data)], strict=True)
            known.update((word, data[first:end]) for word, first, end in places)
        return [known[word] for word in words]

    def _library_ids(self, texts: list[str]) -> list[tokenizers.Encoding]:
        return self.library.encode_batch_fast(texts, add_special_tokens=False)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        cut = [text.replace("\n", " ").split(" ") if text else [] for text in texts]
        if self.held + ENTRY_SIZE * len(self.known) > REMEMBERED:
            self.known.clear()
            self.held = 0
        known = self.known
        # Punctuation behind a letter or digit is a token run of its own, and the
        # vocabulary is lower case, so "Word," shares the ids of "word".
        split = {}
        for word in set().union(*cut):
            if word in known:
                continue
            body = word.rstrip(PUNCTUATION)
            if not body[-1:].lower()[-1:].isalnum() or not self.special.isdisjoint(word):
                split[word] = word, ""
            else:
                split[word] = body.lower() if body.isascii() else body, word[len(body) :]
        fresh = [part for part in {part for parts in split.values() for part in parts} if part not in known]
        known.update(zip(fresh, self._ids(fresh)))
        known.update((word, known[body] + known[tail]) for word, (body, tail) in split.items())
        self.held += sum(map(len, fresh)) + sum(map(len, split))
        return [b"".join(map(known.__getitem__, words)) for words in cut]


_TOKENIZERS: dict[int, WordTokenizer] = {}


def tokenizer(definition: str) -> WordTokenizer:
    """The worker's tokenizer for a definition, made on first use."""
    key = hash(definition)
    if key not in _TOKENIZERS:
        _TOKENIZERS[key] = WordTokenizer(definition)
    return _TOKENIZERS[key]


class Rooms:
    """Segment tree over room sizes: how many groups of sequences have each room."""

    def __init__(self, largest: int) -> None:
        self.size = 1 << largest.bit_length()
        self.counts = [0] * (2 * self.size)
        self.groups: dict[int, list[tuple[int, int]]] = {}

    def _change(self, room: int, by: int) -> None:
        node = room + self.size
        while node:
            self.counts[node] += by
            node //= 2

    def put(self, room: int, first: int, count: int) -> None:
        """Open ``count`` sequences, numbered from ``first``, with this much room."""
        if count and room:
            self.groups.setdefault(room, []).append((first, count))
            self._change(room, 1)

    def take(self, least: int) -> tuple[int, int, int] | None:
        """Remove and return the tightest group (room, first, count) of at least this room."""
        node = least + self.size
        while not self.counts[node]:
            # Climb until a right neighbour may hold more room, then descend to its left end.
            while node & 1:
                node //= 2
            if not node:
                return None
            node += 1
            if node & (node - 1) == 0:
                return None
        while node < self.size:
            node = 2 * node + (not self.counts[2 * node])
        room = node - self.size
        self._change(room, -1)
        return room, *self.groups[room].pop()


def plan(counts: dict[int, int], capacity: int = SEQUENCE_LENGTH) -> list[tuple[int, int, int, int, int]]:
    """Runs (length, first rank, first sequence, documents per sequence, first offset).

    ``counts`` holds the number of documents of each length.  Within a run,
    document ``r`` after the first goes to sequence ``r // per`` after the run's
    first, behind ``r % per`` documents of its own length.
    """
    rooms, runs, opened = Rooms(capacity), [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            group = rooms.take(length)
            if group is None:
                per = capacity // length
                group = capacity, opened, -(-left // per)
                opened += group[2]
            room, first, count = group
            per = room // length
            full, rest = divmod(min(left, per * count), per)
            runs.append((length, rank, first, per, capacity - room))
            rooms.put(room - per * length, first, full)
            if rest:
                rooms.put(room - rest * length, first + full, 1)
            used = full + bool(rest)
            rooms.put(room, first + used, count - used)
            rank += full * per + rest
            left -= full * per + rest
    return runs


def pieces(docs: DataFrame, definition: str, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Pieces of every row of ``docs`` with their length, checksum and rank within the task."""

    def work(columns: dict[str, list]) -> dict[str, list]:
        task = TaskContext.get()
        # Ranks run on through all slices of one task attempt.
        attempt = task.taskAttemptId()
        if _RANKS.get("attempt") != attempt:
            _RANKS.clear()
            _RANKS["attempt"] = attempt
        end = END_ID.to_bytes(4, "little")
        rows = []
        for doc_id, ids in zip(columns["doc_id"], tokenizer(definition).encode(columns["text"])):
            ids += end
            for start in range(0, len(ids), 4 * capacity):
                own = ids[start : start + 4 * capacity]
                length = len(own) // 4
                rank = _RANKS.get(length, 0)
                _RANKS[length] = rank + 1
                rows.append((doc_id, start // 4 // capacity, start // 4, length, crc32(own), task.partitionId(), rank))
        return dict(zip(("doc_id", "piece", "start", "length", "ids_crc32", "task", "rank"), zip(*rows)))

    return map_rows(
        documents_of(docs),
        "doc_id long, piece int, start long, length long, ids_crc32 long, task long, rank long",
        work,
    )


_RANKS: dict = {}


def pack(docs: DataFrame, definition: str, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """The place of every piece of ``docs``: its sequence and the offset there.

    ``definition`` is the content of a tokenizer file.  Each document ends with id
    0; only documents longer than a sequence are cut.  Null and empty texts are
    the end id alone.  Repeated rows are packed as often as they occur.
    """
    prepare(docs.sparkSession)
    cut = pieces(docs, definition, capacity).checkpoint()
    by_task = cut.groupBy("length", "task").agg(F.count("*").alias("own"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = by_task.withColumn("before", F.coalesce(F.sum("own").over(before), F.lit(0))).drop("own")
    counts = {row["length"]: row["own"] for row in by_task.groupBy("length").agg(F.sum("own").alias("own")).collect()}
    runs = np.array(plan(counts, capacity), np.int64).reshape(-1, 5)
    runs = runs[np.lexsort((runs[:, 1], runs[:, 0]))]
    width = max(counts.values(), default=0) + 1
    keys = runs[:, 0] * width + runs[:, 1]

    def work(columns: dict[str, list]) -> dict[str, list]:
        length, rank = np.array(columns["length"]), np.array(columns["rank"])
        _, first_rank, sequence, per, offset = runs[np.searchsorted(keys, length * width + rank, "right") - 1].T
        place = rank - first_rank
        return columns | {"sequence_id": sequence + place // per, "offset": offset + place % per * length}

    placed = cut.join(offsets, ["length", "task"]).withColumn("rank", F.col("rank") + F.col("before"))
    return map_rows(
        placed.select("doc_id", "piece", "start", "length", "ids_crc32", "rank"),
        "doc_id long, piece int, start long, length long, ids_crc32 long, rank long, sequence_id long, offset long",
        work,
    ).drop("rank")
