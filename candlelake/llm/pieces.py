"""Encode texts with a merge-type SentencePiece vocabulary, and decode them again.

A text is cut where no vocabulary piece can span (before a space mark, and between
letters and detached punctuation), so each part can be encoded on its own and
remembered.  Within a part, an agenda of adjacent symbol pairs ordered by piece
score merges the best pair first, the leftmost on ties; symbols without a piece
become bytes.  Short parts keep their agendas as the rows of one array and merge
side by side; long parts use a heap.  The parts that an Arrow batch brings up for
the first time are compared with the sentencepiece library, whose ids win where the
two differ.
"""

from __future__ import annotations

import re
from hashlib import sha256
from heapq import heapify, heappop, heappush

import numpy as np
import sentencepiece
from pyspark.sql import DataFrame

from .text import documents_of, map_rows

SPACE = "▁"
PIECES_FILE = "piece_bpe_32k.model"
# Words, and parts, remembered by one Python worker; beyond it the memory starts anew.
REMEMBERED = 300_000
SHORT = 24
_NO_PAIR = 1 << 30


class PieceEncoder:
    """Agenda encoder over the vocabulary of a model file's content."""

    def __init__(self, model: bytes) -> None:
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        count = self.library.get_piece_size()
        special = {k for k in range(count) if self.library.is_control(k) or self.library.is_unknown(k)}
        self.bytes = [self.library.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        special.update(self.bytes)
        self.ids = {self.library.id_to_piece(k): k for k in range(count) if k not in special}
        self.scores = {piece: self.library.get_score(k) for piece, k in self.ids.items()}
        self._index_pairs(count)
        self.lead = "\n"
        self.part = self._part_pattern()
        self.words: dict[str, str] = {}
        self.known: dict[str, str] = {}
        self.corrected = 0

    def _index_pairs(self, count: int) -> None:
        """Number the symbols and list every pair of them that a piece joins.

        A piece's number is its id.  Characters that only occur inside pieces follow,
        then all other characters by code point.
        """
        chars = sorted({char for piece in self.ids for char in piece} - self.ids.keys())
        number = self.ids | {char: count + k for k, char in enumerate(chars)}
        self.inner = {count + k: char for k, char in enumerate(chars)}
        self.first_unknown = count + len(chars)
        self.names = {k: str(k) for k in self.ids.values()}
        self.numbers = np.arange(0x110000) + self.first_unknown
        for symbol, own in number.items():
            if len(symbol) == 1:
                self.numbers[ord(symbol)] = own
        order = {score: place for place, score in enumerate(sorted(set(self.scores.values()), reverse=True))}
        self.width = self.first_unknown + 0x110000
        joins = sorted(
            (number[piece[:k]] * self.width + number[piece[k:]], order[self.scores[piece]], own)
            for piece, own in self.ids.items()
            for k in range(1, len(piece))
            if piece[:k] in number and piece[k:] in number
        )
        self.joins, self.places, self.joined = map(np.array, zip(*joins))

    def merge_short(self, parts: list[str]) -> list[str]:
        """Comma-joined ids of parts of at most ``SHORT`` characters, merged side by side."""
        sizes = np.fromiter(map(len, parts), np.int64, len(parts))
        symbols = np.full((len(parts), sizes.max() + 1), -1)
        symbols[np.arange(symbols.shape[1]) < sizes[:, None]] = self.numbers[
            np.frombuffer("".join(parts).encode("utf-32-le"), np.uint32)
        ]
        active = np.arange(len(parts))
        columns = np.arange(symbols.shape[1] - 1)
        while len(active):
            rows = symbols[active]
            keys = rows[:, :-1] * self.width + rows[:, 1:]
            at = np.minimum(np.searchsorted(self.joins, keys), len(self.joins) - 1)
            agenda = np.where(self.joins[at] == keys, self.places[at], _NO_PAIR)
            best = agenda.argmin(axis=1)
            found = agenda[np.arange(len(active)), best] < _NO_PAIR
            active, rows, best, at = active[found], rows[found], best[found], at[found]
            merged = np.take_along_axis(rows, columns + (columns > best[:, None]), axis=1)
            merged[np.arange(len(active)), best] = self.joined[at[np.arange(len(active)), best]]
            symbols[active, :-1] = merged
            symbols[active, -1] = -1
        return [",".join([self._name(own) for own in row if own >= 0]) for row in symbols.tolist()]

    def _name(self, number: int) -> str:
        """Ids of a symbol as text: its own, or those of its bytes."""
        name = self.names.get(number)
        if name is None:
            char = chr(number - self.first_unknown) if number >= self.first_unknown else self.inner[number]
            name = self.names[number] = ",".join(str(self.bytes[byte]) for byte in char.encode())
        return name

    def _part_pattern(self) -> re.Pattern:
        """Parts no piece reaches across, for the text after its first space mark.

        Breaks are characters that pieces join only with one another; openers may
        be followed, but never preceded, by other characters within a piece.  A part
        is a run of breaks, or optional space marks, openers and then the rest of a word.
        """
        pairs = {pair for piece in self.ids for pair in zip(piece, piece[1:])}
        if any(after == SPACE != before for before, after in pairs):
            self.lead = ""
            return re.compile(r".+", re.DOTALL)
        symbols = {char for piece in [*self.ids, "\n"] for char in piece if not (char.isalpha() or char.isdecimal())}
        symbols.discard(SPACE)

        def closed(own: set[str], joins) -> str:
            while outside := {char for pair in pairs for char in joins(pair, own)}:
                own = own - outside
            return "".join(map(re.escape, sorted(own)))

        breaks = closed(
            symbols, lambda pair, own: [a for a, b in (pair, pair[::-1]) if a in own and b not in own]
        )
        openers = closed(
            symbols, lambda pair, own: [pair[1]] if pair[1] in own and pair[0] not in own and pair[0] != SPACE else []
        )
        rest = f"[^{breaks}{openers}{SPACE}]"
        if "\n" not in breaks:
            self.lead = ""
            return re.compile(r".+", re.DOTALL)
        return re.compile(f"[{breaks}]+|{SPACE}*[{openers}]*{rest}+|{SPACE}*[{openers}]+|{SPACE}+")

    def merge(self, part: str) -> str:
        """Comma-joined ids of one part of any length."""
        score = self.scores.get
        symbols: list[str | None] = list(part)
        size = len(symbols)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        agenda = []
        for k in range(size - 1):
            pair = part[k : k + 2]
            if (own := score(pair)) is not None:
                agenda.append((-own, k, pair))
        heapify(agenda)
        while agenda:
            _, left, pair = heappop(agenda)
            if symbols[left] is None:
                continue
            right = after[left]
            if right >= size or symbols[left] + symbols[right] != pair:
                continue
            symbols[left], symbols[right] = pair, None
            after[left] = follower = after[right]
            if follower < size:
                before[follower] = left
                joined = pair + symbols[follower]
                if (own := score(joined)) is not None:
                    heappush(agenda, (-own, left, joined))
            leader = before[left]
            if leader >= 0:
                joined = symbols[leader] + pair
                if (own := score(joined)) is not None:
                    heappush(agenda, (-own, leader, joined))
        return ",".join(
            [
                self._name(self.ids[symbol] if symbol in self.ids else int(self.numbers[ord(symbol)]))
                for symbol in symbols
                if symbol is not None
            ]
        )

    def learn(self, words: set[str]) -> None:
        """Encode words not met before; their new parts are checked against the library.

        The library puts a space mark before every text.  A part is therefore
        checked behind a line break, whose own ids are taken off again.
        """
        if len(self.words) > REMEMBERED:
            self.words.clear()
        if len(self.known) > REMEMBERED:
            self.known.clear()
        cut = {word: self.part.findall(word) for word in words if word not in self.words}
        fresh = list({part for parts in cut.values() for part in parts if part not in self.known})
        short = [part for part in fresh if len(part) <= SHORT]
        fresh = short + [part for part in fresh if len(part) > SHORT]
        if not fresh:
            return self._remember(cut)
        merged = (self.merge_short(short) if short else []) + list(map(self.merge, fresh[len(short) :]))
        lead = len(self.library.encode(self.lead))
        texts = [self.lead + part.replace(SPACE, " ") if self.lead else part[1:] for part in fresh]
        for part, own, ids in zip(fresh, merged, self.library.encode(texts, num_threads=1)):
            expected = ",".join(map(str, ids[lead:]))
            self.corrected += own != expected
            self.known[part] = expected
        self._remember(cut)

    def _remember(self, cut: dict[str, list[str]]) -> None:
        self.words.update((word, ",".join([self.known[part] for part in parts])) for word, parts in cut.items())

    def _words(self, text: str | None) -> list[str]:
        """A text's words, each behind its space mark; a text with runs of spaces is one word."""
        if not text:
            return []
        marked = SPACE + text.replace(" ", SPACE)
        if not self.lead or SPACE * 2 in marked or marked[-1] == SPACE:
            return [marked]
        return [SPACE + word for word in marked[1:].split(SPACE)]

    def encode(self, texts: list[str | None]) -> list[str]:
        """Comma-joined ids of each text, without begin or end ids; empty for null or empty texts."""
        cut = [self._words(text) for text in texts]
        self.learn(set().union(*cut))
        return [",".join(map(self.words.__getitem__, words)) for words in cut]

    def decode(self, ids: list[list[int]]) -> list[str]:
        return self.library.decode(ids) if ids else []


_ENCODERS: dict[int, PieceEncoder] = {}


def encoder(model: bytes) -> PieceEncoder:
    """The worker's encoder for a model, made on first use."""
    key = hash(model)
    if key not in _ENCODERS:
        _ENCODERS[key] = PieceEncoder(model)
    return _ENCODERS[key]


def round_trip(docs: DataFrame, model: bytes) -> DataFrame:
    """Encode and decode every row of ``docs``; digests of the ids and of the decoded text.

    ``model`` is the content of a model file (under a megabyte); it travels with
    the tasks, which need not share a folder with the driver.
    """

    def work(columns: dict[str, list]) -> dict[str, list]:
        own = encoder(model)
        written = own.encode(columns["text"])
        ids = [list(map(int, row.split(","))) if row else [] for row in written]
        return {
            "doc_id": columns["doc_id"],
            "n_tokens": list(map(len, ids)),
            "ids_sha256": [sha256(row.encode()).hexdigest() for row in written],
            "decoded_sha256": [sha256(text.encode()).hexdigest() for text in own.decode(ids)],
        }

    return map_rows(
        documents_of(docs), "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string", work
    )
