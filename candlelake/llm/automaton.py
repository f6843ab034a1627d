"""One deterministic automaton for many regular expressions.

Patterns are turned into a joint position automaton, made deterministic by
subset construction and minimised.  ``Automaton.ends`` then walks a text once,
byte by byte, for all patterns together.  Supported are literals, character
classes, groups, alternation, repetition and the flag ``(?i:...)``.  A counted
repetition is unrolled; it suits patterns that cannot start again inside their own
match, since overlapping counts multiply states.

The text is read as ASCII with every other character replaced by ``?``, which no
pattern may use; byte positions are therefore character positions.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from re import _constants as ops
from re import _parser as syntax

OTHER = ord("?")


class _Positions:
    """Nondeterministic automaton: states with byte moves and empty moves."""

    def __init__(self) -> None:
        self.moves: list[tuple[frozenset[int], int] | None] = []
        self.empty: list[list[int]] = []

    def state(self) -> int:
        self.moves.append(None)
        self.empty.append([])
        return len(self.moves) - 1

    def add(self, parsed, start: int, fold: bool = False) -> int:
        """Append a parsed pattern behind ``start``; return its last state."""
        for op, value in parsed:
            if op is ops.LITERAL:
                start = self._step(start, {value}, fold)
            elif op is ops.IN:
                start = self._step(start, _members(value), fold)
            elif op is ops.SUBPATTERN:
                _, flags, _, inner = value
                start = self.add(inner, start, fold or bool(flags & syntax.SRE_FLAG_IGNORECASE))
            elif op is ops.BRANCH:
                end = self.state()
                for choice in value[1]:
                    self.empty[self.add(choice, start, fold)].append(end)
                start = end
            elif op is ops.MAX_REPEAT:
                low, high, inner = value
                for _ in range(low):
                    start = self.add(inner, start, fold)
                if high is ops.MAXREPEAT:
                    start = self._loop(inner, start, fold)
                else:
                    end = self.state()
                    for _ in range(high - low):
                        self.empty[start].append(end)
                        start = self.add(inner, start, fold)
                    self.empty[start].append(end)
                    start = end
            else:
                raise ValueError(f"unsupported in a scanned pattern: {op}")
        return start

    def _loop(self, parsed, start: int, fold: bool) -> int:
        """Any number of repetitions."""
        entry, end = self.state(), self.state()
        self.empty[start].append(entry)
        self.empty[entry].append(end)
        self.empty[self.add(parsed, entry, fold)].append(entry)
        return end

    def _step(self, start: int, codes: set[int], fold: bool) -> int:
        if fold:
            codes = codes | {ord(c) for code in codes for c in (chr(code).lower(), chr(code).upper())}
        if OTHER in codes or max(codes) > 127:
            raise ValueError("scanned patterns hold ASCII characters other than '?'")
        entry, end = self.state(), self.state()
        self.empty[start].append(entry)
        self.moves[entry] = (frozenset(codes), end)
        return end

    def closure(self, states) -> frozenset[int]:
        found, waiting = set(states), list(states)
        while waiting:
            for state in self.empty[waiting.pop()]:
                if state not in found:
                    found.add(state)
                    waiting.append(state)
        return frozenset(found)


def _members(items) -> set[int]:
    codes: set[int] = set()
    for op, value in items:
        if op is ops.LITERAL:
            codes.add(value)
        elif op is ops.RANGE:
            codes.update(range(value[0], value[1] + 1))
        else:
            raise ValueError(f"unsupported in a character class: {op}")
    return codes


def _minimised(table: list[list[int]], labels: list[frozenset[int]]) -> tuple[list[list[int]], list[frozenset[int]]]:
    """Merge states that no continuation tells apart (partition refinement)."""
    names: dict = {}
    group = [names.setdefault(label, len(names)) for label in labels]
    while True:
        names = {}
        finer = [
            names.setdefault((group[state], *[group[to] for to in row]), len(names)) for state, row in enumerate(table)
        ]
        if len(names) == len(set(group)):
            break
        group = finer
    # The first state stays first: it is the first to receive a group number.
    first = {own: state for state, own in reversed(list(enumerate(finer)))}
    order = [first[own] for own in range(len(names))]
    return [[finer[to] for to in table[state]] for state in order], [labels[state] for state in order]


class Automaton:
    """Transition rows of the patterns' joint automaton.

    ``rows[state][byte]`` is the next row; the last element of a row is the set
    of patterns that match up to here.  With ``anywhere`` a match may start at
    every position, otherwise only at the first.  With ``backward`` the patterns
    are read from their last character to their first.
    """

    def __init__(self, patterns: list[str], anywhere: bool = True, backward: bool = False) -> None:
        nfa = _Positions()
        origin = nfa.state()
        finals = {nfa.add(syntax.parse(pattern), origin): k for k, pattern in enumerate(patterns)}
        moves: dict[int, list[tuple[frozenset[int], int]]] = {}
        for state, move in enumerate(nfa.moves):
            if move:
                moves.setdefault(move[1] if backward else state, []).append((move[0], state if backward else move[1]))
        if backward:
            forward, nfa.empty = nfa.empty, [[] for _ in nfa.empty]
            for state, targets in enumerate(forward):
                for target in targets:
                    nfa.empty[target].append(state)
            starts, finals = list(finals), {origin: 0}
        else:
            starts = [origin]
        begin = nfa.closure(starts)
        numbers, table, waiting = {begin: 0}, [], [begin]
        for subset in waiting:
            reached: list[set[int]] = [set(begin) if anywhere else set() for _ in range(128)]
            for state in subset:
                for codes, to in moves.get(state, []):
                    for code in codes:
                        reached[code].add(to)
            row = []
            known: dict[frozenset[int], int] = {}
            for states in reached:
                key = frozenset(states)
                if key not in known:
                    closed = nfa.closure(key)
                    if closed not in numbers:
                        numbers[closed] = len(numbers)
                        waiting.append(closed)
                    known[key] = numbers[closed]
                row.append(known[key])
            table.append(row)
        labels = [frozenset(finals[s] for s in subset if s in finals) for subset in numbers]
        table, labels = _minimised(table, labels)
        self.rows: list[list] = [[] for _ in table]
        shared: dict[frozenset[int], frozenset[int]] = {}
        for row, targets, label in zip(self.rows, table, labels):
            row.extend(self.rows[to] for to in targets)
            row.append(shared.setdefault(label, label))
        # From the dead row nothing can match any more.
        self.dead = next((row for row in self.rows if not row[128] and all(to is row for to in row[:128])), None)

    def ends(self, data: bytes) -> Iterator[tuple[int, int]]:
        """(end, pattern) for every place where a pattern stops matching, in order."""
        row = self.rows[0]
        current = row[128]
        for place, byte in enumerate(data):
            row = row[byte]
            if row[128] is not current:
                for pattern in sorted(current - row[128]):
                    yield place, pattern
                current = row[128]
        for pattern in sorted(current):
            yield len(data), pattern

    def longest(self, data: Iterable[int]) -> int:
        """Length of the longest match that starts at the first byte; -1 if none."""
        row, found, dead = self.rows[0], -1, self.dead
        for place, byte in enumerate(data, 1):
            row = row[byte]
            if row[128]:
                found = place
            elif row is dead:
                break
        return found
