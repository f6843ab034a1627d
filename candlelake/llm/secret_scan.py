"""Find credentials in texts with one automaton for all rules.

Each text is read once.  Whenever a rule stops matching, the rule's backward
automaton finds where that match began, no earlier than the end of the rule's
previous match, so the matches of a rule are leftmost and do not overlap.  A match
is reported when it is long enough.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import lru_cache
from hashlib import sha256

from pyspark.sql import DataFrame

from .automaton import Automaton
from .text import documents_of, map_rows


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern and the least length of a match.

    ``lead`` matches the part of a match that does not count towards the length.
    """

    kind: str
    pattern: str
    least: int
    lead: str = ""


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+""",
        8,
        r"""[^:=]*[:=]\x20*["']?""",
    ),
    Rule("access", r"AKIA[A-Z0-9]+", 16),
    # Eight digits keep ordinary words out; the check asks for the full length.
    Rule("hex", r"[0-9a-f]{8,}", 32),
)
# Credentials with a fixed lead of their own.
TOKEN_RULES = (
    Rule("private_key", r"-----BEGIN ([A-Z]+ )*PRIVATE KEY-----", 27),
    Rule("code_host", r"gh[oprsu]_[A-Za-z0-9]+", 40),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]+", 20),
    Rule("cloud_key", r"AIza[A-Za-z0-9_-]+", 39),
    Rule("payment", r"[rs]k_live_[A-Za-z0-9]+", 24),
    Rule("web_token", r"eyJ[A-Za-z0-9_.-]+", 60),
)
RULES = BASE_RULES + TOKEN_RULES


@lru_cache(maxsize=4)
def _compiled(rules: tuple[Rule, ...]) -> tuple[Automaton, list[Automaton]]:
    return (
        Automaton([rule.pattern for rule in rules]),
        [Automaton([rule.pattern], anywhere=False, backward=True) for rule in rules],
    )


def find_secrets(text: str | None, rules: tuple[Rule, ...] = RULES) -> list[tuple[int, int, int]]:
    """(start, rule number, end) of every secret, in that order; positions are characters."""
    if not text:
        return []
    forward, backward = _compiled(rules)
    data = text.encode("ascii", "replace")
    view = memoryview(data)
    after = [0] * len(rules)
    found = []
    for end, k in forward.ends(data):
        length = backward[k].longest(view[after[k] : end][::-1])
        if length <= 0:
            continue
        start, after[k] = end - length, end
        lead = re.match(rules[k].lead, text[start:end]).end()
        if length - lead >= rules[k].least:
            found.append((start, k, end))
    return sorted(found)


def scan(docs: DataFrame, rules: tuple[Rule, ...] = TOKEN_RULES) -> DataFrame:
    """Secrets of every row of ``docs``: counts of the base kinds and all spans.

    Spans read ``kind:start:end``, comma-joined in order of start.  ``rules`` are
    looked for besides the base rules.  A null text counts as empty.
    """
    every = BASE_RULES + tuple(rules)

    def work(columns: dict[str, list]) -> dict[str, list]:
        rows = [find_secrets(text, every) for text in columns["text"]]
        written = [[(k, f"{every[k].kind}:{start}:{end}") for start, k, end in row] for row in rows]
        base = [",".join(span for k, span in row if k < len(BASE_RULES)) for row in written]
        return {
            "doc_id": columns["doc_id"],
            **{f"n_{rule.kind}": [sum(k == own for k, _ in row) for row in written] for own, rule in enumerate(BASE_RULES)},
            "base_sha256": [sha256(text.encode()).hexdigest() for text in base],
            "spans": [",".join(span for _, span in row) for row in written],
        }

    counts = ", ".join(f"n_{rule.kind} long" for rule in BASE_RULES)
    return map_rows(documents_of(docs), f"doc_id long, {counts}, base_sha256 string, spans string", work)
