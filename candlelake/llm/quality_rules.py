"""Quality rules whose thresholds keep the share of wrongly rejected documents
under a stated limit.

Every document gets a few signals (symbols per word, repeated lines, ...), each
larger for worse text.  A rule rejects a document when its signal exceeds a
cutoff.  The cutoffs come from labelled documents: going from the most lenient
grid value down, a cutoff is accepted while the exact binomial upper bound on the
share of good documents it rejects stays under the limit, and the first failure
ends the search (fixed-sequence testing, which needs no correction along the
grid).  The limit is divided among the rules and the error probability by
rules and strata (Bonferroni), so that in every stratum all rules together stay
under the limit, with the stated confidence.  A stratum
without enough good documents to prove any cutoff rejects nothing by that rule.

Besides the learned rules, a document fails outright when it has fewer than ten
words or when repeated five-word windows cover over a fifth of its words.
"""

from __future__ import annotations

from math import exp, lgamma, log, log1p
from string import ascii_letters, ascii_uppercase

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text import WINDOW, keyed, map_rows, prepare, row_key, window_hashes, without, words

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\r\x0b\x0c"

# Cutoffs tried for each signal, from lenient to strict.
GRIDS = {
    "symbols_per_word": [2.0, 1.5, 1.0, 0.7, 0.5, 0.35, 0.25, 0.15, 0.1, 0.05],
    "repeated_line_share": [0.95, 0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3],
    "repeated_word_share": [0.9, 0.7, 0.5, 0.4, 0.3, 0.2, 0.15, 0.1],
    "upper_share": [0.95, 0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.2, 0.1],
    "same_word_share": [0.98, 0.95, 0.9, 0.85, 0.8, 0.7, 0.6, 0.5],
}
MAX_FALSE_REJECTION = 0.05
ERROR_PROBABILITY = 0.05
BROADCAST_STRATA = 10_000

_SCHEMA = (
    "doc_id long, stratum string, n_words long, word_chars long, n_symbols long, n_dup_lines long,"
    " n_repeat_words long, " + ", ".join(f"{name} double" for name in GRIDS)
)


def _repeated_words(tokens: list[bytes]) -> int:
    """Words inside five-word windows that occur at least twice in the text."""
    windows = window_hashes(np.fromiter(map(hash, tokens), np.int64, len(tokens)).view(np.uint64))
    order = np.argsort(windows, kind="stable")
    equal = windows[order[1:]] == windows[order[:-1]]
    if not equal.any():
        return 0
    starts = np.union1d(order[1:][equal], order[:-1][equal])
    edges = np.zeros(len(tokens) + 1, np.int64)
    edges[starts] += 1
    edges[starts + WINDOW] -= 1
    return int((np.cumsum(edges[:-1]) > 0).sum())


def text_signals(text: str | None) -> dict[str, float]:
    """Counts and signals of one text; a null text counts as an empty one."""
    text = text or ""
    tokens = words(text)
    n = len(tokens)
    lines = [line for line in text.split("\n") if line.strip(SPACES)] if "\n" in text else []
    raw = text.encode()
    letters = len(raw) - len(raw.translate(None, ascii_letters.encode()))
    upper = len(raw) - len(raw.translate(None, ascii_uppercase.encode()))
    symbols = sum(map(text.count, SYMBOLS))
    repeated = _repeated_words(tokens) if n > WINDOW else 0
    duplicates = len(lines) - len(set(lines))
    return {
        "n_words": n,
        "word_chars": len(text) - sum(map(text.count, SPACES)),
        "n_symbols": symbols,
        "n_dup_lines": duplicates,
        "n_repeat_words": repeated,
        "symbols_per_word": symbols / max(n, 1),
        "repeated_line_share": duplicates / max(len(lines), 1),
        "repeated_word_share": repeated / max(n, 1),
        "upper_share": upper / max(letters, 1),
        "same_word_share": 1 - len(set(tokens)) / max(n, 1),
    }


def bound_holds(rejected: int, good: int, limit: float, error: float) -> bool:
    """Whether ``rejected`` of ``good`` documents prove a true share under ``limit``.

    This is the exact (Clopper-Pearson) bound: so few rejections must have a
    probability of at most ``error`` if the true share were the limit.
    """
    if rejected >= good * limit:
        return False
    total, k = 0.0, rejected
    while k >= 0:
        term = exp(
            lgamma(good + 1) - lgamma(k + 1) - lgamma(good - k + 1) + k * log(limit) + (good - k) * log1p(-limit)
        )
        total += term
        if total > error or term < total * 1e-12:
            break
        k -= 1
    return total <= error


def choose_cutoff(grid: list[float], rejected: list[int], good: int, limit: float, error: float) -> float | None:
    """The strictest cutoff reached before the bound first fails; none if it never holds."""
    chosen = None
    for cutoff, count in zip(grid, rejected):
        if not bound_holds(count, good, limit, error):
            break
        chosen = cutoff
    return chosen


def signals(docs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Counts and signals of every row of ``docs``."""

    def work(columns: dict[str, list]) -> dict[str, list]:
        found = [text_signals(text) for text in columns["text"]]
        return {
            "doc_id": columns["doc_id"],
            "stratum": columns["stratum"],
            **{name: [row[name] for row in found] for name in found[0]},
        }

    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("text").cast("string").alias("text"),
        F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum"),
    )
    return map_rows(rows, _SCHEMA, work)


def learn_cutoffs(
    measured: DataFrame,
    labels: DataFrame,
    max_false_rejection: float = MAX_FALSE_REJECTION,
    error_probability: float = ERROR_PROBABILITY,
) -> DataFrame:
    """One row per stratum with the cutoff of each rule (null: the rule is off).

    ``labels`` has ``doc_id`` and ``quality`` (1: good).  A document labelled
    twice counts as good only if every label says so.
    """
    good = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.min("quality").alias("quality"))
    good = good.where("quality = 1").select("doc_id")
    counts = [
        F.array(*[F.count_if(F.col(name) > cutoff) for cutoff in grid]).alias(name) for name, grid in GRIDS.items()
    ]
    counted = measured.join(good, "doc_id", "left_semi").groupBy("stratum").agg(F.count("*").alias("good"), *counts)
    counted = counted.checkpoint()
    error = error_probability / (len(GRIDS) * max(counted.count(), 1))
    limit = max_false_rejection / len(GRIDS)

    def work(columns: dict[str, list]) -> dict[str, list]:
        chosen = {
            f"max_{name}": [
                choose_cutoff(grid, rejected, good, limit, error)
                for rejected, good in zip(columns[name], columns["good"])
            ]
            for name, grid in GRIDS.items()
        }
        return {"stratum": columns["stratum"], **chosen}

    return map_rows(counted, "stratum string, " + ", ".join(f"max_{name} double" for name in GRIDS), work)


def judge(docs: DataFrame, labels: DataFrame, stratum: str = "lang", **limits: float) -> DataFrame:
    """Counts, base verdict and final verdict (``kept``) of every row of ``docs``.

    Null and empty texts fail (no words).  Repeated rows are judged alike.  With
    no labels, or an unlabelled stratum, only the two fixed rules reject.
    """
    prepare(docs.sparkSession)
    measured = signals(docs, stratum).checkpoint()
    cutoffs = learn_cutoffs(measured, labels, **limits).checkpoint()
    if cutoffs.count() <= BROADCAST_STRATA:
        cutoffs = F.broadcast(cutoffs)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    rejected = F.lit(False)
    for name in GRIDS:
        rejected = rejected | F.coalesce(F.col(name) > F.col(f"max_{name}"), F.lit(False))
    return (
        measured.join(cutoffs, "stratum", "left")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & ~rejected)
        .select(
            "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", *GRIDS
        )
    )


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows that the rules reject."""
    of_rows = docs.select("doc_id", row_key().alias("key")).join(labels.select("doc_id", "quality"), "doc_id")
    verdicts = judge(keyed(docs), of_rows.select(F.col("key").alias("doc_id"), "quality"))
    return without(docs, verdicts.where("NOT kept"))
