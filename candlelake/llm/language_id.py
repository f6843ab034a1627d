"""Language identification by the nearest of several centroids per language.

A text becomes a TF-IDF vector of its one- to three-letter grams (hashed into a
fixed number of cells) and is compared by cosine with a few centroids of each
language, found by spherical k-means.  Several centroids let one language hold
unlike kinds of text.  A text farther from its nearest centroid than nearly all
texts that the centroid was learned from is rejected.

The classifier learns every language that has labelled rows, from a bounded sample of
each: at most ``SAMPLE_PER_LANGUAGE`` rows, and fewer where many languages share
``SAMPLE_ROWS``, but never under ``LEAST_SAMPLE``.  Every text is classified whole.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .text import keyed, map_rows, without

CELLS = 4096
CENTROIDS_PER_LANGUAGE = 4
SAMPLE_PER_LANGUAGE = 500
SAMPLE_ROWS = 4000
LEAST_SAMPLE = 20
UNKNOWN = "und"
# A text is rejected below this share of the similarity that all but one in a
# hundred sample texts reach.
REJECTION_FACTOR = 0.5
_ROUNDS = 10


def gram_counts(text: str | None) -> np.ndarray | None:
    """Hashed gram counts of a text; ``None`` when it has no letter."""
    if not text or not any(map(str.isalpha, text)):
        return None
    codes = np.frombuffer((" " + text.lower() + " ").encode("utf-16-le"), np.uint16).astype(np.uint32)
    # Digits, punctuation and white space below the letters all count as a gap.
    codes[codes < 97] = 32
    pairs = codes[:-1] * np.uint32(40503) + codes[1:]
    triples = pairs[:-1] * np.uint32(40503) + codes[2:]
    counts = np.zeros(CELLS)
    for grams in (codes, pairs, triples):
        counts += np.bincount((grams * np.uint32(2654435761)) >> np.uint32(20), minlength=CELLS)
    return counts


@dataclass
class Centroids:
    """A fitted classifier, small enough to travel with every task."""

    languages: list[str]
    idf: np.ndarray
    matrix: np.ndarray  # one column per centroid
    owner: np.ndarray  # the language of each column
    floor: np.ndarray  # the least similarity each column accepts

    def vector(self, counts: np.ndarray) -> np.ndarray:
        weights = np.log1p(counts) * self.idf
        return weights / max(np.sqrt(weights @ weights), 1e-12)

    def classify(self, text: str | None) -> tuple[str, float, bool]:
        """Language, cosine similarity and whether the text is rejected."""
        counts = gram_counts(text) if self.languages else None
        if counts is None:
            return UNKNOWN, 0.0, True
        similarity = self.vector(counts) @ self.matrix
        best = int(np.argmax(similarity))
        score = float(min(max(similarity[best], 0.0), 1.0))
        return self.languages[self.owner[best]], score, bool(similarity[best] < self.floor[best])


def _cluster(vectors: np.ndarray, count: int) -> np.ndarray:
    """Spherical k-means, started from vectors that lie far apart."""
    chosen = [0]
    while len(chosen) < min(count, len(vectors)):
        chosen.append(int(np.argmin((vectors @ vectors[chosen].T).max(axis=1))))
    centers = vectors[chosen]
    for _ in range(_ROUNDS):
        nearest = (vectors @ centers.T).argmax(axis=1)
        sums = np.stack([vectors[nearest == k].sum(axis=0) for k in range(len(centers))])
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centers = np.where(length > 0, sums / np.maximum(length, 1e-12), centers)
    return centers


def fit(pairs: list[tuple[np.ndarray, str]]) -> Centroids:
    """Fit centroids on the gram counts and languages of sample texts."""
    languages = sorted({lang for _, lang in pairs})
    model = Centroids(languages, np.ones(CELLS), np.empty((CELLS, 0)), np.empty(0, int), np.empty(0))
    if not pairs:
        return model
    present = sum((counts > 0).astype(float) for counts, _ in pairs)
    model.idf = np.log((1 + len(pairs)) / (1 + present)) + 1
    columns, owner, floor = [], [], []
    for index, lang in enumerate(languages):
        vectors = np.stack([model.vector(counts) for counts, own in pairs if own == lang])
        centers = _cluster(vectors, CENTROIDS_PER_LANGUAGE)
        usual = np.quantile((vectors @ centers.T).max(axis=1), 0.01)
        columns.append(centers)
        owner += [index] * len(centers)
        floor += [usual * REJECTION_FACTOR] * len(centers)
    model.matrix = np.concatenate(columns).T.copy()
    model.owner, model.floor = np.array(owner), np.array(floor)
    return model


def training_sample(labelled: DataFrame) -> list[tuple[np.ndarray, str]]:
    """Gram counts and language of a bounded sample of rows, picked by a hash of the id.

    A first thinning by language size keeps the ranked rows few, so a language
    that holds most of the corpus is never sorted in one task.  The driver
    receives fixed-size counts, never texts.
    """
    labelled = labelled.where("text IS NOT NULL AND lang IS NOT NULL")
    sizes = labelled.groupBy("lang").count().collect()
    if not sizes:
        return []
    quota = min(SAMPLE_PER_LANGUAGE, max(SAMPLE_ROWS // len(sizes), LEAST_SAMPLE))
    share = F.create_map(*[F.lit(x) for row in sizes for x in (row["lang"], 2.0 * quota / row["count"])])
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / F.lit(1 << 30)
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (
        labelled.where(draw < share[F.col("lang")])
        .select("doc_id", "text", "lang")
        .withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= quota)
    )

    def work(columns: dict[str, list]) -> dict[str, list]:
        counts = [gram_counts(text) for text in columns["text"]]
        return {
            "lang": columns["lang"],
            "counts": [None if c is None else c.astype(np.float32).tobytes() for c in counts],
        }

    rows = map_rows(chosen.select("text", "lang"), "lang string, counts binary", work).where("counts IS NOT NULL")
    return [(np.frombuffer(row["counts"], np.float32).astype(float), row["lang"]) for row in rows.collect()]


def identify(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Predicted language of every row of ``docs``, from its text alone.

    ``labelled`` (``doc_id``, ``text``, ``lang``) is what the classifier may learn
    from.  Texts that are null or have no letter are ``und``, with score 0 and
    rejected; so is every text when nothing could be learned.
    """
    model = fit(training_sample(labelled))

    def work(columns: dict[str, list]) -> dict[str, list]:
        found = [model.classify(text) for text in columns["text"]]
        names, scores, rejected = zip(*found)
        return {"doc_id": columns["doc_id"], "lang_pred": names, "score": scores, "rejected": rejected}

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return map_rows(rows, "doc_id long, lang_pred string, score double, rejected boolean", work)


def keep_identified(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows whose language is not recognised; ``lang`` is what it learns from."""
    return without(docs, identify(keyed(docs), docs).where("rejected"))
