"""Documents whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

Two similar sets must share tokens among the first of each under *any* order of all
tokens.  Several orders are used one after another, each dropping candidates that the
others let through, before the remaining pairs are compared exactly:

1. Random order.  Every distinct set shows its first ``SKETCH`` tokens.  A set goes
   on only if enough of them also occur in another set's.  Sets of 48 tokens or fewer
   show everything; for larger ones a similar pair fails here with a probability
   under one in a million million.
2. Rare tokens first.  Counts of hashed tokens, in a table of fixed size, put the
   tokens of common passages last.  Each remaining set shows just so many tokens that
   a similar pair must share one; the place of the shared token bounds what can still
   be common behind it.
3. Random order again, on the pair itself: its first tokens must overlap.

Within the sets that show a token, everybody is first compared with one hub, the set
with the fewest rarer tokens.  That joins large groups of near copies by as many
comparisons as they have members.  Only sets which may still be linked across
the components found so far are then compared with each other, so no link between
components is missed and a group never yields all its pairs.

Equal sets are one class from the start, so copies cost nothing further.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .text import documents_of, keyed, map_rows, prepare, shingles, without

SIMILARITY = 80  # percent
SKETCH = 48
SKETCH_SHARED = 15
# Cells of the token count table; two to the power of this.
CELL_BITS = 20


def _set_id(tokens: np.ndarray) -> int | None:
    """One number for a whole set; null for an empty one."""
    return xxhash.xxh3_64_intdigest(tokens.tobytes()) - (1 << 63) if len(tokens) else None


def profiles(docs: DataFrame) -> DataFrame:
    """Per row: size and number of its shingle set, and the set's first tokens in random order."""

    def work(columns: dict[str, list]) -> dict[str, list]:
        sets = [shingles(text) for text in columns["text"]]
        return {
            "doc_id": columns["doc_id"],
            "size": [len(own) for own in sets],
            "set_id": [_set_id(own) for own in sets],
            "sketch": [own[:SKETCH].view(np.int64) for own in sets],
        }

    return map_rows(documents_of(docs), "doc_id long, size long, set_id long, sketch array<long>", work)


def _with_partners(profiled: DataFrame) -> DataFrame:
    """Distinct sets that may be similar to another one, with a document that has the set."""
    sets = profiled.where("size > 0 AND doc_id IS NOT NULL").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.first("size").alias("size"), F.first("sketch").alias("sketch")
    )
    shown = sets.select("set_id", "size", F.explode("sketch").alias("token"))
    shared = shown.groupBy("token").count().where("count > 1").select("token")
    hits = shown.join(shared, "token").groupBy("set_id", "size").count()
    needed = F.least(F.ceil(F.col("size") * SIMILARITY / 100), F.lit(SKETCH_SHARED))
    return hits.where(F.col("count") >= needed).select("set_id").join(sets.select("set_id", "doc_id"), "set_id")


def _full_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The complete sets of the wanted documents."""

    def work(columns: dict[str, list]) -> dict[str, list]:
        sets = [shingles(text) for text in columns["text"]]
        return {
            "set_id": list(map(_set_id, sets)),
            "size": list(map(len, sets)),
            "tokens": [own.view(np.int64) for own in sets],
        }

    chosen = documents_of(docs).join(wanted.select("doc_id").distinct(), "doc_id", "left_semi").select("text")
    return map_rows(chosen, "set_id long, size long, tokens array<long>", work).where("size > 0")


def _cell_counts(sets: DataFrame) -> np.ndarray:
    """How often each cell's tokens occur, as a power of two above the average cell."""
    cell = F.shiftrightunsigned("token", 64 - CELL_BITS)
    counted = sets.select(F.explode("tokens").alias("token")).groupBy(cell.alias("cell")).count().toArrow()
    counts = np.zeros(1 << CELL_BITS)
    counts[counted["cell"].to_numpy()] = counted["count"].to_numpy()
    return np.maximum(np.log2(np.maximum(counts, 1) / max(counts.mean(), 1.0)), 0).round().astype(np.uint8)


def _shown_tokens(sets: DataFrame) -> DataFrame:
    """Per set the tokens that a similar set must share one of, rare tokens first, with their places."""
    weight = _cell_counts(sets)

    def work(columns: dict[str, list]) -> dict[str, list]:
        shown = []
        for tokens in columns["tokens"]:
            own = np.array(tokens, np.int64).view(np.uint64)
            order = np.argsort(weight[own >> np.uint64(64 - CELL_BITS)], kind="stable")
            count = len(own) - -(-len(own) * SIMILARITY // 100) + 1
            shown.append(own[order[:count]].view(np.int64))
        return {"set_id": columns["set_id"], "size": columns["size"], "shown": shown}

    rows = map_rows(sets, "set_id long, size long, shown array<long>", work)
    return rows.select("set_id", "size", F.posexplode("shown").alias("place", "token")).distinct()


def _may_reach(size, place, other_size):
    """Whether enough tokens are left from the shared one on for the pair to be similar."""
    return (100 + SIMILARITY) * (size - place) >= SIMILARITY * (size + other_size)


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) whose sets are similar enough."""
    left = sets.select(F.col("set_id").alias("a"), F.col("size").alias("size_a"), F.col("tokens").alias("tokens_a"))
    right = sets.select(F.col("set_id").alias("b"), F.col("size").alias("size_b"), F.col("tokens").alias("tokens_b"))

    def first(side: str):
        size = F.col(f"size_{side}")
        return F.slice(f"tokens_{side}", F.lit(1), (size - F.ceil(size * SIMILARITY / 100) + 1).cast("int"))

    common = F.size(F.array_intersect("tokens_a", "tokens_b"))
    similar = (100 + SIMILARITY) * common >= SIMILARITY * (F.col("size_a") + F.col("size_b"))
    joined = pairs.join(left, "a").join(right, "b")
    return joined.where(F.when(F.arrays_overlap(first("a"), first("b")), similar).otherwise(False)).select("a", "b")


def links(sets: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) between distinct sets that connect all that similarity connects."""
    shown = _shown_tokens(sets).checkpoint()
    hubs = shown.groupBy("token").agg(
        F.min(F.struct("place", "set_id", "size")).alias("hub"), F.min("size").alias("least"), F.count("*").alias("n")
    )
    hubs = hubs.where("n > 1").select("token", "least", *[F.col(f"hub.{c}").alias(f"hub_{c}") for c in ("set_id", "size", "place")])
    # Sets that no other set of this token can be similar to go no further.
    alive = shown.join(hubs, "token").where(_may_reach(F.col("size"), F.col("place"), F.col("least")))
    with_hub = alive.where(
        (F.col("set_id") != F.col("hub_set_id"))
        & _may_reach(F.col("size"), F.col("place"), F.col("hub_size"))
        & _may_reach(F.col("hub_size"), F.col("hub_place"), F.col("size"))
    )
    pairs = with_hub.select(F.greatest("set_id", "hub_set_id").alias("a"), F.least("set_id", "hub_set_id").alias("b"))
    first = _verified(pairs.distinct(), sets).checkpoint()

    component = connected_components(first).checkpoint()
    group = F.coalesce(F.col("component"), F.col("set_id")).alias("component")
    alive = alive.select("token", "set_id", "size", "place", "hub_set_id")
    placed = alive.join(component.withColumnRenamed("node", "set_id"), "set_id", "left").select(alive["*"], group)
    of_hub = component.select(F.col("node").alias("hub_set_id"), F.col("component").alias("hub_component"))
    placed = placed.join(of_hub, "hub_set_id", "left").withColumn(
        "outside", F.col("component") != F.coalesce("hub_component", "hub_set_id")
    )
    placed = placed.select("token", "set_id", "size", "place", "component", "outside").checkpoint()
    # A pair across components has at least one set outside the hub's component.
    one, other = placed.where("outside").alias("one"), placed.alias("other")
    apart = one.join(other, "token").where(
        (F.col("one.component") != F.col("other.component"))
        & (~F.col("other.outside") | (F.col("one.set_id") > F.col("other.set_id")))
        & _may_reach(F.col("one.size"), F.col("one.place"), F.col("other.size"))
        & _may_reach(F.col("other.size"), F.col("other.place"), F.col("one.size"))
    )
    pairs = apart.select(
        F.greatest("one.set_id", "other.set_id").alias("a"), F.least("one.set_id", "other.set_id").alias("b")
    )
    return first.unionByName(_verified(pairs.distinct(), sets))


def similar_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``docs``.

    The component is the smallest document id reachable over links.  Null texts and
    texts without words have an empty set and stay alone.  Rows that repeat an id
    are documents of their own that share the id.
    """
    prepare(docs.sparkSession)
    profiled = profiles(docs).checkpoint()
    sets = _full_sets(docs, _with_partners(profiled)).checkpoint()
    component = connected_components(links(sets)).withColumnRenamed("node", "set_id")
    rows = profiled.select("doc_id", F.col("size").alias("n_shingles"), "set_id")
    # First the smallest id of every set, then of every component.
    smallest = rows.where("set_id IS NOT NULL").groupBy("set_id").agg(F.min("doc_id").alias("smallest"))
    smallest = smallest.join(component, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    smallest = smallest.checkpoint()
    joined = smallest.groupBy("component").agg(F.min("smallest").alias("component_id"))
    named = smallest.join(joined, "component").select("set_id", "component_id")
    return rows.join(named, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of every group of near copies; repeated rows are copies too."""
    found = similar_documents(keyed(docs)).checkpoint()
    kept = without(docs, found.where("doc_id <> component_id"))
    if found.groupBy("doc_id").count().where("count > 1").isEmpty():
        return kept
    return kept.dropDuplicates(["doc_id", "text"])
