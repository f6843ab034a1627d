"""Near-duplicate vectors: every pair of equal label whose similarity reaches a limit.

Equal vectors form one class first.  The classes of a large label are dealt to cells,
each to its nearest cluster centre, and cells to blocks of bounded size.  Two similar
vectors lie in the same cell or both close to the border between their cells, so a
vector only meets the blocks of cells whose border is near enough.  Every two blocks
that meet are compared once and in full, so no pair is missed.  Similarities are exact,
in double precision.

The cluster centres are fitted on a bounded sample (``SAMPLE`` vectors).  They only
save comparisons: any centres lead to the same result.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .text import map_rows, prepare

SIMILARITY = 0.93
BLOCK = 8192
SAMPLE = 20_000
# Vectors whose similarities are held at a time.
SLICE = 512


def unit(vectors) -> np.ndarray:
    """Rows scaled to length one, in double precision."""
    matrix = np.stack([np.asarray(v, float) for v in vectors])
    # Dividing by the largest component first keeps tiny and huge vectors exact.
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def centres(sample: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    """Cluster centres of unit vectors (spherical k-means from evenly spaced rows)."""
    found = sample[np.linspace(0, len(sample) - 1, count).astype(int)]
    for _ in range(rounds):
        nearest = (sample @ found.T).argmax(axis=1)
        sums = np.zeros_like(found)
        np.add.at(sums, nearest, sample)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        found = np.where(length > 0, sums / np.maximum(length, 1e-12), found)
    return found


def compare(left: np.ndarray, right: np.ndarray, copies: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Similar vectors between two blocks, or within one if ``right`` is empty.

    Both results cover the vectors of ``left``, then of ``right``: the copies of all
    similar vectors, and the position of the first vector that a chain of them leads to.
    """
    count = len(left)
    offset, others = (count, right) if len(right) else (0, left)
    links, first = np.zeros(len(copies), np.int64), np.arange(len(copies))
    for start in range(0, count, SLICE):
        near = left[start : start + SLICE] @ others.T >= least
        rows = np.arange(len(near))
        if not offset:
            near[rows, start + rows] = False
        links[start + rows] += near @ copies[offset : offset + len(others)]
        if offset:
            links[offset:] += copies[start + rows] @ near
        for row in np.flatnonzero(near.any(axis=1)):
            joined = np.append(first[offset : offset + len(others)][near[row]], first[start + row])
            lowest = joined.min()
            if (joined != lowest).any():
                first[np.isin(first, joined)] = lowest
    return links, first


def _classes(vectors: DataFrame) -> DataFrame:
    """Distinct usable vectors of each label, with their smallest id and number of copies."""
    sound = (
        F.col("label").isNotNull()
        & F.col("embedding").isNotNull()
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0)
    )
    return (
        vectors.where(F.coalesce(sound, F.lit(False)))
        .groupBy("label", "embedding")
        .agg(F.min("vec_id").alias("class_id"), F.count("*").alias("copies"))
    )


def _celled(classes: DataFrame, least: float) -> DataFrame:
    """Every class with its ``cell`` and all ``cells`` that can hold a similar vector."""
    sizes = classes.groupBy("label").count().where(F.col("count") > BLOCK)
    large = {row["label"]: row["count"] for row in sizes.collect()}
    if not large:
        return classes.withColumn("cell", F.lit(0)).withColumn("cells", F.array(F.lit(0)))
    share = min(1.0, SAMPLE / sum(large.values()))
    draw = F.pmod(F.xxhash64("class_id"), F.lit(1 << 30)) / F.lit(1 << 30)
    drawn = classes.join(F.broadcast(sizes), "label").where(draw < share).select("label", "embedding").toPandas()
    found = {
        label: centres(unit(own["embedding"]), min(-(-large[label] // BLOCK), len(own)))
        for label, own in drawn.groupby("label")
    }
    reach = np.sqrt(1 - least**2) + 1e-9

    def work(columns: dict[str, list]) -> dict[str, list]:
        cell, cells = [], []
        for label, embedding in zip(columns["label"], columns["embedding"]):
            if label not in found:
                cell.append(0)
                cells.append([0])
                continue
            near = found[label] @ unit([embedding])[0]
            own = int(near.argmax())
            # The distance to the border with another cell is at most that of a similar vector behind it.
            apart = np.linalg.norm(found[label] - found[label][own], axis=1)
            cell.append(own)
            cells.append(np.flatnonzero(near[own] - near <= reach * apart + 1e-12).tolist())
        return columns | {"cell": cell, "cells": cells}

    kinds = dict(classes.dtypes)
    schema = ", ".join(f"{name} {kinds[name]}" for name in classes.columns)
    return map_rows(classes, f"{schema}, cell int, cells array<int>", work)


def find_links(classes: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """Similar vectors of every class that has any: ``others``, their number with copies, and ``first``.

    A class has a row for each meeting of blocks.  ``first`` is a class that it is linked
    with, directly or through others; these links connect whatever similar pairs connect.
    """
    celled = _celled(classes.select("label", "class_id", "copies", "embedding"), least).checkpoint()
    blocks = celled.groupBy("label", "cell").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    # A block's number holds its cell in the upper half.
    number = F.shiftleft(F.col("cell").cast("long"), 32)
    own = celled.join(blocks, ["label", "cell"]).withColumn(
        "own", number + F.pmod(F.xxhash64("class_id"), F.col("blocks"))
    )
    met = own.drop("cell", "blocks").withColumn("cell", F.explode("cells")).join(blocks, ["label", "cell"])
    met = met.withColumn("other", F.explode(F.sequence(number, number + F.col("blocks") - 1)))
    met = met.select(
        "label", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"),
        "own", "class_id", "copies", "embedding",
    )

    def look(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["own", "class_id"])
        vectors, ids = unit(group["embedding"]), group["class_id"].to_numpy()
        in_a = int((group["own"] == group["a"]).sum())
        if group["a"].iloc[0] != group["b"].iloc[0] and in_a in (0, len(group)):
            return pd.DataFrame({"class_id": ids[:0], "others": ids[:0], "first": ids[:0]})
        others, first = compare(vectors[:in_a], vectors[in_a:], group["copies"].to_numpy(), least)
        return pd.DataFrame({"class_id": ids, "others": others, "first": ids[first]})[others > 0]

    return met.groupBy("label", "a", "b").applyInPandas(look, "class_id long, others long, first long")


def near_duplicates(vectors: DataFrame) -> DataFrame:
    """Links and component of every row of ``vectors`` (``vec_id``, ``embedding``, ``label``).

    Vectors that are null, zero or hold a null or non-finite component, and vectors
    without a label, link with nothing and are kept.  Rows that repeat an id and a
    vector are copies of each other.
    """
    prepare(vectors.sparkSession)
    vectors = vectors.select("vec_id", "embedding", "label")
    classes = _classes(vectors).checkpoint()
    links = find_links(classes).checkpoint()
    linked = links.groupBy("class_id").agg(F.sum("others").alias("others"))
    component = connected_components(links.select(F.col("class_id").alias("a"), F.col("first").alias("b")))
    component = component.withColumnRenamed("node", "class_id")
    found = classes.join(linked, "class_id", "left").join(component, "class_id", "left")
    found = found.select(
        "label",
        "embedding",
        (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "class_id").alias("component_id"),
    )
    component_id = F.coalesce("component_id", "vec_id")
    return vectors.join(found, ["label", "embedding"], "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component_id.alias("component_id"),
        (F.col("vec_id") == component_id).alias("kept"),
    )
