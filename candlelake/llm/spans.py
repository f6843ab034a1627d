"""Positions of pattern matches, by DataFrame functions alone."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<start:int,end:int,value:string,before:string>"
BEFORE = 40
# Matches are gathered in blocks of this size: appending to an array copies it.
BLOCK = 128


def match_spans(text: Column, pattern: Column | str) -> Column:
    """``start``, ``end`` (exclusive, in characters), ``value`` and ``before`` of every match, in order.

    ``before`` holds the last 40 characters in front of the match.  Splitting a text
    at the matches yields the gaps between them; adding up the lengths of gaps and
    matches yields the positions, so a long text is never searched again for each of
    its matches.  Texts without a match are not split.
    """
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    none = F.array().cast(f"array<{SPAN}>")
    empty = F.struct(F.lit(0).alias("at"), F.lit("").alias("tail"), none.alias("found"))

    def last(value: Column) -> Column:
        return F.right(value, F.lit(BEFORE))

    def add(so_far: Column, pair: Column) -> Column:
        start = so_far["at"] + F.char_length(pair["gap"])
        end = start + F.char_length(pair["value"])
        before = last(F.concat(so_far["tail"], last(pair["gap"])))
        span = F.struct(
            start.alias("start"), end.alias("end"), pair["value"].alias("value"), before.alias("before")
        )
        return F.when(pair["value"].isNull(), so_far).otherwise(
            F.struct(
                end.alias("at"),
                last(F.concat(before, pair["value"])).alias("tail"),
                F.concat(so_far["found"], F.array(span)).alias("found"),
            )
        )

    def add_block(so_far: Column, block: Column) -> Column:
        last_block = so_far["last"]
        start = F.struct(last_block["at"].alias("at"), last_block["tail"].alias("tail"), none.alias("found"))
        return F.struct(
            F.aggregate(block, start, add).alias("last"),
            F.concat(so_far["blocks"], F.array(last_block["found"])).alias("blocks"),
        )

    def gathered(pairs: Column) -> Column:
        nothing = F.struct(empty.alias("last"), F.array().cast(f"array<array<{SPAN}>>").alias("blocks"))
        return F.aggregate(
            in_blocks(pairs), nothing, add_block, lambda total: F.flatten(F.concat(total["blocks"], F.array(total["last"]["found"])))
        )

    def located(values: Column) -> Column:
        pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), values.alias("value"))
        return F.when(F.size(values) == 0, none).otherwise(computed_once(pairs, gathered))

    return computed_once(F.regexp_extract_all(text, pattern, F.lit(0)), located)


def in_blocks(values: Column) -> Column:
    """An array cut into arrays of up to ``BLOCK`` elements."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(values), F.lit(1)), F.lit(BLOCK))
    return F.transform(starts, lambda start: F.slice(values, start, BLOCK))


def computed_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, as the only element of an array."""
    return F.get(F.transform(F.array(value), use), 0)
