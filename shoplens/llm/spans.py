"""Positions of regular-expression matches as column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPANS = "array<struct<start:int,end:int,value:string>>"
_STRETCH = 100


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), lambda bound: use(bound))[0]


def walk(items: Column, first: Column, step: Callable[[Column, Column], tuple[Column, Column]], kept: str) -> Column:
    """Go through an array with a state; ``step(state, item)`` gives the next state and an array of results.

    ``kept`` is the type of all results together.  They are gathered stretch by
    stretch, since appending to one long array copies it every time.
    """
    empty = F.array().cast(kept)

    def append(so_far: Column, item: Column) -> Column:
        state, new = step(so_far["state"], item)
        return F.struct(state.alias("state"), F.concat(so_far["out"], new).alias("out"))

    def through(items: Column) -> Column:
        def stretch(so_far: Column, at: Column) -> Column:
            begun = F.struct(so_far["state"].alias("state"), empty.alias("out"))
            return let(F.aggregate(F.slice(items, at, F.lit(_STRETCH)), begun, append), lambda done: F.struct(
                done["state"].alias("state"), F.concat(so_far["out"], F.array(done["out"])).alias("out")
            ))

        starts = F.sequence(F.lit(1), F.greatest(F.size(items), F.lit(1)), F.lit(_STRETCH))
        begun = F.struct(first.alias("state"), F.array().cast(f"array<{kept}>").alias("out"))
        return F.aggregate(starts, begun, stretch, lambda done: F.flatten(done["out"]))

    return let(items, through)


def match_spans(text: Column, pattern: str | Column) -> Column:
    """Leftmost non-overlapping matches: start and end in code points (end exclusive), and the matched text.

    The text between matches gives their distances, so positions come from
    built-in functions.  Texts without a match skip that work.
    """
    pattern = pattern if isinstance(pattern, Column) else F.lit(pattern)
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    steps = F.zip_with(found, F.split(text, pattern, -1), lambda value, gap: F.struct(value.alias("value"), F.length(gap).alias("gap")))

    def place(at: Column, step: Column) -> tuple[Column, Column]:
        start = at + step["gap"]
        end = start + F.length(step["value"])
        return end, F.array(F.struct(start.alias("start"), end.alias("end"), step["value"].alias("value")))

    placed = walk(F.filter(steps, lambda step: step["value"].isNotNull()), F.lit(0), place, _SPANS)
    return F.when(F.rlike(text, pattern), placed).otherwise(F.array().cast(_SPANS))
