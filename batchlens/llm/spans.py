"""Where a pattern matches, as column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


BLOCK = 256


def matches(text: Column, pattern: str, holds: str = "") -> Column:
    """The matches of ``pattern`` in order, each with the text between it and the one before: ``gap, match``.

    One more element holds the text after the last match, with a NULL ``match``. ``pattern`` must not match an
    empty text. Each match must contain ``holds``, so that texts without it are not searched.
    """
    pair = lambda gap, match: F.struct(gap.alias("gap"), match.alias("match"))
    found = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), pair)
    # Gaps and matches take a search each, so a text without a match is searched only once.
    none = F.array(pair(text, F.lit(None).cast("string")))
    return F.when(~(text.contains(holds) & text.rlike(pattern)), none).otherwise(found)


def placed(found: Column, size: Callable[[Column], Column], judge: Callable[[Column, Column, Column], Column],
           kind: str, reach: int) -> Column:
    """``judge(start, before, match)`` for each of ``found`` (see ``matches``), without the NULLs among them.

    ``start`` is the position at which a match begins, counted by ``size``; ``before`` holds the ``reach``
    characters of the text before it, earlier matches included; ``kind`` is the type of the results.
    """
    last = lambda a, b: F.right(F.concat(a, F.right(b, F.lit(reach))), F.lit(reach))
    none = F.array().cast(f"array<{kind}>")

    def after(state: Column, x: Column) -> tuple[Column, Column]:
        """Where a match ends, and the text before that place."""
        return (state["at"] + size(x["gap"]) + F.coalesce(size(x["match"]), F.lit(0)),
                last(last(state["before"], x["gap"]), F.coalesce(x["match"], F.lit(""))))

    def step(state: Column, x: Column) -> Column:
        start, before = state["at"] + size(x["gap"]), last(state["before"], x["gap"])
        result = judge(start, before, x["match"])
        out = F.when(x["match"].isNull() | result.isNull(), state["out"]).otherwise(F.array_append(state["out"], result))
        at, before = after(state, x)
        return F.struct(at.alias("at"), before.alias("before"), out.alias("out"))

    def judged(part: Column, at: Column, before: Column) -> Column:
        return F.aggregate(part, F.struct(at.alias("at"), before.alias("before"), none.alias("out")), step)["out"]

    # Appending copies an array, so many matches are judged in blocks, of which the first pass finds the places.
    blocks = F.transform(F.sequence(F.lit(1), F.size(found), F.lit(BLOCK)), lambda i: F.slice(found, i, F.lit(BLOCK)))
    place = lambda at, before: F.struct(at.alias("at"), before.alias("before"))

    def skip(state: Column, block: Column) -> Column:
        end = F.aggregate(block, place(state["at"], state["before"]), lambda s, x: place(*after(s, x)))
        return F.struct(end["at"].alias("at"), end["before"].alias("before"), F.array_append(
            state["places"], place(state["at"], state["before"])).alias("places"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("before"),
                     F.array().cast("array<struct<at:int,before:string>>").alias("places"))
    many = F.flatten(F.zip_with(blocks, F.aggregate(blocks, start, skip)["places"],
                                lambda block, at: judged(block, at["at"], at["before"])))
    return (F.when(F.size(found) <= 1, none).when(F.size(found) <= BLOCK, judged(found, F.lit(0), F.lit("")))
            .otherwise(many))
