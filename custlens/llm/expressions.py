"""Column expressions over arrays within one row, without user functions or shuffles."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` with ``value`` computed once, however often ``body`` uses it.

    Inside a lambda an ordinary expression would be computed again per element.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each element of an array, ``combine`` over the elements up to and with it.

    Each pass takes in the element 1, 2, 4 ... places before, so n elements need
    log n passes.  Thirty passes cover any array that can come from one text.
    """
    def taking_in(step: int) -> Callable[[Column], Column]:
        return lambda v: F.when(F.size(v) > step, F.transform(
            v, lambda x, i: F.when(i >= step, combine(x, F.get(v, i - step))).otherwise(x))).otherwise(v)

    for k in range(30):
        values = let(values, taking_in(1 << k))
    return values


def matches(text: Column, pattern: str, group: int = 0) -> Column:
    """All leftmost non-overlapping matches of ``pattern``: structs of ``start``, ``end`` (code
    points, end exclusive), ``value`` and ``part`` (the match and its group ``group``).

    Between the pieces that the pattern splits a text into lie its matches, so the
    lengths of both give the places.
    """
    def placed(values: Column) -> Column:
        gaps = F.split(text, pattern, -1)
        steps = F.zip_with(F.slice(gaps, F.lit(1), F.size(values)), values,
                           lambda gap, value: F.char_length(gap) + F.char_length(value))
        parts = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else values
        zipped = F.arrays_zip(running(steps, lambda a, b: a + b).alias("end"), values.alias("value"), parts.alias("part"))
        return F.transform(zipped, lambda m: F.struct(
            (m["end"] - F.char_length(m["value"])).alias("start"), m["end"].alias("end"),
            m["value"].alias("value"), m["part"].alias("part")))

    none = F.array().cast("array<struct<start:int,end:int,value:string,part:string>>")
    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
               lambda values: F.when(F.size(values) > 0, placed(values)).otherwise(none))
