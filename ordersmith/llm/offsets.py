"""Expressions over places in long texts and arrays, in time that grows with their length.

Reading a part of a text from its start, or adding to an array element by element,
would take time that grows with the square of the length.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Elements in a block, and code points in a page, as powers of two.
BLOCK_BITS = 6
PAGE_BITS = 10


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, also where inner functions use it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each element of an array of integers, all earlier ones combined; 0 for the first.

    ``combine`` is a sum or a maximum of numbers from 0.  Blocks, and blocks of blocks,
    are combined once, so each element looks at few others.
    """
    def part(of: Column, low: Column, high: Column) -> Column:
        return F.aggregate(F.sequence(low, high), F.lit(0), lambda done, i: F.when(
            i < high, combine(done, F.coalesce(F.get(of, i), F.lit(0)))).otherwise(done))

    def up(i: Column) -> Column:
        return F.shiftright(i, BLOCK_BITS)

    def down(i: Column) -> Column:
        return F.shiftleft(i, BLOCK_BITS)

    def blocks(of: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), up(F.size(of))), lambda b: part(of, down(b), down(b + 1)))

    def earlier(ones: Column, small: Column, large: Column) -> Column:
        return F.transform(ones, lambda _, i: combine(
            combine(part(large, F.lit(0), up(up(i))), part(small, down(up(up(i))), up(i))),
            part(ones, down(up(i)), i)))

    return let(values, lambda ones: let(blocks(ones), lambda small: let(
        blocks(small), lambda large: earlier(ones, small, large))))


def pages(text: Column) -> Column:
    """A text cut into pages of equal length, for :func:`between`."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{1 << PAGE_BITS}}}"), F.lit(0))


def between(paged: Column, low: Column, high: Column) -> Column:
    """The code points from ``low`` up to, not including, ``high``, as far as there are any."""
    first = F.shiftright(low, PAGE_BITS)
    some = F.transform(F.sequence(first, F.greatest(first, F.shiftright(high, PAGE_BITS))),
                       lambda i: F.get(paged, i))
    return F.array_join(some, "").substr(low - F.shiftleft(first, PAGE_BITS) + 1, high - low)


def overlaps(spans: Column, start: Column, end: Column) -> Column:
    """Whether any of ``spans`` shares a place with a range.

    They have fields ``start`` and ``end``, are sorted and don't overlap each other.
    """
    steps = F.array(*[F.lit(1 << bit) for bit in reversed(range(31))])
    # How many spans start before the range ends, by halving steps.
    earlier = F.aggregate(steps, F.lit(0), lambda n, step: F.when(
        F.get(spans, n + (step - 1))["start"] < end, n + step).otherwise(n))
    return F.coalesce(F.get(spans, earlier - 1)["end"] > start, F.lit(False))
