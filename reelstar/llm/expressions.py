"""Helpers for array expressions that run in the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Items of an array that are folded together before their results are joined.
CHUNK = 256


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also where ``use`` reads it for each element of an array."""
    return F.transform(F.array(value), use)[0]


def in_chunks(items: Column) -> Column:
    """An array cut into arrays of up to ``CHUNK`` items; an empty one gives one empty array.

    A fold that appends to a list copies the list each time.  Folding chunk by
    chunk keeps these lists short, so the time grows in proportion to the items.
    """
    return let(items, lambda held: F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(held) - 1, F.lit(0)), F.lit(CHUNK)), lambda i: F.slice(held, i + 1, F.lit(CHUNK))))
