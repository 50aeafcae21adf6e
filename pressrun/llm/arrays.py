"""Small building blocks for expressions over arrays, evaluated inside the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRIDE = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def total(numbers: Column) -> Column:
    """Sum of an array of integers; 0 for an empty one."""
    return F.aggregate(numbers, F.lit(0), lambda a, b: a + b)


def totals_before(numbers: Column) -> Column:
    """For each element of an integer array the sum of those before it.

    Sums of strides of elements are added first, so that long arrays take
    little more than linear time.
    """
    strides = F.transform(F.sequence(F.lit(0), F.floor(F.size(numbers) / _STRIDE).cast("int")),
                          lambda k: total(F.slice(numbers, k * _STRIDE + 1, F.lit(_STRIDE))))
    offsets = let(strides, lambda s: F.transform(s, lambda _, k: total(F.slice(s, F.lit(1), k))))
    return let(offsets, lambda o: F.transform(numbers, lambda _, i: F.get(o, F.floor(i / _STRIDE).cast("int"))
                                              + total(F.slice(numbers, i - i % _STRIDE + 1, i % _STRIDE))))
