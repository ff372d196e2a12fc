"""Column expressions over whole texts that the native text operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words are separated by the space and the control characters from tab to carriage return.
SPACES = r"[\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    """The words of a text in order; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def running_sum(values: Column) -> Column:
    """Inclusive running sum of an integer array, in log2(size) passes over it."""
    passes = F.ceil(F.log2(F.greatest(F.size(values), F.lit(2)))).cast("int")
    shifts = F.transform(F.sequence(F.lit(1), passes), lambda k: F.pow(F.lit(2), k - 1).cast("int"))
    return F.aggregate(shifts, values, lambda done, shift: F.transform(
        done, lambda x, i: (x + F.coalesce(F.get(done, i - shift), F.lit(0))).cast("int")))


def normal_tail(z: Column) -> Column:
    """P(Z > z) of a standard normal, to seven digits (rational approximation of erfc)."""
    terms = (-1.26551223, 1.00002368, 0.37409196, 0.09678418, -0.18628806, 0.27886807, -1.13520398,
             1.48851587, -0.82215223, 0.17087277)

    def upper(x: Column) -> Column:
        def tail(t: Column) -> Column:
            poly = F.lit(terms[-1])
            for c in reversed(terms[:-1]):
                poly = F.lit(c) + t * poly
            return 0.5 * t * F.exp(-x * x + poly)
        return let(1 / (1 + 0.5 * x), tail)

    return let(z, lambda v: let(let(F.abs(v) / 2 ** 0.5, upper), lambda p: F.when(v >= 0, p).otherwise(1 - p)))
