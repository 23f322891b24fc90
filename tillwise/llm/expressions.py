"""Array expressions for the operators that stay inside the JVM."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    call_function,
    coalesce,
    get,
    greatest,
    lit,
    lower,
    sequence,
    size,
    split,
    transform,
    when,
    xxhash64,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``. An expression used inside a lambda is otherwise redone per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def indices(count: Column) -> Column:
    """0, 1, ... up to but without ``count``; empty where the count is not positive."""
    return when(count > 0, sequence(lit(0), (count - 1).cast("int"))).otherwise(
        array().cast("array<int>")
    )


def shift_left(value: Column, bits: Column) -> Column:
    """``value << bits`` for a number of bits that differs from row to row."""
    return call_function("shiftleft", value, bits)


def word_hashes(text: Column, separator: str) -> Column:
    """The 64-bit hash of every lower-cased word, where words lie between matches of ``separator``."""
    return transform(
        array_remove(split(lower(text), separator), ""), lambda word: xxhash64(word)
    )


def shingle_hashes(words: Column, length: int) -> Column:
    """The hash of every run of ``length`` word hashes. Fewer words, even none, make a single shingle."""

    def shingles(bound: Column) -> Column:
        starts = sequence(lit(0), greatest(size(bound) - length, lit(0)))
        return transform(
            starts,
            lambda start: xxhash64(
                *[get(bound, start + step) for step in range(length)]
            ),
        )

    return let(words, shingles)


def cumulative_sums(values: Column) -> Column:
    """The cumulative sums of an array of longs, by doubling the reach of each sum: O(n log n) for n values."""

    def widen(sums: Column, step: Column) -> Column:
        reach = shift_left(lit(1), step)
        return transform(
            sums,
            lambda total, position: total
            + coalesce(get(sums, position - reach), lit(0)),
        )

    return let(
        values,
        lambda bound: aggregate(indices(F.length(F.bin(size(bound)))), bound, widen),
    )
