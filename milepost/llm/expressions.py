"""Array column expressions that are not built into Spark."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    concat_ws,
    element_at,
    flatten,
    greatest,
    lit,
    sequence,
    transform,
    zip_with,
)

_SCAN_BLOCK_SIZE = 128


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if it is used inside a loop."""
    return transform(array(value), lambda x: func(x))[0]


def count(values: Column | str) -> Column:
    """Return the length of an array as a long."""
    return F.size(values).cast("long")


def ngrams(words: Column, size: int) -> Column:
    """Return space-joined n-grams of ``size`` words. Bind ``words`` with ``let`` first."""
    first_words = F.slice(words, 1, greatest(F.size(words) - size + 1, lit(0)))
    return transform(
        first_words,
        lambda word, i: concat_ws(" ", word, *(words[i + j] for j in range(1, size))),
    )


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive scan over longs. ``combine`` must be associative with identity 0.

    Appending to an array copies it, so the scan runs in blocks to avoid a quadratic fold.
    """

    def accumulate(items: Column, initial: Column) -> Column:
        def step(acc: Column, value: Column) -> Column:
            return concat(acc, array(combine(element_at(acc, -1), value)))

        return aggregate(items, array(initial).cast("array<long>"), step)

    def split_into_blocks(items: Column) -> Column:
        starts = sequence(lit(1), F.size(items) + 1, lit(_SCAN_BLOCK_SIZE))
        return transform(starts, lambda start: F.slice(items, start, _SCAN_BLOCK_SIZE))

    def scan_blocks(blocks: Column) -> Column:
        zero = lit(0).cast("long")
        totals = transform(blocks, lambda block: aggregate(block, zero, combine))
        carries = F.slice(accumulate(totals, zero), 1, F.size(blocks))
        scanned = zip_with(
            blocks, carries, lambda b, c: F.slice(accumulate(b, c), 2, _SCAN_BLOCK_SIZE)
        )
        return flatten(scanned)

    return let(let(values, split_into_blocks), scan_blocks)
