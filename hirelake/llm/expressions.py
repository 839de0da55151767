"""Building blocks for column expressions over arrays of any length."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    element_at,
    flatten,
    get,
    lit,
    sequence,
    size,
    transform,
    zip_with,
)

_CHUNK_SIZE = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a lambda."""
    return get(transform(F.array(value), lambda x: body(x)), 0)


def exclusive_scan(
    values: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute the exclusive prefix scan of an integer array, starting from 0.

    ``combine`` must be associative. Appending to an array copies it, so the scan runs within chunks
    and then across them, which keeps the cost well below that of a naive quadratic scan.
    """

    def scan(array: Column, initial: Column) -> Column:
        def append_next(acc: Column, x: Column) -> Column:
            return array_append(acc, combine(element_at(acc, -1), x))

        return F.slice(aggregate(array, F.array(initial), append_next), 1, size(array))

    def split_into_chunks(array: Column) -> Column:
        starts = sequence(lit(1), size(array) + 1, lit(_CHUNK_SIZE))
        return transform(starts, lambda start: F.slice(array, start, _CHUNK_SIZE))

    def scan_chunks(chunks: Column) -> Column:
        totals = transform(chunks, lambda chunk: aggregate(chunk, lit(0), combine))
        return flatten(
            zip_with(chunks, let(totals, lambda array: scan(array, lit(0))), scan)
        )

    return let(let(values, split_into_chunks), scan_chunks)
