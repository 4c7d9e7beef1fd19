"""Column expressions for strings and arrays. All run in the JVM in time roughly linear in the input length."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    call_function,
    coalesce,
    get,
    lit,
    log2,
    sequence,
    sha2,
    size,
    split,
    transform,
    unhex,
    when,
)

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    The optimizer may otherwise inline a column expression into a lambda, where it is re-evaluated for every element.
    """
    return transform(array(value), lambda x: body(x))[0]


def text_or_empty(text: Column | str = "text") -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def digest(text: Column | str = "text") -> Column:
    """Return the text's binary SHA-256 digest for use as a join key. Null is hashed as an empty string."""
    return unhex(sha2(text_or_empty(text), 256))


def words(text: Column, separator_pattern: str = WHITESPACE_PATTERN) -> Column:
    """Split text into non-empty tokens. Null returns an empty array."""
    return array_remove(split(text_or_empty(text), separator_pattern), "")


def places(count: Column) -> Column:
    """Return the indices 0 to ``count`` - 1, or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(
        array().cast("array<int>")
    )


def map_sliding_windows(
    items: Column, window_size: int, combine: Callable[..., Column]
) -> Column:
    """Apply ``combine`` to each sliding window of ``window_size`` consecutive array elements."""
    return let(
        items,
        lambda arr: transform(
            places(size(arr) - (window_size - 1)),
            lambda start: combine(*(arr[start + i] for i in range(window_size))),
        ),
    )


def total(numbers: Column) -> Column:
    """Sum an array of integers."""
    return aggregate(numbers, lit(0).cast("long"), lambda acc, x: acc + x)


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan, such as a running sum or maximum, over an array of non-negative numbers.

    Each pass doubles the stride. Appending to an accumulator array instead would copy it once per element.
    """

    def scan_step(acc: Column, level: Column) -> Column:
        stride = call_function("shiftleft", lit(1), level)
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - stride), lit(0)))
        )

    return let(
        numbers,
        lambda arr: aggregate(places(log2(size(arr)).cast("int") + 1), arr, scan_step),
    )
