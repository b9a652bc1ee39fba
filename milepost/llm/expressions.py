"""Column expressions for row-level text processing without shuffles or Python UDFs."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark re-evaluates expressions referenced in a higher-order function's lambda for every element, which makes
    iterating over the words of a text quadratic. Only lambda variables are never re-evaluated.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def indices(count: Column) -> Column:
    """Return the array 0 to ``count`` - 1, or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count.cast("int") - 1)).otherwise(
        F.array().cast("array<int>")
    )


def slice_array(values: Column, start: Column, length: Column) -> Column:
    """Return ``length`` elements from zero-based index ``start``. The cost is independent of the array's size."""
    return F.transform(indices(length), lambda offset: F.get(values, start + offset))


def total(values: Column, data_type: str = "bigint") -> Column:
    return F.aggregate(values, F.lit(0).cast(data_type), lambda acc, value: acc + value)


def prefix_sums(values: Column) -> Column:
    """Return inclusive prefix sums. Doubling the offset on each pass keeps the cost at O(n log n)."""

    def add_shifted(sums: Column, step: Column) -> Column:
        offset = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            sums, lambda value, i: value + F.coalesce(F.get(sums, i - offset), F.lit(0))
        )

    return let(
        values,
        lambda initial: F.aggregate(
            indices(F.ceil(F.log2(F.size(initial) + 1))), initial, add_shifted
        ),
    )


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def find_all(text: Column, pattern: str = WORD) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def digest(value: Column) -> Column:
    """Return a 128-bit hash of a string, wide enough to make collisions between the lines of a corpus negligible."""
    return F.struct(
        F.xxhash64(value).alias("high"), F.xxhash64(F.lit(1), value).alias("low")
    )
