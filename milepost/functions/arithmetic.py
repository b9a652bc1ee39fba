"""Integer arithmetic helpers. The feed and the reports derived from it contain no fractional values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def int_div(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Return the BIGINT quotient, truncated toward zero."""
    return F.call_function("div", dividend, divisor)


def floor_to(value: ColumnOrName, step: Column | int) -> Column:
    """Round ``value`` down to a multiple of ``step``, toward negative infinity.

    The few values whose result would underflow BIGINT return null, so they still group together.
    """
    return F.try_subtract(value, F.pmod(value, step))


def slot_number(time_s: ColumnOrName, slot_s: int) -> Column:
    """Return the slot number: ``time_s`` floor-divided by ``slot_s``.

    A faulty clock can produce any BIGINT. Stepping between slots by number cannot overflow, whereas stepping by
    timestamp can.
    """
    time_s = _to_column(time_s)
    return int_div(time_s, F.lit(slot_s)) - (time_s % slot_s < 0).cast("int")


def slot_start(slot: ColumnOrName, slot_s: int) -> Column:
    """Return the start time for a slot number, or null on BIGINT overflow."""
    return F.try_multiply(slot, F.lit(slot_s))


def to_wide_decimal(value: ColumnOrName) -> Column:
    """Cast a BIGINT to a decimal so that sums and differences cannot overflow."""
    return _to_column(value).cast("decimal(20, 0)")


def truncated_mean(value: ColumnOrName) -> Column:
    """Aggregate the non-null values to their mean, truncated toward zero, or null if there are none."""
    return int_div(F.sum(value), F.count(value))


def subtract_as_long(minuend: ColumnOrName, subtrahend: ColumnOrName) -> Column:
    """Subtract as BIGINT to avoid overflow on unvalidated INT fields."""
    return _to_column(minuend).cast("long") - _to_column(subtrahend)


def descending_key(value: ColumnOrName) -> Column:
    """Return a key that sorts integers in descending order inside a struct. Unlike negation, it cannot overflow."""
    return F.bitwise_not(value)


def hash_bucket(key: ColumnOrName, n_buckets: int) -> Column:
    """Return a deterministic, evenly distributed hash bucket in the range ``[0, n_buckets)``."""
    return F.pmod(F.hash(key), n_buckets)


def _to_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value
