"""Skew-tolerant joins against lookup tables of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.functions.arithmetic import hash_bucket
from milepost.sources.scratch import materialize

# Lookup tables have a few narrow columns, so this limit corresponds to tens of megabytes.
MAX_BROADCAST_ROWS = 1_000_000
N_SALTS = 8
# Number of 64-bit words and of keys per Bloom filter row, giving a false positive rate of about 0.3%.
FILTER_WORDS, KEYS_PER_FILTER_ROW = 8, 40


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    salt_by: str,
) -> DataFrame:
    """Materialize and count ``lookup``, then join it using :func:`join_broadcast_or_salted`."""
    lookup = materialize(lookup)
    return join_broadcast_or_salted(
        df, lookup, lookup.count(), on, how, salt_by=salt_by
    )


def prefilter(df: DataFrame, lookup: DataFrame, on: Sequence[str]) -> DataFrame:
    """Keep the rows whose join key is in ``lookup``, plus those of a few false-positive keys, without shuffling ``df``.

    The keys must have the same types on both sides. They are broadcast as a split-block Bloom filter, where each key
    sets one bit in every word of one filter row. Once the filter reaches the broadcast limit, more keys raise the
    false positive rate. ``lookup`` is read twice.
    """
    key_hash = F.xxhash64(*on)
    (n_keys,) = lookup.select(F.approx_count_distinct(key_hash)).first()
    row_no = F.pmod(
        F.xxhash64(key_hash),
        max(1, min(n_keys // KEYS_PER_FILTER_ROW, MAX_BROADCAST_ROWS)),
    )
    positions = (
        F.shiftright(key_hash, 6 * word).bitwiseAND(63).cast("int")
        for word in range(FILTER_WORDS)
    )
    masks = {
        f"word_{i}": F.call_function("shiftleft", F.lit(1).cast("long"), pos)
        for i, pos in enumerate(positions)
    }
    bloom = lookup.groupBy(row_no.alias("filter_row")).agg(
        *(F.bit_or(bit).alias(word) for word, bit in masks.items())
    )
    bloom = materialize(bloom)
    bit_checks = [bloom[word].bitwiseAND(bit) != 0 for word, bit in masks.items()]
    return df.join(
        F.broadcast(bloom), [row_no == bloom.filter_row, *bit_checks], "left_semi"
    )


def join_broadcast_or_salted(
    df: DataFrame,
    lookup: DataFrame,
    n_lookup_rows: int,
    on: Sequence[str],
    how: str = "inner",
    *,
    salt_by: str,
) -> DataFrame:
    """Use a broadcast join if ``lookup`` is small, otherwise a salted join. Supports inner, left, semi and anti."""
    if n_lookup_rows <= MAX_BROADCAST_ROWS:
        return df.join(F.broadcast(lookup), list(on), how)
    return join_salted(df, lookup, on, how, salt_by=salt_by)


def join_salted(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    salt_by: str,
) -> DataFrame:
    """Run a sort-merge join, salting the join key with a hash of the ``salt_by`` column to reduce skew.

    No adjacent operator can reuse the salted partitioning, so adaptive query execution can split it further.
    """
    salted = df.withColumn("salt", hash_bucket(salt_by, N_SALTS))
    replicated_lookup = lookup.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(N_SALTS - 1)))
    )
    return salted.join(replicated_lookup.hint("merge"), [*on, "salt"], how).drop("salt")
