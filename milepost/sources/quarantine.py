"""Quarantine raw lines that are not valid position reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from milepost.operators.parsing import get_rejected_lines
from milepost.sources.tables import replace_partitions, write_table


class InvalidLineError(ValueError):
    """Raised in strict mode when a line is not a valid position report."""


def quarantine_invalid_lines(
    parsed_lines: DataFrame,
    path: str,
    *,
    strict: bool = False,
    partition_by: Sequence[str] = (),
) -> None:
    """Write invalid lines and their rejection reasons to ``path``, or fail on the first one in strict mode.

    With ``partition_by``, the quarantine table accumulates across runs and a rerun overwrites only its own
    partitions. Otherwise, the path must not already exist.
    """
    rejected_lines = get_rejected_lines(parsed_lines)
    if strict:
        line = rejected_lines.first()
        if line is not None:
            location = f" in field {line.field_no}" if line.field_no else ""
            raise InvalidLineError(
                f"invalid report line, {line.reason}{location}: {line.raw_line!r}"
            )
        return
    # Invalid lines are rare, so rebalance to avoid writing a small file for every input split.
    rebalanced_lines = rejected_lines.hint("rebalance", *partition_by)
    if partition_by:
        replace_partitions(rebalanced_lines, path, partition_by)
    else:
        write_table(rebalanced_lines, path)
