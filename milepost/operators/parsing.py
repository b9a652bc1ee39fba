"""Parsing and validation of raw feed lines.

A line is valid if its first eight comma-separated fields are optionally signed ASCII digits that fit their
types. Whitespace is not trimmed, quoting is not supported, and extra fields are ignored. Value ranges are not checked.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.functions.predicates import is_complete
from milepost.schema import REPORT_FIELDS, REPORT_SCHEMA

N_FIELDS = len(REPORT_FIELDS)
INTEGER = "[+-]?[0-9]++"
INTEGER_FIELD_PATTERN = rf"\A{INTEGER}\z"
INTEGER_LINE_PATTERN = rf"\A{','.join([INTEGER] * N_FIELDS)}(?:,|\z)"
NULLABLE_INTEGER_LINE_PATTERN = rf"\A{','.join([f'(?:{INTEGER})?'] * N_FIELDS)}\z"
# Up to 18 digits always fit a BIGINT, and up to 9 an INT.
FAST_PATH_LINE_PATTERN = r"\A[0-9]{1,18}+,[0-9]{1,18}+(?:,[0-9]{1,9}+){6}\z"
RAW_FIELD_SQL = "substring_index(substring_index(raw_line, ',', {number}), ',', -1)"


def _split_fields() -> Column:
    return F.split("raw_line", ",", N_FIELDS + 1)


def _cast_fields(field_sql: str = "get(fields, {number} - 1)") -> dict[str, Column]:
    """Cast each report field to its type, or null on failure. ``field_sql`` extracts the text of field ``{number}``."""
    return {
        field.name: F.expr(
            f"try_cast({field_sql.format(number=number)} AS {field.dataType.simpleString()})"
        )
        for number, field in enumerate(REPORT_SCHEMA, start=1)
    }


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add the eight typed fields and ``is_valid`` to a batch or stream that has a ``raw_line`` column."""
    fields = F.when(F.col("raw_line").rlike(INTEGER_LINE_PATTERN), _split_fields())
    # The explode blocks predicate pushdown, which would repeat the regex match and split for every filter.
    split_lines = lines.withColumn("fields", F.explode(F.array(fields)))
    return (
        split_lines.withColumns(_cast_fields())
        .drop("fields")
        .withColumn("is_valid", is_complete())
    )


def parse_fields_unvalidated(lines: DataFrame) -> DataFrame:
    """Add the typed fields without validating the line. The values are undefined for invalid lines.

    Only the fields that a query uses are evaluated, which makes this much cheaper than full parsing.
    """
    return lines.withColumns(_cast_fields(RAW_FIELD_SQL))


def parse_matching_reports(lines: DataFrame, predicate: Column) -> DataFrame:
    """Return the valid reports that match ``predicate``, without fully parsing the other lines."""
    return filter_valid_reports(
        parse_lines(parse_fields_unvalidated(lines).filter(predicate))
    )


def matches_schema() -> Column:
    """Check whether ``raw_line`` has exactly eight fields, each either empty or valid for its type."""
    line = F.col("raw_line")
    n_castable = F.size(F.array_compact(F.array(*_cast_fields(RAW_FIELD_SQL).values())))
    all_castable = n_castable == F.regexp_count(line, F.lit(INTEGER))
    return line.rlike(FAST_PATH_LINE_PATTERN) | (
        line.rlike(NULLABLE_INTEGER_LINE_PATTERN) & all_castable
    )


def parse_suspect_lines(lines: DataFrame, also: Column | bool = False) -> DataFrame:
    """Apply :func:`parse_lines` only to lines that may be invalid (fail the fast-path check) or match ``also``."""
    return parse_lines(
        parse_fields_unvalidated(lines).filter(
            ~F.col("raw_line").rlike(FAST_PATH_LINE_PATTERN) | also
        )
    )


def filter_valid_reports(parsed: DataFrame) -> DataFrame:
    """Return the valid parsed lines as typed reports, preserving any extra input columns."""
    return parsed.filter("is_valid").drop("raw_line", "is_valid")


def nullify_valid_raw_lines(parsed: DataFrame) -> DataFrame:
    """Set ``raw_line`` to null for valid lines so that the parsed data is small enough to cache."""
    return parsed.withColumn("raw_line", F.when(~F.col("is_valid"), F.col("raw_line")))


def get_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the invalid lines, each with a ``reason`` and the 1-based ``field_no`` of its first invalid field.

    The reason is 'too_few_fields' (with a null ``field_no``), 'not_integer' or 'overflow'.
    """
    fields = F.col("fields")
    is_integer = F.transform(
        F.slice(fields, 1, N_FIELDS), lambda field: field.rlike(INTEGER_FIELD_PATTERN)
    )
    is_castable = F.array(*map(F.isnotnull, _cast_fields().values()))
    is_valid_field = F.zip_with(
        is_integer, is_castable, lambda format_ok, cast_ok: format_ok & cast_ok
    )
    field_no = F.when(
        F.size(fields) >= N_FIELDS, F.array_position(is_valid_field, False).cast("int")
    )
    reason = (
        F.when(F.isnull("field_no"), "too_few_fields")
        .when(
            F.element_at(fields, F.col("field_no")).rlike(INTEGER_FIELD_PATTERN),
            "overflow",
        )
        .otherwise("not_integer")
    )
    invalid = parsed.filter(~F.col("is_valid")).drop("is_valid", *REPORT_FIELDS)
    with_field_no = invalid.withColumn("fields", _split_fields()).withColumn(
        "field_no", field_no
    )
    return with_field_no.select(*invalid.columns, reason.alias("reason"), "field_no")
