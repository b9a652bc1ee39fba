"""String formatting for the CSV reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Output format for vehicle lists: "[ 2 - 5 - 10 ]", or "[ 6 ]" for a single vehicle.
LIST_OPENING = "[ "
LIST_SEPARATOR = " - "
LIST_CLOSING = " ]"


def format_id_list(ids: Column) -> Column:
    """Format an array of ids as a string, in ascending numeric order."""
    joined = F.array_join(F.sort_array(ids).cast("array<string>"), LIST_SEPARATOR)
    return F.concat(F.lit(LIST_OPENING), joined, F.lit(LIST_CLOSING))
