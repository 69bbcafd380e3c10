"""Expressions for capture timestamps: ``yyyyMMddHHmmss`` strings in UTC, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    lit,
    timestamp_add,
    translate,
    unix_seconds,
    when,
)

_TIMESTAMP_PATTERN = r"^(?!0000)[0-9]{8}(?:[01][0-9]|2[0-3])[0-5][0-9][0-5][0-9]\z"


def capture_day(timestamp: Column) -> Column:
    """Return the date of a capture timestamp, or null if it is not a valid 14-digit date and time."""
    iso_date = concat_ws(
        "-", timestamp.substr(1, 4), timestamp.substr(5, 2), timestamp.substr(7, 2)
    )
    return when(timestamp.rlike(_TIMESTAMP_PATTERN), iso_date.try_cast("date"))


def valid_timestamp(timestamp: Column) -> Column:
    """Return the timestamp if it is a valid date and time, otherwise null."""
    return when(capture_day(timestamp).isNotNull(), timestamp)


def format_timestamp(instant: Column) -> Column:
    """Format a Spark timestamp as a capture timestamp string."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return translate(
        timestamp_add("SECOND", unix_seconds(instant), epoch).cast("string"), "-: ", ""
    )
