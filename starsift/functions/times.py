"""UTC date and timestamp expressions that don't depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    date_from_unix_date,
    floor,
    lit,
    lpad,
    pmod,
    timestamp_add,
    translate,
    unix_micros,
    unix_seconds,
    when,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_ISO_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?\z"


def time_bucket(instant: Column | str, bucket_seconds: int) -> Column:
    """Return the number of whole ``bucket_seconds`` intervals from the epoch to a timestamp."""
    return floor(unix_seconds(instant) / bucket_seconds)


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_bucket(instant, DAY).cast("int"))


def iso_utc(instant: Column | str) -> Column:
    """Format as ``yyyy-MM-ddTHH:mm:ss`` in UTC, appending six-digit microseconds if non-zero."""
    micros = pmod(unix_micros(instant), lit(1_000_000))
    fraction = when(micros > 0, lpad(micros.cast("string"), 6, "0"))
    return concat_ws(".", translate(_format_utc(instant), " ", "T"), fraction)


def compact_utc(instant: Column | str) -> Column:
    """Format as ``yyyyMMddHHmmss`` in UTC."""
    return translate(_format_utc(instant), "-: ", "")


def parse_iso_utc(text: Column) -> Column:
    """Parse a timestamp in :func:`iso_utc` format; null for other formats and invalid dates."""
    return when(
        text.rlike(_ISO_TIMESTAMP_PATTERN), concat(text, lit("Z")).try_cast("timestamp")
    )


def _format_utc(instant: Column | str) -> Column:
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("SECOND", unix_seconds(instant), epoch).cast("string")
