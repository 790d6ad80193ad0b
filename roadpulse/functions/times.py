"""Time conversions.  They assume the session time zone is UTC (see ``roadpulse.session``)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unix seconds of 0001-01-01T00:00:00 and of the last second of 9999, the range of ISO-8601 years.
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300799

DEFAULT_LOCAL_ZONE = "America/Chicago"


def epoch_to_timestamp(col: Column) -> Column:
    """Unix seconds to a timestamp; null stays null."""
    return F.timestamp_seconds(col)


def to_local_time(col: Column, zone: str = DEFAULT_LOCAL_ZONE) -> Column:
    """A UTC instant shown as wall-clock time in ``zone``, without a zone (``timestamp_ntz``)."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), col.cast("timestamp_ntz"))


def iso_text(col: Column) -> Column:
    """UTC ``yyyy-MM-ddTHH:mm:ss``, followed by six fraction digits only when they are not all zero."""
    micros = F.unix_micros(col)
    return F.concat(
        F.date_format(col, "yyyy-MM-dd'T'HH:mm:ss"),
        F.when(F.pmod(micros, F.lit(1_000_000)) != 0, F.date_format(col, ".SSSSSS")).otherwise(F.lit("")),
    )


def epoch_millis(col: Column) -> Column:
    """Whole milliseconds since 1970-01-01 UTC, the fraction of a millisecond dropped (toward zero)."""
    micros = F.unix_micros(col)
    whole = (micros - micros % 1000).cast("decimal(38,0)")
    return (whole / F.lit(1000)).cast("bigint")


def now_millis(now: Column) -> Column:
    """Clock value in whole epoch milliseconds."""
    return epoch_millis(now)


def seconds_to_timestamp_checked(seconds: Column) -> Column:
    """Unix seconds (any numeric type) to a timestamp, or null outside years 1 to 9999."""
    exact = seconds.cast("decimal(38,6)")
    in_range = (exact >= F.lit(MIN_EPOCH_SECONDS)) & (exact < F.lit(MAX_EPOCH_SECONDS + 1))
    return F.when(in_range, F.timestamp_micros((exact * 1_000_000).cast("bigint")))


def day_folder(col: Column) -> Column:
    """``yyyyMMdd`` of a UTC instant, the lake's folder per poll day."""
    return F.date_format(col, "yyyyMMdd")


def archive_label(col: Column) -> Column:
    """``yyyyMMdd_HHmmss`` of a UTC instant, the archive's name per poll."""
    return F.date_format(col, "yyyyMMdd_HHmmss")


def lake_file_name(polled_at: Column, poll_id: Column) -> Column:
    """``events-yyyyMMdd-HHmmss-<8 hex>.json``: poll time plus a suffix derived from the poll id."""
    return F.concat(
        F.lit("events-"), F.date_format(polled_at, "yyyyMMdd-HHmmss"), F.lit("-"),
        F.substring(F.md5(poll_id), 1, 8), F.lit(".json"),
    )
