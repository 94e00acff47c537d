"""Date string parsing and calendar arithmetic independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Suffixes and names that identify date string columns.
DATE_TEXT_SUFFIXES = ("_date", "_when")
DATE_TEXT_NAMES = ("suggested_next_au",)

SLASHED_DATE_PATTERN = "[0-9]{4}/[0-9]{2}/[0-9]{2}"
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def is_date_text_column(name: str) -> bool:
    return name.lower().endswith(DATE_TEXT_SUFFIXES) or name.lower() in DATE_TEXT_NAMES


def is_slashed_date(text: Column) -> Column:
    """Check whether the entire string matches YYYY/MM/DD. The length check skips the regex for most values."""
    return (F.octet_length(text) == 10) & text.rlike(SLASHED_DATE_PATTERN)


def normalize_date_text(text: Column) -> Column:
    """Replace slashes with dashes, drop the time component and remove empty input masks such as ``//``.

    The date is not validated: ``31/12/2024`` becomes ``31-12-2024``.
    """
    return F.replace(_to_dashed_date(text), F.lit("--"), F.lit(""))


def parse_iso_date(text: Column) -> Column:
    """Parse ``text`` strictly as yyyy-MM-dd, returning null for malformed or invalid dates."""
    return F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def parse_date_text(value: Column) -> Column:
    """Parse the date prefix of a string, ignoring any trailing time or time zone. Return null if invalid.

    Date-typed values pass through unchanged, so reports work on both source and replica tables.
    """
    return F.when(F.typeof(value) == "date", value.try_cast("date")).otherwise(
        parse_iso_date(_to_dashed_date(value.cast("string")))
    )


def to_local_date(timestamp: Column, time_zone: str) -> Column:
    """Convert a timestamp to its local date in ``time_zone``."""
    local_seconds = F.unix_seconds(F.from_utc_timestamp(timestamp, time_zone))
    return F.date_from_unix_date(F.floor(local_seconds / 86400).cast("int"))


def hour_number(wall_clock: Column) -> Column:
    """Return the whole hours since 1970-01-01 00:00 for a timestamp without time zone."""
    return F.unix_date(wall_clock.cast("date")).cast("long") * 24 + F.hour(wall_clock)


def week_start(day: Column) -> Column:
    """Return the Monday on or before ``day``."""
    return F.trunc(day, "week")


def _to_dashed_date(text: Column) -> Column:
    return F.replace(F.substring(text, 1, 10), F.lit("/"), F.lit("-"))
