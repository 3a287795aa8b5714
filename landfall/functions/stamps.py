"""Download stamps in archive names: data_<yyyyMMddHHmmss>.zip, in UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from landfall.survey import ARCHIVE_PREFIX, ARCHIVE_SUFFIX

_STAMP_NAME = r"^data_([0-9]{14})\.zip\z"


def base_name(path: Column | str) -> Column:
    """The last path segment."""
    c = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(c, r"([^/]*)\z", 1)


def name_stamp(path: Column | str) -> Column:
    """The stamp of a strictly named archive as a timestamp; NULL otherwise.

    The name must be exactly 'data_' + 14 digits + '.zip' (case-sensitive); the
    digits are read as yyyyMMddHHmmss in UTC and an impossible date is NULL.
    """
    digits = F.regexp_extract(base_name(path), _STAMP_NAME, 1)
    parsed = F.try_to_timestamp(F.concat(digits, F.lit("+0000")), F.lit("yyyyMMddHHmmssZ"))
    return F.when(digits != F.lit(""), parsed)


def utc_wall_clock(ts: Column | str) -> Column:
    """A timestamp as a wall-clock time in UTC, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), c.cast("timestamp_ntz"))


def stamp_name(ts: Column | str) -> Column:
    """The archive name a download at ``ts`` gets: data_<yyyyMMddHHmmss UTC>.zip."""
    return F.concat(
        F.lit(ARCHIVE_PREFIX), F.date_format(utc_wall_clock(ts), "yyyyMMddHHmmss"), F.lit(ARCHIVE_SUFFIX)
    )
