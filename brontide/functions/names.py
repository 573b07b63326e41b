"""Expressions that parse and build archive object keys and file names.

An archive key is ``<product>/<yyyy>/<DDD>/<HH>/<file name>``. A standard file name is
``XR_<product>_<platform>_s<stamp>_e<stamp>_c<stamp>.nc``, where the stamps are the granule's
start, end and creation timestamps as year, day of year, time of day and tenths of a second.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_format,
    lit,
    regexp_extract,
    regexp_replace,
    rlike,
    split_part,
    startswith,
    substring,
    substring_index,
    to_timestamp,
    try_to_timestamp,
    url_encode,
    when,
    year,
)

from brontide.functions.patterns import FOLDER_HOUR, STAMP

GRANULE_SUFFIX = ".nc"

# CSV file name suffix for each measure.
SERIES_SUFFIXES = {"energy": "ene.csv", "lat": "lat.csv", "lon": "lon.csv"}

_FOLDER_FORMAT = "yyyy/DDD/HH"
_STAMP_FORMAT = "yyyyDDDHHmmssS"
_GRANULE_KEY = rf"\A[^/]+/({FOLDER_HOUR})/[^/]*\.nc\z"
_STANDARD_NAME = rf"\AXR_[^_]+_[^_]+_s{STAMP}_e{STAMP}_c{STAMP}\.nc\z"

# Start offset of each timestamp, relative to the end of a standard file name.
_STAMP_POSITIONS = {"start_ts": -49, "end_ts": -33, "created_ts": -17}
STAMPS = tuple(_STAMP_POSITIONS)


def base_name(path: Column | str) -> Column:
    """Return the text after the last slash, or the whole path if it has no slash."""
    return substring_index(path, "/", -1)


def is_granule_key(object_key: Column | str) -> Column:
    """Return whether the key refers to a ``.nc`` file directly under a valid hour folder."""
    return rlike(object_key, lit(_GRANULE_KEY))


def folder_product(object_key: Column | str) -> Column:
    """Extract the product from the key's top-level folder."""
    return substring_index(object_key, "/", 1)


def folder_hour(object_key: Column | str) -> Column:
    """Parse the hour from a granule key's folder path; null for any other key."""
    return try_to_timestamp(
        regexp_extract(object_key, _GRANULE_KEY, 1), lit(_FOLDER_FORMAT)
    )


def hour_prefix(product: Column | str, hour_start: Column | str) -> Column:
    """Build the key prefix for a product and hour, including the trailing slash."""
    return concat(product, date_format(hour_start, f"/{_FOLDER_FORMAT}/"))


def is_standard_name(file_name: Column | str) -> Column:
    """Return whether the whole name matches the standard format, with three valid timestamps."""
    return rlike(file_name, lit(_STANDARD_NAME))


def parse_platform(file_name: Column | str) -> Column:
    """Extract the platform from a standard file name; null for any other name."""
    return when(is_standard_name(file_name), split_part(file_name, lit("_"), lit(3)))


def parse_stamp(file_name: Column | str, stamp: str) -> Column:
    """Parse one of the ``STAMPS`` timestamps from a standard file name; null for any other name."""
    return when(
        is_standard_name(file_name),
        to_timestamp(_stamp_digits(file_name, stamp), _STAMP_FORMAT),
    )


def precedes_start(timestamp: Column | str, file_name: Column | str) -> Column:
    """Return whether ``timestamp`` precedes the start time in a file name assumed to be standard.

    Formatting the timestamp is much cheaper than parsing the name, which matters per flash.
    """
    formatted_ts = date_format(timestamp, _STAMP_FORMAT)
    return when(
        year(timestamp) <= 9999, formatted_ts < _stamp_digits(file_name, "start_ts")
    ).otherwise(False)


def granule_identity(file_name: Column | str) -> Column:
    """Return a version-independent granule key: product, platform and start, else the full name."""
    return when(
        is_standard_name(file_name), substring_index(file_name, "_", 4)
    ).otherwise(concat(lit("file:"), file_name))


def flat_name(object_key: Column | str) -> Column:
    """Map a granule key to a collision-free file name for a flat directory.

    A standard name stored under its matching product and hour prefix is unchanged. Misplaced
    copies and non-standard names use the full key, percent-encoded.
    """
    file_name = base_name(object_key)
    expected_prefix = hour_prefix(
        split_part(file_name, lit("_"), lit(2)), parse_stamp(file_name, "start_ts")
    )
    return when(startswith(object_key, expected_prefix), file_name).otherwise(
        concat(lit("key="), url_encode(object_key))
    )


def _stamp_digits(file_name: Column | str, stamp: str) -> Column:
    return substring(file_name, _STAMP_POSITIONS[stamp], 14)


def file_measure(file_name: Column) -> Column:
    """Infer a landed file's measure from its suffix; null if the suffix is unknown."""
    return coalesce(
        *(
            when(file_name.endswith(suffix), measure)
            for measure, suffix in SERIES_SUFFIXES.items()
        )
    )


def series_file_name(granule_file: Column | str, measure: str) -> Column:
    """Return the CSV file name for one measure of a granule."""
    return regexp_replace(granule_file, r"\.nc\z", f".{SERIES_SUFFIXES[measure]}")


def granule_file_name(series_file: Column | str) -> Column:
    """Return the source granule's file name for a series file."""
    return regexp_replace(series_file, r"\.[a-z]{3}\.csv\z", GRANULE_SUFFIX)
