"""Decode, validate and flatten granules: 20-second files of four parallel flash arrays."""

from collections.abc import Iterator
from functools import reduce
from operator import and_, or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    coalesce,
    col,
    count,
    greatest,
    isnull,
    least,
    posexplode,
    to_date,
    when,
)

from brontide.functions.names import granule_identity, parse_stamp
from brontide.functions.times import (
    hour_floor,
    offset_time,
    parse_epoch,
    parse_unit_micros,
)
from brontide.functions.values import is_finite
from brontide.schemas import FLASH_ARRAYS, FLASH_VARIABLES, FOLDER_KEY, TIME_VARIABLE
from brontide.sources.netcdf import CorruptGranuleError, Variable, read_granule

_PASSTHROUGH_SCHEMA = (
    "object_key string, product string, hour_start timestamp, last_modified timestamp"
)


def decode_payloads(objects: DataFrame) -> DataFrame:
    """Replace each granule object's payload with its time units and flash arrays.

    ``status`` is ``sound`` (valid), ``gone`` (missing) or ``damaged`` (corrupt or invalid, with the
    reason in ``problem``). Only valid files have units and arrays. A bad file never fails the job.
    """
    inputs = objects.select("object_key", *FOLDER_KEY, "last_modified", "payload")
    decoded = inputs.mapInArrow(
        _decode_batches,
        f"{_PASSTHROUGH_SCHEMA}, gone boolean, problem string, time_units string, {FLASH_ARRAYS}",
    ).withColumn(
        "problem", when(~col("gone"), coalesce("problem", granule_validation_error()))
    )
    is_valid = ~col("gone") & col("problem").isNull()
    return decoded.select(
        *inputs.drop("payload").columns,
        when(is_valid, "sound")
        .when(col("gone"), "gone")
        .otherwise("damaged")
        .alias("status"),
        "problem",
        *(
            when(is_valid, col(name)).alias(name)
            for name in ("time_units", *FLASH_VARIABLES)
        ),
    )


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        payloads = batch["payload"]
        errors, units, granules = zip(*map(_decode, payloads.to_pylist()))
        decoded = (
            batch.drop_columns("payload")
            .append_column("gone", payloads.is_null())
            .append_column("problem", pa.array(errors, pa.string()))
            .append_column("time_units", pa.array(units, pa.string()))
        )
        for name, variables in zip(FLASH_VARIABLES, zip(*granules)):
            decoded = decoded.append_column(name, _list_column(variables))
        yield decoded


def _decode(payload: bytes | None) -> tuple[str | None, str | None, list[Variable]]:
    try:
        return None, *read_granule(payload or b"")
    except CorruptGranuleError as error:
        return (
            str(error),
            None,
            [Variable(np.empty(0), np.empty(0, bool))] * len(FLASH_VARIABLES),
        )


def _list_column(variables: tuple[Variable, ...]) -> pa.ListArray:
    values, masks = zip(*variables)
    offsets = np.cumsum([0, *map(len, values)], dtype=np.int32)
    elements = pa.array(np.concatenate(values), mask=np.concatenate(masks))
    return pa.ListArray.from_arrays(offsets, elements)


def granule_validation_error() -> Column:
    """Return the reason a row's arrays cannot be flattened into flashes, or null if valid."""
    sizes = [array_size(name) for name in FLASH_VARIABLES]
    return (
        when(reduce(or_, map(isnull, FLASH_VARIABLES)), "missing_array")
        .when(least(*sizes) != greatest(*sizes), "unequal_lengths")
        .when(parse_epoch(col("time_units")).isNull(), "bad_units")
    )


def valid_granules(granules: DataFrame) -> DataFrame:
    """Return the granules that pass validation, deduplicated by ``source_file``."""
    return granules.filter(granule_validation_error().isNull()).dropDuplicates(
        ["source_file"]
    )


def invalid_granules(granules: DataFrame) -> DataFrame:
    """Return the ``source_file`` and ``fault`` of each granule that fails validation."""
    return (
        granules.select("source_file", granule_validation_error().alias("fault"))
        .dropna()
        .distinct()
    )


def validate_granules(granules: DataFrame) -> DataFrame:
    """Report each file's delivery count and validation result.

    Valid files also get counts of all flashes and of those with masked or non-finite values.
    """
    n_flashes = array_size(TIME_VARIABLE)
    complete = F.filter(
        arrays_zip(*FLASH_VARIABLES),
        lambda flash: reduce(
            and_, (is_finite(flash[name]) for name in FLASH_VARIABLES)
        ),
    )
    is_valid = col("fault").isNull()
    validated = granules.withColumn("fault", granule_validation_error()).select(
        "source_file",
        coalesce("fault", when(n_flashes == 0, "empty").otherwise("ok")).alias(
            "verdict"
        ),
        when(is_valid, n_flashes).cast("bigint").alias("flashes"),
        when(is_valid, n_flashes - array_size(complete))
        .cast("bigint")
        .alias("incomplete_flashes"),
    )
    return (
        validated.groupBy(*validated.columns)
        .agg(count("*").alias("deliveries"))
        .select("source_file", "deliveries", "verdict", "flashes", "incomplete_flashes")
    )


def flatten(granules: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode valid granules into one row per flash.

    The output columns are ``keep_cols`` followed by ``row_idx, ts_date, lat, lon, energy``.
    """
    units, flash = col("time_units"), col("flash")
    parsed = granules.withColumns(
        {"epoch": parse_epoch(units), "unit": parse_unit_micros(units)}
    )
    return parsed.select(
        *keep_cols,
        "epoch",
        "unit",
        posexplode(arrays_zip(*FLASH_VARIABLES)).alias("place", "flash"),
    ).select(
        *keep_cols,
        col("place").cast("bigint").alias("row_idx"),
        offset_time(col("epoch"), flash[TIME_VARIABLE], col("unit")).alias("ts_date"),
        flash["flash_lat"].alias("lat"),
        flash["flash_lon"].alias("lon"),
        flash["flash_energy"].alias("energy"),
    )


def archive_flashes(decoded: DataFrame) -> DataFrame:
    """Flatten decoded archive objects into flashes with object key, folder and ``timestamp``."""
    return flatten(decoded, "object_key", *FOLDER_KEY).withColumnRenamed(
        "ts_date", "timestamp"
    )


def granule_versions(files: DataFrame) -> DataFrame:
    """Map each ``source_file`` to its granule and creation time.

    Standard file names with the same product, platform and start time share a ``granule_id``, hour
    and day. Each non-standard name is treated as a separate granule with null times.
    """
    start_ts = parse_stamp("source_file", "start_ts")
    return files.select(
        "source_file",
        parse_stamp("source_file", "created_ts").alias("created_ts"),
        granule_identity("source_file").alias("granule_id"),
        hour_floor(start_ts).alias("granule_hour"),
        to_date(start_ts).alias("granule_day"),
    )
