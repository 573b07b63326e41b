"""Readers for the hourly granule archive, in an object store or packed into a Parquet table.

Both return rows of ``object_key, size_bytes, last_modified, payload``. A null payload means the
object was deleted between listing and fetching.
"""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    row_number,
    substring_index,
    unix_seconds,
    when,
)

from brontide.functions.names import (
    folder_hour,
    folder_product,
    hour_prefix,
    is_granule_key,
)
from brontide.intermediates import broadcast_if_small
from brontide.schemas import ARCHIVE_OBJECTS, FOLDER_KEY
from brontide.session import configure
from brontide.sources.bucket import Bucket
from brontide.sources.files import read_parquet, stream_parquet, stream_whole_files

# Above this limit, separate hour ranges are collapsed into a single covering range.
_MAX_PUSHDOWN_RANGES = 1_000


def granule_objects(objects: DataFrame) -> DataFrame:
    """Filter to ``.nc`` files in valid hour folders, adding ``product`` and ``hour_start``."""
    return objects.filter(is_granule_key("object_key")).withColumns(
        {
            "product": folder_product("object_key"),
            "hour_start": folder_hour("object_key"),
        }
    )


def drop_missing_objects(objects: DataFrame) -> DataFrame:
    """Drop objects with a null payload. A plain filter would fetch each payload twice."""
    payload_array = when(col("payload").isNotNull(), array("payload"))
    return objects.withColumn("payload", explode(payload_array))


class Archive(Protocol):
    """The archive interface used by the ingest jobs."""

    spark: SparkSession

    def objects(self) -> DataFrame:
        """Return all objects, regardless of key."""

    def fetch_only(self, selected_objects: DataFrame) -> DataFrame:
        """Fetch payloads for only the rows that a join selected from :meth:`objects`."""

    def granules_in(self, hours: DataFrame) -> DataFrame:
        """Return the granule objects in the given distinct ``product, hour_start`` folders."""

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Stream objects as they arrive."""


@dataclass(frozen=True)
class ArchiveTable:
    """An archive packed into Parquet to avoid millions of small requests per scan."""

    spark: SparkSession
    path: str

    def objects(self) -> DataFrame:
        return read_parquet(self.spark, self.path, ARCHIVE_OBJECTS)

    def fetch_only(self, selected_objects: DataFrame) -> DataFrame:
        return selected_objects

    def granules_in(self, hours: DataFrame) -> DataFrame:
        ranges = _hour_prefix_ranges(hours)
        if not ranges:
            return granule_objects(self.objects()).limit(0)
        # The key ranges are pushed down to the Parquet reader, which skips payloads outside them.
        candidates = self.objects().filter(_in_any_range(ranges))
        requested_hours = broadcast_if_small(
            hours, sum(key_range.hours for key_range in ranges)
        )
        return granule_objects(candidates).join(
            requested_hours, list(FOLDER_KEY), "left_semi"
        )

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        return stream_parquet(self.spark, self.path, ARCHIVE_OBJECTS, files_per_batch)


def _hour_prefix_ranges(hours: DataFrame) -> list[Row]:
    """Return the first and last key prefix and the length of each range of consecutive hours."""
    prefix = hour_prefix(*FOLDER_KEY)
    aggs = (
        F.min(prefix).alias("first"),
        F.max(prefix).alias("last"),
        count("*").alias("hours"),
    )
    row_num = row_number().over(Window.partitionBy("product").orderBy("hour_start"))
    with_run_id = hours.withColumn(
        "run", unix_seconds("hour_start") - 3600 * row_num.cast("bigint")
    )
    ranges = (
        with_run_id.groupBy("product", "run").agg(*aggs).take(_MAX_PUSHDOWN_RANGES + 1)
    )
    return ranges if len(ranges) <= _MAX_PUSHDOWN_RANGES else hours.agg(*aggs).collect()


def _in_any_range(ranges: list[Row]) -> Column:
    if len(ranges) > 1:
        return _in_any_range(ranges[::2]) | _in_any_range(ranges[1::2])
    key, (key_range,) = col("object_key"), ranges
    return key.between(key_range.first, key_range.last) | key.startswith(key_range.last)


@dataclass(frozen=True)
class ArchiveBucket:
    """An archive of individual files. Executors list the hour folders and fetch the objects."""

    spark: SparkSession
    bucket: Bucket

    def objects(self) -> DataFrame:
        # List products, years and days level by level to distribute the listing across executors.
        listing = self.bucket.list_top(self.spark)
        for recursive in (False, False, True):
            children = self.bucket.list_folders(
                listing.filter(col("size_bytes").isNull()), recursive
            )
            listing = listing.dropna(subset="size_bytes").unionByName(children)
        return self.bucket.fetch(listing)

    def fetch_only(self, selected_objects: DataFrame) -> DataFrame:
        # Spark pushes filters down below the fetch, but not joins.
        return self.bucket.fetch(selected_objects.drop("payload"))

    def granules_in(self, hours: DataFrame) -> DataFrame:
        configure(self.spark)
        folders = hours.select(hour_prefix(*FOLDER_KEY).alias("object_key"))
        return granule_objects(self.bucket.fetch(self.bucket.list_folders(folders)))

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        pattern = f"{self.bucket.hadoop_uri}/*/*/*/*/*.nc"
        options = {"ignoreMissingFiles": "true"}
        if self.bucket.anonymous:
            provider = "org.apache.hadoop.fs.s3a.AnonymousAWSCredentialsProvider"
            options["fs.s3a.aws.credentials.provider"] = provider
        files = stream_whole_files(self.spark, pattern, files_per_batch, **options)
        return files.select(
            substring_index("path", "/", -5).alias("object_key"),
            col("length").alias("size_bytes"),
            col("modificationTime").alias("last_modified"),
            col("content").alias("payload"),
        )
