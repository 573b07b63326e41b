"""Shared file I/O helpers for any Hadoop-compatible file system."""

import re

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from brontide.session import configure

# Default maxFilesPerTrigger. It only caps the micro-batch size; all input is still processed.
FILES_PER_BATCH = 1_000

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, hadoop_path = resolve_path(spark, path)
    file_system.mkdirs(hadoop_path)


def create_file(spark: SparkSession, path: str) -> None:
    """Create an empty file and any missing parent folders."""
    file_system, hadoop_path = resolve_path(spark, path)
    file_system.create(hadoop_path, False).close()


def rename_file(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file."""
    file_system, hadoop_path = resolve_path(spark, path)
    if not file_system.rename(hadoop_path, resolve_path(spark, new_path)[1]):
        raise OSError(f"Could not rename {path} to {new_path}.")


def list_names_with_prefix(spark: SparkSession, folder: str, prefix: str) -> set[str]:
    """Return matching entry names with ``prefix`` removed. A missing folder gives an empty set."""
    file_system, pattern = resolve_path(spark, f"{folder}/{prefix}*")
    entries = file_system.globStatus(pattern) or ()
    return {entry.getPath().getName().removeprefix(prefix) for entry in entries}


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return a path's fully qualified URI, falling back to Hadoop's default file system."""
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def read_parquet(spark: SparkSession, path: str | list[str], schema: str) -> DataFrame:
    """Read Parquet with an explicit schema, which also treats timezone-naive timestamps as UTC."""
    paths = [path] if isinstance(path, str) else path
    return configure(spark).read.schema(schema).parquet(*paths)


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of a file or folder in bytes, or 0 if it does not exist."""
    file_system, hadoop_path = resolve_path(spark, path)
    if not file_system.exists(hadoop_path):
        return 0
    return file_system.getContentSummary(hadoop_path).getLength()


def read_series_csv(spark: SparkSession, path: str, measure: str) -> DataFrame:
    """Read trusted ``ts_date,<measure>`` CSV files of any size as one series.

    ``path`` may be a file, folder or glob. A mismatched header or malformed line fails the read.
    """
    schema = f"ts_date timestamp, {measure} double"
    reader = configure(spark).read.options(
        header=True, enforceSchema=False, mode="FAILFAST"
    )
    return reader.csv(path, schema)


def stream_parquet(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a Parquet table from a single file or a folder that receives new files."""
    # The file stream source accepts a folder or glob but not a plain file, so build a glob.
    pattern = re.sub(r"([^/]+)/*\Z", r"{\1}", path)
    return _create_stream_reader(spark, schema, files_per_batch).parquet(pattern)


def stream_whole_files(
    spark: SparkSession, path: str, files_per_batch: int | None = None, **options: str
) -> DataFrame:
    """Stream binary files from a folder, one row per file."""
    reader = _create_stream_reader(spark, _BINARY_FILE_SCHEMA, files_per_batch)
    return reader.format("binaryFile").options(**options).load(path)


def _create_stream_reader(
    spark: SparkSession, schema: str, files_per_batch: int | None
) -> DataStreamReader:
    # By default, Spark silently skips files more than a week older than the newest file seen.
    reader = configure(spark).readStream.schema(schema).option("maxFileAge", "36500d")
    return reader.option("maxFilesPerTrigger", files_per_batch or FILES_PER_BATCH)
