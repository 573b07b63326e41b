"""Input table schemas and column groups shared across modules."""

AXES = ("lon", "lat")
MEASURES = (*AXES, "energy")

# Timestamps are not unique, so a flash is keyed by its source file and row index.
FLASH_KEY = ("source_file", "row_idx")

# Identifies an archive folder. A flash's timestamp can precede its folder's hour.
FOLDER_KEY = ("product", "hour_start")

# The netCDF variable names of a granule's parallel arrays.
TIME_VARIABLE = "flash_time_offset_of_first_event"
FLASH_VARIABLES = (TIME_VARIABLE, "flash_lat", "flash_lon", "flash_energy")
FLASH_ARRAYS = ", ".join(f"{name} array<double>" for name in FLASH_VARIABLES)

ARCHIVE_OBJECTS = (
    "object_key string, size_bytes bigint, last_modified timestamp, payload binary"
)
GRANULES = (
    f"source_file string, published_at timestamp, time_units string, {FLASH_ARRAYS}"
)
LANDING_FILES = "file_name string, landed_at timestamp, csv_text string"
BACKFILL_REQUESTS = "request_id bigint, product_line string, start_date date, end_date date, hour_list array<int>"
START_CENTRES = "restart_no bigint, cluster_no bigint, lon double, lat double"


def series_schema(measure: str) -> str:
    """Return the DDL schema of the series table for ``measure``."""
    return f"ts_date timestamp, {measure} double, source_file string, row_idx bigint"


INPUT_TABLES = {
    "archive_objects": ARCHIVE_OBJECTS,
    "granules": GRANULES,
    "landing_files": LANDING_FILES,
    "backfill_requests": BACKFILL_REQUESTS,
    "start_centres": START_CENTRES,
    **{f"{measure}_series": series_schema(measure) for measure in MEASURES},
}
