"""Build small input tables. All names, payloads and corrupted lines are made up for the tests."""

import math
from datetime import date, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from brontide.clustering.arrays import arrow_schema
from brontide.schemas import INPUT_TABLES, MEASURES
from tests.support.netcdf_files import encode_granule

PRODUCT = "OFD-L2-FLSH"
MIDNIGHT = datetime(2025, 1, 1)
NAN, INF = math.nan, math.inf


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after the start of 2025."""
    return MIDNIGHT + timedelta(seconds=seconds)


def make_granule_name(start: float, platform: str = "P1", created: float = 25) -> str:
    timestamps = (at(start), at(start + 20), at(start + created))
    start_ts, end_ts, created_ts = (
        f"{ts:%Y%j%H%M%S}{ts.microsecond // 100_000}" for ts in timestamps
    )
    return f"XR_{PRODUCT}_{platform}_s{start_ts}_e{end_ts}_c{created_ts}.nc"


def object_key(start: float, name: str | None = None, product: str = PRODUCT) -> str:
    return f"{product}/{at(start):%Y/%j/%H}/{name or make_granule_name(start)}"


def make_payload(start: float, offsets: list = (1.0, 2.0)) -> bytes:
    coordinates = [float(index) + start / 3600 for index in range(len(offsets))]
    energies = [1e-15] * len(offsets)
    return encode_granule(
        f"seconds since {at(start)}", offsets, coordinates, coordinates, energies
    )


def make_archive_row(
    key: str, content: bytes | None, modified_offset: float = 0
) -> tuple:
    return key, len(content or b""), at(modified_offset), content


def make_arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    pa_schema = arrow_schema(schema)
    return pa.Table.from_pylist(
        [dict(zip(pa_schema.names, row)) for row in rows], pa_schema
    )


def make_dataframe(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame, treating naive timestamps as UTC regardless of the system time zone."""
    return spark.createDataFrame(make_arrow_table(rows, schema))


def write_rows(path: Path, rows: list[tuple], schema: str) -> None:
    table = make_arrow_table(rows, schema)
    tz_naive_fields = [
        (
            field.with_type(pa.timestamp("us"))
            if pa.types.is_timestamp(field.type)
            else field
        )
        for field in table.schema
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(table.cast(pa.schema(tz_naive_fields)), path)


def append_table_file(data_dir: Path, table_name: str, rows: list[tuple]) -> None:
    """Append the rows as a new Parquet file in the table's directory."""
    table_dir = data_dir / f"{table_name}.parquet"
    write_rows(
        table_dir / f"{len(list(table_dir.glob('*')))}.parquet",
        rows,
        INPUT_TABLES[table_name],
    )


def write_data_folder(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every input table, empty unless rows are given, and return the directory path."""
    for name, schema in INPUT_TABLES.items():
        write_rows(data_dir / f"{name}.parquet", tables.get(name, []), schema)
    return str(data_dir)


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build rows covering the edge cases that the input schemas allow."""
    return {
        "archive_objects": _make_edge_case_archive(),
        "granules": _make_edge_case_granules(),
        "landing_files": _make_edge_case_landing_files(),
        "backfill_requests": _make_edge_case_requests(),
        "start_centres": _make_edge_case_centres(),
        **_awkward_series(),
    }


def _make_edge_case_archive() -> list[tuple]:
    full_hour = [
        make_archive_row(object_key(start), make_payload(start), start + 60)
        for start in range(-3600, 0, 20)
    ]
    valid_payload = make_payload(
        0, [-0.25, 0.0000005, 0.0000015, 7.0, 7.0, None, NAN, 1e300]
    )
    units = f"seconds since {MIDNIGHT}"
    return full_hour + [
        make_archive_row(object_key(0), valid_payload, 1799),
        make_archive_row(
            object_key(0, make_granule_name(0, created=900)), make_payload(0), 1800
        ),
        make_archive_row(object_key(20.1), None, 3600),
        make_archive_row(object_key(60.1), make_payload(60.1, []), 3660.1),
        make_archive_row(
            object_key(80), encode_granule(units, [None], [NAN], [INF], [None]), 90
        ),
        make_archive_row(object_key(0, make_granule_name(-20)), make_payload(-20), 100),
        make_archive_row(
            object_key(0, "re-upload (vérifié) 100%+.nc"), make_payload(5), 100
        ),
        make_archive_row(
            object_key(0, make_granule_name(0).replace("s2025001", "s2025366")),
            valid_payload,
        ),
        make_archive_row(object_key(0, product="OFD-L2-QKLK"), make_payload(9)),
        make_archive_row(object_key(7200), valid_payload[:-9], 7300),
        make_archive_row(object_key(7220), b"", 7300),
        make_archive_row(object_key(7240), b"<html>Slow down</html>", 7300),
        make_archive_row(
            object_key(7260), encode_granule("ticks", [1.0], [1.0], [1.0], [1.0]), 7300
        ),
        make_archive_row(
            object_key(7280), encode_granule(units, [1.0], [], [1.0], [1.0]), 7400
        ),
        make_archive_row(
            object_key(7300), encode_granule(units, [1.0], [1.0], [1.0]), 7400
        ),
        make_archive_row(object_key(7320), make_payload(7320), 7400),
        make_archive_row(
            object_key(90_000, make_granule_name(90_000, "P2")),
            make_payload(90_000),
            93_600,
        ),
        make_archive_row(
            object_key(-7200, make_granule_name(-7200, "P2")),
            make_payload(-7200),
            97_000,
        ),
        make_archive_row(f"{PRODUCT}/2025/001/00/deeper/a.nc", valid_payload),
        make_archive_row(f"{PRODUCT}/2025/001/00/a.NC", valid_payload),
        make_archive_row(f"{PRODUCT}/2025/001/00/a.nc\n", valid_payload),
        make_archive_row(f"{PRODUCT}/2025/366/00/a.nc", valid_payload),
        make_archive_row(f"{PRODUCT}/2025/001/24/a.nc", valid_payload),
        make_archive_row(f"mirror/{PRODUCT}/2025/001/00/a.nc", valid_payload),
        make_archive_row("a.nc", None),
    ]


def _make_edge_case_granules() -> list[tuple]:
    def make_granule_row(
        name: str, published: float, offsets: list | None, units: str | None = ""
    ) -> tuple:
        units = f"seconds since {MIDNIGHT}" if units == "" else units
        values = [published / 1000 + index for index in range(len(offsets or ()))]
        return name, at(published), units, offsets, values, values, values

    microsecond_units = f"microseconds since {MIDNIGHT}.5"
    edge_values = [None, NAN, INF, 2.0]
    return [
        *[make_granule_row(make_granule_name(0), -100, [1.0, 2.0, 3.0])] * 3,
        make_granule_row(make_granule_name(0, created=99), 100, [1.0]),
        make_granule_row(make_granule_name(20, created=99), -100, []),
        make_granule_row(make_granule_name(20), 100, [1.0, 2.0]),
        make_granule_row(make_granule_name(40), -100, [1.0]),
        make_granule_row(make_granule_name(40, created=99), 100, None),
        make_granule_row(make_granule_name(200_000), -100, [1.0, 2.0]),
        make_granule_row(make_granule_name(200_000, created=99), 90_000, []),
        make_granule_row(
            "by hand.nc",
            -5,
            [0.5, 1.5, 2.5, -0.5, -1.5, 1e18, -1e17, 1e300],
            microsecond_units,
        ),
        make_granule_row("by hand 2.nc", 5, [-0.25, 1.5], f"days since {MIDNIGHT}"),
        (
            "masked.nc",
            at(1),
            microsecond_units,
            edge_values,
            edge_values[::-1],
            edge_values,
            [1e-15] * 4,
        ),
        ("uneven.nc", at(1), None, [1.0], [], [1.0], [1.0]),
        make_granule_row("no units.nc", 1, [1.0], None),
        make_granule_row("upper case.nc", 1, [1.0], f"Seconds since {MIDNIGHT}"),
        make_granule_row("line break.nc", 1, [1.0], f"seconds since {MIDNIGHT}\n"),
        make_granule_row("unreal.nc", 1, [], "seconds since 2025-02-29 00:00:00"),
    ]


def _make_edge_case_landing_files() -> list[tuple]:
    lines = [
        "2025-01-01 00:00:01.5,-12",
        "",
        "2025-01-01 00:00:01.500000,+4.1E-15",
        "2025-01-01 00:00:00.000001,",
        ",3.5",
        ",",
        " ",
        "ts_date,lat",
        "2025-02-30 00:00:00,1",
        "2025-01-01 24:00:00,1",
        "2025-01-01T00:00:00,1",
        "2025-01-01 00:00:00.1234567,1",
        "2025-01-01 00:00:02,NaN",
        "2025-01-01 00:00:02, 1",
        "2025-01-01 00:00:02,1d",
        "2025-01-01 00:00:02,٣",
        "2025-01-01 00:00:02,1,2",
        *["2025-01-01 00:00:03,7"] * 5,
    ]
    files = []
    for suffix, measure in (("lat", "lat"), ("lon", "lon"), ("ene", "energy")):
        header = f"ts_date,{measure}"
        files += [
            (f"a.{suffix}.csv", at(-1), "\r\n".join([header, *lines, ""])),
            (
                f"_b é+%2B*:.{suffix}.csv",
                at(0),
                f"{header}\n1999-12-31 23:59:59,1\n{at(9)},2\r",
            ),
            (f"undotted{suffix}.csv", at(5), f"{header}\n{at(4)},4"),
            (f"header only.{suffix}.csv", at(5), header),
            (f"empty.{suffix}.csv", at(5), ""),
            (f"late header.{suffix}.csv", at(5), f"\n{header}\n{at(4)},4\n"),
            (f"wrong.{suffix}.csv", at(-5), f"ts_date,height\n{at(4)},4\n"),
            (f"a.{suffix}.CSV", at(5), f"{header}\n{at(4)},4\n"),
            (f"a.{suffix}.csv.tmp", at(5), ""),
        ]
    return files


def _make_edge_case_requests() -> list[tuple]:
    previous_day = date(2024, 12, 31)
    day = date(2025, 1, 1)
    return [
        (1, PRODUCT, previous_day, day, [23, 0, 0, 2, 24, -1, None]),
        (2, PRODUCT, day, day, [0, 13]),
        (3, PRODUCT.lower(), day, day, [0]),
        (4, f"mirror/{PRODUCT}", day, day, [0]),
        (5, PRODUCT, day, previous_day, [0]),
        (6, PRODUCT, None, day, [0]),
        (7, PRODUCT, day, day, None),
        (8, PRODUCT, day, day, []),
    ]


def _make_edge_case_centres() -> list[tuple]:
    first = [
        (3, -50.0, 0.0),
        (5, 10.0, 10.0),
        (4, 10.0, 10.0),
        (8, NAN, 0.0),
        (9, 170.0, -20.0),
    ]
    second = [(0, 0.0, 0.0), (1, 900.0, 900.0), (2, -60.0, 5.0)]
    return [
        (init_id, *centre)
        for init_id, centres in ((2, first), (6, second), (7, first))
        for centre in centres
    ]


def _awkward_series() -> dict[str, list[tuple]]:
    rng = np.random.default_rng(5)
    storm_centres = np.array([(-60.0, 5.0), (12.0, 8.0), (179.0, -25.0)])
    flashes = []
    files = ((-3600, 150, "P1"), (0, 90, "P1"), (3600, 40, "P2"), (86_400, 5, "P2"))
    for start, count, platform in files:
        coordinates = storm_centres[rng.integers(3, size=count)] + rng.normal(
            size=(count, 2)
        )
        for index, (lon, lat) in enumerate(coordinates.tolist()):
            timestamp = at(start + rng.uniform(-3, 20))
            energy = rng.uniform(1e-15, 1e-12)
            flashes.append(
                (timestamp, lon, lat, energy, make_granule_name(start, platform), index)
            )
    same_ts_flashes = [
        (at(50), float(index % 3), 1.0, 5e-12, "stuck.nc", index) for index in range(25)
    ]
    flashes += same_ts_flashes + [same_ts_flashes[0]] * 30 + flashes[:7]
    flashes += [
        (None, 1.0, 1.0, 1e-15, make_granule_name(0, "P3"), 0),
        (at(60), None, NAN, NAN, "Z.nc", 10),
        (at(60), 5.0, 5.0, 1e-15, "a.nc", 2),
        (at(61), INF, -INF, INF, "", 0),
        (at(62), -0.5, 90.0, None, "é.nc", 0),
        (at(63), 180.0, 95.0, 0.0, "é.nc", 1),
        (at(18_000), 3.0, 3.0, 1e-15, "same place.nc", 0),
        (at(18_001), 3.0, 3.0, 1e-15, "same place.nc", 1),
        (at(171_000), 1.0, 1.0, 1e-15, make_granule_name(171_000, "P4"), 0),
        (at(174_601), -70.0, 1.0, 1e-15, make_granule_name(171_000, "P4"), 1),
    ]
    return {
        f"{measure}_series": [
            (flash[0], flash[1 + measure_index], *flash[4:])
            for index, flash in enumerate(flashes)
            if index > 280 or index % 23 != measure_index
        ]
        for measure_index, measure in enumerate(MEASURES)
    }
