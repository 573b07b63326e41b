"""Cluster centres and nearest-centre assignment."""

import math
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array_min,
    array_position,
    col,
    expr,
    get,
    posexplode,
    sqrt,
    when,
)

from brontide.functions.geometry import has_position
from brontide.functions.values import nested_literal

# Centres are embedded as literals in the query plan, which has to stay small.
MAX_CENTRES = 10_000

# Distance expressions are unrolled for codegen up to this many centres; more use transform().
_UNROLLED_CENTRES = 32


@dataclass(frozen=True)
class Centres:
    """A k-means model: ``(lon, lat)`` centres with their cluster numbers in ascending order."""

    numbers: tuple[int, ...] = ()
    positions: tuple[tuple[float, float], ...] = ()

    @classmethod
    def numbered(cls, positions: Iterable[tuple[float, float]]) -> "Centres":
        """Create centres numbered from 0."""
        positions = tuple(map(tuple, positions))
        return cls(tuple(range(len(positions))), positions)

    @classmethod
    def from_table(cls, table: DataFrame) -> "Centres":
        """Load the finite centres from a table of ``cluster_no, lon, lat``."""
        return cls._from_rows(_collect_centres(table))

    @classmethod
    def by_restart(cls, table: DataFrame) -> dict[int, "Centres"]:
        """Load the finite centres from a table, grouped by ``restart_no``."""
        restart_rows = defaultdict(list)
        for row in _collect_centres(table):
            restart_rows[row.restart_no].append(row)
        return {
            restart: cls._from_rows(restart_rows[restart])
            for restart in sorted(restart_rows)
        }

    @classmethod
    def first_restart(cls, table: DataFrame) -> "Centres":
        """Load the finite centres of the lowest ``restart_no``."""
        return next(iter(cls.by_restart(table).values()), cls())

    @classmethod
    def _from_rows(cls, rows: Iterable[Row]) -> "Centres":
        finite_centres = sorted(
            (row.cluster_no, (row.lon, row.lat))
            for row in rows
            if all(
                value is not None and math.isfinite(value)
                for value in (row.lon, row.lat)
            )
        )
        return cls(*zip(*finite_centres))

    def __len__(self) -> int:
        return len(self.numbers)

    def lowest(self, count: int) -> "Centres":
        """Return the ``count`` centres with the lowest cluster numbers."""
        return Centres(self.numbers[:count], self.positions[:count])

    def number_at(self, index: Column) -> Column:
        """Return the cluster number at a zero-based index."""
        return get(nested_literal(list(self.numbers), "array<bigint>"), index)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the centres as a DataFrame of ``cluster_no, lon, lat``."""
        exploded = spark.range(0, 1, numPartitions=1).select(
            posexplode(self._literal())
        )
        return exploded.select(self.number_at(col("pos")).alias("cluster_no"), "col.*")

    def label(self, points: DataFrame) -> DataFrame:
        """Add the :func:`with_nearest_centre` columns and the nearest centre's ``cluster_no``."""
        labelled = with_nearest_centre(points, self._literal(), len(self))
        return labelled.withColumn("cluster_no", self.number_at(col("cluster")))

    def _literal(self) -> Column:
        positions = [{"lon": lon, "lat": lat} for lon, lat in self.positions]
        return nested_literal(positions, "array<struct<lon: double, lat: double>>")


def _collect_centres(table: DataFrame) -> list[Row]:
    rows = table.coalesce(1).take(MAX_CENTRES + 1)
    if len(rows) > MAX_CENTRES:
        raise ValueError(f"A table of centres may hold at most {MAX_CENTRES} rows.")
    return rows


def with_nearest_centre(points: DataFrame, centres: Column, most: int) -> DataFrame:
    """Assign each point to its nearest centre.

    ``centres`` is an array of up to ``most`` ``(lon, lat)`` structs. Adds the nearest centre's
    index as ``cluster`` (the lowest on ties), plus ``centre_lon``, ``centre_lat`` and ``distance``.
    All are null if the point has no finite position or there are no centres.
    """

    def squared_distance_sql(centre: str) -> str:
        dx, dy = (f"({axis} - {centre}.{axis})" for axis in ("lon", "lat"))
        return f"{dx} * {dx} + {dy} * {dy}"

    if 0 < most <= _UNROLLED_CENTRES:
        exprs = (
            squared_distance_sql(f"get(_centres, {index})") for index in range(most)
        )
        distances_sql = f"array({', '.join(exprs)})"
    else:
        distances_sql = (
            f"transform(_centres, centre -> {squared_distance_sql('centre')})"
        )
    cluster = (array_position("_distances", col("_least")) - 1).cast("int")
    centre = get("_centres", col("cluster"))
    return (
        points.withColumn("_centres", centres)
        .withColumn("_distances", expr(distances_sql))
        .withColumn("_least", when(has_position(), array_min("_distances")))
        .withColumn("cluster", cluster)
        .select(
            *points.columns,
            "cluster",
            centre["lon"].alias("centre_lon"),
            centre["lat"].alias("centre_lat"),
            sqrt("_least").alias("distance"),
        )
    )
