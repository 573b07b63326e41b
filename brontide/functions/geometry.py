"""Geometry expressions. Uses planar lon/lat degrees and does not wrap at the antimeridian."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    conv,
    floor,
    format_string,
    greatest,
    hypot,
    least,
    lit,
    shiftleft,
    struct,
    when,
)

from brontide.functions.values import is_finite

WGS84_SRID = 4326


def has_position() -> Column:
    """Return whether the row's ``lon`` and ``lat`` are both finite."""
    return is_finite("lon") & is_finite("lat")


def point_wkt(lon: Column, lat: Column) -> Column:
    """Format a WKT ``POINT (lon lat)`` with six decimal places, regardless of locale."""
    x, y = _format_decimal(lon), _format_decimal(lat)
    return concat(lit("POINT ("), x, lit(" "), y, lit(")"))


def _format_decimal(value: Column) -> Column:
    # format_string is several times slower than the cast, so use it only on decimal overflow.
    as_decimal = value.try_cast("decimal(18, 6)").cast("string")
    return coalesce(as_decimal, when(value.isNotNull(), format_string("%.6f", value)))


def point_box(lon: Column, lat: Column) -> Column:
    """Return a point's bounding box as a struct of ``west, east, south, north``."""
    return struct(
        lon.alias("west"), lon.alias("east"), lat.alias("south"), lat.alias("north")
    )


def box_size(box: Column) -> Column:
    """Return the length of a bounding box's longer side."""
    return greatest(box.east - box.west, box.north - box.south)


def min_box_distance(box_a: Column, box_b: Column) -> Column:
    """Return the minimum distance between two bounding boxes."""
    dx = greatest(box_a.west - box_b.east, box_b.west - box_a.east, lit(0.0))
    dy = greatest(box_a.south - box_b.north, box_b.south - box_a.north, lit(0.0))
    return hypot(dx, dy)


def max_box_distance(box_a: Column, box_b: Column) -> Column:
    """Return the maximum distance between two bounding boxes."""
    dx = greatest(box_a.east - box_b.west, box_b.east - box_a.west)
    dy = greatest(box_a.north - box_b.south, box_b.north - box_a.south)
    return hypot(dx, dy)


def z_order(lon: Column, lat: Column) -> Column:
    """Return a Z-order (Morton) key that clusters nearby points, down to a few centimetres."""
    return shiftleft(_spread_bits(lon), 1).bitwiseOR(_spread_bits(lat))


def _spread_bits(degrees: Column) -> Column:
    cell = floor((least(greatest(degrees, lit(-255.0)), lit(255.0)) + 256) * 2**22)
    # Parsing the binary digits as base 4 interleaves them with zero bits.
    return conv(F.bin(cell), 4, 10).cast("bigint")
