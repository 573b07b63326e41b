"""Decode the bytes of a granule file into its flash arrays.

Classic netCDF is read with NumPy alone. netCDF-4 (HDF5) needs the optional ``netCDF4`` package.
"""

import math
import struct
from collections.abc import Callable
from io import BytesIO
from typing import NamedTuple

import numpy as np

from brontide.schemas import FLASH_VARIABLES, TIME_VARIABLE

# File signatures, list tags and type codes from the netCDF format specification.
_CLASSIC_MAGIC = b"CDF\x01"
_HDF5_MAGIC = b"\x89HDF\r\n\x1a\n"
_DIMENSIONS, _VARIABLES, _ATTRIBUTES = 10, 11, 12
_STRUCT_FORMATS = {1: ">b", 2: ">c", 3: ">h", 4: ">i", 5: ">f", 6: ">d"}
_NC_CHAR = 2

_NUMERIC_TYPES = (int, float)
_TYPE_SIZES = {
    nc_type: struct.calcsize(fmt) for nc_type, fmt in _STRUCT_FORMATS.items()
}


class CorruptGranuleError(ValueError):
    """Raised when a payload cannot be decoded as a granule."""


class Variable(NamedTuple):
    """An unpacked array. ``masked`` marks fill values, which are distinct from stored NaNs."""

    values: np.ndarray
    masked: np.ndarray


def read_granule(payload: bytes) -> tuple[str | None, list[Variable]]:
    """Return the time units and the flash variables, in ``FLASH_VARIABLES`` order."""
    if payload.startswith(_CLASSIC_MAGIC):
        units, variables = _read_classic(payload)
    elif payload.startswith(_HDF5_MAGIC):
        units, variables = _read_hdf5(payload)
    else:
        raise CorruptGranuleError("not a netCDF file")
    return (units if isinstance(units, str) else None), variables


class _HeaderReader:
    """A sequential reader for the header of a classic netCDF file."""

    def __init__(self, payload: bytes):
        self.read = BytesIO(payload).read
        self.read(len(_CLASSIC_MAGIC))

    def integer(self) -> int:
        return struct.unpack(">I", self.read(4))[0]

    def name(self) -> str:
        (size,) = struct.unpack(">I", self.read(4))
        return self.read(size + -size % 4)[:size].decode("latin-1")

    def named_list(self, expected_tag: int, read_entry: Callable) -> list[tuple]:
        tag, count = struct.unpack(">2I", self.read(8))
        if tag != expected_tag and (tag or count):
            raise CorruptGranuleError("malformed header")
        return [(self.name(), read_entry()) for _ in range(count)]

    def attribute(self) -> str | float | None:
        nc_type, count = struct.unpack(">2I", self.read(8))
        size = count * _TYPE_SIZES[nc_type]
        raw = self.read(size + -size % 4)
        if nc_type == _NC_CHAR:
            return raw[:size].decode(errors="replace")
        return struct.unpack_from(_STRUCT_FORMATS[nc_type], raw)[0] if count else None

    def variable(self) -> tuple[list[int], dict, int, int]:
        dimensions = [self.integer() for _ in range(self.integer())]
        attributes = dict(self.named_list(_ATTRIBUTES, self.attribute))
        nc_type, _padded_size, offset = struct.unpack(">3I", self.read(12))
        return dimensions, attributes, nc_type, offset


def _read_classic(payload: bytes) -> tuple[object, list[Variable]]:
    header = _HeaderReader(payload)
    try:
        num_records = header.integer()
        dim_lengths = [
            length for _, length in header.named_list(_DIMENSIONS, header.integer)
        ]
        header.named_list(_ATTRIBUTES, header.attribute)
        variable_metadata = dict(header.named_list(_VARIABLES, header.variable))
    except (struct.error, KeyError) as error:
        raise CorruptGranuleError("malformed header") from error
    if num_records:
        raise CorruptGranuleError("unexpected record data")

    variables = []
    for name in FLASH_VARIABLES:
        if name not in variable_metadata:
            raise CorruptGranuleError(f"{name} is missing")
        dimensions, attributes, nc_type, offset = variable_metadata[name]
        is_vector = len(dimensions) == 1 and dimensions[0] < len(dim_lengths)
        if not is_vector or nc_type not in _STRUCT_FORMATS or nc_type == _NC_CHAR:
            raise CorruptGranuleError(f"{name} is not a numeric vector")
        size = dim_lengths[dimensions[0]] * _TYPE_SIZES[nc_type]
        data = payload[offset : offset + size]
        if len(data) < size:
            raise CorruptGranuleError(f"{name} is cut short")
        variables.append(
            _unpack_variable(np.frombuffer(data, _STRUCT_FORMATS[nc_type]), attributes)
        )
    return variable_metadata[TIME_VARIABLE][1].get("units"), variables


def _read_hdf5(payload: bytes) -> tuple[object, list[Variable]]:
    try:
        from netCDF4 import Dataset
    except ImportError as error:
        # A missing dependency must fail the job rather than be reported as a corrupt file.
        raise ImportError(
            "HDF5 files need the netCDF4 package on the executors"
        ) from error
    try:
        with Dataset("granule", memory=payload) as dataset:
            dataset.set_auto_maskandscale(False)
            nc_variables = [dataset[name] for name in FLASH_VARIABLES]
            attributes = [
                {
                    key: np.asarray(variable.getncattr(key)).tolist()
                    for key in variable.ncattrs()
                }
                for variable in nc_variables
            ]
            arrays = [np.ravel(variable[:]) for variable in nc_variables]
    except (OSError, RuntimeError, LookupError) as error:
        raise CorruptGranuleError(f"unreadable HDF5 file: {error}") from error
    return attributes[0].get("units"), list(map(_unpack_variable, arrays, attributes))


def _unpack_variable(stored: np.ndarray, attributes: dict) -> Variable:
    """Apply the fill value, signedness, scale and offset that a variable declares."""
    fill = attributes.get("_FillValue")
    scale = attributes.get("scale_factor", 1)
    offset = attributes.get("add_offset", 0)
    if not (isinstance(scale, _NUMERIC_TYPES) and isinstance(offset, _NUMERIC_TYPES)):
        raise CorruptGranuleError("scale or offset is not a number")

    values = stored.astype(np.float64)
    if stored.dtype.kind == "i" and attributes.get("_Unsigned") == "true":
        modulus = 256**stored.itemsize
        values %= modulus
        fill = (
            fill + modulus
            if isinstance(fill, int) and -modulus // 2 <= fill < 0
            else fill
        )
    if not isinstance(fill, _NUMERIC_TYPES):
        masked = np.zeros(len(values), bool)
    else:
        masked = np.isnan(values) if math.isnan(fill) else values == fill
    return Variable(values * scale + offset, masked)
