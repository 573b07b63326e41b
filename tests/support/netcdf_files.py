"""Encode classic netCDF granules and decode them with a simple reference implementation."""

import struct
from io import BytesIO

from brontide.schemas import FLASH_VARIABLES

TEXT = 2
INT16 = 3
INT32 = 4
FLOAT32 = 5
FLOAT64 = 6
_STRUCT_FORMATS = {TEXT: "c", INT16: "h", INT32: "i", FLOAT32: "f", FLOAT64: "d"}
_FILL_VALUE = -999.0


def _pad_bytes(raw: bytes) -> bytes:
    return raw + bytes(-len(raw) % 4)


def _encode_integers(*values: int) -> bytes:
    return struct.pack(f">{len(values)}i", *values)


def _encode_name(text: str) -> bytes:
    return _encode_integers(len(text)) + _pad_bytes(text.encode())


def _encode_attributes(attributes: dict) -> bytes:
    encoded = _encode_integers(12 if attributes else 0, len(attributes))
    for name, value in attributes.items():
        if isinstance(value, str):
            encoded += _encode_name(name) + _encode_integers(TEXT) + _encode_name(value)
        else:
            nc_type, number = value
            raw = struct.pack(f">{_STRUCT_FORMATS[nc_type]}", number)
            encoded += (
                _encode_name(name) + _encode_integers(nc_type, 1) + _pad_bytes(raw)
            )
    return encoded


def encode(variables: dict[str, tuple[int, list, dict]]) -> bytes:
    """Encode ``name: (type, stored values, attributes)`` as netCDF, one dimension per variable."""
    data = [
        _pad_bytes(struct.pack(f">{len(values)}{_STRUCT_FORMATS[nc_type]}", *values))
        for nc_type, values, _ in variables.values()
    ]

    def encode_header(offset: int) -> bytes:
        encoded = b"CDF\x01" + _encode_integers(0, 10, len(variables))
        for name, (_, values, _) in variables.items():
            encoded += _encode_name(f"{name}_count") + _encode_integers(len(values))
        encoded += _encode_attributes({"title": "test"}) + _encode_integers(
            11, len(variables)
        )
        for index, (name, (nc_type, _, attributes)) in enumerate(variables.items()):
            encoded += (
                _encode_name(name)
                + _encode_integers(1, index)
                + _encode_attributes(attributes)
            )
            encoded += _encode_integers(nc_type, len(data[index]), offset)
            offset += len(data[index])
        return encoded

    return encode_header(len(encode_header(0))) + b"".join(data)


def encode_granule(units: str, *arrays: list) -> bytes:
    """Encode offsets, latitudes, longitudes and energies, storing ``None`` as the fill value."""
    attributes = {"_FillValue": (FLOAT64, _FILL_VALUE), "units": units}
    return encode(
        {
            name: (
                FLOAT64,
                [_FILL_VALUE if value is None else value for value in values],
                attributes,
            )
            for name, values in zip(FLASH_VARIABLES, arrays)
        }
    )


def decode(payload: bytes) -> tuple[str, list[list]] | None:
    """Return the time units and the four unpacked arrays, or ``None`` if they cannot be read."""
    stream = BytesIO(payload)

    def read_values(nc_type: int, count: int) -> tuple:
        struct_format = f">{count}{_STRUCT_FORMATS[nc_type]}"
        values = struct.unpack(
            struct_format, stream.read(struct.calcsize(struct_format))
        )
        stream.read(-stream.tell() % 4)
        return values

    def read_integer() -> int:
        return read_values(INT32, 1)[0]

    def read_attribute(nc_type: int | None = None) -> object:
        nc_type = nc_type or read_integer()
        values = read_values(nc_type, read_integer())
        return b"".join(values).decode() if nc_type == TEXT else values[0]

    def read_entries(read_entry) -> dict:
        return {
            read_attribute(TEXT): read_entry() for _ in range(read_values(INT32, 2)[1])
        }

    def unpack(value: float, nc_type: int, attributes: dict) -> float | None:
        if value == attributes.get("_FillValue"):
            return None
        if attributes.get("_Unsigned") == "true" and nc_type in (INT16, INT32):
            value %= 2**16 if nc_type == INT16 else 2**32
        return value * attributes.get("scale_factor", 1.0) + attributes.get(
            "add_offset", 0.0
        )

    try:
        if stream.read(8) != b"CDF\x01" + bytes(4):
            return None
        dimension_lengths = list(read_entries(read_integer).values())
        read_entries(read_attribute)
        variables = read_entries(
            lambda: (
                read_values(INT32, read_integer()),
                read_entries(read_attribute),
                read_values(INT32, 3),
            )
        )
        arrays = []
        for name in FLASH_VARIABLES:
            (dimension,), attributes, (nc_type, _, offset) = variables[name]
            stream.seek(offset)
            packed_values = read_values(nc_type, dimension_lengths[dimension])
            arrays.append(
                [unpack(value, nc_type, attributes) for value in packed_values]
            )
        return variables[FLASH_VARIABLES[0]][1]["units"], arrays
    except (struct.error, KeyError):
        return None
