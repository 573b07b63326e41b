"""Reading granule files. All payloads, the damaged ones included, are made up for the tests."""

import math
import sys
from unittest.mock import MagicMock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from brontide.schemas import TIME_VARIABLE
from brontide.sources.netcdf import CorruptGranuleError, read_granule
from tests.support.netcdf_files import (
    FLOAT32,
    FLOAT64,
    INT16,
    INT32,
    encode,
    encode_granule,
)

TIME_UNITS = "seconds since 2025-01-01 00:00:00"
HDF5_STUB = b"\x89HDF\r\n\x1a\n" + bytes(64)
PACKING_ATTRIBUTES = {
    "scale_factor": (FLOAT32, 0.5),
    "add_offset": (FLOAT64, -5.0),
    "_FillValue": (INT16, -1),
}
PACKED_GRANULE = encode(
    {
        "flash_id": (INT32, [7, 8, 9], {}),
        "flash_energy": (INT16, [-2, -1, 4], PACKING_ATTRIBUTES),
        "flash_lon": (
            FLOAT32,
            [0.25, math.nan, -999.0],
            {"_FillValue": (FLOAT32, -999.0)},
        ),
        "flash_lat": (
            FLOAT64,
            [1.5, math.nan, 3.5],
            {"_FillValue": (FLOAT64, math.nan)},
        ),
        TIME_VARIABLE: (
            INT16,
            [-2, -1, 4],
            PACKING_ATTRIBUTES | {"_Unsigned": "true", "units": TIME_UNITS},
        ),
    }
)


def read_unpacked_values(payload: bytes) -> list[list[str]]:
    return [
        ["fill" if masked else str(value) for value, masked in zip(*variable)]
        for variable in read_granule(payload)[1]
    ]


def test_packing_attributes_apply_per_variable():
    assert read_granule(PACKED_GRANULE)[0] == TIME_UNITS
    assert read_unpacked_values(PACKED_GRANULE) == [
        ["32762.0", "fill", "-3.0"],
        ["1.5", "fill", "3.5"],
        ["0.25", "nan", "fill"],
        ["-6.0", "fill", "-3.0"],
    ]


def test_empty_granule_returns_four_empty_arrays():
    assert read_unpacked_values(encode_granule(TIME_UNITS, [], [], [], [])) == [[]] * 4


def test_truncation_before_trailing_padding_raises_corrupt_granule_error():
    for length in range(len(PACKED_GRANULE) - 2):
        with pytest.raises(CorruptGranuleError):
            read_granule(PACKED_GRANULE[:length])
    assert read_unpacked_values(PACKED_GRANULE[:-2]) == read_unpacked_values(
        PACKED_GRANULE
    )


def test_missing_variable_error_includes_variable_name():
    with pytest.raises(CorruptGranuleError, match="flash_energy"):
        read_granule(encode_granule(TIME_UNITS, [1.0], [1.0], [1.0]))


@settings(deadline=None, database=None, max_examples=1000)
@given(
    st.dictionaries(
        st.integers(0, len(PACKED_GRANULE) - 1), st.integers(0, 255), max_size=3
    )
)
def test_corrupted_bytes_raise_only_corrupt_granule_error(mutations):
    corrupted = bytes(
        mutations.get(offset, byte) for offset, byte in enumerate(PACKED_GRANULE)
    )
    try:
        assert len(read_granule(corrupted)[1]) == 4
    except CorruptGranuleError as error:
        assert str(error)


def test_hdf5_unpacking_matches_classic_format(monkeypatch):
    # Mock the optional netCDF4 package so that every variable returns the same packed values.
    attributes = {"units": TIME_UNITS, "_Unsigned": "true", "_FillValue": np.int16(-1)}
    attributes |= {"scale_factor": np.float32(0.5), "add_offset": np.float32(-5)}
    mock_variable = MagicMock(ncattrs=attributes.keys, getncattr=attributes.get)
    mock_variable.__getitem__.return_value = np.array([-2, -1, 4], np.int16)
    mock_netcdf4 = MagicMock()
    mock_netcdf4.Dataset().__enter__().__getitem__.return_value = mock_variable
    monkeypatch.setitem(sys.modules, "netCDF4", mock_netcdf4)
    assert read_granule(HDF5_STUB)[0] == TIME_UNITS
    assert read_unpacked_values(HDF5_STUB) == [["32762.0", "fill", "-3.0"]] * 4


def test_hdf5_without_netcdf4_reports_missing_dependency(monkeypatch):
    monkeypatch.setitem(sys.modules, "netCDF4", None)
    with pytest.raises(ImportError, match="netCDF4"):
        read_granule(HDF5_STUB)
