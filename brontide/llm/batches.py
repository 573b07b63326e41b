"""Apply vectorized NumPy and Arrow functions to a text column in size-bounded slices."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8

# Intermediate arrays can be up to 30 times the size of the input text.
SLICE_BYTES = 2 * 2**20

WHITE_SPACE = b" \t\n\v\f\r"
ASCII_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array],
    text: Column,
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF. It must return one result per input string."""

    def process_batch(strings: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(strings[row_slice])
                for row_slice in iter_slices(strings, slice_bytes)
            ]
        )

    # Mark as nondeterministic, or Spark evaluates it once for a filter and again for the result.
    text_udf = arrow_udf(process_batch, result_type).asNondeterministic()
    return text_udf(make_valid_utf8(text.cast("string")))


def iter_slices(strings: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices of about ``slice_bytes`` each, without splitting any string.

    Unused Arrow memory is released after each slice, as the worker would otherwise retain it.
    """
    for row_slice in split_by_weight(
        pc.binary_length(strings).fill_null(0).to_numpy(), slice_bytes
    ):
        yield row_slice
        pa.default_memory_pool().release_unused()


def split_by_weight(weights: np.ndarray, limit: int) -> list[slice]:
    """Return one or more slices, each with total weight under ``limit`` excluding its last item."""
    slice_ids = (np.cumsum(weights) - weights) // limit
    bounds = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(weights)]
    return [slice(start, end) for start, end in pairwise(bounds)]


@dataclass(frozen=True)
class Items:
    """Flattened items for a batch of texts; text ``i`` spans ``bounds[i]:bounds[i + 1]``."""

    values: pa.Array
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of items in each text."""
        return np.diff(self.bounds)

    def numbered(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the items, returning the distinct values and each item's index."""
        encoded = self.values.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()


@dataclass(frozen=True)
class Texts:
    """Concatenated bytes for a batch of texts; text ``i`` spans ``bounds[i]:bounds[i + 1]``."""

    data: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array) -> Self:
        """Build a batch from a string or binary array, treating nulls as empty."""
        filled = strings.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = filled.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(filled) + 1, 8 * filled.offset)
        return cls(
            bytes(memoryview(data or b"")[bounds[0] : bounds[-1]]), bounds - bounds[0]
        )

    def lower(self) -> Self:
        """Return a copy with ASCII letters lowercased."""
        return type(self)(self.data.lower(), self.bounds)

    def marks(self, byte_set: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that are in ``byte_set``."""
        lookup_table = bytes(code in byte_set for code in range(256))
        return np.frombuffer(self.data.translate(lookup_table), np.bool_)

    def runs(
        self, mask: np.ndarray, cuts: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of each run of true values in ``mask``.

        Runs are split at text boundaries and after any byte where ``cuts`` is true.
        """
        continues_run = np.zeros(len(mask) + 1, np.bool_)
        continues_run[1:-1] = mask[:-1] & mask[1:]
        if cuts is not None:
            continues_run[1:-1] &= ~cuts
        continues_run[self.bounds] = False
        return (
            np.flatnonzero(mask & ~continues_run[:-1]),
            np.flatnonzero(mask & ~continues_run[1:]) + 1,
        )

    def words(self, separators: bytes, cuts: np.ndarray | None = None) -> Items:
        """Split each text into words on ``separators``, which must be ASCII characters."""
        starts, ends = self.runs(~self.marks(separators), cuts)
        word_bytes = self.data.translate(None, separators)
        words = to_string_array(
            word_bytes, lengths_to_bounds(ends - starts), pa.large_string()
        )
        return Items(words, np.searchsorted(starts, self.bounds))


def to_string_array(
    data: bytes | np.ndarray, bounds: np.ndarray, data_type: pa.DataType | None = None
) -> pa.Array:
    """Build a zero-copy Arrow binary or string array from ``data``, with ``bounds`` as offsets."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(bounds, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(
        data_type or pa.large_binary(), len(bounds) - 1, buffers
    )


def to_list_array(values: pa.Array | np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow list array from ``values``, with ``bounds`` as offsets."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.Array:
    """Combine equal-length arrays into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def take_segments(
    values: np.ndarray, bounds: np.ndarray, segments: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Gather the selected segments, returning their concatenated values and new bounds."""
    starts = bounds.take(segments)
    lengths = bounds[1:].take(segments) - starts
    new_bounds = lengths_to_bounds(lengths)
    indices = np.repeat(starts - new_bounds[:-1], lengths)
    indices += np.arange(len(indices))
    return values.take(indices), new_bounds


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the first element in each run of equal values."""
    is_run_start = np.ones(len(values), np.bool_)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate index pairs."""
    packed = np.sort(left.astype(np.int64) << 32 | right)
    packed = packed[run_start_mask(packed)]
    return packed >> 32, packed & 0xFFFFFFFF


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each segment of ``values``. Empty segments sum to 0."""
    is_nonempty = bounds[:-1] < bounds[1:]
    nonempty_sums = np.add.reduceat(values, bounds[:-1][is_nonempty])
    sums = np.zeros(len(is_nonempty), nonempty_sums.dtype)
    sums[is_nonempty] = nonempty_sums
    return sums
