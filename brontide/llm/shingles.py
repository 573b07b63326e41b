"""Convert texts into sets of hashed word shingles."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from brontide.llm.batches import (
    WHITE_SPACE,
    Texts,
    lengths_to_bounds,
    run_start_mask,
    to_list_array,
    apply_text_udf,
    concat_ranges,
    segment_sums,
    to_struct_array,
)

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST, _SECOND = np.uint64(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB]
)


def shingle_set(text: Column, width: int) -> Column:
    """Return the distinct ``width``-word shingles of a text as 64-bit hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text with at least one but
    fewer than ``width`` words produces a single shingle.
    """
    return apply_text_udf(
        lambda strings: to_list_array(*_shingle_sets(strings, width)),
        text,
        "array<bigint>",
    )


def shingle_sketch(text: Column, width: int, sample_fraction: float) -> Column:
    """Return the ``size``, 128-bit ``fingerprint`` and a ``sample`` of a text's shingle set.

    Sampling depends only on the shingle hash, so it is consistent across texts.
    """

    def sketch_batch(strings: pa.Array) -> pa.Array:
        shingles, bounds = _shingle_sets(strings, width)
        unsigned = shingles.view(np.uint64)
        halves = [
            segment_sums(half, bounds) for half in (unsigned, _mix(unsigned + _GOLDEN))
        ]
        fingerprints = [row.tobytes() for row in np.column_stack(halves)]
        sample_idx = np.flatnonzero(
            unsigned >> np.uint64(32) < round(sample_fraction * 2**32)
        )
        return to_struct_array(
            size=np.diff(bounds),
            fingerprint=pa.array(fingerprints, pa.binary()),
            sample=to_list_array(
                shingles[sample_idx], np.searchsorted(sample_idx, bounds)
            ),
        )

    return apply_text_udf(
        sketch_batch,
        text,
        "struct<size:bigint,fingerprint:binary,sample:array<bigint>>",
    )


def _shingle_sets(strings: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    word_hashes, word_bounds = _word_hashes(Texts.of(strings).lower())
    n_words = np.diff(word_bounds)
    # Zero-pad each text so that a short text fills one shingle without overlapping the next text.
    padded = np.insert(word_hashes, np.repeat(word_bounds[1:], width - 1), 0)
    rolling_hashes = padded.copy()
    for offset in range(1, width):
        rolling_hashes *= _GOLDEN
        rolling_hashes[:-offset] += padded[offset:]
    counts = np.maximum(n_words - width + 1, n_words > 0)
    starts = word_bounds[:-1] + (width - 1) * np.arange(len(counts))
    shingles = _mix(rolling_hashes[concat_ranges(starts, counts)]).view(np.int64)
    bounds = lengths_to_bounds(counts)
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        shingles[start:end].sort()
    is_first = run_start_mask(shingles)
    is_first[bounds[:-1][counts > 0]] = True
    return shingles[is_first], lengths_to_bounds(segment_sums(is_first, bounds))


def _word_hashes(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hash all words in one vectorized pass over 8-byte blocks."""
    starts, ends = texts.runs(~texts.marks(WHITE_SPACE))
    n_blocks = (ends - starts + 7) >> 3
    block_bounds = lengths_to_bounds(n_blocks)
    offsets = np.repeat(starts - 8 * block_bounds[:-1], n_blocks) + 8 * np.arange(
        block_bounds[-1]
    )
    remaining = (np.repeat(ends, n_blocks) - offsets).astype(np.uint64)
    blocks = np.ndarray(len(texts.data), "<u8", texts.data + bytes(8), strides=(1,))[
        offsets
    ]
    blocks <<= 64 - 8 * np.minimum(remaining, 8)
    hashes = segment_sums(_mix(_mix(blocks) + remaining * _GOLDEN), block_bounds)
    return hashes, np.searchsorted(starts, texts.bounds)


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(30)) * _FIRST
    values = (values ^ values >> np.uint64(27)) * _SECOND
    return values ^ values >> np.uint64(31)
