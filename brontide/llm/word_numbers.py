"""Assign IDs to distinct words across batches, so that each word is processed only once."""

from hashlib import blake2b

import numpy as np
import pyarrow as pa

from brontide.llm.batches import lengths_to_bounds, to_string_array, concat_ranges

# Words of up to this many bytes are used directly as keys, padded with 0xFF (invalid in UTF-8).
# Longer words are keyed by 0xFF followed by a cryptographic digest.
_KEY_BYTES = 16
_PADDING_MASKS = np.triu(np.full((_KEY_BYTES + 1, _KEY_BYTES), 0xFF, np.uint8)).view(
    np.uint64
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def extract_words(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Extract the strings at the given byte ranges of ``data``."""
    word_bytes = np.frombuffer(data, np.uint8)[concat_ranges(starts, lengths)]
    return to_string_array(word_bytes, lengths_to_bounds(lengths), pa.large_string())


class WordIdTable:
    """A fixed-size hash table mapping up to ``capacity`` distinct words to sequential IDs from 0."""

    def __init__(self, capacity: int) -> None:
        self.size, self.capacity = 0, capacity
        self._bits = (2 * capacity).bit_length()
        self._slots = np.full(2**self._bits, -1, np.int32)
        self._keys = np.empty((capacity, 2), np.uint64)

    def number(
        self, data: bytes, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the word ID for each byte range of ``data``. Unseen words get the next IDs."""
        windows = np.ndarray(
            len(data), f"V{_KEY_BYTES}", data + bytes(_KEY_BYTES), strides=1
        )
        keys = windows[starts].view(np.uint64).reshape(-1, 2)
        keys |= _PADDING_MASKS.take(lengths, axis=0, mode="clip")
        long_indices = np.flatnonzero(lengths > _KEY_BYTES)
        keys[long_indices] = _digest_keys(
            extract_words(data, starts[long_indices], lengths[long_indices])
        )
        return self._number_keys(keys)

    def _number_keys(self, keys: np.ndarray) -> np.ndarray:
        """Look up or insert each key using linear probing, and return the IDs."""
        hashes = keys[:, 0] * _HASH_MULTIPLIER
        hashes = (hashes ^ hashes >> 32 ^ keys[:, 1]) * _HASH_MULTIPLIER
        slots = (hashes >> 64 - self._bits).view(np.int64)
        word_ids = np.empty(len(keys), np.intp)
        pending = np.arange(len(keys))
        while len(pending):
            stored_ids = self._slots.take(slots)
            empty_indices = np.flatnonzero(stored_ids < 0)
            new_slots, first_indices = np.unique(
                slots[empty_indices], return_index=True
            )
            new_ids, self.size = self.size + np.arange(len(new_slots)), self.size + len(
                new_slots
            )
            self._slots[new_slots], self._keys[new_ids] = (
                new_ids,
                keys[empty_indices[first_indices]],
            )
            stored_ids[empty_indices] = self._slots[slots[empty_indices]]
            word_ids[pending] = stored_ids
            mismatches = self._keys.take(stored_ids, axis=0) != keys
            collisions = np.flatnonzero(mismatches[:, 0] | mismatches[:, 1])
            pending = pending[collisions]
            keys = keys.take(collisions, axis=0)
            slots = (slots[collisions] + 1) % len(self._slots)
        return word_ids


def _digest_keys(words: pa.Array) -> np.ndarray:
    encoded = words.cast(pa.large_binary()).dictionary_encode()
    keys = b"".join(
        b"\xff" + blake2b(word, digest_size=_KEY_BYTES - 1).digest()
        for word in encoded.dictionary.to_pylist()
    )
    return np.frombuffer(keys, np.uint64).reshape(-1, 2)[encoded.indices.to_numpy()]
