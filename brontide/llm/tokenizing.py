"""Encode whole documents with a ``tokenizers`` file, tokenizing each distinct word only once."""

import json
import os
import re
import string
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from brontide.llm.batches import WHITE_SPACE, Texts, to_string_array, take_segments
from brontide.llm.word_numbers import WordIdTable, extract_words

# About 80 MB. The cache is cleared when it fills up.
CACHED_WORDS = 2_000_000

# A tokenizer with these preprocessing steps ignores case and whitespace, and always splits where
# punctuation follows a letter. Its input can therefore be encoded word by word.
_PER_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# For words matching this pattern, the steps above reduce to the byte-to-Unicode mapping.
_PLAIN_WORD = "^[a-zß-öø-ÿ]+$"
# Byte-level vocabularies map unprintable bytes to code points starting at 256.
_UNPRINTABLE = [
    code for code in range(256) if code == 32 or not chr(code).isprintable()
]
_BYTE_TO_UNICODE = np.arange(256, dtype="<u2")
_BYTE_TO_UNICODE[_UNPRINTABLE] = 256 + np.arange(len(_UNPRINTABLE))


def tokenizer_file(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encodes text to the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``."""

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.vocabulary_size = self.tokenizer.get_vocab_size()
        self.id_type = np.dtype("<u2" if self.vocabulary_size <= 2**16 else "<u4")

        config = json.loads(definition)
        steps = [
            *(config["normalizer"] or {}).get("normalizers", []),
            *(config["pre_tokenizer"] or {}).get("pretokenizers", []),
        ]
        added_tokens = config["added_tokens"]
        self._word_by_word = steps == _PER_WORD_NORMALIZERS
        self._word_by_word &= not any(token["normalized"] for token in added_tokens)
        self._added_tokens = "|".join(
            re.escape(token["content"]) for token in added_tokens
        )
        self._forget_words(0)

    def encode(self, strings: pa.Array) -> pa.Array:
        """Return each text's token ids packed as :attr:`id_type` bytes. Nulls encode as empty."""
        strings = strings.fill_null("")
        if not self._word_by_word:
            return self._encode_whole(strings)
        texts = Texts.of(strings).lower()
        is_letter = texts.marks(string.ascii_letters.encode())
        is_punct = texts.marks(string.punctuation.encode())
        starts, ends = texts.runs(
            ~texts.marks(WHITE_SPACE), cuts=is_letter[:-1] & is_punct[1:]
        )
        ids, bounds = self._encode_words(texts.data, starts, ends - starts)
        encoded = to_string_array(
            ids, bounds[np.searchsorted(starts, texts.bounds)] * ids.itemsize
        )
        if self._added_tokens:
            has_added_token = pc.match_substring_regex(
                strings, self._added_tokens, ignore_case=True
            )
            if has_added_token.true_count:
                reencoded = self._encode_whole(strings.filter(has_added_token))
                return pc.replace_with_mask(encoded, has_added_token, reencoded)
        return encoded

    def _forget_words(self, capacity: int) -> None:
        self._words = WordIdTable(capacity)
        self._ids, self._bounds = np.empty(0, self.id_type), np.zeros(
            capacity + 1, np.int64
        )

    def _encode_words(
        self, data: bytes, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and per-word bounds for the given spans of ``data``."""
        if self._words.size + len(starts) > self._words.capacity:
            self._forget_words(max(CACHED_WORDS, len(starts)))
        n_cached = self._words.size
        word_ids = self._words.number(data, starts, lengths)
        misses = np.flatnonzero(word_ids >= n_cached)
        new_idx = np.empty(self._words.size - n_cached, np.intp)
        new_idx[word_ids[misses] - n_cached] = misses
        self._remember(n_cached, extract_words(data, starts[new_idx], lengths[new_idx]))
        return take_segments(self._ids, self._bounds, word_ids)

    def _remember(self, n_cached: int, words: pa.Array) -> None:
        """Encode new ``words`` and cache their token ids after the first ``n_cached`` entries."""
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        parts = self._encode_plain(words.filter(is_plain)), self._encode_whole(
            words.filter(~is_plain)
        )
        order = (
            np.where(
                is_plain, np.cumsum(is_plain), is_plain.sum() + np.cumsum(~is_plain)
            )
            - 1
        )
        encoded = Texts.of(pa.concat_arrays(parts).take(order))
        ids = np.frombuffer(encoded.data, self.id_type)
        start = self._bounds[n_cached]
        end = start + len(ids)
        if end > len(self._ids):
            self._ids = np.pad(self._ids, (0, end))
        self._ids[start:end] = ids
        self._bounds[n_cached : n_cached + len(words) + 1] = (
            start + encoded.bounds // ids.itemsize
        )

    def _encode_plain(self, words: pa.Array) -> pa.Array:
        texts = Texts.of(words)
        tokenize = self.tokenizer.model.tokenize
        byte_level_text = (
            _BYTE_TO_UNICODE[np.frombuffer(texts.data, np.uint8)]
            .tobytes()
            .decode("utf-16-le")
        )
        ids, bounds = [], [0]
        for start, end in pairwise(texts.bounds.tolist()):
            ids += [token.id for token in tokenize(byte_level_text[start:end])]
            bounds.append(len(ids))
        return self._as_bytes(ids, bounds)

    def _encode_whole(self, strings: pa.Array) -> pa.Array:
        ids, bounds = [], [0]
        for text in strings.to_pylist():
            ids += self.tokenizer.encode(text, add_special_tokens=False).ids
            bounds.append(len(ids))
        return self._as_bytes(ids, bounds)

    def _as_bytes(self, ids: list[int], bounds: list[int]) -> pa.Array:
        return to_string_array(
            np.array(ids, self.id_type), np.array(bounds) * self.id_type.itemsize
        )
