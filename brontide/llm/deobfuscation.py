"""Deobfuscate leetspeak, spaced-out words and repeated letters by noisy-channel decoding.

Obfuscation is modelled as a channel that replaces letters with look-alikes, inserts separators and
repeats letters. Each suspicious span is expanded into a lattice of candidate decodings. The Viterbi
algorithm finds the most likely path under the channel model and a character language model of the
corpus. That path may leave the span unchanged.
"""

import re
import string
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from brontide.llm.batches import (
    WHITE_SPACE,
    Texts,
    lengths_to_bounds,
    to_string_array,
    apply_text_udf,
    concat_ranges,
    iter_slices,
)

# Candidate Latin letters for each leetspeak glyph and Cyrillic homoglyph.
LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "tl",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "il",
    "|": "il",
    "+": "t",
    "(": "c",
    "*": "aeiou",
    "()": "o",
    "|<": "k",
    "|)": "d",
    "/\\": "a",
    "\\/": "v",
    "|-|": "h",
    "|\\|": "n",
    "|\\/|": "m",
    "а": "a",
    "е": "e",
    "і": "i",
    "о": "o",
    "р": "p",
    "с": "c",
    "у": "y",
    "х": "x",
}
# Separators that may be inserted between the letters of a word; the last three are invisible.
SPACERS = " ._-*\N{SOFT HYPHEN}\N{ZERO WIDTH SPACE}\N{ZERO WIDTH JOINER}"

# Channel model costs, as negative natural log probabilities.
SUBSTITUTION_COST = 1.5
REPETITION_COST = 1.5
STRAY_SPACER_COST = 3.0
WORD_END_AMONG_SPACED_LETTERS_COST = 3.0
SYMBOL_IN_WORD_COST = 4.0
# Spaces and doubled letters are common in clean text, so one is only flagged as obfuscation if
# deleting it lowers the model cost by more than this threshold.
MIN_SURPRISAL = 6.0

# The model's alphabet is a to z, plus one symbol each for word gaps, digits and all other letters.
NGRAM_ORDER = 4
_NUM_SYMBOLS = 32
_GAP = 0
_DIGIT = 27
_OTHER_LETTER = 28
_NO_HISTORY = 31
_NUM_HISTORIES = _NUM_SYMBOLS ** (NGRAM_ORDER - 1)
_WORD_START = (_NO_HISTORY * _NUM_SYMBOLS + _NO_HISTORY) * _NUM_SYMBOLS + _GAP

_LETTERS = string.ascii_letters.encode()
_NOT_ASCII = bytes(range(0x80, 0x100))
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_URL_OR_EMAIL = re.compile(r"://|\bwww\.|\w@[\w-]+\.\w")
_CHARACTER_RUN = re.compile(r"(.)\1*", re.DOTALL)


def _byte_to_symbol(first_byte: int) -> int:
    if first_byte in _LETTERS:
        return first_byte % 32
    if chr(first_byte) in string.digits:
        return _DIGIT
    # These two UTF-8 lead bytes are treated as non-ASCII punctuation.
    return (
        _OTHER_LETTER if first_byte >= 0x80 and first_byte not in b"\xc2\xe2" else _GAP
    )


_SYMBOL_TABLE = bytes(map(_byte_to_symbol, range(256)))


def _symbols(text: bytes) -> bytes:
    return text.translate(_SYMBOL_TABLE, _CONTINUATION_BYTES)


def fit_character_model(documents: DataFrame) -> np.ndarray:
    """Fit a character 4-gram model on ``text`` and return each symbol's cost given each history.

    The alphabet is fixed, so at most 29 ** 4 counts are emitted per task or collected to the driver.
    """
    ngram_counts = (
        documents.select(col("text").cast("string"))
        .mapInArrow(_count_ngrams, "gram int, count bigint")
        .groupBy("gram")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    counts = np.zeros(_NUM_SYMBOLS**NGRAM_ORDER)
    counts[ngram_counts["gram"].to_numpy()] = ngram_counts["count"].to_numpy()
    return (
        -np.log(_witten_bell(counts.reshape([_NUM_SYMBOLS] * NGRAM_ORDER)))
        .astype(np.float32)
        .ravel()
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(_NUM_SYMBOLS**NGRAM_ORDER, np.int64)
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            texts = (
                batch["text"][row_slice].cast(pa.large_binary()).drop_null().to_pylist()
            )
            counts += np.bincount(_extract_ngrams(texts), minlength=len(counts))
    observed = np.flatnonzero(counts)
    yield pa.record_batch(
        {"gram": observed.astype(np.int32), "count": counts[observed]}
    )


def _extract_ngrams(texts: list[bytes]) -> np.ndarray:
    """Encode each symbol with its history, truncated at the gap preceding the current word."""
    symbols = np.frombuffer(_symbols(b" ".join([b"  ", *texts, b""])), np.uint8)
    prev3, prev2, prev1, symbol = (
        symbols[offset:][: len(symbols) - 3] for offset in range(NGRAM_ORDER)
    )
    starts_word = prev1 == _GAP
    prev3 = np.where(starts_word | (prev2 == _GAP), _NO_HISTORY, prev3).astype(np.int32)
    prev2 = np.where(starts_word, _NO_HISTORY, prev2)
    ngrams = (
        (prev3 * _NUM_SYMBOLS + prev2) * _NUM_SYMBOLS + prev1
    ) * _NUM_SYMBOLS + symbol
    return ngrams[~starts_word | (symbol != _GAP)]


def _witten_bell(counts: np.ndarray) -> np.ndarray:
    """Return the probability of the last axis given the others, with Witten-Bell interpolation."""
    lower_order = (
        _witten_bell(counts.sum(axis=0)) if counts.ndim > 1 else 1 / _NUM_SYMBOLS
    )
    n_distinct = np.maximum((counts > 0).sum(axis=-1, keepdims=True), 1)
    return (counts + n_distinct * lower_order) / (
        counts.sum(axis=-1, keepdims=True) + n_distinct
    )


def lattice_edges(span: str, start: int) -> Iterator[tuple[int, str, float]]:
    """Yield the end position, decoded text and channel cost of each lattice edge from ``start``."""
    char = span[start]
    end = _CHARACTER_RUN.match(span, start).end()
    run, run_length = span[start:end], end - start
    before = span[max(start - 2, 0) : start]
    after = span[end : end + 2]
    is_spacer = char in SPACERS and before and after
    if is_spacer and (
        char == " " or not (_is_word_part(before) or _is_word_part(after))
    ):
        yield end, run, WORD_END_AMONG_SPACED_LETTERS_COST
        yield end, "", 0.0
    else:
        in_word = (
            char in LEET_SUBSTITUTIONS and not char.isalnum() and after[:1].isalnum()
        )
        is_bracket = char == "(" and not before
        yield end, run, SYMBOL_IN_WORD_COST if in_word and not is_bracket else 0.0
        if is_spacer:
            yield end, "", STRAY_SPACER_COST
    if char.isalpha():
        for output_length in range(1, min(run_length, 3)):
            yield end, char * output_length, REPETITION_COST
    for letter in LEET_SUBSTITUTIONS.get(char, "") if after or char not in "!*" else "":
        yield (
            start + 1 if run_length == 2 else end
        ), letter, SUBSTITUTION_COST + REPETITION_COST * (run_length > 2)
        if run_length > 1:
            yield end, letter * min(
                run_length - 1, 2
            ), SUBSTITUTION_COST + REPETITION_COST
    for glyph_end in (
        range(start + 2, min(start + 4, len(span)) + 1) if char in "(|/\\" else ()
    ):
        for letter in LEET_SUBSTITUTIONS.get(span[start:glyph_end], ""):
            yield glyph_end, letter, 0.0


def _is_word_part(chars: str) -> bool:
    return len(chars) == 2 and chars.isalnum()


def advance_history(costs: memoryview, history: int, text: str) -> tuple[int, float]:
    """Return the n-gram history and the total model cost after consuming ``text``."""
    total_cost = 0.0
    for symbol in _symbols(text.encode()):
        if symbol != _GAP or history != _WORD_START:
            ngram = history * _NUM_SYMBOLS + symbol
            total_cost += costs[ngram]
            history = _WORD_START if symbol == _GAP else ngram % _NUM_HISTORIES
    return history, total_cost


def text_cost(costs: memoryview, text: str) -> float:
    """Return the model cost of ``text`` with a word boundary at each end."""
    return advance_history(costs, _WORD_START, text + " ")[1]


def decode(span: str, costs: memoryview) -> str:
    """Return the most likely decoding in lowercase, or ``span`` itself if it needs no edits."""
    lowered = span.lower()
    # Lowest-cost path for each position and history, stored as (cost, linked list of outputs).
    trellis = {0: {_WORD_START: (0.0, None)}}
    for start in range(len(lowered)):
        paths = trellis.pop(start, None)
        for end, output, channel_cost in lattice_edges(lowered, start) if paths else ():
            next_paths = trellis.setdefault(end, {})
            for history, (cost, outputs) in paths.items():
                next_history, model_cost = advance_history(costs, history, output)
                total_cost = cost + channel_cost + model_cost
                if (
                    next_history not in next_paths
                    or total_cost < next_paths[next_history][0]
                ):
                    next_paths[next_history] = total_cost, (output, outputs)
    final_paths = trellis[len(lowered)]
    best_history = min(
        final_paths,
        key=lambda history: final_paths[history][0]
        + advance_history(costs, history, " ")[1],
    )
    backtrace = []
    outputs = final_paths[best_history][1]
    while outputs:
        output, outputs = outputs
        backtrace.append(output)
    decoded = "".join(reversed(backtrace))
    return span if decoded == lowered else decoded


class _DeletionScorer:
    """Scores character deletions by how much they reduce the model cost of a text."""

    def __init__(self, texts: Texts, model: np.ndarray) -> None:
        symbols = np.frombuffer(texts.data.translate(_SYMBOL_TABLE), np.uint8)
        keep_mask = ~texts.marks(_CONTINUATION_BYTES)
        is_space = texts.marks(b" ")
        keep_mask[1:] &= ~(is_space[1:] & is_space[:-1])
        self._symbols = np.pad(symbols[keep_mask], 2 * NGRAM_ORDER)
        self._model = model
        self._places = np.cumsum(keep_mask, dtype=np.int32) + (2 * NGRAM_ORDER - 1)

    def at(
        self, offsets: np.ndarray, paired_offsets: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the cost reduction from deleting the letter or run of spaces at each byte offset.

        If given, ``paired_offsets`` holds a second, nearby deletion to score jointly with each one.
        """
        start = self._places[offsets]
        distance = 0 if paired_offsets is None else self._places[paired_offsets] - start
        original_history = np.full(len(start), _WORD_START, np.int32)
        for lag in range(NGRAM_ORDER - 1, 0, -1):
            original_history, _ = self._read(
                original_history, self._symbols[start - lag]
            )
        edited_history = original_history
        original_history, gain = self._read(original_history, self._symbols[start])
        for step in range(1, NGRAM_ORDER + int(np.max(distance, initial=0))):
            symbol = self._symbols[start + step]
            is_retained = step != distance
            original_history, original_cost = self._read(original_history, symbol)
            next_history, edited_cost = self._read(edited_history, symbol)
            edited_history = np.where(is_retained, next_history, edited_history)
            gain += original_cost - edited_cost * is_retained
        return gain

    def _read(
        self, history: np.ndarray, symbol: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        ngram = history * _NUM_SYMBOLS + symbol
        is_gap = symbol == _GAP
        cost = self._model.take(ngram) * ~(is_gap & (history == _WORD_START))
        return np.where(is_gap, _WORD_START, ngram & (_NUM_HISTORIES - 1)), cost


def _find_letter_runs(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each letter run's start and end, and whether only spaces separate it from the next."""
    starts, ends = texts.runs(texts.marks(_LETTERS + _NOT_ASCII + b"0123456789@$"))
    space_counts = np.cumsum(texts.marks(b" "), dtype=np.int32)
    return (
        starts,
        ends,
        space_counts[starts[1:] - 1] - space_counts[ends[:-1] - 1]
        == starts[1:] - ends[:-1],
    )


def _find_spans_containing(
    texts: Texts, flagged: np.ndarray, in_word: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    starts, ends = texts.runs(in_word)
    span_indices = np.unique(
        np.searchsorted(starts, np.flatnonzero(flagged), side="right") - 1
    )
    return starts[span_indices], ends[span_indices]


def find_high_surprisal_spans(
    texts: Texts, model: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte ranges of words with improbable doubled letters or split by improbable spaces."""
    data = np.frombuffer(texts.data.lower(), np.uint8)
    is_letter = texts.marks(_LETTERS)
    scorer = _DeletionScorer(texts, model)
    flagged = np.zeros(len(data), np.bool_)
    doubled = np.flatnonzero(is_letter[1:] & (data[1:] == data[:-1])) + 1
    flagged[doubled] = scorer.at(doubled) > MIN_SURPRISAL
    adjacent_doubles = doubled[:-1][np.diff(doubled) == 2]
    flagged[adjacent_doubles] |= (
        scorer.at(adjacent_doubles, adjacent_doubles + 2) > MIN_SURPRISAL
    )

    starts, ends, space_separated = _find_letter_runs(texts)
    gaps = ends[:-1]
    gap_widths = starts[1:] - ends[:-1]
    space_separated &= is_letter[gaps - 1] & is_letter[starts[1:]]
    gain = np.where(space_separated, scorer.at(gaps), 0)
    splits_word = gain > MIN_SURPRISAL
    # The n-gram context spans a short fragment, so the gaps on both sides are also scored jointly.
    pair_starts = np.flatnonzero(
        space_separated[:-1]
        & space_separated[1:]
        & ((ends - starts)[1:-1] < NGRAM_ORDER)
    )
    baseline_gain = np.maximum(
        np.maximum(gain[pair_starts], gain[pair_starts + 1]), MIN_SURPRISAL
    )
    pair_starts = pair_starts[
        scorer.at(gaps[pair_starts], gaps[pair_starts + 1])
        > baseline_gain + STRAY_SPACER_COST
    ]
    splits_word[pair_starts] = splits_word[pair_starts + 1] = True

    in_word = ~texts.marks(WHITE_SPACE)
    in_word[concat_ranges(gaps[splits_word], gap_widths[splits_word])] = flagged[
        gaps[splits_word]
    ] = True
    return _find_spans_containing(texts, flagged, in_word)


def suspicious_spans(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte ranges of words and spaced-out letters that match obfuscation heuristics."""
    data = np.frombuffer(texts.data.lower(), np.uint8)
    is_letter = texts.marks(_LETTERS)
    # Each set ends with two UTF-8 lead bytes: for Cyrillic letters and invisible spacers respectively.
    is_substitution = texts.marks(b"0123456789@$\xd0\xd1")
    is_insertion = texts.marks(b"!|+(*._-/\\\xc2\xe2")
    in_word = ~texts.marks(WHITE_SPACE)
    flagged = np.zeros(len(data), np.bool_)
    flagged[:-1] |= (
        is_letter[:-1] & is_substitution[1:] | is_substitution[:-1] & is_letter[1:]
    )
    flagged[:-2] |= (
        is_letter[:-2] & is_insertion[1:-1] & in_word[2:] & (data[1:-1] != data[2:])
    )
    flagged[:-2] |= is_letter[:-2] & (data[:-2] == data[1:-1]) & (data[:-2] == data[2:])
    flagged[:-1] |= texts.marks(b"!|+)/\\")[:-1] & is_letter[1:]

    starts, ends, space_separated = _find_letter_runs(texts)
    is_single_char = ends - starts == 1 + (data[starts] >= 0xC0)
    gap_widths = starts[1:] - ends[:-1]
    is_spaced_pair = is_single_char[:-1] & is_single_char[1:] & space_separated
    triple_starts = np.flatnonzero(
        is_spaced_pair[:-1] & is_spaced_pair[1:] & (gap_widths[:-1] == gap_widths[1:])
    )
    for gap_indices in (triple_starts, triple_starts + 1):
        in_word[concat_ranges(ends[gap_indices], gap_widths[gap_indices])] = True
    for positions in (
        starts[triple_starts],
        starts[triple_starts + 1],
        starts[triple_starts + 2],
    ):
        flagged[positions] |= is_letter[positions]
    return _find_spans_containing(texts, flagged, in_word)


def restore_texts(strings: pa.Array, model: np.ndarray) -> pa.Array:
    """Decode every suspicious span in the texts, skipping URLs and email addresses.

    High-surprisal spans are handled in a second pass, so they are scored in a context of restored
    words. Unseen words also have high surprisal, so a second-pass decoding is accepted only if it
    is much more likely than the original span and more likely than uniformly random symbols.
    """
    costs = memoryview(model)

    def decode_if_confident(span: str) -> str:
        decoded = decode(span, costs)
        uniform_cost = (len(decoded) + 1) * np.log(_NUM_SYMBOLS)
        max_cost = min(text_cost(costs, span) - MIN_SURPRISAL, uniform_cost)
        return decoded if text_cost(costs, decoded) < max_cost else span

    strings = _rewrite_spans(
        strings, suspicious_spans, lambda span: decode(span, costs)
    )
    return _rewrite_spans(
        strings,
        lambda texts: find_high_surprisal_spans(texts, model),
        decode_if_confident,
    )


def _rewrite_spans(
    strings: pa.Array,
    find_spans: Callable[[Texts], tuple[np.ndarray, np.ndarray]],
    decode_span: Callable[[str], str],
) -> pa.Array:
    @lru_cache(maxsize=100_000)
    def get_replacement(span: bytes) -> bytes:
        span_text = span.decode()
        return (
            span if _URL_OR_EMAIL.search(span_text) else decode_span(span_text).encode()
        )

    # Append a newline to each text so that detected spans cannot cross text boundaries.
    original = Texts.of(strings)
    delimited = np.insert(
        np.frombuffer(original.data, np.uint8), original.bounds[1:], ord("\n")
    ).tobytes()
    bounds = original.bounds + np.arange(len(original.bounds))
    starts, ends = find_spans(Texts(delimited, bounds))
    delimiter_counts = np.searchsorted(bounds, starts, side="right") - 1
    starts = starts - delimiter_counts
    ends = ends - delimiter_counts

    parts, length_deltas, cursor = [], [], 0
    for start, end in zip(starts.tolist(), ends.tolist()):
        replacement = get_replacement(original.data[start:end])
        parts += original.data[cursor:start], replacement
        length_deltas.append(len(replacement) - (end - start))
        cursor = end
    shifts = lengths_to_bounds(np.array(length_deltas, np.int64))[
        np.searchsorted(starts, original.bounds)
    ]
    restored = b"".join([*parts, original.data[cursor:]])
    return to_string_array(restored, original.bounds + shifts, pa.large_string())


def restored_text(text: Column, model: np.ndarray) -> Column:
    """Deobfuscate ``text``, leaving all other content unchanged. Nulls become empty strings."""
    return apply_text_udf(lambda strings: restore_texts(strings, model), text, "string")
