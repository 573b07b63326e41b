"""Detect benchmark text in training documents with suffix arrays and drop contaminated documents.

Each task splits its documents into shards, builds a suffix array over each shard's words and
binary-searches it for every suffix of every benchmark item. The benchmark is sent to the executors
in blocks of bounded size, so the documents are never shuffled.

Words are runs of ASCII letters, digits and non-ASCII characters. ASCII letters are lowercased.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    col,
    concat,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from brontide.llm.batches import (
    ASCII_SEPARATORS,
    SLICE_BYTES,
    Texts,
    distinct_pairs,
    run_start_mask,
    to_list_array,
    apply_text_udf,
    segment_ids,
    concat_ranges,
    split_by_weight,
    iter_slices,
    to_struct_array,
)
from brontide.llm.frames import keep, temp_column_name
from brontide.llm.suffix_array import SuffixArray

WINDOW_WORDS = 13
CONTAMINATED_PERCENT = 5
# A shard is a slice of one Arrow batch, so larger shards also require larger batches.
SHARD_BYTES = SLICE_BYTES
BLOCK_BYTES = 8 * 2**20

_PAIR_BATCH_SIZE = 2**20


def measure_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    threshold_percent: int = CONTAMINATED_PERCENT,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``hit_spans``, ``item_ids``, ``longest`` and ``contaminated``.

    A window is any ``window`` consecutive words of a benchmark item, or the whole item if it is
    shorter. A hit is a document word covered by a matching window; ``hit_spans`` lists the hit
    ranges as zero-based word offsets. A document with hits on at least ``threshold_percent``
    percent of its words is contaminated.

    ``longest`` holds the ``length``, ``doc_start``, ``item_id`` and ``item_start`` of the longest
    exact match containing a window, or null if there are no hits. Ties are broken by the earliest
    position in the document, then by the smallest ``item_id``, nulls first.

    Null and empty texts have no words and never match. Duplicate rows are measured separately.
    ``item_ids`` is deduplicated, including null IDs. A text larger than ``shard_bytes`` gets its
    own shard. Existing columns named like the outputs are overwritten; all others are preserved.
    """
    hits_col = temp_column_name()
    hits_df = _with_hits(
        documents, benchmark, hits_col, window, shard_bytes, block_bytes
    )
    hits = col(hits_col)
    output_cols = {
        "n_words": hits["n_words"],
        "n_hit": _count_covered_words(hits["spans"]),
        "hit_spans": hits["spans"],
        "item_ids": sort_array(array_distinct(hits["item_ids"])),
        "longest": hits["longest"],
        "contaminated": _is_contaminated(hits, threshold_percent),
    }
    return hits_df.withColumns(output_cols).drop(hits_col)


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    threshold_percent: int = CONTAMINATED_PERCENT,
) -> DataFrame:
    """Drop the rows that :func:`measure_contamination` flags and return the rest unchanged."""
    hits_col = temp_column_name()
    hits_df = _with_hits(
        documents, benchmark, hits_col, window, SHARD_BYTES, BLOCK_BYTES
    )
    return hits_df.filter(~_is_contaminated(col(hits_col), threshold_percent)).drop(
        hits_col
    )


def longest_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find the longest prefix, in words, of each benchmark item suffix that occurs in any document.

    Returns ``item_id``, ``item_start``, ``length``, ``doc_id`` and ``doc_start``. Ties are broken
    by the smallest ``doc_id``, nulls first, then by the earliest position. Unmatched suffixes are
    omitted.
    """
    texts = documents.select("doc_id", col("text").cast("string"))
    schema = (
        f"item_id {_column_type(benchmark, 'item_id')}, item_start bigint, length bigint, "
        f"doc_id {_column_type(documents, 'doc_id')}, doc_start bigint"
    )

    def find_best_matches(block: _BenchmarkBlock) -> DataFrame:
        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_slice in iter_slices(batch["text"], shard_bytes):
                    rows = batch[row_slice].sort_by("doc_id", null_placement="at_start")
                    yield _DocumentShard(
                        rows["text"], block, block.longest
                    ).longest_matches(rows["doc_id"])

        sort_key = struct(-col("length"), "length", "doc_id", "doc_start")
        matches_by_suffix = texts.mapInArrow(search_partition, schema).groupBy(
            "item_id", "item_start"
        )
        return matches_by_suffix.agg(F.min(sort_key).alias("best")).select(
            "item_id", "item_start", "best.length", "best.doc_id", "best.doc_start"
        )

    blocks = _blocks(benchmark, block_bytes)
    return reduce(DataFrame.union, (keep(find_best_matches(block)) for block in blocks))


class _BenchmarkBlock:
    """Tokenized benchmark items sorted by ID. Suffix ``i`` runs from word ``i`` to its item's end."""

    def __init__(self, items: pa.Table) -> None:
        sort_keys = [("item_id", "ascending"), ("text", "ascending")]
        items = items.sort_by(sort_keys, null_placement="at_start")
        words = Texts.of(items["text"].combine_chunks()).lower().words(ASCII_SEPARATORS)
        self.item_ids = items["item_id"].combine_chunks()
        self.vocabulary, self.words = words.numbered()
        self.bounds = words.bounds
        self.longest = int(words.counts().max(initial=1))


class _DocumentShard:
    """A shard's suffix array, searched for the first ``depth`` words of each suffix in a block."""

    def __init__(self, strings: pa.Array, block: _BenchmarkBlock, depth: int) -> None:
        words = Texts.of(strings).lower().words(ASCII_SEPARATORS)
        vocabulary, word_ids = words.numbered()
        self.block = block
        self.item_of = segment_ids(block.bounds)
        self.n_words = words.counts()
        self.starts = words.bounds + np.arange(len(words.bounds))
        self.suffixes = SuffixArray(np.insert(word_ids + 2, words.bounds[1:], 0), depth)
        # Words missing from the shard's vocabulary map to the reserved ID 1, which never matches.
        shard_word_ids = (
            pc.index_in(block.vocabulary, vocabulary).fill_null(-1).to_numpy() + 2
        )
        self.wanted = shard_word_ids[block.words]
        self.matches = self.suffixes.search(self.wanted, block.bounds[self.item_of + 1])

    def longest_matches(self, doc_ids: pa.Array) -> pa.RecordBatch:
        """Return the first occurrence in the shard of each suffix's longest match."""
        matched = np.flatnonzero(self.matches.length)
        positions = self.suffixes.first_places(
            self.matches.low[matched], self.matches.high[matched]
        )
        doc_indices = self._document_at(positions)
        columns = {
            **self._in_items(matched),
            "length": self.matches.length[matched],
            "doc_id": doc_ids.take(doc_indices),
            "doc_start": positions - self.starts[doc_indices],
        }
        return pa.record_batch(columns)

    def hits(self) -> pa.Array:
        """Return each document's word count, hit spans, matching item IDs and longest match.

        The search depth is used as the window size.
        """
        length = self.matches.length
        low = self.matches.low
        high = self.matches.high
        window_sizes = np.minimum(np.diff(self.block.bounds), self.suffixes.depth)
        matched = np.flatnonzero(length == window_sizes[self.item_of])
        # Identical windows share a suffix array range; deduplicate to list its occurrences once.
        _, first_indices, inverse = np.unique(
            (length << 32 | low)[matched], return_index=True, return_inverse=True
        )
        windows = matched[first_indices]
        counts = high[windows] - low[windows]
        window_ids = np.repeat(np.arange(len(windows)), counts)
        positions = self.suffixes.positions[concat_ranges(low[windows], counts)]
        block_positions = windows[window_ids]

        size = len(self.suffixes.text) + 1
        coverage_deltas = np.bincount(positions, minlength=size)
        coverage_deltas -= np.bincount(
            positions + length[block_positions], minlength=size
        )
        starts, ends = (
            np.flatnonzero(np.diff(coverage_deltas.cumsum() > 0, prepend=False))
            .reshape(-1, 2)
            .T
        )
        doc_offsets = self.starts[self._document_at(starts)]
        spans = to_struct_array(start=starts - doc_offsets, end=ends - doc_offsets)

        matched_items = self.item_of[matched]
        doc_indices, item_indices = _join_on_window(
            (self._document_at(positions), window_ids), (inverse, matched_items)
        )
        doc_bounds = np.searchsorted(doc_indices, np.arange(len(self.starts)))
        extended_matches = self._matches_beyond_windows(
            starts, ends, np.unique(matched_items)
        )
        return to_struct_array(
            n_words=self.n_words,
            spans=to_list_array(spans, np.searchsorted(starts, self.starts)),
            item_ids=to_list_array(self.block.item_ids.take(item_indices), doc_bounds),
            longest=self._longest(
                *np.hstack(
                    [
                        [positions, block_positions, length[block_positions]],
                        extended_matches,
                    ]
                )
            ),
        )

    def _matches_beyond_windows(
        self, starts: np.ndarray, ends: np.ndarray, item_indices: np.ndarray
    ) -> list[np.ndarray]:
        """Return the shard positions, block positions and lengths of matches longer than a window.

        This reverses the search: the matching items are indexed and queried with the hit spans.
        """
        item_lengths = np.diff(self.block.bounds)[item_indices]
        block_positions = concat_ranges(self.block.bounds[item_indices], item_lengths)
        item_ends = np.cumsum(item_lengths)
        index = SuffixArray(
            np.insert(self.wanted[block_positions], item_ends, 0), self.block.longest
        )
        positions = concat_ranges(starts, ends - starts)
        span_lengths = ends - starts
        matches = index.search(
            self.suffixes.text[positions],
            np.repeat(span_lengths.cumsum(), span_lengths),
        )
        is_longer = matches.length > self.suffixes.depth
        first_positions = index.first_places(
            matches.low[is_longer], matches.high[is_longer]
        )
        return [
            positions[is_longer],
            np.insert(block_positions, item_ends, 0)[first_positions],
            matches.length[is_longer],
        ]

    def _longest(
        self, positions: np.ndarray, block_positions: np.ndarray, lengths: np.ndarray
    ) -> pa.Array:
        """Return each document's longest match, or null if it has none."""
        doc_indices = self._document_at(positions)
        order = np.lexsort([positions, -lengths, doc_indices])
        best = order[run_start_mask(doc_indices[order])]
        doc_start = positions[best] - self.starts[doc_indices[best]]
        matches = to_struct_array(
            length=lengths[best],
            doc_start=doc_start,
            **self._in_items(block_positions[best]),
        )
        return matches.take(
            pc.index_in(np.arange(len(self.n_words)), pa.array(doc_indices[best]))
        )

    def _in_items(
        self, block_positions: np.ndarray
    ) -> dict[str, pa.Array | np.ndarray]:
        item_indices = self.item_of[block_positions]
        item_starts = block_positions - self.block.bounds[item_indices]
        return {
            "item_id": self.block.item_ids.take(item_indices),
            "item_start": item_starts,
        }

    def _document_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, positions, side="right") - 1


def _join_on_window(
    doc_pairs: tuple[np.ndarray, np.ndarray], item_pairs: tuple[np.ndarray, np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Join (document, window) and (window, item) pairs into sorted, distinct (document, item) pairs.

    A passage shared by many documents and items produces each pair once per window, so pairs are
    generated and deduplicated in batches to limit memory use.
    """
    (docs, doc_windows), (item_windows, items) = distinct_pairs(
        *doc_pairs
    ), distinct_pairs(*item_pairs)
    starts = np.searchsorted(item_windows, doc_windows)
    counts = np.searchsorted(item_windows, doc_windows, side="right") - starts
    pair_batches = [
        distinct_pairs(
            np.repeat(docs[batch], counts[batch]),
            items[concat_ranges(starts[batch], counts[batch])],
        )
        for batch in split_by_weight(counts, _PAIR_BATCH_SIZE)
    ]
    return distinct_pairs(*np.hstack(pair_batches))


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[_BenchmarkBlock]:
    """Hash-partition the distinct items into one or more blocks of about ``block_bytes``."""
    items = (
        benchmark.select("item_id", col("text").cast("string"))
        .filter("text <> ''")
        .distinct()
    )
    (total_bytes,) = items.agg(F.sum(octet_length("text"))).first()
    n_blocks = math.ceil((total_bytes or 1) / block_bytes)
    for block_index in range(n_blocks):
        in_block = pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block_index
        yield _BenchmarkBlock(items.filter(in_block).toArrow())


def _with_hits(
    documents: DataFrame,
    benchmark: DataFrame,
    hits_col: str,
    window: int,
    shard_bytes: int,
    block_bytes: int,
) -> DataFrame:
    """Add a struct column with the merged hits of all blocks, scanning ``documents`` once per block."""
    id_type = _column_type(benchmark, "item_id")
    schema = (
        "struct<n_words:bigint,spans:array<struct<start:bigint,end:bigint>>,"
        f"item_ids:array<{id_type}>,"
        f"longest:struct<length:bigint,doc_start:bigint,item_id:{id_type},item_start:bigint>>"
    )

    def find_hits(block: _BenchmarkBlock) -> Column:
        return apply_text_udf(
            lambda strings: _DocumentShard(strings, block, window).hits(),
            col("text"),
            schema,
            shard_bytes,
        )

    blocks = _blocks(benchmark, block_bytes)
    hits_df = documents.withColumn(hits_col, find_hits(next(blocks)))
    temp_col = temp_column_name()
    for block in blocks:
        old, new = col(hits_col), col(temp_col)
        merged = old.withField("spans", sort_array(concat(old["spans"], new["spans"])))
        merged = merged.withField("item_ids", concat(old["item_ids"], new["item_ids"]))
        merged = merged.withField(
            "longest", _longer_match(old["longest"], new["longest"])
        )
        hits_df = (
            keep(hits_df)
            .withColumn(temp_col, find_hits(block))
            .withColumn(hits_col, merged)
            .drop(temp_col)
        )
    return hits_df


def _longer_match(left: Column, right: Column) -> Column:
    """Return the longer of two nullable matches, or the smaller struct on a tie."""
    length_diff = left["length"] - right["length"]
    return (
        when(length_diff > 0, left)
        .when(length_diff < 0, right)
        .otherwise(least(left, right))
    )


def _count_covered_words(spans: Column) -> Column:
    """Count the words covered by sorted, possibly overlapping spans."""

    def merge_span(acc: Column, span: Column) -> Column:
        end = greatest(acc["end"], span["end"])
        added_words = end - greatest(acc["end"], span["start"])
        return struct(end.alias("end"), (acc["words"] + added_words).alias("words"))

    zero = lit(0).cast("bigint")
    return aggregate(spans, struct(zero.alias("end"), zero.alias("words")), merge_span)[
        "words"
    ]


def _is_contaminated(hits: Column, threshold_percent: int) -> Column:
    meets_threshold = (
        100 * _count_covered_words(hits["spans"]) >= threshold_percent * hits["n_words"]
    )
    return (F.size(hits["spans"]) > 0) & meets_threshold


def _column_type(df: DataFrame, column: str) -> str:
    return df.schema[column].dataType.simpleString()
