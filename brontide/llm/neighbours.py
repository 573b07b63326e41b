"""Exact top-k BM25 neighbour search over sharded inverted indexes.

Each document is a row with a zero-based ``number`` and its :func:`term_columns`. Documents are
hash-partitioned and written once, sorted by vocabulary group and then by total term weight, so each
shard has few common terms and tight score bounds. A seed (query document) is first scored against
the highest-weight documents in its own group. This gives a score threshold, which is used to prune
documents that cannot reach it. Each task returns slightly more than its expected share of a seed's
hits; if that may have truncated the results, the query is retried at full depth. Partitioning and
grouping affect only performance, never the results.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    desc,
    floor,
    spark_partition_id,
)

from brontide.llm.batches import (
    Texts,
    lengths_to_bounds,
    to_string_array,
    take_segments,
    run_start_mask,
    concat_ranges,
    segment_sums,
    iter_slices,
    to_struct_array,
)
from brontide.llm.bm25 import CorpusStatistics, InvertedIndex, term_counts
from brontide.llm.frames import Store, fetch
from brontide.llm.vocabulary_groups import fit_centres, nearest_centres
from brontide.session import task_slots

# Sentinel that pads a hit list when there are too few documents. Its score is negative.
NO_HIT = -1
TERM_COLUMNS = "terms", "counts", "large_counts"

# Counts are stored in one byte. This overflow marker refers to the document's next large count.
_LARGE_COUNT = 255
_COUNT_TYPE = np.dtype("<u4")
# Keep each partition within one Parquet row group, so that a single task reads it.
_TERMS_PER_PART = 2**24
_TERM_BYTES_PER_SHARD = 2**20
# Maximum sample size for fitting the group centroids, to which all documents are then assigned.
_SAMPLE_DOCUMENTS = 2_048
# Number of documents in a seed's group used to compute its initial score threshold.
_FLOOR_DOCUMENTS = 2_048
_HITS_PER_MERGE = 2**15
_HIT_COLUMNS = "seed bigint, numbers binary, scores binary"


def unpack_rows(
    rows: pa.Array | pa.ChunkedArray, kind: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary array into a flat array of dtype ``kind`` and its row bounds."""
    packed = Texts.of(
        rows.combine_chunks() if isinstance(rows, pa.ChunkedArray) else rows
    )
    return np.frombuffer(packed.data, kind), packed.bounds // kind.itemsize


def pack_rows(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Encode flat values and row bounds as a binary array; the inverse of :func:`unpack_rows`."""
    return to_string_array(values, bounds * values.itemsize).cast(pa.binary())


def term_columns(ids: np.ndarray, bounds: np.ndarray) -> dict[str, pa.Array]:
    """Build binary columns of each document's distinct terms and counts from flat token ids."""
    terms, bounds, counts = term_counts(ids, bounds)
    overflow = np.flatnonzero(counts >= _LARGE_COUNT)
    return {
        "terms": pack_rows(terms, bounds),
        "counts": pack_rows(np.minimum(counts, _LARGE_COUNT).astype(np.uint8), bounds),
        "large_counts": pack_rows(
            counts[overflow].astype(_COUNT_TYPE), np.searchsorted(overflow, bounds)
        ),
    }


def read_terms(
    rows: pa.RecordBatch | pa.Table, id_type: np.dtype
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode :func:`term_columns` into flat terms, row bounds and term counts."""
    counts = unpack_rows(rows["counts"], np.dtype(np.uint8))[0].astype(_COUNT_TYPE)
    counts[counts == _LARGE_COUNT] = unpack_rows(rows["large_counts"], _COUNT_TYPE)[0]
    return *unpack_rows(rows["terms"], id_type), counts


class NeighbourSearch:
    """BM25 search over a non-empty corpus, materialised with ``store`` for repeated queries."""

    def __init__(
        self,
        documents: DataFrame,
        id_type: np.dtype,
        corpus: CorpusStatistics,
        store: Store,
    ) -> None:
        self._spark = documents.sparkSession
        self._id_type = id_type
        self._corpus = corpus
        slots = task_slots(self._spark)
        n_partitions = slots * math.ceil(
            corpus.document_frequency.sum() / (slots * _TERMS_PER_PART)
        )
        self._documents = store(
            _assign_groups(documents.select("number", *TERM_COLUMNS), id_type, corpus)
            .repartition(n_partitions, "number")
            .sortWithinPartitions("group", desc("weight"))
        )
        partition_id = spark_partition_id().alias("task")
        ranked = self._documents.select(
            "group", "weight", "number", partition_id
        ).toArrow()
        self._largest_share = np.bincount(ranked["task"].to_numpy()).max() / len(ranked)
        ranked = ranked.sort_by([("weight", "descending")])
        self._heaviest_first = ranked["number"].to_numpy()
        self._groups = ranked["group"].to_numpy()

    def best(
        self, seeds: np.ndarray, unused: np.ndarray, depth: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the numbers and scores of the top ``depth`` unused documents, one row per seed.

        Hits are sorted by descending score, with ties broken by ascending document number. A seed
        may appear in its own results.
        """
        terms, bounds, thresholds = self._queries(seeds, unused, depth)
        quota = _quota(depth, self._largest_share)
        numbers, scores, retry = self._ask(
            (terms, bounds, thresholds), unused, depth, quota
        )
        if len(retry):
            queries = (
                *take_segments(terms, bounds, retry),
                np.maximum(thresholds, scores[:, -1])[retry],
            )
            numbers[retry], scores[retry], _ = self._ask(queries, unused, depth, depth)
        return numbers, scores

    def _ask(
        self,
        queries: tuple[np.ndarray, ...],
        unused: np.ndarray,
        depth: int,
        quota: int,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Merge each task's top ``quota`` hits; also return seeds whose hits may be incomplete."""
        id_type, corpus = self._id_type, self._corpus
        query_broadcast = self._spark.sparkContext.broadcast(
            (*queries, np.packbits(unused))
        )

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            terms, bounds, thresholds, bitmap = query_broadcast.value
            hits = _TopHits(thresholds, quota)
            is_unused = np.unpackbits(bitmap).view(np.bool_)
            for batch in batches:
                for shard in _split_into_shards(
                    batch.filter(is_unused[batch["number"].to_numpy()])
                ):
                    doc_numbers = shard["number"].to_numpy()
                    index = _build_index(shard, id_type, corpus)
                    for seed_indices, doc_indices, scores in index.hits(
                        terms, bounds, hits.floors, quota
                    ):
                        hits.offer(seed_indices, doc_numbers[doc_indices], scores)
            yield from hits.batches()

        def merge_group(partial_hits: pa.Table) -> pa.Table:
            return _merge_hits(partial_hits.sort_by("seed"), depth, quota)

        merged = fetch(
            self._documents.drop("weight")
            .mapInArrow(search_partition, _HIT_COLUMNS)
            .withColumn("run", floor(col("seed") / _seeds_per_merge(depth)))
            .groupBy("run")
            .applyInArrow(merge_group, f"{_HIT_COLUMNS}, in_doubt boolean")
        )
        query_broadcast.destroy()
        top_numbers, top_scores = _empty_hits(len(queries[-1]), depth)
        for merged_batch in merged.to_batches(_seeds_per_merge(depth)):
            numbers, scores, sizes = _read_hits(merged_batch)
            flat_indices = concat_ranges(merged_batch["seed"].to_numpy() * depth, sizes)
            top_numbers.put(flat_indices, numbers)
            top_scores.put(flat_indices, scores)
        return (
            top_numbers,
            top_scores,
            merged["seed"].filter(merged["in_doubt"]).to_numpy(),
        )

    def _queries(
        self, seeds: np.ndarray, unused: np.ndarray, depth: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the seeds' non-zero-IDF terms, row bounds, and lower bounds on top-k scores."""
        id_type, corpus = self._id_type, self._corpus

        def build_group_queries(group: pa.Table) -> pa.Table:
            is_seed = group["seed"].to_numpy() >= 0
            seed_rows = group.filter(is_seed)
            candidates = group.filter(~is_seed)
            terms, bounds = unpack_rows(seed_rows["terms"], id_type)
            nonzero_idf = np.flatnonzero(corpus.idf().take(terms))
            terms = terms[nonzero_idf]
            bounds = np.searchsorted(nonzero_idf, bounds)
            thresholds = np.zeros(len(seed_rows))
            if len(seed_rows) and len(candidates) >= depth:
                thresholds = _build_index(candidates, id_type, corpus).floors(
                    terms, bounds, depth
                )
            columns = seed_rows["seed"], pack_rows(terms, bounds), thresholds
            return pa.table(columns, names=["seed", "terms", "floor"])

        is_unused = unused[self._heaviest_first]
        remaining = self._heaviest_first[is_unused]
        groups = self._groups[is_unused]
        top_by_weight = (
            remaining[groups == group][:_FLOOR_DOCUMENTS] for group in np.unique(groups)
        )
        numbers = np.concatenate([seeds, *top_by_weight])
        seed_indices = np.pad(
            np.arange(len(seeds)), (0, len(numbers) - len(seeds)), constant_values=-1
        )
        lookup = self._spark.createDataFrame(
            pa.table({"number": numbers, "seed": seed_indices})
        )
        queries = fetch(
            self._documents.join(broadcast(lookup), "number")
            .groupBy("group")
            .applyInArrow(
                build_group_queries, "seed bigint, terms binary, floor double"
            )
        ).sort_by("seed")
        return *unpack_rows(queries["terms"], id_type), queries["floor"].to_numpy()


def _assign_groups(
    documents: DataFrame, id_type: np.dtype, corpus: CorpusStatistics
) -> DataFrame:
    """Add each document's vocabulary ``group`` and total term ``weight``."""
    sample = documents.filter(
        col("number") % math.ceil(corpus.documents / _SAMPLE_DOCUMENTS) == 0
    )
    sample_terms = unpack_rows(sample.select("terms").toArrow()["terms"], id_type)
    centroids = fit_centres(*sample_terms, len(corpus.document_frequency)).astype(
        np.float32
    )

    def compute_group_and_weight(*columns: pa.Array) -> pa.Array:
        terms, bounds, counts = read_terms(
            pa.table(columns, names=TERM_COLUMNS), id_type
        )
        terms = terms.astype(np.intp)
        return to_struct_array(
            group=nearest_centres(terms, bounds, centroids).astype(np.int8),
            weight=segment_sums(corpus.weights(terms, bounds, counts), bounds),
        )

    group_and_weight = arrow_udf(
        compute_group_and_weight, "struct<group:tinyint,weight:double>"
    )(*TERM_COLUMNS)
    return documents.withColumn("new", group_and_weight).select(
        *documents.columns, "new.*"
    )


def _split_into_shards(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield contiguous single-group slices of the batch, each small enough to index."""
    starts = np.flatnonzero(run_start_mask(rows["group"].to_numpy()))
    for start, end in pairwise([*starts, len(rows)]):
        group = rows[start:end]
        yield from (
            group[row_slice]
            for row_slice in iter_slices(group["terms"], _TERM_BYTES_PER_SHARD)
        )


def _build_index(
    rows: pa.RecordBatch | pa.Table, id_type: np.dtype, corpus: CorpusStatistics
) -> InvertedIndex:
    terms, bounds, counts = read_terms(rows, id_type)
    return InvertedIndex(terms, bounds, corpus, counts)


def _quota(depth: int, share: float) -> int:
    """Return a task's expected hits per seed plus six standard deviations, so retries are rare."""
    return min(math.ceil(depth * share + 6 * math.sqrt(depth * share)) + 4, depth)


def _merge_hits(partial_hits: pa.Table, depth: int, quota: int) -> pa.Table:
    """Merge and rank each seed's top hits, setting ``in_doubt`` if they may be incomplete.

    This is the case when they include a task's entire ``quota`` and that is less than ``depth``.
    """
    seeds, seed_indices = np.unique(
        partial_hits["seed"].to_numpy(), return_inverse=True
    )
    numbers, scores, sizes = _read_hits(partial_hits)
    hits = _TopHits(np.zeros(len(seeds)), depth)
    hit_seeds = np.repeat(seed_indices, sizes)
    hits.offer(hit_seeds, numbers, scores)
    order = np.lexsort((hits.numbers, -hits.scores))
    ranked = [
        np.take_along_axis(values, order, 1) for values in (hits.numbers, hits.scores)
    ]
    cutoff_number, cutoff_score = (values[:, -1][hit_seeds] for values in ranked)
    in_top_k = (scores > cutoff_score) | (
        (scores == cutoff_score) & (numbers <= cutoff_number)
    )
    needs_retry = np.zeros(len(seeds), np.bool_)
    needs_retry[
        seed_indices[segment_sums(in_top_k, lengths_to_bounds(sizes)) == quota]
    ] = (quota < depth)
    return pa.table(_hit_batch(seeds, *ranked)).append_column(
        "in_doubt", pa.array(needs_retry)
    )


class _TopHits:
    """Unordered running top-k hits for each seed, and the minimum score a new hit must reach."""

    def __init__(self, thresholds: np.ndarray, depth: int) -> None:
        self.floors = thresholds.copy()
        self._depth = depth
        self.numbers, self.scores = _empty_hits(len(thresholds), depth)

    def offer(self, seeds: np.ndarray, numbers: np.ndarray, scores: np.ndarray) -> None:
        """Merge new hits into the top k. Each seed's hits must be contiguous."""
        starts = np.flatnonzero(run_start_mask(seeds))
        unique_seeds = seeds[starts]
        sizes = np.diff(starts, append=len(seeds))
        depth = self._depth
        # Bucket seeds by hit count, so that one long row does not force padding on all the others.
        widths = depth << np.ceil(np.log2(1 + sizes / depth)).astype(int)
        for width in np.unique(widths):
            in_bucket = widths == width
            rows = unique_seeds[in_bucket]
            hit_indices = concat_ranges(starts[in_bucket], sizes[in_bucket])
            flat_indices = concat_ranges(
                np.arange(len(rows)) * width + depth, sizes[in_bucket]
            )
            all_numbers, all_scores = _empty_hits(len(rows), width)
            all_numbers[:, :depth], all_scores[:, :depth] = (
                self.numbers[rows],
                self.scores[rows],
            )
            all_numbers.put(flat_indices, numbers[hit_indices])
            all_scores.put(flat_indices, scores[hit_indices])
            self.numbers[rows], self.scores[rows], min_scores = _select_top_hits(
                all_numbers, all_scores, depth
            )
            self.floors[rows] = np.maximum(self.floors[rows], min_scores)

    def batches(self) -> Iterator[pa.RecordBatch]:
        """Yield record batches with one row for each seed that has hits."""
        seeds = np.flatnonzero((self.numbers != NO_HIT).any(axis=1))
        batch_size = _seeds_per_merge(self._depth)
        for start in range(0, len(seeds), batch_size):
            batch_seeds = seeds[start : start + batch_size]
            yield _hit_batch(
                batch_seeds, self.numbers[batch_seeds], self.scores[batch_seeds]
            )


def _empty_hits(n_seeds: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Allocate empty hit lists. Placeholder scores are distinct because tie-breaking is slow."""
    return np.full((n_seeds, width), NO_HIT), np.tile(
        -1.0 - np.arange(width), (n_seeds, 1)
    )


def _select_top_hits(
    numbers: np.ndarray, scores: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each row's top ``depth`` hits, unordered, and their minimum score."""
    min_scores = np.partition(scores, -depth)[:, -depth]
    in_top_k = scores >= min_scores[:, None]
    surplus = np.count_nonzero(in_top_k, axis=1) - depth
    for row in np.flatnonzero(surplus):
        tied = np.flatnonzero(scores[row] == min_scores[row])
        in_top_k[row, tied[np.argsort(numbers[row, tied])[-surplus[row] :]]] = False
    flat_indices = np.flatnonzero(in_top_k).reshape(-1, depth)
    return numbers.take(flat_indices), scores.take(flat_indices), min_scores


def _seeds_per_merge(depth: int) -> int:
    return math.ceil(_HITS_PER_MERGE / depth)


def _hit_batch(
    seeds: np.ndarray, numbers: np.ndarray, scores: np.ndarray
) -> pa.RecordBatch:
    is_hit = numbers != NO_HIT
    bounds = lengths_to_bounds(np.count_nonzero(is_hit, axis=1))
    numbers = pack_rows(numbers[is_hit], bounds)
    scores = pack_rows(scores[is_hit], bounds)
    return pa.record_batch({"seed": seeds, "numbers": numbers, "scores": scores})


def _read_hits(hits: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode hits into flat document numbers, flat scores and per-row hit counts."""
    numbers, bounds = unpack_rows(hits["numbers"], np.dtype(np.int64))
    scores, _ = unpack_rows(hits["scores"], np.dtype(np.float64))
    return numbers, scores, np.diff(bounds)
