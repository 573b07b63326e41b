"""Pack documents into training sequences so that related documents share a context window.

Each window starts with a seed document and is filled with the seed's top unused BM25 neighbours
from the whole corpus. Each pass queries all shard indexes with a batch of seeds, then greedily
assigns neighbours to the seeds in order. The search is exact. It prunes shards that cannot contain
a better hit, but its cost is still quadratic in the corpus size.
"""

import math
from collections.abc import Iterable, Iterator
from functools import reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    broadcast,
    col,
    collect_list,
    concat,
    floor,
    get,
    lit,
    monotonically_increasing_id,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)

from brontide.llm.batches import (
    lengths_to_bounds,
    to_string_array,
    apply_text_udf,
    segment_sums,
    to_struct_array,
)
from brontide.llm.bm25 import CorpusStatistics, InvertedIndex
from brontide.llm.frames import keep, working_tables
from brontide.llm.neighbours import (
    NO_HIT,
    TERM_COLUMNS,
    NeighbourSearch,
    pack_rows,
    read_terms,
    term_columns,
    unpack_rows,
)
from brontide.llm.tokenizing import Encoder
from brontide.session import task_slots

WINDOW_TOKENS = 4_096
# Number of consecutive sequence ids per shard, and the size of the remainder packed by one task.
WINDOWS_PER_SHARD = 256

# These limit memory use per pass. A seed whose hits do not fill its window is retried.
_SEEDS_PER_PASS = 2_048
_HITS_PER_PASS = 2**20
# Every pass scans the whole index, so passes are scaled up if a corpus needs more than _PASSES:
# seeds by a factor of up to _MAX_GROWTH, and hits by the square root of that factor.
_PASSES = 12
_MAX_GROWTH = 16
# Text batches of this size keep the working arrays in the CPU cache.
_ENCODING_BYTES = 2**18

_PLACEMENT_COLUMNS = "number bigint, start bigint, length bigint, sequence bigint, offset bigint, score double"


def pack_by_retrieval(
    documents: DataFrame,
    tokenizer_path: Path | str,
    end_id: int,
    window: int = WINDOW_TOKENS,
    windows_per_shard: int = WINDOWS_PER_SHARD,
) -> DataFrame:
    """Split and pack documents into sequences of ``window`` tokens, returning one row per piece.

    Each document is tokenized and terminated with ``end_id``. A piece has its document's ``doc_id``
    and token count ``doc_tokens``, its ``start`` and ``length`` in that document, its
    ``sequence_id`` and ``offset`` in that sequence, its ``bm25`` score against the window's seed
    (null for the seed) and its ``token_ids`` as unsigned little-endian 32-bit integers.

    A neighbour that overflows a window is split. Its remainder has priority as a new seed, unless
    another seed selects it as a neighbour first. Sequences are numbered in the order in which their
    neighbours were assigned, and only the last can be partially filled.

    Every row is packed, even if its id is null or duplicated; null or empty text is encoded as just
    ``end_id``. Score ties go to the smaller ``doc_id``. Other columns are ignored.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    encoder = Encoder(definition)
    vocab_size = encoder.vocabulary_size
    id_type = encoder.id_type
    if not 0 <= end_id < vocab_size:
        raise ValueError(f"The vocabulary has no id {end_id}.")
    encoding = _encode_documents(documents, definition, end_id)
    encoded = keep(
        documents.select("doc_id", encoding.alias("new"))
        .select("doc_id", "new.*", monotonically_increasing_id().alias("row"))
        .withColumn("digest", xxhash64("ids"))
    )
    doc_numbers, lengths = _number_documents(encoded)
    frequencies = _document_frequencies(encoded, vocab_size, id_type)
    corpus = CorpusStatistics(
        len(lengths), lengths.sum() / max(len(lengths), 1), frequencies
    )
    doc_terms = encoded.join(doc_numbers, "row").select("number", *TERM_COLUMNS)
    pass_placements = _places(
        doc_terms, id_type, corpus, lengths, window, windows_per_shard
    )
    placements = reduce(DataFrame.union, map(keep, pass_placements)).join(
        doc_numbers, "number"
    )

    def cast_to_uint32(pieces: pa.Array) -> pa.Array:
        ids, bounds = unpack_rows(pieces, id_type)
        return pack_rows(ids.astype("<u4"), bounds)

    sequence = col("sequence")
    itemsize = id_type.itemsize
    shard = floor(sequence / windows_per_shard)
    piece_tokens = col("ids").substr(
        col("start") * itemsize + 1, col("length") * itemsize
    )
    return encoded.join(placements.hint("shuffle_hash"), "row").select(
        "doc_id",
        "start",
        "length",
        col("n_tokens").alias("doc_tokens"),
        (shiftleft(shard, 32) + sequence % windows_per_shard).alias("sequence_id"),
        "offset",
        when(col("offset") > 0, col("score")).alias("bm25"),
        arrow_udf(cast_to_uint32, "binary")(piece_tokens).alias("token_ids"),
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence, with its unpadded ``token_ids`` and piece ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "token_ids"))).alias(
        "pieces"
    )
    token_ids = aggregate(
        "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            col("pieces.offset").alias("offsets"),
            token_ids.alias("token_ids"),
        )
    )


def _encode_documents(documents: DataFrame, definition: str, end_id: int) -> Column:
    # Python workers reuse broadcast values across tasks, which preserves the encoder's cache.
    broadcast_state = documents.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )

    def encode(strings: pa.Array) -> pa.Array:
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = Encoder(
                broadcast_state.value["definition"]
            )
        encoder = broadcast_state.value["encoder"]
        ids, bounds = unpack_rows(encoder.encode(strings), encoder.id_type)
        ids = np.insert(ids, bounds[1:], end_id)
        bounds = bounds + np.arange(len(bounds))
        return to_struct_array(
            ids=to_string_array(ids, bounds * ids.itemsize),
            n_tokens=np.diff(bounds),
            **term_columns(ids, bounds),
        )

    schema = "struct<ids:binary,n_tokens:bigint,terms:binary,counts:binary,large_counts:binary>"
    return apply_text_udf(encode, col("text"), schema, _ENCODING_BYTES)


def _document_frequencies(
    encoded: DataFrame, terms: int, id_type: np.dtype
) -> np.ndarray:
    def count_partition_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(terms, np.int64)
        for batch in batches:
            counts += np.bincount(
                unpack_rows(batch["terms"], id_type)[0], minlength=terms
            )
        seen_terms = np.flatnonzero(counts)
        yield pa.record_batch({"term": seen_terms, "documents": counts[seen_terms]})

    frequencies = (
        encoded.select("terms")
        .coalesce(task_slots(encoded.sparkSession))
        .mapInArrow(count_partition_terms, "term bigint, documents bigint")
        .groupBy("term")
        .agg(F.sum("documents").alias("documents"))
        .toArrow()
    )
    return np.bincount(
        frequencies["term"].to_numpy(), frequencies["documents"].to_numpy(), terms
    )


def _number_documents(encoded: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """Map each ``row`` to a sequential ``number`` in id order, and return the document lengths.

    Including ``row`` in the sort key spreads even identical documents across partitions.
    """
    sort_cols = "doc_id", "digest", "row"
    ranked = keep(
        encoded.select(*sort_cols, "n_tokens")
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .select("row", "n_tokens", monotonically_increasing_id().alias("rank"))
    )
    # A rank's lower 33 bits hold the position in the partition; the upper bits, the partition id.
    sizes = ranked.select("rank", "n_tokens").toArrow().sort_by("rank")
    partition_offsets = lit(
        lengths_to_bounds(np.bincount(sizes["rank"].to_numpy() >> 33))
    )
    number = (
        get(partition_offsets, shiftright("rank", 33).cast("int")) + col("rank") % 2**33
    )
    return ranked.select("row", number.alias("number")), sizes["n_tokens"].to_numpy()


def _places(
    doc_terms: DataFrame,
    id_type: np.dtype,
    corpus: CorpusStatistics,
    lengths: np.ndarray,
    window: int,
    windows_per_shard: int,
) -> Iterator[DataFrame]:
    """Yield one DataFrame of piece placements for each pass over the shards."""
    spark = doc_terms.sparkSession
    packer = _Packer(lengths, window)
    if lengths.sum() > window * windows_per_shard:
        with working_tables() as store:
            search = NeighbourSearch(doc_terms, id_type, corpus, store)
            for pieces in _pack_in_passes(search, packer, window, windows_per_shard):
                yield spark.createDataFrame(_placement_table(pieces)).coalesce(1)

    first_sequence = packer.sequences
    numbers = np.flatnonzero(packer.left)

    def pack_shard(shard: pa.Table) -> pa.Table:
        return _pack_last_shard(shard, id_type, corpus, window, first_sequence)

    remaining = spark.createDataFrame(
        pa.table({"number": numbers, "left": packer.left[numbers]})
    )
    last_shard = doc_terms.join(broadcast(remaining), "number").withColumn(
        "shard", lit("last")
    )
    yield last_shard.groupBy("shard").applyInArrow(pack_shard, _PLACEMENT_COLUMNS)


class _Packer:
    """Greedily assigns neighbours to seeds and tracks each document's remaining tokens."""

    def __init__(self, lengths: np.ndarray, window: int) -> None:
        self.left, self.sequences = lengths.copy(), 0
        self._lengths, self._window = lengths, window

    def next_seeds(self, count: int) -> np.ndarray:
        """Return up to ``count`` seeds: partially packed documents, then untouched ones in order."""
        is_untouched = self.left == self._lengths
        partially_packed = np.flatnonzero(~is_untouched & (self.left > 0))
        return np.concatenate([partially_packed, np.flatnonzero(is_untouched)[:count]])[
            :count
        ]

    def fill(self, seed: int, numbers: np.ndarray, scores: np.ndarray) -> list[tuple]:
        """Pack a seed with its neighbours and return the resulting pieces.

        The result is empty if the seed is already packed or its unused hits cannot fill the window.
        """
        unused = (numbers != NO_HIT) & (numbers != seed) & (self.left[numbers] > 0)
        numbers, scores = numbers[unused], scores[unused]
        if (
            not self.left[seed]
            or self.left[numbers].sum() < -self.left[seed] % self._window
        ):
            return []
        pieces, offset = [], 0
        for number, score in zip(np.append(seed, numbers), np.append(0.0, scores)):
            while (remaining := int(self.left[number])) and (
                offset or number == seed or remaining >= self._window
            ):
                start = self._lengths[number] - remaining
                length = min(remaining, self._window - offset)
                pieces.append((number, start, length, self.sequences, offset, score))
                self.left[number] -= length
                filled, offset = divmod(offset + length, self._window)
                self.sequences += filled
            if not offset:
                break
        return pieces


def _pack_in_passes(
    search: NeighbourSearch, packer: _Packer, window: int, windows_per_shard: int
) -> Iterator[list[tuple]]:
    """Yield the pieces packed for each batch of seeds, until the remainder fits in one shard."""
    n_windows = int(packer.left.sum()) // window
    scale_factor = min(max(n_windows // (_PASSES * _SEEDS_PER_PASS), 1), _MAX_GROWTH)
    batch_size = max_seeds = _SEEDS_PER_PASS * scale_factor
    # A single-seed batch gets at least one hit per window token, so it always fills its window.
    max_hits = max(int(_HITS_PER_PASS * math.sqrt(scale_factor)), window)
    while (remaining_tokens := int(packer.left.sum())) > window * windows_per_shard:
        seeds, unused = (
            packer.next_seeds(min(batch_size, remaining_tokens // window)),
            packer.left > 0,
        )
        hits = search.best(
            seeds, unused, min(max_hits // len(seeds), int(unused.sum()))
        )
        if pieces := [
            piece
            for seed_hits in zip(seeds, *hits)
            for piece in packer.fill(*seed_hits)
        ]:
            yield pieces
        # When seeds compete for the same documents, shrink the batch to fetch more hits per seed.
        high_contention = 2 * np.count_nonzero(packer.left[seeds]) > len(seeds)
        batch_size = (
            max(len(seeds) // 2, 1)
            if high_contention
            else min(2 * batch_size, max_seeds)
        )


def _pack_last_shard(
    shard: pa.Table,
    id_type: np.dtype,
    corpus: CorpusStatistics,
    window: int,
    first_sequence: int,
) -> pa.Table:
    """Pack the remaining documents in a single task once they fit in one index."""
    shard = shard.sort_by("number")
    terms, bounds, counts = read_terms(shard, id_type)
    numbers = shard["number"].to_numpy()
    remaining = shard["left"].to_numpy()
    consumed = segment_sums(counts.astype(np.int64), bounds) - remaining
    pieces = fill_windows(
        InvertedIndex(terms, bounds, corpus, counts), remaining.tolist(), window
    )
    return _placement_table(
        (
            numbers[document],
            consumed[document] + start,
            length,
            first_sequence + sequence,
            offset,
            score,
        )
        for document, start, length, sequence, offset, score in pieces
    )


def _placement_table(pieces: Iterable[tuple]) -> pa.Table:
    names = ["number", "start", "length", "sequence", "offset", "score"]
    return pa.table([np.array(column) for column in zip(*pieces)], names=names)


def fill_windows(
    index: InvertedIndex, lengths: list[int], window: int
) -> Iterator[tuple[int, int, int, int, int, float]]:
    """Pack one shard, yielding pieces as (document, start, length, sequence, offset, score)."""
    unused = np.ones(len(lengths), np.bool_)
    sequence, offset, seed, scores = 0, 0, None, None
    for _ in lengths:
        if offset == 0:
            document, score = int(unused.argmax()), 0.0
        else:
            if scores is None:
                scores = np.where(unused, index.scores(seed), -1.0)
            document = int(scores.argmax())
            score, scores[document] = scores[document], -1.0
        unused[document], start = False, 0
        while start < lengths[document]:
            if offset == 0:
                seed, scores = document, None
            length = min(lengths[document] - start, window - offset)
            yield document, start, length, sequence, offset, score
            start += length
            filled, offset = divmod(offset + length, window)
            sequence += filled
