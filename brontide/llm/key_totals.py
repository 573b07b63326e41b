"""Count keys such as words or n-grams across a corpus, and sum per-key values for each document.

The key table grows with the corpus and stays distributed. A bounded number of its most frequent
keys are broadcast and serve nearly all lookups without a shuffle. The remaining rare keys go
through a join, which therefore has no hot keys to cause skew.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    explode,
    floor,
    lit,
    log2,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    struct,
)

from brontide.llm.batches import (
    Items,
    to_list_array,
    apply_text_udf,
    segment_sums,
    iter_slices,
    to_struct_array,
)
from brontide.llm.frames import keep

# Only keys of up to 64 bytes are broadcast, which keeps the broadcast table under 40 MB.
MAX_BROADCAST_KEYS = 400_000
_BROADCAST_KEY_BYTES = 64
_SLICES_PER_MERGE = 16


@dataclass(frozen=True)
class KeyExtractor:
    """A key extraction function, the keys' Spark type, and the bytes of text to process at once."""

    of_texts: Callable[[pa.Array], Items]
    kind: str
    slice_bytes: int


@dataclass(frozen=True)
class KeyTable:
    """Materialized ``rows`` with a ``key``, its corpus frequency (``uses``) and doubles to sum."""

    keys: KeyExtractor
    rows: DataFrame

    def value_names(self) -> list[str]:
        """Return the names of the value columns to sum."""
        return [name for name in self.rows.columns if name not in ("key", "uses")]


def count_keys(
    documents: DataFrame, extractor: KeyExtractor, is_training: Column
) -> DataFrame:
    """Count each ``key`` in all documents (``uses``) and in training documents (``count``)."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_counts = (
            counts for batch in batches for counts in _count_slices(batch, extractor)
        )
        for chunk in batched(partial_counts, _SLICES_PER_MERGE):
            yield from _merge_counts(*zip(*chunk)).to_batches(100_000)
        pa.default_memory_pool().release_unused()

    text = make_valid_utf8(F.col("text").cast("string"))
    return (
        documents.select(
            text.alias("text"), is_training.eqNullSafe(True).alias("learns")
        )
        .mapInArrow(count_partition, f"key {extractor.kind}, uses bigint, count bigint")
        .groupBy("key")
        .agg(F.sum("uses").alias("uses"), F.sum("count").alias("count"))
    )


def _count_slices(batch: pa.RecordBatch, extractor: KeyExtractor) -> Iterator[tuple]:
    for is_training in (True, False):
        texts = batch["text"].filter(pc.equal(batch["learns"], is_training))
        for text_slice in iter_slices(texts, extractor.slice_bytes):
            keys, counts = (
                extractor.of_texts(texts[text_slice]).values.value_counts().flatten()
            )
            total_counts = counts.to_numpy().astype(np.int32)
            yield keys, total_counts, total_counts * is_training


def _merge_counts(
    keys: Sequence[pa.Array],
    total_counts: Sequence[np.ndarray],
    train_counts: Sequence[np.ndarray],
) -> pa.Table:
    encoded = pa.concat_arrays(keys).dictionary_encode()
    totals = (
        np.bincount(encoded.indices, np.concatenate(counts))
        for counts in (total_counts, train_counts)
    )
    columns = [encoded.dictionary, *(total.astype(np.int64) for total in totals)]
    return pa.table(columns, ["key", "uses", "count"])


def sum_key_values(
    documents: DataFrame,
    tables: dict[str, KeyTable],
    max_broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Return each row's ``doc_id`` and one struct per table with ``n_keys`` and the value sums."""
    lookups = (
        _broadcast_lookup(table, max_broadcast_keys).alias(name)
        for name, table in tables.items()
    )
    partial_df = documents.select("doc_id", *lookups).withColumn(
        "row", monotonically_increasing_id()
    )
    result_df = partial_df = keep(partial_df)
    for name, table in tables.items():
        value_cols = table.value_names()
        rare_key_sums_df = (
            partial_df.select("row", explode(F.col(name)["rest"]).alias("key"))
            .join(table.rows, "key")
            .groupBy("row")
            .agg(struct(*(F.sum(col).alias(col) for col in value_cols)).alias("rest"))
        )
        sums = (
            (F.col(name)[col] + coalesce(F.col("rest")[col], lit(0.0))).alias(col)
            for col in value_cols
        )
        totals = struct(F.col(name)["n_keys"].alias("n_keys"), *sums)
        result_df = (
            result_df.join(rare_key_sums_df, "row", "left")
            .withColumn(name, totals)
            .drop("rest")
        )
    return result_df.drop("row")


def _broadcast_lookup(table: KeyTable, max_broadcast_keys: int) -> Column:
    """Sum the values of each text's broadcast keys and return its unmatched keys in ``rest``."""
    extractor = table.keys
    value_cols = table.value_names()
    frequent_keys = (
        _most_frequent_keys(table.rows, max_broadcast_keys)
        .drop("uses")
        .toArrow()
        .combine_chunks()
    )
    broadcast_table = table.rows.sparkSession.sparkContext.broadcast(frequent_keys)

    def look_up(texts: pa.Array) -> pa.Array:
        items = extractor.of_texts(texts)
        lookup_table = broadcast_table.value
        indices = pc.index_in(items.values, lookup_table["key"].cast(items.values.type))
        indices = indices.fill_null(len(lookup_table)).to_numpy()
        misses = np.flatnonzero(indices == len(lookup_table))
        sums = {
            col: segment_sums(np.append(lookup_table[col], 0.0)[indices], items.bounds)
            for col in value_cols
        }
        unmatched_keys = to_list_array(
            items.values.take(misses), np.searchsorted(misses, items.bounds)
        )
        return to_struct_array(n_keys=items.counts(), **sums, rest=unmatched_keys)

    value_fields = "".join(f"{col}:double," for col in value_cols)
    return_type = f"struct<n_keys:bigint,{value_fields}rest:array<{extractor.kind}>>"
    return apply_text_udf(look_up, F.col("text"), return_type, extractor.slice_bytes)


def _most_frequent_keys(df: DataFrame, limit: int) -> DataFrame:
    """Return up to ``limit`` of the most frequent short keys, using a histogram to avoid a sort."""
    short_keys_df = df.filter(
        octet_length(F.col("key").cast("string")) <= _BROADCAST_KEY_BYTES
    )
    bucket_col = floor(4 * log2("uses"))
    min_bucket, cumulative_keys = math.inf, 0
    for bucket, num_keys in sorted(
        short_keys_df.groupBy(bucket_col).count().collect(), reverse=True
    ):
        cumulative_keys += num_keys
        if cumulative_keys <= limit:
            min_bucket = bucket
    return short_keys_df.filter(bucket_col >= min_bucket)
