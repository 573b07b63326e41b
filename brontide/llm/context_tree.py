"""Score texts by context-tree weighting (Willems, Shtarkov and Tjalkens, 1995).

Each byte is decomposed into eight binary decisions. A *node* is identified by the preceding bits of
the current byte plus a context of preceding bytes, and counts the zeros and ones observed there.
Its Krichevsky-Trofimov (KT) estimate is mixed with those of its children, which have one more byte
of context, weighted by their likelihood on the training texts. The result averages over all context
trees up to the full depth.

Each tree level is a table. Log likelihoods are aggregated bottom-up and predictions are mixed
top-down. A node has at most 256 children, which limits skew in the grouping and join keys.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    exp,
    greatest,
    inline,
    lit,
    log,
    log10,
    log1p,
    shiftright,
    struct,
    when,
)

from brontide.llm.batches import SLICE_BYTES, Items, Texts
from brontide.llm.frames import keep, working_tables
from brontide.llm.key_totals import (
    MAX_BROADCAST_KEYS,
    KeyExtractor,
    KeyTable,
    count_keys,
    sum_key_values,
)
from brontide.llm.unigrams import fit_unigrams

DEPTH = 4
# A byte and its context must fit in a signed 64-bit key.
MAX_DEPTH = 6
# This byte never occurs in UTF-8. It pads the context at the start of a text and marks its end.
BOUNDARY = 0xFF


def score_by_context_tree(
    documents: DataFrame,
    learn_from: Column,
    depth: int = DEPTH,
    max_broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Train on all rows where ``learn_from`` is true, then score each row's full ``text``.

    Returns ``doc_id``, the text's log10 probability ``score``, ``n_bytes``, and its code length in
    ``bits_per_byte``, along with the columns of the :mod:`unigram <brontide.llm.unigrams>` baseline.
    ASCII letters are lowercased, and the end-of-text marker is encoded as one extra byte.

    A null or empty text consists of that marker alone. Duplicate rows count separately in both
    training and scoring. Without training data, every byte costs eight bits. Other columns are
    ignored.
    """
    baseline = fit_unigrams(documents, learn_from)
    tables = {
        "bytes": fit_context_tree(documents, learn_from, depth),
        "words": baseline.table,
    }
    totals = sum_key_values(documents, tables, max_broadcast_keys)
    score = col("bytes.log10_probability")
    n_symbols = col("bytes.n_keys")
    score_cols = {
        "score": score,
        "n_bytes": n_symbols - 1,
        "bits_per_byte": -score / math.log10(2) / n_symbols,
    }
    return totals.withColumns(baseline.columns(col("words")) | score_cols).drop(*tables)


def fit_context_tree(
    documents: DataFrame, learn_from: Column, depth: int = DEPTH
) -> KeyTable:
    """Estimate the ``log10_probability`` of each (context, byte) pair found in any document."""
    if not 0 <= depth <= MAX_DEPTH:
        raise ValueError(f"The depth must be from 0 to {MAX_DEPTH} bytes.")
    extractor = KeyExtractor(
        partial(bytes_in_context, depth=depth), "bigint", SLICE_BYTES
    )
    with working_tables() as store:
        decisions = _explode_bit_decisions(
            store(count_keys(documents, extractor, learn_from))
        )
        bit_counts = (F.sum(col("count") * bit) for bit in (1 - col("bit"), col("bit")))
        leaves = (
            decisions.groupBy("node").agg(*bit_counts).toDF("node", "zeros", "ones")
        )
        levels = [
            store(
                leaves.withColumns(
                    {"evidence": _kt_log_probability(), "trust": lit(1.0)}
                )
            )
        ]
        for parent_depth in reversed(range(depth)):
            levels.insert(0, store(_compute_parent_weights(levels[0], parent_depth)))

        mixed = _mix_estimates(
            levels[0].withColumns({"zero": lit(0), "one": lit(0), "left": lit(1)})
        )
        for parent_depth, nodes in enumerate(levels[1:]):
            parents = mixed.withColumnRenamed("node", "parent")
            mixed = _mix_estimates(
                nodes.withColumn("parent", _ancestor_node(parent_depth)).join(
                    parents, "parent"
                )
            )
        bit_probability = when(col("bit") == 1, col("one")).otherwise(col("zero"))
        log_probabilities = (
            decisions.join(mixed, "node")
            .groupBy("key", "uses")
            .agg(F.sum(log10(bit_probability)).alias("log10_probability"))
        )
        return KeyTable(extractor, keep(log_probabilities))


def bytes_in_context(strings: pa.Array, depth: int) -> Items:
    """Pack each byte or end-of-text marker and its ``depth`` preceding bytes into an integer key."""
    texts = Texts.of(strings).lower()
    data = np.frombuffer(texts.data, np.uint8)
    padded = np.insert(
        data, np.concatenate([np.zeros(7, np.int64), texts.bounds[1:]]), BOUNDARY
    )
    bounds = texts.bounds + np.arange(len(texts.bounds))
    keys = np.ndarray(bounds[-1], ">i8", padded, strides=(1,)).astype(np.int64)
    keys &= 256 ** (depth + 1) - 1
    for offset in range(depth):
        # Pad the initial context with BOUNDARY so that the previous text does not leak into it.
        positions = bounds[:-1] + offset
        keys[positions[positions < bounds[1:]]] |= 256 ** (depth + 1) - 256 ** (
            offset + 1
        )
    return Items(pa.array(keys), bounds)


def _explode_bit_decisions(ngrams: DataFrame) -> DataFrame:
    """Explode each key into eight rows, one per bit.

    A node ID packs the context, a sentinel 1 bit and the preceding bits of the current byte.
    """
    with_sentinel = col("key").bitwiseAND(255) + 256
    context = col("key") - col("key").bitwiseAND(255)
    decisions = (
        struct(
            (context + shiftright(with_sentinel, shift + 1)).alias("node"),
            shiftright(with_sentinel, shift).bitwiseAND(1).alias("bit"),
        )
        for shift in range(8)
    )
    return ngrams.select("*", inline(array(*decisions)))


def _ancestor_node(depth: int) -> Column:
    """Return the node ID for the same decision with its context cut to the last ``depth`` bytes."""
    return col("node").bitwiseAND(256 ** (depth + 1) - 1)


def _compute_parent_weights(nodes: DataFrame, parent_depth: int) -> DataFrame:
    """Aggregate ``nodes`` into their parent level and compute its mixture weights.

    ``evidence`` is the log of the mean of two likelihoods of a node's bits: under its own KT
    estimate and under its children. ``trust`` is the posterior weight of its own estimate.
    """
    parents = (
        nodes.groupBy(_ancestor_node(parent_depth).alias("node"))
        .agg(F.sum("zeros"), F.sum("ones"), F.sum("evidence"))
        .toDF("node", "zeros", "ones", "deeper")
        .withColumn("own", _kt_log_probability())
    )
    log_ratio = col("deeper") - col("own")
    log_evidence = (
        greatest("own", "deeper") + log1p(exp(-F.abs(log_ratio))) - math.log(2)
    )
    kt_weight = 1 / (1 + exp(log_ratio))
    return parents.select(
        "node",
        "zeros",
        "ones",
        log_evidence.alias("evidence"),
        kt_weight.alias("trust"),
    )


def _mix_estimates(nodes: DataFrame) -> DataFrame:
    """Add each node's weighted estimate to its ancestors' mixture; ``left`` is the remaining weight."""
    scale = col("left") * col("trust") / (col("zeros") + col("ones") + 1)
    return nodes.select(
        "node",
        (col("zero") + scale * (col("zeros") + 0.5)).alias("zero"),
        (col("one") + scale * (col("ones") + 0.5)).alias("one"),
        (col("left") * (1 - col("trust"))).alias("left"),
    )


def _kt_log_probability() -> Column:
    """Return the KT log probability of a node's bit sequence, which is independent of bit order."""
    zeros, ones = col("zeros"), col("ones")
    log_numerator = _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5)
    return log_numerator - _log_gamma(zeros + ones + 1.0) - math.log(math.pi)


def _log_gamma(x: Column) -> Column:
    """Approximate log-gamma with Stirling's series at ``x + 8``, where it is accurate to 11 decimals."""
    z = x + 8
    series = (
        1 / 12 - (1 / 360 - (1 / 1260 - 1 / 1680 / (z * z)) / (z * z)) / (z * z)
    ) / z
    rising_factorial = math.prod((x + step for step in range(1, 8)), start=x)
    return (
        (z - 0.5) * log(z)
        - z
        + 0.5 * math.log(2 * math.pi)
        + series
        - log(rising_factorial)
    )
