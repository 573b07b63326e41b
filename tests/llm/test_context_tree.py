"""Test context-tree weighting against its recursive definition, using exact fractions."""

import math
import zlib
from collections import Counter
from fractions import Fraction
from functools import cache

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, median

from brontide.llm import queries, sql
from brontide.llm.context_tree import score_by_context_tree
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    run_text_sql,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows_equal, assert_same_table


def get_bit_contexts(text, depth):
    """Yield (bit prefix within the byte, preceding bytes in reverse order, bit) for each bit."""
    data = b"\xff" * depth + (text or "").encode().lower() + b"\xff"
    for pos in range(depth, len(data)):
        bits = f"{data[pos]:08b}"
        yield from (
            (bits[:i], data[pos - depth : pos][::-1], bits[i]) for i in range(8)
        )


def compute_weighted_probability(samples, depth):
    """Average the KT estimate of (context, bit) samples with the product over child contexts."""
    kt_estimate, counts = Fraction(1), Counter()
    for total, (_, bit) in enumerate(samples):
        kt_estimate *= Fraction(2 * counts[bit] + 1, 2 * total + 2)
        counts[bit] += 1
    if depth == 0:
        return kt_estimate
    child_product = math.prod(
        compute_weighted_probability(
            [(context[1:], bit) for context, bit in samples if context[0] == byte],
            depth - 1,
        )
        for byte in {context[0] for context, _ in samples}
    )
    return (kt_estimate + child_product) / 2


@pytest.mark.parametrize(("depth", "travelling_keys"), [(4, 20), (1, 0)])
def test_scores_match_recursive_definition(spark, depth, travelling_keys):
    rows = [(i, generate_text(i, 6)) for i in range(8)] + EDGE_CASE_ROWS[:-1]
    train_texts = [text for doc_id, text in rows if doc_id is not None and doc_id % 2]
    train_samples = [
        sample for text in train_texts for sample in get_bit_contexts(text, depth)
    ]

    @cache
    def log10_probability(prefix, context, bit):
        samples = [
            (ctx, value)
            for bit_prefix, ctx, value in train_samples
            if bit_prefix == prefix
        ]
        return math.log10(
            compute_weighted_probability([*samples, (context, bit)], depth)
            / compute_weighted_probability(samples, depth)
        )

    def score(text):
        return sum(
            log10_probability(*sample) for sample in get_bit_contexts(text, depth)
        )

    expected = [
        (doc_id, len((text or "").encode()), score(text)) for doc_id, text in rows
    ]
    corpus = with_conflicting_columns(
        documents(spark, rows), "score", "key", "row", "bytes", "learns"
    )
    result = score_by_context_tree(
        corpus, col("doc_id") % 2 == 1, depth, travelling_keys
    )
    assert_rows_equal(result.select("doc_id", "n_bytes", "score"), expected)


def test_untrained_model_scores_eight_bits_per_byte(spark):
    result = score_by_context_tree(
        documents(spark, EDGE_CASE_ROWS), lit(False), depth=1
    ).collect()
    assert [row.bits_per_byte for row in result] == pytest.approx(
        [8] * len(EDGE_CASE_ROWS)
    )
    assert {(row.n_known, row.train_tokens) for row in result} == {(0, 0)}
    assert max(row.n_tokens for row in result) == 40_001


def test_empty_input_returns_no_scores(spark):
    assert (
        score_by_context_tree(documents(spark, []), lit(True), depth=0).collect() == []
    )


def test_query_matches_sql_baseline_and_compresses_held_out_text(spark, realistic_dir):
    scores = queries.language_model_scores(spark, realistic_dir)
    ids = [row.doc_id for row in scores.select("doc_id").collect()]
    held_out = [zlib.crc32(str(doc_id).encode()) % 5 == 1 for doc_id in ids]
    folds = pa.table({"doc_id": ids, "held_out": held_out})
    expected = run_text_sql(sql.UNIGRAM_SCORES, realistic_dir, folds=folds)
    assert_same_table(scores.select(expected.column_names), expected)
    assert scores.filter("held_out").agg(median("bits_per_byte")).first()[0] < 2.6
