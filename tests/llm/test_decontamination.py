"""Test suffix arrays and benchmark decontamination against brute-force implementations."""

import random
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import size

from brontide.llm import queries, sql
from brontide.llm.decontamination import (
    drop_contaminated,
    longest_matches,
    measure_contamination,
)
from brontide.llm.suffix_array import SuffixArray
from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    generate_text,
    run_text_sql,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_table


def tokenize_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def brute_force_contamination(text, items, window):
    words = tokenize_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item_words = tokenize_words(item)
        width = min(window, len(item_words))
        ngrams = {
            tuple(item_words[pos : pos + width])
            for pos in range(len(item_words) - width + 1)
        }
        for pos in range(len(words) - width + 1) if width else ():
            if tuple(words[pos : pos + width]) in ngrams:
                hit_positions.update(range(pos, pos + width))
                matched_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        len(matched_ids),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


def common_prefix_length(first, second):
    return [*(left == right for left, right in zip(first, second)), False].index(False)


def brute_force_longest_match(text, items, window):
    words, matches = tokenize_words(text), []
    for item_id, item in items:
        item_words = tokenize_words(item)
        for doc_start, item_start in product(range(len(words)), range(len(item_words))):
            length = common_prefix_length(words[doc_start:], item_words[item_start:])
            if length >= min(window, len(item_words)):
                matches.append((length, doc_start, item_id, item_start))
    return min(matches, key=lambda match: (-match[0], match), default=None)


def generate_repetitive_documents(seed, count, max_words):
    rng = random.Random(seed)
    texts = (
        " ".join(rng.choices("aAbc", k=rng.randint(2, max_words))) for _ in range(count)
    )
    return list(enumerate(texts))


@given(st.lists(st.sampled_from([0, 1, 2, 2**30]), max_size=60))
def test_suffixes_are_sorted(symbols):
    text = [*symbols, 0]
    positions = SuffixArray(np.array(text), depth=len(text)).positions
    padded = [(text[pos:] + [0] * pos) for pos in positions]
    assert padded == sorted(padded) and sorted(positions) == list(range(len(text)))


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.sampled_from([0, 1, 1, 1, 2]), max_size=60),
    st.lists(st.sampled_from([1, 1, 1, 2, 3]), max_size=30),
    st.integers(1, 40),
)
def test_search_finds_all_occurrences_of_longest_match(symbols, query, depth):
    # With large symbols, suffix order beyond the depth limit is unspecified.
    text, query = (
        np.array(values, np.int64) << 28 for values in ([*symbols, 0], query)
    )
    suffixes = SuffixArray(text, depth)
    result = suffixes.search(query, np.full(len(query), len(query)))
    first_positions = suffixes.first_places(result.low, result.high)
    for start, length in enumerate(result.length):
        lengths = [
            common_prefix_length(query[start:][:depth], text[pos:])
            for pos in range(len(text))
        ]
        positions = [
            pos
            for pos, match_length in enumerate(lengths)
            if match_length == length > 0
        ]
        assert length == max(lengths) and first_positions[start] == min(
            positions, default=0
        )
        assert (
            sorted(suffixes.positions[result.low[start] : result.high[start]])
            == positions
        )


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 300, "block_bytes": 100}])
def test_contamination_matches_brute_force(spark, sizes):
    items = generate_repetitive_documents(1, 10, 9) + [
        (None, "same ROW"),
        (3, "東京 🙂"),
        (20, None),
        (21, "?!"),
    ]
    rows = generate_repetitive_documents(2, 60, 40) + EDGE_CASE_ROWS
    corpus = with_conflicting_columns(
        documents(spark, rows), "n_words", "contaminated", "item_id"
    )
    result = measure_contamination(
        corpus, documents(spark, items * 2, "item_id"), 5, **sizes
    )
    report = result.select(
        "doc_id", "n_words", "n_hit", size("item_ids"), "contaminated"
    )
    assert to_multiset(report) == to_multiset(
        (doc_id, *brute_force_contamination(text, items, 5)) for doc_id, text in rows
    )


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 300, "block_bytes": 100}])
def test_longest_match_per_document_equals_brute_force(spark, sizes):
    items = generate_repetitive_documents(5, 10, 20)
    rows = [*generate_repetitive_documents(6, 60, 40), (60, "unrelated"), (61, None)]
    corpus = with_conflicting_columns(documents(spark, rows), "longest")
    result = measure_contamination(
        corpus, documents(spark, items[::-1], "item_id"), 5, **sizes
    )
    assert to_multiset(result.select("doc_id", "longest")) == to_multiset(
        (doc_id, brute_force_longest_match(text, items, 5)) for doc_id, text in rows
    )


@pytest.mark.parametrize(
    "words", [["same"], ["to", "and", "fro"], generate_text(7, 60_000).split()]
)
def test_matches_very_long_items_in_full(spark, words):
    item = " ".join(words * (60_000 // len(words)))
    corpus = documents(spark, [(1, f"x {item}")])
    benchmark = documents(spark, [(7, item)], "item_id")
    result = measure_contamination(corpus, benchmark).select("n_hit", "longest")
    assert to_multiset(result) == to_multiset([(60_000, (60_000, 1, 7, 0))])
    assert (
        longest_matches(corpus, benchmark).filter("item_start + length = 60000").count()
        == 60_000
    )


def test_handles_passage_shared_by_all_documents_and_items(spark):
    passage = " ".join(f"item{i}" for i in range(60))
    rows = [(i, f"{passage} end{i}") for i in range(300)]
    result = measure_contamination(
        documents(spark, rows), documents(spark, rows, "item_id")
    )
    assert to_multiset(
        result.select("n_hit", size("item_ids"), "longest")
    ) == to_multiset((61, 300, (61, 0, i, 0)) for i in range(300))


def test_longest_matches_equal_brute_force(spark):
    items = generate_repetitive_documents(3, 5, 25) + [(9, "zz a")]
    rows = generate_repetitive_documents(4, 30, 50)
    expected = []
    for item_id, item in items:
        for item_start in range(len(tokenize_words(item))):
            suffix = tokenize_words(item)[item_start:]
            candidates = []
            for doc_id, text in rows:
                words = tokenize_words(text)
                for doc_start in range(len(words)):
                    candidates.append(
                        (
                            -common_prefix_length(suffix, words[doc_start:]),
                            doc_id,
                            doc_start,
                        )
                    )
            neg_length, doc_id, doc_start = min(candidates)
            expected += [(item_id, item_start, -neg_length, doc_id, doc_start)] * (
                neg_length < 0
            )
    corpus = documents(spark, [*reversed(rows), (50, None)])
    result = longest_matches(
        corpus, documents(spark, items, "item_id"), shard_bytes=400
    )
    assert to_multiset(result) == to_multiset(expected)


def test_drops_documents_at_five_percent_threshold(spark):
    passage = " ".join(f"item{i}" for i in range(13))
    rows = [
        (1, f"{generate_text(1, 247)} {passage}"),
        (2, f"{generate_text(2, 248)} {passage}"),
        *EDGE_CASE_ROWS,
    ]
    corpus = with_conflicting_columns(documents(spark, rows), "contaminated")
    benchmark = documents(spark, [(1, passage)], "item_id")
    assert to_multiset(drop_contaminated(corpus, benchmark)) == to_multiset(
        corpus.filter("NOT doc_id <=> 1")
    )
    spans = (
        measure_contamination(corpus, benchmark).filter("doc_id = 2").first().hit_spans
    )
    assert [tuple(span) for span in spans] == [(248, 261)]


def test_empty_tables(spark):
    docs = documents(spark, EDGE_CASE_ROWS[:6])
    empty_df = documents(spark, [])
    assert to_multiset(
        drop_contaminated(docs, empty_df.toDF("item_id", "text"))
    ) == to_multiset(docs)
    assert measure_contamination(empty_df, docs.toDF("item_id", "text")).collect() == []
    assert longest_matches(docs, empty_df.toDF("item_id", "text")).collect() == []


def test_query_matches_sql_baseline(spark, realistic_dir):
    expected = run_text_sql(sql.CONTAMINATION_BY_DOCUMENT, realistic_dir)
    assert any(expected["contaminated"].to_pylist())
    assert_same_table(queries.benchmark_contamination(spark, realistic_dir), expected)
