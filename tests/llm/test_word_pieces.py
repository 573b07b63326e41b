"""Tests for the WordPiece longest-match automaton against a quadratic greedy reference."""

import re
import string

from hypothesis import given, settings
from hypothesis import strategies as st

from brontide.llm import queries
from brontide.llm.frames import read_table
from brontide.llm.tokenizing import tokenizer_file
from brontide.llm.word_pieces import (
    LongestMatchAutomaton,
    count_word_pieces,
    read_word_pieces,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    with_conflicting_columns,
)

WORD_PATTERN = re.compile(
    rf"[{re.escape(string.punctuation)}]|[0-9A-Za-z\x80-\U0010ffff]+"
)


def tokenize_greedy(word, vocabulary):
    n_pieces, prefix = 0, ""
    while word:
        ends = range(min(len(word), 40), 0, -1)
        end = next((end for end in ends if prefix + word[:end] in vocabulary), 0)
        if not end:
            return 0
        word, n_pieces, prefix = word[end:], n_pieces + 1, "##"
    return n_pieces


def compute_expected_counts(text, vocabulary):
    counts = [
        tokenize_greedy(word, vocabulary) for word in WORD_PATTERN.findall(text or "")
    ]
    return len(counts), sum(max(count, 1) for count in counts), counts.count(0)


@settings(max_examples=500)
@given(
    st.sets(
        st.tuples(st.sampled_from(["", "##"]), st.text("ab", max_size=5)).map("".join)
    ),
    st.text("ab", min_size=1, max_size=14),
)
def test_automaton_counts_match_greedy_reference(vocabulary, word):
    for pieces in (vocabulary, vocabulary | {"a", "b", "##a", "##b"}):
        assert LongestMatchAutomaton(pieces).count(word) == tokenize_greedy(
            word, pieces
        )


def test_handles_edge_case_rows_with_vocabulary_file(spark, tmp_path):
    (tmp_path / "pieces.txt").write_text(
        "a\nthe\nba\n##a\n##aaab\n##de\n,\n", encoding="utf-8"
    )
    pieces = read_word_pieces(tmp_path / "pieces.txt")
    rows = [*EDGE_CASE_ROWS, (1, "a" * 20_000 + ", a?")]
    result_df = count_word_pieces(
        with_conflicting_columns(documents(spark, rows), "n_tokens"), pieces
    )
    assert to_multiset(
        result_df.select("doc_id", "n_words", "n_tokens", "n_unknown")
    ) == to_multiset(
        (doc_id, *compute_expected_counts(text, set(pieces))) for doc_id, text in rows
    )
    assert count_word_pieces(documents(spark, []), pieces).collect() == []


def test_query_counts_match_greedy_reference(spark, realistic_dir):
    vocabulary = set(read_word_pieces(tokenizer_file(queries.WORD_PIECE_VOCABULARY)))
    rows = (
        read_table(spark, realistic_dir, "documents").select("doc_id", "text").collect()
    )
    expected = to_multiset(
        (doc_id, *compute_expected_counts(text, vocabulary)) for doc_id, text in rows
    )
    assert to_multiset(queries.token_counts(spark, realistic_dir)) == expected
