"""Tests for tokenization, BM25 and packing, against the reference tokenizer and BM25 formula."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from brontide.llm import neighbours, packing, queries, tokenizing
from brontide.llm.batches import lengths_to_bounds
from brontide.llm.bm25 import K1, B, CorpusStatistics, InvertedIndex, term_counts
from brontide.llm.frames import read_table, working_tables
from brontide.llm.packing import assemble_sequences, pack_by_retrieval
from brontide.llm.tokenizing import Encoder, tokenizer_file
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)

EDGE_CASE_FRAGMENTS = [
    "It's",
    "we'LL",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "ΟΔΟΣ",
    "é",
    "≮",
]


@pytest.fixture(scope="module")
def path():
    return tokenizer_file(queries.PACKING_TOKENIZER)


@pytest.fixture(scope="module", params=[queries.PACKING_TOKENIZER, "byte_bpe_50k.json"])
def encoder(request):
    return Encoder(tokenizer_file(request.param).read_text(encoding="utf-8"))


def encode_texts(tokenizer_path, texts):
    tokenizer = Encoder(tokenizer_path.read_text(encoding="utf-8")).tokenizer
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]


def assert_gapless(pieces, window_size):
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id] and piece.length > 0
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= window_size
    return sum(sequence_lengths.values()) / (window_size * len(sequence_lengths))


@settings(deadline=None, max_examples=200)
@given(
    texts=st.lists(
        st.lists(
            st.sampled_from([*EDGE_CASE_FRAGMENTS, *" \n\v\x1c '.,aßíàZ7"])
            | st.text(max_size=2)
        ).map("".join),
        max_size=4,
    )
)
def test_cached_encoding_matches_tokenizer(encoder, texts):
    encoded = encoder.encode(pa.array(texts, pa.string())).to_pylist()
    for text, ids in zip(texts, encoded, strict=True):
        expected = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, encoder.id_type).tolist() == expected


def test_small_cache_distinguishes_similar_words(encoder, monkeypatch):
    monkeypatch.setattr(tokenizing, "CACHED_WORDS", 64)
    fresh_encoder = Encoder(encoder.tokenizer.to_str())
    # Synthetic words that, at each length, differ only in their suffix.
    similar_words = [
        "a" * size + suffix for size in range(1, 40) for suffix in ("", "b", "\0", "é")
    ]
    for text in [*similar_words, " ".join(similar_words * 2), "", *similar_words]:
        ids = fresh_encoder.encode(pa.array([text]))[0].as_py()
        expected = fresh_encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, fresh_encoder.id_type).tolist() == expected


def test_one_byte_term_counts_round_trip_with_overflow():
    counts = [1, 254, 255, 256, 70_000, 3, 300]
    ids = np.repeat(np.arange(7, dtype="<u2"), counts)
    bounds = lengths_to_bounds(counts)[[0, 3, 5, 6, 7]]
    table = pa.table(neighbours.term_columns(ids, bounds))
    assert neighbours.read_terms(table, ids.dtype)[2].tolist() == counts
    assert neighbours.read_terms(table.take([3, 1]), ids.dtype)[2].tolist() == [
        300,
        256,
        70_000,
    ]
    assert len(b"".join(table["counts"].to_pylist())) == len(counts)


def test_index_scores_match_bm25_formula():
    rng = np.random.default_rng(1)
    texts = [rng.zipf(1.3, rng.integers(1, 30)) % 50 for _ in range(40)]
    doc_freqs = np.array([sum(term in text for text in texts) for term in range(50)])
    stats = CorpusStatistics(40, 15.0, doc_freqs)
    index = InvertedIndex(
        np.concatenate(texts), lengths_to_bounds([len(text) for text in texts]), stats
    )

    def bm25_weight(term, text):
        idf = max(math.log((40 - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5)), 0)
        tf = (text == term).sum()
        return idf * tf * (K1 + 1) / (tf + K1 * (1 - B + B * len(text) / 15))

    for seed, query in enumerate(texts):
        expected = [
            sum(bm25_weight(term, text) for term in set(query)) for text in texts
        ]
        assert index.scores(seed) == pytest.approx(expected)


def test_search_prunes_most_pairs_but_none_meeting_threshold():
    rng = np.random.default_rng(2)
    texts = [rng.zipf(1.2, rng.integers(1, 90)) % 400 for _ in range(1_000)]
    ids = np.concatenate(texts)
    bounds = lengths_to_bounds([len(text) for text in texts])
    terms, term_bounds, _ = term_counts(ids, bounds)
    index = InvertedIndex(
        ids, bounds, CorpusStatistics(1_000, 45.0, np.bincount(terms))
    )
    expected = np.array([index.scores(seed) for seed in range(20)])
    thresholds = np.sort(expected)[:, -3]
    thresholds[::2] = expected[::2].max(axis=1) + 1
    actual = np.full(expected.shape, -1.0)
    for query_ids, hits, scores in index.search(
        terms[: term_bounds[20]], term_bounds[:21], thresholds
    ):
        actual[np.ix_(query_ids, hits)] = scores
    is_scored = actual >= 0
    assert is_scored[expected >= thresholds[:, None]].all()
    assert (actual[is_scored] == expected[is_scored]).all()
    assert not is_scored[::2].any() and is_scored.mean() < 0.05


@pytest.fixture(scope="module")
def bilingual():
    """Return a shard index, 40 queries from each of two vocabularies, and all expected scores.

    The shard uses one vocabulary, apart from a few documents that mix both.
    """
    rng = np.random.default_rng(3)
    native, foreign = (
        [vocab_offset + rng.zipf(1.2, rng.integers(30, 90)) % 300 for _ in range(800)]
        for vocab_offset in (0, 300)
    )
    for i in range(7, 800, 40):
        native[i] = np.append(native[i], foreign[i])
    stats = CorpusStatistics(1_600, 60.0, np.bincount(count_terms(native + foreign)[0]))
    terms, bounds, counts = count_terms(native + foreign)
    full_index = InvertedIndex(terms, bounds, stats, counts)
    expected = np.array([full_index.scores(seed)[:800] for seed in range(760, 840)])
    terms, bounds, counts = count_terms(native)
    return (
        InvertedIndex(terms, bounds, stats, counts),
        native[-40:] + foreign[:40],
        expected,
    )


def count_terms(texts):
    return term_counts(
        np.concatenate(texts), lengths_to_bounds([len(text) for text in texts])
    )


def test_exact_scoring_is_limited_to_pairs_meeting_threshold(bilingual):
    index, query_texts, expected = bilingual
    thresholds = np.sort(expected)[:, -5]
    actual = np.full(expected.shape, -1.0)
    for query_ids, hits, scores in index.search(
        *count_terms(query_texts)[:2], thresholds
    ):
        actual[np.ix_(query_ids, hits)] = scores
    meets_threshold = expected >= thresholds[:, None]
    assert (actual[meets_threshold] == expected[meets_threshold]).all()
    assert (actual >= 0).sum() < 1.05 * meets_threshold.sum()


def test_foreign_vocabulary_queries_score_only_mixed_documents(bilingual, monkeypatch):
    (index, query_texts, expected), pair_counts, rough_scores = (
        bilingual,
        [],
        InvertedIndex._rough_scores,
    )

    def spy_rough_scores(shard, query_batch, *args):
        pair_counts.append(len(query_batch) * shard.size)
        return rough_scores(shard, query_batch, *args)

    monkeypatch.setattr(InvertedIndex, "_rough_scores", spy_rough_scores)
    results = index.hits(
        *count_terms(query_texts[40:])[:2], expected[40:].max(axis=1), 1
    )
    top_pairs = {
        pair for query_ids, hits, _ in results for pair in zip(query_ids, hits)
    }
    assert top_pairs == set(enumerate(expected[40:].argmax(axis=1)))
    assert sum(pair_counts) <= 40 * 20


@pytest.mark.parametrize("quota", [2, 9])
def test_hits_exceeding_task_quota_are_not_dropped(spark, monkeypatch, quota):
    monkeypatch.setattr(neighbours, "_quota", lambda depth, share: quota)
    monkeypatch.setattr(neighbours, "_TERMS_PER_PART", 500)
    rng = np.random.default_rng(4)
    texts = [
        rng.integers(0, 99, rng.integers(1, 30)).astype("<u2") for _ in range(50)
    ] * 4
    ids = np.concatenate(texts)
    bounds = lengths_to_bounds([len(text) for text in texts])
    stats = CorpusStatistics(200, 15.0, np.bincount(count_terms(texts)[0]))
    table = pa.table({"number": np.arange(200), **neighbours.term_columns(ids, bounds)})
    index = InvertedIndex(ids, bounds, stats)
    is_unused = np.arange(200) % 7 > 0
    with working_tables() as store:
        search = neighbours.NeighbourSearch(
            spark.createDataFrame(table), ids.dtype, stats, store
        )
        doc_indices, scores = search.best(np.arange(50), is_unused, 40)
    expected = np.array(
        [np.where(is_unused, index.scores(seed), -1) for seed in range(50)]
    )
    assert (doc_indices == np.argsort(-expected, kind="stable")[:, :40]).all()
    assert (scores == np.take_along_axis(expected, doc_indices, 1)).all()


def test_each_window_contains_one_topic(spark, path):
    topics = [
        "cat dog pet",
        "sun moon star",
        "red green blue",
        "tea milk sugar",
        "king queen son",
    ]
    rows = [(doc_id, topics[doc_id % 5]) for doc_id in range(20)]
    pieces = pack_by_retrieval(documents(spark, rows), path, 2, window=16).collect()
    assert len({(piece.sequence_id, piece.doc_id % 5) for piece in pieces}) == 5
    assert all(piece.offset == 4 * (piece.doc_id // 5) for piece in pieces)


def assert_best_unused_neighbours(pieces, encoded_docs):
    """Replay the windows in order, checking each neighbour against brute-force BM25 scores."""
    terms = sorted({term for tokens in encoded_docs for term in tokens})
    tf = np.array([[tokens.count(term) for term in terms] for tokens in encoded_docs])
    lengths = tf.sum(axis=1)
    doc_freqs = (tf > 0).sum(axis=0)
    idf = np.maximum(
        np.log((len(encoded_docs) - doc_freqs + 0.5) / (doc_freqs + 0.5)), 0
    )
    length_norm = K1 * (1 - B + B * lengths / lengths.mean())
    scores = (tf > 0) @ (idf * tf * (K1 + 1) / (tf + length_norm[:, None])).T
    remaining = lengths.copy()
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        if piece.offset == 0:
            seed = piece.doc_id
        else:
            assert piece.bm25 == pytest.approx(scores[seed, piece.doc_id])
            assert piece.bm25 == pytest.approx(scores[seed, remaining > 0].max())
        assert piece.start == lengths[piece.doc_id] - remaining[piece.doc_id]
        remaining[piece.doc_id] -= piece.length
    assert not remaining.any()


def test_seeds_get_best_neighbours_across_shards(spark, path):
    texts = [generate_text(i % 120, 3 + i % 17) for i in range(300)] + [
        generate_text(7, 200)
    ]
    docs_df = documents(spark, enumerate(texts))
    pieces = pack_by_retrieval(
        docs_df, path, 2, window=128, windows_per_shard=8
    ).collect()
    assert len({piece.sequence_id >> 32 for piece in pieces}) > 4
    assert_best_unused_neighbours(pieces, encode_texts(path, texts))
    assert assert_gapless(pieces, 128) > 0.97


def test_seeds_are_requeried_when_hits_are_already_packed(spark, path, monkeypatch):
    monkeypatch.setattr(packing, "_HITS_PER_PASS", 64)
    texts = ["one row many times"] * 25 + [generate_text(i, 3) for i in range(35)]
    docs_df = documents(spark, enumerate(texts))
    pieces = pack_by_retrieval(
        docs_df, path, 2, window=48, windows_per_shard=3
    ).collect()
    assert_best_unused_neighbours(pieces, encode_texts(path, texts))


def generate_three_vocabulary_texts(count):
    letters = "abdefghiklmnoprstuvw"
    alphabets = [
        str.maketrans(letters, letters[shift:] + letters[:shift]) for shift in (0, 3, 7)
    ]
    return [
        generate_text(i % 150, 3 + i % 15).translate(alphabets[i % 3])
        for i in range(count)
    ]


def test_thresholds_from_small_sample_miss_no_neighbours(spark, path, monkeypatch):
    monkeypatch.setattr(packing, "_HITS_PER_PASS", 1_024)
    monkeypatch.setattr(neighbours, "_FLOOR_DOCUMENTS", 24)
    monkeypatch.setattr(neighbours, "_SAMPLE_DOCUMENTS", 4)
    texts = generate_three_vocabulary_texts(300) + [""] * 4
    docs_df = documents(spark, enumerate(texts))
    pieces = pack_by_retrieval(
        docs_df, path, 2, window=64, windows_per_shard=16
    ).collect()
    assert_best_unused_neighbours(pieces, encode_texts(path, texts))


def test_large_corpus_increases_pass_size_not_pass_count(spark, path, monkeypatch):
    pass_sizes = []
    next_seeds = packing._Packer.next_seeds

    def spy_next_seeds(packer, count):
        pass_sizes.append(count)
        return next_seeds(packer, count)

    monkeypatch.setattr(packing._Packer, "next_seeds", spy_next_seeds)
    monkeypatch.setattr(packing, "_SEEDS_PER_PASS", 2)
    monkeypatch.setattr(packing, "_PASSES", 3, raising=False)
    texts = generate_three_vocabulary_texts(150)
    docs_df = documents(spark, enumerate(texts))
    pieces = pack_by_retrieval(
        docs_df, path, 2, window=64, windows_per_shard=8
    ).collect()
    assert len({piece.sequence_id for piece in pieces}) > 40 and len(pass_sizes) <= 5
    assert_best_unused_neighbours(pieces, encode_texts(path, texts))


def test_edge_case_rows_are_fully_packed_and_duplicates_spread_across_shards(
    spark, path
):
    rows = EDGE_CASE_ROWS + [(7, "one row many times")] * 2_000
    docs_df = with_conflicting_columns(
        documents(spark, rows), "ids", "shard", "route", "offset", "new"
    )
    packed_df = pack_by_retrieval(docs_df, path, 2, window=64, windows_per_shard=16)
    pieces = packed_df.collect()
    encoded_docs = encode_texts(path, [text for _, text in rows])
    assert_gapless(pieces, 64)
    assert Counter(
        (piece.doc_id, piece.doc_tokens, piece.start + position, token)
        for piece in pieces
        for position, token in enumerate(np.frombuffer(piece.token_ids, "<u4").tolist())
    ) == Counter(
        (row[0], len(tokens), *entry)
        for row, tokens in zip(rows, encoded_docs)
        for entry in enumerate(tokens)
    )
    assert (
        max(Counter(p.sequence_id >> 32 for p in pieces if p.doc_id == 7).values())
        < 400
    )
    expected = defaultdict(bytes)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        expected[piece.sequence_id] += piece.token_ids
    assert {
        row.sequence_id: row.token_ids
        for row in assemble_sequences(packed_df).collect()
    } == expected


def test_empty_input_returns_no_pieces(spark, path):
    assert pack_by_retrieval(documents(spark, []), path, 2).collect() == []


def test_query_packs_every_token_once_with_little_padding(spark, realistic_dir, path):
    texts = dict(
        read_table(spark, realistic_dir, "documents").select("doc_id", "text").collect()
    )
    encoded_docs = dict(zip(texts, encode_texts(path, texts.values())))
    packed_counts = defaultdict(int)
    pieces = queries.packed_pieces(spark, realistic_dir).collect()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        tokens = encoded_docs[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(tokens),
        )
        packed_counts[piece.doc_id] += piece.length
        assert piece.ids_crc32 == zlib.crc32(
            np.array(tokens[piece.start : packed_counts[piece.doc_id]], "<u4")
        )
    assert packed_counts == {
        doc_id: len(tokens) for doc_id, tokens in encoded_docs.items()
    }
    assert assert_gapless(pieces, 4_096) > 0.99
