"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from unittest.mock import Mock

import pytest

from brontide.llm import queries, regions, sql
from brontide.llm.components import connected_components
from brontide.llm.frames import working_tables
from brontide.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    generate_text,
    run_text_sql,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_table


def brute_force_near_duplicates(rows, width, threshold):
    def get_shingles(text):
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - width + 1, 1) if words else 0)
        return {tuple(words[pos : pos + width]) for pos in starts}

    def is_similar(left, right):
        overlap = len(left & right)
        return overlap > 0 and overlap >= Fraction(str(threshold)) * (
            len(left) + len(right) - overlap
        )

    shingle_sets = [get_shingles(text) for _, text in rows]
    neighbours = [
        {i for i, right in enumerate(shingle_sets) if is_similar(left, right)}
        for left in shingle_sets
    ]
    for i, (doc_id, _) in enumerate(rows):
        component = {i}
        while (
            frontier := set().union(*(neighbours[node] for node in component))
            - component
        ):
            component |= frontier
        ids = [rows[node][0] for node in component if rows[node][0] is not None]
        yield doc_id, len(shingle_sets[i]), min(ids, default=None), len(
            neighbours[i] - {i}
        )


def generate_near_duplicates(seed, count):
    """Generate texts by mutating earlier ones, producing star graphs, chains and near misses."""
    rng = random.Random(seed)
    texts = [generate_text(seed + i, 40).split() for i in range(3)]
    while len(texts) < count:
        words = list(rng.choice(texts))
        for _ in range(rng.randint(0, 3)):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randint(0, 2)] = rng.choices(
                "uvwxyz", k=rng.randint(0, 1)
            )
        texts.append(words)
    return list(zip(rng.sample(range(count), count), map(" ".join, texts)))


@pytest.mark.parametrize(
    ("width", "similarity", "limits"), [(3, 0.9, {}), (2, 0.8, {"region_sets": 12})]
)
def test_components_and_link_counts_match_brute_force(spark, width, similarity, limits):
    # These two texts share 18 of 20 shingles, exactly meeting the 0.9 threshold.
    boundary_rows = [(700, generate_text(7, 22)), (701, generate_text(7, 20))]
    short_rows = [(702, "Two WORDS"), (703, "two words")]
    rows = (
        generate_near_duplicates(width, 220)
        + boundary_rows
        + short_rows
        + EDGE_CASE_ROWS
    )
    corpus = with_conflicting_columns(
        documents(spark, rows), "size", "row", "identity", "component_id"
    )
    result = group_near_duplicates(corpus, width, similarity, **limits)
    assert to_multiset(result) == to_multiset(
        brute_force_near_duplicates(rows, width, similarity)
    )


def test_large_near_duplicate_cluster_is_split_repeatedly(spark, monkeypatch):
    rng = random.Random(5)
    original = generate_text(5, 60).split()
    rows = []
    for doc_id in range(300):
        edited = list(original)
        for pos in rng.sample(range(60), rng.randint(1, 3)):
            edited[pos] = rng.choice("xy")
        rows.append((doc_id, " ".join(edited)))
    split_spy = Mock(wraps=regions._split)
    monkeypatch.setattr(regions, "_split", split_spy)
    result = group_near_duplicates(documents(spark, rows), 2, 0.85, region_sets=40)
    assert to_multiset(result) == to_multiset(
        brute_force_near_duplicates(rows, 2, 0.85)
    )
    assert 2 <= split_spy.call_count <= 4


def test_keeps_one_row_per_duplicate_group(spark):
    text = generate_text(1, 200)
    duplicates = [
        (None, text),
        (5, f"{text} more"),
        (6, text),
        (6, text),
        (7, f" {text}\n"),
    ]
    corpus = with_conflicting_columns(
        documents(spark, duplicates + EDGE_CASE_ROWS), "identity", "stays"
    )
    deduplicated_df = drop_near_duplicates(corpus)
    assert deduplicated_df.columns == corpus.columns
    assert to_multiset(deduplicated_df.select("doc_id", "text")) == to_multiset(
        {duplicates[1], *EDGE_CASE_ROWS}
    )


def test_empty_input_returns_no_groups(spark):
    assert group_near_duplicates(documents(spark, []), 3, 0.9).collect() == []


def test_shuffled_chain_forms_single_component(spark):
    nodes = random.Random(1).sample(range(40), 40)
    edges = spark.createDataFrame(
        [*zip(nodes, nodes[1:]), (51, 50), (60, 60)], "a long, b long"
    )
    with working_tables() as materialize:
        roots = dict(connected_components(edges, materialize).collect())
    assert roots == dict.fromkeys(range(1, 40), 0) | {51: 50}


def test_query_matches_sql_baseline(spark, realistic_dir):
    expected = run_text_sql(sql.JACCARD_COMPONENTS, realistic_dir)
    assert_same_table(queries.near_duplicate_groups(spark, realistic_dir), expected)
