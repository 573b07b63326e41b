"""Deobfuscation and toxicity scores. The insults and their disguises are made up for the test."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import avg

from brontide.llm import queries
from brontide.llm.deobfuscation import decode, lattice_edges, restore_texts, text_cost
from brontide.llm.frames import read_table
from brontide.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    generate_text,
    with_conflicting_columns,
)

INSULTS = ["idiot", "stupid", "moron", "worthless"]
CLEAN_TEXT = "you are a good friend and we will see all of the well known hills"


@pytest.fixture(scope="module")
def model(spark):
    insults = [INSULTS[i // 3 % 4] if i % 3 == 0 else "" for i in range(240)]
    rows = [
        (doc_id, f"{CLEAN_TEXT} {generate_text(doc_id, 20)} {word}")
        for doc_id, word in enumerate(insults)
    ]
    labels = [(doc_id, int(bool(word))) for doc_id, word in enumerate(insults)]
    labels += [(None, 1), (1, None), (0, 0)]
    labels_df = spark.createDataFrame(labels, "doc_id long, toxic int")
    return fit_toxicity(documents(spark, rows), labels_df)


def restore(model, *texts):
    return restore_texts(pa.array(texts, pa.string()), model.characters).to_pylist()


@pytest.mark.parametrize(
    ("written", "meant"),
    [
        ("You 1d10t!", "You idiot!"),
        ("so $tup!d, really", "so stupid, really"),
        ("the m o r o n.", "the moron."),
        ("an i.d.i.o.t here", "an idiot here"),
        ("stuuuuupiiiid", "stupid"),
        ("w0rth1e$$", "worthless"),
        ("worthlesssss", "worthless"),
        ("S 7 U P 1 D", "stupid"),
        ("m*ron and |\\/|()ron", "moron and moron"),
        ("idi\N{CYRILLIC SMALL LETTER O}t mo\N{ZERO WIDTH SPACE}ron", "idiot moron"),
        ("y o u a r e s t u p i d", "you are stupid"),
        ("so stuupid", "so stupid"),
        ("iiddiioott", "idiot"),
        ("you are stu pid and good", "you are stupid and good"),
        ("the st up id friend", "the stupid friend"),
        ("worth less", "worthless"),
        ("the m  o  r  o  n.", "the moron."),
    ],
)
def test_restores_obfuscated_text(model, written, meant):
    assert restore(model, written) == [meant]


def test_unobfuscated_text_is_unchanged(model):
    texts = [
        "We'll see 1 2 3 in 2024, Friend!",
        "well-known (good)",
        "jo3@mail7.example.com",
        "ñé",
    ]
    assert restore(model, *texts, None, "") == [*texts, "", ""]


@settings(deadline=None, max_examples=150)
@given(span=st.text("idot10!$. ", min_size=1, max_size=7))
def test_viterbi_finds_minimum_cost_path(model, span):
    costs = memoryview(model.characters)

    def iter_paths(start):
        if start == len(span):
            yield "", 0.0
        else:
            for end, output, cost in lattice_edges(span, start):
                yield from (
                    (output + suffix, cost + suffix_cost)
                    for suffix, suffix_cost in iter_paths(end)
                )

    candidates = [(cost + text_cost(costs, text), text) for text, cost in iter_paths(0)]
    decoded_cost = min(
        total for total, text in candidates if text == decode(span, costs)
    )
    assert decoded_cost == pytest.approx(min(candidates)[0])


@settings(deadline=None, max_examples=150)
@given(texts=st.lists(st.text("ido1$! .\né東", max_size=9), max_size=4))
def test_deobfuscation_is_independent_of_other_texts_in_batch(model, texts):
    assert restore(model, *texts) == [restore(model, text)[0] for text in texts]


def test_character_model_probabilities_sum_to_one(model):
    assert np.allclose(
        np.exp(-model.characters).reshape(-1, 32).sum(axis=1), 1, atol=1e-4
    )


def test_detects_obfuscated_insult_at_end_of_long_text(spark, model):
    long_text = generate_text(1, 50_000)
    rows = [
        (1, long_text),
        (2, f"{long_text} 1d10t"),
        (3, "m o r o n"),
        (4, CLEAN_TEXT),
        (5, "a1" * 20_000),
    ]
    scored_df = score_toxicity(documents(spark, rows), model).select(
        "doc_id", "predicted"
    )
    assert dict(scored_df.collect()) == {1: 0, 2: 1, 3: 1, 4: 0, 5: 0}
    assert sorted(model.cues) == sorted(f"{insult} " for insult in INSULTS)


def test_edge_case_rows_get_baseline_score(spark, model):
    docs_df = with_conflicting_columns(
        documents(spark, EDGE_CASE_ROWS), "score", "predicted", "toxic"
    )
    scores = [row.score for row in score_toxicity(docs_df, model).collect()]
    assert scores == pytest.approx([model.chance_without_cue] * len(EDGE_CASE_ROWS))
    assert to_multiset(drop_toxic(docs_df, model)) == to_multiset(docs_df)


def test_model_fitted_on_empty_data_drops_no_rows(spark):
    empty_df = documents(spark, [])
    model = fit_toxicity(empty_df, spark.createDataFrame([], "doc_id long, toxic int"))
    assert score_toxicity(empty_df, model).collect() == []
    assert drop_toxic(documents(spark, [(1, "idiot"), (2, None)]), model).count() == 2


def fit_toxicity_model(spark, toxic_texts, clean_texts):
    labels = [
        (doc_id, int(doc_id < len(toxic_texts)))
        for doc_id in range(len(toxic_texts + clean_texts))
    ]
    labels_df = spark.createDataFrame(labels, "doc_id long, toxic int")
    return fit_toxicity(
        documents(spark, enumerate(toxic_texts + clean_texts)), labels_df
    )


@pytest.mark.parametrize("ending", ["", " {}"], ids=["copies", "near copies"])
def test_duplicate_toxic_texts_do_not_displace_insult_cues(spark, ending):
    long_text = " ".join(map(str, range(100_000, 106_000)))
    toxic_texts = [long_text + ending.format(i) for i in range(40)]
    toxic_texts += [f"{generate_text(i, 10)} idiot" for i in range(20)]
    model = fit_toxicity_model(
        spark, toxic_texts, [generate_text(i, 10) for i in range(300)]
    )
    assert "idiot " in model.cues


def test_insult_quoted_in_some_clean_texts_remains_a_cue(spark):
    insult_texts = [f"{CLEAN_TEXT} {i} idiot" for i in range(50)]
    clean_texts = insult_texts[30:] + [f"{CLEAN_TEXT} {i}" for i in range(300)]
    assert "idiot " in fit_toxicity_model(spark, insult_texts[:30], clean_texts).cues


def test_predicts_held_out_labels(spark, realistic_dir):
    labels_df = read_table(spark, realistic_dir, "labels")
    held_out_df = (
        queries.toxicity_scores(spark, realistic_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    positive_rates = dict(held_out_df.groupBy("toxic").agg(avg("predicted")).collect())
    assert positive_rates[1] >= 0.8 and positive_rates[0] <= 0.02
