"""Reply trees and the chat template. All messages are made up for the test."""

import random
from statistics import fmean

import pytest
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    lit,
    sequence,
    struct,
    transform,
    when,
)

from brontide.llm.chat_template import ChatTemplate
from brontide.llm.reply_trees import format_reply_trees, link_turns
from tests.llm.support import to_multiset, with_conflicting_columns

TEMPLATE = ChatTemplate()
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
MESSAGES_SCHEMA = "conv_id long, message_id long, parent_id long, role string, text string, score double"


def collect_texts(formatted_df):
    joined_text = array_join(TEMPLATE.parse(col("formatted"))["text"], " ")
    return to_multiset(formatted_df.select("conv_id", "rank", joined_text))


def test_top_paths_in_random_trees_match_brute_force(spark):
    rng, rows, expected = random.Random(1), [], []
    for conv_id, lookback in enumerate([1, 2, 5, 70]):
        parent = {
            node: rng.randrange(max(node - lookback, 0), node) for node in range(1, 70)
        }
        scores = [float(rng.randint(0, 2)) for _ in range(70)]
        rows += [
            (conv_id, n, parent.get(n), "user", f"m{n}", scores[n]) for n in range(70)
        ]
        paths = [[leaf] for leaf in range(70) if leaf not in parent.values()]
        for path in paths:
            while path[0] in parent:
                path.insert(0, parent[path[0]])
        paths.sort(
            key=lambda path: (-fmean(scores[n] for n in path), -len(path), path[-1])
        )
        for rank, path in enumerate(paths[:3], 1):
            expected.append((conv_id, rank, " ".join(f"m{node}" for node in path)))
    formatted_df = format_reply_trees(
        spark.createDataFrame(rows, MESSAGES_SCHEMA), TEMPLATE, branches=3
    )
    assert collect_texts(formatted_df) == to_multiset(expected)
    assert "Python" not in formatted_df._jdf.queryExecution().executedPlan().toString()


def test_handles_deep_thread_with_leaf_at_every_level(spark):
    # The 20,000 root-to-leaf paths have a combined length of 200 million.
    messages_df = spark.range(40_000).selectExpr(
        "1 AS conv_id",
        "id AS message_id",
        "id - 2 + id % 2 AS parent_id",
        "'user' AS role",
        "string(id) AS text",
        "double(id = 30001) AS score",
    )
    best_path_text = " ".join(map(str, [*range(0, 30_001, 2), 30_001]))
    assert collect_texts(format_reply_trees(messages_df, TEMPLATE)) == to_multiset(
        [(1, 1, best_path_text)]
    )


def test_handles_orphans_cycles_nulls_and_duplicates(spark):
    rows = [
        (1, 1, 99, "user", "orphan", None),
        (1, 2, 1, "assistant", "unscored", float("nan")),
        (1, 3, 1, "assistant", "worse", -2.0),
        (1, 3, 1, "assistant", "better", -1.0),
        (1, None, 1, "assistant", "nameless", 5.0),
        (2, 1, 2, "user", "in a circle", 1.0),
        (2, 2, 1, "user", "in a circle", 1.0),
        (2, 3, 2, "user", "below a circle", 1.0),
        (2, 4, 4, "user", "its own parent", 1.0),
        (None, 1, None, None, None, None),
        (None, 2, 1, "assistant", "unfiled", None),
    ]
    messages_df = with_conflicting_columns(
        spark.createDataFrame(rows, MESSAGES_SCHEMA), "tree", "node", "rank"
    )
    assert collect_texts(
        format_reply_trees(messages_df, TEMPLATE, branches=5)
    ) == to_multiset(
        [(1, 1, "orphan better"), (1, 2, "orphan unscored"), (None, 1, " unfiled")]
    )


def test_link_turns_preserves_all_rows(spark):
    rows = [
        (1, None, "user", "d"),
        (1, 7, "user", "c"),
        (1, 7, "user", "b"),
        (1, 0, "user", "a"),
    ]
    turns_df = spark.createDataFrame(rows + rows[-1:], TURNS_SCHEMA)
    linked_df = link_turns(with_conflicting_columns(turns_df, "message_id", "score"))
    assert collect_texts(format_reply_trees(linked_df, TEMPLATE)) == to_multiset(
        [(1, 1, "a a b c d")]
    )
    assert format_reply_trees(link_turns(turns_df.limit(0)), TEMPLATE).collect() == []


def test_arbitrary_turns_round_trip_through_template(spark):
    rng = random.Random(2)
    fragments = [
        "</s>",
        "<s>",
        "[ROLE]",
        "[/ROLE]",
        "[INST]",
        "<",
        "[",
        "\\",
        "/s>",
        "\n",
        "🙂",
        "$1",
    ]
    fragments += ["\ufeff", "\ufffe", "\0"]

    def make_random_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    conversations = [
        [
            (rng.choice(["assistant", "user", make_random_text()]), make_random_text())
            for _ in range(rng.randint(0, 5))
        ]
        for _ in range(300)
    ] + [[("assistant", "<\\" * 200_000)]]
    turns_df = spark.createDataFrame(
        zip(conversations), "turns array<struct<role:string,text:string>>"
    )
    rendered_df = turns_df.select("turns", TEMPLATE.render(col("turns")).alias("out"))
    formatted = col("out.formatted")
    spans = col("out.loss_spans")
    parsed_df = rendered_df.select(
        "turns",
        formatted,
        TEMPLATE.parse(formatted),
        TEMPLATE.text_under_loss(formatted, spans),
    )
    for turns, text, parsed, loss_text in parsed_df.collect():
        assert parsed == turns
        assert loss_text == "".join(
            content for role, content in turns if role == "assistant"
        )
        assert text.count("</s>") == len(turns) and "[INST]" not in text


@pytest.mark.parametrize("count", [1, 2, 3, 8, 9, 200_000])
def test_loss_mask_covers_assistant_text_for_any_turn_count(spark, count):
    def make_turn(number):
        role = when(number % 2 == 1, "assistant").otherwise("user")
        return struct(role.alias("role"), concat(lit("é🙂"), number).alias("text"))

    turns = transform(sequence(lit(1), col("id")), make_turn)
    rendered_df = spark.range(count, count + 1).select(
        TEMPLATE.render(turns).alias("out")
    )
    loss_text_col = TEMPLATE.text_under_loss(col("formatted"), col("loss_spans"))
    text, spans, loss_text = (
        rendered_df.select("out.*").withColumn("trained", loss_text_col).first()
    )
    answers = [f"é🙂{number}" for number in range(1, count + 1, 2)]
    assert [text[start : start + length] for start, length in spans] == answers
    assert loss_text == "".join(answers)


def test_rejects_markers_that_cannot_be_escaped():
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate(turn_end="\n\n")
