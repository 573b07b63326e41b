"""Quality rules, against plain counting. The junk texts are made up for the test."""

import random
import re
from collections import Counter

from pyspark.sql.functions import avg, col

from brontide.llm import queries
from brontide.llm.frames import read_table
from brontide.llm.quality import RULES, Rule, drop_low_quality, evaluate_quality
from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    generate_text,
    with_conflicting_columns,
)

COUNT_COLUMNS = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def compute_expected_counts(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_counts_match_python_reference(spark):
    rng = random.Random(1)
    texts = (
        "".join(rng.choices(["a ", "a ", "#\n", "\r\n"], k=length))
        for length in range(90)
    )
    rows = [*enumerate(texts), *EDGE_CASE_ROWS, (99, "same " * 30_000)]
    result_df = evaluate_quality(
        with_conflicting_columns(documents(spark, rows), "n_words", "kept")
    )
    assert to_multiset(result_df.select("doc_id", *COUNT_COLUMNS)) == to_multiset(
        (doc_id, *compute_expected_counts(text or "")) for doc_id, text in rows
    )
    assert result_df.filter("text IS NULL").first().broken_rules == ["too_few_words"]
    assert evaluate_quality(documents(spark, [])).collect() == []


def test_each_rule_flags_only_its_own_violation(spark):
    lines = [f"the {generate_text(i, 9)}" for i in range(10)]
    valid_text = "\n".join(lines)
    violations = {
        "too_few_words": lines[0],
        "word_length": f"{valid_text} {'x' * 1_000}",
        "symbols": valid_text.replace("\n", "##\n"),
        "capitals": valid_text.upper(),
        "words_without_letters": f"{valid_text} {' '.join(map(str, range(1_000, 1_040)))}",
        "too_few_stop_words": valid_text.replace("e", "i").replace("no", "ni"),
        "repeated_passages": " ".join(lines * 2),
        "repeated_lines": "\nmenu\n".join(lines),
        "bullet_lines": "\n".join(f"- {line}" for line in lines),
        "ellipsis_lines": valid_text.replace("\n", "...\n"),
    }
    assert list(violations) == [rule.name for rule in RULES]
    docs_df = with_conflicting_columns(
        documents(spark, enumerate([valid_text, *violations.values()])), "kept"
    )
    broken_rules = [
        row.broken_rules
        for row in evaluate_quality(docs_df).orderBy("doc_id").collect()
    ]
    assert broken_rules == [[], *([name] for name in violations)]
    assert to_multiset(drop_low_quality(docs_df)) == to_multiset(
        docs_df.filter("doc_id = 0")
    )


def test_thresholds_are_inclusive(spark):
    docs_df = documents(
        spark, [(count, "#" * count + "a " * 100) for count in (28, 29, 30)]
    )
    rules = [Rule("exactly", "n_symbols", per="n_words", least=0.29, most=0.29)]
    assert [row.doc_id for row in drop_low_quality(docs_df, rules).collect()] == [29]


def test_query_is_projection_only_and_agrees_with_labels(spark, realistic_dir):
    verdicts_df = queries.quality_verdicts(spark, realistic_dir)
    plan = verdicts_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Exchange|Python|Arrow|Generate", plan)

    rows = (
        read_table(spark, realistic_dir, "documents").select("doc_id", "text").collect()
    )
    expected = {doc_id: compute_expected_counts(text) for doc_id, text in rows}
    assert to_multiset(
        verdicts_df.select("doc_id", *COUNT_COLUMNS, "base_failed")
    ) == to_multiset(
        (doc_id, *counts, counts[0] < 20 or 100 * counts[4] > 30 * counts[0])
        for doc_id, counts in expected.items()
    )
    labelled_df = verdicts_df.join(read_table(spark, realistic_dir, "labels"), "doc_id")
    pass_rates = dict(
        labelled_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] > 0.9 and pass_rates[0] < 0.1
