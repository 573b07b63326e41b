"""Evaluate document quality with threshold rules compiled into one projection of built-in functions.

The rules follow Rae et al. (*Scaling Language Models*, 2021). Evaluation needs no shuffle and runs
no Python on the executors.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    get,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from brontide.llm.frames import bind, with_struct_fields


@dataclass(frozen=True)
class Rule:
    """Inclusive bounds on a :func:`text_counts` field, or on the ratio of two fields."""

    name: str
    count: str
    per: str | None = None
    least: float | None = None
    most: float | None = None

    def is_broken(self, counts: Column) -> Column:
        """Return whether a bound is violated. Integers are cross-multiplied, so 0/0 never fails."""
        is_violated = lit(False)
        for bound, sign in ((self.least, -1), (self.most, 1)):
            if bound is not None:
                limit = Fraction(str(bound))
                scaled_limit = limit.numerator * (
                    counts[self.per] if self.per else lit(1)
                )
                is_violated |= (
                    sign * (limit.denominator * counts[self.count] - scaled_limit) > 0
                )
        return is_violated


RULES = (
    Rule("too_few_words", "n_words", least=20),
    Rule("word_length", "word_chars", per="n_words", least=3, most=12),
    Rule("symbols", "n_symbols", per="n_words", most=0.1),
    Rule("capitals", "n_capitals", per="word_chars", most=0.4),
    Rule("words_without_letters", "n_letterless_words", per="n_words", most=0.2),
    Rule("too_few_stop_words", "n_stop_words", per="n_words", least=0.03),
    Rule("repeated_passages", "n_repeat_words", per="n_words", most=0.3),
    Rule("repeated_lines", "n_dup_lines", per="n_lines", most=0.4),
    Rule("bullet_lines", "n_bullet_lines", per="n_lines", most=0.9),
    Rule("ellipsis_lines", "n_ellipsis_lines", per="n_lines", most=0.3),
)

# The most common function words in English, German, French and Spanish, one language per line.
STOP_WORDS = frozenset("""
    the be to of and a in that have it for not on with as at this by from is are was or
    der die das und in den von zu mit sich des auf für ist im dem nicht ein eine als auch
    le la les de des du un une et à en que qui dans pour pas sur est au avec par il
    el la los las de del y a en que un una por con no se su para es al lo como
    """.split())

REPEAT_WINDOW = 8

_WORD = r"[^\x20\x09-\x0D]+"


def evaluate_quality(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add the :func:`text_counts` fields, ``broken_rules`` names and a ``kept`` flag to each row.

    Thresholds are inclusive. All counts are 0 for null or empty text, so the only default rule it
    fails is the minimum word count. There is no maximum text length.
    """

    def add_failed_rules(counts: Column) -> Column:
        return counts.withField("broken_rules", _failed_rules(counts, rules))

    evaluated = with_struct_fields(
        documents, bind(text_counts(col("text"), stop_words), add_failed_rules)
    )
    return evaluated.withColumn("kept", size("broken_rules") == 0)


def drop_low_quality(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that pass every rule, unchanged."""
    counts = text_counts(col("text"), stop_words)
    return documents.filter(
        bind(counts, lambda row_counts: size(_failed_rules(row_counts, rules)) == 0)
    )


def text_counts(text: Column, stop_words: Collection[str] = STOP_WORDS) -> Column:
    """Return a struct of all the text statistics that rules can reference.

    Words are delimited by ASCII whitespace, and blank lines are ignored. ``n_dup_lines`` counts
    lines that duplicate an earlier line; ``n_repeat_words`` counts words covered by an 8-gram that
    occurs more than once.
    """
    text = coalesce(text.cast("string"), lit(""))

    def compute_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_letterless_words": regexp_count(text, lit(r"(?<!\S)[^\s\p{L}]++(?!\S)")),
            "n_stop_words": size(
                F.filter(words, lambda word: lower(word).isin(*stop_words))
            ),
            "n_repeat_words": bind(
                _word_ngrams(words), _count_words_in_repeated_ngrams
            ),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_bullet_lines": _count_matching_lines(lines, r"^\s*[-*•‣◦]\s"),
            "n_ellipsis_lines": _count_matching_lines(lines, r"(?:\.\.\.|…)\s*$"),
        }
        return struct(
            *(value.cast("bigint").alias(name) for name, value in counts.items())
        )

    all_words = regexp_extract_all(text, lit(_WORD), 0)
    nonblank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(_WORD))
    return bind(
        all_words,
        lambda words: bind(nonblank_lines, lambda lines: compute_counts(words, lines)),
    )


def _failed_rules(counts: Column, rules: Sequence[Rule]) -> Column:
    names = (when(rule.is_broken(counts), rule.name) for rule in rules)
    return array_compact(array(*names).cast("array<string>"))


def _count_matching_lines(lines: Column, pattern: str) -> Column:
    return size(F.filter(lines, lambda line: line.rlike(pattern)))


def _word_ngrams(words: Column) -> Column:
    last_start = size(words) - REPEAT_WINDOW + 1
    starts = when(last_start > 0, sequence(lit(1), last_start)).otherwise(array())
    return transform(
        starts, lambda start: concat_ws(" ", F.slice(words, start, REPEAT_WINDOW))
    )


def _count_words_in_repeated_ngrams(windows: Column) -> Column:
    """Count the words covered by n-grams that occur more than once.

    Sorting makes equal n-grams adjacent, so the cost is O(n log n) rather than quadratic.
    """

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            before = get(sorted_ngrams, index - 1)
            after = get(sorted_ngrams, index + 1)
            return (entry["window"] == before["window"]) | (
                entry["window"] == after["window"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        # The first n-gram has no predecessor, and ``least`` ignores the resulting null.
        increments = transform(
            starts,
            lambda start, index: F.least(
                start - get(starts, index - 1), lit(REPEAT_WINDOW)
            ),
        )
        return aggregate(increments, lit(0), lambda acc, n_words: acc + n_words)

    indexed_ngrams = transform(
        windows,
        lambda ngram, start: struct(ngram.alias("window"), start.alias("start")),
    )
    all_distinct = size(array_distinct(windows)) == size(windows)
    return when(all_distinct, 0).otherwise(
        bind(
            bind(sort_array(indexed_ngrams), find_duplicate_starts), count_covered_words
        )
    )
