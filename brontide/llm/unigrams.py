"""A smoothed unigram language model, used as a baseline for a stronger model's scores."""

import math
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, log10

from brontide.llm.batches import SLICE_BYTES, WHITE_SPACE, Items, Texts
from brontide.llm.frames import keep
from brontide.llm.key_totals import KeyExtractor, KeyTable, count_keys


def _words(strings: pa.Array) -> Items:
    return Texts.of(strings).lower().words(WHITE_SPACE)


# One key per word uses far less memory than one key per byte, so slices can be larger.
WORDS = KeyExtractor(_words, "string", 2 * SLICE_BYTES)


@dataclass(frozen=True)
class UnigramModel:
    """Token counts with add-0.5 smoothing. Tokens are a text's words plus an end-of-text token."""

    table: KeyTable
    texts: int
    tokens: int
    distinct_tokens: int

    def columns(self, sums: Column) -> dict[str, Column]:
        """Compute a text's token counts and log10 probability from its summed table values."""
        n_tokens = sums["n_keys"] + 1
        log10_total = math.log10(self.tokens + 0.5 * (self.distinct_tokens + 1))
        log10_end = math.log10(self.texts + 0.5)
        return {
            "n_tokens": n_tokens,
            "n_known": sums["known"].cast("bigint") + int(self.texts > 0),
            "train_tokens": lit(self.tokens).cast("bigint"),
            "base_score": sums["log10_count"] + log10_end - n_tokens * log10_total,
        }


def fit_unigrams(documents: DataFrame, train_filter: Column) -> UnigramModel:
    """Count words in the rows matching ``train_filter``; the table covers the words of all rows."""
    counts = keep(count_keys(documents, WORDS, train_filter))
    is_known = col("count") > 0
    n_words, n_distinct_words = counts.agg(F.sum("count"), count_if(is_known)).first()
    n_texts = documents.filter(train_filter).count()
    word_stats = counts.select(
        "key",
        "uses",
        log10(col("count") + 0.5).alias("log10_count"),
        is_known.cast("double").alias("known"),
    )
    n_tokens = (n_words or 0) + n_texts
    n_distinct_tokens = n_distinct_words + (n_texts > 0)
    return UnigramModel(
        KeyTable(WORDS, word_stats), n_texts, n_tokens, n_distinct_tokens
    )
