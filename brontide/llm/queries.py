"""Predefined queries that run the text operators over full tables in a data directory."""

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    coalesce,
    col,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
)

from brontide.llm.context_tree import score_by_context_tree
from brontide.llm.decontamination import measure_contamination
from brontide.llm.frames import in_fold, read_table
from brontide.llm.html_layout import extract_text
from brontide.llm.near_duplicates import group_near_duplicates
from brontide.llm.packing import pack_by_retrieval
from brontide.llm.quality import evaluate_quality
from brontide.llm.surrogates import replace_personal_data
from brontide.llm.tokenizing import tokenizer_file
from brontide.llm.toxicity import fit_toxicity, score_toxicity
from brontide.llm.word_pieces import count_word_pieces, read_word_pieces

# Folds held out from each model's training data for evaluation.
TOXICITY_TEST_FOLD = 0
LANGUAGE_MODEL_TEST_FOLD = 1

PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
WORD_PIECE_VOCABULARY = "piece_bpe_32k.model"

# Spark redacts config values from its logs when the key contains "secret".
SURROGATE_SECRET_CONF = "spark.brontide.surrogates.secret"


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels outside the toxicity model's test fold."""
    return read_table(spark, data_dir, "labels").filter(~in_fold(TOXICITY_TEST_FOLD))


def surrogate_key(spark: SparkSession) -> bytes:
    """Return the session's surrogate secret, or warn and use an insecure default for trial runs."""
    secret = spark.conf.get(SURROGATE_SECRET_CONF, None)
    if not secret:
        warnings.warn(
            f"Set {SURROGATE_SECRET_CONF}, or anyone can reverse surrogates.",
            stacklevel=2,
        )
    return (secret or "public key for trial runs").encode()


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_toxicity(documents, training_labels(spark, data_dir))
    held_out = in_fold(TOXICITY_TEST_FOLD).alias("held_out")
    return score_toxicity(documents, model).select(
        "doc_id", held_out, "score", "predicted"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's benchmark overlap, matched items and longest match."""
    documents = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return measure_contamination(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
        coalesce("longest.length", lit(0)).alias("longest_match"),
        col("longest.doc_start").alias("match_start"),
        col("longest.item_id").alias("match_item_id"),
        col("longest.item_start").alias("match_item_start"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each piece's position and checksum."""
    documents = read_table(spark, data_dir, "documents")
    pieces = pack_by_retrieval(
        documents, tokenizer_file(PACKING_TOKENIZER), END_OF_DOCUMENT
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "bm25",
    )


def documents_with_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by surrogates, and the surrogates' positions."""
    documents = read_table(spark, data_dir, "documents")
    return replace_personal_data(documents, surrogate_key(spark)).select(
        "doc_id",
        "text",
        size("entities").cast("bigint").alias("n_entities"),
        "entities",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text of each web page, preserving its layout."""
    return extract_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose three-word shingle sets have a Jaccard similarity of at least 0.9."""
    return group_near_duplicates(
        read_table(spark, data_dir, "documents"), width=3, similarity=0.9
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability and code length under the corpus's context trees."""
    held_out = in_fold(LANGUAGE_MODEL_TEST_FOLD)
    scores = score_by_context_tree(
        read_table(spark, data_dir, "documents"), learn_from=~held_out
    )
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the word-piece tokens in each document."""
    vocabulary = read_word_pieces(tokenizer_file(WORD_PIECE_VOCABULARY))
    counts = count_word_pieces(read_table(spark, data_dir, "documents"), vocabulary)
    return counts.select("doc_id", "n_words", "n_tokens", "n_unknown")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's failed rules, setting ``base_failed`` if too short or repetitive."""
    base_failed = arrays_overlap(
        "broken_rules", lit(["too_few_words", "repeated_passages"])
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return evaluate_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id", *count_cols, base_failed.alias("base_failed"), "kept", "broken_rules"
    )
