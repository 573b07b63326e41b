"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the data directory with the labels and benchmark. All but the last return documents.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from brontide.llm.decontamination import drop_contaminated
from brontide.llm.frames import keep, read_table, working_tables
from brontide.llm.near_duplicates import drop_near_duplicates
from brontide.llm.packing import pack_by_retrieval
from brontide.llm.queries import (
    END_OF_DOCUMENT,
    PACKING_TOKENIZER,
    surrogate_key,
    training_labels,
)
from brontide.llm.surrogates import with_surrogates
from brontide.llm.tokenizing import tokenizer_file
from brontide.llm.toxicity import drop_toxic, fit_toxicity


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the labels and drop flagged rows. Null and empty texts have no cues."""
    return drop_toxic(docs, fit_toxicity(docs, training_labels(spark, sf_dir)))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents sharing at least 80% of their five-word shingles, keeping the lowest id.

    Identical rows also count as duplicates. Null and empty texts never match and are kept.
    """
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of words in benchmark passages. Keep null and empty texts."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def protect_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogate values and recompute ``n_chars``. Null texts stay null."""
    rewritten = with_surrogates(col("text"), surrogate_key(spark))
    pseudonymized_df = docs.withColumn("text", rewritten["text"])
    if "n_chars" not in docs.columns:
        return pseudonymized_df
    return pseudonymized_df.withColumn("n_chars", length("text").cast("bigint"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 4,096-token sequences. A null or empty text yields only an end token."""
    packed_df = pack_by_retrieval(
        docs, tokenizer_file(PACKING_TOKENIZER), END_OF_DOCUMENT
    )
    return packed_df.withColumn("ids_crc32", crc32("token_ids"))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("personal_data", protect_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``sf_dir``'s documents, staging results as Parquet in shared storage."""
    docs, (*cleaning_stages, (_, final_stage)) = (
        read_table(spark, sf_dir, "documents"),
        STAGES,
    )
    with working_tables() as materialize:
        for _, stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return keep(final_stage(spark, docs, sf_dir))
