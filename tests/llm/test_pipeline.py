"""The corpus pipeline. The insults, addresses and benchmark items are made up for the test."""

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import lit

import corpus_pipeline
from brontide.llm.frames import keep
from brontide.llm.queries import SURROGATE_SECRET_CONF
from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.crashes import simulate_executor_loss

BENCHMARK_ITEM = " ".join(f"item{i}" for i in range(30))
CLEAN_DOCS = [(i, generate_text(i, 80)) for i in range(60)]
TOXIC_DOCS = [(100 + i, f"{generate_text(100 + i, 40)} idiot") for i in range(20)]
OBFUSCATED_TOXIC_DOC = (200, f"{generate_text(200, 40)} you 1d10t")
DUPLICATE_DOCS = [(201, CLEAN_DOCS[0][1]), (202, f"{CLEAN_DOCS[1][1]} and more")]
CONTAMINATED_DOC = (203, f"{generate_text(203, 100)} {BENCHMARK_ITEM}")
PII_DOC = (204, f"write to jo@example.com {generate_text(204, 30)}")


@pytest.fixture
def data_dir(spark, tmp_path):
    labels = [(doc_id, int(doc_id >= 100)) for doc_id, _ in CLEAN_DOCS + TOXIC_DOCS]
    tables = {
        "labels": spark.createDataFrame(labels, "doc_id long, toxic int"),
        "benchmark": documents(spark, [(1, BENCHMARK_ITEM), (2, None)], "item_id"),
        "documents": documents(spark, []),
    }
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    spark.conf.set(SURROGATE_SECRET_CONF, "made up for the test")
    yield str(tmp_path)
    spark.conf.unset(SURROGATE_SECRET_CONF)


def test_each_stage_produces_expected_output_despite_executor_loss(
    spark, data_dir, monkeypatch
):
    original_write = DataFrameWriter.parquet

    def write_after_executor_loss(*args, **kwargs):
        simulate_executor_loss(spark)
        original_write(*args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_after_executor_loss)
    rows = [
        *CLEAN_DOCS,
        *TOXIC_DOCS,
        OBFUSCATED_TOXIC_DOC,
        *DUPLICATE_DOCS,
        CONTAMINATED_DOC,
        PII_DOC,
        *EDGE_CASE_ROWS,
    ]
    docs_df = documents(spark, rows).withColumn("n_chars", lit(None).cast("bigint"))
    docs_df = keep(
        with_conflicting_columns(docs_df, "score", "contaminated", "entities", "length")
    )
    removed = {}
    *filters, (_, pack) = corpus_pipeline.STAGES
    for name, stage in filters:
        input_df = docs_df
        docs_df = keep(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == input_df.dtypes
        removed[name] = to_multiset(input_df.select("doc_id", "text")) - to_multiset(
            docs_df.select("doc_id", "text")
        )
    assert removed == {
        "toxicity": to_multiset([*TOXIC_DOCS, OBFUSCATED_TOXIC_DOC]),
        "near_duplicates": to_multiset([*DUPLICATE_DOCS, (903, "the same row twice")]),
        "decontamination": to_multiset([CONTAMINATED_DOC]),
        "personal_data": to_multiset([PII_DOC]),
    }
    assert docs_df.filter("NOT n_chars <=> length(text)").count() == 0

    pieces = pack(spark, docs_df, data_dir).collect()
    packed_doc_ids = to_multiset(
        (piece.doc_id,) for piece in pieces if piece.start == 0
    )
    assert packed_doc_ids == to_multiset(docs_df.select("doc_id"))
    final_pieces = [
        piece for piece in pieces if piece.start + piece.length == piece.doc_tokens
    ]
    assert {np.frombuffer(piece.token_ids, "<u4")[-1] for piece in final_pieces} == {2}


def test_pipeline_handles_empty_input(spark, data_dir):
    assert corpus_pipeline.run(spark, data_dir).collect() == []
