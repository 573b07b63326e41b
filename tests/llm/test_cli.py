"""The text commands. All pages, insults, addresses, keys and chats are made up for the test."""

from itertools import count

import pytest

from brontide.llm.cli import main
from brontide.llm.queries import PACKING_TOKENIZER, WORD_PIECE_VOCABULARY
from brontide.llm.tokenizing import tokenizer_file
from tests.llm.support import to_multiset, documents, generate_text


@pytest.fixture
def new_path(tmp_path):
    return (str(tmp_path / f"table-{i}") for i in count()).__next__


@pytest.fixture
def stored(new_path):
    def write_parquet(df):
        df.write.parquet(path := new_path())
        return path

    return write_parquet


@pytest.fixture
def run(spark, new_path, stored):
    def run_command(name, df, *options):
        main([name, stored(df), output_path := new_path(), *map(str, options)])
        return spark.read.parquet(output_path)

    return run_command


def test_converts_html_to_packed_sequences(spark, run, stored, tmp_path):
    clean, leaked = (f"of the and to {generate_text(seed, 40)}" for seed in (1, 2))
    texts = [f"{clean} jo@example.com", clean, leaked, "too short"]
    pages = documents(spark, enumerate(f"<p>{text}" for text in texts)).toDF(
        "doc_id", "html"
    )
    benchmark = stored(documents(spark, [(1, leaked)], "item_id"))
    (key := tmp_path / "key").write_text("made up for the test")

    docs = run("deduplicate", run("drop-junk", run("extract", pages)))
    docs = run(
        "protect",
        run("decontaminate", docs, "--benchmark", benchmark),
        "--key-file",
        key,
    )
    (doc,) = docs.collect()
    assert (
        doc.doc_id == 0 and doc.text.startswith(clean) and "jo@example" not in doc.text
    )

    token_counts = run(
        "count-tokens", docs, "--vocabulary", tokenizer_file(WORD_PIECE_VOCABULARY)
    )
    assert token_counts.first().n_tokens > 45
    assert 0 < run("score", docs, "--depth", 1).first().bits_per_byte < 8
    options = (
        "--tokenizer",
        tokenizer_file(PACKING_TOKENIZER),
        "--end-id",
        2,
        "--window",
        32,
    )
    *full, last = run("pack", docs, *options).orderBy("sequence_id").collect()
    assert {len(row.token_ids) for row in full} == {4 * 32} and last.token_ids[
        -4:
    ] == b"\2\0\0\0"


def test_drops_toxic_documents(spark, run, stored):
    docs = documents(
        spark, [(n, generate_text(n, 30) + " idiot" * (n >= 60)) for n in range(80)]
    )
    labels = stored(docs.selectExpr("doc_id", "int(doc_id >= 60) AS toxic"))
    assert to_multiset(run("drop-toxic", docs, "--labels", labels)) == to_multiset(
        docs.filter("doc_id < 60")
    )


def test_formats_chats_in_turn_order(spark, run):
    rows = [(1, 1, "assistant", "hello"), (1, 0, "user", "hi")]
    turns = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    (chat,) = run("format-chats", turns).collect()
    assert chat.formatted == "<s>[ROLE]user[/ROLE]hi</s>[ROLE]assistant[/ROLE]hello</s>"


def test_rejects_existing_output_path(spark, stored):
    path = stored(documents(spark, [(1, "too short")]))
    with pytest.raises(SystemExit):
        main(["drop-junk", path, path])
    assert spark.read.parquet(path).count() == 1
