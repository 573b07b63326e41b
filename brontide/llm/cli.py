"""Apply one text operator to a Parquet table, and write the result as a new table."""

import argparse
from argparse import Namespace
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from brontide.llm import decontamination, near_duplicates, packing, quality, toxicity
from brontide.llm.chat_template import ChatTemplate
from brontide.llm.context_tree import DEPTH, score_by_context_tree
from brontide.llm.html_layout import extract_text
from brontide.llm.reply_trees import format_reply_trees, link_turns
from brontide.llm.surrogates import replace_personal_data
from brontide.llm.word_pieces import count_word_pieces, read_word_pieces
from brontide.session import start_session, scale_shuffle_partitions
from brontide.sources.files import path_exists, get_size_bytes


def extract(pages: DataFrame, options: Namespace) -> DataFrame:
    """Replace each page's html with its visible text."""
    return extract_text(pages).drop("html")


def drop_junk(documents: DataFrame, options: Namespace) -> DataFrame:
    """Keep the documents that break no quality rule."""
    return quality.drop_low_quality(documents)


def drop_toxic(documents: DataFrame, options: Namespace) -> DataFrame:
    """Keep the documents that a model fitted to the labels accepts."""
    labels = documents.sparkSession.read.parquet(options.labels)
    return toxicity.drop_toxic(documents, toxicity.fit_toxicity(documents, labels))


def deduplicate(documents: DataFrame, options: Namespace) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_duplicates.drop_near_duplicates(
        documents, options.words, options.similarity
    )


def decontaminate(documents: DataFrame, options: Namespace) -> DataFrame:
    """Keep the documents that repeat little or nothing of a benchmark."""
    benchmark = documents.sparkSession.read.parquet(options.benchmark)
    return decontamination.drop_contaminated(documents, benchmark)


def protect(documents: DataFrame, options: Namespace) -> DataFrame:
    """Put keyed surrogates in place of personal data."""
    return replace_personal_data(documents, options.key_file.read_bytes())


def score(documents: DataFrame, options: Namespace) -> DataFrame:
    """Give each document its bits per byte under a model of all of them."""
    return score_by_context_tree(documents, lit(True), options.depth)


def count_tokens(documents: DataFrame, options: Namespace) -> DataFrame:
    """Add each document's number of word pieces."""
    return count_word_pieces(documents, read_word_pieces(options.vocabulary))


def format_chats(rows: DataFrame, options: Namespace) -> DataFrame:
    """Turn reply trees, or numbered turns, into training texts with loss masks."""
    messages = rows if "parent_id" in rows.columns else link_turns(rows)
    return format_reply_trees(messages, ChatTemplate(), options.branches)


def pack(documents: DataFrame, options: Namespace) -> DataFrame:
    """Fill sequences of token ids with related documents."""
    pieces = packing.pack_by_retrieval(
        documents, options.tokenizer, options.end_id, options.window
    )
    return packing.assemble_sequences(pieces)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m brontide.llm", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        run: Callable[[DataFrame, Namespace], DataFrame],
    ) -> argparse.ArgumentParser:
        name = run.__name__.replace("_", "-")
        command = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        command.add_argument("input", help="a Parquet file or folder")
        command.add_argument("output", help="a folder that does not exist yet")
        command.set_defaults(run=run)
        return command

    add(extract)
    add(drop_junk)
    add(drop_toxic).add_argument(
        "--labels", required=True, help="a table of doc_id and toxic"
    )
    command = add(deduplicate)
    command.add_argument("--words", type=int, default=near_duplicates.SHINGLE_WORDS)
    command.add_argument(
        "--similarity", type=float, default=near_duplicates.SIMILARITY_THRESHOLD
    )
    command = add(decontaminate)
    command.add_argument(
        "--benchmark", required=True, help="a table of item_id and text"
    )
    add(protect).add_argument(
        "--key-file", type=Path, required=True, help="holds the secret key"
    )
    add(score).add_argument("--depth", type=int, default=DEPTH, help="bytes of context")
    add(count_tokens).add_argument("--vocabulary", type=Path, required=True)
    add(format_chats).add_argument(
        "--branches", type=int, default=1, help="paths per tree"
    )
    command = add(pack)
    command.add_argument("--tokenizer", type=Path, required=True)
    command.add_argument(
        "--end-id", type=int, required=True, help="the token after each document"
    )
    command.add_argument("--window", type=int, default=packing.WINDOW_TOKENS)
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command. An existing output is refused before any work is done."""
    parser = _parser()
    options = parser.parse_args(arguments)
    spark = start_session(f"brontide {options.run.__name__}")
    if path_exists(spark, options.output):
        parser.error(f"{options.output} exists already")
    scale_shuffle_partitions(spark, get_size_bytes(spark, options.input))
    options.run(spark.read.parquet(options.input), options).write.parquet(
        options.output
    )
