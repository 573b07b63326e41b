"""Small corpora and helpers for the text operator tests. All texts are synthetic."""

import random
from collections import Counter
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu ñé".split()


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )


# Nulls in both columns, blank texts, duplicate rows and ids, unusual characters, and a long text.
EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\n\v\f\r "),
    (None, "a text without an id"),
    (None, None),
    (903, "the same row twice"),
    (903, "the same row twice"),
    (903, "another text under that id"),
    (-904, "ÉCOLE İstanbul 東京 🙂 nul\0byte é no break line"),
    (905, generate_text(905, 40_000)),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], id_col: str = "doc_id"
) -> DataFrame:
    rows = list(rows)
    ids, texts = ([row[i] for row in rows] for i in range(2))
    table = pa.table(
        {id_col: pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).coalesce(2)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with an operator's output or internal columns, plus a dotted name."""
    return df.withColumns({name: lit("clash") for name in (*names, "odd.name")})


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def run_text_sql(sql: str, data_dir: str, **tables: pa.Table) -> pa.Table:
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark", "labels", "conversations"):
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        for name, table in tables.items():
            conn.register(name, table)
        return conn.sql(sql).to_arrow_table()
