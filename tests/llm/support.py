"""Helpers for building small synthetic test corpora."""

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillroll.llm.queries import load_sql_statement

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "digest",
    "key",
    "hash",
    "kept",
    "spans",
    "document",
    "part",
    "_draw",
    "_class",
    "n_shingles",
)

# Null, empty, blank, very short and non-Latin texts, and texts with unusual whitespace.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "a",
    "\x00",
    "🙂 漢字 Ünï code line",
    "one\x0btwo\x0cthree\r\nfour",
]


def generate_text(seed: int, n_words: int) -> str:
    """Generate a text of random words. Texts with different seeds rarely share words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnoprstuvé", k=rng.randint(2, 9)))
        for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return the text after n_edits random word replacements."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a multi-partition (doc_id, text) DataFrame with extra columns that collide with internal names."""
    schema = pa.schema([("doc_id", pa.int64()), ("text", pa.string())])
    table = pa.Table.from_pylist(
        [{"doc_id": doc_id, "text": text} for doc_id, text in rows], schema
    )
    return with_conflicting_columns(spark.createDataFrame(table).repartition(3))


def read_table_rows(sf_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{sf_dir}/{table_name}.parquet")
    return list(zip(*(table[column].to_pylist() for column in columns)))


def run_reference_sql(sf_dir: str, query_name: str) -> pa.Table:
    """Run a query's reference SQL in DuckDB and return the result."""
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{sf_dir}/{table}.parquet'"
            )
        return connection.sql(load_sql_statement(query_name)).to_arrow_table()


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("Python", "InPandas", "InArrow"))
