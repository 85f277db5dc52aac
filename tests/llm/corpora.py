"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedmart.frames import create_literal_df
from feedmart.llm.tables import TABLES
from feedmart.workspace import materialize

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two words",
    "two\nWORDS",
    "ÄÖÜ äöü İstanbul no break \x85 \x1c",
    "漢字 😀😀 é \x00 zero",
    "a b c a b c a b c\n\n \n \na b c\na b c\r\na b c",
    "it's we'll I'M  double  spaces   \n\n  trailing   ",
    "x" * 30_000,
    "same " * 5_000,
]


def prose(seed: int, words: int) -> str:
    """Generate sentences of random synthetic words."""
    rng, sentences = random.Random(seed), []
    syllables = "an be ci do el fa gu hi jo ka lu mo né or pu ra si tü ul ve".split()
    while words > 0:
        length = min(words, rng.randint(4, 14))
        sentence_words = (
            "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(length)
        )
        sentences.append(
            " ".join(sentence_words).capitalize() + rng.choice([". ", ". ", ".\n"])
        )
        words -= length
    return "".join(sentences).rstrip()


def junk(seed: int, words: int) -> str:
    """Generate low-quality text by appending symbols to each word of synthetic prose."""
    return " ".join(
        word + "#$%&*"[len(word) % 5] * 3 for word in prose(seed, words).split()
    )


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from ``rows``, materialized as a multi-file table."""
    return materialize(create_literal_df(spark, rows, schema).coalesce(3))


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its ``doc_id``."""
    return make_df(spark, enumerate(texts), "doc_id bigint, text string")


def with_conflicting_columns(rows: DataFrame, *names: str) -> DataFrame:
    """Add ``names``, ``c0`` and a column that needs quoting, each holding its own name."""
    return rows.withColumns({name: lit(name) for name in (*names, "c0", "odd.name x")})


def write_tables(folder: Path, **rows: Iterable[tuple]) -> str:
    """Write all corpus tables to ``folder``, empty unless in ``rows``. Requires a Spark session."""
    for name, ddl in TABLES.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        records = [dict(zip(schema.names, row)) for row in rows.get(name, ())]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    return str(folder)


def run_sql(data_dir: str | Path, query: str) -> pa.Table:
    """Run a DuckDB query against the corpus tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(query))


def get_physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()
