"""Helpers for building small test corpora. All generated text uses a synthetic vocabulary."""

import random
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from footfall.llm.queries import load_reference_sql
from tests.support import create_arrow_table, assert_same_rows, create_df

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>",
}

_SYLLABLES = "ba ce di fo gu ha ke li mo nu pa re si to vu wé".split()
VOCABULARY = [
    a + b + c for c in ("", *_SYLLABLES) for b in _SYLLABLES for a in _SYLLABLES
]
_ZIPF_WEIGHTS = [1 / rank for rank in range(3, len(VOCABULARY) + 3)]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "\n\n",
    "one",
    "Élan İ \u212a ß Σ 😀 \u00a0 \u3000 \x00 \x1c e\u0301 中文 \U0001d400",
    "a  b   c \n d\t\te \r\n",
    "it's I'LL 12 3.5 <|endoftext|>  <|endoftext|>x <|endof",
    "a" * 20_000,
    "again and " * 3_000,
]


def generate_text(seed: int, n_words: int = 120) -> str:
    return " ".join(
        random.Random(str(seed)).choices(VOCABULARY, _ZIPF_WEIGHTS, k=n_words)
    )


def create_docs_df(spark: SparkSession, rows) -> DataFrame:
    """Create a documents DataFrame from `(doc_id, text)` pairs."""
    return create_df(spark, "doc_id bigint, text string", rows)


def with_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add string columns with the given names, plus others that may collide with an operator's internal columns."""
    return df.withColumns(
        {
            name: lit("mine")
            for name in ("_work", "key", "position", "odd.name", *column_names)
        }
    )


def write_corpus(data_dir: Path, **tables) -> str:
    """Write every corpus table to `data_dir` as Parquet. Omitted tables are written empty."""
    for name, ddl in TABLE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(ddl, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def assert_matches_sql(result_df: DataFrame, query_name: str, data_dir: str) -> None:
    """Assert that the leading columns of `result_df` match the reference SQL query in both names and rows."""
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'")
    expected = connection.sql(load_reference_sql(query_name))
    assert result_df.columns[: len(expected.columns)] == expected.columns
    assert_same_rows(
        map(tuple, result_df.select(*expected.columns).collect()), expected.fetchall()
    )
