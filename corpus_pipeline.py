"""Corpus pipeline from raw documents to packed training sequences: filter, deduplicate, pseudonymise and pack.

Every stage takes the session, the previous stage's output, and the input table directory. Its result is
materialized as Parquet in the shared scratch space, so losing an executor never recomputes an earlier stage.
The stage's intermediate tables are then deleted.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from footfall.llm import queries
from footfall.llm.line_dedup import dedupe_lines
from footfall.llm.near_dedup import drop_near_duplicates
from footfall.llm.pii import pseudonymize
from footfall.llm.quality import keep_quality
from footfall.runtime import materialize_and_clean_up

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, too short, too repetitive, or rejected by the quality model."""
    return keep_quality(docs, queries.fit_quality_model(docs, sf_dir)).select(
        *DOCUMENT_COLUMNS
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep each frequently repeated line in only one document. All rows are kept, even if their text becomes empty."""
    return _recompute_n_chars(dedupe_lines(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row in each cluster of exact and near duplicates. Texts without words are not clustered."""
    return drop_near_duplicates(docs).select(*DOCUMENT_COLUMNS)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymise PII using the session's key. All rows are kept, and null text stays null."""
    return _recompute_n_chars(pseudonymize(docs, queries.get_pseudonym_key(spark)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences. Null or empty text contributes only its end token."""
    return queries.packing_layout(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("pii", replace_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table. Extra columns are dropped, and empty input yields empty output."""
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_and_clean_up(partial(stage, spark, docs, sf_dir), name)
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long")).select(
        *DOCUMENT_COLUMNS
    )
