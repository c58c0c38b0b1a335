"""Predefined queries over a directory of corpus tables, each a Parquet file or directory named `<table>.parquet`.

documents    `doc_id`, `text`, and any other columns
labels       `doc_id`, with `quality` and `toxic` as 0 or 1, for a subset of the documents
pages        `page_id`, `url` and the raw `html`
embeddings   `vec_id` and `embedding`, a numeric array

Large outputs are returned as hashes, which is enough to compare two runs. Call the underlying operators directly
for the full output.
"""

from __future__ import annotations

import logging
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    broadcast,
    col,
    crc32,
    length,
    sha2,
    size,
    sort_array,
    xxhash64,
)

from footfall.llm.bpe import encode_and_decode
from footfall.llm.columns import text_or_empty
from footfall.llm.extraction import extract_main_text
from footfall.llm.licenses import scan_licenses
from footfall.llm.line_dedup import dedupe_lines
from footfall.llm.near_dedup import find_near_duplicates
from footfall.llm.neighbours import VectorIndex
from footfall.llm.packing import split_into_pieces, pack_pieces
from footfall.llm.pii import pseudonymize
from footfall.llm.quality import QualityModel, judge_quality
from footfall.llm.toxicity import fit_toxicity, score_toxicity
from footfall.llm.wordwise import read_tokenizer

log = logging.getLogger(__name__)

# Spark redacts config values from its logs when the key contains "secret".
PSEUDONYM_KEY_SETTING = "spark.footfall.pseudonym.secret"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_reference_sql(name: str) -> str:
    """Load a query's DuckDB reference SQL, which covers as much as SQL can express and is not written to scale."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's line count, number of lines dropped as too frequent, and a hash of the remaining text."""
    deduped = dedupe_lines(table(spark, data_dir, "documents"))
    return deduped.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        sha2(text_or_empty(), 256).alias("kept_sha256"),
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the one to keep."""
    return find_near_duplicates(table(spark, data_dir, "documents")).drop("key")


def fit_quality_model(
    corpus: DataFrame, data_dir: str, max_trusted: int = 20_000
) -> QualityModel:
    """Fit a quality model on all of `corpus`, using the high-quality documents in `data_dir` as the trusted set.

    At most `max_trusted` of these are sampled by a hash of their ids, which bounds the broadcast size.
    """
    spark = corpus.sparkSession
    trusted_ids = (
        table(spark, data_dir, "labels").filter(col("quality") == 1).select("doc_id")
    )
    sampled_ids = broadcast(trusted_ids.orderBy(xxhash64("doc_id")).limit(max_trusted))
    return QualityModel.fit(
        corpus,
        table(spark, data_dir, "documents").join(sampled_ids, "doc_id", "left_semi"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality filter."""
    docs = table(spark, data_dir, "documents")
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    scored = judge_quality(docs, fit_quality_model(docs, data_dir))
    return scored.select("doc_id", *metric_cols, "base_failed", "kept", "score")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses mentioned in each document and their positions."""
    return scan_licenses(table(spark, data_dir, "documents"))


def get_pseudonym_key(spark: SparkSession) -> bytes:
    """Return the session's pseudonymization key, falling back to a publicly known key meant only for trial runs."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, None)
    if not key:
        log.warning(
            "%s is not set, so anybody can undo these pseudonyms", PSEUDONYM_KEY_SETTING
        )
    return (key or "public trial key").encode()


def pii_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII pseudonymized, plus the count and types of the replaced values."""
    return pseudonymize(
        table(spark, data_dir, "documents"), get_pseudonym_key(spark)
    ).select(
        "doc_id",
        "text",
        size("spans").cast("long").alias("n_replaced"),
        array_join(sort_array(array_distinct("spans.kind")), ",").alias("kinds"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score. 20% of the documents are held out of training for evaluation."""
    docs = table(spark, data_dir, "documents")
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    model = fit_toxicity(docs, table(spark, data_dir, "labels").filter(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    return extract_main_text(table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours of every vector whose id is divisible by 50, excluding the vector itself."""
    vectors = table(spark, data_dir, "embeddings")
    return VectorIndex.build(vectors).search(
        vectors.filter(col("vec_id") % 50 == 0), k=5
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and hashes of its token ids and decoded text."""
    tokenizer = read_tokenizer("byte_bpe_50k.json", tokenizer_dir)
    return encode_and_decode(table(spark, data_dir, "documents"), tokenizer).select(
        "doc_id",
        (length("ids") / 4).cast("long").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def packing_layout(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the sequence id and offset of every piece of `docs`, with a checksum in place of its token ids."""
    pieces = split_into_pieces(docs, read_tokenizer("word_bpe_49k.json", tokenizer_dir))
    packed = pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))
    return packed.select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best-fit packing layout of all documents into sequences of 2048 tokens."""
    return packing_layout(table(spark, data_dir, "documents"))
