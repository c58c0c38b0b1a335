"""Run one corpus operator from Parquet to Parquet: `python -m footfall.llm COMMAND INPUT OUTPUT [options]`.

A command's output can be the next one's input. OUTPUT must not exist yet, so nothing is ever overwritten.
"""

from __future__ import annotations

import argparse
from argparse import Namespace
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from footfall.llm import bpe, packing, pii
from footfall.llm.extraction import PageDiffConfig, extract_main_text
from footfall.llm.licenses import scan_licenses
from footfall.llm.line_dedup import dedupe_lines
from footfall.llm.near_dedup import SimilarityConfig, drop_near_duplicates
from footfall.llm.neighbours import VectorIndex
from footfall.llm.quality import QualityModel, QualityRules, judge_quality, keep_quality
from footfall.llm.toxicity import fit_toxicity, score_toxicity
from footfall.runtime import build_session

Step = Callable[[DataFrame, Namespace], DataFrame]


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = spark or build_session(f"footfall-{args.command}")
    args.step(spark.read.parquet(args.input), args).write.parquet(args.output)


def _extract(pages: DataFrame, args: Namespace) -> DataFrame:
    """Extract documents (doc_id, url, text, n_chars) from web pages (page_id, url, html)."""
    extracted = extract_main_text(
        pages, PageDiffConfig(trust_markup=not args.ignore_markup)
    )
    return extracted.drop("doc_id").withColumnRenamed("page_id", "doc_id")


def _filter(docs: DataFrame, args: Namespace) -> DataFrame:
    """Filter documents by length, repetition and similarity to a trusted corpus."""
    model = QualityModel.fit(docs, docs.sparkSession.read.parquet(args.trusted))
    rules = QualityRules(min_words=args.min_words, min_score=args.min_score)
    return (judge_quality if args.explain else keep_quality)(docs, model, rules)


def _score_toxicity(docs: DataFrame, args: Namespace) -> DataFrame:
    """Add each document's toxicity probability, using a model trained on labelled examples."""
    examples = docs.sparkSession.read.parquet(args.examples)
    return score_toxicity(docs, fit_toxicity(examples, examples))


def _scan_licenses(docs: DataFrame, args: Namespace) -> DataFrame:
    """List the licences mentioned in each document."""
    return scan_licenses(docs)


def _dedupe_lines(docs: DataFrame, args: Namespace) -> DataFrame:
    """Deduplicate frequently repeated lines, keeping each in only one document."""
    return dedupe_lines(docs)


def _dedupe(docs: DataFrame, args: Namespace) -> DataFrame:
    """Keep one document from each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs, SimilarityConfig(percent=args.percent))


def _pseudonymize(docs: DataFrame, args: Namespace) -> DataFrame:
    """Replace PII with format-preserving pseudonyms and list their spans."""
    return (pii.restore if args.undo else pii.pseudonymize)(
        docs, args.key_file.read_bytes()
    )


def _encode(docs: DataFrame, args: Namespace) -> DataFrame:
    """Replace each text with its byte-level BPE token ids."""
    return bpe.encode_texts(docs, args.tokenizer.read_text(encoding="utf-8")).drop(
        "text"
    )


def _decode(rows: DataFrame, args: Namespace) -> DataFrame:
    """Replace token ids with the decoded text."""
    return bpe.decode_ids(rows, args.tokenizer.read_text(encoding="utf-8")).drop("ids")


def _pack(docs: DataFrame, args: Namespace) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    pieces = packing.split_into_pieces(
        docs, args.tokenizer.read_text(encoding="utf-8"), args.capacity, args.end_id
    )
    return packing.assemble_sequences(packing.pack_pieces(pieces, args.capacity))


def _search(vectors: DataFrame, args: Namespace) -> DataFrame:
    """Find each query's nearest neighbours among the input vectors (vec_id, embedding)."""
    return VectorIndex.build(vectors).search(
        vectors.sparkSession.read.parquet(args.queries), args.neighbours
    )


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m footfall.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, step: Step) -> Callable[..., object]:
        subparser = subparsers.add_parser(
            name, help=step.__doc__, description=step.__doc__
        )
        subparser.add_argument("input", help="Parquet file or folder to read")
        subparser.add_argument("output", help="new folder to write")
        subparser.set_defaults(step=step)
        return subparser.add_argument

    add_option = add_command("extract", _extract)
    add_option(
        "--ignore-markup",
        action="store_true",
        help="decide by comparing neighbouring pages alone",
    )

    add_option = add_command("filter", _filter)
    add_option(
        "--trusted", required=True, help="Parquet table with the text of good documents"
    )
    add_option("--min-words", type=int, default=QualityRules.min_words)
    add_option("--min-score", type=float, default=QualityRules.min_score)
    add_option(
        "--explain",
        action="store_true",
        help="write every document, with its measures and verdict",
    )

    add_option = add_command("score-toxicity", _score_toxicity)
    add_option(
        "--examples",
        required=True,
        help="Parquet table of doc_id, text and toxic (0 or 1)",
    )

    add_command("scan-licenses", _scan_licenses)
    add_command("dedupe-lines", _dedupe_lines)

    add_option = add_command("dedupe", _dedupe)
    add_option(
        "--percent",
        type=int,
        choices=range(75, 101),
        default=SimilarityConfig.percent,
        metavar="75..100",
    )

    add_option = add_command("pseudonymize", _pseudonymize)
    add_option(
        "--key-file",
        type=Path,
        required=True,
        help="local file whose bytes are the secret key",
    )
    add_option(
        "--undo",
        action="store_true",
        help="turn pseudonyms back into the original values",
    )

    for name, step in [("encode", _encode), ("decode", _decode)]:
        add_command(name, step)(
            "--tokenizer", type=Path, required=True, help="local tokenizer JSON file"
        )

    add_option = add_command("pack", _pack)
    add_option(
        "--tokenizer", type=Path, required=True, help="local tokenizer JSON file"
    )
    add_option(
        "--capacity", type=int, default=packing.CAPACITY, help="tokens per sequence"
    )
    add_option(
        "--end-id", type=int, required=True, help="token that ends each document"
    )

    add_option = add_command("search", _search)
    add_option("--queries", required=True, help="Parquet table of vec_id and embedding")
    add_option("--neighbours", type=int, default=5, help="results per query")
    return parser
