import os
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from footfall.llm.cli import main
from tests.llm.support import generate_text, read_table_rows, write_corpus

TOKENIZER = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
# Fake address used only for testing.
EMAIL_ADDRESS = "jo@mail.example.com"


@pytest.fixture
def run(spark, tmp_path):
    """Run a CLI command on a table in `tmp_path`, write the output to `<command>.parquet` and return its rows."""

    def run_command(command: str, input_table: str, *options: object) -> list[dict]:
        main(
            [
                command,
                f"{tmp_path}/{input_table}.parquet",
                f"{tmp_path}/{command}.parquet",
                *map(str, options),
            ],
            spark,
        )
        return read_table_rows(tmp_path, command)

    return run_command


def test_pipeline_converts_pages_to_training_sequences(run, tmp_path):
    articles = [
        generate_text(0),
        generate_text(0) + " more",
        f"{generate_text(2)} {EMAIL_ADDRESS}",
        "too short",
    ]
    pages = [
        (n, f"https://site.example/{n}", f"<nav>Home</nav><article>{text}")
        for n, text in enumerate(articles)
    ]
    write_corpus(tmp_path, pages=pages)
    (tmp_path / "key").write_bytes(b"a key made up for the test")

    run("extract", "pages")
    run("filter", "extract", "--trusted", tmp_path / "extract.parquet")
    run("dedupe-lines", "filter")
    run("dedupe", "dedupe-lines")
    texts = {
        row["doc_id"]: row["text"]
        for row in run("pseudonymize", "dedupe", "--key-file", tmp_path / "key")
    }
    [sequence] = run(
        "pack", "pseudonymize", "--tokenizer", TOKENIZER, "--end-id", 50256
    )

    assert (
        sorted(texts) == [0, 2]
        and texts[0] == articles[0]
        and EMAIL_ADDRESS not in texts[2]
    )
    ids = np.frombuffer(sequence["ids"], "<u4").tolist()
    decoded = Tokenizer.from_file(str(TOKENIZER)).decode(ids, skip_special_tokens=False)
    assert decoded == "".join(
        f"{texts[doc_id]}<|endoftext|>" for doc_id in sequence["doc_ids"]
    )


def test_encode_decode_round_trip(run, tmp_path):
    write_corpus(tmp_path, documents=[(1, "Élan 😀\n"), (2, "")])
    run("encode", "documents", "--tokenizer", TOKENIZER)
    assert [
        row["text"] for row in run("decode", "encode", "--tokenizer", TOKENIZER)
    ] == ["Élan 😀\n", ""]


def test_search(run, tmp_path):
    write_corpus(
        tmp_path, embeddings=[(1, [1.0, 0.0]), (2, [1.0, 0.1]), (3, [0.0, 1.0])]
    )
    results = run(
        "search",
        "embeddings",
        "--queries",
        tmp_path / "embeddings.parquet",
        "--neighbours",
        1,
    )
    assert {row["query_id"]: row["vec_id"] for row in results} == {1: 2, 2: 1, 3: 2}


def test_fails_without_overwriting_existing_output(run, tmp_path):
    write_corpus(tmp_path, documents=[(1, "Released under the MIT License")])
    run("scan-licenses", "documents")
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        run("scan-licenses", "documents")
    assert [row["labels"] for row in read_table_rows(tmp_path, "scan-licenses")] == [
        "mit"
    ]
