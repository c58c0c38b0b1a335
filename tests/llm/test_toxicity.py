import random

import pytest

from footfall.llm import queries
from footfall.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import get_data_dir, create_df, collect_sorted_rows

# Synthetic insults and their misspellings.
INSULTS = ["snarfblatter", "grumpwozzle", "dribblequack"]
MISSPELT_INSULTS = ["snarfblattre", "GRUMPWOZLE", "dr1bblequack!"]


def make_toxic_text(seed: int, insults: list[str]) -> str:
    return " ".join(
        [generate_text(seed, 60), *random.Random(seed).choices(insults, k=3)]
    )


def create_labels_df(spark, rows):
    return create_df(spark, "doc_id bigint, toxic int", rows)


@pytest.fixture(scope="module")
def model(spark):
    docs = [
        (n, make_toxic_text(n, INSULTS) if n % 4 == 0 else generate_text(n, 60))
        for n in range(400)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(400)]
    edge_case_docs = [docs[0], (None, "x"), (400, None)]
    edge_case_labels = [(0, 0), (None, 1), (1, None), (400, 0), (401, 1)]
    docs = with_conflicting_columns(
        create_docs_df(spark, docs + edge_case_docs), "toxic"
    )
    return fit_toxicity(docs, create_labels_df(spark, labels + edge_case_labels))


def test_held_out_f1_score(spark):
    data_dir = get_data_dir("sf0.1")
    predictions = dict(
        collect_sorted_rows(
            queries.toxicity_scores(spark, data_dir).filter("held_out"),
            "doc_id",
            "predicted",
        )
    )
    outcomes = [
        (row["toxic"], predictions[row["doc_id"]])
        for row in read_table_rows(data_dir, "labels")
        if row["doc_id"] in predictions
    ]
    assert 2 * outcomes.count((1, 1)) / sum(map(sum, outcomes)) > 0.92


def test_held_out_labels_do_not_leak_into_scores(spark, corpus_data, tmp_path):
    rows = collect_sorted_rows(queries.toxicity_scores(spark, corpus_data))
    held_out_ids = {doc_id for doc_id, is_held_out, _, _ in rows if is_held_out}
    flipped_labels = [
        {**row, "toxic": row["toxic"] ^ (row["doc_id"] in held_out_ids)}
        for row in read_table_rows(corpus_data, "labels")
    ]
    data_dir = write_corpus(
        tmp_path,
        documents=read_table_rows(corpus_data, "documents"),
        labels=flipped_labels,
    )
    assert (
        held_out_ids
        and collect_sorted_rows(queries.toxicity_scores(spark, data_dir)) == rows
    )


def test_detects_unseen_misspellings(spark, model):
    docs = [
        (n, make_toxic_text(n, MISSPELT_INSULTS) if n % 2 else generate_text(n, 60))
        for n in range(1000, 1040)
    ]
    scored_df = score_toxicity(create_docs_df(spark, docs), model)
    assert collect_sorted_rows(scored_df, "doc_id", "predicted") == [
        (n, n % 2) for n, _ in docs
    ]


def test_scores_edge_case_rows_without_truncation(spark, model):
    text_with_toxic_suffix = generate_text(1, 400_000) + " grumpwozzle" * 40_000
    docs_df = create_docs_df(
        spark, [*enumerate(EDGE_CASE_TEXTS), (None, text_with_toxic_suffix), (0, None)]
    )
    rows = collect_sorted_rows(
        score_toxicity(with_conflicting_columns(docs_df, "score"), model),
        "doc_id",
        "score",
        "predicted",
    )
    assert [predicted for _, _, predicted in rows] == [1] + [0] * (
        len(EDGE_CASE_TEXTS) + 1
    )
    assert all(0 <= score <= 1 for _, score, _ in rows)
    assert len({score for doc_id, score, _ in rows if doc_id in (0, 1, 2)}) == 1


@pytest.mark.parametrize("labels", [[], [(1, 0)]])
def test_predicts_non_toxic_without_positive_labels(spark, labels):
    docs_df = create_docs_df(spark, [(1, generate_text(1)), (2, None)])
    assert collect_sorted_rows(
        score_toxicity(docs_df, fit_toxicity(docs_df, create_labels_df(spark, labels))),
        "predicted",
    ) == [(0,), (0,)]


def test_empty_table(spark, empty_corpus):
    assert queries.toxicity_scores(spark, empty_corpus).collect() == []
