import math

import pytest

from footfall.llm import queries
from footfall.llm.quality import QualityModel, QualityRules, judge_quality, keep_quality
from tests.llm.support import (
    assert_matches_sql,
    create_docs_df,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import get_query_plan, collect_sorted_rows

ZERO_WEIGHT_MODEL = QualityModel((0.0,) * 4)
METRIC_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def make_distinct_words(count: int) -> str:
    return " ".join(f"w{i}" for i in range(count))


def test_metrics_match_sql_definition_without_shuffle_or_python_udfs(
    spark, corpus_data
):
    result_df = queries.quality_rules(spark, corpus_data)
    assert_matches_sql(result_df, "quality_measures", corpus_data)
    assert "Exchange" not in get_query_plan(
        result_df
    ) and "Python" not in get_query_plan(result_df)


def test_predictions_match_held_out_labels(spark, corpus_data, tmp_path):
    labels = read_table_rows(corpus_data, "labels")
    data_dir = write_corpus(
        tmp_path,
        documents=read_table_rows(corpus_data, "documents"),
        labels=labels[::2],
    )
    predictions = dict(
        collect_sorted_rows(
            queries.quality_rules(spark, data_dir).filter("NOT base_failed"),
            "doc_id",
            "kept",
        )
    )
    outcomes = [
        (row["quality"], predictions[row["doc_id"]])
        for row in labels[1::2]
        if row["doc_id"] in predictions
    ]
    assert set(outcomes) == {(0, False), (1, True)}


def test_metrics_and_thresholds_match_hand_computed_values(spark):
    texts = [
        "a b c x\n \na b c x\n \n<é>\u00a0#",
        "z z z z",
        make_distinct_words(49),
        make_distinct_words(25) + " z" * 25,
        make_distinct_words(24) + " z" * 26,
    ]
    result_df = judge_quality(
        create_docs_df(spark, enumerate(texts)),
        ZERO_WEIGHT_MODEL,
        QualityRules(min_score=0.0),
    )
    assert collect_sorted_rows(
        result_df, "doc_id", *METRIC_COLUMNS, "base_failed", "kept"
    ) == [
        (0, 9, 13, 3, 1, 8, True, False),
        (1, 4, 4, 0, 0, 4, True, False),
        (2, 49, 137, 0, 0, 0, True, False),
        (3, 50, 90, 0, 0, 25, False, True),
        (4, 50, 88, 0, 0, 26, True, False),
    ]


def test_score_is_the_mean_log_ratio(spark):
    corpus_df = create_docs_df(
        spark,
        ((n, word + " " * n) for n, word in enumerate(["good"] * 10 + ["bad"] * 30)),
    )
    model = QualityModel.fit(corpus_df, corpus_df.filter("doc_id < 10"), prior=0.5)
    scores = dict(
        collect_sorted_rows(
            judge_quality(corpus_df, model).selectExpr("trim(text)", "score")
        )
    )
    assert scores == pytest.approx(
        {"good": math.log(10.5 / 3), "bad": math.log(0.5 / 8)}, abs=1e-4
    )


def test_keeps_clean_text_when_its_duplicates_are_a_third_of_the_corpus(spark):
    corpus_df = create_docs_df(
        spark, ((n, generate_text(min(n, 400))) for n in range(600))
    )
    assert (
        keep_quality(
            corpus_df, QualityModel.fit(corpus_df, corpus_df.filter("doc_id < 200"))
        ).count()
        == 600
    )


def test_keeps_clean_text_when_its_near_duplicates_are_a_third_of_the_corpus(spark):
    def generate_sentences(seed: int) -> str:
        return ". ".join(generate_text(100 * seed + n, 12) for n in range(12))

    def make_near_duplicate(n: int) -> str:
        words = generate_sentences(400).split()
        words[n % len(words)], words[7 * n % len(words)] = generate_text(n, 2).split()
        return " ".join(words)

    # Synthetic low-quality documents.
    low_quality_docs = [
        (n, generate_sentences(n).replace(" ", "### ")) for n in range(600, 610)
    ]
    corpus_df = create_docs_df(
        spark,
        [
            (n, generate_sentences(n) if n < 400 else make_near_duplicate(n))
            for n in range(600)
        ]
        + low_quality_docs,
    )
    filtered_df = keep_quality(
        corpus_df, QualityModel.fit(corpus_df, corpus_df.filter("doc_id < 200"))
    )
    assert collect_sorted_rows(filtered_df, "doc_id") == [(n,) for n in range(600)]


def test_handles_nulls_duplicates_and_conflicting_columns_without_trusted_text(spark):
    rows = [
        (None, generate_text(1)),
        (1, None),
        (2, ""),
        (3, generate_text(2, 100_000)),
        (4, generate_text(3)),
        (4, generate_text(3)),
    ]
    docs_df = with_conflicting_columns(
        create_docs_df(spark, rows), "kept", "score", "hashes"
    )
    model = QualityModel.fit(docs_df, docs_df.limit(0))
    expected = [(None, True), (1, False), (2, False), (3, True), (4, True), (4, True)]
    assert collect_sorted_rows(
        judge_quality(docs_df, model), "doc_id", "kept", "score"
    ) == [(*row, 0.0) for row in expected]
    assert collect_sorted_rows(keep_quality(docs_df, model)) == collect_sorted_rows(
        docs_df.filter("text != ''")
    )


def test_empty_table(spark, empty_corpus):
    assert queries.quality_rules(spark, empty_corpus).collect() == []
