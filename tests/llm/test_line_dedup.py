from footfall.llm import queries
from footfall.llm.line_dedup import dedupe_lines, build_keep_bitmaps
from tests.llm.support import (
    assert_matches_sql,
    create_docs_df,
    with_conflicting_columns,
)
from tests.support import get_query_plan, collect_sorted_rows

BOILERPLATE_LINE = "Exactly twenty chars"


def test_query_matches_reference_sql_without_python_udfs(spark, corpus_data):
    result_df = queries.line_dedup(spark, corpus_data)
    assert_matches_sql(result_df, "line_dedup", corpus_data)
    assert "rangepartitioning" in get_query_plan(
        result_df
    ) and "Python" not in get_query_plan(result_df)


def test_duplicate_line_criteria(spark):
    short_line = "é" * 19
    two_doc_line = "found in only two documents"
    accented_line = "Ünlike A-Z, this keeps its case"
    docs = [
        (
            1,
            f"\t{BOILERPLATE_LINE.upper()} \r\nown\n{short_line}\n{two_doc_line}\n{two_doc_line}\n{accented_line}",
        ),
        (2, f"{short_line}\n{two_doc_line}\n{accented_line}\n{BOILERPLATE_LINE}\n"),
        (
            3,
            f"{BOILERPLATE_LINE}\n{short_line}\n{BOILERPLATE_LINE}\n{accented_line.lower()}",
        ),
    ]
    assert collect_sorted_rows(dedupe_lines(create_docs_df(spark, docs))) == [
        (
            1,
            f"own\n{short_line}\n{two_doc_line}\n{two_doc_line}\n{accented_line}",
            6,
            1,
        ),
        (2, f"{short_line}\n{two_doc_line}\n{accented_line}\n", 5, 1),
        (3, docs[2][1], 4, 0),
    ]


def test_handles_nulls_duplicates_and_conflicting_columns(spark):
    single_doc_line = "three rows, but just one id"
    docs = [
        (None, BOILERPLATE_LINE),
        (1, BOILERPLATE_LINE),
        (1, BOILERPLATE_LINE),
        (1, "own"),
        (2, BOILERPLATE_LINE),
        (3, None),
        (4, ""),
        *[(5, single_doc_line)] * 3,
    ]
    result_df = dedupe_lines(
        with_conflicting_columns(create_docs_df(spark, docs), "n_lines", "keep")
    )
    assert collect_sorted_rows(result_df, "doc_id", "text", "n_lines", "n_dropped") == [
        (None, "", 1, 1),
        (1, "", 1, 1),
        (1, "", 1, 1),
        (1, "own", 1, 0),
        (2, BOILERPLATE_LINE, 1, 0),
        (3, None, 1, 0),
        (4, "", 1, 0),
        *[(5, single_doc_line, 1, 0)] * 3,
    ]
    assert set(
        collect_sorted_rows(result_df, "key", "keep", "_work", "`odd.name`")
    ) == {("mine",) * 4}


def test_handles_hot_key_in_long_document(spark):
    long_text = "\n".join(
        BOILERPLATE_LINE if line_number % 3 else str(line_number)
        for line_number in range(30_000)
    )
    docs_df = create_docs_df(
        spark,
        [
            (0, long_text),
            *((doc_id, f"{BOILERPLATE_LINE}\nx") for doc_id in range(1, 500)),
        ],
    )
    texts = dict(collect_sorted_rows(dedupe_lines(docs_df), "doc_id", "text"))
    assert texts.pop(0) == "\n".join(map(str, range(0, 30_000, 3)))
    assert texts.pop(499) == f"{BOILERPLATE_LINE}\nx" and set(texts.values()) == {"x"}


def test_bitmaps_store_only_words_with_dropped_lines(spark):
    docs_df = create_docs_df(
        spark,
        [
            (1, "\n" * 191 + BOILERPLATE_LINE),
            (2, BOILERPLATE_LINE),
            (3, BOILERPLATE_LINE),
        ],
    )
    assert {row.key.id: row.keep for row in build_keep_bitmaps(docs_df).collect()} == {
        1: {2: 2**63 - 1},
        2: {0: -2},
    }


def test_empty_table(spark, empty_corpus):
    assert queries.line_dedup(spark, empty_corpus).collect() == []
