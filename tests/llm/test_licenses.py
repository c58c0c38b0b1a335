import random
import textwrap
from itertools import pairwise

import pytest

from footfall.llm import queries
from footfall.llm.license_notices import TEMPLATES
from footfall.llm.licenses import scan_licenses
from tests.llm.support import (
    assert_matches_sql,
    create_docs_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_query_plan, collect_sorted_rows


def test_phrases_match_reference_sql_without_python_udfs(spark, corpus_data):
    result_df = queries.license_scan(spark, corpus_data)
    assert_matches_sql(result_df, "license_phrases", corpus_data)
    assert "Python" not in get_query_plan(
        result_df
    ) and "ExistingRDD" not in get_query_plan(result_df)


def test_handles_edge_case_rows(spark):
    mit_template = max((text for label, text in TEMPLATES if label == "mit"), key=len)
    rewrapped = textwrap.fill(
        mit_template.replace("person", "one"), 40, subsequent_indent="# "
    )
    docs = [
        (None, "CC-BY-NC, or Under\nthe MIT license: cc by nc"),
        (1, None),
        (2, "under the mit licenseé, gnu general public license version 3"),
        (3, "the license under the version by apache"),
        (3, "the license under the version by apache"),
        (4, f"{generate_text(1, 50_000)}\n{rewrapped}"),
    ]
    assert collect_sorted_rows(
        scan_licenses(
            with_conflicting_columns(create_docs_df(spark, docs), "row", "labels")
        )
    ) == [
        (None, 11, 3, 0, 8, "cc-by-nc,mit", "cc-by-nc,mit", 1.0),
        (1, 0, 0, None, None, "", "", 0.0),
        (2, 10, 0, None, None, "", "gpl-3", 1.0),
        *[(3, 7, 0, None, None, "", "", 0.0)] * 2,
        (4, 50_049, 0, None, None, "", "mit", 44 / 46),
    ]


@pytest.mark.parametrize("percent", [60, 85])
def test_candidate_filtering_matches_brute_force(spark, percent):
    rng = random.Random(percent)
    templates = {
        f"t{n}": rng.choices("abcdef", [8, 5, 3, 2, 1, 1], k=rng.randint(2, 12))
        for n in range(15)
    }
    texts = [
        rng.choices("abcdefg", [8, 5, 3, 2, 1, 1, 2], k=rng.randint(0, 70))
        for _ in range(200)
    ]
    stride = max(map(len, templates.values()))

    def brute_force_scan(words):
        blocks = [
            set(list(pairwise(words))[start : start + 2 * stride])
            for start in range(0, len(words) + 1, stride)
        ]
        scores = {}
        for label, template in templates.items():
            bigrams = set(pairwise(template))
            overlap = max(len(bigrams & block) for block in blocks)
            if 100 * overlap >= percent * len(bigrams):
                scores[label] = overlap / len(bigrams)
        return ",".join(sorted(scores)), max(scores.values(), default=0.0)

    docs_df = create_docs_df(spark, enumerate(map(" ".join, texts)))
    result_df = scan_licenses(
        docs_df,
        [(label, " ".join(words)) for label, words in templates.items()],
        [],
        percent,
    )
    assert collect_sorted_rows(result_df, "doc_id", "labels", "score") == [
        (n, *brute_force_scan(words)) for n, words in enumerate(texts)
    ]


def test_rejects_single_word_template(spark):
    with pytest.raises(ValueError, match="two words"):
        scan_licenses(create_docs_df(spark, []), [("short", "GPL")])


def test_empty_table(spark, empty_corpus):
    assert queries.license_scan(spark, empty_corpus).collect() == []
