import random
import re

import numpy as np
import pyarrow as pa
import pytest

from footfall.llm import components, minhash, near_dedup, queries
from footfall.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tests.llm.support import (
    assert_matches_sql,
    create_docs_df,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import (
    make_incompressible_text,
    create_df,
    get_query_plan,
    collect_sorted_rows,
    get_shuffle_write_bytes,
)


def make_numbered_words(start: int, stop: int) -> str:
    return " ".join(f"w{number}" for number in range(start, stop))


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"typo{rng.randrange(2)}"
    return " ".join(words)


def test_query_matches_brute_force(spark, corpus_data):
    assert_matches_sql(
        queries.near_dedup(spark, corpus_data), "near_dedup", corpus_data
    )


def test_finds_edges_that_bypass_bucket_centres(spark, tmp_path):
    rng = random.Random(1)
    passage = generate_text(1, 80)
    near_threshold_texts = [
        apply_random_edits(generate_text(2, 60), rng.randint(1, 3), rng)
        for _ in range(250)
    ]
    shared_prefix_texts = [
        f"{passage} {generate_text(100 + n, rng.randint(1, 60))}" for n in range(150)
    ]
    chained_texts = [
        make_numbered_words(start, start + 104) for start in range(0, 500, 14)
    ]
    boundary_texts = [
        make_numbered_words(1000, 1008),
        make_numbered_words(1000, 1007),
        make_numbered_words(2000, 2031),
        make_numbered_words(2000, 2024),
    ]
    texts = near_threshold_texts + shared_prefix_texts + chained_texts + boundary_texts
    rng.shuffle(texts)
    data_dir = write_corpus(tmp_path, documents=enumerate(texts))
    assert_matches_sql(queries.near_dedup(spark, data_dir), "near_dedup", data_dir)


def test_similar_docs_below_threshold_do_not_shuffle_shingles_per_pair(spark):
    rng = random.Random(2)
    original = make_numbered_words(0, 200)
    docs_df = create_docs_df(
        spark, [(n, apply_random_edits(original, 5, rng)) for n in range(800)]
    )
    bytes_before = get_shuffle_write_bytes(spark)
    assert find_near_duplicates(docs_df).count() == 800
    assert get_shuffle_write_bytes(spark) - bytes_before < 20 * (800 * 200 * 8)


def test_finds_edges_across_blocks_and_sub_blocks(spark, tmp_path, monkeypatch):
    for name, limit in {
        "_BLOCK_CENTRES": 8,
        "_BLOCK_SHINGLES": 512,
        "_VISITING_SHINGLES": 4096,
    }.items():
        monkeypatch.setattr(near_dedup, name, limit)
    rng = random.Random(4)
    texts = [
        apply_random_edits(
            make_numbered_words(0, rng.randint(60, 80)), rng.randint(2, 4), rng
        )
        for _ in range(300)
    ]
    data_dir = write_corpus(tmp_path, documents=enumerate(texts))
    assert_matches_sql(queries.near_dedup(spark, data_dir), "near_dedup", data_dir)


EDGE_CASE_ROWS = [
    (None, "a B"),
    (7, "A\tb"),
    (7, "A\tb"),
    (8, "a b"),
    (7, "other"),
    (None, "alone"),
    (1, None),
    (2, " "),
]


def test_handles_nulls_and_duplicates(spark):
    result_df = find_near_duplicates(
        with_conflicting_columns(create_docs_df(spark, EDGE_CASE_ROWS), "kept", "node")
    )
    assert collect_sorted_rows(result_df.drop("key")) == [
        (None, 1, None, True),
        (None, 1, 7, False),
        (1, 0, 1, True),
        (2, 0, 2, True),
        *[(7, 1, 7, True)] * 3,
        (8, 1, 7, False),
    ]


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    long_text = make_numbered_words(0, 50_000)
    docs_df = with_conflicting_columns(
        create_docs_df(
            spark, [*EDGE_CASE_ROWS, (4, long_text + " more"), (3, long_text)]
        ),
        "kept",
    )
    result_df = drop_near_duplicates(docs_df)
    assert result_df.columns == docs_df.columns
    expected = [
        (None, "alone"),
        (1, None),
        (2, " "),
        (3, long_text),
        (7, "A\tb"),
        (7, "other"),
    ]
    assert collect_sorted_rows(result_df, "doc_id", "text", "kept") == [
        (*row, "mine") for row in expected
    ]


def test_unique_and_duplicate_rows_reuse_text_exchange(spark, tmp_path):
    data_dir = write_corpus(
        tmp_path, documents=[(1, "a b"), (1, "a b"), (2, "a b"), (3, "c")]
    )
    result_df = drop_near_duplicates(queries.table(spark, data_dir, "documents"))
    assert sorted(row.doc_id for row in result_df.collect()) == [1, 3]
    assert re.search(r"ReusedExchange .*\nOutput .*text#", get_query_plan(result_df))


def test_texts_without_near_duplicates_are_not_shuffled(spark, tmp_path):
    data_dir = write_corpus(
        tmp_path,
        documents=[(n, make_incompressible_text(n % 100, 20_000)) for n in range(101)],
    )
    bytes_before = get_shuffle_write_bytes(spark)
    deduped_df = drop_near_duplicates(queries.table(spark, data_dir, "documents"))
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == [
        (n, make_incompressible_text(n, 20_000)) for n in range(100)
    ]
    assert get_shuffle_write_bytes(spark) - bytes_before < 100 * 20_000 / 4


def test_empty_table(spark, empty_corpus):
    assert queries.near_dedup(spark, empty_corpus).collect() == []


@pytest.mark.parametrize("size", [4, 40, 4000])
def test_minhash_signatures_estimate_jaccard_similarity(size):
    starts = range(0, 200 * (size + 4), size + 4)
    texts = [
        make_numbered_words(start, start + 4 + quarters * size // 4)
        for start in starts
        for quarters in (3, 4)
    ]
    signatures = minhash.signatures(*minhash.shingle_sets(pa.array(texts), 5), bins=128)
    assert np.mean(signatures[::2] == signatures[1::2]) == pytest.approx(
        0.75, abs=0.015
    )
    assert signatures.all()


def test_connected_components_of_long_randomly_ordered_chain(spark):
    nodes = random.Random(3).sample(range(60), 60)
    edges_df = create_df(
        spark, "node bigint, other bigint", [*zip(nodes, nodes[1:]), (101, 100), (7, 7)]
    )
    labels_df = components.merge(
        create_df(spark, "node bigint, label bigint", []), edges_df
    )
    assert collect_sorted_rows(labels_df) == [
        *((node, 0) for node in range(1, 60)),
        (101, 100),
    ]
