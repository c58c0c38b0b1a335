import json
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from footfall.llm import queries
from footfall.llm.best_fit import plan_runs
from footfall.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from footfall.llm.wordwise import ids_to_bytes, read_tokenizer
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

WORD_BPE = read_tokenizer("word_bpe_49k.json")


def naive_best_fit(lengths, capacity) -> list[int]:
    """Return the sorted bin fill sizes from a brute-force best-fit decreasing packing."""
    fill_sizes = []
    for length in sorted(lengths, reverse=True):
        if candidates := [fill for fill in fill_sizes if fill + length <= capacity]:
            fill_sizes[fill_sizes.index(max(candidates))] += length
        else:
            fill_sizes.append(length)
    return sorted(fill_sizes)


def get_contiguous_fill_sizes(placements) -> list[int]:
    """Assert that (sequence_id, offset, length) placements are contiguous and return the sorted fill sizes."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in sorted(placements):
        sequences[sequence_id].append((offset, length))
    for pieces in sequences.values():
        offsets, lengths = zip(*pieces)
        assert offsets == tuple(accumulate(lengths[:-1], initial=0))
    assert list(sequences) == list(range(len(sequences)))
    return sorted(sum(length for _, length in pieces) for pieces in sequences.values())


def test_query_matches_reference_tokenizer_and_naive_best_fit(spark, corpus_data):
    tokenizer = Tokenizer.from_str(WORD_BPE)
    expected = []
    for doc in read_table_rows(corpus_data, "documents"):
        token_ids = [
            *tokenizer.encode(doc["text"] or "", add_special_tokens=False).ids,
            0,
        ]
        for piece_index, start in enumerate(range(0, len(token_ids), 2048)):
            piece_tokens = token_ids[start : start + 2048]
            expected.append(
                (
                    doc["doc_id"],
                    piece_index,
                    start,
                    len(piece_tokens),
                    zlib.crc32(ids_to_bytes(piece_tokens)),
                )
            )
    rows = collect_sorted_rows(queries.best_fit_packing(spark, corpus_data))
    assert [row[:5] for row in rows] == sorted(expected)
    assert get_contiguous_fill_sizes(
        (row[5], row[6], row[3]) for row in rows
    ) == naive_best_fit([row[3] for row in rows], 2048)


@given(
    st.integers(1, 40).flatmap(
        lambda size: st.tuples(
            st.just(size), st.lists(st.integers(1, size), max_size=200)
        )
    )
)
def test_planned_runs_match_naive_best_fit(case):
    capacity, lengths = case
    runs = plan_runs(Counter(lengths), capacity)
    placements = []
    for piece_index, length in enumerate(sorted(lengths, reverse=True)):
        run = max(run for run in runs if run.first_piece <= piece_index)
        bins_before, pieces_before = divmod(piece_index - run.first_piece, run.per_bin)
        placements.append(
            (run.first_bin + bins_before, run.offset + pieces_before * length, length)
        )
    assert get_contiguous_fill_sizes(placements) == naive_best_fit(lengths, capacity)


def test_plan_for_trillions_of_pieces_stays_small():
    assert (
        len(plan_runs({length: 10**12 // length for length in range(1, 2049)}, 2048))
        < 20_000
    )


def test_rejects_piece_longer_than_capacity():
    with pytest.raises(ValueError, match="from 1 to 4"):
        plan_runs({5: 1}, 4)


def test_packs_edge_case_rows_into_sequences(spark):
    token_id = Tokenizer.from_str(WORD_BPE).token_to_id("a</w>")
    docs_df = with_conflicting_columns(
        create_docs_df(
            spark, [(1, "a a a"), (2, "a a a a"), (None, "a"), (3, None), (3, None)]
        ),
        "ids",
    )
    packed_df = pack_pieces(
        with_conflicting_columns(
            split_into_pieces(docs_df, WORD_BPE, 4),
            "offset",
            "sequence_id",
            "_id",
            "_part",
        ),
        4,
    )
    assert set(collect_sorted_rows(packed_df, "_id", "_part", "_work")) == {
        ("mine",) * 3
    }
    assert sorted(map(tuple, assemble_sequences(packed_df).collect())) == [
        (0, ids_to_bytes([token_id, token_id, token_id, 0]), [1], [4]),
        (1, ids_to_bytes([token_id, token_id, token_id, token_id]), [2], [4]),
        (2, ids_to_bytes([token_id, 0, 0, 0]), [None, 2, 3], [2, 1, 1]),
        (3, ids_to_bytes([0]), [3], [1]),
    ]


def test_tokenizer_without_word_splitting_encodes_full_text(spark):
    config = json.loads(WORD_BPE)
    del config["pre_tokenizer"]["pretokenizers"][0]
    tokenizer = Tokenizer.from_str(json.dumps(config))
    pieces_df = split_into_pieces(
        create_docs_df(spark, enumerate(EDGE_CASE_TEXTS)),
        json.dumps(config),
        capacity=10**6,
    )
    expected = [
        (n, ids_to_bytes([*tokenizer.encode(text or "").ids, 0]))
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    assert collect_sorted_rows(pieces_df, "doc_id", "ids") == expected


def test_empty_table(spark, empty_corpus):
    assert queries.best_fit_packing(spark, empty_corpus).collect() == []
