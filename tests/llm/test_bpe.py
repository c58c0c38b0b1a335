import random
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from footfall.llm import queries
from footfall.llm.bpe import ByteDecoder, ByteEncoder, decode_ids, encode_texts
from footfall.llm.token_automaton import TokenAutomaton
from footfall.llm.wordwise import WordwiseEncoder, ids_to_bytes, read_tokenizer
from tests.llm.support import (
    create_docs_df,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

BYTE_BPE = read_tokenizer("byte_bpe_50k.json")
LIBRARY = Tokenizer.from_str(BYTE_BPE)
ENCODER = ByteEncoder(BYTE_BPE)
DECODER = ByteDecoder(BYTE_BPE)

FRAGMENTS = st.sampled_from(
    [
        " ",
        "  ",
        "\n",
        "'s",
        "'",
        ".",
        "a",
        "the",
        "é",
        "1",
        "\u00a0",
        "\u3000",
        "<|endoftext|>",
    ]
)


def test_query_matches_reference_tokenizer(spark, corpus_data):
    expected = []
    for doc in read_table_rows(corpus_data, "documents"):
        ids = LIBRARY.encode(doc["text"] or "", add_special_tokens=False).ids
        decoded = LIBRARY.decode(ids, skip_special_tokens=False).encode()
        expected.append(
            (
                doc["doc_id"],
                len(ids),
                sha256(ids_to_bytes(ids)).hexdigest(),
                sha256(decoded).hexdigest(),
            )
        )
    assert collect_sorted_rows(queries.bpe_round_trip(spark, corpus_data)) == sorted(
        expected
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(FRAGMENTS | st.text(max_size=4), max_size=20).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_encode_matches_reference_tokenizer_and_round_trips(texts):
    encoded = ENCODER.encode(pa.array(texts))
    assert encoded.to_pylist() == [
        ids_to_bytes(LIBRARY.encode(text, add_special_tokens=False).ids)
        for text in texts
    ]
    assert DECODER.decode(encoded).to_pylist() == texts


@settings(deadline=None)
@given(st.lists(st.integers(0, 300) | st.integers(0, 60_000)))
def test_decode_matches_reference_tokenizer(ids):
    assert DECODER.decode(pa.array([ids_to_bytes(ids)])).to_pylist() == [
        LIBRARY.decode(ids, skip_special_tokens=False)
    ]


@pytest.mark.parametrize("seed", range(20))
def test_automaton_matches_naive_bpe(seed):
    rng = random.Random(seed)
    tokens = ["a", "b", "c"]
    merges = []
    while len(merges) < 25:
        left, right = rng.choices(
            tokens, [1 / len(token) ** 2 for token in tokens], k=2
        )
        if left + right not in tokens:
            tokens.append(left + right)
            merges.append((left, right))
    automaton = TokenAutomaton(
        {token: token_id for token_id, token in enumerate(tokens)}, merges
    )

    def naive_encode(word):
        bracketed = "".join(f"[{char}]" for char in word)
        for left, right in merges:
            bracketed = bracketed.replace(f"[{left}][{right}]", f"[{left}{right}]")
        return [tokens.index(token) for token in bracketed[1:-1].split("][")]

    for word in (
        "".join(rng.choices("aabbc", k=rng.randint(1, 30))) for _ in range(200)
    ):
        assert automaton.encode(word) == naive_encode(word)
    reachable_ids = [
        token_id
        for token_id, token in enumerate(tokens)
        if naive_encode(token) == [token_id]
    ]
    for first in reachable_ids:
        for second in reachable_ids:
            assert automaton.has_arc(first, second) == (
                naive_encode(tokens[first] + tokens[second]) == [first, second]
            )


def test_cache_eviction_does_not_change_output():
    encoder = WordwiseEncoder(lambda word: list(word.encode()))
    encoder.capacity = 8
    assert encoder.encode(pa.array([generate_text(1), None])).to_pylist() == [
        ids_to_bytes(list(generate_text(1).encode())),
        b"",
    ]


def test_handles_nulls_duplicates_and_conflicting_columns(spark):
    rows = [
        (None, "x"),
        (1, None),
        (2, "twice"),
        (2, "twice"),
        (3, generate_text(1, 500_000)),
    ]
    encoded_df = encode_texts(
        with_conflicting_columns(create_docs_df(spark, rows), "ids"), BYTE_BPE
    ).drop("text")
    assert collect_sorted_rows(decode_ids(encoded_df, BYTE_BPE), "doc_id", "text") == [
        (doc_id, text or "") for doc_id, text in rows
    ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteEncoder(read_tokenizer("word_bpe_49k.json"))


def test_empty_table(spark, empty_corpus):
    assert queries.bpe_round_trip(spark, empty_corpus).collect() == []
