"""Detect license notices with an exact set-similarity join of text blocks and templates. Uses no Python UDFs.

Tokens are word bigrams. A block matches a template if it contains enough of the template's tokens.
Tokens are ordered by corpus frequency, and prefix, length and positional filters (Xiao et al.,
"Efficient Similarity Joins for Near Duplicate Detection", 2008) prune only pairs that cannot match.

Blocks are twice as long as the longest template and overlap by half, so a notice is fully contained in at least
one block regardless of line wrapping. Texts are read once and never shuffled.
"""

from __future__ import annotations

import json
import re
import string
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_min,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    flatten,
    floor,
    from_json,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from footfall.llm.columns import ascii_lower, expand_struct_once, let, text_or_empty
from footfall.llm.license_notices import PHRASES, TEMPLATES
from footfall.runtime import materialize

Notices = Sequence[tuple[str, str]]

# ASCII digits, lowercase ASCII letters and all non-ASCII characters.
_WORD = "[a-z0-9\u0080-\U0010ffff]+"


def scan_licenses(
    docs: DataFrame,
    templates: Notices = TEMPLATES,
    phrases: Notices = PHRASES,
    min_percent: int = 85,
) -> DataFrame:
    """Return one row per row of `docs`, with the licenses detected anywhere in its `text`.

    `n_words` is the word count. `n_base` is the number of exact matches of `phrases`, `first_word` and `last_word`
    are their minimum and maximum start positions (0-based, null if none), and `base_labels` holds their labels.
    `labels` also includes the labels of `templates` with at least `min_percent` containment in some block. Both
    label lists are sorted and comma-separated. `score` is 1 for a phrase match, otherwise the highest containment
    of a matched template, or 0 if nothing matches.

    Null text has zero words. Rows are scanned independently, so `doc_id` may be null or duplicated; other columns
    are not read. Templates must have at least two words and phrases at least one.
    """
    templates = [(label, _tokenize(text)) for label, text in templates]
    phrases = [(label, _tokenize(text)) for label, text in phrases]
    if any(len(words) < 2 for _, words in templates) or not all(
        words for _, words in phrases
    ):
        raise ValueError(
            "a template needs at least two words and a phrase at least one"
        )
    token_sets = [
        (label, set(map(" ".join, pairwise(words)))) for label, words in templates
    ]

    vocabulary = sorted(set().union(*(tokens for _, tokens in token_sets)))
    words = regexp_extract_all(ascii_lower(text_or_empty()), lit(_WORD), 0)
    matches_df = docs.select(
        "doc_id",
        expand_struct_once(
            let(words, lambda words: _find_matches(words, vocabulary, phrases))
        ),
    )
    scanned_df = materialize(
        matches_df.withColumn("row", monotonically_increasing_id()), "license-tokens"
    )

    hits_df = scanned_df.select("row", inline("hits"))
    stride = max((len(words) for _, words in templates), default=1)
    template_matches_df = (
        _containment_join(hits_df, token_sets, stride, min_percent)
        .groupBy("row")
        .agg(collect_set("label").alias("matched"), F.max("share").alias("share"))
    )
    phrase_labels = col("places.label")
    phrase_starts = col("places.at")
    return scanned_df.join(template_matches_df, "row", "left").select(
        "doc_id",
        "n_words",
        size("places").cast("long").alias("n_base"),
        array_min(phrase_starts).cast("long").alias("first_word"),
        array_max(phrase_starts).cast("long").alias("last_word"),
        _format_labels(phrase_labels).alias("base_labels"),
        _format_labels(concat(phrase_labels, coalesce("matched", array()))).alias(
            "labels"
        ),
        when(size("places") > 0, 1.0)
        .otherwise(coalesce("share", lit(0.0)))
        .alias("score"),
    )


def _find_matches(
    words: Column, vocabulary: list[str], phrases: list[tuple[str, list[str]]]
) -> Column:
    """Return a struct of `n_words`, phrase matches (`places`) and template token matches (`hits`) for one text."""
    first_words = sorted(
        {token.split(" ")[0] for token in vocabulary}
        | {phrase[0] for _, phrase in phrases}
    )
    candidate_starts = transform(
        words, lambda word, pos: when(word.isin(first_words), pos).otherwise(-1)
    )
    phrase_rows = [{"label": label, "words": phrase} for label, phrase in phrases]
    phrase_array = _struct_array_literal(
        phrase_rows, "label string, words array<string>"
    )

    def build_matches(starts: Column) -> Column:
        def match_phrase(phrase: Column) -> Column:
            positions = F.filter(
                starts,
                lambda pos: F.slice(words, pos + 1, size(phrase["words"]))
                == phrase["words"],
            )
            return transform(
                positions,
                lambda pos: struct(pos.alias("at"), phrase["label"].alias("label")),
            )

        def build_bigram(pos: Column) -> Column:
            return struct(
                pos.alias("at"),
                concat_ws(" ", words[pos], get(words, pos + 1)).alias("token"),
            )

        return struct(
            size(words).cast("long").alias("n_words"),
            flatten(transform(phrase_array, match_phrase)).alias("places"),
            F.filter(
                transform(starts, build_bigram),
                lambda hit: hit["token"].isin(vocabulary),
            ).alias("hits"),
        )

    return let(array_remove(candidate_starts, -1), build_matches)


def _containment_join(
    hits_df: DataFrame,
    token_sets: list[tuple[str, set[str]]],
    stride: int,
    min_percent: int,
) -> DataFrame:
    """Return `row`, `label` and the containment ratio `share` for each matching block-template pair.

    The collected counts and the broadcast index have at most one entry per template token.
    """
    token_counts = dict(hits_df.groupBy("token").count().collect())

    def sort_by_frequency(tokens: set[str]) -> list[str]:
        return sorted(tokens, key=lambda token: (token_counts.get(token, 0), token))

    rank_by_token = {
        token: rank
        for rank, token in enumerate(
            sort_by_frequency(set().union(*(t for _, t in token_sets)))
        )
    }
    prefix_index = []
    for label, tokens in token_sets:
        ranks, min_overlap = sorted(map(rank_by_token.get, tokens)), -(
            -min_percent * len(tokens) // 100
        )
        # Prefix filter: a block with none of these tokens cannot reach the minimum overlap.
        prefix = ranks[: len(ranks) - min_overlap + 1]
        prefix_index += [
            {"rank": rank, "label": label, "template": ranks, "needed": min_overlap}
            for rank in prefix
        ]

    def broadcast_rows(rows: list[dict], schema: str) -> DataFrame:
        return broadcast(
            hits_df.sparkSession.range(1).select(
                inline(_struct_array_literal(rows, schema))
            )
        )

    ranks = broadcast_rows(
        [{"token": token, "rank": rank} for token, rank in rank_by_token.items()],
        "token string, rank int",
    )
    stride_index = floor(col("at") / stride)
    blocks_df = (
        hits_df.join(ranks, "token")
        .select(
            "row", "rank", explode(array(stride_index - 1, stride_index)).alias("block")
        )
        .groupBy("row", "block")
        .agg(sort_array(collect_set("rank")).alias("tokens"))
    )
    length_filter = size("tokens") >= col("needed")
    positional_filter = size("tokens") - col("position") >= col("needed")
    return (
        blocks_df.select(
            "row", "tokens", posexplode("tokens").alias("position", "rank")
        )
        .join(
            broadcast_rows(
                prefix_index, "rank int, label string, template array<int>, needed int"
            ),
            "rank",
        )
        .filter(length_filter & positional_filter)
        .withColumn("overlap", size(array_intersect("tokens", "template")))
        .filter(col("overlap") >= col("needed"))
        .select("row", "label", (col("overlap") / size("template")).alias("share"))
    )


def _tokenize(text: str) -> list[str]:
    return re.findall(
        _WORD,
        text.translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase)),
    )


def _struct_array_literal(rows: list[dict], schema: str) -> Column:
    """Embed `rows` in the query plan as an array of structs; `createDataFrame` would start Python workers."""
    return from_json(lit(json.dumps(rows)), f"array<struct<{schema}>>")


def _format_labels(labels: Column) -> Column:
    return array_join(sort_array(array_distinct(labels)), ",")
