"""Text quality filtering based on heuristic rules and similarity to trusted text. Uses no Python UDFs.

The model consists of two multinomials over hashed unigrams and bigrams, one fitted on trusted texts and one on the
raw corpus (Xie et al., "Data Selection for Language Models via Importance Resampling", 2023). A text's score is its
log-likelihood ratio per n-gram. There is no random sampling: the score is compared with a threshold.

Evaluation is a single column expression, so it needs no shuffle and also works on streaming DataFrames.
"""

from __future__ import annotations

import math
import statistics
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    bitwise_not,
    call_function,
    coalesce,
    col,
    explode,
    explode_outer,
    flatten,
    get,
    greatest,
    length,
    lit,
    octet_length,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from footfall.llm.columns import (
    let,
    text_or_empty,
    unique_column_name,
    with_struct_fields,
)

# In Java regexes, \s and \p{Punct} match only ASCII whitespace and ASCII punctuation.
_SPACE = r"\s"
_TOKEN = r"[^\s\p{Punct}]+|\p{Punct}+"
_SYMBOL = r"[#*$%&|<>]+"
_CLAUSE_END = r"[\n.,;:!?]"
_MIN_CLAUSE_BYTES = 20

# The total weight of a text and its exact or near duplicates is capped at about 1 / _CORPUS_PARTS of the row count.
_CORPUS_PARTS = 1000
_CLAUSE_BUCKETS = 2**16


@dataclass(frozen=True)
class QualityRules:
    """Filter thresholds. A text is kept if it passes both base rules and scores at least `min_score`.

    Text similar to the trusted set scores slightly above 0. The default leaves a margin for short texts and
    unusual topics: it rejects a text whose n-grams are on average 25% less likely in trusted text.
    """

    min_words: int = 50
    max_repeated_percent: int = 50
    min_score: float = math.log(0.75)


@dataclass(frozen=True)
class QualityModel:
    """The log ratio of each n-gram hash bucket's probability in trusted text to its probability in the corpus."""

    log_ratios: tuple[float, ...]

    @classmethod
    def fit(
        cls,
        corpus: DataFrame,
        trusted: DataFrame,
        bucket_bits: int = 14,
        prior: float = 8.0,
    ) -> QualityModel:
        """Fit the model by counting the `text` n-grams of both DataFrames into `2 ** bucket_bits` hash buckets.

        `prior` is a smoothing pseudocount added to a bucket's trusted count and to the count expected from the
        corpus, so sparse buckets have little influence. Without any trusted text, all ratios are 1 and every score is 0.

        A text and its duplicates are capped at a total weight of 0.1% of the rows; otherwise a good text would score
        poorly just for being heavily duplicated. This includes near duplicates with half of their clauses unchanged.
        """
        num_buckets = 2**bucket_bits
        corpus_counts = _bucket_counts(corpus, num_buckets)
        trusted_counts = _bucket_counts(trusted, num_buckets)
        scale = sum(trusted_counts) / max(sum(corpus_counts), 1)
        return cls(
            tuple(
                math.log((t + prior) / (c * scale + prior))
                for c, t in zip(corpus_counts, trusted_counts)
            )
        )

    def score(self, text: Column) -> Column:
        """Return the mean log ratio of the n-grams of `text`, or 0 if it has none."""
        ratio_lookup = _array_literal(self.log_ratios)

        def mean_log_ratio(hashes: Column) -> Column:
            def token_log_ratio(token: Column, position: Column) -> Column:
                unigram, bigram = _ngram_buckets(
                    token, get(hashes, position - 1), len(self.log_ratios)
                )
                return ratio_lookup[unigram] + ratio_lookup[bigram]

            total = aggregate(
                transform(hashes, token_log_ratio),
                lit(0.0),
                lambda acc, ratio: acc + ratio,
            )
            return total / greatest(2 * size(hashes), lit(1))

        return let(_token_hashes(text), mean_log_ratio)


def judge_quality(
    docs: DataFrame, model: QualityModel, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics computed over the full `text`, its `score`, and the flags `base_failed` and `kept`.

    Words are split on ASCII whitespace. `n_words` counts them and `word_chars` counts their code points. `n_symbols`
    counts the characters #*$%&|<>, `n_dup_lines` the non-blank lines that duplicate an earlier line, and
    `n_repeat_words` the words covered by any trigram that occurs more than once.

    Null text is treated as empty: all its metrics are 0 and it fails the base rules. Rows are evaluated
    independently, so ids, duplicate rows and other columns have no effect. Existing columns with the same names as
    the added ones are replaced. A score or percentage exactly at its threshold passes.
    """
    return with_struct_fields(docs, _evaluate_quality(text_or_empty(), model, rules))


def keep_quality(
    docs: DataFrame, model: QualityModel, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that `judge_quality` marks as `kept`, without adding any columns."""
    text = text_or_empty()
    keep_col = unique_column_name(docs)
    base_failed = _apply_to_words(
        text,
        lambda words, _: _fails_base_rules(
            size(words), _count_repeated_words(words), rules
        ),
    )
    # Wrap the expensive predicate in a generator so that Spark cannot copy it into filters it infers later.
    keep_flag = explode(array(~base_failed & (model.score(text) >= rules.min_score)))
    return docs.withColumn(keep_col, keep_flag).filter(col(keep_col)).drop(keep_col)


def _evaluate_quality(text: Column, model: QualityModel, rules: QualityRules) -> Column:
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))

    def compute_metrics(words: Column, n_spaces: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(text) - n_spaces,
            "n_symbols": octet_length(text)
            - octet_length(regexp_replace(text, _SYMBOL, "")),
            "n_dup_lines": let(
                lines, lambda lines: size(lines) - size(array_distinct(lines))
            ),
            "n_repeat_words": _count_repeated_words(words),
        }
        count_cols = (count.cast("long").alias(name) for name, count in counts.items())
        return struct(*count_cols, model.score(text).alias("score"))

    def add_flags(metrics: Column) -> Column:
        failed = _fails_base_rules(metrics["n_words"], metrics["n_repeat_words"], rules)
        return metrics.withField("base_failed", failed).withField(
            "kept", ~failed & (metrics["score"] >= rules.min_score)
        )

    return let(_apply_to_words(text, compute_metrics), add_flags)


def _fails_base_rules(
    n_words: Column, n_repeated: Column, rules: QualityRules
) -> Column:
    n_words = n_words.cast("long")
    n_repeated = n_repeated.cast("long")
    return (n_words < rules.min_words) | (
        100 * n_repeated > rules.max_repeated_percent * n_words
    )


def _apply_to_words(text: Column, func: Callable[[Column, Column], Column]) -> Column:
    """Apply `func` to the words of `text` and its whitespace character count, both derived from a single split."""
    return let(
        split(text, _SPACE),
        lambda parts: let(
            array_remove(parts, ""), lambda words: func(words, size(parts) - 1)
        ),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once."""
    mask = (
        call_function("shiftleft", lit(1).cast("long"), length(F.bin(size(words)))) - 1
    )
    starts = array_distinct(
        let(mask, lambda mask: _repeated_trigram_starts(words, mask))
    )
    return size(
        array_distinct(
            flatten(transform(starts, lambda start: array(start, start + 1, start + 2)))
        )
    )


def _repeated_trigram_starts(words: Column, mask: Column) -> Column:
    """Return the start indices of repeated word trigrams. `mask` must be wide enough to hold any start index.

    A trigram's sort key is its hash with the masked bits replaced by its inverted start index. Sorting these integers
    makes equal trigrams adjacent, and words are compared only for adjacent keys that match in all other bits.
    """

    def encode_key(first_word: Column, start: Column) -> Column:
        return (
            xxhash64(first_word, words[start + 1], words[start + 2])
            .bitwiseOR(mask)
            .bitwiseXOR(start)
        )

    def decode_start(key: Column) -> Column:
        return bitwise_not(key).bitwiseAND(mask).cast("int")

    def find_adjacent_duplicates(keys: Column) -> Column:
        indices = sequence(lit(0), size(keys))
        candidates = F.filter(
            indices,
            lambda i: get(keys, i).bitwiseOR(mask) == get(keys, i + 1).bitwiseOR(mask),
        )
        pairs = transform(
            candidates,
            lambda i: array(decode_start(keys[i]), decode_start(keys[i + 1])),
        )
        return F.filter(
            pairs,
            lambda pair: F.slice(words, pair[0] + 1, 3)
            == F.slice(words, pair[1] + 1, 3),
        )

    first_words = F.slice(words, 1, greatest(size(words) - 2, lit(0)))
    return flatten(
        let(sort_array(transform(first_words, encode_key)), find_adjacent_duplicates)
    )


def _token_hashes(text: Column) -> Column:
    return transform(
        regexp_extract_all(text, lit(_TOKEN), 0), lambda token: xxhash64(token)
    )


def _ngram_buckets(
    token: Column, previous: Column, num_buckets: int
) -> tuple[Column, Column]:
    """Return the unigram and bigram buckets of a token hash. `previous` is null at the start of a text."""
    bigram_hash = shiftright(token, 21).bitwiseXOR(
        shiftright(coalesce(previous, lit(0)), 42)
    )
    return token.bitwiseAND(num_buckets - 1), bigram_hash.bitwiseAND(num_buckets - 1)


def _array_literal(values: Iterable[float]) -> Column:
    """Build an array from one string that Spark constant-folds; a literal per bucket would take minutes to build."""
    return split(lit(",".join(f"{value:.6g}" for value in values)), ",").cast(
        "array<double>"
    )


def _clause_buckets(text: Column) -> Column:
    """Return the distinct hash buckets of the long clauses of `text`, or the whole text's bucket if it has none."""

    def to_bucket(clause: Column) -> Column:
        return xxhash64(clause).bitwiseAND(_CLAUSE_BUCKETS - 1)

    clauses = F.filter(
        split(text, _CLAUSE_END),
        lambda clause: octet_length(clause) >= _MIN_CLAUSE_BYTES,
    )
    buckets = array_distinct(transform(clauses, to_bucket))
    return let(
        buckets,
        lambda buckets: when(size(buckets) > 0, buckets).otherwise(
            array(to_bucket(text))
        ),
    )


def _duplicate_weight(docs: DataFrame) -> Column:
    """Return each row's weight, which is below 1 if its text's duplicates exceed 1 / `_CORPUS_PARTS` of the rows.

    An edit changes only the clause that contains it, so the median frequency of a text's clauses estimates the size
    of its near-duplicate cluster. Clauses are counted per bucket, minus a typical bucket's count from hash collisions.
    """
    clause_buckets = _clause_buckets(text_or_empty())
    counts = _totals(
        docs.select(explode_outer(clause_buckets).alias("bucket")),
        F.count("*"),
        _CLAUSE_BUCKETS,
    )
    collisions = statistics.median(counts)
    max_copies = docs.count() // _CORPUS_PARTS + 1
    weight_lookup = _array_literal(
        max_copies / max(count - collisions, max_copies) for count in counts
    )
    weights = sort_array(
        transform(clause_buckets, lambda bucket: weight_lookup[bucket])
    )
    return let(weights, lambda weights: weights[shiftright(size(weights) - 1, 1)])


def _bucket_counts(docs: DataFrame, num_buckets: int) -> list[float]:
    """Return the weighted n-gram count of each bucket across all texts in `docs`."""
    # Use a generator: on an in-memory table, Spark would evaluate a plain column before constant-folding the lookup.
    weighted = docs.select(
        "text", explode_outer(array(_duplicate_weight(docs))).alias("weight")
    )
    hashed = weighted.select("weight", _token_hashes(text_or_empty()).alias("hashes"))
    tokens = hashed.select("*", posexplode_outer("hashes").alias("position", "token"))
    bucket_cols = _ngram_buckets(
        col("token"), get("hashes", col("position") - 1), num_buckets
    )
    ngrams = tokens.select("weight", explode(array(*bucket_cols)).alias("bucket"))
    return _totals(ngrams, F.round(F.sum("weight"), 3), num_buckets)


def _totals(df: DataFrame, agg_expr: Column, num_buckets: int) -> list[float]:
    """Collect one total per `bucket`. Partial aggregation limits the shuffle to one row per bucket and task."""
    totals = dict(df.groupBy("bucket").agg(agg_expr).collect())
    return [totals.get(bucket, 0) for bucket in range(num_buckets)]
