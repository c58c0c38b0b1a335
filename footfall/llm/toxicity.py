"""Train a toxicity classifier on labelled texts and score a corpus with it.

Spark counts the examples' character n-grams, selects the most informative ones and converts the examples to sparse
feature vectors. Only these vectors are collected to the driver for training, so memory use is bounded by
`max_examples * max_subwords` regardless of text length. Scoring needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, log, when, xxhash64

from footfall.llm.batches import (
    lengths_to_offsets,
    list_array,
    struct_array,
    iter_text_slices,
)
from footfall.llm.cluster import ship_package, slice_udf
from footfall.llm.columns import with_struct_fields
from footfall.llm.subwords import (
    BUCKET_BITS,
    SubwordBags,
    SubwordModel,
    TrainingConfig,
    subword_bags,
    train,
)
from footfall.runtime import materialize_with_metrics

# Each word yields about 20 n-grams, so use smaller slices when all of them are needed.
_COUNTING_SLICE_BYTES = 256 << 10

# The number of buckets is small regardless of cluster size, and every ranking task emits its own full top-k list.
_RANKING_TASKS = 16

# Additive smoothing: pseudo-documents that contain every n-gram, split between the classes in proportion to the
# labels. This keeps the log ratios of rare n-grams small.
_PRIOR_TEXTS = 4


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_subwords: int = 2048,
    training: TrainingConfig = TrainingConfig(),
) -> SubwordModel:
    """Train a classifier on the `text` of the documents whose `doc_id` has `toxic` 0 or 1 in `labels`.

    At most `max_examples` documents are sampled by a hash of their ids. The `max_subwords` n-grams with the highest
    information gain get embeddings. Null ids and other label values are ignored, and an id with conflicting labels
    is treated as toxic. With no toxic examples, or no examples at all, every text scores below 0.5.
    """
    valid_labels = (
        labels.filter(col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
    )
    sampled_labels = broadcast(
        valid_labels.orderBy(xxhash64("doc_id")).limit(max_examples)
    )
    labelled = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
    examples, class_counts = materialize_with_metrics(
        labelled.groupBy("doc_id", "toxic").agg(F.max("text").alias("text")),
        "toxicity-examples",
        toxic=count_if(col("toxic") == 1),
        clean=count_if(col("toxic") == 0),
    )
    vocabulary, log_ratios = _select_informative_subwords(
        examples, class_counts["toxic"], class_counts["clean"], max_subwords
    )

    def featurize(texts: pa.Array) -> pa.Array:
        offsets, subwords, frequencies = subword_bags(texts, vocabulary)
        return struct_array(
            subwords=list_array(subwords.astype(np.int32), offsets),
            shares=list_array(frequencies.astype(np.float32), offsets),
        )

    featurize_udf = slice_udf(
        docs.sparkSession, "subwords array<int>, shares array<float>", featurize
    )
    features = (
        with_struct_fields(examples, featurize_udf("text"))
        .drop("text")
        .toArrow()
        .sort_by("doc_id")
    )
    subwords = features["subwords"].combine_chunks()
    frequencies = features["shares"].combine_chunks()
    offsets = lengths_to_offsets(subwords.value_lengths().to_numpy())
    bags = SubwordBags(
        offsets, subwords.flatten().to_numpy(), frequencies.flatten().to_numpy()
    )
    return train(
        bags, features["toxic"].to_numpy(), vocabulary, log_ratios**2, training
    )


def score_toxicity(docs: DataFrame, model: SubwordModel) -> DataFrame:
    """Add `score`, the probability that the full `text` is toxic, and `predicted`, which is 1 if `score` >= 0.5.

    The score depends only on the text, so duplicate rows get the same score. Null text or text without words gets
    the model's baseline score. Other columns are preserved, except that existing `score` and `predicted` columns
    are replaced.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        scores = model.probabilities(texts)
        return struct_array(score=scores, predicted=(scores >= 0.5).astype(np.int32))

    return with_struct_fields(
        docs,
        slice_udf(docs.sparkSession, "score double, predicted int", score_batch)(
            "text"
        ),
    )


def _select_informative_subwords(
    examples: DataFrame, n_toxic: int, n_clean: int, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets with the highest information gain and the log ratios of their toxic to clean document rates."""
    if not n_toxic or not n_clean:
        return np.zeros(0, np.int64), np.zeros(0)
    ship_package(examples.sparkSession)
    toxic = col("toxic")
    clean = col("clean")
    total = n_toxic + n_clean
    smoothed_rates = (
        toxic / n_toxic + _PRIOR_TEXTS / total,
        clean / n_clean + _PRIOR_TEXTS / total,
    )
    top_buckets = (
        examples.select("text", "toxic")
        .mapInArrow(_count_document_frequencies, "bucket long, clean long, toxic long")
        .groupBy("bucket")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .filter(toxic + clean > 1)
        .coalesce(_RANKING_TASKS)
        .orderBy(
            _entropy(toxic, clean) + _entropy(n_toxic - toxic, n_clean - clean),
            "bucket",
        )
        .limit(limit)
        .select("bucket", log(smoothed_rates[0] / smoothed_rates[1]).alias("log_ratio"))
        .toArrow()
    )
    return top_buckets["bucket"].to_numpy(), top_buckets["log_ratio"].to_numpy()


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count the clean and toxic texts that contain each bucket within one partition."""
    doc_freqs = np.zeros((2, 1 << BUCKET_BITS), np.int64)
    for batch in batches:
        for label, counts in enumerate(doc_freqs):
            texts = batch["text"].filter(batch["toxic"].to_numpy() == label)
            for text_slice in iter_text_slices([texts], _COUNTING_SLICE_BYTES):
                np.add.at(counts, subword_bags(text_slice).subwords, 1)
    buckets = np.flatnonzero(doc_freqs.any(axis=0))
    yield pa.record_batch(
        {
            "bucket": buckets,
            "clean": doc_freqs[0, buckets],
            "toxic": doc_freqs[1, buckets],
        }
    )


def _entropy(toxic: Column, clean: Column) -> Column:
    """Return the label entropy of a group of texts, weighted by the group's size."""
    return sum(
        when(count > 0, count * log((toxic + clean) / count)).otherwise(0.0)
        for count in (toxic, clean)
    )
