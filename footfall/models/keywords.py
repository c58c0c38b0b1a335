"""Classification of search keywords into categories, trained on the products viewed after each search."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    bitwise_not,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    min_by,
    split,
    struct,
)

from footfall.functions.events import has_session_id, is_event, is_search
from footfall.functions.text import normalize_keyword
from footfall.operators.commerce import join_category
from footfall.operators.skew import join_group_stats, with_previous_value
from footfall.runtime import materialize
from footfall.vocabulary import PAGE_VIEW


def classify_searches(events: DataFrame, goods: DataFrame, cutoff_ms: int) -> DataFrame:
    """Return each labelled search at or after the cutoff, with its actual and predicted category.

    The full phrase and each of its words vote for the categories viewed after them before the cutoff. Each
    vote is weighted by the category's squared share, which down-weights words common to many categories. A
    keyword with no known terms falls back to the most frequent category.
    """
    searches = materialize(label_searches(events, goods), "searches")
    training_counts = (
        searches.filter(col("viewed_ms") < cutoff_ms)
        .groupBy("keyword", "category_id")
        .count()
    )
    scoring_searches = searches.filter(col("access_time") >= cutoff_ms)

    category_share = col("uses") / (F.sum("uses").over(Window.partitionBy("term")) + 1)
    votes = materialize(
        training_counts.select(_keyword_terms().alias("term"), "category_id", "count")
        .groupBy("term", "category_id")
        .agg(F.sum("count").alias("uses"))
        .select(
            "term",
            "category_id",
            F.pow(category_share, 2).cast("decimal(13, 12)").alias("vote"),
        ),
        "keyword-votes",
    )
    predictions = (
        scoring_searches.groupBy("keyword")
        .agg(count("*").alias("searches"))
        .withColumn("term", _keyword_terms())
        .join(votes, "term", "left")
        .groupBy("keyword", "searches", "category_id")
        .agg(F.sum("vote").alias("score"))
        .fillna(-1, ["score"])
        .groupBy("keyword", "searches")
        .agg(_best_category().alias("voted"))
    )
    fallback_category = (
        goods.select("category_id", lit(0).alias("count"))
        .dropna()
        .unionByName(training_counts.drop("keyword"))
        .groupBy("category_id")
        .agg(F.sum("count").alias("score"))
        .agg(_best_category())
    )
    predicted_category = coalesce("voted", fallback_category.scalar()).alias(
        "predicted_category_id"
    )
    return join_group_stats(
        scoring_searches, predictions, ["keyword"], size="searches"
    ).select("uid", "access_time", "kw", "category_id", predicted_category)


def label_searches(events: DataFrame, goods: DataFrame) -> DataFrame:
    """Label searches with the `category_id` and time (`viewed_ms`) of the next product view in their session.

    Rows are sorted by descending time, so the next view is the previous row. On equal timestamps, searches sort
    before views, so simultaneous views never match, and the lowest category sorts last, so it wins the tie.
    """
    session_events = events.filter(has_session_id()).withColumn(
        "backwards_ms", -col("access_time")
    )
    searches = session_events.filter(is_search()).select(
        "sid", "backwards_ms", "uid", "access_time", "kw"
    )
    views = join_category(
        session_events.filter(is_event(PAGE_VIEW)), goods, spread_by="access_time"
    ).select(
        "sid",
        "backwards_ms",
        bitwise_not("category_id").alias("tie"),
        struct(col("access_time").alias("viewed_ms"), "category_id").alias("view"),
    )
    return (
        with_previous_value(
            searches.unionByName(views, allowMissingColumns=True),
            ["sid"],
            ["backwards_ms", "tie"],
            "view",
        )
        .filter(col("view").isNull() & col("previous").isNotNull())
        .select(
            "uid",
            "access_time",
            "kw",
            normalize_keyword("kw").alias("keyword"),
            "previous.*",
        )
    )


def _keyword_terms() -> Column:
    """Explode the keyword into its distinct words plus the full phrase, which is marked by a leading space."""
    return explode(
        array_union(split("keyword", " "), array(concat(lit(" "), "keyword")))
    )


def _best_category() -> Column:
    return min_by("category_id", struct(-col("score"), "category_id"))
