"""Propensity models for session orders and visitor returns, trained only on events before a cutoff."""

from pyspark.ml import Transformer
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    explode,
    flatten,
    lit,
    log,
    log1p,
    lower,
    sort_array,
    struct,
    transform,
    when,
)

from footfall.functions.events import has_session_id, is_event
from footfall.functions.numbers import floor_div
from footfall.functions.time import DAY_MS
from footfall.functions.web import extract_host, extract_section
from footfall.operators.skew import top_n_per_group
from footfall.runtime import materialize, materialize_with_metrics, new_scratch_path
from footfall.vocabulary import FIRST_VISIT, ORDER

_TOKEN_FEATURES = 4096
_RIDGE_PENALTY = 0.001
_EXAMPLES_PER_TASK = 200_000


def predict_session_orders(
    events: DataFrame, cutoff_ms: int, num_initial_events: int = 3
) -> DataFrame:
    """Return the order label and predicted probability for each session starting at or after the cutoff.

    Features are the event type and site section of the first `num_initial_events` events, plus the first event's
    referrer host and OS. Training sessions that span the cutoff are truncated there to prevent leakage.
    """
    session_events = events.filter(has_session_id()).select(
        "sid",
        "access_time",
        "en",
        "uid",
        array(
            "en", extract_section("url"), extract_host("referrer"), lower("os_n")
        ).alias("traits"),
    )
    initial_steps = (
        top_n_per_group(
            session_events, ["sid"], ["access_time", "en", "uid"], num_initial_events
        )
        .groupBy("sid")
        .agg(
            (F.min("access_time") < cutoff_ms).alias("is_past"),
            sort_array(collect_list(struct("rank_no", "access_time", "traits"))).alias(
                "steps"
            ),
        )
    )
    first_orders = (
        session_events.filter(is_event(ORDER))
        .groupBy("sid")
        .agg(F.min("access_time").alias("order_ms"))
    )

    def is_observable(time_ms: Column) -> Column:
        return time_ms.isNotNull() & (~col("is_past") | (time_ms < cutoff_ms))

    def tokenize_step(step: Column) -> Column:
        features = when(step["rank_no"] == 1, step["traits"]).otherwise(
            F.slice(step["traits"], 1, 2)
        )
        return transform(
            features, lambda value, index: concat_ws(":", step["rank_no"], index, value)
        )

    observable_steps = F.filter(
        "steps", lambda step: is_observable(step["access_time"])
    )
    sessions = materialize(
        initial_steps.join(first_orders, "sid", "left").select(
            "sid",
            "is_past",
            is_observable(col("order_ms")).alias("ordered"),
            flatten(transform(observable_steps, tokenize_step)).alias("tokens"),
        ),
        "session-openings",
    )
    encoder = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=_TOKEN_FEATURES
    )
    training = sessions.filter("is_past").select("tokens", "ordered")
    scored = _fit_and_score(
        training,
        sessions.filter("NOT is_past"),
        encoder,
        "ordered",
        "order_probability",
    )
    return scored.select("sid", "ordered", "order_probability")


def predict_visitor_returns(
    events: DataFrame, cutoff_ms: int, horizon_days: int = 14
) -> DataFrame:
    """Predict whether each visitor seen before the cutoff returns within the horizon, alongside the actual outcome.

    The model is trained on a snapshot taken one horizon earlier, so all its labels are observed before the cutoff.
    Features are the recency, tenure and frequency of a visitor's active days, plus a first-visit flag.
    """
    day = floor_div(col("access_time") - cutoff_ms, DAY_MS).alias("day")
    active_days = (
        events.filter(col("access_time") < cutoff_ms + horizon_days * DAY_MS)
        .groupBy("uid", day)
        .agg(bool_or(is_event(FIRST_VISIT)).alias("launched"))
    )
    days_ago = col("asked_on") - col("day")
    is_past = days_ago > 0
    features = {
        "recency": log(F.min(when(is_past, days_ago))),
        "age": log(F.max(when(is_past, days_ago))),
        "days": log1p(count_if(is_past)),
        "recent_days": log1p(count_if(is_past & (days_ago <= horizon_days))),
        "newcomer": bool_or(is_past & col("launched")).cast("double"),
    }
    visitors = materialize(
        active_days.withColumn("asked_on", explode(lit([-horizon_days, 0])))
        .groupBy("uid", "asked_on")
        .agg(
            bool_or(~is_past & (-days_ago < horizon_days)).alias("came_back"),
            *(feature.alias(name) for name, feature in features.items()),
        )
        .filter(col("recency").isNotNull()),
        "visitor-history",
    )
    encoder = VectorAssembler(inputCols=list(features), outputCol="features")
    training = visitors.filter("asked_on < 0").select(*features, "came_back")
    scored = _fit_and_score(
        training,
        visitors.filter("asked_on = 0"),
        encoder,
        "came_back",
        "return_probability",
    )
    return scored.select("uid", "came_back", "return_probability")


def _fit_and_score(
    training: DataFrame,
    scoring: DataFrame,
    encoder: Transformer,
    label_col: str,
    output_col: str,
) -> DataFrame:
    """Fit a logistic regression on the boolean `label_col` and add its probability to `scoring` as `output_col`.

    Duplicate examples are aggregated into one weighted row, so the solver iterates over distinct rows only. Their
    partitioning and order depend only on the data, which makes reruns reproducible. If either class is missing
    from the training data, no model is fitted and every row gets the Laplace-smoothed base rate.
    """
    examples, metrics = materialize_with_metrics(
        training.groupBy(*training.columns)
        .count()
        .withColumn("label", col(label_col).cast("double")),
        "examples",
        distinct=count("*"),
        positive=F.sum(col("count") * col("label")),
        total=F.sum("count"),
    )
    positive_count = metrics["positive"] or 0
    total_count = metrics["total"] or 0
    if positive_count in (0, total_count):
        return scoring.withColumn(
            output_col, lit((positive_count + 1) / (total_count + 2))
        )

    num_partitions = metrics["distinct"] // _EXAMPLES_PER_TASK + 1
    examples = examples.repartition(
        num_partitions, *training.columns
    ).sortWithinPartitions(*training.columns)
    estimator = LogisticRegression(weightCol="count", regParam=_RIDGE_PENALTY, tol=1e-7)
    # Save and reload the model to drop its training summary, which references the SparkSession and is not serialisable.
    model_path = new_scratch_path(scoring.sparkSession, "model")
    estimator.fit(encoder.transform(examples)).save(model_path)
    scored = LogisticRegressionModel.load(model_path).transform(
        encoder.transform(scoring)
    )
    return scored.withColumn(output_col, vector_to_array("probability")[1])
