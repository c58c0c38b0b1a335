"""Session anomaly scoring, to detect bots and abuse that fixed rules miss."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    desc,
    floor,
    lit,
    log,
    log2,
    lower,
    map_from_entries,
    struct,
    xxhash64,
)

from footfall.functions.events import has_session_id
from footfall.functions.time import SECOND_MS
from footfall.functions.web import extract_section
from footfall.operators.skew import skew_join, with_previous_value
from footfall.runtime import run_concurrently, materialize, materialize_with_metrics

# The features behind each component score. For every feature, higher values are more anomalous.
FEATURES_BY_SCORE = {
    "pace_score": ("event_count", "haste"),
    "path_score": ("rarest_move", "monotony"),
    "device_score": ("rarest_device", "device_changes"),
}

_RAPID_GAP_MS = 2 * SECOND_MS
_BINS_PER_DOUBLING = 4


def score_session_anomalies(events: DataFrame) -> DataFrame:
    """Return one row per session with its pace, path and device scores and their sum, `anomaly_score`.

    Each feature contributes the negative log of its empirical right-tail probability, as in ECOD (Li et al.,
    2022). This needs no thresholds or training, and the component scores explain why a session is an outlier.
    """
    feature_names = [
        feature for features in FEATURES_BY_SCORE.values() for feature in features
    ]
    binned_features = (
        floor(_BINS_PER_DOUBLING * log2(col(name) + 1)).alias(name)
        for name in feature_names
    )
    sessions, metrics = materialize_with_metrics(
        _build_session_features(events).select(
            "sid", col("event_count").alias("size"), *binned_features
        ),
        "session-traits",
        count=count("*"),
    )

    # Log-scale binning limits each feature to a few hundred rows, regardless of the number of sessions.
    tail_count = F.sum("count").over(Window.partitionBy("trait").orderBy(desc("bin")))
    bin_scores = (
        sessions.unpivot([], feature_names, "trait", "bin")
        .groupBy("trait", "bin")
        .count()
        .select(
            struct(
                concat_ws(":", "trait", "bin"), log(metrics["count"] / tail_count)
            ).alias("entry")
        )
        .agg(map_from_entries(collect_list("entry")))
    )
    component_scores = {
        name: sum(
            col("surprises")[concat_ws(":", lit(feature), feature)]
            for feature in features
        )
        for name, features in FEATURES_BY_SCORE.items()
    }
    return (
        sessions.withColumn("surprises", bin_scores.scalar())
        .select(
            "sid",
            col("size").alias("event_count"),
            *(score.alias(name) for name, score in component_scores.items()),
        )
        .withColumn("anomaly_score", sum(map(col, component_scores)))
    )


def _build_session_features(events: DataFrame) -> DataFrame:
    """Build per-session features. A `move` is a transition between step types; rarity is inverse relative frequency."""
    step = struct(
        "access_time",
        xxhash64("en", extract_section("url")).alias("kind"),
        xxhash64(lower("b_n"), lower("os_n"), "b_rst").alias("device"),
    )
    sort_columns = ("access_time", "en", "uid")
    steps = with_previous_value(
        events.filter(has_session_id()).select(
            "sid", *sort_columns, step.alias("step")
        ),
        ["sid"],
        sort_columns,
        "step",
    )
    transitions, metrics = materialize_with_metrics(
        steps.groupBy(
            "sid", "step.device", xxhash64("previous.kind", "step.kind").alias("move")
        ).agg(
            count("*").alias("events"),
            count_if(
                col("access_time") - col("previous.access_time") < _RAPID_GAP_MS
            ).alias("hasty"),
            count_if(col("step.kind") == col("previous.kind")).alias("repeats"),
            count_if(col("step.device") != col("previous.device")).alias("changes"),
        ),
        "session-moves",
        events=F.sum("events"),
    )

    def compute_rarity(column: str) -> DataFrame:
        rarities = transitions.groupBy(column).agg(
            (lit(metrics["events"]) / F.sum("events")).alias(f"{column}_rarity")
        )
        return materialize(rarities, f"{column}-rarities")

    transition_rarities, device_rarities = run_concurrently(
        events.sparkSession,
        lambda: compute_rarity("move"),
        lambda: compute_rarity("device"),
    )
    transitions_with_rarity = skew_join(
        transitions, transition_rarities, "move", spread_by="sid"
    )
    return (
        skew_join(
            transitions_with_rarity,
            device_rarities,
            "device",
            spread_by="sid",
            counted=transitions,
        )
        .groupBy("sid")
        .agg(
            F.sum("events").alias("event_count"),
            (F.pow(F.sum("hasty"), 2) / F.sum("events")).alias("haste"),
            F.max("move_rarity").alias("rarest_move"),
            (F.sum("repeats") / (F.sum("events") - F.sum("repeats"))).alias("monotony"),
            F.max("device_rarity").alias("rarest_device"),
            F.sum("changes").alias("device_changes"),
        )
    )
