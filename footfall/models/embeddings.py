"""Product embeddings in which products viewed in similar contexts have similar vectors."""

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    count,
    lit,
    log1p,
    sqrt,
    transform,
    try_divide,
)

from footfall.functions.events import has_session_id, is_product_view
from footfall.operators.navigation import VIEW_SORT_COLUMNS
from footfall.operators.skew import skew_join, with_row_number, with_previous_value
from footfall.runtime import materialize_with_metrics


def fit_product_embeddings(
    events: DataFrame, dimensions: int = 16, iterations: int = 6, num_blocks: int = 4
) -> DataFrame:
    """Return each product viewed in a session, with its `view_count` and an L2-normalised `embedding`.

    Factorises the co-occurrence matrix of consecutive product views with alternating least squares (ALS).
    Word2Vec learns similar embeddings but needs all vectors on one machine, whereas ALS factors stay
    partitioned at any catalogue size. The dot product of two embeddings is their cosine similarity.
    Increase `num_blocks` for a large catalogue. The result is deterministic for the same arguments.
    """
    views = events.filter(has_session_id() & is_product_view()).select(
        "sid", *VIEW_SORT_COLUMNS, "gid"
    )
    transitions, metrics = materialize_with_metrics(
        with_previous_value(views, ["sid"], VIEW_SORT_COLUMNS, "gid")
        .groupBy("gid", "previous")
        .count(),
        "product-moves",
        pairs=count("*"),
    )
    products = with_row_number(
        transitions.groupBy("gid").agg(F.sum("count").alias("view_count")),
        ["gid"],
        "id",
    )
    if not metrics["pairs"]:
        return products.select(
            "gid", "view_count", array().cast("array<double>").alias("embedding")
        )

    # Include self-pairs so that a product with no co-views still gets an embedding.
    pairs_expr = "inline(array(struct(id AS a, other AS b), struct(other AS a, id AS b), struct(id AS a, id AS b)))"
    indexed_transitions = skew_join(transitions, products, "gid", spread_by="previous")
    cooccurrences = (
        skew_join(
            indexed_transitions,
            products.selectExpr("gid AS previous", "id AS other"),
            "previous",
            "gid",
            "left",
            transitions,
        )
        .selectExpr(pairs_expr, "count")
        .dropna()
        .groupBy("a", "b")
        .agg(log1p(F.sum("count")).alias("closeness"))
    )
    als = ALS(
        userCol="a",
        itemCol="b",
        ratingCol="closeness",
        implicitPrefs=True,
        alpha=20.0,
        rank=dimensions,
        maxIter=iterations,
        numUserBlocks=num_blocks,
        numItemBlocks=num_blocks,
        seed=0,
    )
    l2_norm = sqrt(aggregate("features", lit(0.0), lambda acc, x: acc + x * x))
    embedding = transform(
        "features", lambda x: coalesce(try_divide(x, "length"), lit(0.0))
    )
    factors = als.fit(cooccurrences).userFactors.withColumn("length", l2_norm)
    return products.join(factors, "id").select(
        "gid", "view_count", embedding.alias("embedding")
    )
