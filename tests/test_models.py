"""Evaluate the models on held-out data and check for data leakage from after the training cutoff."""

import random
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import avg, col, lit

from footfall.models import (
    anomalies,
    forecast,
    keywords,
    propensity,
    recommend,
    segments,
)
from footfall.plans import predictions
from footfall.plans.definitions import load_sql_definition
from footfall.plans.predictions import CUTOFF_MS, FORECAST_CUTOFF_MS
from footfall.sources import dataset
from tests.support import (
    T0,
    event,
    create_events_df,
    create_df,
    collect_sorted_rows,
    sql,
)

HOUR_MS = 3_600_000


def compute_roc_auc(rows):
    """Return the area under the ROC curve for (key, outcome, score) rows."""
    scores_pdf = pd.DataFrame(rows, columns=["key", "outcome", "score"])
    positives = scores_pdf.outcome.sum()
    negatives = (~scores_pdf.outcome).sum()
    return (
        scores_pdf.score.rank()[scores_pdf.outcome].sum()
        - positives * (positives + 1) / 2
    ) / (positives * negatives)


@pytest.fixture(params=["larger_shop_data", "odd_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def has_signal(data_dir, larger_shop_data):
    """Return whether accuracy can be tested. `odd_data` is random, so it can only validate the output's shape."""
    return data_dir == larger_shop_data


def test_session_order_prediction(spark, data_dir, has_signal):
    rows = collect_sorted_rows(predictions.predict_session_order(spark, data_dir))
    labels_query = f"""SELECT sid, bool_or(en = 'e_ord') FROM event_log WHERE sid IS NOT NULL
                   GROUP BY sid HAVING min(access_time) >= {CUTOFF_MS} ORDER BY sid"""
    assert [row[:2] for row in rows] == sql(data_dir, labels_query).fetchall()
    assert all(0 <= probability <= 1 for *_, probability in rows)
    assert not has_signal or compute_roc_auc(rows) >= 0.85


def test_session_order_prediction_ignores_later_events(spark, odd_data):
    events_df = dataset.events(spark, odd_data)
    long_sessions_df = events_df.groupBy("sid").count().where("count >= 3")
    late_orders_df = events_df.join(long_sessions_df, "sid", "left_semi").withColumns(
        {"en": lit("e_ord"), "access_time": col("access_time") + 2000 * HOUR_MS}
    )
    before, after = (
        dict(
            collect_sorted_rows(
                propensity.predict_session_orders(input_df, CUTOFF_MS),
                "sid",
                "order_probability",
            )
        )
        for input_df in (events_df, events_df.unionByName(late_orders_df))
    )
    assert after == pytest.approx(before, abs=1e-9)


def test_visitor_return_prediction(spark, data_dir, has_signal):
    rows = collect_sorted_rows(predictions.predict_visitor_return(spark, data_dir))
    labels_query = f"""SELECT uid, bool_or(access_time - {CUTOFF_MS} BETWEEN 0 AND {14 * 24 * HOUR_MS - 1}) FROM event_log
                   GROUP BY uid HAVING min(access_time) < {CUTOFF_MS} ORDER BY uid"""
    assert [row[:2] for row in rows] == sql(data_dir, labels_query).fetchall()
    assert not has_signal or compute_roc_auc(rows) >= 0.8

    pre_cutoff_df = dataset.events(spark, data_dir).where(
        col("access_time") < CUTOFF_MS
    )
    pre_cutoff_predictions = collect_sorted_rows(
        propensity.predict_visitor_returns(pre_cutoff_df, CUTOFF_MS)
    )
    assert [row[2] for row in pre_cutoff_predictions] == pytest.approx(
        [row[2] for row in rows], abs=1e-9
    )


def test_visitor_return_prediction_handles_many_identical_visitors(spark):
    """The return rate is 90% for visitors active a week ago and 10% for those active three weeks ago."""
    active_days_expr = (
        "CASE WHEN id % 20 < 9 THEN array(-21, -7, 7) WHEN id % 20 = 9 THEN array(-21) "
    )
    active_days_expr += "WHEN id % 20 = 10 THEN array(-35, -7) ELSE array(-35) END"
    events_df = (
        spark.range(200_000)
        .selectExpr(
            "string(id) AS uid", "'e_pv' AS en", f"explode({active_days_expr}) AS day"
        )
        .withColumn("access_time", T0 + col("day").cast("long") * 24 * HOUR_MS)
    )
    scores_df = propensity.predict_visitor_returns(events_df, T0)
    mean_score_by_label = dict(
        scores_df.groupBy("came_back").agg(avg("return_probability")).collect()
    )
    assert 0 < mean_score_by_label[False] < 0.5 < mean_score_by_label[True] < 1


def test_recommendations(spark, data_dir, has_signal):
    train_items = defaultdict(set)
    holdout_items = defaultdict(set)
    recommended = defaultdict(list)
    for access_time, uid, _, _, gid, _ in sql(
        data_dir, load_sql_definition("attach_category")
    ).fetchall():
        (train_items if access_time < CUTOFF_MS else holdout_items)[uid].add(gid)
    popularity = Counter(gid for seen in train_items.values() for gid in seen)
    for uid, rank_no, gid in collect_sorted_rows(
        predictions.recommend_goods(spark, data_dir)
    ):
        assert rank_no == len(recommended[uid]) + 1
        assert (
            gid in popularity
            and gid not in train_items[uid]
            and gid not in recommended[uid]
        )
        recommended[uid].append(gid)
    assert all(
        len(recommended[uid]) == min(10, len(popularity) - len(seen))
        for uid, seen in train_items.items()
    )

    popular_items = sorted(popularity, key=lambda gid: (-popularity[gid], int(gid)))
    returning_uids = train_items.keys() & holdout_items.keys()
    hits = sum(
        bool(holdout_items[uid] & set(recommended[uid])) for uid in returning_uids
    )
    baseline_hits = sum(
        bool(
            holdout_items[uid]
            & set([gid for gid in popular_items if gid not in train_items[uid]][:10])
        )
        for uid in returning_uids
    )
    assert not has_signal or hits >= 1.15 * baseline_hits


def test_recommendations_match_brute_force_scoring(spark):
    rng = random.Random(3)
    interactions = {
        (f"u{rng.randrange(40)}", int(rng.paretovariate(0.4)) % 60 + 1)
        for _ in range(400)
    }
    products_df = create_df(
        spark,
        "gid string, category_id bigint",
        [(str(gid), gid % 4) for gid in range(1, 61)],
    )
    popularity = Counter(gid for _, gid in interactions)
    category_popularity = Counter(gid % 4 for _, gid in interactions)
    expected = []
    for uid in sorted({uid for uid, _ in interactions}):
        visitor_category_counts = Counter(
            gid % 4 for visitor, gid in interactions if visitor == uid
        )
        category_weights = {
            category: 1 / len(interactions)
            + visitor_category_counts[category]
            / (visitor_category_counts.total() + 3)
            / category_total
            for category, category_total in category_popularity.items()
        }
        ranked = sorted(
            (-category_weights[gid % 4] * count, gid)
            for gid, count in popularity.items()
            if (uid, gid) not in interactions
        )
        expected += [
            (uid, rank_no, str(gid))
            for rank_no, (_, gid) in enumerate(ranked[:3], start=1)
        ]

    events_df = create_events_df(
        spark, [event(gid, uid=uid, gid=str(gid)) for uid, gid in interactions]
    )
    assert (
        collect_sorted_rows(recommend.recommend(events_df, products_df, n=3))
        == expected
    )


def test_visitor_segmentation(spark, data_dir):
    rows = collect_sorted_rows(predictions.visitor_segments(spark, data_dir))
    count_exprs = ", ".join(
        f"count(*) FILTER (en = '{name}')" for name in ("e_pv", "e_s", "e_ad", "e_pay")
    )
    expected = sql(
        data_dir,
        f"SELECT uid, count(DISTINCT sid), {count_exprs} FROM event_log GROUP BY uid ORDER BY uid",
    )
    assert [row[:-1] for row in rows] == expected.fetchall()

    points = np.log1p([row[1:-1] for row in rows])
    labels = np.array([row[-1] for row in rows])
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= 0.4 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()

    assert (
        collect_sorted_rows(
            segments.segment_visitors(dataset.events(spark, data_dir).repartition(3))
        )
        == rows
    )


@pytest.mark.parametrize("distinct_points", [2, 5, 6])
def test_segmentation_handles_few_visitors(spark, distinct_points):
    events = [
        event(offset_ms, uid=f"u{view_count}")
        for view_count in range(1, distinct_points + 1)
        for offset_ms in range(view_count)
    ]
    labels = {
        label
        for (label,) in collect_sorted_rows(
            segments.segment_visitors(create_events_df(spark, events)), "segment"
        )
    }
    assert labels == set(range(min(distinct_points, 5)))


def test_hourly_forecast(spark, data_dir, has_signal):
    hourly_query = f"SELECT country, access_time // {HOUR_MS} * {HOUR_MS}, count(DISTINCT uid) FROM event_log GROUP BY ALL"
    actual, mean_by_country = {}, Counter()
    for country, hour, visitors in sql(data_dir, hourly_query).fetchall():
        actual[country, hour] = visitors
        if hour < FORECAST_CUTOFF_MS:
            mean_by_country[country] += visitors / (49 * 24)
    hours = range(FORECAST_CUTOFF_MS, FORECAST_CUTOFF_MS + 168 * HOUR_MS, HOUR_MS)

    rows = collect_sorted_rows(predictions.forecast_hourly_uv(spark, data_dir))

    assert [row[:3] for row in rows] == [
        (c, hour, actual.get((c, hour), 0))
        for c in sorted(mean_by_country)
        for hour in hours
    ]
    assert all(predicted >= 0 for *_, predicted in rows)
    squared_error = sum((predicted - visitors) ** 2 for *_, visitors, predicted in rows)
    assert not has_signal or squared_error <= 0.4 * sum(
        (mean_by_country[country] - visitors) ** 2 for country, _, visitors, _ in rows
    )

    pre_cutoff_df = dataset.events(spark, data_dir).where(
        col("access_time") < FORECAST_CUTOFF_MS
    )
    pre_cutoff_predictions = collect_sorted_rows(
        forecast.forecast_hourly_visitors(pre_cutoff_df, FORECAST_CUTOFF_MS)
    )
    assert [row[3] for row in pre_cutoff_predictions] == pytest.approx(
        [row[3] for row in rows]
    )


def test_keyword_classification(spark, data_dir, has_signal):
    labels_query = f"""
        SELECT s.uid, s.access_time, kw, category_id
        FROM ({load_sql_definition("history")}) s
        ASOF JOIN (
            SELECT sid, access_time, min(category_id) AS category_id FROM ({load_sql_definition("attach_category")})
            WHERE en = 'e_pv' GROUP BY ALL
        ) v ON s.sid = v.sid AND s.access_time < v.access_time
        WHERE en = 'e_s' AND keyword IS NOT NULL AND s.access_time >= {CUTOFF_MS} ORDER BY ALL"""

    rows = collect_sorted_rows(predictions.classify_search_keywords(spark, data_dir))

    assert [row[:4] for row in rows] == sql(data_dir, labels_query).fetchall()
    keyword_predictions = {
        (kw.strip(" ").lower(), predicted) for _, _, kw, _, predicted in rows
    }
    assert (
        len(keyword_predictions) == len(dict(keyword_predictions))
        and None not in dict(keyword_predictions).values()
    )
    assert not has_signal or np.mean([row[3] == row[4] for row in rows]) >= 0.75


def test_keyword_classifier_does_not_train_on_views_after_cutoff(spark):
    products_df = create_df(
        spark, "gid string, category_id bigint", [("1", 1), ("2", 2)]
    )
    events = [
        event(-1, en="e_s", kw="hat"),
        event(1, gid="2"),
        event(2, en="e_s", kw="hat"),
        event(3, gid="2"),
    ]
    result = keywords.classify_searches(
        create_events_df(spark, events), products_df, cutoff_ms=T0
    )
    assert collect_sorted_rows(result) == [("u", T0 + 2, "hat", 2, 1)]


def test_product_embeddings_cluster_by_category(spark, data_dir, has_signal):
    view_counts_query = f"""SELECT gid, count(*) FROM ({load_sql_definition("history")})
                 WHERE en = 'e_pv' AND names_product AND sid IS NOT NULL GROUP BY gid ORDER BY gid"""
    rows = collect_sorted_rows(predictions.goods_embeddings(spark, data_dir))
    assert [row[:2] for row in rows] == sql(data_dir, view_counts_query).fetchall()
    assert np.linalg.norm([row[2] for row in rows], axis=1) == pytest.approx(
        1, abs=1e-5
    )

    # The model is not trained on the catalogue, so categories are held-out labels. A random baseline would score below 0.1.
    category_by_gid = dict(sql(data_dir, load_sql_definition("categories")).fetchall())
    labels, vectors = map(
        np.array,
        zip(
            *(
                (category_by_gid[gid], v)
                for gid, views, v in rows
                if gid in category_by_gid and views >= 10
            )
        ),
    )
    nearest_neighbors = (vectors @ vectors.T - 2 * np.eye(len(vectors))).argmax(axis=1)
    assert not has_signal or (labels[nearest_neighbors] == labels).mean() >= 0.4


def test_injected_bot_sessions_rank_among_top_anomalies(spark, shop_data):
    # These three sessions are synthetic.
    scraper = [
        event(300 * n, sid="scraper", url=f"https://shop.example/goods/{n}")
        for n in range(200)
    ]
    card_tester = [
        event(900 * n, sid="card-tester", en="e_pay", b_n="script") for n in range(30)
    ]
    stolen_cookie = [
        event(20_000 * n, sid="stolen-cookie", b_n=f"browser{n}") for n in range(25)
    ]
    events_df = dataset.events(spark, shop_data).unionByName(
        create_events_df(spark, scraper + card_tester + stolen_cookie)
    )

    scores = anomalies.score_session_anomalies(events_df).toPandas().set_index("sid")

    assert {"scraper", "card-tester", "stolen-cookie"} <= set(
        scores.anomaly_score.nlargest(len(scores) // 200).index
    )
    assert scores.pace_score.idxmax() == "scraper"
    assert scores.device_score.idxmax() == "stolen-cookie"


def test_every_session_has_an_anomaly_score(spark, odd_data):
    rows = collect_sorted_rows(predictions.unusual_sessions(spark, odd_data))
    event_counts = sql(
        odd_data,
        "SELECT sid, count(*) FROM event_log WHERE sid IS NOT NULL GROUP BY sid ORDER BY sid",
    )
    assert [row[:2] for row in rows] == event_counts.fetchall()
    assert all(score >= 0 for row in rows for score in row[2:])
