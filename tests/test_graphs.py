"""Test the iterative graph algorithms against single-machine reference implementations."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from footfall.operators import identity, page_graph
from footfall.operators.graph import Graph
from footfall.plans.navigation import HOME_PAGE
from tests.support import event, create_events_df, collect_sorted_rows, read_events


def make_session_page_views(pages, sid="s", ordered=False):
    """Build a session that views `pages` in sequence, using each page as the next one's referrer."""
    views = [
        event(
            1000 * step,
            sid=sid,
            uid=sid,
            url=page,
            referrer=pages[step - 1] if step else None,
        )
        for step, page in enumerate(pages)
    ]
    return views + [event(1000 * len(pages), sid=sid, uid=sid, en="e_ord")] * ordered


def hard_graph():
    """Build events forming a long chain, a rarely exited cycle, an isolated cycle, a heavy self-loop and a hub."""
    spokes = [
        view
        for n in range(200)
        for view in make_session_page_views(
            ["hub", f"spoke/{n}"], f"spoke{n}", ordered=n % 2
        )
    ]
    return (
        spokes
        + make_session_page_views(
            [HOME_PAGE, *(f"chain/{n}" for n in range(150))], "chain", ordered=True
        )
        + make_session_page_views(["ping", "pong"] * 400, "loop", ordered=True)
        + make_session_page_views(["ping", "reloaded", *["reloaded"] * 300], "reloads")
        + make_session_page_views(["island/a", "island/b", "island/a"], "island")
    )


@pytest.fixture(params=["shop_data", "odd_data", "hard_graph"])
def history(request, monkeypatch):
    if request.param != "hard_graph":
        return read_events(request.getfixturevalue(request.param))
    monkeypatch.setattr(Graph, "edges_per_salt", 10)
    return hard_graph()


def page(url):
    return None if url is None else re.split("[?#]", url)[0]


def get_page_views(events):
    return [e for e in events if e["en"] == "e_pv" and e.get("url") is not None]


def build_link_graph(events):
    pages = {page(view["url"]) for view in get_page_views(events)}
    edges = (
        (page(view.get("referrer")), page(view["url"]))
        for view in get_page_views(events)
    )
    return sorted(pages), Counter(
        (src, dst) for src, dst in edges if src in pages and src != dst
    )


def test_page_rank_matches_stationary_distribution(spark, history):
    pages, links = build_link_graph(history)
    transitions = np.zeros((len(pages), len(pages)))
    for (src, dst), view_count in links.items():
        transitions[pages.index(src), pages.index(dst)] = view_count
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    expected = np.linalg.solve(
        np.eye(len(pages)) - 0.85 * transitions.T,
        np.full(len(pages), 0.15 / len(pages)),
    )

    scores = dict(
        page_graph.compute_page_rank(create_events_df(spark, history)).collect()
    )

    assert scores == pytest.approx(dict(zip(pages, expected)), rel=1e-3)
    assert sum(scores.values()) == pytest.approx(1)


def test_click_distance_matches_breadth_first_search(spark, history):
    pages, links = build_link_graph(history)
    expected, frontier, distance = {HOME_PAGE: (0, None)}, {HOME_PAGE}, 0
    while frontier:
        distance += 1
        reached = {
            dst: (distance, src)
            for src, dst in sorted(links, reverse=True)
            if src in frontier and dst not in expected
        }
        expected |= reached
        frontier = set(reached)

    result = page_graph.compute_click_distance(
        create_events_df(spark, history), HOME_PAGE
    )

    assert collect_sorted_rows(result) == [
        (name, *expected.get(name, (None, None))) for name in pages
    ]


def test_click_distance_is_null_without_home_page_views(spark):
    result = page_graph.compute_click_distance(
        create_events_df(spark, make_session_page_views(["a", "b"])), HOME_PAGE
    )
    assert collect_sorted_rows(result) == [("a", None, None), ("b", None, None)]


def test_order_probability_matches_absorbing_markov_chain(spark, history):
    first_order_times = {}
    session_paths = defaultdict(list)
    for e in sorted(history, key=lambda e: e["access_time"]):
        if e["en"] == "e_ord":
            first_order_times.setdefault(e["sid"], e["access_time"])
    for view in sorted(
        get_page_views(history), key=lambda e: (e["access_time"], e["uid"])
    ):
        if view["sid"] is not None and view["access_time"] < first_order_times.get(
            view["sid"], float("inf")
        ):
            session_paths[view["sid"]].append(page(view["url"]))
    view_counts = Counter(name for path in session_paths.values() for name in path)
    page_index = {name: position for position, name in enumerate(view_counts)}
    coefficients = np.diag(np.array(list(view_counts.values()), float))
    order_counts = np.zeros(len(view_counts))
    for sid, path in session_paths.items():
        order_counts[page_index[path[-1]]] += sid in first_order_times
        for src, dst in zip(path, path[1:]):
            coefficients[page_index[src], page_index[dst]] -= 1
    expected = dict(
        zip(view_counts, np.linalg.solve(coefficients, order_counts).round(13))
    )

    result = page_graph.order_chance(create_events_df(spark, history)).collect()

    assert {row.page: row.page_views for row in result} == view_counts
    assert {row.page: row.order_chance for row in result} == pytest.approx(
        expected, rel=1e-3, abs=0
    )


def make_visitor_chain():
    """Build 600 visitors linked alternately by session ID and IP, plus two unlinked ones whose values match across columns."""
    chain = [
        event(n, uid=f"v{n:03d}", sid=f"s{n // 2}", ip=f"i{(n + 1) // 2}")
        for n in range(600)
    ]
    return chain + [
        event(uid="x", sid="same", ip="own"),
        event(uid="y", sid=None, ip="same"),
    ]


@pytest.mark.parametrize("source", ["shop_data", "odd_data", "chain"])
def test_visitor_clusters_match_connected_components(spark, request, source):
    events = (
        make_visitor_chain()
        if source == "chain"
        else read_events(request.getfixturevalue(source))
    )
    cluster_by_uid = {e["uid"]: {e["uid"]} for e in events}
    first_uid_by_key = {}
    for e in events:
        for column in ("sid", "ip"):
            if e[column] is not None:
                current_cluster = cluster_by_uid[e["uid"]]
                linked_cluster = cluster_by_uid[
                    first_uid_by_key.setdefault((column, e[column]), e["uid"])
                ]
                if current_cluster is not linked_cluster:
                    linked_cluster |= current_cluster
                    cluster_by_uid.update(
                        dict.fromkeys(current_cluster, linked_cluster)
                    )

    result = identity.cluster_visitors(create_events_df(spark, events))

    assert collect_sorted_rows(result) == sorted(
        (uid, min(cluster), len(cluster)) for uid, cluster in cluster_by_uid.items()
    )
