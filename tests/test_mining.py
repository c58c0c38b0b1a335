"""Test frequent itemset, sequential pattern and co-occurrence mining against brute-force implementations."""

import itertools
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

from footfall.operators import baskets, pairs, sequences
from tests.support import (
    assert_same_rows,
    event,
    create_events_df,
    create_df,
    is_blank,
    collect_sorted_rows,
    read_events,
)


def get_sessions_by_product(events, event_name):
    sessions_by_product = defaultdict(set)
    for e in events:
        if e["en"] == event_name and e["sid"] is not None and not is_blank(e["gid"]):
            sessions_by_product[e["gid"]].add(e["sid"])
    return sessions_by_product


def make_sessions_with_crawlers(event_name):
    """Build many small sessions, one that covers the whole catalogue, and three large ones that partly overlap."""
    rng = random.Random(1)
    session_products = [rng.sample(range(rng.choice([8, 600])), 3) for _ in range(700)]
    session_products += [range(600), range(0, 12), range(10, 300, 7), range(5, 600, 40)]
    return [
        event(1000 * sid + step, en=event_name, sid=f"s{sid}", gid=str(gid))
        for sid, product_ids in enumerate(session_products)
        for step, gid in enumerate(product_ids)
    ]


def test_co_carted_pair_counts_are_exact_for_large_baskets(spark):
    events = make_sessions_with_crawlers("e_ad")
    sessions_by_product = get_sessions_by_product(events, "e_ad")
    basket_count = len({e["sid"] for e in events})
    expected = [
        (
            a,
            b,
            len(sids_a & sids_b),
            len(sids_a),
            len(sids_b),
            len(sids_a & sids_b) * basket_count / (len(sids_a) * len(sids_b)),
        )
        for (a, sids_a), (b, sids_b) in itertools.combinations(
            sorted(sessions_by_product.items()), 2
        )
        if len(sids_a & sids_b) >= 2
    ]
    assert_same_rows(
        collect_sorted_rows(
            baskets.find_co_carted_pairs(create_events_df(spark, events))
        ),
        expected,
    )


def test_similar_products_include_all_pairs_meeting_jaccard_threshold(spark):
    events = make_sessions_with_crawlers("e_pv")
    expected = [
        (a, b, len(sids_a & sids_b) / len(sids_a | sids_b))
        for (a, sids_a), (b, sids_b) in itertools.combinations(
            sorted(get_sessions_by_product(events, "e_pv").items()), 2
        )
        if min(len(sids_a), len(sids_b)) >= 3
        and 10 * len(sids_a & sids_b) >= 3 * len(sids_a | sids_b)
    ]
    assert expected
    assert_same_rows(
        collect_sorted_rows(
            baskets.find_similar_products(create_events_df(spark, events))
        ),
        expected,
    )


def test_co_carted_pairs_avoid_quadratic_blowup_on_large_basket(spark):
    crawler_df = spark.range(200_000).selectExpr(
        "'crawler' AS sid", "string(id) AS gid"
    )
    shopper_df = create_df(spark, "sid string, gid string", [("s", "1"), ("s", "2")])
    carts_df = crawler_df.union(shopper_df).withColumn("en", lit("e_ad"))
    assert collect_sorted_rows(baskets.find_co_carted_pairs(carts_df)) == [
        ("1", "2", 2, 2, 2, 1.0)
    ]


def test_similar_products_avoid_quadratic_blowup_with_two_crawlers(spark):
    """Each product has two crawler sessions and three regular ones. Only products 0 and 1 share their regular sessions."""
    regular_sids_expr = (
        "transform(array('a', 'b', 'c'), name -> concat(name, greatest(id, 1)))"
    )
    views_df = spark.range(200_000).selectExpr(
        "string(id) AS gid",
        f"explode(array('one', 'two') || {regular_sids_expr}) AS sid",
    )
    assert collect_sorted_rows(
        baskets.find_similar_products(views_df.withColumn("en", lit("e_pv")))
    ) == [("0", "1", 1.0)]


def test_tiled_pair_generation_emits_each_pair_once(spark):
    items_df = spark.range(40).selectExpr("id AS item", "0 AS shelf", "40 AS size")
    pairs_df = pairs.generate_pairs(items_df, "item", "shelf", "size", tile_items=7)
    assert collect_sorted_rows(pairs_df) == list(itertools.combinations(range(40), 2))


@pytest.mark.parametrize("source", ["shop_data", "odd_data", "crawlers"])
def test_frequent_itemsets_match_brute_force(spark, request, source):
    events = (
        make_sessions_with_crawlers("e_ad")
        if source == "crawlers"
        else read_events(request.getfixturevalue(source))
    )
    sessions_by_product = get_sessions_by_product(events, "e_ad")
    min_support = max(3, len(set().union(*sessions_by_product.values())) / 1000)

    def extend_itemset(itemset, sessions):
        if len(sessions) >= min_support:
            yield ",".join(itemset), len(itemset), len(sessions)
            for gid in sessions_by_product:
                if gid > itemset[-1]:
                    yield from extend_itemset(
                        [*itemset, gid], sessions & sessions_by_product[gid]
                    )

    expected = [
        row
        for gid in sessions_by_product
        for row in extend_itemset([gid], sessions_by_product[gid])
        if row[1] > 1
    ]
    assert expected
    assert collect_sorted_rows(
        baskets.mine_frequent_itemsets(create_events_df(spark, events))
    ) == sorted(expected)


def test_frequent_itemsets_handle_basket_with_thousands_of_frequent_products(spark):
    products_df = spark.range(2500)
    carts_df = (
        products_df.selectExpr(
            "explode(array('crawler', concat('a', id DIV 4), concat('b', id % 700))) AS sid",
            "id",
        )
        .union(create_df(spark, "sid string, id bigint", [("third", 0), ("third", 1)]))
        .selectExpr("sid", "string(id) AS gid", "'e_ad' AS en")
    )
    assert collect_sorted_rows(baskets.mine_frequent_itemsets(carts_df)) == [
        ("0,1", 2, 3)
    ]


def contains(sequence, pattern):
    remaining = iter(sequence)
    return all(name in remaining for name in pattern)


@pytest.mark.parametrize("source", ["shop_data", "odd_data"])
def test_frequent_sequences_match_brute_force(spark, request, source):
    events = read_events(request.getfixturevalue(source))
    sessions = defaultdict(list)
    for e in sorted(events, key=lambda e: (e["access_time"], e["en"])):
        if e["sid"] is not None:
            sessions[e["sid"]].append(e["en"])
    sequence_counts = Counter(map(tuple, sessions.values()))
    event_names = {e["en"] for e in events}

    def extend_pattern(prefix):
        for candidate in ((*prefix, name) for name in event_names):
            support = sum(
                count
                for sequence, count in sequence_counts.items()
                if contains(sequence, candidate)
            )
            if support >= 3 and 20 * support >= len(sessions):
                yield ">".join(candidate), len(candidate), support
                yield from extend_pattern(candidate)

    assert collect_sorted_rows(
        sequences.mine_frequent_sequences(create_events_df(spark, events))
    ) == sorted(extend_pattern(()))


def test_prune_sequence_preserves_subsequences_up_to_max_length(spark):
    rng = random.Random(2)
    rows = [
        ("".join(rng.choices("abc", weights=[40, 5, 1], k=rng.randrange(1, 200))),)
        for _ in range(60)
    ]
    result = create_df(spark, "steps string", rows).withColumn(
        "short", sequences.prune_sequence(col("steps"), 3, 4)
    )
    patterns = [
        pattern
        for length in range(1, 5)
        for pattern in itertools.product("abc", repeat=length)
    ]
    for original, pruned in result.collect():
        assert len(pruned) < 35
        assert [contains(original, pattern) for pattern in patterns] == [
            contains(pruned, pattern) for pattern in patterns
        ]
