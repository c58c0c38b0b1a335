"""Set-similarity self-join: find item pairs that share many groups without enumerating all pairs in large groups.

A crawler's session contains most of the catalogue, so pairing its items has quadratic cost. Prefix filtering
(Chaudhuri, Ganti and Kaushik, 2006) avoids this. If a pair must share at least k groups, each item can exclude
its k - 1 largest groups (the suffix) and the two still share one of the rest (the prefix). Suffixes are only
checked for candidate pairs that can still qualify, so the counts are exact and nothing is capped.

The item with fewer groups can use a shorter prefix, since it must share at least as many groups as it would with
an item of its own size (Xiao, Wang, Lin and Yu, 2008). A group generates candidates only from items that have it in
this shorter prefix, so crawler sessions pair only those products that are similar through crawlers alone.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from footfall.operators.skew import join_group_stats, skew_join
from footfall.runtime import materialize, get_parallelism

ITEMS_PER_TILE = 256


def find_overlapping_pairs(
    memberships: DataFrame,
    min_overlap: Callable[[Column], Column],
    qualifies: Callable[[Column, Column, Column], Column],
    min_groups: int = 1,
) -> DataFrame:
    """Return the pairs `item_a < item_b` that satisfy `qualifies(shared, groups_a, groups_b)`, with those counts.

    `memberships` holds distinct (item, group) rows and is read several times. `min_overlap(n)` is a lower bound
    on the number of groups that an item with n groups shares with any qualifying partner. `qualifies` must stay
    true as `shared` increases or either group count decreases. Items in fewer than `min_groups` groups are excluded.
    """
    with_bounds = _add_prefix_filter_bounds(
        memberships, min_overlap, qualifies, min_groups
    )

    def in_prefix(bound_col: str) -> Column:
        return col("group_size") <= col(f"{bound_col}.largest_kept")

    def meets_threshold(overlap: Column) -> Column:
        return qualifies(overlap, col("groups_a"), col("groups_b"))

    # Until the final select, item a is the one with fewer groups.
    prefixes = with_bounds.filter(in_prefix("as_larger"))
    group_counts = prefixes.groupBy("group").agg(
        count_if(in_prefix("as_smaller")).alias("size_a"), count("*").alias("size_b")
    )
    prefixes = materialize(
        join_group_stats(
            prefixes, group_counts.filter("size_a > 0"), ["group"], size="size_b"
        ),
        "kept-groups",
    )
    smaller, larger = (
        prefixes.filter(in_prefix(bound_col)).select(
            "group", "size_a", "size_b", "item", "groups", f"{bound_col}.*"
        )
        for bound_col in ("as_smaller", "as_larger")
    )

    # Any remaining overlap is in the suffix of the item with the lower group size cutoff.
    side_bounds = (
        expr(
            f"struct(largest_kept_{side} AS kept, set_aside_{side} AS rest, item_{side} AS item, item_{other_side} AS mate)"
        )
        for side, other_side in ("ab", "ba")
    )
    pair_cols = ["item_a", "item_b", "groups_a", "groups_b"]
    candidates = materialize(
        _join_tiles(
            smaller,
            larger,
            "item",
            "group",
            {"a": "size_a", "b": "size_b"},
            ITEMS_PER_TILE,
        )
        .filter("groups_a < groups_b OR (groups_a = groups_b AND item_a < item_b)")
        .filter(meets_threshold(col("groups_a")))
        .groupBy(*pair_cols, least(*side_bounds).alias("holder"))
        .agg(count("*").alias("shared"))
        .filter(meets_threshold(col("shared") + col("holder.rest")))
        .select(*pair_cols, "shared", "holder.*"),
        "candidate-pairs",
    )
    suffixes = with_bounds.filter(~in_prefix("as_smaller")).select(
        "item", "group", "group_size"
    )
    suffix_matches = (
        skew_join(candidates, suffixes, "item", spread_by="mate")
        .filter("group_size > kept")
        .withColumn("item", col("mate"))
        .join(memberships, ["item", "group"], "left_semi")
        .select(*pair_cols, lit(1).alias("shared"))
    )
    item_structs = [
        expr(f"struct(item_{side} AS item, groups_{side} AS groups)") for side in "ab"
    ]
    low = least(*item_structs)
    high = greatest(*item_structs)
    return (
        candidates.select(*pair_cols, "shared")
        .unionByName(suffix_matches)
        .groupBy(*pair_cols)
        .agg(F.sum("shared").alias("shared"))
        .filter(meets_threshold(col("shared")))
        .select(low["item"], high["item"], low["groups"], high["groups"], "shared")
        .toDF(*pair_cols, "shared")
    )


def generate_pairs(
    df: DataFrame,
    item_col: str,
    group_col: str,
    size_col: str,
    tile_items: int = ITEMS_PER_TILE,
) -> DataFrame:
    """Return all row pairs within each group, lower `item_col` first, with columns suffixed `_a` and `_b`.

    `size_col` holds the group's row count. Each group is split into tiles and every pair of tiles gets its own
    join key, which distributes a large group across many tasks.
    """
    pairs = _join_tiles(
        df, df, item_col, group_col, {"a": size_col, "b": size_col}, tile_items
    )
    return pairs.filter(col(f"{item_col}_a") < col(f"{item_col}_b"))


def _join_tiles(
    a: DataFrame,
    b: DataFrame,
    item_col: str,
    group_col: str,
    size_cols: dict[str, str],
    tile_items: int,
) -> DataFrame:
    """Cross-join `a` and `b` within each group. Both must have `size_cols`, each side's row count for the group."""
    tile_counts = {
        side: ceil(col(size_col) / tile_items) for side, size_col in size_cols.items()
    }
    join_keys = [group_col, "tile_a", "tile_b"]

    def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        df = df.select(
            group_col,
            pmod(xxhash64(item_col), tile_counts[side]).alias(f"tile_{side}"),
            explode(sequence(lit(0), tile_counts[other_side] - 1)).alias(
                f"tile_{other_side}"
            ),
            *(
                col(name).alias(f"{name}_{side}")
                for name in df.columns
                if name not in (group_col, *size_cols.values())
            ),
        )
        # The join output is much larger than its input, so partitions must not be coalesced based on input size.
        return df.repartition(get_parallelism(df.sparkSession), *join_keys)

    return (
        assign_tiles(a, "a", "b")
        .join(assign_tiles(b, "b", "a").hint("merge"), join_keys)
        .drop(*join_keys)
    )


def _add_prefix_filter_bounds(
    memberships: DataFrame, min_overlap: Callable, qualifies: Callable, min_groups: int
) -> DataFrame:
    """Add `group_size`, the item's group count `groups`, and its prefix bounds `as_smaller` and `as_larger`.

    There is one bound for each role the item can have in a pair. A bound holds the number of groups in the suffix
    (`set_aside`) and the largest group size in the prefix (`largest_kept`). It is computed from a histogram of
    group sizes, so a popular item's groups are never sorted in a single task.
    """
    group_sizes = memberships.groupBy("group").agg(count("*").alias("group_size"))
    with_sizes = materialize(
        join_group_stats(memberships, group_sizes, ["group"], size="group_size"),
        "sized-groups",
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy("item").orderBy(desc("group_size"))
    )
    in_long_prefix = col("this_large") >= min_overlap(col("groups"))
    in_short_prefix = in_long_prefix & qualifies(
        col("this_large"), col("groups"), col("groups")
    )

    def prefix_bound(in_prefix: Column) -> Column:
        return struct(
            F.max(when(in_prefix, col("group_size")).otherwise(0)).alias(
                "largest_kept"
            ),
            F.sum(when(in_prefix, 0).otherwise(col("count"))).alias("set_aside"),
        )

    bounds = (
        with_sizes.groupBy("item", "group_size")
        .count()
        .withColumns(
            {
                "groups": F.sum("count").over(Window.partitionBy("item")),
                "this_large": cumulative_count,
            }
        )
        .groupBy("item", "groups")
        .agg(
            prefix_bound(in_short_prefix).alias("as_smaller"),
            prefix_bound(in_long_prefix).alias("as_larger"),
        )
        .filter((col("groups") >= min_groups) & (col("as_larger.largest_kept") > 1))
    )
    non_singletons = with_sizes.filter(col("group_size") > 1)
    return materialize(
        join_group_stats(non_singletons, bounds, ["item"], size="groups"),
        "marked-groups",
    )
