"""Skew-resistant window, join and ranking operators.

A plain window or join sends all rows of a key to one task, and a placeholder cookie or a crawler's session
can account for a third of the traffic. These functions compute the same results from chunks of bounded size.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    get,
    getbit,
    last,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from footfall.functions.numbers import floor_div
from footfall.functions.time import MINUTE_MS
from footfall.runtime import materialize

SLICE_MS = 10 * MINUTE_MS

ROWS_PER_SALT = 50_000
_MAX_SALTS = 8192
_MAX_SALTED_KEYS = 10_000

_SIEVE_WORDS = 1 << 20


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows of each group, numbered from 1 in `rank_no`.

    Spark applies the limit in every map task, so large groups are truncated before the shuffle.
    """
    ranked = df.withColumn(
        "rank_no", row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(col("rank_no") <= n)


def with_previous_value(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    slice_ms: int = SLICE_MS,
) -> DataFrame:
    """Add `previous`: the last non-null `value_col` among the preceding rows with the same key.

    This is a lag if every row has a value, and an as-of join if only some do. `order_by` names a millisecond
    timestamp followed by tie-breakers. Each key's rows are split into time slices that are sorted
    independently, and each slice is seeded with one extra row carrying the last value from earlier slices.
    """
    preceding_frame = (Window.unboundedPreceding, -1)
    sliced = df.withColumn("_slice", floor_div(order_by[0], slice_ms))

    ordered_value = when(
        col(value_col).isNotNull(), struct(*order_by, col(value_col).alias("_value"))
    )
    across_slices = (
        Window.partitionBy(*keys).orderBy("_slice").rowsBetween(*preceding_frame)
    )
    seeds = (
        sliced.groupBy(*keys, "_slice")
        .agg(F.max(ordered_value)["_value"].alias("_closing"))
        .select(
            *keys,
            "_slice",
            last("_closing", ignorenulls=True).over(across_slices).alias(value_col),
        )
        .filter(col(value_col).isNotNull())
    )

    # A seed row has a null timestamp, so it sorts first in its slice.
    within_slice = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(*order_by)
        .rowsBetween(*preceding_frame)
    )
    return (
        sliced.unionByName(seeds, allowMissingColumns=True)
        .withColumn("previous", last(value_col, ignorenulls=True).over(within_slice))
        .filter(col(order_by[0]).isNotNull())
        .drop("_slice")
    )


def with_running_total(
    df: DataFrame, keys: Sequence[str], position: str, amount: str, width: int
) -> DataFrame:
    """Add the `running_total` of `amount` up to each row's `position`, and the `group_total` for its key.

    `df` must have one row per key and integer position. Positions are bucketed into ranges of `width`, so
    only a key's per-range subtotals are processed in a single task.
    """
    bucketed = df.withColumn("_range", floor_div(position, width))
    by_key = Window.partitionBy(*keys)
    offsets = (
        bucketed.groupBy(*keys, "_range")
        .agg(F.sum(amount).alias("_amount"))
        .select(
            *keys,
            "_range",
            (F.sum("_amount").over(by_key.orderBy("_range")) - col("_amount")).alias(
                "_offset"
            ),
            F.sum("_amount").over(by_key).alias("group_total"),
        )
    )
    within_range = Window.partitionBy(*keys, "_range").orderBy(position)
    return (
        bucketed.join(offsets, [*keys, "_range"])
        .withColumn("running_total", col("_offset") + F.sum(amount).over(within_range))
        .select(*df.columns, "running_total", "group_total")
    )


def join_group_stats(
    df: DataFrame,
    groups: DataFrame,
    keys: Sequence[str],
    size: str,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Inner-join per-key aggregates back onto `df`, salting hot keys.

    `groups` has one row per key, and its `size` column holds the key's row count. Adaptive query execution
    cannot split a skewed join whose other side is an aggregate on the same key, hence the explicit salt.
    Only the list of hot keys is broadcast, and its length is capped; other keys are joined unsalted.
    """
    return _salted_join(
        df,
        groups,
        _find_hot_keys(groups, keys, size, rows_per_salt),
        df.columns,
        "inner",
    )


def skew_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    spread_by: str,
    how: str = "inner",
    counted: DataFrame | None = None,
) -> DataFrame:
    """Inner- or left-join `left` with `right`, salting the hot keys of `left` regardless of Spark session settings.

    Key frequencies are computed first, from `counted` if given as a cheaper source of the same keys. The rows of
    a hot key are then distributed by hashing the `spread_by` column, which should vary within the key.
    """
    key_counts = (left if counted is None else counted).groupBy(key).count()
    return _salted_join(
        left,
        right,
        _find_hot_keys(key_counts, [key], "count", ROWS_PER_SALT),
        [spread_by],
        how,
    )


def sieve(
    df: DataFrame, hashes: Sequence[Column], lookup: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows that may have one of their 64-bit `hashes` in `lookup.hash`, and rows that definitely do not.

    Works like a Bloom filter: a bitmap of bounded size is broadcast and `df` is not shuffled. The false positive
    rate grows with the number of hashes in `lookup`, so the first result still needs an exact check.
    """

    def word_index(hash_value: Column) -> Column:
        return pmod(shiftright(hash_value, 6), lit(_SIEVE_WORDS))

    # Make the temporary column names longer than any in `df` to avoid collisions.
    word_col, bits_col, match_col = (
        "_" * max(map(len, df.columns)) + name for name in ("word", "bits", "caught")
    )
    set_bits = bit_or(expr("shiftleft(1L, int(hash & 63))")).alias(bits_col)
    bitmap = materialize(
        lookup.groupBy(word_index(col("hash")).alias(word_col)).agg(set_bits), "sieve"
    )
    flagged = df.withColumn(match_col, lit(False))
    for hash_value in hashes:
        is_set = getbit(bits_col, hash_value.bitwiseAND(63).cast("int")).eqNullSafe(1)
        joined = flagged.join(
            broadcast(bitmap), word_index(hash_value) == col(word_col), "left"
        )
        flagged = joined.withColumn(match_col, col(match_col) | is_set).drop(
            word_col, bits_col
        )
    return flagged.filter(col(match_col)).drop(match_col), flagged.filter(
        ~col(match_col)
    ).drop(match_col)


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], name: str, first: int = 1
) -> DataFrame:
    """Add consecutive row numbers in `order_by` order, starting at `first`, without a single-partition sort.

    The rows are range-partitioned, sorted and materialized once. Per-partition counts then give each partition's offset.
    """
    row_position = struct(
        spark_partition_id().alias("part"), monotonically_increasing_id().alias("id")
    )
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn(name, row_position), "numbered"
    )
    partition_id = col(name)["part"]
    row_id = col(name)["id"]
    partition_stats = sorted(
        sorted_df.groupBy(partition_id).agg(F.min(row_id), count("*")).collect()
    )
    starts = accumulate((size for _, _, size in partition_stats), initial=first)
    offsets = {
        partition: start - min_id
        for (partition, min_id, _), start in zip(partition_stats, starts)
    }
    offset_array = expr(
        f"array({', '.join(f'{offsets.get(partition, 0)}L' for partition in range(max(offsets, default=0) + 1))})"
    )
    return sorted_df.withColumn(name, row_id + get(offset_array, partition_id))


def _find_hot_keys(
    groups: DataFrame, keys: Sequence[str], size: str, rows_per_salt: int
) -> DataFrame:
    return broadcast(
        groups.filter(col(size) > rows_per_salt)
        .orderBy(desc(size), *keys)
        .limit(_MAX_SALTED_KEYS)
        .select(
            *keys,
            least(ceil(col(size) / rows_per_salt), lit(_MAX_SALTS)).alias("_salts"),
        )
    )


def _salted_join(
    left: DataFrame,
    right: DataFrame,
    hot_keys: DataFrame,
    spread_by: Sequence[str],
    how: str,
) -> DataFrame:
    keys = hot_keys.columns[:-1]
    num_salts = coalesce("_salts", lit(1))
    # Null join keys never match, so those rows can be spread across all salts.
    salt = pmod(
        xxhash64(*spread_by),
        when(col(keys[0]).isNull(), _MAX_SALTS).otherwise(num_salts),
    )
    salted = left.join(hot_keys, keys, "left").withColumn("_salt", salt)
    replicated = right.join(hot_keys, keys, "left").withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return (
        salted.drop("_salts")
        .join(replicated.drop("_salts"), [*keys, "_salt"], how)
        .drop("_salt")
    )
