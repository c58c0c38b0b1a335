"""Deduplicate lines across documents, such as menus, signatures and notices. Uses no Python UDFs.

Only line hashes are sorted. One compressed bitmap is joined back to each document that has lines to drop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_or,
    bitwise_not,
    broadcast,
    btrim,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    dense_rank,
    desc,
    expr,
    first,
    getbit,
    length,
    lit,
    map_from_entries,
    pmod,
    posexplode,
    sequence,
    shiftright,
    size,
    split,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from footfall.llm.columns import (
    ASCII_SPACE,
    ascii_lower,
    let,
    row_key,
    text_or_empty,
    with_struct_fields,
    join_as_struct,
)
from footfall.runtime import materialize, materialize_with_metrics, get_parallelism

_HASH_COLUMNS = ["hash_high", "hash_low"]

# Expected count, in the skew detection sample, of a line frequent enough to fill one partition.
_HOT_LINE_SAMPLE_HITS = 64


def dedupe_lines(docs: DataFrame, min_length: int = 20, min_docs: int = 3) -> DataFrame:
    """Drop duplicate lines from `text`, and add `n_lines` (before deduplication) and `n_dropped`.

    Lines are split on line feeds and compared after trimming ASCII whitespace and lowercasing A-Z. A line of at
    least `min_length` code points that occurs in at least `min_docs` distinct `doc_id` values is kept only in the
    document with the highest id, which retains all its occurrences.

    All rows and other columns are preserved; existing `n_lines` and `n_dropped` columns are overwritten. Null or
    empty text counts as one empty line and is left unchanged. Rows with the same id count as one document, and a
    null id sorts lowest. If all its lines are dropped, the text becomes an empty string.
    """
    joined_df, bitmap_col = join_as_struct(
        docs, row_key(), build_keep_bitmaps(docs, min_length, min_docs)
    )
    result = let(
        _split_lines(), lambda lines: _apply_bitmap(lines, col(bitmap_col)["keep"])
    )
    return with_struct_fields(joined_df, result).drop(bitmap_col)


def build_keep_bitmaps(
    docs: DataFrame, min_length: int = 20, min_docs: int = 3
) -> DataFrame:
    """Return `key` and the `keep` bitmap for each document that has lines to drop.

    Line `i` is kept if bit `i % 64` of `keep[i // 64]` is set. Words with all bits set are omitted from the map.
    """
    occurrences_df, metrics = materialize_with_metrics(
        _line_occurrences(docs, min_length), "line-hashes", size=count("*")
    )
    hot_lines_df = _find_hot_lines(occurrences_df, metrics["size"])
    salted_df = occurrences_df.join(
        broadcast(hot_lines_df), _HASH_COLUMNS, "left"
    ).withColumn("slice", pmod(xxhash64("key", "position"), coalesce("slices", lit(1))))

    # Sort by descending doc_id, so the first row for each hash identifies the document that keeps the line.
    partition_cols = [*_HASH_COLUMNS, "slice"]
    newest_first = desc("doc_id")
    sorted_df = salted_df.repartitionByRange(*partition_cols).sortWithinPartitions(
        *partition_cols, newest_first, "position"
    )
    running_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(newest_first)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    annotated_df = sorted_df.withColumns(
        {
            "owner": coalesce("owner", first("doc_id").over(running_window)),
            "n_docs": coalesce("n_docs", dense_rank().over(running_window)),
        }
    ).withColumn("n_docs", F.max("n_docs").over(Window.partitionBy(*partition_cols)))

    duplicates_df = annotated_df.filter(
        (col("n_docs") >= min_docs) & ~col("doc_id").eqNullSafe(col("owner"))
    )
    return (
        duplicates_df.groupBy("key", shiftright("position", 6).alias("word"))
        .agg(bitwise_not(bit_or(expr("shiftleft(1L, position % 64)"))).alias("bits"))
        .groupBy("key")
        .agg(map_from_entries(collect_list(struct("word", "bits"))).alias("keep"))
    )


def _split_lines() -> Column:
    return split(text_or_empty(), "\n")


def _line_occurrences(docs: DataFrame, min_length: int) -> DataFrame:
    """Return the 128-bit hash, document and position of every line of at least `min_length` code points."""
    return (
        docs.select("doc_id", "text", row_key().alias("key"))
        .select("doc_id", "key", posexplode(_split_lines()).alias("position", "line"))
        .withColumn("line", btrim("line", lit(ASCII_SPACE)))
        .filter(length("line") >= min_length)
        .withColumn("line", ascii_lower(col("line")))
        .withColumns(
            {"hash_high": xxhash64("line"), "hash_low": xxhash64(lit(1), "line")}
        )
        .drop("line")
    )


def _find_hot_lines(occurrences_df: DataFrame, total_count: int) -> DataFrame:
    """Find skewed lines that would fill half a partition or more, with their number of salt buckets (`slices`).

    Sampling is used only to identify these lines, which number at most about twice the partition count. A salt
    bucket sees only some of a line's occurrences, so `owner` and `n_docs` are aggregated here over all of them.
    """
    fraction = min(
        1.0,
        _HOT_LINE_SAMPLE_HITS
        * get_parallelism(occurrences_df.sparkSession)
        / max(total_count, 1),
    )
    sample_counts_df = (
        occurrences_df.sample(fraction, seed=0).groupBy(*_HASH_COLUMNS).count()
    )
    hot_lines_df = sample_counts_df.select(
        *_HASH_COLUMNS, ceil(2 * col("count") / _HOT_LINE_SAMPLE_HITS).alias("slices")
    ).filter(col("slices") > 1)
    line_docs_df = (
        occurrences_df.join(broadcast(hot_lines_df), _HASH_COLUMNS)
        .select(*_HASH_COLUMNS, "slices", "doc_id")
        .distinct()
    )
    stats_df = line_docs_df.groupBy(*_HASH_COLUMNS, "slices").agg(
        F.max("doc_id").alias("owner"), count("*").alias("n_docs")
    )
    return materialize(stats_df, "hot-lines")


def _apply_bitmap(lines: Column, bitmap: Column) -> Column:
    def build_result(text: Column, n_kept: Column) -> Column:
        n_lines = size(lines).cast("long")
        return struct(
            text.alias("text"),
            n_lines.alias("n_lines"),
            (n_lines - n_kept).alias("n_dropped"),
        )

    word_indices = sequence(lit(0), shiftright(size(lines), 6))
    dense_bitmap = transform(
        word_indices,
        lambda word_index: coalesce(try_element_at(bitmap, word_index), lit(-1)),
    )
    kept_lines = let(
        dense_bitmap,
        lambda words: F.filter(
            lines, lambda _, i: getbit(words[shiftright(i, 6)], i % 64) == 1
        ),
    )
    deduped = let(
        kept_lines,
        lambda kept_lines: build_result(array_join(kept_lines, "\n"), size(kept_lines)),
    )
    return when(bitmap.isNull(), build_result(col("text"), size(lines))).otherwise(
        deduped
    )
