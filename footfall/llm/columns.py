"""Column expressions and DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    inline,
    length,
    lit,
    lower,
    octet_length,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

ASCII_SPACE = " \t\n\v\f\r"


def text_or_empty(col_name: str = "text") -> Column:
    return coalesce(col(col_name), lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only. Pure ASCII strings use the much faster built-in `lower`."""
    fallback = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(fallback)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` uses it inside a higher-order array function."""
    return transform(array(value), lambda x: body(x))[0]


def expand_struct_once(struct_col: Column) -> Column:
    """Expand an expensive struct into columns, preventing downstream filters from re-evaluating it."""
    return inline(array(struct_col))


def row_key(id_col: str = "doc_id", *content_cols: str) -> Column:
    """Build a non-null join key from the row id and a hash of the content columns (`text` by default)."""
    digest = xxhash64(*(content_cols or ["text"]))
    return struct(col(id_col).alias("id"), digest.alias("digest"))


def unique_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    name = "_work"
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of an expensive struct, evaluated once per row, overwriting columns with the same names."""
    temp_col = unique_column_name(df)
    struct_df = df.withColumn(temp_col, explode(array(struct_col)))
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def join_as_struct(
    df: DataFrame, join_key: Column, lookup_df: DataFrame, how: str = "left"
) -> tuple[DataFrame, str]:
    """Join a narrow `lookup_df` to a wide `df` as one struct column, and return the result and that column's name.

    `lookup_df` must have one row per `key`. A shuffle hash join avoids sorting the wide rows.
    """
    struct_name = unique_column_name(df)
    struct_df = lookup_df.select(struct("*").alias(struct_name)).hint("shuffle_hash")
    return df.join(struct_df, join_key == col(struct_name)["key"], how), struct_name
