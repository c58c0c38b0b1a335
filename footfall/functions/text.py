"""String predicates and normalization."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    col,
    expr,
    isnotnull,
    lit,
    lower,
    regexp_replace,
    rlike,
    split,
    trim,
    when,
)

# Java whitespace includes tabs and the ideographic space, but not non-breaking spaces.
_WHITE_SPACE = r"\p{javaWhitespace}"
_CONTROLS_AND_SPACE = "".join(map(chr, range(0x20, -1, -1)))


def not_blank(text: Column | str) -> Column:
    """True if the text contains a non-whitespace character. Null counts as blank."""
    return isnotnull(text) & rlike(text, lit(f"[^{_WHITE_SPACE}]"))


def trim_controls(text: Column | str) -> Column:
    """Trim spaces and ASCII control characters (up to U+0020) from both ends."""
    return btrim(text, lit(_CONTROLS_AND_SPACE))


def split_fields(column: str, separator: str, limit: int = -1) -> Column:
    """Split a column on a punctuation character or a space, ignoring trailing separators."""
    text = col(column)
    trimmed = when(
        text.endswith(separator), expr(f"trim(TRAILING '{separator}' FROM {column})")
    ).otherwise(text)
    return split(trimmed, "\\" + separator, limit)


def normalize_keyword(text: Column | str) -> Column:
    """Normalize a search keyword for aggregation: lowercase it, collapse whitespace and trim both ends."""
    return trim(regexp_replace(lower(text), f"{_WHITE_SPACE}+", " "))
