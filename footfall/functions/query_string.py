"""Query string parsing.

A request's parameters are first normalized to `&name=value&name=value`, with the values still
percent-encoded. Looking up a parameter is then a plain substring search, so a job decodes only the
parameters it reads, and only the event store builds the full map.
"""

from urllib.parse import quote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    array_remove,
    col,
    concat,
    concat_ws,
    expr,
    get,
    lit,
    map_from_arrays,
    regexp_extract_all,
    reverse,
    size,
    split,
    struct,
    substring_index,
    transform,
    try_url_decode,
    url_encode,
    when,
)

from footfall.functions.text import split_fields

_UNRESERVED_CHARS = "[^&=%?]*"
_VALUE = rf"(?=[^&])(?>{_UNRESERVED_CHARS})(?:%\p{{XDigit}}\p{{XDigit}}{_UNRESERVED_CHARS})*+"
_WELL_FORMED_REQUEST = rf"\A[^?]*\?(?:{_UNRESERVED_CHARS}={_VALUE}(?:&(?!\z)|\z))++\z"
_QUERY_PARAM = r"&([^&=]*+=[^&=]++)=*+(?![^&])"
_BAD_ESCAPE = "%(?![0-9A-Fa-f]{2})"
_ESCAPED_NAME = "&[^=%]*+%"
_MARKER = "\x01"


def extract_well_formed_query(request: str) -> Column:
    """Return the query string if the request is valid and needs no normalization, otherwise null.

    This fast path covers nearly all requests and takes one regex pass, whereas full normalization takes three.
    """
    return when(
        col(request).rlike(_WELL_FORMED_REQUEST),
        concat(lit("&"), substring_index(request, "?", -1)),
    )


def normalize_query(request: str) -> Column:
    """Return the valid `name=value` pairs of a request, each prefixed with `&`.

    A request has parameters only if it contains exactly one `?`. A pair needs exactly one `=` and a value.
    Trailing separators are always ignored, so `d=v=` is kept while `b=` and `c=x=y` are dropped.
    """
    parts = split_fields(request, "?", limit=3)
    query = when(size(parts) == 2, concat(lit("&"), get(parts, 1)))
    return concat_ws("&", lit(""), regexp_extract_all(query, lit(_QUERY_PARAM), 1))


def has_bad_escape(query: Column) -> Column:
    """True if any `%` is not followed by two hex digits."""
    return query.rlike(_BAD_ESCAPE)


def unescape_parameter_names(query: Column) -> Column:
    """Normalize unnecessarily percent-encoded names, such as `%65n`, so that `get_parameter` finds them."""

    def normalize_name(item: Column) -> Column:
        return concat(
            url_encode(_decode_param_name(item)),
            lit("="),
            substring_index(item, "=", -1),
        )

    normalized_query = concat_ws(
        "&", lit(""), transform(_split_params(query), normalize_name)
    )
    return when(query.rlike(_ESCAPED_NAME), normalized_query).otherwise(query)


def has_parameter(name: str) -> Column:
    """True if the `query` column contains the parameter `name`."""
    return col("query").contains(f"&{name}=")


def get_parameter(name: str) -> Column:
    """Return the decoded last value of `name` in the `query` column, or null. Names use only letters, digits, `_`."""
    # With no match, the inner substring_index returns the whole query. That starts with `&`, so the result is null.
    return expr(
        f"try_url_decode(nullif(substring_index(substring_index(query, '&{name}=', -1), '&', 1), ''))"
    )


def with_parameter_map(requests: DataFrame, output_col: str) -> DataFrame:
    """Add `output_col`, a map of all decoded parameters in `query`. A duplicate name keeps its last value.

    Names are usually unescaped and distinct, so all values can be joined with a delimiter and decoded in one call.
    Other queries fall back to decoding each parameter separately, which is several times slower.
    """
    names, values = col("_names"), col("_values")
    delimited_values = concat_ws(
        _MARKER, lit(""), regexp_extract_all("query", lit("&[^=%+]*=([^&]*)"), 1)
    )
    use_fast_path = (size(values) == size(names) + 1) & (
        size(array_distinct(names)) == size(names)
    )
    use_fast_path &= ~col("query").contains(_MARKER) & ~col("query").contains(
        quote(_MARKER)
    )
    fast_path_map = map_from_arrays(names, F.slice(values, 2, size(names)))
    return (
        requests.withColumn(
            "_names", regexp_extract_all("query", lit("&([^=]*)=[^&]*"), 1)
        )
        .withColumn("_values", split(try_url_decode(delimited_values), _MARKER))
        .withColumn(
            output_col,
            when(use_fast_path, fast_path_map).otherwise(
                _decode_params_individually(col("query"))
            ),
        )
        .drop("_names", "_values")
    )


def _decode_params_individually(query: Column) -> Column:
    reversed_params = reverse(_split_params(query))
    decoded = struct(
        transform(reversed_params, _decode_param_name).alias("names"),
        transform(reversed_params, _decode_param_value).alias("values"),
    )

    def build_deduplicated_map(params: Column) -> Column:
        names = array_distinct(params["names"])
        values = transform(
            names,
            lambda name: params["values"][array_position(params["names"], name) - 1],
        )
        return map_from_arrays(names, values)

    # Wrapping the decoded parameters in a single-element array evaluates them once instead of once per name.
    return transform(array(decoded), build_deduplicated_map)[0]


def _split_params(query: Column) -> Column:
    return array_remove(split(query, "&"), "")


def _decode_param_name(item: Column) -> Column:
    return try_url_decode(substring_index(item, "=", 1))


def _decode_param_value(item: Column) -> Column:
    return try_url_decode(substring_index(item, "=", -1))
