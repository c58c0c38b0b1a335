"""HyperLogLog sketches: fixed-size, mergeable summaries for approximate distinct counts."""

from pyspark.sql import Column
from pyspark.sql.functions import col, hll_sketch_agg, when, xxhash64

# 2^13 registers: at most 8 KiB per sketch, and a standard error of about 1.1%.
PRECISION_BITS = 13


def distinct_sketch(column: str, precision_bits: int = PRECISION_BITS) -> Column:
    """Aggregate a column's non-null values into an HLL sketch. Values are hashed first so that '' is not ignored."""
    return hll_sketch_agg(
        when(col(column).isNotNull(), xxhash64(column)), precision_bits
    )
