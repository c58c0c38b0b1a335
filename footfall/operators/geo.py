"""IP geolocation: validate the IP range rules and look up client addresses in them.

Both are range joins, which Spark would plan as nested loop joins. Bucketing the address space into aligned
blocks provides an equality key to join and partition on instead.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    count_if,
    explode_outer,
    get,
    lead,
    octet_length,
    sequence,
    shiftright,
    split,
    when,
)

from footfall.functions.web import ipv4_number
from footfall.runtime import materialize_with_metrics
from footfall.vocabulary import LOCATION_COLUMNS, UNKNOWN

log = logging.getLogger(__name__)

# Zero-based positions of the fields to extract from a 15-field rule line.
RULE_FIELD_POSITIONS = {
    "start_ip": 2,
    "end_ip": 3,
    "country": 5,
    "province": 6,
    "city": 7,
}

MALFORMED = "malformed"
OVERLAPPING = "overlapping"

BROADCAST_LIMIT_BYTES = 256 * 1024 * 1024

_MAX_IPV4_ADDRESS = 2**32 - 1
_OVERLAP_BLOCK_BITS = 22
_ROW_OVERHEAD_BYTES = 96
_BLOCKS_PER_RULE = 3


@dataclass(frozen=True)
class AddressRules:
    """Non-overlapping IP ranges with their locations, plus the rules rejected during validation.

    `block_bits` makes a block at least as wide as the mean range, so the lookup table averages at most three
    rows per rule, however much of the address space is covered. `lookup_bytes` is an upper bound on its size.
    """

    ranges: DataFrame
    refused: DataFrame
    block_bits: int
    lookup_bytes: int

    def locate(
        self, df: DataFrame, broadcast_limit: int = BROADCAST_LIMIT_BYTES
    ) -> DataFrame:
        """Add `ip_number` and location columns for each row's `ip`, defaulting to `unknown`. Preserves the row count.

        Lookup tables of up to `broadcast_limit` bytes are broadcast. Larger ones use a sort-merge join on the
        block, where adaptive query execution splits partitions skewed by a hot IP. Supports streaming input.
        """
        lookup = self.ranges.withColumn("_block", _explode_ip_blocks(self.block_bits))
        lookup = lookup.hint(
            "broadcast" if self.lookup_bytes <= broadcast_limit else "merge"
        )
        ip_number = col("ip_number")
        join_condition = (
            shiftright(ip_number, self.block_bits) == col("_block")
        ) & ip_number.between(col("start_ip"), col("end_ip"))
        return (
            df.withColumn("ip_number", ipv4_number("ip"))
            .join(lookup, join_condition, "left")
            .fillna(UNKNOWN, list(LOCATION_COLUMNS))
            .drop("_block", "start_ip", "end_ip")
        )


def load_rules(lines: DataFrame) -> AddressRules:
    """Validate the lines of a rule file, log the rejection counts and materialize the result for reuse."""
    is_valid = col("problem").isNull()
    validated, metrics = materialize_with_metrics(
        validate_rules(lines),
        "address-rules",
        rules=count_if(is_valid),
        addresses=F.sum(when(is_valid, col("end_ip") - col("start_ip") + 1)),
        size=F.sum(
            when(
                is_valid, octet_length(concat(*LOCATION_COLUMNS)) + _ROW_OVERHEAD_BYTES
            )
        ),
        malformed=count_if(col("problem") == MALFORMED),
        overlapping=count_if(col("problem") == OVERLAPPING),
    )
    level = (
        logging.WARNING
        if metrics["malformed"] or metrics["overlapping"]
        else logging.INFO
    )
    log.log(
        level,
        "address rules: %(rules)d usable, %(malformed)d malformed, %(overlapping)d overlapping",
        metrics,
    )
    mean_width = (metrics["addresses"] or 0) // max(metrics["rules"], 1)
    return AddressRules(
        ranges=validated.filter(is_valid).select(*RULE_FIELD_POSITIONS),
        refused=validated.filter(~is_valid),
        block_bits=mean_width.bit_length(),
        lookup_bytes=_BLOCKS_PER_RULE * (metrics["size"] or 0),
    )


def validate_rules(lines: DataFrame) -> DataFrame:
    """Return one row per distinct rule or malformed `line`, with a `problem` column that is null for valid rules.

    All overlapping rules are rejected: there is no way to tell which is correct, and joining to both would
    duplicate events. Malformed lines have no bounds, so each gets its own window partition.
    """
    start, end = col("start_ip"), col("end_ip")
    block_window = Window.partitionBy("_block", "line").orderBy(*RULE_FIELD_POSITIONS)
    max_previous_end = F.max(end).over(
        block_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    overlaps = (max_previous_end >= start) | (lead(start).over(block_window) <= end)
    rejection_reason = when(start.isNull(), MALFORMED).when(
        bool_or("_overlaps"), OVERLAPPING
    )
    return (
        _parse_rules(lines)
        .distinct()
        .withColumn("_block", _explode_ip_blocks(_OVERLAP_BLOCK_BITS))
        .withColumn("_overlaps", overlaps)
        .groupBy(*RULE_FIELD_POSITIONS, "line")
        .agg(rejection_reason.alias("problem"))
    )


def _parse_rules(lines: DataFrame) -> DataFrame:
    """Parse well-formed lines into the five rule fields, keeping the raw `line` only for malformed ones."""
    fields = {
        name: get("_fields", position)
        for name, position in RULE_FIELD_POSITIONS.items()
    }
    for bound in ("start_ip", "end_ip"):
        fields[bound] = when(
            fields[bound].rlike(r"\A[0-9]{1,10}\z"), fields[bound].try_cast("long")
        )
    is_well_formed = col("city").isNotNull() & col("end_ip").between(
        col("start_ip"), _MAX_IPV4_ADDRESS
    )
    return (
        lines.select("line", split("line", r"\|").alias("_fields"))
        .withColumns(fields)
        .select(
            *(
                when(is_well_formed, col(name)).alias(name)
                for name in RULE_FIELD_POSITIONS
            ),
            when(is_well_formed, None).otherwise(col("line")).alias("line"),
        )
    )


def _explode_ip_blocks(block_bits: int) -> Column:
    return explode_outer(
        sequence(shiftright("start_ip", block_bits), shiftright("end_ip", block_bits))
    )
