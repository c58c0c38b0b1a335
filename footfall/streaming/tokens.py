"""Streaming word count over short tumbling windows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode

from footfall.functions.numbers import floor_div
from footfall.functions.text import split_fields
from footfall.storage.batch_log import BatchLog
from footfall.storage.schemas import TableSpec
from footfall.storage.warehouse import Warehouse
from footfall.streaming.job import ForeachBatchJob

TOKEN_COUNTS = TableSpec(
    "token_counts",
    "batch_ms bigint, token string, token_count bigint, period bigint",
    "period",
)

_WINDOWS_PER_PARTITION = 300


class TokenCounts(ForeachBatchJob):
    """Counts space-separated tokens per tumbling window of arrival time; counts are not cumulative.

    Leading and consecutive spaces produce empty tokens, which are counted. Windows are based on `received_ms`
    rather than trigger time, so a backlog or restart does not change the result. Each micro-batch appends
    partial counts, which are summed on read for windows that span several batches.
    """

    interval = "2 seconds"

    def __init__(self, home: Warehouse, window_ms: int = 2000):
        super().__init__(home)
        self._window_ms = window_ms
        self._counts = BatchLog(home, TOKEN_COUNTS)

    def transform(self, lines: DataFrame) -> DataFrame:
        window_index = floor_div("received_ms", self._window_ms)
        return lines.filter(~col("line").rlike(r"\A ++\z")).select(
            floor_div(window_index, _WINDOWS_PER_PARTITION).alias("period"),
            (window_index * self._window_ms).alias("batch_ms"),
            explode(split_fields("line", " ")).alias("token"),
        )

    def publish(self, batch_df: DataFrame, batch_id: int) -> None:
        self._counts.append(
            batch_df.groupBy(*batch_df.columns).agg(count("*").alias("token_count")),
            batch_id,
        )

    def result(self) -> DataFrame:
        return (
            self._counts.read()
            .groupBy("batch_ms", "token")
            .agg(F.sum("token_count").alias("token_count"))
        )
