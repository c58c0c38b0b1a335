"""Main text extraction that removes boilerplate by diffing each web page against its neighbours in URL order.

Adjacent pages on a site share a template, so lines they have in common, in the same order, are boilerplate. Pages
are sorted by host and path and compared only with their neighbours, so the cost per page does not depend on the
size of the host. Only line hashes are sorted; the text is compressed and shuffled once.

Diffing cannot detect rotating ads and would remove a sentence shared by two articles, so semantic markup
(`<article>`, `<nav>`, `class="comments"`) takes precedence where present.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass
from os.path import commonprefix

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    explode,
    first,
    length,
    lit,
    lower,
    regexp_extract,
    sequence,
    sort_array,
    struct,
    when,
)

from footfall.llm.batches import to_python_list
from footfall.llm.cluster import slice_udf
from footfall.llm.columns import row_key, unique_column_name, join_as_struct
from footfall.llm.html_lines import (
    ARTICLE,
    MAIN,
    UNMARKED,
    Line,
    lcs_indices,
    extract_lines,
)
from footfall.operators.skew import with_row_number
from footfall.runtime import materialize

_URL = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?([^/?#]*)([^#]*)"
_LINE_SIGNATURES_TYPE = pa.struct(
    [("hashes", pa.list_(pa.int32())), ("sizes", pa.list_(pa.int32()))]
)


@dataclass(frozen=True)
class PageDiffConfig:
    """Settings for boilerplate removal by page diffing.

    Candidates are the `reach` pages on either side in URL order. Of these, the `partners` pages with the longest
    common path prefix are compared. A candidate with the same path, or sharing at least `copy_share` of the text,
    is skipped as a duplicate of the same article. If `trust_markup` is false, only the diff is used.
    """

    reach: int = 2
    partners: int = 2
    copy_share: float = 0.9
    trust_markup: bool = True


def extract_main_text(
    pages: DataFrame, config: PageDiffConfig = PageDiffConfig()
) -> DataFrame:
    """Replace each row's `html` with its main `text`, with blocks separated by blank lines, and add `n_chars`.

    Null html yields empty text. A page with no host in `url`, or the only page on its host, has nothing to diff
    against and is extracted from its markup alone. Ties on URL are broken by `page_id`, which may be null or
    duplicated; every row is returned. Other columns are preserved unless they share a name with an output column.
    """
    spark = pages.sparkSession
    key = row_key("page_id", "url", "html")
    key_name = unique_column_name(pages)
    shared_lines = _find_shared_lines(
        pages.select(key.alias("key"), "url", "html"), config
    )
    compressed = pages.withColumns(
        {key_name: key, "html": slice_udf(spark, "binary", _packed_lines)("html")}
    )
    joined, struct_name = join_as_struct(compressed, col(key_name), shared_lines)

    @arrow_udf("string")
    def main_text(compressed_lines: pa.Array, shared_indices: pa.Array) -> pa.Array:
        decompress = zstandard.ZstdDecompressor().decompress
        texts = (
            _build_main_text(
                [
                    Line(line[0], line[1:])
                    for line in decompress(payload).decode().splitlines()
                ],
                indices or [],
                config,
            )
            for payload, indices in zip(
                to_python_list(compressed_lines), shared_indices.to_pylist()
            )
        )
        return pa.array(texts, pa.string())

    extracted = joined.withColumn("text", main_text("html", col(struct_name)["places"]))
    return extracted.withColumn("n_chars", length("text").cast("long")).drop(
        "html", key_name, struct_name
    )


def _find_shared_lines(pages: DataFrame, config: PageDiffConfig) -> DataFrame:
    """Return each page's `key` and the indices (`places`) of the lines it shares with neighbouring pages."""
    signature = slice_udf(
        pages.sparkSession, "hashes array<int>, sizes array<int>", _outlines
    )("html")
    host = lower(regexp_extract("url", _URL, 1))
    path = regexp_extract("url", _URL, 2)
    signatures = pages.filter(host != "").select(
        "key", host.alias("host"), path.alias("path"), signature.alias("outline")
    )
    deduplicated = materialize(signatures.dropDuplicates(["key"]), "outlines")
    ordered = with_row_number(deduplicated, ["host", "path", "key"], "position")

    # Replicate each page to its own position and to every position within `reach`.
    step = col("step")
    page = struct("key", "host", "path", "outline.hashes", "outline.sizes")
    neighbour = struct(
        F.abs(step).alias("distance"), step, "host", "path", "outline.hashes"
    )
    pages_with_neighbours = (
        ordered.withColumn(
            "step", explode(sequence(lit(-config.reach), lit(config.reach)))
        )
        .groupBy((col("position") + step).alias("position"))
        .agg(
            first(when(step == 0, page), ignorenulls=True).alias("page"),
            sort_array(collect_list(when(step != 0, neighbour))).alias("neighbours"),
        )
        .filter(col("page").isNotNull())
    )

    @arrow_udf("array<int>")
    def align(page_batch: pa.Array, neighbours_batch: pa.Array) -> pa.Array:
        indices = (
            _align_with_neighbours(page.as_py(), neighbours.as_py(), config)
            for page, neighbours in zip(page_batch, neighbours_batch)
        )
        return pa.array(indices, pa.list_(pa.int32()))

    return pages_with_neighbours.select(
        "page.key", align(col("page").dropFields("key"), "neighbours").alias("places")
    )


def _align_with_neighbours(
    page: dict, neighbours: list[dict], config: PageDiffConfig
) -> list[int]:
    candidates = [
        other
        for other in neighbours
        if other["host"] == page["host"] and other["path"] != page["path"]
    ]
    candidates.sort(key=lambda other: -len(commonprefix([other["path"], page["path"]])))
    shared_indices, num_compared = set(), 0
    for candidate in candidates:
        indices = lcs_indices(page["hashes"], candidate["hashes"])
        if sum(page["sizes"][i] for i in indices) < config.copy_share * sum(
            page["sizes"]
        ):
            shared_indices.update(indices)
            num_compared += 1
            if num_compared == config.partners:
                break
    return sorted(shared_indices)


def _build_main_text(
    lines: list[Line], shared_indices: list[int], config: PageDiffConfig
) -> str:
    boilerplate_indices = set(shared_indices)
    zones = {line.zone for line in lines}
    content_lines = [
        line for i, line in enumerate(lines) if i not in boilerplate_indices
    ]
    if config.trust_markup and ARTICLE in zones:
        content_lines = [line for line in lines if line.zone == ARTICLE]
    elif config.trust_markup:
        content_lines = [
            line
            for line in content_lines
            if line.zone == (MAIN if MAIN in zones else UNMARKED)
        ]
    return "\n\n".join(line.text for line in content_lines)


def _outlines(pages: pa.Array) -> pa.Array:
    """Return the hash and length of each line. Pages are only compared pairwise, so a 31-bit hash is sufficient."""
    page_lines = (
        [line.text for line in extract_lines(page or "")]
        for page in to_python_list(pages)
    )
    signatures = (
        ([zlib.crc32(line.encode()) >> 1 for line in lines], list(map(len, lines)))
        for lines in page_lines
    )
    return pa.array(signatures, _LINE_SIGNATURES_TYPE)


def _packed_lines(pages: pa.Array) -> pa.Array:
    compress = zstandard.ZstdCompressor().compress
    payloads = (
        "\n".join(line.zone + line.text for line in extract_lines(page or ""))
        for page in to_python_list(pages)
    )
    return pa.array((compress(payload.encode()) for payload in payloads), pa.binary())
