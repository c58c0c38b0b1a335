"""Format-preserving pseudonymization of personally identifiable information (PII).

E-mail addresses, phone, card, bank account and social security numbers, IP addresses, dates and credentials are
permuted under a secret key. The mapping is therefore consistent across documents and collision-free, and needs no
lookup table or shuffle. Numbers that fail check digit or range validation are left unchanged.

Anyone with the key can reverse the mapping, and a pseudonym may coincide with someone else's real number or address.
"""

from __future__ import annotations

import re

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from footfall.llm.batches import to_python_list, struct_array
from footfall.llm.cluster import slice_udf
from footfall.llm.columns import with_struct_fields
from footfall.llm.feistel import FeistelPermutation
from footfall.llm.pii_formats import PII_TYPES

Span = tuple[str, int, int]

# A match must not be part of a longer word or number, except that a time may follow a date.
# Capture group i corresponds to PII_TYPES[i - 1].
_PII_PATTERN = re.compile(
    r"(?<![^\W_])(?<![0-9]\.)(?:"
    + "|".join(f"(?:{pii_type.label})({pii_type.pattern})" for pii_type in PII_TYPES)
    + r")(?:(?![^\W_]|\.[0-9])|(?=T[0-9]{2}:))"
)

# Every PII value or its label contains one of these, and no value spans lines, so most text skips the full regex.
_PREFILTER_PATTERN = re.compile("[0-9@_:-]|A[KS]IA")

_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
)


def pseudonymize(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace all PII in `text` with pseudonyms, and record their positions in `spans`.

    Each span has the PII `kind` and its `start` and exclusive `end`, in code points of the output text. Null and
    empty texts are unchanged and have no spans. Rows are processed independently, so ids and duplicate rows do not
    matter. Other columns are preserved, but an existing `spans` column is overwritten.
    """
    return _permute_document_pii(docs, key, inverse=False)


def restore(docs: DataFrame, key: bytes) -> DataFrame:
    """Reverse `pseudonymize` using the same key."""
    return _permute_document_pii(docs, key, inverse=True)


def permute_pii(text: str, key: bytes, inverse: bool = False) -> tuple[str, list[Span]]:
    """Permute every PII value in `text`, and return the new text and the spans of the replacements."""
    lines, spans, line_start = text.split("\n"), [], 0
    for line_index, line in enumerate(lines):
        if _PREFILTER_PATTERN.search(line):
            lines[line_index], line_spans = _permute_line_pii(line, key, inverse)
            spans += [
                (kind, line_start + start, line_start + end)
                for kind, start, end in line_spans
            ]
        line_start += len(lines[line_index]) + 1
    return "\n".join(lines), spans


def _permute_line_pii(line: str, key: bytes, inverse: bool) -> tuple[str, list[Span]]:
    parts = []
    spans = []
    last_end = 0
    shift = 0
    search_pos = 0
    while match := _PII_PATTERN.search(line, search_pos):
        pii_type, (start, end) = PII_TYPES[match.lastindex - 1], match.span(
            match.lastindex
        )
        pseudonym = pii_type.recode(
            line[start:end], FeistelPermutation(key, pii_type.name, inverse)
        )
        if pseudonym is None:
            search_pos = match.start() + 1
            continue
        parts += [line[last_end:start], pseudonym]
        spans.append((pii_type.name, start + shift, start + shift + len(pseudonym)))
        shift += len(pseudonym) - (end - start)
        search_pos = last_end = end
    return "".join(parts) + line[last_end:], spans


def _permute_document_pii(docs: DataFrame, key: bytes, inverse: bool) -> DataFrame:
    if not key:
        raise ValueError("pseudonyms need a secret key")

    def permute_batch(texts: pa.Array) -> pa.Array:
        prefilter_mask = to_python_list(
            pc.match_substring_regex(texts, _PREFILTER_PATTERN.pattern).fill_null(False)
        )
        rows = zip(to_python_list(texts), prefilter_mask)
        permuted, spans = zip(
            *(
                permute_pii(text, key, inverse) if may_contain_pii else (text, [])
                for text, may_contain_pii in rows
            )
        )
        return struct_array(
            text=pa.array(permuted, pa.string()), spans=pa.array(spans, _SPANS_TYPE)
        )

    result_schema = (
        "text string, spans array<struct<kind: string, start: int, end: int>>"
    )
    return with_struct_fields(
        docs, slice_udf(docs.sparkSession, result_schema, permute_batch)("text")
    )
