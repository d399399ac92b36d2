"""Column expressions over arrays of `start, end` spans, with the end exclusive."""

from __future__ import annotations

import codecs
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    concat,
    decode,
    encode,
    expr,
    get,
    length,
    lit,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

SPANS_SCHEMA = "array<struct<start: bigint, end: bigint>>"

# The decoder strips one leading byte order mark, so prepend one to preserve any in the text itself.
_BYTE_ORDER_MARK = codecs.BOM_UTF32_BE


def merge_overlapping(spans: Column) -> Column:
    """Sort the spans and merge those that overlap."""

    def merge_sorted(sorted_bounds: Column) -> Column:
        starts = sorted_bounds["starts"]
        ends = sorted_bounds["ends"]
        last = size(starts) - 1
        merged_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start >= get(ends, i - 1))
        )
        merged_ends = F.filter(
            ends, lambda end, i: (i == last) | (end <= get(starts, i + 1))
        )
        return arrays_zip(merged_starts, merged_ends).cast(SPANS_SCHEMA)

    starts = sort_array(spans["start"])
    ends = sort_array(spans["end"])
    return _let(struct(starts.alias("starts"), ends.alias("ends")), merge_sorted)


def total_length(spans: Column) -> Column:
    """Return the total length of the spans, which must not overlap."""
    return aggregate(
        spans, expr("0L"), lambda total, span: total + span["end"] - span["start"]
    )


def replace_spans(text: Column, spans: Column, marker: str) -> Column:
    """Replace each span of the text with `marker`, or return null if there are no spans.

    Spans are in code points and must be sorted and disjoint, as returned by `merge_overlapping`.
    The text is sliced in a fixed-width encoding, so no slice has to scan from the start.
    """

    def replace_in_utf32(utf32: Column) -> Column:
        def decode_slice(start: Column, end: Column) -> Column:
            units = substring(
                utf32, (4 * start + 1).cast("int"), (4 * (end - start)).cast("int")
            )
            return decode(concat(lit(_BYTE_ORDER_MARK), units), "UTF-32")

        starts = array_prepend(spans["end"], expr("0L"))
        ends = array_append(spans["start"], (length(utf32) / 4).cast("bigint"))
        return array_join(zip_with(starts, ends, decode_slice), marker)

    return when(size(spans) > 0, _let(encode(text, "UTF-32"), replace_in_utf32))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row, no matter how often the lambdas in `body` reference it."""
    return transform(array(value), lambda bound: body(bound))[0]
