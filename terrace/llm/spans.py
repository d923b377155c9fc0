"""Find and replace text spans using only Spark built-in functions.

A span is a struct with a ``start`` and an exclusive ``end`` in code points. Every operation runs in
time linear in the text length, times at most a logarithmic factor in the number of spans.
"""

import codecs
import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    concat,
    concat_ws,
    decode,
    encode,
    greatest,
    length,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from terrace.functions.arrays import let, prefix_scan


def find_regex_spans(text: Column, pattern: str) -> Column:
    """Return a span with its ``value`` for each leftmost non-overlapping match of a Java regex."""

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        offset_deltas = zip_with(
            gaps, matches, lambda gap, value: length(gap) + length(value)
        )
        spans = zip_with(
            matches,
            prefix_scan(offset_deltas, operator.add),
            lambda value, end: struct(
                (end - length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )
        return when(size(matches) > 0, spans).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def of_kind(spans: Column, kind: str) -> Column:
    return transform(spans, lambda span: span.withField("kind", lit(kind)))


def count_spans_of_kind(spans: Column, kind: str) -> Column:
    return size(F.filter(spans, lambda span: span["kind"] == kind)).cast("bigint")


def sorted_by(spans: Column, key: Callable[[Column], Column]) -> Column:
    """Sort spans by ``key`` in ascending order. The sort is stable."""
    keyed_spans = transform(
        spans,
        lambda span, i: struct(
            key(span).alias("key"), i.alias("at"), span.alias("span")
        ),
    )
    return sort_array(keyed_spans)["span"]


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated list of ``kind:start:end``."""
    parts = transform(
        spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
    )
    return array_join(parts, ",")


def _running_max_ends(spans: Column) -> Column:
    """Return the running maximum end offset before each span and after the last one."""
    return prefix_scan(array_prepend(spans["end"], 0), greatest)


def gaps_between(text: Column, spans: Column) -> Column:
    """Return the uncovered text before each span and after the last one.

    The spans must be sorted by start.
    """

    def extract_gaps(utf32_text: Column) -> Column:
        def extract_gap(start: Column, end: Column) -> Column:
            gap_bytes = substring(
                utf32_text, 4 * start + 1, 4 * greatest(end - start, lit(0))
            )
            return decode(concat(lit(codecs.BOM_UTF32_BE), gap_bytes), "UTF-32")

        return zip_with(
            _running_max_ends(spans),
            array_append(spans["start"], length(text)),
            extract_gap,
        )

    # UTF-32 is fixed-width. With UTF-8, Spark would rescan the text from the start for each gap.
    return let(encode(text, "UTF-32"), extract_gaps)


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace each span with its ``replacement``, ignoring spans nested inside another."""

    def apply_replacements(sorted_spans: Column) -> Column:
        replacements = zip_with(
            sorted_spans,
            _running_max_ends(sorted_spans),
            lambda span, max_end: when(
                span["end"] > max_end, span["replacement"]
            ).otherwise(""),
        )
        segments = zip_with(
            gaps_between(text, sorted_spans),
            replacements,
            lambda gap, replacement: concat(gap, replacement),
        )
        return array_join(segments, "")

    return let(
        sorted_by(spans, lambda span: array(span["start"], -span["end"])),
        apply_replacements,
    )
