"""Column expressions over text spans that scale roughly linearly with text length."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    call_function,
    coalesce,
    concat,
    element_at,
    get,
    greatest,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    struct,
    substr,
    transform,
    when,
)

_BLOCK_CHARS = 1024


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, binding ``value`` once so Spark does not re-evaluate it in lambdas."""
    return transform(F.array(value), body)[0]


def prefix_scan(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an integer array. Zero must be the identity of ``merge``.

    Doubles the stride on each pass, since appending to an accumulator array would copy it every time.
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        def merge_previous(value: Column, index: Column) -> Column:
            previous = get(acc, index - call_function("shiftleft", lit(1), exponent))
            return merge(value, coalesce(previous, lit(0)))

        return transform(acc, merge_previous)

    def scan(array: Column) -> Column:
        max_exponent = length(F.bin(size(array))) - 1
        return aggregate(sequence(lit(0), max_exponent), array, scan_step)

    return let(values, scan)


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace each of ``spans`` in ``text`` with ``replacement(span)``.

    Spans are structs with ``start`` and exclusive ``end`` code point offsets, sorted by ``start``.
    Overlapping spans are merged and use the first span's replacement.
    """

    def rebuild_text(blocks: Column, sorted_spans: Column, max_ends: Column) -> Column:
        def build_segment(span: Column, index: Column) -> Column:
            prev_end = coalesce(get(max_ends, index - 1), lit(0))
            segment = concat(
                _substring_from_blocks(blocks, prev_end, span["start"]),
                replacement(span),
            )
            return when(span["start"] >= prev_end, segment)

        tail = _substring_from_blocks(blocks, element_at(max_ends, -1), length(text))
        return concat(array_join(transform(sorted_spans, build_segment), ""), tail)

    def apply_replacements(sorted_spans: Column) -> Column:
        # Indexing by code point scans the string, so split the text into short blocks.
        blocks = regexp_extract_all(text, lit(f"(?s).{{1,{_BLOCK_CHARS}}}+"), 0)
        max_ends = prefix_scan(sorted_spans["end"], greatest)
        bindings = struct(blocks.alias("blocks"), max_ends.alias("reached"))
        replaced = let(
            bindings,
            lambda bound: rebuild_text(bound["blocks"], sorted_spans, bound["reached"]),
        )
        return when(size(sorted_spans) > 0, replaced).otherwise(text)

    return let(spans, apply_replacements)


def _substring_from_blocks(blocks: Column, start: Column, end: Column) -> Column:
    first_block, last_block = (
        (offset / _BLOCK_CHARS).cast("int") for offset in (start, end)
    )
    joined_blocks = array_join(
        F.slice(blocks, first_block + 1, last_block - first_block + 1), ""
    )
    return substr(joined_blocks, start % _BLOCK_CHARS + 1, end - start)
