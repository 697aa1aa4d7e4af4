"""Find and replace text spans using only column expressions.

A span is a struct (start, end, kind, value). Offsets are zero-based code points, end-exclusive.
"""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from depcensus.functions.binding import let

_SCAN_CHUNK = 128


def span(start: Column, end: Column, kind: Column | str, value: Column) -> Column:
    """Build a span struct."""
    fields = {"start": start, "end": end, "kind": F.lit(kind), "value": value}
    return F.struct(*(field.alias(name) for name, field in fields.items()))


def matches(text: Column, pattern: str, kind: str, offset: Column | int = 0) -> Column:
    """Return spans for the leftmost non-overlapping regex matches, shifted by `offset`."""

    def to_spans(parts: Column) -> Column:
        end_deltas = F.transform(
            parts.found, lambda value, i: F.length(parts.gaps[i]) + F.length(value)
        )
        return F.zip_with(
            parts.found,
            _cumulative_reduce(end_deltas, operator.add),
            lambda value, end: span(
                offset + end - F.length(value), offset + end, kind, value
            ),
        )

    matched_values = F.regexp_extract_all(text, F.lit(pattern), 0).alias("found")
    return let(F.struct(matched_values, F.split(text, pattern).alias("gaps")), to_spans)


def gaps(text: Column, spans: Column) -> Column:
    """Return the gaps around and between `spans`, which must be sorted by start and may overlap."""
    starts = F.concat(F.array(F.lit(0)), _cumulative_reduce(spans.end, F.greatest))
    ends = F.array_append(spans.start, F.length(text))

    # Slice a character array so that the cost does not grow with the offset into a long text.
    def extract_gaps(characters: Column) -> Column:
        def build_gap(start: Column, end: Column) -> Column:
            gap_chars = F.slice(
                characters, start + 1, F.greatest(end - start, F.lit(0))
            )
            return span(start, end, "gap", F.array_join(gap_chars, ""))

        return F.zip_with(starts, ends, build_gap)

    return let(F.split(text, ""), extract_gaps)


def overwrite(text: Column, spans: Column) -> Column:
    """Replace each span in `text` with the span's value."""

    def replace_spans(sorted_spans: Column) -> Column:
        pairs = F.zip_with(
            gaps(text, sorted_spans).value,
            sorted_spans.value,
            lambda a, b: F.array(a, b),
        )
        return F.array_join(F.flatten(pairs), "")

    return F.when(F.size(spans) > 0, let(F.sort_array(spans), replace_spans)).otherwise(
        text
    )


def _cumulative_reduce(
    numbers: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute an inclusive prefix scan from 0, in chunks because each append copies the array."""

    def scan(values: Column, initial: Column) -> Column:
        def accumulate(acc: Column, value: Column) -> Column:
            return F.array_append(acc, combine(F.element_at(acc, -1), value))

        return F.aggregate(values, F.array(initial), accumulate)

    def split_chunks(values: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(values) + 1, F.lit(_SCAN_CHUNK))
        return F.transform(starts, lambda start: F.slice(values, start, _SCAN_CHUNK))

    def scan_chunks(chunks: Column) -> Column:
        totals = F.transform(
            chunks, lambda c: F.aggregate(c, F.lit(0), lambda acc, x: combine(acc, x))
        )
        prefixes = F.slice(scan(totals, F.lit(0)), 1, F.size(chunks))
        scans = F.zip_with(
            chunks, prefixes, lambda c, prefix: F.slice(scan(c, prefix), 2, _SCAN_CHUNK)
        )
        return F.flatten(scans)

    return let(let(numbers, split_chunks), scan_chunks)
