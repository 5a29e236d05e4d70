"""Helpers for ``kind, start, end`` span arrays, with 0-based, end-exclusive code point offsets."""

from collections.abc import Callable, Sequence
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    decode,
    encode,
    flatten,
    get,
    greatest,
    left,
    lit,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
    zip_with,
)

from footfall.llm.columns import sanitize_text

SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"


def find_matches(text: Column, pattern: str) -> Column:
    """Return ``match, start, end`` for a pattern's leftmost non-overlapping matches.

    The pattern must not produce empty matches.
    """

    def add_offsets(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        segment_lengths = zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        return zip_with(
            matches,
            _running(add, segment_lengths, size(matches)),
            lambda match, end: struct(
                match.alias("match"),
                (end - F.length(match)).alias("start"),
                end.alias("end"),
            ),
        )

    # Wrap in an array to evaluate the search once and skip the offsets when nothing matches.
    wrapped_matches = array(regexp_extract_all(text, lit(pattern), 0))
    return flatten(
        transform(
            F.filter(wrapped_matches, lambda matches: size(matches) > 0), add_offsets
        )
    )


def filter_spans(spans: Column | str, kinds: Sequence[str]) -> Column:
    """Return the spans of the given kinds."""
    return F.filter(spans, lambda span: span.kind.isin(*kinds))


def format_spans(spans: Column | str) -> Column:
    """Format the spans as a single ``kind:start:end,...`` string."""
    entries = transform(
        spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
    )
    return array_join(entries, ",")


def redact_spans(text: Column | str, spans: Column | str) -> Column:
    """Replace each span in the text with ``[kind]``; ``spans`` must be sorted by start.

    Overlapping spans are merged and take the kind of the first. Null text is treated as empty. The
    text is sliced in fixed-width UTF-32, so that no slice has to scan from the start of the string.
    """
    text = sanitize_text(text)

    def redact(inputs: Column) -> Column:
        def render_segment(span: Column, index: Column) -> Column:
            starts_group = span.start >= coalesce(get(inputs.reach, index - 1), lit(0))
            marker = when(starts_group, concat(lit("["), span.kind, lit("]")))
            gap_start = 4 * inputs.reach[index]
            gap_end = coalesce(
                4 * get(inputs.spans, index + 1).start, F.length(inputs.wide)
            )
            # Prepend a space so that a leading U+FEFF is not decoded as a byte order mark.
            gap_bytes = concat(
                lit(b"\0\0\0 "),
                substring(inputs.wide, gap_start + 1, gap_end - gap_start),
            )
            return concat_ws("", marker, substr(decode(gap_bytes, "UTF-32"), lit(2)))

        redacted_tail = array_join(transform(inputs.spans, render_segment), "")
        return concat(left(text, inputs.spans[0].start), redacted_tail)

    spans = col(spans) if isinstance(spans, str) else spans
    inputs = struct(
        spans.alias("spans"),
        _running(greatest, spans.end, size(spans)).alias("reach"),
        encode(text, "UTF-32").alias("wide"),
    )
    return when(size(spans) > 0, transform(array(inputs), redact)[0]).otherwise(text)


def _running(
    combine: Callable[[Column, Column], Column], values: Column, length: Column
) -> Column:
    """Compute prefix sums or maxima by doubling; appending one at a time would be quadratic."""

    def scan_step(acc: Column, level: Column) -> Column:
        offset = call_function("shiftleft", lit(1), level)
        return transform(
            acc,
            lambda value, index: combine(
                value, coalesce(get(acc, index - offset), lit(0))
            ),
        )

    return aggregate(sequence(lit(0), F.length(F.bin(length)) - 1), values, scan_step)
