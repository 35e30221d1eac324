"""Stretches of text that a scanner found, in Python and as a column."""

from collections.abc import Iterable
from typing import NamedTuple

import pyarrow as pa

SPANS_SCHEMA = "array<struct<start: int, end: int, kind: string, by_rule: boolean>>"

_SPAN_ARROW_TYPE = pa.struct(
    {"start": pa.int32(), "end": pa.int32(), "kind": pa.string(), "by_rule": pa.bool_()}
)


class Span(NamedTuple):
    """Positions count code points, and the end is exclusive. ``by_rule`` is true where a plain pattern matches
    the text as written."""

    start: int
    end: int
    kind: str
    by_rule: bool = True


def spans_to_arrow(found: Iterable[list[Span]]) -> pa.Array:
    return pa.array(list(found), pa.list_(_SPAN_ARROW_TYPE))


def filter_uncovered_spans(
    candidates: Iterable[Span], known: Iterable[Span]
) -> list[Span]:
    """The candidates that lie inside none of the spans found by rule."""
    fresh, reach = [], 0
    for span in sorted(
        [*known, *candidates], key=lambda span: (span.start, not span.by_rule)
    ):
        if span.by_rule:
            reach = max(reach, span.end)
        elif span.end > reach:
            fresh.append(span)
    return fresh


def masked(text: str, spans: Iterable[Span]) -> str:
    """The text with ``<KIND>`` in place of each span. Spans that overlap go together, under the first one's kind."""
    parts, read = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= read:
            parts += text[read : span.start], f"<{span.kind.upper()}>"
        read = max(read, span.end)
    return "".join([*parts, text[read:]])
