"""Detect and mask e-mail addresses, IP addresses, card numbers and phone numbers, including obfuscated ones.

The same detectors run on the raw and deobfuscated text, and deobfuscated matches are mapped back to source
offsets. Each text is processed independently in linear time, with no shuffle.
"""

import re
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, length

from tickloom.llm.batches import chunked_arrow_udf
from tickloom.llm.columns import unique_column_name
from tickloom.llm.deobfuscation import DeobfuscatedText
from tickloom.llm.spans import (
    SPANS_SCHEMA,
    Span,
    masked,
    spans_to_arrow,
    filter_uncovered_spans,
)

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_AT_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_OCTET_PATTERN = re.compile(r"0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})")
_NON_DIGIT_PATTERN = re.compile("[^0-9]")


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Match the domain, then scan backwards for the local part; a single regex would be quadratic on long words."""
    end = prev_domain_start = 0
    for domain in _AT_DOMAIN_PATTERN.finditer(text):
        min_start = max(end, prev_domain_start)
        prev_domain_start = domain.start()
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            end = domain.end()
            yield start, end


def _find_ip_addresses(text: str) -> Iterator[tuple[int, int]]:
    return (
        match.span()
        for match in _IP_PATTERN.finditer(text)
        if all(map(_OCTET_PATTERN.fullmatch, match[0].split(".")))
    )


def _passes_luhn(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) << i % 2, 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def _find_card_numbers(text: str) -> Iterator[tuple[int, int]]:
    candidates = (
        (match, _NON_DIGIT_PATTERN.sub("", match[0]))
        for match in _CARD_PATTERN.finditer(text)
    )
    return (
        match.span()
        for match, digits in candidates
        if 13 <= len(digits) <= 19 and _passes_luhn(digits)
    )


def _find_phone_numbers(text: str) -> Iterator[tuple[int, int]]:
    return (
        match.span()
        for match in _PHONE_PATTERN.finditer(text)
        if 9 <= len(_NON_DIGIT_PATTERN.sub("", match[0])) <= 15
    )


DETECTORS = {
    "email": _find_emails,
    "ip": _find_ip_addresses,
    "card": _find_card_numbers,
    "phone": _find_phone_numbers,
}


def find_pii(text: str) -> list[Span]:
    """Return PII spans sorted by position. ``by_rule`` is false for spans found only after deobfuscation."""
    deobfuscated, spans = DeobfuscatedText(text), []
    for kind, detect in DETECTORS.items():
        raw_spans = [Span(*span, kind) for span in detect(text)]
        spans += raw_spans
        if deobfuscated.text != text:
            spans += filter_uncovered_spans(
                (
                    Span(*deobfuscated.source_span(*span), kind, False)
                    for span in detect(deobfuscated.text)
                ),
                raw_spans,
            )
    return sorted(spans)


def detect_pii_spans(text: Column | str) -> Column:
    """Return an array of all PII spans (start, end, kind, by_rule). Null or empty text gives an empty array."""
    return chunked_arrow_udf(
        lambda texts: spans_to_arrow(
            find_pii(value or "") for value in texts.to_pylist()
        ),
        SPANS_SCHEMA,
    )(text)


def mask_pii(docs: DataFrame) -> DataFrame:
    """Replace each PII span in ``text`` with ``<EMAIL>``, ``<IP>``, ``<CARD>`` or ``<PHONE>``.

    All rows and columns are preserved. ``n_chars``, if present, is recomputed for masked text. Rows without PII,
    including those with null text, are unchanged.
    """

    def mask_batch(texts: pa.Array) -> pa.Array:
        detections = ((text, find_pii(text or "")) for text in texts.to_pylist())
        return pa.array(
            [masked(text, spans) if spans else None for text, spans in detections],
            pa.string(),
        )

    masked_col = unique_column_name(docs, "masked")
    updates = {"text": coalesce(masked_col, "text")}
    if "n_chars" in docs.columns:
        updates["n_chars"] = coalesce(
            length(masked_col).cast(docs.schema["n_chars"].dataType), "n_chars"
        )
    return (
        docs.withColumn(masked_col, chunked_arrow_udf(mask_batch, "string")("text"))
        .withColumns(updates)
        .drop(masked_col)
    )
