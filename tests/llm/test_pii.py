"""Tests for PII detection and masking. All addresses and numbers are synthetic."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.support import frame, with_clashes
from tests.support import assert_rows_equal
from tickloom.llm.pii import find_pii, mask_pii, detect_pii_spans


def extract_digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text: str) -> bool:
    reversed_digits = extract_digits(text)[::-1]
    luhn_sum = sum(reversed_digits[::2]) + sum(
        2 * digit - 9 * (digit > 4) for digit in reversed_digits[1::2]
    )
    return 13 <= len(reversed_digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}
TEXT_FRAGMENTS = [
    "a",
    "_",
    "é",
    "@",
    "@b.c",
    ".",
    " ",
    "-",
    "+",
    "(",
    "0",
    "1.",
    "255",
    "256",
    "1.2.3.4",
    "4111111111111111",
]
OBFUSCATED_FRAGMENTS = [
    " at ",
    " dot ",
    "[at]",
    " (dot) ",
    "one ",
    "two",
    "plus ",
    "com",
]
OBFUSCATED_FRAGMENTS += ["\N{ZERO WIDTH SPACE}", "&#64;", "İ", "５"]


@settings(max_examples=3_000)
@given(
    st.lists(
        st.sampled_from(TEXT_FRAGMENTS) | st.sampled_from(OBFUSCATED_FRAGMENTS),
        max_size=14,
    ).map("".join)
)
def test_rule_based_spans_match_reference_and_all_spans_are_in_bounds(text):
    matches = (
        (kind, match)
        for kind, (pattern, _) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
    )
    expected = sorted(
        (*match.span(), kind)
        for kind, match in matches
        if REFERENCE_RULES[kind][1](match[0])
    )
    spans = find_pii(text)
    assert [span[:3] for span in spans if span.by_rule] == expected
    assert all(0 <= span.start < span.end <= len(text) for span in spans)


@pytest.mark.parametrize(
    ("kind", "disguised"),
    [
        ("email", "kim [at] example [dot] com"),
        ("email", "kim(AT)mail(dot)example(DOT)org"),
        ("email", "kim dot lee at example dot com"),
        ("email", "kim AT example.com"),
        ("email", "kim.lee at example.com"),
        ("email", "kim @ example . com"),
        ("email", "kim_at_example_dot_com"),
        ("email", "kim&#64;example&period;com"),
        ("email", "kim＠\N{CYRILLIC SMALL LETTER IE}xample．com"),
        ("email", "kim\N{ZERO WIDTH SPACE}@example.com"),
        ("ip", "192[.]0[.]2[.]17"),
        ("ip", "one nine two dot zero dot two dot one seven"),
        ("ip", "１９２.０.２.１７"),
        ("card", "four one one one 1111 1111 one triple one"),
        ("card", "٤١١١ ١١١١ ١١١١ ١١١١"),
        ("phone", "Plus one, two oh two, five five five, zero one four two"),
        ("phone", "+49 drei null 555 null eins 42"),
    ],
)
def test_obfuscated_pii_maps_to_exact_original_offsets(kind, disguised):
    text = f"😀 so\N{SOFT HYPHEN}ft (dot) six six İ: {disguised} and more"
    assert [
        (span.kind, text[span.start : span.end], span.by_rule)
        for span in find_pii(text)
    ] == [(kind, disguised, False)]


@pytest.mark.parametrize(
    "text",
    [
        "Find us at example.com today",
        "Look at the dot com years",
        "one or two",
        "four 111111111111111",
        "v1.2.3",
    ],
)
def test_no_false_positives_in_prose(text):
    assert find_pii(text) == []


def test_detects_adjacent_numbers_as_separate_spans():
    numbers = {
        "phone": "+1 (202) 555-0142",
        "card": "4111111111111111",
        "ip": "192.0.2.17",
    }
    text = " ".join(numbers.values())
    assert [
        (span.kind, text[span.start : span.end]) for span in find_pii(text)
    ] == list(numbers.items())


@pytest.mark.parametrize(
    "run", ["a", "1", "a@", "1.", "+1 ", " ", " at a", "[", "one "]
)
def test_scans_long_repetitive_input_in_linear_time(run):
    text = run * 200_000 + "\nkim@example.com"
    assert find_pii(text)[-1][:3] == (len(text) - 15, len(text), "email")


def test_masking_changes_only_texts_with_pii(spark):
    long_text = "word " * 200_000
    masked_by_text = {
        None: None,
        "": "",
        "clean": "clean",
        long_text + "192.0.2.1": long_text + "<IP>",
    }
    masked_by_text["kim@192.0.2.1, lee [at] example.org"] = "<EMAIL>, <EMAIL>"
    docs = with_clashes(
        frame(spark, 2 * [(None, text, None) for text in masked_by_text]).withColumn(
            "n_chars", lit(-1)
        )
    )
    result = mask_pii(docs)
    assert result.dtypes == docs.dtypes
    expected = [
        (masked, -1 if masked == text else len(masked), "own masked")
        for text, masked in masked_by_text.items()
    ]
    assert_rows_equal(result.select("text", "n_chars", "masked"), 2 * expected)
    assert [
        len(spans) for (spans,) in docs.select(detect_pii_spans("text")).collect()
    ] == 2 * [0, 0, 0, 1, 3]
    assert mask_pii(frame(spark, [])).collect() == []
