"""Transducers that deobfuscate identifiers while tracking each character's source offset.

Homoglyphs are replaced one-to-one, which preserves offsets. Each subsequent transducer reads the previous one's output
and yields its edits, so any span of the final text can be mapped back to the source.
"""

import html
import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterator
from itertools import pairwise
from operator import itemgetter

# (start, end, replacement) for a span of text.
Edit = tuple[int, int, str]

# Maps Cyrillic and Greek letters, dashes and full stops to the ASCII characters they resemble.
_HOMOGLYPHS = str.maketrans(
    "асеіјорѕхуԁһԛԝАВСЕНІЈКМОРЅТХУαικνορυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ‐‑‒–−。｡",
    "aceijopsxydhqwABCEHIJKMOPSTXYaikvopuABEZHIKMNOPTYX-----..",
)
# Zero to nine in English, German, French and Spanish.
_DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
_DIGITS_BY_NAME = {"oh": "0"} | {
    name: str(digit)
    for names in _DIGIT_NAMES
    for digit, name in enumerate(names.split())
}
_REPEAT_COUNTS = {None: 1, "double": 2, "triple": 3}

_DIGIT_WORD = "|".join(_DIGITS_BY_NAME)
_AT_WORD = "(?i:at|arroba|arobase)"
_DOT_WORD = "(?i:dot|punkt|point|punto)"
_BRACKETED_DOT = rf"[\[({{<] ?(?:{_DOT_WORD}|\.) ?[\])}}>]"
_OBFUSCATED_DOT = rf"(?: {_DOT_WORD} | ?{_BRACKETED_DOT} ?|_{_DOT_WORD}_| \. )"
_DOMAIN_LABEL = "[A-Za-z0-9-]{1,63}+"
_TOP_LEVEL_DOMAIN = (
    "(?i:com|org|net|edu|gov|mil|int|info|biz|dev|app|example|test|[a-z]{2})"
)

_NON_LATIN = re.compile("[\xa0\u0250-\U0010ffff]")
_INVISIBLE_CHARS = re.compile("[\xad\u200b-\u200f\u2060\ufeff]+")
_ESCAPE = re.compile("&#[0-9]{2,3};|&#[xX][0-9A-Fa-f]{2};|&(?:commat|period|plus);|%40")
_BRACKETED_AT_PATTERN = re.compile(rf"[\[({{<] ?(?:{_AT_WORD}|@) ?[\])}}>]")
_BARE_AT_PATTERN = re.compile(
    rf"[ _](?P<word>{_AT_WORD}|@)[ _](?!(?i:the|an?|this|that|my|y?our|their) )"
    rf"(?=(?P<domain>(?:{_DOMAIN_LABEL}(?:{_OBFUSCATED_DOT}|\.)){{1,127}}{_TOP_LEVEL_DOMAIN})\b)"
)
_BRACKETED_DOT_PATTERN = re.compile(_BRACKETED_DOT)
_BARE_DOT_PATTERN = re.compile(rf"[ _](?<=\w.)(?:{_DOT_WORD}|\.)[ _](?=\w)")
_LOCAL_PART_SUFFIX = re.compile(r"[A-Za-z](?:[._][A-Za-z0-9]+|[0-9]+)\Z")
_SPELLED_DIGIT = re.compile(
    rf"\W(?P<plus>plus |más )?(?:(?P<times>double|triple)[ -])?(?P<name>{_DIGIT_WORD})\b"
)
_DIGIT_SEPARATOR = re.compile(r"[\s,-]{1,3}")
_WITHIN_NUMBER = re.compile(r"[\s,().0-9-]{1,24}")
_DIGIT_BEFORE = re.compile(r"[0-9)][ .-]\Z")
_DIGIT_AFTER = re.compile(r"[ .-]\(?[0-9]")
_CARD_OR_IP = re.compile(
    r"[0-9](?<![0-9]{2})(?:[0-9]{12,18}|[0-9]{0,2}(?:\.[0-9]{1,3}){3})(?![0-9])"
)
_SPACE_BETWEEN_DIGITS = re.compile("(?<=[0-9]) [0-9]")


def _build_ascii_translation_table() -> dict[int, int]:
    """Map homoglyphs, digits of any script, and full-width, circled or mathematical variants to ASCII."""
    table = {}
    for char in map(chr, (0xA0, *range(0x250, 0x20000))):
        normalized = (
            str(int(char)) if char.isdecimal() else unicodedata.normalize("NFKC", char)
        )
        if len(normalized) == 1 and normalized.isascii():
            table[ord(char)] = ord(normalized)
    return table | _HOMOGLYPHS


_ASCII_TRANSLATION_TABLE = _build_ascii_translation_table()


def _remove_invisible_chars(text: str) -> Iterator[Edit]:
    return ((*match.span(), "") for match in _INVISIBLE_CHARS.finditer(text))


def _decode_escapes(text: str) -> Iterator[Edit]:
    return (
        (*match.span(), html.unescape(match[0].replace("%40", "@")))
        for match in _ESCAPE.finditer(text)
    )


def _make_bracket_transducer(
    pattern: re.Pattern, replacement: str
) -> Callable[[str], Iterator[Edit]]:
    """Create a transducer that replaces bracketed forms like ``[at]``, including any surrounding spaces."""

    def transducer(text: str) -> Iterator[Edit]:
        end = 0
        for match in pattern.finditer(text):
            start = end + len(text[end : match.start()].rstrip(" "))
            end = match.end()
            while text.startswith(" ", end):
                end += 1
            yield start, end, replacement

    return transducer


def _replace_bare_ats(text: str) -> Iterator[Edit]:
    """Replace an unbracketed "at" or one of its variants before a domain with "@".

    A plain "at" is treated as prose ("find us at example.com") unless the domain is also obfuscated or the preceding
    word looks like an email local part.
    """
    for match in _BARE_AT_PATTERN.finditer(text):
        if (
            match["word"] not in ("at", "At")
            or re.search(_OBFUSCATED_DOT, match["domain"])
            or _LOCAL_PART_SUFFIX.search(
                text, max(0, match.start() - 64), match.start()
            )
        ):
            yield *match.span(), "@"


def _replace_bare_dots(text: str) -> Iterator[Edit]:
    return ((*match.span(), ".") for match in _BARE_DOT_PATTERN.finditer(text))


def _replace_spelled_digits(text: str) -> Iterator[Edit]:
    """Replace digit words that are next to each other or between digits. Isolated ones ("one 4111 ...") are prose."""
    # Prepending a space makes match.start() the word's offset in the original text and shifts match.end() by one.
    lowered = " " + text.replace("İ", "I").lower()
    words = [
        (match.start(), match.end() - 1, match)
        for match in _SPELLED_DIGIT.finditer(lowered)
    ]
    gap_matches = [
        False,
        *(
            _WITHIN_NUMBER.fullmatch(text, left[1], right[0])
            for left, right in pairwise(words)
        ),
        False,
    ]
    for i, (start, end, match) in enumerate(words):
        follows_digit = match["plus"] or _DIGIT_BEFORE.search(
            text, max(0, start - 2), start
        )
        if (
            gap_matches[i]
            or gap_matches[i + 1]
            or follows_digit
            and _DIGIT_AFTER.match(text, end)
        ):
            if gap_matches[i] and _DIGIT_SEPARATOR.fullmatch(gap_matches[i][0]):
                start = gap_matches[i].start()
            yield start, end, ("+" if match["plus"] else "") + _DIGITS_BY_NAME[
                match["name"]
            ] * _REPEAT_COUNTS[match["times"]]


def _separate_adjacent_numbers(text: str) -> Iterator[Edit]:
    """Delimit a complete card number or IP address from adjacent digits so they are not parsed as one number."""
    boundaries = {
        pos
        for match in _CARD_OR_IP.finditer(text)
        for pos in (match.start() - 1, match.end())
    }
    return (
        (pos, pos + 1, ";")
        for pos in sorted(boundaries)
        if _SPACE_BETWEEN_DIGITS.match(text, pos)
    )


TRANSDUCERS = (
    _remove_invisible_chars,
    _decode_escapes,
    _make_bracket_transducer(_BRACKETED_AT_PATTERN, "@"),
    _replace_bare_ats,
    _make_bracket_transducer(_BRACKETED_DOT_PATTERN, "."),
    _replace_bare_dots,
    _replace_spelled_digits,
    _separate_adjacent_numbers,
)


class DeobfuscatedText:
    """Holds the deobfuscated ``text`` and the alignments that map its offsets back to the source."""

    def __init__(self, source: str):
        self.text = (
            source.translate(_ASCII_TRANSLATION_TABLE)
            if _NON_LATIN.search(source)
            else source
        )
        self._alignments: list[list[tuple[int, int, int, int]]] = []
        for transducer in TRANSDUCERS:
            if edits := list(transducer(self.text)):
                self._apply(edits)

    def _apply(self, edits: list[Edit]) -> None:
        parts = []
        alignment = []
        input_pos = 0
        output_pos = 0
        for start, end, replacement in edits:
            parts += self.text[input_pos:start], replacement
            output_pos += start - input_pos
            alignment.append((output_pos, output_pos + len(replacement), start, end))
            input_pos = end
            output_pos = output_pos + len(replacement)
        self.text = "".join([*parts, self.text[input_pos:]])
        self._alignments.append(alignment)

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Return the source span that corresponds to ``text[start:end]``."""
        for alignment in reversed(self._alignments):
            start = _get_source_span(alignment, start)[0]
            end = _get_source_span(alignment, end - 1)[1]
        return start, end


def _get_source_span(
    alignment: list[tuple[int, int, int, int]], position: int
) -> tuple[int, int]:
    """Map a character position in a transducer's output to its span in that transducer's input."""
    edits_before = bisect_right(alignment, position, key=itemgetter(0))
    _, output_end, input_start, input_end = (
        alignment[edits_before - 1] if edits_before else (0, 0, 0, 0)
    )
    if position < output_end:
        return input_start, input_end
    return input_end + position - output_end, input_end + position - output_end + 1
