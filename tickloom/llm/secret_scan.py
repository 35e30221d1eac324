"""Detect credentials in text using three regex rules and a conditional random field (CRF).

The CRF assigns each token a BIO (begin, inside, outside) tag based on its shape, its neighbours and the file type.
It catches secrets that the rules miss, such as a bearer token or the password in a connection string. The model
is fitted locally on a bounded sample, and scanning is a single pass with no shuffle.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import length, lit, xxhash64

from tickloom.llm.arrays import slice_by_cost
from tickloom.llm.batches import CHUNK_SIZE, chunked_arrow_udf, iter_text_chunks
from tickloom.llm.crf import BEGIN, INSIDE, OUTSIDE, ChainCrf, fit_crf
from tickloom.llm.spans import (
    SPANS_SCHEMA,
    Span,
    spans_to_arrow,
    filter_uncovered_spans,
)
from tickloom.llm.token_features import Tokens, feature_sizes

_ASSIGNMENT_PATTERN = re.compile(
    r"""(?ai:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)

# Rule name -> (pattern, capture group containing the value, minimum value length).
RULES = {
    "assign": (_ASSIGNMENT_PATTERN, 1, 6),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile("[0-9a-f][0-9a-f]{23,}"), 0, 24),
}
TAGGED = "tagged"


def match_rules(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each rule. Assignment spans include the key name."""
    return [
        Span(*match.span(), kind)
        for kind, (pattern, value_group, min_length) in RULES.items()
        for match in pattern.finditer(text)
        if len(match[value_group]) >= min_length
    ]


@dataclass(frozen=True)
class SecretTagger:
    """A fitted CRF for secret detection and its vocabulary of word hashes."""

    vocabulary: pd.Index
    crf: ChainCrf

    def tag(
        self, texts: Sequence[str], paths: Sequence[str | None]
    ) -> list[list[Span]]:
        """Predict the secret spans in each text. Spans never cross lines, and long texts are processed in chunks."""
        spans: list[list[Span]] = [[] for _ in texts]
        chunks = [
            (row, *chunk)
            for row, text in enumerate(texts)
            for chunk in iter_text_chunks(text)
        ]
        for batch_slice in slice_by_cost(
            np.array([len(chunk_text) for _, _, chunk_text in chunks], np.int64),
            CHUNK_SIZE,
        ):
            rows, offsets, chunk_texts = zip(*chunks[batch_slice])
            tokens = Tokens(chunk_texts, [paths[row] for row in rows])
            emissions = self.crf.emissions(tokens.features(self.vocabulary))
            emissions[tokens.is_line_feed, BEGIN:] = -np.inf
            for first, last in _iter_tagged_ranges(self.crf.decode(emissions)):
                row, offset = rows[tokens.texts[first]], offsets[tokens.texts[first]]
                start = int(tokens.starts[first])
                end = int(tokens.ends[last])
                spans[row].append(
                    Span(offset + start, offset + end, TAGGED, by_rule=False)
                )
        return spans

    def secrets(self, text: Column | str, path: Column | str | None = None) -> Column:
        """Scan the full text and return an array of spans (start, end, kind, by_rule) sorted by position.

        All rule matches are included. CRF spans are added with kind ``tagged`` unless contained in a rule match.
        Null or empty text has no spans. ``path`` is the source file name; a null path means an unknown file type.
        """

        def scan_batch(texts: pa.Array, paths: pa.Array) -> pa.Array:
            text_values = [text or "" for text in texts.to_pylist()]
            detections = zip(
                map(match_rules, text_values), self.tag(text_values, paths.to_pylist())
            )
            return spans_to_arrow(
                sorted(rule_spans + filter_uncovered_spans(crf_spans, rule_spans))
                for rule_spans, crf_spans in detections
            )

        return chunked_arrow_udf(scan_batch, SPANS_SCHEMA)(
            text, lit("") if path is None else path
        )


def _iter_tagged_ranges(tags: np.ndarray) -> Iterator[tuple[int, int]]:
    """Iterate over the first and last token indices of each tagged secret."""
    is_secret = tags != OUTSIDE
    is_continuation = (tags == INSIDE) & np.roll(is_secret, 1)
    return zip(
        np.flatnonzero(is_secret & ~is_continuation),
        np.flatnonzero(is_secret & ~np.roll(is_continuation, -1)),
    )


def _build_gold_tags(
    tokens: Tokens, spans: Sequence[Sequence[dict] | None]
) -> np.ndarray:
    tags = np.full(len(tokens.starts), OUTSIDE, np.intp)
    starts, ends = (
        tokens.texts << 32 | positions for positions in (tokens.starts, tokens.ends)
    )
    for row, row_spans in enumerate(spans):
        for span in row_spans or ():
            first = np.searchsorted(ends, row << 32 | span["start"], "right")
            span_tags = tags[first : np.searchsorted(starts, row << 32 | span["end"])]
            span_tags[:1], span_tags[1:] = BEGIN, INSIDE
    return tags


def fit_secret_tagger(
    examples: DataFrame,
    max_examples: int = 4_000,
    max_chars: int = 2_000,
    vocab_size: int = 300,
) -> SecretTagger:
    """Fit a tagger on ``examples`` (text, path, spans of start and end) using the ``vocab_size`` most frequent words.

    Training uses a deterministic sample of at most ``max_examples`` texts of up to ``max_chars`` characters, so split
    labelled files into passages first. Null texts are skipped, and null spans are treated as empty. With no examples,
    the tagger detects nothing beyond the rule matches.
    """
    eligible_df = examples.where(length("text") <= max_chars).select(
        "text", "path", "spans"
    )
    sample = (
        eligible_df.orderBy(xxhash64("text", "path", "spans"))
        .limit(max_examples)
        .toArrow()
        .to_pydict()
    )
    tokens = Tokens([*sample["text"], ""], [*sample["path"], None])
    word_hashes, counts = np.unique(tokens.hashes, return_counts=True)
    vocabulary = pd.Index(word_hashes[np.argsort(-counts, kind="stable")[:vocab_size]])
    n_features = sum(feature_sizes(len(vocabulary)))
    return SecretTagger(
        vocabulary,
        fit_crf(
            tokens.features(vocabulary),
            _build_gold_tags(tokens, sample["spans"]),
            n_features,
        ),
    )
