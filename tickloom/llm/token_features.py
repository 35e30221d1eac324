"""Batch tokenization and feature extraction for secret detection.

A token is an alphanumeric run, a line feed, or any other single non-whitespace character.
"""

import re
import string
from collections.abc import Sequence

import numpy as np
import pandas as pd

from tickloom.llm.arrays import SubstringHashes, to_code_points

# Context window offsets for each token's shape and word features.
SHAPE_OFFSETS = (-2, -1, 0, 1, 2)
WORD_OFFSETS = (-4, -3, -2, -1, 0, 1)

_LOWER, _UPPER, _DIGIT, _BEYOND_HEX, _BEYOND_ASCII = (1 << bit for bit in range(5))
_N_CHAR_CLASS_MASKS = 32
_LENGTH_BIN_EDGES = (2, 3, 5, 8, 12, 16, 24, 32)
_TRANSITION_BIN_EDGES = (1, 2, 4, 8)
_N_RUN_SHAPES = (
    _N_CHAR_CLASS_MASKS
    * (len(_LENGTH_BIN_EDGES) + 1)
    * (len(_TRANSITION_BIN_EDGES) + 1)
)
_N_SHAPES = 2 * (_N_RUN_SHAPES + 129)
_DENSITY_BIN_EDGES = (0.01, 0.05)
# Extensions of config, source code, and lock or checksum files. Any other or missing path is a fourth file type.
_FILE_TYPE_PATTERNS = (
    re.compile(r"(?i)\.(env|ini|cfg|conf|properties|toml|ya?ml|json)$"),
    re.compile(r"(?i)\.(py|js|ts|java|scala|go|rb|php|sh|c|cpp|cs|rs)$"),
    re.compile(r"(?i)\.(lock|sum|sha\d*|md5)$"),
)
_N_FILE_FEATURES = (len(_FILE_TYPE_PATTERNS) + 1) * (len(_DENSITY_BIN_EDGES) + 1)
# Pad each text with line feeds so context features do not leak between texts in a batch.
_PADDING = "\n" * 4


def _build_ascii_classes() -> np.ndarray:
    classes = np.zeros(129, np.uint8)
    chars_by_class = {
        _LOWER: string.ascii_lowercase,
        _UPPER: string.ascii_uppercase,
        _DIGIT: string.digits,
    }
    chars_by_class[_BEYOND_HEX] = set(string.ascii_letters) - set(string.hexdigits)
    for bit, characters in chars_by_class.items():
        classes[list(map(ord, characters))] |= bit
    return classes


_ASCII_CLASSES = _build_ascii_classes()


def _bucketize(values: np.ndarray, bin_edges: Sequence[int]) -> np.ndarray:
    return (
        np.searchsorted(bin_edges, np.arange(bin_edges[-1] + 1), "right")
        .astype(np.int32)
        .take(values, mode="clip")
    )


def _encode_run_shapes(
    class_masks: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Encode each run's character classes, binned length and binned class transition count as a shape id."""
    return (
        _bucketize(transitions, _TRANSITION_BIN_EDGES) * (len(_LENGTH_BIN_EDGES) + 1)
        + _bucketize(lengths, _LENGTH_BIN_EDGES)
    ) * _N_CHAR_CLASS_MASKS + class_masks


def _get_file_type(path: str | None) -> int:
    return next(
        (
            file_type
            for file_type, pattern in enumerate(_FILE_TYPE_PATTERNS)
            if pattern.search(path or "")
        ),
        len(_FILE_TYPE_PATTERNS),
    )


def feature_sizes(vocab_size: int) -> list[int]:
    """Return the cardinality of each feature row in :meth:`Tokens.features`."""
    return (
        [_N_SHAPES] * len(SHAPE_OFFSETS)
        + [vocab_size + 1] * (len(WORD_OFFSETS) + 2)
        + [_N_RUN_SHAPES, _N_FILE_FEATURES * _N_CHAR_CLASS_MASKS]
    )


class Tokens:
    """A tokenized batch, with each token's text index, start and end offsets, lowercase hash and is_line_feed flag."""

    def __init__(self, texts: Sequence[str], paths: Sequence[str | None]):
        code_points, text_offsets = to_code_points([text + _PADDING for text in texts])
        classes = _ASCII_CLASSES.take(code_points, mode="clip")
        is_whitespace = code_points <= ord(" ")
        non_ascii = np.flatnonzero(code_points > 127)
        classes[non_ascii] = np.strings.isalnum(code_points[non_ascii].view("U1")) * (
            _BEYOND_ASCII | _LOWER
        )
        is_whitespace[non_ascii] = np.strings.isspace(code_points[non_ascii].view("U1"))

        in_run = classes > 0
        is_line_feed = code_points == ord("\n")
        continues_run = in_run & np.roll(in_run, 1)
        starts = np.flatnonzero((~is_whitespace | is_line_feed) & ~continues_run)
        ends = (
            np.flatnonzero(
                (~is_whitespace | is_line_feed) & ~np.roll(continues_run, -1)
            )
            + 1
        )
        token_counts = np.diff(
            np.searchsorted(starts, text_offsets), append=len(starts)
        )
        self.texts = np.repeat(np.arange(len(texts)), token_counts)
        self.starts, self.ends = (
            starts - text_offsets[self.texts],
            ends - text_offsets[self.texts],
        )
        self.hashes = SubstringHashes(code_points | (classes & _UPPER) << 4)(
            starts, ends
        )

        self._mixes = np.bitwise_or.reduceat(classes, starts).astype(np.int32)
        char_types = classes & (_LOWER | _UPPER | _DIGIT)
        transitions = np.add.reduceat(
            continues_run & (char_types != np.roll(char_types, 1)),
            starts,
            dtype=np.int32,
        )
        first_chars = code_points[starts]
        self.is_line_feed = is_line_feed[starts]
        is_adjacent = ~is_whitespace[starts - 1] & ~self.is_line_feed
        self._is_sign = (self._mixes == 0) & ~self.is_line_feed
        symbol_shapes = _N_RUN_SHAPES + np.minimum(first_chars, 128).astype(np.int32)
        self._shapes = (
            2
            * np.where(
                self._mixes,
                _encode_run_shapes(self._mixes, ends - starts, transitions),
                symbol_shapes,
            )
            + is_adjacent
        )

        # A blob is a whitespace-delimited sequence of tokens, such as an entire key including its dashes.
        self._blob_starts = np.flatnonzero(~is_adjacent)
        self._blobs = np.cumsum(~is_adjacent) - 1
        blob_totals = (
            np.add.reduceat(values, self._blob_starts)
            for values in (ends - starts, transitions)
        )
        self._blob_shapes = _encode_run_shapes(
            np.bitwise_or.reduceat(self._mixes, self._blob_starts), *blob_totals
        )

        assignment_counts = np.bincount(
            self.texts[(first_chars == ord("=")) | (first_chars == ord(":"))],
            minlength=len(texts),
        )
        density_bins = np.searchsorted(
            _DENSITY_BIN_EDGES, assignment_counts / token_counts
        )
        self._files = (
            np.array([_get_file_type(path) for path in paths])
            * (len(_DENSITY_BIN_EDGES) + 1)
            + density_bins
        )

    def features(self, vocabulary: pd.Index) -> np.ndarray:
        """Build a matrix with one row per feature and one column per token. Features are the context shapes and word
        ids, the words preceding the token and its blob, the blob shape, and the file type and assignment density.
        """
        word_ids = (vocabulary.get_indexer(self.hashes) + 1).astype(np.int32)
        prev_word_ids = np.roll(
            word_ids[~self._is_sign][np.cumsum(~self._is_sign) - 1], 1
        )
        rows = [
            *(np.roll(self._shapes, -offset) for offset in SHAPE_OFFSETS),
            *(np.roll(word_ids, -offset) for offset in WORD_OFFSETS),
            prev_word_ids,
            prev_word_ids[self._blob_starts][self._blobs],
            self._blob_shapes[self._blobs],
            self._files[self.texts] * _N_CHAR_CLASS_MASKS + self._mixes,
        ]
        features = np.array(rows, np.int32)
        features += np.cumsum(
            [0, *feature_sizes(len(vocabulary))[:-1]], dtype=np.int32
        )[:, None]
        return features
