"""Byte-level BPE encoding and decoding from a ``tokenizer.json`` file.

A word's bytes form a doubly linked list, and a priority queue holds the rank of every mergeable adjacent pair. Entries
made stale by a merge are skipped when popped, so encoding a word of n bytes takes O(n log n) even for very long
words. Each text is processed independently, with no shuffle.
"""

import json
import re
import struct
from collections.abc import Iterable, Sequence
from heapq import heapify, heappop, heappush
from itertools import pairwise
from string import punctuation
from unicodedata import category

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession

from tickloom.llm.batches import cache_per_worker, chunked_arrow_udf

# The standard pre-tokenization pattern that byte-level tokenizers use to split text into words.
_WORD_PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Letters, then numbers, added in Unicode 15.1 and 16. Python's Unicode database may not include them yet.
_RECENT_UNICODE_PATTERN = re.compile(
    "[\u1c89-\u1c8a\ua7cb-\ua7cd\ua7da-\ua7dc\U000105c0-\U000105f3\U00010d4a-\U00010d65\U00010d6f-\U00010d85"
    "\U00010ec2-\U00010ec4\U00011380-\U00011389\U0001138b\U0001138e\U00011390-\U000113b5\U000113b7\U000113d1"
    "\U000113d3\U00011bc0-\U00011be0\U00013460-\U000143fa\U00016100-\U0001611d\U00016d40-\U00016d6c\U00018cff"
    "\U0001e5d0-\U0001e5ed\U0001e5f0\U0002ebf0-\U0002ee5d"
    "\U00010d40-\U00010d49\U000116d0-\U000116e3\U00011bf0-\U00011bf9\U00016130-\U00016139\U00016d70-\U00016d79"
    "\U0001ccf0-\U0001ccf9\U0001e5f1-\U0001e5fa]"
)

# A word never continues from a letter into ASCII punctuation or past the start of whitespace. A much cheaper pattern
# splits the text at those boundaries into chunks, nearly all of which are single words.
_WHITESPACE_CHARS = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_CHUNK_PATTERN = re.compile(
    rf"[{_WHITESPACE_CHARS}]*+(?:[^\W_]++(?![^{_WHITESPACE_CHARS}{re.escape(punctuation)}])|[^{_WHITESPACE_CHARS}]++)|[{_WHITESPACE_CHARS}]++"
)
_MAX_CACHED_CHUNKS = 650_000
_MAX_CACHED_CHUNK_LENGTH = 32
_TOMBSTONE = -1


def split_words(text: str) -> list[str]:
    """Split text into words using Unicode 16 letter and number classes, matching the ``tokenizers`` library.

    Characters assigned in later versions count as symbols, so token ids stay stable when ``regex`` is upgraded.
    """
    if text.lstrip().isprintable():
        return _WORD_PATTERN.findall(text)
    unassigned = {
        ord(char): "?"
        for char in set(text)
        if category(char) == "Cn" and not _RECENT_UNICODE_PATTERN.match(char)
    }
    return [
        text[match.start() : match.end()]
        for match in _WORD_PATTERN.finditer(text.translate(unassigned))
    ]


def merge(
    symbols: Iterable[int], ranks: Sequence[dict[int, int]], merged_ids: Sequence[int]
) -> list[int]:
    """Apply BPE merges to adjacent symbols, lowest rank first, breaking ties from left to right.

    ``ranks[a][b]`` is the rank r of the pair (a, b), which merges into ``merged_ids[r]``. The last entry of ``ranks``
    must be empty.
    """
    # A single sentinel makes the list circular, so every symbol has two neighbours.
    symbols = [*symbols, _TOMBSTONE]
    prev_indices = list(range(-1, len(symbols)))
    next_indices = list(range(1, len(symbols)))
    queue = [
        (ranks[a][b], left)
        for left, (a, b) in enumerate(pairwise(symbols))
        if b in ranks[a]
    ]
    heapify(queue)
    while queue:
        rank, left = heappop(queue)
        right = next_indices[left]
        if ranks[symbols[left]].get(symbols[right]) != rank:
            continue
        merged_id = merged_ids[rank]
        prev_index = prev_indices[left]
        next_index = next_indices[right]
        symbols[left], symbols[right] = merged_id, _TOMBSTONE
        next_indices[left], prev_indices[next_index] = next_index, left
        if (rank := ranks[symbols[prev_index]].get(merged_id)) is not None:
            heappush(queue, (rank, prev_index))
        if (rank := ranks[merged_id].get(symbols[next_index])) is not None:
            heappush(queue, (rank, left))
    return [symbol for symbol in symbols if symbol != _TOMBSTONE]


def _build_byte_alphabet() -> dict[str, int]:
    """Map vocabulary characters to bytes. Printable bytes represent themselves; the rest count up from U+0100."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    non_printable = sorted(set(range(256)).difference(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(256 + i): byte for i, byte in enumerate(non_printable)
    }


def _check_supported(definition: dict) -> None:
    model = definition["model"]
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    unsupported = [
        model.get("type") != "BPE"
        or not _build_byte_alphabet().keys() <= model["vocab"].keys(),
        definition.get("normalizer"),
        pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token.get(flag)
            for token in definition["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if any(unsupported):
        raise ValueError(
            "Only plain byte-level BPE is supported: no normalizer, prefix space, word marks or dropout."
        )


class BpeCodec(dict):
    """Executor-side BPE vocabulary and merges. The dict itself caches packed token ids by text chunk."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        vocab = config["model"]["vocab"]
        alphabet = _build_byte_alphabet()
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in config["model"]["merges"]
        ]
        self._ranks: list[dict[int, int]] = [{} for _ in range(max(vocab.values()) + 2)]
        for rank, (left, right) in enumerate(pairs):
            self._ranks[vocab[left]][vocab[right]] = rank
        self._products = [vocab[left + right] for left, right in pairs]
        self._byte_ids = {byte: vocab[char] for char, byte in alphabet.items()}

        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = map(re.escape, sorted(self._added, key=len, reverse=True))
        self._around_added = re.compile(f"({'|'.join(longest_first) or '(?!)'})").split

        bytes_by_id = {
            token_id: bytes(map(alphabet.get, token))
            for token, token_id in vocab.items()
            if token not in self._added
        }
        bytes_by_id |= {
            token_id: token.encode() for token, token_id in self._added.items()
        }
        self._strings = pa.array(
            [bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 2)]
        )

    def __missing__(self, chunk: str) -> bytes:
        if chunk.removeprefix(" ").isalpha() or len(words := split_words(chunk)) == 1:
            ids = merge(
                map(self._byte_ids.get, chunk.encode()), self._ranks, self._products
            )
            packed = struct.pack(f"<{len(ids)}I", *ids)
        else:
            packed = b"".join(map(self.__getitem__, words))
        if len(self) >= _MAX_CACHED_CHUNKS:
            # Common words are cached early, so evict the newest quarter of the entries.
            for _ in range(_MAX_CACHED_CHUNKS // 4):
                self.popitem()
        if len(chunk) <= _MAX_CACHED_CHUNK_LENGTH:
            self[chunk] = packed
        return packed

    def pack(self, text: str) -> bytes:
        """Encode the text and pack its token ids as little-endian unsigned 32-bit integers."""
        parts = self._around_added(text)
        parts[::2] = [
            b"".join(map(self.__getitem__, _CHUNK_PATTERN.findall(part)))
            for part in parts[::2]
        ]
        parts[1::2] = [struct.pack("<I", self._added[token]) for token in parts[1::2]]
        return b"".join(parts)

    def encode(self, texts: pa.Array) -> tuple[pa.ListArray, pa.BinaryArray]:
        """Return each text's token ids, both as a list and as packed bytes."""
        packed = [self.pack(text or "") for text in texts.to_pylist()]
        offsets = np.cumsum([0, *map(len, packed)]) // 4
        return pa.ListArray.from_arrays(
            offsets, np.frombuffer(b"".join(packed), "<i4")
        ), pa.array(packed, pa.binary())

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = pc.list_flatten(id_lists).fill_null(_TOMBSTONE).to_numpy()
        empty_token_id = len(self._strings) - 1
        token_bytes = self._strings.take(
            np.where((ids >= 0) & (ids < empty_token_id), ids, empty_token_id)
        )
        offsets = np.cumsum(
            [0, *pc.list_value_length(id_lists).fill_null(0).to_numpy()]
        )
        joined = pc.binary_join(pa.ListArray.from_arrays(offsets, token_bytes), b"")
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )


class Tokenizer:
    """Column functions for the tokenizer file at ``path``, which is read once and broadcast.

    Null text is treated as empty and produces no token ids. A special token's string in the input is encoded as that
    token.
    """

    def __init__(self, spark: SparkSession, path: str):
        with open(path, encoding="utf-8") as file:
            definition = file.read()
        _check_supported(json.loads(definition))
        self._codec = cache_per_worker(spark, BpeCodec, definition)

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as an array of token ids."""
        return chunked_arrow_udf(
            lambda texts: self._codec().encode(texts)[0], "array<int>"
        )(text)

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text, skipping null and unknown ids and replacing invalid UTF-8 with U+FFFD."""
        return chunked_arrow_udf(
            lambda id_lists: self._codec().decode(id_lists), "string"
        )(ids)

    def round_trip(self, text: Column | str, packed: bool = False) -> Column:
        """Encode and decode in a single pass, returning a struct of the token ``ids`` and the ``decoded`` text.

        If ``packed`` is set, the ids are little-endian unsigned 32-bit integers, the format that trainers memory-map.
        """

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            id_lists, packed_ids = self._codec().encode(texts)
            fields = [
                packed_ids if packed else id_lists,
                self._codec().decode(id_lists),
            ]
            return pa.StructArray.from_arrays(fields, ["ids", "decoded"])

        return chunked_arrow_udf(
            encode_and_decode,
            f"struct<ids: {'binary' if packed else 'array<int>'}, decoded: string>",
        )(text)
