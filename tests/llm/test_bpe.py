import os
from pathlib import Path

import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import frame, with_clashes
from tickloom.llm.bpe import BpeCodec, Tokenizer, merge, split_words
from tickloom.llm.recipe import VOCABULARY_FILE

EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "\x1c",
    "\x85",
    "'s",
    "'",
    "a",
    "the",
    "É",
    "7",
    "½",
    ".",
    "_",
    "😀",
]
EDGE_CASE_FRAGMENTS += ["<|endoftext|>"]


@pytest.fixture(scope="module")
def path() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


@pytest.fixture(scope="module")
def library(path):
    return tokenizers.Tokenizer.from_file(str(path))


@pytest.fixture(scope="module")
def codec(path):
    return BpeCodec(path.read_text(encoding="utf-8"))


def test_merges_lowest_rank_first_and_skips_stale_entries():
    pair_ranks = {2: {3: 0}, 1: {2: 1, 1: 2}, 11: {11: 3}}
    merged_ids = [23, 12, 11, 1111]
    ranks = [pair_ranks.get(token_id, {}) for token_id in range(2_000)]
    assert merge([1, 2, 3], ranks, merged_ids) == [1, 23]
    assert merge([1] * 7, ranks, merged_ids) == [1111, 11, 1]
    assert merge([], ranks, merged_ids) == []


@settings(max_examples=1_500)
@given(
    st.lists(
        st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=5), max_size=12
    ).map("".join)
)
def test_encode_matches_tokenizers_library(codec, library, text):
    ids, _ = codec.encode(pa.array([text]))
    assert ids.to_pylist() == [library.encode(text, add_special_tokens=False).ids]
    assert codec.decode(ids).to_pylist() == [text]


def test_pre_tokenization_matches_tokenizers_library_across_code_points(library):
    characters = map(chr, (*range(0xD800), *range(0xE000, 0x34000)))
    texts = [f"a{character}1{character}'s" for character in characters]
    expected = library.pre_tokenizer.pre_tokenize_str("\n".join(texts))
    assert list(map(len, split_words("\n".join(texts)))) == [
        end - start for _, (start, end) in expected
    ]


@pytest.mark.parametrize("letter", ["\u1c89", "\u088f", "\U000323b0"])
def test_encode_matches_tokenizers_library_for_unicode_16_and_17_letters(
    codec, library, letter
):
    text = f"it {letter}'s {letter}"
    assert codec.encode(pa.array([text]))[0].to_pylist() == [library.encode(text).ids]


@settings(max_examples=300)
@given(st.lists(st.integers(0, 300) | st.integers(0, 50_300), max_size=10))
def test_decode_matches_tokenizers_library(codec, library, ids):
    decoded = codec.decode(pa.array([ids], pa.list_(pa.int32())))
    assert decoded.to_pylist() == [library.decode(ids, skip_special_tokens=False)]


def test_round_trips_null_duplicate_and_long_texts(spark, path, library):
    tokenizer = Tokenizer(spark, str(path))
    texts = [None, "", "twice", "twice", "ab" * 100_000, "a word " * 100_000]
    docs = with_clashes(frame(spark, [(None, text, None) for text in texts]))
    encoded_df = docs.select("text", tokenizer.encode("text").alias("ids"))
    rows = encoded_df.withColumn("decoded", tokenizer.decode("ids")).collect()
    assert [row.decoded for row in rows] == [text or "" for text in texts]
    assert all(row.ids == library.encode(row.decoded).ids for row in rows)
    ids_df = frame(spark, [(None,), ([None, -5, 64],)], "ids array<int>")
    assert [text for (text,) in ids_df.select(tokenizer.decode("ids")).collect()] == [
        "",
        "a",
    ]
    assert frame(spark, []).select(tokenizer.encode("text")).collect() == []


def test_rejects_non_byte_level_tokenizer(spark, path):
    with pytest.raises(ValueError, match="byte-level"):
        Tokenizer(spark, str(path.with_name("word_bpe_49k.json")))
