"""Tests for WARC reading and writing, using synthetic pages and deliberately corrupted archives."""

import gzip
import io
from random import Random

import pytest

from tests.llm.support import frame, generate_text, with_clashes
from tests.support import assert_rows_equal
from tickloom.llm.warc import index_archives, read_warc, write_warc
from tickloom.llm.warc_format import (
    Gap,
    Record,
    digest,
    serialize_record,
    recover_records,
)

PAGES_SCHEMA = "page_id bigint, url string, html string"
BLOCKS = [generate_text(Random(seed), 30).encode() for seed in range(4)]


def archive(level: int | None, blocks=BLOCKS) -> list[bytes]:
    headers = (
        {"WARC-Type": "resource", "WARC-Record-ID": f"<urn:{i}>"}
        for i in range(len(blocks))
    )
    return [
        serialize_record(header, block, level) for header, block in zip(headers, blocks)
    ]


def read(data: bytes, limit: int = 1 << 20) -> tuple[list[bytes], list[Gap]]:
    entries = list(recover_records(io.BufferedReader(io.BytesIO(data)), limit))
    return [entry.block for entry in entries if isinstance(entry, Record)], [
        entry for entry in entries if isinstance(entry, Gap)
    ]


@pytest.mark.parametrize("level", [None, 6])
def test_truncated_record_does_not_affect_other_records(level):
    first, second, *rest = archive(level)
    for length in range(1, len(second)):
        blocks, gaps = read(b"".join([first, second[:length], *rest]))
        assert blocks == [BLOCKS[0], *BLOCKS[2:]]
        assert [gap[:2] for gap in gaps] == [(len(first), len(first) + length)]


@pytest.mark.parametrize("level", [None, 0, 6])
def test_corrupt_byte_never_yields_wrong_block_or_drops_adjacent_records(level):
    first, second, *rest = archive(level)
    for offset in range(len(second)):
        blocks, gaps = read(
            b"".join(
                [
                    first,
                    second[:offset],
                    bytes([second[offset] ^ 0x41]),
                    second[offset + 1 :],
                    *rest,
                ]
            )
        )
        assert blocks == BLOCKS or blocks == [BLOCKS[0], *BLOCKS[2:]] and len(gaps) == 1


def test_junk_with_false_markers_and_truncated_tail_each_produce_one_gap():
    junk = Random(1).randbytes(200_000) + b"\x1f\x8b\x08 WARC/1.0\r\nnot a header"
    plain, compressed = archive(None), archive(6)
    data = junk + compressed[0] + plain[1] + compressed[2][:-3]
    tail_gap = Gap(
        len(junk + compressed[0] + plain[1]), len(data), "broken gzip member"
    )
    assert read(data) == (BLOCKS[:2], [Gap(0, len(junk), "no version line"), tail_gap])


def test_target_uri_suffix_is_not_mistaken_for_version_line():
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": "<urn:1>",
        "WARC-Target-URI": "http://example.com/WARC/1.1",
    }
    assert read(serialize_record(headers, b"block", None)) == ([b"block"], [])


def test_recovers_valid_records_from_gzip_member_with_corrupt_record():
    records = archive(None)
    records[1] = records[1].replace(BLOCKS[1], BLOCKS[1].upper())
    member = gzip.compress(b"".join(records))
    assert read(member) == (
        [BLOCKS[0], *BLOCKS[2:]],
        [Gap(0, len(member), "wrong digest")],
    )


def test_nested_archive_is_not_parsed_and_oversized_record_is_reported():
    nested = b"".join(archive(None))
    assert read(b"".join(archive(None, [nested]))) == ([nested], [])
    blocks, gaps = read(b"".join(archive(6, [b"x" * 5_000, b"small"])), limit=1_000)
    assert (blocks, [gap.reason for gap in gaps]) == ([b"small"], ["record too large"])


@pytest.mark.parametrize("level", [None, 3])
def test_edge_case_pages_round_trip_with_revisits_resolved(spark, tmp_path, level):
    large_html = "é" * 3_000_000
    url = "http://example.com/a b\r\nWARC-Type: forged"
    rows = [
        (5, url, "<p>"),
        (2, None, "<p>"),
        (2, None, "<p>"),
        (None, "u", "<p>"),
        (3, "u", None),
    ]
    pages = with_clashes(
        frame(spark, [*rows, (4, "u", ""), (6, "u", large_html)], PAGES_SCHEMA)
    )
    output_dir = str(tmp_path / "new folder")
    assert (
        write_warc(pages, output_dir, min_revisit_bytes=1, gzip_level=level)
        == pages.count()
    )
    entries = read_warc(spark, output_dir)
    index = index_archives(entries)
    short_payload = (3, digest(b"<p>"))
    empty_response = (0, digest(b""), "response", None)
    expected = [
        ("5", *short_payload, "revisit", "2"),
        (None, *short_payload, "revisit", "2"),
        ("3", *empty_response),
        ("4", *empty_response),
    ]
    expected += [("2", *short_payload, "response", None)] * 2 + [
        ("6", 6_000_000, digest(large_html.encode()), "response", None)
    ]
    actual = index.records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
    assert_rows_equal(actual, expected)
    assert (
        entries.filter("headers['page-id'] = '6'").first().payload.decode()
        == large_html
    )
    assert index.gaps.count() == 0


def test_corrupt_response_is_reported_and_leaves_its_revisit_unresolved(
    spark, tmp_path
):
    pages = frame(
        spark, [(1, "u", "same"), (2, "u", "same"), (3, "u", "other")], PAGES_SCHEMA
    ).coalesce(1)
    write_warc(pages, str(tmp_path / "warc"), gzip_level=None)
    (file,) = (tmp_path / "warc").iterdir()
    file.write_bytes(file.read_bytes().replace(b"same", b"lame"))
    index = index_archives(read_warc(spark, str(file)))
    assert_rows_equal(
        index.records.select("page_id", "payload_bytes", "refers_to"),
        [("2", None, None), ("3", 5, None)],
    )
    assert_rows_equal(
        index.gaps.drop("file"),
        [(0, file.read_bytes().index(b"WARC/1.1", 1), "wrong digest")],
    )


def test_empty_input_writes_no_records_and_existing_output_is_rejected(spark, tmp_path):
    output_dir = str(tmp_path / "warc")
    assert write_warc(frame(spark, [], PAGES_SCHEMA), output_dir) == 0
    assert index_archives(read_warc(spark, output_dir)).records.count() == 0
    with pytest.raises(FileExistsError):
        write_warc(frame(spark, [], PAGES_SCHEMA), output_dir)
