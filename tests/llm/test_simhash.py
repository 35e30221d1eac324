import re
from itertools import combinations
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.support import (
    frame,
    reference_connected_components,
    get_physical_plan,
    generate_text,
    with_clashes,
)
from tests.support import assert_rows_equal
from tickloom.llm.simhash import (
    find_pairs_within_radius,
    drop_near_duplicates,
    cluster_by_simhash,
)
from tickloom.session import using_settings


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(
        "[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 9, 40])
def test_bit_plane_search_matches_brute_force_hamming_distance(radius):
    rng = Random(radius)
    base_fingerprint = rng.getrandbits(64)
    bit_flips = (rng.sample(range(64), rng.randint(0, radius + 2)) for _ in range(333))
    fingerprints = [
        base_fingerprint ^ sum(1 << bit for bit in bits) for bits in bit_flips
    ]
    buckets = sorted(rng.choice([0, 0, 0, 1, rng.randint(2, 40)]) for _ in fingerprints)
    result = find_pairs_within_radius(
        np.array(fingerprints, np.uint64), np.array(buckets), radius
    )
    pairs = combinations(range(len(fingerprints)), 2)
    expected = [
        (a, b)
        for a, b in pairs
        if buckets[a] == buckets[b]
        and (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    ]
    assert (
        sorted(pair for left, right in result for pair in zip(left, right))
        == expected
        != []
    )


def test_clusters_match_brute_force_when_skewed_group_exceeds_cell_size(spark):
    rng = Random(1)
    base_text = generate_text(rng, 400)
    texts = [
        f"{base_text} {generate_text(rng, rng.randint(1, 6))}" for _ in range(120)
    ] + [base_text] * 30
    texts += [generate_text(rng, rng.randint(1, 30)) for _ in range(80)]
    texts += [
        None,
        "",
        " \x0b",
        "ONE Two",
        "one\ttwo",
        "É\xa0é",
        "é é",
        generate_text(rng, 60_000),
    ]
    rng.shuffle(texts)
    fingerprints = list(map(plain_fingerprint, texts))
    edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    clusters = cluster_by_simhash(
        frame(spark, [(doc_id, text, None) for doc_id, text in enumerate(texts)]),
        cell_rows=10,
    )
    expected = [
        (doc_id, fingerprints[doc_id], root)
        for doc_id, root in reference_connected_components(
            range(len(texts)), edges
        ).items()
    ]
    assert_rows_equal(
        [
            (row.doc_id, row.fingerprint % 2**64, row.component_id)
            for row in clusters.collect()
        ],
        expected,
    )


def test_handles_null_and_duplicate_ids(spark):
    rows = [
        (2, "a b c", "x"),
        (2, "a b c", "w"),
        (None, "A B C", "x"),
        (None, "alone", None),
        (3, None, "x"),
    ]
    docs = with_clashes(frame(spark, [*rows, (4, "", "x"), (3, "other", "x")]))
    clusters = cluster_by_simhash(docs).drop("fingerprint")
    assert_rows_equal(
        clusters, [(2, 2), (2, 2), (None, 2), (None, None), (3, 3), (4, 3), (3, 3)]
    )
    assert_rows_equal(
        drop_near_duplicates(docs),
        with_clashes(frame(spark, [rows[1], rows[3], rows[4], (3, "other", "x")])),
    )


def test_deduplication_shuffles_texts_once(spark):
    with using_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_physical_plan(
            drop_near_duplicates(frame(spark, [(1, "a", None), (2, "b", None)]))
        )
    assert plan[: plan.index("Scan")].count("Exchange") == 1


def test_empty_input_returns_no_clusters(spark):
    assert cluster_by_simhash(frame(spark, [])).count() == 0
