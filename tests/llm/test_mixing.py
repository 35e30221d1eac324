from random import Random

import numpy as np
import pytest

from tests.llm.support import frame, with_clashes
from tests.support import assert_rows_equal
from tickloom.llm.mixing import (
    MixConfig,
    weights_by_source,
    round_robin_weights,
    mix,
    pivotal_sample,
    plan_mix,
)


def test_pivotal_sample_preserves_weighted_sum_and_expected_values():
    rng = np.random.default_rng(1)
    fractions = [0.1, 0.5, 0.9, 0.3, 0.75]
    weights = [7, 1, 3, 20, 4]
    outcomes = np.array(
        [
            pivotal_sample(fractions, weights, draws)
            for draws in rng.random((20_000, 5)).tolist()
        ]
    )
    assert np.allclose(outcomes @ weights, np.dot(fractions, weights))
    assert ((outcomes > 0) & (outcomes < 1)).sum(axis=1).max() == 1
    assert outcomes.mean(axis=0) == pytest.approx(fractions, abs=0.012)


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    sizes = {"B": 10, "a": 200, "é": 120, None: 270}
    docs = frame(
        spark,
        [
            (doc_id, "w " * size, source)
            for doc_id, (source, size) in enumerate(sizes.items())
        ],
    )
    plan = plan_mix(docs, MixConfig(round_robin_weights([3, 1, 2]), volume=1.5))
    # Of the 900-word budget, "B" is capped at 20 and then "é" at 240. The remaining 640 are split 1:3.
    assert_rows_equal(
        plan.select("source", "target"),
        [("B", 20.0), ("a", 160.0), ("é", 240.0), (None, 480.0)],
    )


def test_deep_sampling_tree_meets_targets_regardless_of_partitioning(spark):
    rng = Random(2)
    rows = [
        (doc_id, "w " * rng.randint(1, 40), rng.choice("aaabc"))
        for doc_id in range(900)
    ]
    config = MixConfig(
        weights_by_source({"a": 1, "b": 1}, others=0.3), volume=0.7, fan_in=9
    )
    plan = plan_mix(frame(spark, rows), config).toPandas().eval("taken = size * copies")
    for _, source_plan in plan.groupby("source"):
        epochs = source_plan.target.iloc[0] / source_plan.source_size.iloc[0]
        assert abs(source_plan.taken.sum() - source_plan.target.iloc[0]) <= 20
        assert set(source_plan.copies) == {int(epochs), int(epochs) + 1}
    repartitioned_plan = plan_mix(frame(spark, rows[::-1]).repartition(5), config)
    assert dict(repartitioned_plan.select("doc_id", "copies").collect()) == dict(
        zip(plan.doc_id, plan.copies)
    )


def test_edge_case_rows_have_expected_sizes_and_copy_counts(spark):
    rows = [
        (1, None, "a"),
        (2, " \t\n", "a"),
        (None, "x\xa0y\x0bz", "a"),
        (4, "w " * 300_000, "a"),
        (5, "w", "b"),
    ]
    docs = with_clashes(
        frame(spark, [*rows, (6, "same", "a"), (6, "same", "a"), (7, "", None)])
    )
    config = MixConfig(weights_by_source({"a": 1}), volume=5)
    expected = [
        (1, 0, 0),
        (2, 0, 0),
        (None, 2, 2),
        (4, 300_000, 2),
        (5, 1, 0),
        (6, 1, 2),
        (6, 1, 2),
        (7, 0, 0),
    ]
    assert_rows_equal(
        plan_mix(docs, config).select("doc_id", "size", "copies"), expected
    )
    sampled_df = docs.where("doc_id IS NULL OR doc_id IN (4, 6)")
    assert_rows_equal(mix(docs, config), sampled_df.union(sampled_df))


def test_empty_input_returns_empty_plan(spark):
    assert plan_mix(frame(spark, []), MixConfig(round_robin_weights([1]))).count() == 0
