from random import Random

import numpy as np

from tests.llm.support import frame, reference_connected_components
from tickloom.llm.components import UnionFind, connected_components


def test_union_find_root_is_smallest_member_of_each_set():
    left, right = np.random.default_rng(1).integers(300, size=(2, 200))
    union_find = UnionFind(300)
    union_find.join(left[:90], right[:90])
    union_find.join(left[90:], right[90:])
    assert dict(enumerate(union_find.roots)) == reference_connected_components(
        range(300), zip(left, right)
    )


def test_connected_components_handles_shuffled_chain_hub_and_self_loops(spark):
    chain = Random(1).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 300)),
        (7, 7),
        (900, 900),
        (100, 500),
    ]
    result = connected_components(frame(spark, edges, "node bigint, neighbour bigint"))
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(result.collect()) == sorted(
        item for item in expected.items() if item[0] != item[1]
    )
