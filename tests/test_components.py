"""Connected components on shapes that are hard for label propagation."""

import random

from reviewlake.operators.components import connected_components


def test_long_chain_in_shuffled_order_is_one_component(spark):
    names = [f"n{i:04d}" for i in range(1000)]
    random.Random(4).shuffle(names)
    edges = spark.createDataFrame(list(zip(names, names[1:], strict=False)), "a string, b string")
    found = {(r.node, r.component) for r in connected_components(edges).collect()}
    assert found == {(n, "n0000") for n in names}


def test_loops_repeats_and_nulls(spark):
    edges = spark.createDataFrame([(1, 1), (5, 3), (3, 5), (7, 5), (8, None), (None, 9)], "a long, b long")
    assert sorted(map(tuple, connected_components(edges).collect())) == [(1, 1), (3, 3), (5, 3), (7, 3)]
    assert connected_components(edges.limit(0)).count() == 0
