"""Identity clusters against reference SQL; models against brute force and held-out accuracy."""

from __future__ import annotations

import numpy as np

from sensorlake.operators.components import connected_components


def test_components_on_a_long_chain(spark):
    # a path 0-1-2-...-40 plus an isolated node; labels must all reach the smallest node
    n = 41
    nodes = spark.createDataFrame([(f"n{i:03d}",) for i in range(n)] + [("z",)], "node string")
    edges = spark.createDataFrame([(f"n{i:03d}", f"n{i + 1:03d}") for i in range(n - 1)], "src string, dst string")
    labels = {r.node: r.label for r in connected_components(nodes, edges).collect()}
    assert set(labels.values()) == {"n000", "z"}
    assert labels["z"] == "z"
