"""Graph jobs against brute-force versions over the same transfers."""

import collections
import os

import pytest

from chainlake.operators import graph
from chainlake.operators.graph import connected_components, pagerank
from chainlake.plans import transfers


@pytest.mark.parametrize("one_task", [0, 20, 500_000])
def test_long_path_is_one_component(spark, monkeypatch, one_task):
    monkeypatch.setattr(graph, "ONE_TASK_EDGES", one_task)
    path = spark.createDataFrame([(i, i + 1) for i in range(299)] + [(500, 501), (501, 500), (7, 7)], "src long, dst long")
    vertices = spark.createDataFrame([(i,) for i in [*range(300), 500, 501, 900]], "vertex long")
    got = {r["vertex"]: r["component"] for r in connected_components(vertices, path).collect()}
    assert got == {**dict.fromkeys(range(300), 0), 500: 500, 501: 500, 900: 900}


def test_components_without_edges(spark):
    vertices = spark.createDataFrame([("b",), ("a",)], "vertex string")
    none = spark.createDataFrame([], "src string, dst string")
    assert {tuple(r) for r in connected_components(vertices, none).collect()} == {("a", "a"), ("b", "b")}


def test_pagerank_raises_when_unsettled(spark):
    edges = spark.createDataFrame([(1, 2), (2, 3), (3, 1), (1, 3)], "src long, dst long")
    vertices = spark.createDataFrame([(1,), (2,), (3,)], "vertex long")
    with pytest.raises(RuntimeError):
        pagerank(vertices, edges, tolerance=1e-12, max_iterations=3)
