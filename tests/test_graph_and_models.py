import math

import numpy as np
import pytest

from postwave.operators.mentions import _partitioned, pagerank, spread


def test_pagerank_equals_dense_solve(spark):
    # A small made-up graph with a cycle, a dangling node and a source.
    edges = [("a", "b"), ("b", "c"), ("c", "a"), ("a", "d"), ("e", "a"), ("e", "d"), ("c", "b")]
    nodes = sorted({n for e in edges for n in e})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    out = np.zeros(n)
    for a, _b in edges:
        out[idx[a]] += 1
    m = np.zeros((n, n))
    for a, b in edges:
        m[idx[b], idx[a]] += 1 / out[idx[a]]
    dangling = (out == 0).astype(float)
    system = np.eye(n) - 0.85 * m - 0.85 * np.outer(np.ones(n), dangling) / n
    expected = np.linalg.solve(system, np.full(n, 0.15 / n))
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: r.score for r in pagerank(spark, df).collect()}
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-12)
    for node in nodes:
        assert got[node] == pytest.approx(expected[idx[node]], rel=1e-9)


def test_pagerank_steps_do_not_move_the_edges(spark):
    edges = _partitioned(spark.createDataFrame([("a", "b", 0.5), ("b", "a", 0.5)], "src string, dst string, _w double"), "src")
    nodes = _partitioned(spark.createDataFrame([("a",), ("b",)], "node string"), "node")
    # Without broadcasts, as at scale.
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        y = spread(edges, nodes, spread(edges, nodes, nodes.selectExpr("node", "1D as y")))
        assert {r.node: r.y for r in y.collect()} == {"a": 1.75, "b": 1.75}
        plan = y._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    moved = {line.split("hashpartitioning(")[1].split("#")[0] for line in plan.split("\n+- == Initial Plan")[0].splitlines() if "ENSURE_REQUIREMENTS" in line}
    assert moved == {"dst"}
