"""Links between vectors against a comparison of all pairs."""

import numpy as np
from pyspark.sql import functions as F

from seriescast.llm import vector_links as V


def test_links_and_classes_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(V, "MEETING_ROWS", 32)  # so that the large class is split
    rng = np.random.default_rng(8)
    base = rng.normal(size=(400, 16))
    rows = [*base, *(base[:60] + rng.normal(size=(60, 16)) * 0.1), *(base[0] + rng.normal(size=(300, 16)) * 0.1), *base[5:9]]
    table = [(k, [float(x) for x in v], k % 2 if k < 460 else 0) for k, v in enumerate(rows)]
    odd = [(2000, None, 1), (2001, [0.0] * 16, 1), (2002, [None] + [1.0] * 15, 1), (2003, [float("nan")] * 16, 1),
           (2004, [float("inf")] * 16, 1), (2005, table[0][1], None), (2006, [1.0, 0.0], 1), (2007, [], 1), (None, table[0][1], 0)]
    vectors = spark.createDataFrame(table + odd + [table[3]], "vec_id long, embedding array<double>, label int")
    got = {r["id"]: (r["n_links"], r["component_id"]) for r in V.vector_links(vectors).collect()}
    unit = np.array(rows) / np.linalg.norm(rows, axis=1)[:, None]
    label = np.array([r[2] for r in table])
    link = (unit @ unit.T >= V.MIN_COSINE) & (label[:, None] == label)
    near = link.copy()
    while not np.array_equal(near, wider := (near.astype(int) @ near) > 0):
        near = wider
    again = link[3].astype(int)  # row 3 comes twice
    for k in range(len(rows)):
        assert got[k] == (link[k].sum() - 1 + again[k], near[k].argmax()), k
    assert all(got[k] == (0, k) for k in range(2000, 2008)) and got[None] == (0, None)
    assert V.vector_links(vectors.limit(0)).count() == 0


def test_families_whose_lists_are_full_of_their_own_still_join(spark):
    rng = np.random.default_rng(9)
    axes = np.linalg.qr(rng.normal(size=(130, 130)))[0]
    rows = [0.95**0.5 * axes[0] + 0.2 * axes[1 + k % 2] + 0.1 * axes[3 + k] for k in range(120)]  # cosines 0.99 and 0.95
    vectors = spark.createDataFrame([(k, v.tolist(), 1) for k, v in enumerate(rows)], "vec_id long, embedding array<double>, label int")
    assert {(r["n_links"], r["component_id"]) for r in V.vector_links(vectors).collect()} == {(119, 0)}


def split_pairs(spark):
    """One class of 600 vectors, and 20 linked pairs whose vectors are in classes of their own."""
    axes = np.eye(24)
    rows = [(k, 1, axes[0] + 1e-3 * axes[1] * k / 600, 0) for k in range(600)]
    rows += [(600 + k, 1, axes[2 + k // 2] + 0.1 * axes[1] * (k % 2), 600 + k) for k in range(40)]
    return spark.createDataFrame([(n, label, (v / np.linalg.norm(v)).tolist(), 1, c) for n, label, v, c in rows],
                                 "node long, label long, vector array<double>, copies long, component long")


def test_audit_sees_small_groups_beside_a_large_one(spark):
    classed = split_pairs(spark)
    assert V.audit(classed) == 0
    assert V.audit(classed.withColumn("component", F.expr("if(node < 600, 0, node - node % 2)"))) == 1


def test_all_vectors_are_compared_when_audits_keep_failing(spark, monkeypatch):
    monkeypatch.setattr(V, "MEETING_ROWS", 32)  # so that the label is split
    monkeypatch.setattr(V, "audit", lambda classed: 0.0)
    monkeypatch.setattr(V, "refine", lambda nodes, graph, seed: (None, nodes.limit(0).selectExpr("node a", "node b")))
    vectors = split_pairs(spark).selectExpr("node vec_id", "vector embedding", "label")
    got = {r["id"]: (r["n_links"], r["component_id"]) for r in V.vector_links(vectors).collect()}
    assert got == {k: (599, 0) if k < 600 else (1, k - k % 2) for k in range(640)}
