import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkmine.operators.components import connected_components, join_minimums
from sparkmine.plans import links as L
from sparkmine.session import materialize
from tests.helpers import assert_matches_sql

LINK_CASES = [
    ("link_out_adjacency", L.LINK_OUT_ADJACENCY_SQL),
    ("link_in_adjacency", L.LINK_IN_ADJACENCY_SQL),
    ("pagerank_first_contributions", L.PAGERANK_FIRST_CONTRIBUTIONS_SQL),
    ("pagerank_scores", L.PAGERANK_SCORES_SQL),
    ("pagerank_top_nodes", L.PAGERANK_TOP_NODES_SQL),
    ("hits_scores", L.HITS_SCORES_SQL),
]


@pytest.mark.parametrize("name,sql", LINK_CASES)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_link_reports_match_sql(spark, data_root, folder, name, sql):
    d = os.path.join(data_root, folder)
    assert_matches_sql(getattr(L, name)(spark, d), d, sql, rel=1e-9, abs_=1e-12)


def _edges(spark, pairs):
    return spark.createDataFrame(pairs, "src bigint, dst bigint").distinct()


EXAMPLE = [(1, 2), (1, 2), (1, 3), (2, 3), (3, 1), (3, 5), (4, 3)]


def test_pagerank_job_takes_text_ids(spark, scratch):
    path = os.path.join(scratch, "edges.txt")
    with open(path, "w") as f:
        f.write("http://a.example http://b.example\nhttp://b.example http://a.example\n")
    L.run_pagerank(spark, path, 1, os.path.join(scratch, "out"))
    lines = sorted(r[0] for r in spark.read.text(os.path.join(scratch, "out")).collect())
    assert lines == ["http://a.example has rank: 1.0.", "http://b.example has rank: 1.0."]


def _limit_pagerank(pairs, rounds=3000):
    out = {}
    for s, d in set(pairs):
        out.setdefault(s, set()).add(d)
    ranks = {s: 1.0 for s in out}
    for _ in range(rounds):
        recv = {}
        for s, r in ranks.items():
            for d in out.get(s, ()):
                recv[d] = recv.get(d, 0.0) + r / len(out[s])
        ranks = {d: 0.15 + 0.85 * v for d, v in recv.items()}
    return ranks


@pytest.mark.parametrize("seed", [1, 2])
def test_components_match_union_find(spark, seed):
    rnd = random.Random(seed)
    pairs = [(rnd.randint(1, 60), rnd.randint(1, 60)) for _ in range(45)]
    pairs += [(i, i + 1) for i in range(100, 140)]  # a long path
    nodes = sorted({x for p in pairs for x in p} | {500})
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    want = {n: min(g) for g in groups.values() for n in g}
    ndf = spark.createDataFrame([(n,) for n in nodes], "node bigint")
    got = {r["node"]: r["component"] for r in connected_components(ndf, _edges(spark, pairs)).collect()}
    assert got == want


def _path(spark, n):
    nodes = spark.createDataFrame([(i,) for i in range(1, n + 1)], "node bigint")
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, n)], "src bigint, dst bigint")
    return nodes, edges


def test_centre_of_a_big_component_does_not_fill_one_task(spark):
    # A star that holds nine tenths of all edges, and a long path.
    edges = spark.range(1, 9001).selectExpr("0L AS lo", "id AS hi").unionByName(spark.range(10_000, 11_000).selectExpr("id AS lo", "id + 1 AS hi"))
    edges = materialize(edges.repartition(8))
    minimums = edges.groupBy(F.col("lo").alias("node")).agg(F.min("lo").alias("m"), F.count(F.lit(1)).alias("n"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = join_minimums(edges, "lo", minimums, 10_000)
        per_task = joined.groupBy(F.spark_partition_id()).count().agg(F.max("count"), F.sum("count")).first()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert per_task[1] == 10_000 and per_task[0] < 2_500
    found = connected_components(edges.selectExpr("hi AS node"), edges, src="lo", dst="hi")
    assert {(r["component"], r["count"]) for r in found.groupBy("component").count().collect()} == {(0, 9000), (10_000, 1000)}
