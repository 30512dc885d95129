import os

import duckdb
import numpy as np
import pytest

from sparkmine.operators.clustering import cluster_min_distances, cure, single_link
from sparkmine.plans import points as P
from tests.helpers import assert_matches_sql, read_parts


def test_pair_distances_match_sql(spark, sf001):
    assert_matches_sql(P.sample_pair_distances(spark, sf001), sf001, P.SAMPLE_PAIR_DISTANCES_SQL)


def _brute(d):
    rows = duckdb.connect().sql(
        f"select distinct point_id, coords, in_sample from '{d}/points.parquet' where coords is not null"
    ).fetchall()
    pts = {r[0]: np.array(r[1]) for r in rows}
    samp = sorted(r[0] for r in rows if r[2])
    edges = sorted((float(((pts[a] - pts[b]) ** 2).sum()), a, b) for i, a in enumerate(samp) for b in samp[i + 1 :])
    parent = {p: p for p in samp}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    mst = []
    for e in edges:
        ra, rb = find(e[1]), find(e[2])
        if ra != rb:
            parent[ra] = rb
            mst.append(e)
    kept = sorted(mst)[: len(mst) - 2]
    parent = {p: p for p in samp}
    for e in kept:
        parent[find(e[1])] = find(e[2])
    groups = {}
    for p in samp:
        groups.setdefault(find(p), []).append(p)

    def heavy(g):
        es = [e for e in kept if e[1] in g]
        return max(es) if es else None

    ordered = sorted(groups.values(), key=lambda g: (heavy(g) is not None, heavy(g) or (0,), min(g)))
    label = {p: c for c, g in enumerate(ordered) for p in g}
    reps = {}
    for c, g in enumerate(ordered):
        chosen = [min(g, key=lambda p: (tuple(pts[p]), p))]
        while len(chosen) < min(4, len(g)):
            chosen.append(
                min(
                    (p for p in g if p not in chosen),
                    key=lambda p: (-min(((pts[p] - pts[q]) ** 2).sum() for q in chosen), tuple(pts[p]), p),
                )
            )
        reps[c] = chosen
    cent = {c: np.mean([pts[p] for p in g], axis=0) for c, g in enumerate(ordered)}
    shrunk = [(c, pts[p] + 0.2 * (cent[c] - pts[p])) for c in reps for p in reps[c]]
    assign = {p: min((float(((x - r) ** 2).sum()), c) for c, r in shrunk)[1] for p, x in pts.items()}
    return label, reps, assign


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_cure_matches_brute_force(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    label, reps, assign = _brute(d)
    pts = P.all_points(spark, d)
    result = cure(pts, pts.where("in_sample"), 3, 4, 0.2)
    assert {r["point_id"]: r["cluster"] for r in result.single_link.members.collect()} == label
    got_reps = {}
    for r in sorted(result.representatives.collect(), key=lambda r: (r["cluster"], r["ordinal"])):
        got_reps.setdefault(r["cluster"], []).append(r["point_id"])
    assert got_reps == reps
    assert {r[0]: r[1] for r in result.assignments.collect()} == assign


def test_single_link_hand_case(spark):
    rows = [(1, [0.0, 0.0]), (2, [1.0, 0.0]), (3, [0.0, 2.0]), (4, [10.0, 10.0]), (5, [10.0, 11.5])]
    pts = spark.createDataFrame(rows, "point_id bigint, coords array<double>")
    result = cure(pts, pts, k=2, n=2, alpha=0.2)
    members = {r["point_id"]: r["cluster"] for r in result.single_link.members.collect()}
    assert members == {1: 1, 2: 1, 3: 1, 4: 0, 5: 0}
    shrunk = {(r["cluster"], r["ordinal"]): r["coords"] for r in result.shrunk.collect()}
    assert shrunk[(0, 1)] == pytest.approx([10.0, 10.15])
    assert shrunk[(0, 2)] == pytest.approx([10.0, 11.35])
    assert shrunk[(1, 1)] == pytest.approx([1 / 15, 2 / 15])
    assert shrunk[(1, 2)] == pytest.approx([1 / 15, 26 / 15])


@pytest.mark.parametrize("folder,block_points,merged_edges", [("sf0.01", 2048, 10**6), ("sf0.01", 3, 10**6), ("sf0.001", 4, 0)])
def test_single_link_and_distances_over_blocks(spark, data_root, folder, block_points, merged_edges):
    d = os.path.join(data_root, folder)
    label, _, _ = _brute(d)
    sample = P.sample_points(spark, d)
    result = single_link(sample, 3, 2, block_points, merged_edges)
    members = result.members.collect()
    assert {r["point_id"]: r["cluster"] for r in members} == label
    want = {}
    for r in members:
        for q in members:
            if r["cluster"] < q["cluster"]:
                d2 = sum((x - y) ** 2 for x, y in zip(r["coords"], q["coords"]))
                key = r["cluster"], q["cluster"]
                want[key] = min(want.get(key, d2), d2)
    got = {(r["a"], r["b"]): r["d2"] for r in cluster_min_distances(result, block_points).collect()}
    assert got == pytest.approx(want)


def test_equal_distances_go_by_point_ids(spark):
    # A square grid, where most distances are equal.
    rows = [(7 * i % 25, [float(i % 5), float(i // 5)]) for i in range(25)]
    sample = spark.createDataFrame(rows, "point_id bigint, coords array<double>")
    whole, parts = (single_link(sample, 4, 2, block_points) for block_points in (100, 2))
    assert sorted(map(tuple, whole.kept.collect())) == sorted(map(tuple, parts.kept.collect()))


def test_assignments_file(spark, scratch):
    points = [os.path.join(scratch, name) for name in ("sample.txt", "full.txt")]
    for path, lines in zip(points, (["0,0", "0,1", "9,9"], ["0,0.5", "8,9", "0,0"])):
        with open(path, "w") as f:
            f.write("\n".join(lines))
    P.run_cure(spark, *points, 2, 1, 0.0, os.path.join(scratch, "out"))
    assert sorted(read_parts(os.path.join(scratch, "out"))) == ["0.0,0.0,1", "0.0,0.5,1", "8.0,9.0,0"]
