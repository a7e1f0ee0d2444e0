"""K-means invariants, the elbow, density clusters and nearest places."""

import math

import numpy as np
import pytest

from airlens.operators import geo


def test_density_clusters_small(spark):
    pts = spark.createDataFrame(
        [(0.0, 0.0), (3.0, 4.0), (6.0, 8.0), (50.0, 50.0), (52.0, 50.0), (-80.0, 0.0)], "latitude double, longitude double"
    )
    got = {(r["latitude"], r["longitude"]): (r["cluster_latitude"], r["cluster_longitude"], r["cluster_size"])
           for r in geo.density_clusters(pts, 5.0).collect()}
    assert got[(0.0, 0.0)] == (0.0, 0.0, 3)
    assert got[(6.0, 8.0)] == (0.0, 0.0, 3)
    assert got[(52.0, 50.0)] == (50.0, 50.0, 2)
    assert got[(-80.0, 0.0)] == (None, None, 1)
    largest = sorted((r["latitude"], r["longitude"]) for r in geo.largest_cluster(geo.density_clusters(pts, 5.0)).collect())
    assert largest == [(0.0, 0.0), (3.0, 4.0), (6.0, 8.0)]


def brute_components(points, eps):
    parent = list(range(len(points)))

    def find(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for i in range(len(points)):
        for j in range(i + 1, len(points)):
            if (points[i][0] - points[j][0]) ** 2 + (points[i][1] - points[j][1]) ** 2 <= eps * eps:
                parent[find(i)] = find(j)
    groups = {}
    for i in range(len(points)):
        groups.setdefault(find(i), []).append(points[i])
    out = {}
    for members in groups.values():
        name = min(members)
        for p in members:
            out[p] = (name if len(members) > 1 else None, len(members) if len(members) > 1 else 1)
    return out


def test_nearest_place_across_the_date_line(spark):
    pts = spark.createDataFrame([(10.0, 179.9), (0.0, 0.0)], "latitude double, longitude double")
    places = spark.createDataFrame(
        [(1, "East", 10.0, -179.9), (2, "West", 10.0, 179.0)], "place_id long, name string, latitude double, longitude double"
    )
    got = {(r["latitude"], r["longitude"]): r for r in geo.nearest_place(pts, places, 50.0).collect()}
    east = got[(10.0, 179.9)]
    assert east["place_id"] == 1 and east["place_name"] == "East"
    assert 21.0 < east["distance_km"] < 23.0
    assert got[(0.0, 0.0)]["place_name"] == "Location not found" and got[(0.0, 0.0)]["place_id"] is None


def test_kmeans_labels_are_nearest_centres(spark):
    pts = spark.createDataFrame(
        [(float(a + dx), float(b + dy)) for a, b in [(0, 0), (40, 40), (-40, 80)] for dx in (0, 0.5, 1) for dy in (0, 0.5)],
        "latitude double, longitude double",
    )
    model = geo.fit_kmeans(geo.weighted_points(pts), 3, 7)
    centres = model.clusterCenters()
    for r in geo.assign_clusters(pts, {"c": model}).collect():
        dists = [(r["latitude"] - c[0]) ** 2 + (r["longitude"] - c[1]) ** 2 for c in centres]
        assert r["c"] == int(np.argmin(dists))
    groups = geo.assign_clusters(pts, {"c": model}).groupBy("c").count().collect()
    assert sorted(g["count"] for g in groups) == [6, 6, 6]


def _brute_labels(points, eps):
    pts = np.array(points)
    n = len(pts)
    parent = np.arange(n)

    def find(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for i in range(n):
        d2 = (pts[i + 1 :, 0] - pts[i, 0]) ** 2 + (pts[i + 1 :, 1] - pts[i, 1]) ** 2
        for j in np.nonzero(d2 <= eps * eps)[0]:
            ri, rj = find(i), find(i + 1 + j)
            if ri != rj:
                parent[ri] = rj
    groups = {}
    for i in range(n):
        groups.setdefault(find(i), []).append(tuple(pts[i]))
    out = {}
    for members in groups.values():
        big = len(members) > 1
        for p in members:
            out[p] = (min(members) if big else None, len(members) if big else 1)
    return out


def _check(spark, points, eps):
    df = spark.createDataFrame([(float(a), float(b)) for a, b in points], "latitude double, longitude double")
    want = _brute_labels(points, eps)
    got = geo.density_clusters(df, eps).collect()
    assert len(got) == len(want)
    for r in got:
        name, size = want[(r["latitude"], r["longitude"])]
        assert r["cluster_size"] == size
        assert (r["cluster_latitude"], r["cluster_longitude"]) == (name if name else (None, None))


def test_density_clusters_near_the_radius(spark):
    rng = np.random.default_rng(5)
    base = rng.uniform(-40, 40, size=(150, 2)).round(4)
    angles = rng.uniform(0, 2 * np.pi, size=150)
    offsets = np.stack([np.cos(angles), np.sin(angles)], axis=1) * rng.choice([4.9999, 5.0, 5.0001], size=(150, 1))
    rim = (base + offsets).round(4)
    dense = rng.normal(0, 0.3, size=(200, 2)).round(4) + np.array([10.0, -20.0])
    points = sorted({tuple(p) for p in np.concatenate([base, rim, dense, [[3.0, 4.0], [0.0, 0.0], [6.0, 8.0]]])})
    _check(spark, points, 5.0)


@pytest.mark.parametrize("min_samples", [1, 2, 3, 5])
def test_density_clusters_with_core_and_border_points(spark, min_samples):
    rng = np.random.default_rng(min_samples)
    chains = np.concatenate([np.arange(0, 40, 1.0)[:, None] * [1, 0.5], np.arange(0, 40, 2.5)[:, None] * [0.2, 1] + [50, 0]])
    dense = rng.normal(0, 0.2, size=(120, 2)) + np.array([-30.0, -20.0])
    ring = np.array([[np.cos(t), np.sin(t)] for t in rng.uniform(0, 7, 30)]) * 3.01 + np.array([-30.0, -20.0])
    points = np.unique(np.concatenate([rng.uniform(-60, 60, size=(150, 2)), chains, dense, ring]).round(3), axis=0)
    near = ((points[:, None] - points[None]) ** 2).sum(axis=2) <= 9.0
    core = near.sum(axis=1) >= min_samples

    names = [tuple(p) if is_core else None for p, is_core in zip(points.tolist(), core)]
    changed = True
    while changed:
        changed = False
        for i in np.flatnonzero(core):
            smallest = min(names[j] for j in np.flatnonzero(near[i] & core))
            changed |= smallest != names[i]
            names[i] = smallest
    for i in np.flatnonzero(~core):
        names[i] = min((names[j] for j in np.flatnonzero(near[i] & core)), default=None)

    frame = spark.createDataFrame(points.tolist(), "latitude double, longitude double")
    found = {(r["latitude"], r["longitude"]): r for r in geo.density_clusters(frame, 3.0, min_samples).collect()}
    assert len(found) == len(points) and len(set(names)) > 2
    for point, name in zip(points.tolist(), names):
        row = found[tuple(point)]
        size = names.count(name) if name else 1
        assert ((row["cluster_latitude"], row["cluster_longitude"]), row["cluster_size"]) == (name or (None, None), size)


def test_density_clusters_fall_back_to_points_when_refinement_stops(spark, monkeypatch):
    monkeypatch.setattr(geo, "MAX_REFINE_LEVELS", 1)
    rng = np.random.default_rng(9)
    points = sorted({tuple(p) for p in rng.uniform(-20, 20, size=(300, 2)).round(3)})
    _check(spark, points, 5.0)


def test_nearest_place_ties_go_to_the_smaller_id(spark):
    # Made-up places at one spot.
    pts = spark.createDataFrame([(48.0, 11.0)], "latitude double, longitude double")
    places = spark.createDataFrame(
        [(9, "Later", 48.1, 11.0), (3, "Earlier", 48.1, 11.0), (1, "Far", 49.0, 11.0)],
        "place_id long, name string, latitude double, longitude double",
    )
    row = geo.nearest_place(pts, places, 50.0).first()
    assert (row["place_id"], row["place_name"]) == (3, "Earlier")


def test_density_clusters_without_any_neighbours(spark):
    lonely = spark.createDataFrame([(0.0, 0.0), (40.0, 40.0), (-40.0, 100.0)], "latitude double, longitude double")
    got = geo.density_clusters(lonely, 5.0).collect()
    assert sorted((r["cluster_latitude"], r["cluster_size"]) for r in got) == [(None, 1)] * 3
    assert geo.largest_cluster(geo.density_clusters(lonely, 5.0)).count() == 0
    single = spark.createDataFrame([(1.0, 2.0)], "latitude double, longitude double")
    assert [(r["cluster_size"]) for r in geo.density_clusters(single, 5.0).collect()] == [1]


def test_density_clusters_with_huge_coordinates(spark):
    # Made-up coordinates far beyond any real place.
    pts = spark.createDataFrame([(-1e20, 0.0), (1e300, 1e20), (0.0, 0.0), (0.0, 1.0)], "latitude double, longitude double")
    got = {r["latitude"]: r["cluster_size"] for r in geo.density_clusters(pts, 5.0).collect()}
    assert got == {-1e20: 1, 1e300: 1, 0.0: 2}


def test_labels_need_no_shuffle_and_pass_over_missing_points(spark):
    pts = spark.createDataFrame([(0.0, 0.0), (40.0, 40.0), (None, 1.0)], "latitude double, longitude double")
    labelled = geo.assign_clusters(pts, {"c": geo.fit_kmeans(geo.weighted_points(pts), 2, 7), "none": None})
    assert "Exchange" not in labelled._jdf.queryExecution().executedPlan().toString()
    assert [(r["c"] is None, r["none"]) for r in labelled.orderBy("latitude").collect()] == [(True, None), (False, None), (False, None)]
