"""Searches in space and separation of zones against plain versions, on made-up points."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from verdant.operators import spatial as sp
from verdant.operators.zones import squared_silhouettes, zone_separation


@pytest.mark.parametrize("cell_sites", [2, 256])
def test_nearest_site_equals_a_full_search(spark, cell_sites):
    chance = np.random.default_rng(3)
    crowd = np.round(chance.normal([30, 75], 0.01, (300, 2)), 3)  # rounded: with ties and repeats
    sites = np.unique(np.vstack([crowd, chance.uniform([-90, -180], [90, 180], (40, 2))]), axis=0)
    probes = np.vstack([crowd[:40] + 0.0005, chance.uniform([-90, -180], [90, 180], (40, 2)), sites[:20]])
    found = sp.nearest_sites(
        spark.createDataFrame([(str(i), *map(float, p)) for i, p in enumerate(probes)],
                              "path string, probe_lat double, probe_lon double"),
        spark.createDataFrame([tuple(map(float, s)) for s in sites] * 2, "lat double, lon double"),
        cell_sites=cell_sites).collect()
    assert len(found) == len(probes)
    for r in found:
        best = min((abs(a - r.probe_lat) + abs(b - r.probe_lon), a, b) for a, b in sites)
        assert (r.distance, r.lat, r.lon) == best


def test_nearest_site_of_one_or_none(spark):
    probes = spark.createDataFrame([("p", 1.0, 2.0), ("q", None, 2.0)],
                                   "path string, probe_lat double, probe_lon double")
    one = spark.createDataFrame([(50.0, 60.0)], "lat double, lon double")
    assert [(r.path, r.distance) for r in sp.nearest_sites(probes, one).collect()] == [("p", 107.0)]
    assert sp.nearest_sites(probes, one.limit(0)).collect() == []


def test_a_large_circle_does_not_widen_the_search_of_small_ones(spark):
    pixels = spark.range(4000).select((30 + F.col("id") * 0.001).alias("lat"), F.lit(75.0).alias("lon"))
    small = [(f"small{k}", 30.0 + k / 10, 75.0, 300.0) for k in range(30)]
    large = [("large", 32.0, 75.0, 500_000.0)]

    def near(circles):
        table = spark.createDataFrame(circles, "name string, circle_lat double, circle_lon double, r double")
        return sp.pixels_near_circles(pixels, table, F.col("r")).where("name != 'large'").count()

    alone = near(small)
    assert near(small + large) == alone < 30 * 60
    inside = sp.pixels_in_circles(pixels, spark.createDataFrame(
        large, "name string, circle_lat double, circle_lon double, r double"), radius="r")
    assert inside.count() == 4000


def test_squared_silhouettes_equal_a_plain_version(spark):
    chance = np.random.default_rng(2)
    points = np.vstack([chance.normal(m, 1, (15, 3)) for m in (0, 4)] + [[[9, 9, 9]]])
    names = np.repeat([0, 1, 5], [15, 15, 1])
    squares = ((points[:, None] - points) ** 2).sum(axis=2)
    want = []
    for i, own in enumerate(names):
        mean = {c: squares[i, (names == c) & (np.arange(31) != i)] for c in set(names)}
        b = min(v.mean() for c, v in mean.items() if c != own)
        want.append((b - (a := mean[own].mean())) / max(a, b) if len(mean[own]) else 0.0)
    rows = spark.createDataFrame([(int(c), [float(x) for x in p], f"zone {c}") for c, p in zip(names, points)],
                                 "cluster int, z array<double>, stress_label string")
    got = [r["s"] for r in squared_silhouettes(rows).collect()]
    assert sorted(got) == pytest.approx(sorted(want))
    zones = zone_separation(rows).collect()
    assert {r["n_sites"] for r in zones} == {15, 1}
    assert zones[0]["silhouette"] == pytest.approx(np.mean(want)) and zones[0]["acceptable"]
    assert zone_separation(rows.where("cluster = 0")).first()["mean_s"] is None


def test_pixels_inside_a_boundary_however_it_is_listed(spark):
    # An arrowhead with a notch from below, on a grid of points that touches its edges.
    corners = [(0.0, 0.0), (4.0, 8.0), (8.0, 0.0), (4.0, 4.0)]  # lon, lat
    pixels = [(float(y), float(x)) for x in range(-1, 10) for y in range(-1, 10)]
    inside = {(y, x) for y, x in pixels if 0 <= x <= 8 and min(x, 8 - x) <= y <= 2 * min(x, 8 - x)}
    shapes = {f"{way} {k}": (c[k:] + c[:k])[::way] for k in range(4) for way in (1, -1) for c in [corners]}
    shapes["more corners"] = [(0.0, 0.0), (1.0, 2.0), (4.0, 8.0), (8.0, 0.0), (6.0, 2.0), (4.0, 4.0)]
    shapes["line"] = corners[:2]
    fields = spark.createDataFrame([(n, [(y, x) for x, y in c]) for n, c in shapes.items()],
                                   "area_id string, corners array<struct<lat:double,lon:double>>")
    table = spark.createDataFrame(pixels + [(None, 1.0)], "lat double, lon double")
    found = {}
    for r in sp.pixels_in_fields(table, fields).collect():
        found.setdefault(r["area_id"], []).append((r["lat"], r["lon"]))
    assert set(found) == set(shapes) - {"line"}
    assert all(len(f) == len(inside) and set(f) == inside for f in found.values())


def test_scan_for_a_place_skips_row_groups_far_from_it(spark, tmp_path):
    chance = np.random.default_rng(8)
    points = chance.uniform([29, 73], [33, 77], (20_000, 2)).tolist()
    pixels = spark.createDataFrame([(float(a), float(b)) for a, b in points], "lat double, lon double")
    sp.along_curve(pixels).write.option("parquet.block.size", 16_384).parquet(str(tmp_path / "pixels"))
    stored = spark.read.parquet(str(tmp_path / "pixels"))
    circles = spark.createDataFrame([(30.0, 74.0, 9000.0), (32.5, 76.5, 20_000.0), (None, None, None)],
                                    "circle_lat double, circle_lon double, r double")
    near = sp.pixels_near_boxes(stored, circles, F.col("r"))
    groups = [g for f in (tmp_path / "pixels").glob("*.parquet") for m in [pq.ParquetFile(f).metadata]
              for g in map(m.row_group, range(m.num_row_groups))]
    boxes = near.agg(F.min("lat"), F.max("lat")).first()
    assert near.count() < 300 and boxes[0] < 30.1 and boxes[1] > 32.4

    def may_match(group):
        (a, b), (c, d) = ((s.min, s.max) for s in (group.column(k).statistics for k in range(2)))
        return any(a <= y + e and b >= y - e and c <= x + e and d >= x - e
                   for y, x, e in ((30.0, 74.0, 0.1), (32.5, 76.5, 0.22)))

    assert len(groups) > 4 and sum(map(may_match, groups)) <= len(groups) / 2
    plan = near._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(lat" in plan.split("PushedFilters")[1]
    inside = sp.pixels_in_circles(stored, circles, radius="r").count()
    everywhere = sp.pixels_near_circles(pixels, circles, F.col("r")).where(
        sp.haversine_m("circle_lat", "circle_lon", "lat", "lon") <= F.col("r")).count()
    assert inside == everywhere > 0


@pytest.mark.parametrize("centre", [(89.99, 10.0), (0.0, 179.99), (-60.0, -179.999), (10.0, 20.0)])
def test_boxes_hold_circles_at_poles_and_the_date_line(spark, centre):
    around = [(centre[0] + a, (centre[1] + b + 180) % 360 - 180) for a in (-0.02, 0, 0.009) for b in (-0.03, 0, 0.03)]
    pixels = spark.createDataFrame([(min(a, 90.0), b) for a, b in around], "lat double, lon double")
    circle = spark.createDataFrame([centre], "circle_lat double, circle_lon double")
    exact = pixels.crossJoin(circle).where(
        sp.haversine_m("circle_lat", "circle_lon", "lat", "lon") <= 3000).count()
    assert sp.pixels_in_circles(pixels, circle, radius_m=3000).count() == exact > 1


@pytest.mark.parametrize("n, broadcast", [(10, True), (20_000, False)])
def test_many_circles_are_not_broadcast(spark, n, broadcast):
    pixels = spark.createDataFrame([("s", 30.0, 75.0)], "scene_id string, lat double, lon double")
    circles = spark.range(n).select("id", (30 + F.col("id") / 1000).alias("circle_lat"), F.lit(75.0).alias("circle_lon"))
    near = sp.pixels_near_circles(pixels, circles, F.lit(50.0))
    assert ("BroadcastHashJoin" in near._jdf.queryExecution().executedPlan().toString()) == broadcast
    assert [r["id"] for r in near.collect()] == [0]
