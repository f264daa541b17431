"""Hand-made pixels: indices, zero denominators, clouds and circles."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from verdant.functions import indices as ix
from verdant.functions.cleaning import clip_range, mask_range
from verdant.functions.geo import haversine_m
from verdant.operators import spatial as sp


def test_index_example_and_zero_denominator(spark):
    df = spark.createDataFrame([(268, 687, 550, 3221), (0, 0, 0, 0), (None, 1, 2, 3)],
                               "b2 int, b3 int, b4 int, b8 int")
    rows = ix.with_indices(df).collect()
    assert rows[0].ndvi == pytest.approx(0.708300, abs=1e-6)
    assert rows[0].ndwi == pytest.approx(-0.648414, abs=1e-6)
    assert rows[0].evi == pytest.approx(1.479942, abs=1e-6)
    assert rows[0].savi == pytest.approx(1.062309, abs=1e-6)
    assert rows[1].ndvi is None and rows[1].ndwi is None
    assert rows[2].evi is None and rows[2].ndvi is not None


def test_mask_and_clip(spark):
    df = spark.createDataFrame([(-1.0,), (1.0,), (1.0001,), (float("nan"),), (None,), (-3.0,)],
                               "v double")
    got = [r[0] for r in df.select(mask_range("v")).collect()]
    assert got == [-1.0, 1.0, None, None, None, None]
    got = [r[0] for r in df.select(clip_range("v")).collect()]
    assert got == [-1.0, 1.0, 1.0, None, None, -1.0]


def test_cloud_filter_and_mask(spark):
    d = dt.date(2025, 9, 1)
    rows = [("a", d, 19.9, 0), ("a", d, 19.9, 1024), ("b", d, 20.0, 0), ("c", d, 5.0, None),
            ("c", d, 5.0, 2048), ("c", d, 5.0, 4096)]
    px = spark.createDataFrame(rows, "scene_id string, date date, cloud_pct double, qa60 int")
    assert {r.scene_id for r in sp.cloud_filter(px).collect()} == {"a", "c"}
    kept = sp.cloud_mask(px).collect()
    assert sorted((r.scene_id, r.qa60) for r in kept) == [("a", 0), ("b", 0), ("c", 4096)]


def test_sample_points_lie_in_their_circles(spark):
    areas = spark.createDataFrame(
        [("A", 30.0, 75.0, 5000.0, 35), ("B", -60.0, 179.99, 200.0, 5), ("C", 0.0, 0.0, 300.0, None),
         ("D", 10.0, 10.0, 300.0, 0)],
        "area_id string, center_lat double, center_lon double, buffer_m double, n_points int")
    pts = sp.sample_points(areas, seed=42)
    checked = (pts.join(areas, "area_id")
               .select("area_id", "point_index", "buffer_m",
                       haversine_m("center_lat", "center_lon", "lat", "lon").alias("d"))
               .collect())
    assert sorted({r.area_id for r in checked}) == ["A", "B"]
    assert len(checked) == 40
    assert all(r.d <= r.buffer_m * (1 + 1e-9) for r in checked)
    assert sorted(r.point_index for r in checked if r.area_id == "B") == [0, 1, 2, 3, 4]
    again = sp.sample_points(areas.repartition(3).orderBy(F.rand(7)), seed=42)
    assert sorted(again.collect()) == sorted(pts.collect())
    other = sp.sample_points(areas, seed=43).collect()
    assert sorted(other) != sorted(pts.collect())
