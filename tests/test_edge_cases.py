"""Inputs that common data rarely hold: seams, odd text, ties and skewed classes."""

import datetime as dt
import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from verdant.operators import spatial as sp
from verdant.operators.classify import stratified_folds
from verdant.operators.rules import rule_labels
from verdant.operators.stats import exact_quantiles
from verdant.plans.scenes import recent_clear_pixels
from verdant.plans.zones import load_stress_model
from verdant.sources import point_export as pe
from verdant.sources.weather import daily_values, parse_responses


def test_circles_reach_over_the_date_line_and_the_pole(spark):
    pixels = spark.createDataFrame([("seam", 10.0, -179.999), ("pole", 89.99, 100.0),
                                    ("far", 10.0, 179.9), ("none", None, 0.0)],
                                   "scene_id string, lat double, lon double")
    circles = spark.createDataFrame([("A", 10.0, 179.999, 5000.0), ("B", 89.99, -80.0, 5000.0),
                                     ("C", 0.0, 0.0, None)],
                                    "area_id string, circle_lat double, circle_lon double, r double")
    found = sp.pixels_in_circles(pixels, circles, radius="r").select("scene_id", "area_id").collect()
    assert sorted(map(tuple, found)) == [("pole", "B"), ("seam", "A")]


def test_a_scene_with_two_dates_is_sampled_once(spark):
    day = dt.date(2025, 9, 1)
    pixels = spark.createDataFrame([("s", day + dt.timedelta(k), 1.0, 1.0, *[k] * 6) for k in (1, 0)],
                                   "scene_id string, date date, lat double, lon double, b2 int, b3 int, "
                                   "b4 int, b8 int, b11 int, b12 int")
    points = spark.createDataFrame([("A", 1.0, 1.0)], "area_id string, lat double, lon double")
    (row,) = sp.sample_at_points(pixels, points, 50.0, ["area_id"]).collect()
    assert (row.date, row.n_pixels, row.b2) == (day, 2, 0.5)


def test_clouds_outside_the_window_exclude_a_scene(spark):
    rows = [("a", dt.date(2025, 9, 1), 5.0, 0), ("a", dt.date(2024, 1, 1), 90.0, 0),
            ("b", dt.date(2025, 9, 1), 5.0, 0)]
    pixels = spark.createDataFrame(rows, "scene_id string, date date, cloud_pct double, qa60 int")
    assert [r.scene_id for r in recent_clear_pixels(pixels, "2025-10-01", 100).collect()] == ["b"]


def test_quantiles_of_a_nearly_constant_column(spark):
    df = spark.range(5000).select(F.when(F.col("id") < 2, -1.0).otherwise(0.25).alias("v"))
    assert exact_quantiles(df, "v", [0.0, 0.5, 1.0]) == [-1.0, 0.25, 0.25]


def test_folds_split_every_class_evenly(spark):
    sites = spark.range(1003).select(
        F.col("id").alias("lat"), F.when(F.col("id") % 100 == 0, "STRESSED").otherwise("HEALTHY")
        .alias("stress_label"))
    folds = Counter((r.stress_label, r.fold) for r in stratified_folds(sites, ["lat"]).collect())
    for label in ("STRESSED", "HEALTHY"):
        sizes = [folds[label, k] for k in range(5)]
        assert max(sizes) - min(sizes) <= 1


def test_rule_labels_survive_a_zero_denominator(spark):
    rows = [(1.0, 1.0, dt.date(2025, 1, k + 1), v) for k, v in enumerate([0.5, -1e-6, 0.4, 0.5])]
    df = spark.createDataFrame(rows, "lat double, lon double, date date, ndvi double")
    assert rule_labels(df).count() == 2


def test_csv_keeps_text_as_it_is(spark, tmp_path):
    texts = [" A ", "two\nlines", "\\N", "\\\\N", "", None, 'say "x", y', "\t"]
    df = spark.createDataFrame([(t,) for t in texts], "geo string").select(*[
        F.col("geo") if f.name == "geo" else F.lit(None).cast(f.dataType).alias(f.name)
        for f in pe.POINT_EXPORT_SCHEMA.fields])
    pe.write_point_export_csv(df, str(tmp_path / "out"))
    back = [r.geo for r in pe.read_point_export_csv(spark, str(tmp_path / "out")).collect()]
    assert Counter(back) == Counter(texts)


def test_weather_bodies(spark):
    def body(parameter, fill=-999.0):
        return json.dumps({"properties": {"parameter": parameter}, "header": {"fill_value": fill}})

    day = {"20250101": 5.0}
    bodies = [body({"T2M": day, "NOTE": "text"}), body({"T2M": {"20250101": "n/a"}, "RH2M": day}),
              body({"T2M": day}) + " more", body({"T2M": {"20250101": -999.0}}, fill=-1.0), "{", "[]"]
    df = spark.createDataFrame([(k, 200, b) for k, b in enumerate(bodies)],
                               "request_id long, status int, body string").withColumns(
        {"area_id": F.lit("A"), "fetched_at": F.current_timestamp()})
    bad = [r.request_id for r in parse_responses(df).where("reason is not null").collect()]
    assert sorted(bad) == [2, 4, 5]
    values = {r.request_id: (r.temperature, r.humidity) for r in daily_values(df).collect()}
    assert values == {0: (5.0, None), 1: (None, 5.0), 3: (None, None)}


def test_a_missing_model_is_an_error(spark, tmp_path):
    for path in (str(tmp_path / "none"), f"file://{tmp_path}/none"):
        with pytest.raises(FileNotFoundError):
            load_stress_model(path)
