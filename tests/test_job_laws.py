"""Jobs without a fixed result, checked by their laws on the real tables."""

import pytest
from pyspark.sql import functions as F

from verdant.functions.geo import haversine_m
from verdant.plans import anomalies, images, rules, scenes, zones
from verdant.sources.point_export import read_point_export_csv, write_point_export_csv
from verdant.session import work_dir


def test_sample_points_inside_circles(spark, sf_small):
    pts = scenes.sample_points(spark, sf_small)
    areas = scenes.areas(spark, sf_small)
    joined = pts.join(areas, "area_id")
    bad = joined.where(haversine_m("center_lat", "center_lon", "lat", "lon")
                       > F.col("buffer_m") * (1 + 1e-9)).count()
    assert bad == 0
    expected = areas.agg(F.sum(F.greatest(F.coalesce("n_points", F.lit(0)), F.lit(0)))).first()[0]
    assert pts.count() == expected


def test_acquired_rows_match_recomputation(spark, data_root):
    folder = f"{data_root}/sf0.1"
    out = scenes.acquire_observations(spark, folder).persist()
    assert out.count() > 0
    px = scenes.recent_clear_pixels(scenes.pixels(spark, folder), mask=False)
    # Brute force: every clear pixel against every returned point.
    pairs = (out.select("system_index", F.col("lat").alias("plat"), F.col("lon").alias("plon"))
             .crossJoin(px.select("scene_id", "lat", "lon", "b8"))
             .where(F.col("system_index").startswith(F.col("scene_id")))
             .where(haversine_m("plat", "plon", "lat", "lon") <= 50.0)
             .groupBy("system_index").agg(F.avg(F.col("b8").cast("double")).alias("b8_check"),
                                          F.count(F.lit(1)).alias("n")))
    checked = out.join(pairs, "system_index").collect()
    assert len(checked) == out.count()
    for r in checked:
        assert r.b8 == pytest.approx(r.b8_check, rel=1e-12)
    assert out.where(F.col("geo").isNull() | F.col("ndvi").isNull()).count() == 0


def test_random_split_is_stable(spark, sf_small):
    a = rules.random_split(spark, sf_small)
    b = rules.random_split(spark, sf_small).repartition(7)
    assert a.exceptAll(b).count() == 0
    share = a.where("split = 'test'").count() / a.count()
    assert abs(share - 0.2) < 0.03


def test_observation_forest_report_laws(spark, sf_small):
    rep = {r["class"]: r for r in rules.train_observation_forest(spark, sf_small).collect()}
    classes = [c for c in rep if c not in ("macro avg", "weighted avg", "accuracy")]
    assert sum(rep[c].support for c in classes) == rep["accuracy"].support
    for r in rep.values():
        for v in (r.precision, r.recall, r.f1):
            assert v is None or 0.0 <= v <= 1.0


def test_leaf_classifier_laws(spark, sf_small):
    rows = images.train_leaf_classifier(spark, sf_small).collect()
    assert rows
    cat = {r.path: r for r in images.image_catalog(spark, sf_small).collect()}
    for r in rows:
        assert cat[r.path].split == "val"
        assert sum(r.probs.values()) == pytest.approx(1.0, abs=1e-9)
        assert r.confidence == max(r.probs.values()) and r.probs[r.prediction] == r.confidence


def test_image_quarantine_reasons(spark, sf_small):
    q = images.image_quarantine(spark, sf_small).collect()
    cat = {r.path for r in images.image_catalog(spark, sf_small).collect()}
    assert q and all(r.reason for r in q) and not cat & {r.path for r in q}
    assert all(p.startswith("dataset/") for p in cat)


def test_model_roundtrip_and_missing_path(spark, sf_small):
    rows = zones.model_roundtrip(spark, sf_small).collect()
    assert rows and all(r.same for r in rows)
    with pytest.raises(FileNotFoundError):
        zones.load_stress_model(work_dir(spark, "absent"))


def test_predictions_are_distributions(spark, sf_small):
    rows = zones.predict_sites(spark, sf_small).collect()
    for r in rows:
        assert r.healthy_prob + r.mild_stress_prob + r.stressed_prob == pytest.approx(100, abs=0.2)
        assert r.stress_label in ("HEALTHY", "MILD_STRESS", "STRESSED")


def test_model_anomaly_jobs_run(spark, sf_small):
    f = anomalies.forecast_anomalies(spark, sf_small).collect()
    assert f and all(r.error >= 0 for r in f)
    r = anomalies.reconstruction_anomalies(spark, sf_small).collect()
    assert all(x.mse >= 0 for x in r)


def test_csv_export_round_trip_keeps_odd_values(spark):
    import datetime as dt
    rows = [
        # made-up export rows with quotes, commas, NaN and NULLs
        ("s,1", 1, None, 3, 4, 5, 6, float("nan"), None, 0.1 + 0.2, -0.0, dt.date(2024, 1, 1),
         30.123456789012345, 75.0, '{"type": "Point", "coordinates": [75.0, 30.1]}', "",
         dt.datetime(2024, 1, 2, 3, 4, 5, 123456)),
        (None, None, None, None, None, None, None, None, None, None, None, None, None, None,
         None, None, None),
    ]
    from verdant.sources.point_export import POINT_EXPORT_SCHEMA
    df = spark.createDataFrame(rows, POINT_EXPORT_SCHEMA)
    path = work_dir(spark, "csv-test")
    write_point_export_csv(df, path)
    back = read_point_export_csv(spark, path)
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0
