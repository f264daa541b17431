"""Models must learn from their input, and written results equal the returned ones.

All features are made up for these tests.
"""

import numpy as np
import pytest
from pyspark.sql import functions as F

from verdant.config import MODEL_FEATURES
from verdant.operators import classify as clf
from verdant.operators import forecast as fc
from verdant.operators.sequences import latest_values
from verdant.plans import zones


@pytest.fixture(scope="module")
def sites(spark):
    """Sites whose label follows from the mean NDVI; ``shuffled`` has the same labels at random."""
    chance = np.random.default_rng(11)
    rows = []
    for i in range(240):
        values = chance.normal(0, 1, len(MODEL_FEATURES)).tolist()
        k = i % 3
        values[MODEL_FEATURES.index("ndvi_mean")] = 0.2 + 0.2 * k + chance.normal(0, 0.02)
        label = ("STRESSED", "MILD_STRESS", "HEALTHY")
        rows.append((float(i), 75.0, label[k], label[int(chance.integers(3))], *values))
    return spark.createDataFrame(rows, ["lat", "lon", "stress_label", "shuffled", *MODEL_FEATURES]).persist()


def test_forest_learns_which_feature_decides(sites):
    train, unseen = sites.where("lat < 160"), sites.where("lat >= 160")
    model = clf.fit_stress_forest(train.drop("shuffled"), trees=30)
    scored = clf.predict(model, unseen.withColumnRenamed("stress_label", "truth"))
    assert scored.select(F.avg((F.col("truth") == F.col("predicted_label")).cast("int"))).first()[0] > 0.9
    ranked = clf.feature_importances(model)
    assert ranked[0][1] == "ndvi_mean" and ranked[0][2] > 0.3
    assert [r[0] for r in ranked] == list(range(1, len(ranked) + 1))


def test_cross_validation_tells_a_law_from_chance(sites):
    def macro_f1(df):
        return clf.cross_validate(df, ["lat", "lon"]).first()["mean_macro_f1"]

    assert macro_f1(sites.drop("shuffled")) > 0.9
    assert macro_f1(sites.drop("stress_label").withColumnRenamed("shuffled", "stress_label")) < 0.55


def test_forecaster_beats_repeating_the_last_value(spark):
    waves = [(float(s), 75.0, f"2025-{1 + k // 28:02}-{1 + k % 28:02}", float(np.sin(0.6 * k + s)))
             for s in range(5) for k in range(80)]
    obs = spark.createDataFrame(waves, "lat double, lon double, date string, ndvi double").withColumn(
        "date", F.to_date("date"))
    from verdant.operators.sequences import forecast_windows
    windows = forecast_windows(obs, 10)
    model = fc.fit_forecaster(windows.where("lat < 4"))
    scored = fc.forecast(model, windows.where("lat = 4"))
    ours, repeated = scored.agg(F.max("error"), F.avg(F.abs(F.col("y") - F.element_at("x", -1)))).first()
    assert ours < 0.01 < repeated
    latest = latest_values(obs.unionByName(obs.limit(3).withColumn("lat", F.lit(99.0))), 10)
    ahead = {r["lat"]: r["prediction"] for r in fc.predict(model, latest).collect()}
    assert ahead == pytest.approx({float(s): np.sin(0.6 * 80 + s) for s in range(5)}, abs=0.01)


def test_reconstruction_keeps_what_it_learned_and_no_more(spark):
    chance = np.random.default_rng(5)
    base = chance.normal(0, 1, (2, 12))
    known = chance.normal(0, 1, (60, 2)) @ base
    other = chance.normal(0, 1, (20, 12))
    rows = [(kind, x.reshape(4, 3).tolist()) for kind, part in (("known", known), ("other", other)) for x in part]
    windows = spark.createDataFrame(rows, "kind string, x array<array<double>>")
    model = fc.BottleneckReconstruction(2).fit(windows.where("kind = 'known'"))
    error = {}
    for r in model.transform(windows).collect():
        error.setdefault(r["kind"], []).append(np.abs(np.array(r["x"]) - np.array(r["recon"])).max())
    assert max(error["known"]) < 1e-6 < 0.3 < min(error["other"])


def test_written_predictions_and_review_queue(spark, data_root, tmp_path):
    full = zones.predict_and_review(spark, f"{data_root}/sf0.01", out_dir=str(tmp_path), threshold=0.9)

    def written(name):
        return spark.read.option("header", True).schema(full.schema).csv(f"{tmp_path}/{name}")

    rows = sorted(map(tuple, full.collect()))
    assert rows and sorted(map(tuple, written("predictions").collect())) == rows
    unsure = [r for r in rows if r[full.columns.index("confidence")] < 0.9]
    assert unsure and sorted(map(tuple, written("review").collect())) == unsure
