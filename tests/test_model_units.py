"""Zones, silhouette, decoding, reports and classifiers on hand-made data."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from verdant.operators import classify as clf
from verdant.operators import reports
from verdant.operators import rules as rl
from verdant.operators import zones as zn


def _brute_silhouette(x, labels):
    n = len(x)
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2))
    s = []
    for i in range(n):
        own = labels == labels[i]
        if own.sum() == 1:
            s.append(0.0)
            continue
        a = d[i, own & (np.arange(n) != i)].mean()
        b = min(d[i, labels == c].mean() for c in set(labels) if c != labels[i])
        s.append(0.0 if max(a, b) == 0 else (b - a) / max(a, b))
    return float(np.mean(s))


def test_silhouette_matches_brute_force_across_blocks(spark):
    rng = np.random.default_rng(3)
    x = np.concatenate([rng.normal(0, 1, (40, 3)), rng.normal(4, 1, (30, 3)), [[9, 9, 9]]])
    labels = np.array([0] * 40 + [1] * 30 + [2])
    df = spark.createDataFrame([(f"p{i}", int(labels[i]), [float(v) for v in x[i]])
                                for i in range(len(x))], "id string, cluster int, z array<double>")
    got = zn.silhouette(df, "id", "cluster", "z", block_size=16).first()
    assert got.silhouette == pytest.approx(_brute_silhouette(x, labels), abs=1e-12)
    assert (got.n_sites, got.n_clusters) == (71, 3)
    single = zn.silhouette(df.withColumn("cluster", F.lit(0)), "id").first()
    assert single.silhouette is None


def test_silhouettes_of_some_thousand_points_are_shared_by_many_tasks():
    assert [zn._block_count(n, 32_768) for n in (0, 71, 30_000, 1_000_000)] == [1, 1, 12, 31]


def test_distances_of_points_that_nearly_coincide():
    a = np.random.default_rng(3).normal(100, 1, (40, 17))
    b = np.vstack([a[:20], a[20:] + 1e-9])
    plain = np.sqrt(np.square(a[:, None] - b[None, :]).sum(axis=2))
    assert np.diag(plain)[:20].max() == 0 < np.diag(plain)[20:].min()
    assert zn._distances(a, b) == pytest.approx(plain, rel=1e-6, abs=0)


def test_standardizer_constant_feature_is_zero(spark):
    df = spark.createDataFrame([([1.0, 5.0],), ([3.0, 5.0],)], "features array<double>")
    z = [r.z for r in zn.Standardizer(2).fit(df).transform(df).collect()]
    assert sorted(z) == [[-1.0, 0.0], [1.0, 0.0]]


def test_health_labels_rank_planted_zones(spark):
    names = list(zn.MODEL_FEATURES)
    rows = []
    for cluster, level in ((0, 1.0), (1, -1.0), (2, 0.0)):
        for i in range(5):
            z = [0.0] * len(names)
            z[names.index("ndvi_mean")] = level + 0.01 * i
            rows.append((f"{cluster}-{i}", cluster, z))
    df = spark.createDataFrame(rows, "id string, cluster int, z array<double>")
    got = {r.cluster: (r.stress_label, r.stress_label_code)
           for r in zn.health_labels(df).collect()}
    assert got == {1: ("STRESSED", 2), 2: ("MILD_STRESS", 1), 0: ("HEALTHY", 0)}


def test_decode_probabilities_ties_and_rounding(spark):
    df = spark.createDataFrame([(1 / 3, 1 / 3, 1 / 3), (0.2, 0.4, 0.4), (0.0005, 0.4995, 0.5)],
                               "healthy_prob double, mild_stress_prob double, stressed_prob double")
    rows = clf.decode_probabilities(df).collect()
    assert [r.stress_label for r in rows] == ["HEALTHY", "MILD_STRESS", "STRESSED"]
    assert rows[0].confidence == 0.333 and rows[0].stress_confidence == 33.3
    assert rows[2].stress_label_code == 2 and rows[2].confidence == 0.5
    assert rows[1].raw_probs["MILD_STRESS"] == pytest.approx(40.0)


def test_low_confidence_and_filters(spark):
    df = spark.createDataFrame([(1.0, 1.0, "HEALTHY", 0.5), (2.0, 2.0, "STRESSED", 0.499)],
                               "lat double, lon double, stress_label string, confidence double")
    low = reports.low_confidence(df, 0.5).collect()
    assert [(r.lat, r.flagged_share) for r in low] == [(2.0, 0.5)]
    assert reports.filter_by_label(df, []).count() == 0
    assert reports.filter_by_label(df, ["stressed"]).count() == 0


def test_rule_labels_examples(spark):
    import datetime as dt
    d0 = dt.date(2024, 1, 1)

    def labels(vals):
        rows = [(30.0, 75.0, d0 + dt.timedelta(days=i), v) for i, v in enumerate(vals)]
        df = spark.createDataFrame(rows, "lat double, lon double, date date, ndvi double")
        return [r.label for r in rl.rule_labels(df).orderBy("date").collect()]

    assert labels([0.8, 0.5, 0.5]) == [0]
    assert labels([0.8, 0.5, 0.7]) == [1]
    # A lone stressed row between unstressed ones is despiked; a pair is kept.
    assert labels([0.9, 0.9, 0.2, 0.9, 0.9]) == [1, 1, 1]
    assert labels([0.9, 0.9, 0.2, 0.2, 0.9, 0.9]) == [1, 0, 0, 1]


def test_classification_report_laws(spark):
    df = spark.createDataFrame([(1, 1), (1, 0), (0, 0), (0, 0), (2, 0)], "a int, p int")
    rep = {r["class"]: r for r in rl.classification_report(df, "a", "p").collect()}
    assert rep["accuracy"].f1 == pytest.approx(3 / 5) and rep["accuracy"].precision is None
    assert rep["2"].precision == 0.0 and rep["2"].support == 1
    assert rep["0"].precision == pytest.approx(2 / 4) and rep["0"].recall == 1.0
    assert sum(rep[c].support for c in ("0", "1", "2")) == 5


def test_class_weights_sum_to_rows(spark):
    df = spark.createDataFrame([("A",)] * 6 + [("B",)] * 2 + [("C",)], "stress_label string")
    rows = zn.class_weights(df).collect()
    assert sum(r.n * r.weight for r in rows) == pytest.approx(9)
    mapping, model = zn.encode_labels(df)
    assert [(r.stress_label, r.code) for r in mapping.orderBy("code").collect()] == [
        ("A", 0), ("B", 1), ("C", 2)]


def test_kmeans_restarts_recover_planted_zones(spark):
    rng = np.random.default_rng(11)
    centres = np.array([[0.0, 0.0, 0.0], [6.0, 0.0, 0.0], [0.0, 6.0, 0.0]])
    x = np.concatenate([c + rng.normal(0, 0.3, (40, 3)) for c in centres])
    truth = np.repeat([0, 1, 2], 40)
    df = spark.createDataFrame([(f"s{i}", [float(v) for v in x[i]]) for i in range(len(x))],
                               "site_key string, z array<double>")
    model = zn.KMeansRestarts(k=3, restarts=5, seed=42).fit(df)
    got = {r.site_key: r.cluster for r in model.assign(df).collect()}
    labels = np.array([got[f"s{i}"] for i in range(len(x))])
    # Same partition as the planted groups, up to renaming.
    assert len({(a, b) for a, b in zip(truth, labels)}) == 3
    # The result is a fixed point of Lloyd's update.
    means = np.array([x[labels == j].mean(axis=0) for j in range(3)])
    assert np.abs(means - model.centers).max() < 1e-9
    again = zn.KMeansRestarts(k=3, restarts=5, seed=42).fit(df.repartition(4))
    assert np.allclose(np.sort(again.centers, axis=0), np.sort(model.centers, axis=0))


def test_forest_keeps_the_nodes_of_its_rows(spark):
    forest = clf.stress_forest_estimator().getStages()[3]
    assert forest.getCacheNodeIds() and forest.getNumTrees() == 200 and forest.getMaxDepth() == 8
