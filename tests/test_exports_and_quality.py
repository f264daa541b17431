"""Original export files, and silhouettes of zones against a plain computation."""

import datetime as dt

import numpy as np
import pytest

from verdant.operators.zones import zone_quality
from verdant.plans.observations import import_original_export
from verdant.session import work_dir
from verdant.sources.tables import SchemaMismatch


def _write(spark, lines):
    path = work_dir(spark, "export-file")
    spark.createDataFrame([(line,) for line in lines], "value string").coalesce(1).write.text(path)
    return path


def test_export_files_are_read_by_their_headers(spark):
    # made-up export: columns in another order, one unknown, most bands absent, a repeated row
    row = '30.5,75.25,2024-01-01,0.5,NaN,,0.25,x,7,"{""type"":""Point"",""coordinates"":[75.25,30.5]}"'
    path = _write(spark, ["lat,lon,date,NDVI,NDWI,EVI,SAVI,note,B4,.geo", row, row])
    (got,) = import_original_export(spark, path).collect()
    assert (got.lat, got.lon, got.date, got.n_samples) == (30.5, 75.25, dt.date(2024, 1, 1), 1)
    assert (got.ndvi, got.ndwi, got.evi, got.savi, got.b4, got.b2) == (0.5, None, None, 0.25, 7.0, None)


def test_missing_export_columns_are_named_together(spark):
    path = _write(spark, ["lat,date,NDVI,NDWI,SAVI", "1,2024-01-01,0,0,0"])
    with pytest.raises(SchemaMismatch, match="lon, evi"):
        import_original_export(spark, path)


def test_zone_quality_equals_plain_silhouettes(spark):
    rng = np.random.default_rng(3)
    points = np.concatenate([rng.normal(c, 0.4, (n, 2)) for c, n in ((0, 9), (2, 6), (5, 1))])
    zone = np.repeat([0, 1, 2], [9, 6, 1])
    away = np.linalg.norm(points[:, None] - points[None], axis=2)
    s = []
    for i, z in enumerate(zone):
        a = away[i, (zone == z) & (np.arange(16) != i)]
        b = min(away[i, zone == other].mean() for other in {0, 1, 2} - {z})
        s.append((b - a.mean()) / max(a.mean(), b) if len(a) else 0.0)
    rows = [(i, int(z), f"zone {z}", p.tolist()) for i, (z, p) in enumerate(zip(zone, points))]
    df = spark.createDataFrame(rows, "id int, cluster int, stress_label string, z array<double>")
    got = {r.stress_label: r for r in zone_quality(df, "id").collect()}
    for z in range(3):
        found = got[f"zone {z}"]
        assert found.n_sites == (zone == z).sum()
        assert found.mean_s == pytest.approx(np.mean([v for v, c in zip(s, zone) if c == z]))
        assert found.silhouette == pytest.approx(np.mean(s)) and found.acceptable
    alone = zone_quality(df.where("cluster = 0"), "id").first()
    assert (alone.mean_s, alone.silhouette, alone.acceptable) == (None, None, None)
