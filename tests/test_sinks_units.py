"""Writers and readers: partitioned observation table, weather quarantine, image trees."""

import datetime as dt
import os
import tempfile

from verdant.operators.images import image_catalog, quarantine
from verdant.plans.observations import write_observations
from verdant.session import work_dir
from verdant.sources.images import read_image_tree
from verdant.sources.weather import quarantined_responses


def test_rerun_replaces_only_touched_dates(spark):
    cols = "lat double, lon double, date date, ndvi double"
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    path = work_dir(spark, "obs-table")
    write_observations(spark.createDataFrame([(1.0, 1.0, d1, 0.1), (1.0, 1.0, d2, 0.2)], cols), path)
    write_observations(spark.createDataFrame([(1.0, 1.0, d2, 0.9)], cols), path)
    got = sorted((r.date, r.ndvi) for r in spark.read.parquet(path).collect())
    assert got == [(d1, 0.1), (d2, 0.9)]


def test_weather_quarantine_reasons(spark):
    good = ('{"properties": {"parameter": {"T2M": {"20240101": 1.5}}}, '
            '"header": {"fill_value": -999.0}}')
    # made-up responses: a failure, an empty body, a truncated body and a body without parameters
    rows = [(1, "A", 200, good), (2, "A", 500, "oops"), (3, "A", 200, ""),
            (4, "A", 200, good[:40]), (5, "A", 200, '{"properties": {}}')]
    df = spark.createDataFrame(
        [(i, a, dt.datetime(2024, 1, 1), s, b) for i, a, s, b in rows],
        "request_id long, area_id string, fetched_at timestamp_ntz, status int, body string")
    got = {r.request_id: r.reason for r in quarantined_responses(df).collect()}
    assert got == {2: "status 500", 3: "empty body", 4: "unparsable body", 5: "unparsable body"}


def test_image_tree_catalogue_and_quarantine(spark):
    root = tempfile.mkdtemp(prefix="leaf-tree-")
    # made-up image files: only the bytes' presence and the paths matter here
    files = {
        "dataset/train/Healthy/a.jpg": b"\xff\xd8data",
        "dataset/val/late_blight/b.PNG": b"\x89PNGdata",
        "dataset/train/Healthy/empty.jpg": b"",
        "dataset/train/Healthy/notes.txt": b"text",
        "dataset/test/Healthy/c.jpg": b"\xff\xd8data",
        "dataset/train/Rust/d.jpg": b"\xff\xd8data",
        "field/A1/30.000000_75.000000/2024-01-01_e.jpg": b"\xff\xd8data",
    }
    for rel, data in files.items():
        full = os.path.join(root, rel)
        os.makedirs(os.path.dirname(full), exist_ok=True)
        with open(full, "wb") as fh:
            fh.write(data)
    listing = read_image_tree(spark, root)
    cat = {r.path: (r.split, r.label) for r in image_catalog(listing).collect()}
    assert cat == {"dataset/train/Healthy/a.jpg": ("train", "Healthy"),
                   "dataset/val/late_blight/b.PNG": ("val", "Late_Blight")}
    q = {r.path: r.reason for r in quarantine(listing).collect()}
    # Zero-length files are not listed by Spark's file sources at all.
    assert "dataset/train/Healthy/empty.jpg" not in cat
    assert q == {"dataset/train/Healthy/notes.txt": "not an image file",
                 "dataset/test/Healthy/c.jpg": "unknown split folder",
                 "dataset/train/Rust/d.jpg": "unknown class folder"}
