"""CSV files with line breaks inside fields, cut into blocks at any place."""

import csv
import io
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from verdant.session import work_dir
from verdant.sources.csv_records import csv_records
from verdant.sources.point_export import read_original_export
from verdant.sources.tables import SchemaMismatch


@pytest.fixture
def small_blocks(spark):
    """Files are read in blocks of a few lines."""
    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    spark.conf.set(name, "64")
    yield
    spark.conf.set(name, before)


def _store(spark, texts):
    """One file for each text, as it is."""
    folder = work_dir(spark, "csv-files")
    for text in texts:
        spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("append").option(
            "lineSep", "\n").text(folder)
    return folder


def _made_up_rows(seed, n):
    draw = random.Random(seed)
    pieces = ["a", "é", ",", '"', '""', "\n", "\n\n", " ", "long field " * 9, "1,2\n3,4"]
    return [[str(k), "".join(draw.choices(pieces, k=draw.randrange(6)))] for k in range(n)]


def test_records_equal_those_of_a_plain_reader(spark, small_blocks):
    files = [_made_up_rows(seed, 40) for seed in range(3)] + [[["0", "x\n" * 200]]]
    texts = []
    for rows in files:
        out = io.StringIO()
        csv.writer(out, lineterminator="\n").writerows([["id", "note"], *rows])
        texts.append(out.getvalue())
    folder = _store(spark, texts)
    blocks = spark.read.text(folder).select("_metadata.file_path", "_metadata.file_block_start").distinct()
    assert blocks.count() > 50
    found = csv_records(spark, [folder]).collect()
    assert Counter(r["record"] for r in found if r["is_first"]) == {"id,note": len(files)}
    got = Counter(tuple(next(csv.reader(io.StringIO(r["record"])))) for r in found if not r["is_first"])
    assert got == Counter(tuple(row) for rows in files for row in rows)


def test_exports_with_line_breaks_in_fields_are_split(spark, small_blocks):
    # Made-up export: the geometry is written over several lines.
    geo = '"{""type"":""Point"",\n""coordinates"":\n[75.25,30.5]}"'
    lines = [f"{30 + k / 8},75.25,2024-01-01,0.5,,,0.25,{geo}" for k in range(30)]
    folder = _store(spark, ["\n".join(["lat,lon,date,NDVI,NDWI,EVI,SAVI,.geo", *lines])])
    got = read_original_export(spark, folder)
    assert sorted(r["lat"] for r in got.collect()) == [30 + k / 8 for k in range(30)]
    row, = got.select("ndvi", "ndwi", "savi", "geo").distinct().collect()
    assert tuple(row) == (0.5, None, 0.25, '{"type":"Point",\n"coordinates":\n[75.25,30.5]}')
    assert got.where(F.col("date") != "2024-01-01").isEmpty()


def test_a_field_that_is_never_closed_is_an_error(spark):
    folder = _store(spark, ['lat,lon,date,NDVI,NDWI,EVI,SAVI\n1,2,2024-01-01,"0.5,,,0.25\n1,2,2024-01-02,0,0,0,0'])
    with pytest.raises(SchemaMismatch, match="never closed"):
        read_original_export(spark, folder)
