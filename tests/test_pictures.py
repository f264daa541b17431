"""Scoring of pictures, on small files made for these tests."""

import struct
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from verdant.operators.pictures import PictureModel, diagnose_sites, score_pictures
from verdant.plans import images as jobs
from verdant.sources.pictures import PNG_SIGNATURE, decode_png

CLASSES = ("Early_Blight", "Late_Blight", "Healthy")


def png(image, filter_byte=0, depth=8):
    height, width, _ = image.shape
    rows = b"".join(bytes([filter_byte]) + row.tobytes() for row in image)
    header = struct.pack(">IIBBBBB", width, height, depth, 2, 0, 0, 0)
    chunks = (b"IHDR", header), (b"tEXt", b"a note"), (b"IDAT", zlib.compress(rows)), (b"IEND", b"")
    return PNG_SIGNATURE + b"".join(struct.pack(">I", len(body)) + kind + body + struct.pack(
        ">I", zlib.crc32(kind + body)) for kind, body in chunks)


def plain(*colour, size=8):
    return np.full((size, size, 3), colour, np.uint8)


def test_decoder_returns_the_pixels():
    image = np.random.default_rng(1).integers(0, 256, (5, 7, 3), np.uint8)
    assert (decode_png(png(image), 35)[::7, ::5] == image).all()
    assert decode_png(png(image)).shape == (224, 224, 3)


@pytest.mark.parametrize("data, reason", [
    (b"", "empty"), (b"<html>not found</html>", "not a PNG"), (png(plain(1, 2, 3))[:-1], "cut short"),
    (png(plain(1, 2, 3))[:50], "cut short"), (PNG_SIGNATURE, "cut short"),
    (png(plain(1, 2, 3), depth=16), "8-bit"), (png(plain(1, 2, 3), filter_byte=1), "filtered")])
def test_decoder_names_what_is_wrong(data, reason):
    with pytest.raises(ValueError, match=reason):
        decode_png(data)


def brightest_channel():
    """A model that knows a class by its colour and reads files of its own form."""
    def decode(data):
        if len(data) != 3:
            raise OSError("no three colours")
        return np.frombuffer(data, np.uint8)

    return PictureModel(CLASSES, lambda: lambda stack: stack / stack.sum(axis=1, keepdims=True), decode)


def test_supplied_model_and_decoder_decide(spark):
    rows = [("a", b"\xc8\x32\x32"), ("b", b"\x01\x01\x02"), ("c", b"\x05\x05\x01"), ("d", b"x"), ("e", None)]
    found = {r["path"]: r for r in score_pictures(
        spark.createDataFrame(rows, "path string, picture binary"), brightest_channel()).collect()}
    assert [found[p]["label"] for p in "abcde"] == ["Early_Blight", "Healthy", "Early_Blight", None, None]
    assert found["a"]["confidence"] == 66.7
    assert found["b"]["raw_probs"] == {"Early_Blight": 25.0, "Late_Blight": 25.0, "Healthy": 50.0}
    assert found["d"]["problem"] == found["e"]["problem"] == "no three colours"
    assert found["a"]["problem"] is None and found["d"]["raw_probs"] is None


def test_only_photos_of_the_given_sites_are_decoded(spark):
    photos = [("field/A/1.500000_2.000000/1.jpg", b"\x09\x01\x01"), ("field/A/1.500000_2.000000/2.png", b""),
              ("field/B/1.500000_2.000000/3.jpg", b"\x01\x09\x01"), ("field/A/9.000000_9.000000/4.jpg", b"stop"),
              ("field/A/1.500000_2.100000/5.jpg", b"stop"), ("dataset/train/Healthy/6.jpg", b"stop")]
    sites = spark.createDataFrame([(1.5, 2.0), (1.5 + 1e-9, 2.0), (3.0, 4.0)], "lat double, lon double")
    model = brightest_channel()

    def decode(data):
        if data == b"stop":
            raise SystemExit("this photo must not be read")
        return model.decode(data)

    found = diagnose_sites(sites, spark.createDataFrame(photos, "path string, picture binary"),
                           model._replace(decode=decode)).orderBy("lat").collect()
    assert [tuple(r)[2:] for r in found] == [(3, 1, 1, 0, 1), (3, 1, 1, 0, 1), (0, 0, 0, 0, 0)]


def test_trained_model_tells_unseen_leaves_apart(spark, data_root):
    scored = jobs.classify_leaf_images(spark, f"{data_root}/sf0.1").where("split = 'val'")
    right, n, classes = scored.agg(F.avg((F.col("label") == F.col("catalog_label")).cast("int")),
                                   F.count("*"), F.count_distinct("label")).first()
    assert n > 50 and classes == 3 and right > 0.7


def test_unreadable_pictures_are_quarantined(spark, data_root):
    found = jobs.picture_quarantine(spark, f"{data_root}/sf0.1")
    reasons = {r["problem"] for r in found.select("problem").distinct().collect()}
    assert {"empty file", "not a PNG file"} <= reasons
