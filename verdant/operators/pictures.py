"""Scoring of pictures with a model and a decoder that the caller supplies.

Pictures are decoded and scored in batches inside the Python workers, and each worker
loads the model once.  Pixels never leave a worker: a picture goes in as bytes and
comes out as one number for each class.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from verdant.config import LEAF_CLASSES
from verdant.operators.images import fit_leaf_classifier, softmax_head
from verdant.operators.reports import field_photos, photos_at_sites
from verdant.operators.stats import scalars
from verdant.sources.pictures import decode_png

VALUES = T.StructType([T.StructField("values", T.ArrayType(T.DoubleType())),
                       T.StructField("problem", T.StringType())])

#: Pictures that are held as pixels at a time.
BATCH = 64


class PictureModel(NamedTuple):
    """A model for pictures.

    ``load`` runs once in each worker and returns a function from a stack of pictures
    to one row of probabilities for each, in the order of ``classes``.  ``decode`` turns a
    file's bytes into pixels and raises an exception for a file that it cannot read.
    """

    classes: tuple[str, ...]
    load: Callable[[], Callable[[np.ndarray], np.ndarray]]
    decode: Callable[[bytes], np.ndarray] = decode_png


def picture_values(pictures: DataFrame, model: PictureModel) -> DataFrame:
    """Add ``values``, what the model gives for each picture, or the ``problem`` with it."""
    def worker():
        apply = model.load()

        def predict(files: np.ndarray) -> dict[str, np.ndarray]:
            values = np.full((len(files), len(model.classes)), np.nan)
            problems = np.full(len(files), None, dtype=object)
            images, places = [], []
            for i, data in enumerate(files):
                try:
                    images.append(model.decode(data or b""))
                    places.append(i)
                except Exception as error:  # whatever the caller's decoder raises
                    problems[i] = str(error) or type(error).__name__
            if images:
                values[places] = apply(np.stack(images))
            return {"values": values, "problem": problems}

        return predict

    scored = predict_batch_udf(worker, return_type=VALUES, batch_size=BATCH)(F.col("picture"))
    return pictures.withColumn("scored", scored).select(
        *pictures.columns, F.when(F.col("scored.problem").isNull(), F.col("scored.values"))
        .alias("values"), "scored.problem")


def score_pictures(pictures: DataFrame, model: PictureModel) -> DataFrame:
    """Replace ``picture`` by ``label``, ``confidence``, ``raw_probs`` and ``problem``.

    The likeliest class is the label (ties: the first).  ``confidence`` and the
    probabilities by class are percentages to one decimal.  For a picture that cannot be
    decoded, ``problem`` says why and the other columns are NULL.
    """
    names = F.array(*map(F.lit, model.classes))
    best = F.array_max("values")
    return picture_values(pictures, model).withColumns({
        "label": F.get(names, (F.array_position("values", best) - 1).cast("int")),
        "confidence": F.rint(best * 1000) / 10,
        "raw_probs": F.when(best.isNotNull(), F.map_from_arrays(
            names, F.transform("values", lambda p: F.rint(p * 1000) / 10))),
    }).drop("picture", "values").select(
        *[c for c in pictures.columns if c != "picture"], "label", "confidence", "raw_probs",
        "problem")


def colour_shares(images: np.ndarray) -> np.ndarray:
    """Share of each picture's pixels in each of 64 colours."""
    r, g, b = np.moveaxis(images >> 6, -1, 0).astype(np.int64)
    colours = (r * 16 + g * 4 + b).reshape(len(images), -1)
    colours += 64 * np.arange(len(images))[:, None]
    return np.bincount(colours.ravel(), minlength=64 * len(images)).reshape(-1, 64) / (
        colours.shape[1])


def fit_colour_classifier(pictures: DataFrame,
                          decode: Callable[[bytes], np.ndarray] = decode_png) -> PipelineModel:
    """Fit a leaf classifier on the colours of ``pictures``, which have a ``label``."""
    colours = PictureModel(tuple(map(str, range(64))), lambda: colour_shares, decode)
    known = picture_values(pictures, colours).where("problem is null")
    return fit_leaf_classifier(known.select("label", F.col("values").alias("embedding")))


def colour_model(fitted: PipelineModel) -> PictureModel:
    """The model for pictures that a fitted colour classifier stands for."""
    classes, weights, intercepts = softmax_head(fitted)

    def probabilities(images: np.ndarray) -> np.ndarray:
        scores = colour_shares(images) @ weights.T + intercepts
        powers = np.exp(scores - scores.max(axis=1, keepdims=True))
        return powers / powers.sum(axis=1, keepdims=True)

    return PictureModel(tuple(classes), lambda: probabilities)


def diagnose_sites(sites: DataFrame, pictures: DataFrame, model: PictureModel) -> DataFrame:
    """Count the diseases that a model finds on the field photos taken at each site.

    Returns one row for each of ``sites`` (``lat``, ``lon``), also without photos:
    ``n_photos``, the number of photos given each leaf class, and ``unreadable``.  A photo
    whose printed coordinates fit several sites counts for each.

    Photos are chosen by their paths alone.  The scan for their bytes skips row groups
    outside the range of these paths, and only chosen photos are decoded and scored.
    """
    sites = sites.select("lat", "lon").persist()
    photos = photos_at_sites(field_photos(pictures.select("path")), sites).select(
        "lat", "lon", "path").persist()
    first, last = scalars(photos, F.min("path"), F.max("path"))
    chosen = pictures.where(F.col("path").between(F.lit(first), F.lit(last))).join(
        photos.select("path").distinct(), "path", "left_semi")
    found = photos.join(score_pictures(chosen, model), "path", "left")
    counts = {name.lower(): F.count_if(F.col("label") == name) for name in LEAF_CLASSES}
    counts |= {"n_photos": F.count(F.lit(1)), "unreadable": F.count_if(F.col("problem").isNotNull())}
    columns = ("n_photos", *[name.lower() for name in LEAF_CLASSES], "unreadable")
    return (sites.join(found.groupBy("lat", "lon").agg(
        *[counts[c].alias(c) for c in columns]), ["lat", "lon"], "left").fillna(0, list(columns))
        .select("lat", "lon", *columns))
