"""Sequence models: one-step NDVI forecaster and bottleneck reconstruction.

Both are fitted on the training split of the windows only.  The forecaster
is a linear regression on the window's values; the reconstruction model
projects centred, flattened windows onto their leading principal components
and back.  Only the fitted coefficients (a few dozen numbers for the
forecaster, a d x d projection for the reconstruction) reach the driver.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from verdant.operators.sequences import chronological_split


def split_windows(windows: DataFrame, date_col: str, q: float = 0.8) -> DataFrame:
    """Chronological train / val / test split of windows by their date."""
    return chronological_split(windows.withColumn("date", F.col(date_col)), q).drop("date")


def fit_forecaster(train: DataFrame, reg: float = 0.0):
    """Linear one-step forecaster of ``y`` from the window ``x``."""
    data = train.select(array_to_vector("x").alias("features"), F.col("y").alias("label"))
    return LinearRegression(regParam=reg, featuresCol="features", labelCol="label").fit(data)


def predict(model, windows: DataFrame) -> DataFrame:
    """Add ``prediction``, the value that follows ``x``."""
    return model.transform(windows.withColumn("features", array_to_vector("x"))).drop("features")


def forecast(model, windows: DataFrame) -> DataFrame:
    """Add ``prediction`` and ``error`` = |y - prediction|."""
    return predict(model, windows).withColumn("error", F.abs(F.col("y") - F.col("prediction")))


def rmse(scored: DataFrame) -> float | None:
    (v,) = scored.agg(F.sqrt(F.avg(F.col("error") * F.col("error")))).first()
    return v


class BottleneckReconstruction:
    """Principal-component bottleneck for flattened multivariate windows."""

    def __init__(self, components: int = 6):
        self.k = components
        self.mean: np.ndarray | None = None
        self.projection: np.ndarray | None = None

    def fit(self, windows: DataFrame, col: str = "x") -> "BottleneckReconstruction":
        flat = windows.select(array_to_vector(F.flatten(col)).alias("v")).persist()
        self.mean = np.asarray(flat.select(Summarizer.mean(F.col("v")).alias("m"))
                               .first()["m"].toArray())
        d = len(self.mean)
        # PCA works on the covariance, so centring does not change the components.
        pcs = PCA(k=min(self.k, d), inputCol="v", outputCol="pc").fit(flat).pc.toArray()
        self.projection = pcs @ pcs.T              # d x d, projects onto the bottleneck
        flat.unpersist()
        return self

    def transform(self, windows: DataFrame, col: str = "x", out: str = "recon") -> DataFrame:
        mean, proj = self.mean, self.projection

        @F.pandas_udf(T.ArrayType(T.ArrayType(T.DoubleType())))
        def reconstruct(x: pd.Series) -> pd.Series:
            if len(x) == 0:
                return pd.Series([], dtype=object)
            shape = (len(x[0]), len(x[0][0]))
            flat = np.stack([np.concatenate([np.asarray(s, dtype=float) for s in w]) for w in x])
            rec = (flat - mean) @ proj + mean
            return pd.Series([r.reshape(shape).tolist() for r in rec])

        return windows.withColumn(out, reconstruct(F.col(col)))
