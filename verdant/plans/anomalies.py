"""Model-based anomaly jobs: forecast errors and reconstruction errors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.config import DEFAULTS
from verdant.operators import anomaly as an
from verdant.operators import forecast as fc
from verdant.operators.sequences import (MinMaxScaling, chronological_split, forecast_windows,
                                         latest_values, multivariate_windows)
from verdant.plans.inputs import usable_observations
from verdant.plans.weather import WINDOW_FEATURES, WINDOW_LENGTH, joined_observations

BOTTLENECK = 6
#: Latest NDVI values of a site that the forecaster reads.
FORECASTER_VALUES = 10


def _trained_forecaster(usable: DataFrame):
    """Windows by split, and the forecaster fitted on those to train on (None without any)."""
    windows = fc.split_windows(forecast_windows(usable, FORECASTER_VALUES), "target_date").persist()
    train = windows.where(F.col("split") == "train")
    return windows, None if train.isEmpty() else fc.fit_forecaster(train)


def forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Windows by split, with the forecast of a model fitted on those to train on."""
    windows, model = _trained_forecaster(usable_observations(spark, folder))
    if model is None:
        return windows.withColumns({"prediction": F.lit(0.0), "error": F.lit(0.0)})
    return fc.forecast(model, windows)


def stress_outlook(spark: SparkSession, folder: str,
                   threshold: float = DEFAULTS.ndvi_stress) -> DataFrame:
    """The NDVI to expect at every site's next observation, and whether it means stress.

    A forecast follows from a site's latest values alone; sites with fewer of them than the
    forecaster reads have none.
    """
    usable = usable_observations(spark, folder)
    _, model = _trained_forecaster(usable)
    latest = latest_values(usable, FORECASTER_VALUES)
    forecast = (latest.limit(0).withColumn("prediction", F.lit(0.0)) if model is None
                else fc.predict(model, latest))
    return forecast.select(
        "lat", "lon", "last_date", F.element_at("x", -1).alias("last_ndvi"),
        F.col("prediction").alias("ndvi_forecast"),
        (F.col("prediction") < threshold).alias("stress_expected"))


def forecaster_report(spark: SparkSession, folder: str) -> DataFrame:
    """Forecaster's mean squared error in every split, beside that of repeating the last value."""
    repeated = F.col("y") - F.element_at("x", -1)
    found = forecasts(spark, folder).groupBy("split").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.col("error") * F.col("error")).alias("mse"),
        F.avg(repeated * repeated).alias("baseline_mse"))
    splits = spark.createDataFrame([("train",), ("val",), ("test",)], "split string")
    return splits.join(found, "split", "left").select(
        "split", F.coalesce("n", F.lit(0)).cast("long").alias("n_windows"), "mse", "baseline_mse")


def forecast_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a one-step NDVI forecaster on early windows; flag two-sigma errors later.

    Windows are split by target date (train up to the 0.8 quantile, the
    training part split again for validation); the forecaster is fitted on
    train, its validation RMSE is reported, and held-out test windows are
    flagged when their error exceeds the test errors' mean plus two
    deviations.
    """
    scored = forecasts(spark, folder)
    val_rmse = fc.rmse(scored.where(F.col("split") == "val"))
    flagged = an.sigma_flags(scored.where(F.col("split") == "test"))
    return flagged.select("lat", "lon", "target_date", "y", "prediction", "error", "threshold",
                          "anomaly", F.lit(val_rmse).cast("double").alias("val_rmse"))


def reconstruction_anomalies(spark: SparkSession, folder: str,
                             components: int = BOTTLENECK) -> DataFrame:
    """Fit a bottleneck on scaled training windows; flag test windows by error.

    Rows are split by date first; the scaler is fitted on the training rows
    only, windows are cut inside each split, the bottleneck is fitted on
    training windows, and test windows are flagged against the 95th
    percentile of their own reconstruction errors.
    """
    rows = chronological_split(joined_observations(spark, folder), 0.8)
    scaler = MinMaxScaling(WINDOW_FEATURES).fit(rows.where(F.col("split") == "train"))
    scaled = scaler.transform(rows, suffix="")
    windows = multivariate_windows(scaled, WINDOW_FEATURES, WINDOW_LENGTH, within="split").persist()
    model = fc.BottleneckReconstruction(components).fit(windows.where(F.col("split") == "train"))
    test = model.transform(windows.where(F.col("split") == "test"))
    errs = an.reconstruction_error(test, WINDOW_FEATURES)
    flagged = an.percentile_flags(errs, "mse", [f"mae_{f}" for f in WINDOW_FEATURES])
    return flagged.select("lat", "lon", "start_date", "mse", "threshold", "anomaly",
                          "feature_threshold", "flag_ndvi", "flag_temperature", "flag_humidity")
