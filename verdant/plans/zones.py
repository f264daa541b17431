"""Jobs that label sites by health zone and train, save and apply the stress model."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.config import DEFAULTS, MODEL_FEATURES
from verdant.operators import classify as clf
from verdant.operators import zones as zn
from verdant.operators.features import (FEATURE_COLUMNS, PHENOLOGY_COLUMNS, require_sites,
                                        site_features)
from verdant.operators.observations import merge_observations, min_observations, site_key
from verdant.plans.scenes import acquire_observations
from verdant.plans.series import site_table
from verdant.plans.sql_fragments import SITE_TABLE_CTE
from verdant.session import work_dir
from verdant.sources.tables import read_written

N_FEATURES = len(MODEL_FEATURES)


def feature_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """The seventeen model features of every usable site, NULL as 0."""
    sites = site_table(spark, folder, with_phenology=False)
    return zn.feature_matrix(sites).select("lat", "lon", "features")


FEATURE_MATRIX_CTE = SITE_TABLE_CTE + """,
fm AS (
  SELECT lat, lon, [""" + ", ".join(f"coalesce(CAST({c} AS DOUBLE), 0.0)"
                                      for c in MODEL_FEATURES) + """] AS features
  FROM site_table
)"""

FEATURE_MATRIX_SQL = f"WITH {FEATURE_MATRIX_CTE}\nSELECT * FROM fm"


def standardized(sites: DataFrame) -> DataFrame:
    """``sites`` (a site table) with the z-scores of their model features."""
    m = zn.feature_matrix(sites).persist()
    return zn.Standardizer(N_FEATURES).fit(m).transform(m)


def standardize(spark: SparkSession, folder: str) -> DataFrame:
    """Population z-scores of every site's model features; constant features give 0."""
    return standardized(site_table(spark, folder, with_phenology=False)).select("lat", "lon", "z")


STANDARDIZE_CTE = FEATURE_MATRIX_CTE + """,
st AS (SELECT """ + ", ".join(f"avg(features[{j + 1}]) AS m{j}, stddev_pop(features[{j + 1}]) AS s{j}"
                             for j in range(len(MODEL_FEATURES))) + """ FROM fm),
zs AS (
  SELECT lat, lon, [""" + ", ".join(
    f"CASE WHEN s{j} < 1e-12 THEN 0.0 ELSE (features[{j + 1}] - m{j}) / s{j} END"
    for j in range(len(MODEL_FEATURES))) + """] AS z
  FROM fm, st
)"""

STANDARDIZE_SQL = f"WITH {STANDARDIZE_CTE}\nSELECT * FROM zs"


def zone_sites(sites: DataFrame, restarts: int = DEFAULTS.kmeans_restarts) -> DataFrame:
    """``sites`` (a site table) with z-scores, k-means zone and health label."""
    z = require_sites(standardized(sites))
    model = zn.KMeansRestarts(restarts=restarts).fit(z, "z")
    return zn.health_labels(model.assign(z, "z"))


def kmeans_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Three k-means zones of standardized site features, best of twenty restarts."""
    return zone_sites(site_table(spark, folder)).select(
        "lat", "lon", "cluster", "health_score", "stress_label", "stress_label_code")


def zone_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Size and mean silhouette of the zones of :func:`kmeans_zones`."""
    zoned = zone_sites(site_table(spark, folder)).persist()
    return zn.zone_quality(zoned.withColumn("site_key", site_key()), "site_key")


LABELLED_COLUMNS = (*FEATURE_COLUMNS, "cluster", "stress_label", *PHENOLOGY_COLUMNS)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a result table as a CSV folder with a header and no index column."""
    df.write.mode("overwrite").option("header", True).csv(path)


def label_sites(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Label usable sites by health zone, export them, train and save the stress forest.

    Writes ``labelled_sites`` and ``zone_separation`` (CSV) and ``stress_model`` under
    ``out_dir`` (a fresh folder under the checkpoint directory by default) and
    returns the labelled site table.
    """
    out_dir = out_dir or work_dir(spark, "label-sites")
    zoned = zone_sites(site_table(spark, folder)).persist()
    write_csv(zn.zone_separation(zoned), f"{out_dir}/zone_separation")
    labelled = zoned.select(*LABELLED_COLUMNS)
    write_csv(labelled, f"{out_dir}/labelled_sites")
    model = clf.fit_stress_forest(labelled)
    model.write().overwrite().save(f"{out_dir}/stress_model")
    return labelled


def training_sites(spark: SparkSession, folder: str) -> DataFrame:
    return zone_sites(site_table(spark, folder)).select(*LABELLED_COLUMNS).persist()


def train_stress_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the stress forest on zone labels; return each training site's prediction."""
    labelled = training_sites(spark, folder)
    model = clf.fit_stress_forest(labelled)
    scored = clf.predict(model, labelled.withColumnRenamed("stress_label", "zone_label"))
    return clf.decode_probabilities(scored).select(
        "lat", "lon", "zone_label", "predicted_label", "confidence", *clf.PROB_COLUMNS)


def cross_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Macro F1 of the stress forest over five folds, with mean and deviation."""
    return clf.cross_validate(training_sites(spark, folder), ["lat", "lon"])


def top_features(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most important features of the trained stress forest."""
    model = clf.fit_stress_forest(training_sites(spark, folder))
    return spark.createDataFrame(clf.feature_importances(model),
                                 "rank int, feature string, importance double")


def load_stress_model(path: str) -> PipelineModel:
    """Load a saved stress model; a missing path is an error."""
    spark = SparkSession.active()
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if not at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(at):
        raise FileNotFoundError(f"no stress model at {path}")
    return PipelineModel.load(path)


def model_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Train, save, reload: per site, the label from both models and whether they agree."""
    labelled = training_sites(spark, folder)
    model = clf.fit_stress_forest(labelled)
    path = work_dir(spark, "stress-model")
    model.write().overwrite().save(path)
    loaded = load_stress_model(path)
    feats = labelled.drop("stress_label")
    a = clf.predict(model, feats).select("lat", "lon", F.col("predicted_label").alias("trained"),
                                         *[F.col(c).alias(f"{c}_trained") for c in clf.PROB_COLUMNS])
    b = clf.predict(loaded, feats).select("lat", "lon", F.col("predicted_label").alias("loaded"),
                                          *[F.col(c).alias(f"{c}_loaded") for c in clf.PROB_COLUMNS])
    same = (F.col("trained") == F.col("loaded"))
    for c in clf.PROB_COLUMNS:
        same = same & (F.col(f"{c}_trained") == F.col(f"{c}_loaded"))
    return a.join(b, ["lat", "lon"]).select("lat", "lon", "trained", "loaded",
                                            same.alias("same"))


COMPACT_COLUMNS = ("lat", "lon", "ndvi_mean", "ndwi_mean", "evi_mean", "savi_mean", "ndvi_max",
                   "ndvi_min", "dual_stress_fraction", "ndwi_stress_fraction", "stress_label",
                   "stress_confidence", "healthy_prob", "mild_stress_prob", "stressed_prob")
FULL_COLUMNS = ("lat", "lon", "stress_label", "confidence", "stress_label_code", "peak_date",
                "green_up_date", "senescence_date", "peak_ndvi", "season_length",
                *[c for c in FEATURE_COLUMNS if c not in ("lat", "lon", "n_obs")])


def score_sites(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Decoded predictions of a stress model for a site feature table."""
    return clf.decode_probabilities(clf.predict(model, features))


def model_from(sites: DataFrame, model_path: str | None = None) -> PipelineModel:
    """The stress model at ``model_path``, or one trained on the zones of ``sites`` and saved."""
    if model_path is None:
        model_path = work_dir(sites.sparkSession, "stress-model")
        labelled = zone_sites(sites).drop("features", "z")
        clf.fit_stress_forest(labelled).write().overwrite().save(model_path)
    return load_stress_model(model_path)


def predict_sites(spark: SparkSession, folder: str, model_path: str | None = None,
                  out_path: str | None = None) -> DataFrame:
    """Score the folder's exports with a saved stress model; write the compact table.

    Without ``model_path`` a model is first trained on the folder's own zone
    labels and saved, then loaded back for scoring.
    """
    feats = require_sites(site_table(spark, folder, with_phenology=False).persist())
    scored = score_sites(model_from(feats, model_path), feats).select(*COMPACT_COLUMNS).persist()
    write_csv(scored, out_path or work_dir(spark, "predictions"))
    return scored


def predict_and_review(spark: SparkSession, folder: str, model_path: str | None = None,
                       out_dir: str | None = None,
                       threshold: float = DEFAULTS.review_threshold) -> DataFrame:
    """Score exports, add season dates, write the full table and the review queue."""
    out_dir = out_dir or work_dir(spark, "predict-review")
    feats = require_sites(site_table(spark, folder, with_phenology=True).persist())
    full = score_sites(model_from(feats, model_path), feats).select(*FULL_COLUMNS).persist()
    write_csv(full, f"{out_dir}/predictions")
    write_csv(full.where(F.col("confidence") < F.lit(threshold)), f"{out_dir}/review")
    return full


PIXELS_AS_OF = "2024-04-01"
PREDICTION_SCHEMA = ", ".join(f"{c} {'string' if c == 'stress_label' else 'double'}"
                              for c in COMPACT_COLUMNS)


def predict_from_pixels(spark: SparkSession, folder: str, as_of: str = PIXELS_AS_OF,
                        model_path: str | None = None, out_path: str | None = None) -> DataFrame:
    """Sample recent clear scenes, score each sampled point as a site, write the compact table.

    Without ``model_path`` the model is trained on the stored exports of the same
    look-back window, because features that count rows grow with a series.
    """
    out_path = out_path or work_dir(spark, "pixel-predictions")
    export = acquire_observations(spark, folder, as_of)
    usable = min_observations(merge_observations(export), keep_key=True)
    feats = site_features(usable).persist()
    if feats.isEmpty():
        scored = spark.createDataFrame([], PREDICTION_SCHEMA)
    else:
        model = model_from(site_table(spark, folder, as_of=as_of), model_path)
        scored = score_sites(model, feats).select(*COMPACT_COLUMNS)
    scored.write.mode("overwrite").parquet(out_path)
    return read_written(scored, out_path)
