"""Jobs over rule-labelled observations: labels, box statistics, splits, forest."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.config import BANDS
from verdant.operators import rules
from verdant.operators.sequences import random_split as split_rows
from verdant.plans.inputs import clean_observations
from verdant.plans.sql_fragments import CLEAN_OBSERVATIONS_CTE
from verdant.session import work_dir

RULE_COLUMNS = ("lat_r", "lon_r", "lat", "lon", "date", *BANDS, "ndvi", "prev_ndvi",
                "next_ndvi", "ndvi_drop", "label", "ndvi_mean_3", "month", "ndvi_diff")

# Inputs of the observation forest, in the order the model expects.
OBSERVATION_FEATURES = (*BANDS, "prev_ndvi", "ndvi_diff", "ndvi_mean_3", "month")
TEST_FRACTION = 0.2
SEED = 42


def rule_labelled(spark: SparkSession, folder: str) -> DataFrame:
    return rules.rule_labels(clean_observations(spark, folder))


def rule_label_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Observations labelled stressed (0) or not (1), despiked, with lag features."""
    return rule_labelled(spark, folder).select(*RULE_COLUMNS)


_G = "PARTITION BY lat_r, lon_r ORDER BY date, lat, lon"
RULE_LABELS_CTE = CLEAN_OBSERVATIONS_CTE + f""",
snapped AS (
  SELECT *, round_even(lat * 1000.0, 0) / 1000.0 AS lat_r,
         round_even(lon * 1000.0, 0) / 1000.0 AS lon_r FROM clean
),
neighbours AS (
  SELECT *, lag(ndvi) OVER ({_G}) AS prev_ndvi, lead(ndvi) OVER ({_G}) AS next_ndvi FROM snapped
),
labelled AS (
  SELECT *, (prev_ndvi - ndvi) / (prev_ndvi + 1e-6) AS ndvi_drop,
    CASE WHEN ndvi < 0.3::DOUBLE
           OR ((prev_ndvi - ndvi) / (prev_ndvi + 1e-6) >= 0.25::DOUBLE
               AND next_ndvi < 0.75::DOUBLE * prev_ndvi) THEN 0 ELSE 1 END AS raw_label
  FROM neighbours
),
remaining AS (SELECT * FROM labelled WHERE prev_ndvi IS NOT NULL AND next_ndvi IS NOT NULL),
rule_rows AS (
  SELECT lat_r, lon_r, lat, lon, date, b2, b3, b4, b8, b11, b12, ndvi, prev_ndvi, next_ndvi,
    ndvi_drop,
    CAST(CASE WHEN raw_label = 0 AND lag(raw_label) OVER ({_G}) = 1
                   AND lead(raw_label) OVER ({_G}) = 1 THEN 1 ELSE raw_label END AS INTEGER) AS label,
    CASE WHEN count(ndvi) OVER ({_G} ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) = 3
         THEN avg(ndvi) OVER ({_G} ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END AS ndvi_mean_3,
    CAST(month(date) AS INTEGER) AS month, ndvi - prev_ndvi AS ndvi_diff
  FROM remaining
)"""

RULE_LABEL_OBSERVATIONS_SQL = f"WITH {RULE_LABELS_CTE}\nSELECT * FROM rule_rows"


def box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Box-plot statistics of NDVI per rule label."""
    return rules.box_stats(rule_labelled(spark, folder), "label", "ndvi")


BOX_STATS_SQL = f"""WITH {RULE_LABELS_CTE},
v AS (SELECT label, ndvi FROM rule_rows WHERE ndvi IS NOT NULL),
q AS (SELECT label, quantile_cont(ndvi, 0.25) AS q1, quantile_cont(ndvi, 0.5) AS median,
             quantile_cont(ndvi, 0.75) AS q3 FROM v GROUP BY label),
f AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.label, CAST(count(*) AS BIGINT) AS n, f.q1, f.median, f.q3, f.iqr,
       min(v.ndvi) FILTER (WHERE v.ndvi >= f.lo) AS whisker_low,
       max(v.ndvi) FILTER (WHERE v.ndvi <= f.hi) AS whisker_high,
       CAST(count(*) FILTER (WHERE v.ndvi < f.lo OR v.ndvi > f.hi) AS BIGINT) AS n_outliers
FROM v JOIN f USING (label) GROUP BY f.label, f.q1, f.median, f.q3, f.iqr"""


def random_split(spark: SparkSession, folder: str) -> DataFrame:
    """Seeded 80/20 train/test assignment of rule-labelled rows by their key."""
    rows = rule_labelled(spark, folder)
    return split_rows(rows, ["lat", "lon", "date"], TEST_FRACTION, SEED).select(
        "lat", "lon", "date", "split")


def observation_forest_rows(rows: DataFrame) -> DataFrame:
    """Rule-labelled rows complete in every model input and the label."""
    complete = rows
    for c in (*OBSERVATION_FEATURES, "label"):
        complete = complete.where(F.col(c).isNotNull())
    return complete


def fit_observation_forest(train: DataFrame, trees: int = 100, seed: int = SEED) -> PipelineModel:
    """Random forest predicting the rule label from bands and lag features."""
    assembler = VectorAssembler(inputCols=list(OBSERVATION_FEATURES), outputCol="features")
    forest = RandomForestClassifier(labelCol="label", featuresCol="features", numTrees=trees,
                                    seed=seed)
    return Pipeline(stages=[assembler, forest]).fit(train)


def train_observation_forest(spark: SparkSession, folder: str,
                             model_path: str | None = None) -> DataFrame:
    """Fit the observation forest on the train split and report on the test split.

    The fitted pipeline (assembler with its feature order, and the forest) is
    saved; the hold-out report is returned.
    """
    rows = split_rows(observation_forest_rows(rule_labelled(spark, folder)),
                      ["lat", "lon", "date"], TEST_FRACTION, SEED).persist()
    train = rows.where(F.col("split") == "train")
    test = rows.where(F.col("split") == "test")
    model = fit_observation_forest(train)
    model.write().overwrite().save(model_path or work_dir(spark, "observation-forest"))
    scored = model.transform(test).withColumn("predicted", F.col("prediction").cast("int"))
    return rules.classification_report(scored, "label", "predicted")
