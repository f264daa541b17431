"""Stress classifier: training pipeline, folds, importances and decoded output."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from verdant.config import DEFAULTS, MODEL_FEATURES, STRESS_CODES
from verdant.functions.numeric import round_half_even
from verdant.operators.rules import classification_report
from verdant.operators.zones import class_weights

CLASS_ORDER = tuple(STRESS_CODES)          # HEALTHY, MILD_STRESS, STRESSED
PROB_COLUMNS = ("healthy_prob", "mild_stress_prob", "stressed_prob")


def _zero_fill_statement(names=MODEL_FEATURES) -> str:
    cols = ", ".join(f"coalesce(CAST({c} AS DOUBLE), 0D) AS f_{c}" for c in names)
    return f"SELECT *, {cols} FROM __THIS__"


def stress_forest_estimator(trees: int = DEFAULTS.forest_trees, depth: int = DEFAULTS.forest_depth,
                           seed: int = DEFAULTS.seed, names=MODEL_FEATURES) -> Pipeline:
    """Zero-fill, assemble, encode labels alphabetically, forest, decode labels.

    Saving the fitted pipeline keeps the feature order and the label encoding
    with the trees, so a loaded model scores a raw feature table directly.  While it
    grows, the forest remembers each row's node in every tree, which saves going down all
    trees again at each depth.
    """
    fill = SQLTransformer(statement=_zero_fill_statement(names))
    assemble = VectorAssembler(inputCols=[f"f_{c}" for c in names], outputCol="features")
    index = StringIndexer(inputCol="stress_label", outputCol="label",
                          stringOrderType="alphabetAsc")
    forest = RandomForestClassifier(labelCol="label", featuresCol="features", numTrees=trees,
                                    maxDepth=depth, featureSubsetStrategy="sqrt", seed=seed,
                                    weightCol="weight", cacheNodeIds=True)
    return Pipeline(stages=[fill, assemble, index, forest])


def with_class_weights(labelled: DataFrame, label: str = "stress_label") -> DataFrame:
    """Add ``weight`` = N / (k n_c); the weight table has one row per class."""
    return labelled.join(F.broadcast(class_weights(labelled, label).select(label, "weight")),
                         label)


def fit_stress_forest(labelled: DataFrame, **params) -> PipelineModel:
    """Fit the stress forest on site features carrying ``stress_label``."""
    data = with_class_weights(labelled).persist()
    model = stress_forest_estimator(**params).fit(data)
    data.unpersist()
    return model


def model_labels(model: PipelineModel) -> list[str]:
    """Class names in the order of the forest's probability vector."""
    return list(model.stages[2].labels)


def predict(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Score site features: ``predicted_label`` and one probability column per class.

    Classes the training data lacked get probability 0.
    """
    labels = model_labels(model)
    scored = model.transform(features.drop("label", "weight", "stress_label")
                             if "stress_label" in features.columns else features)
    probs = vector_to_array("probability")
    cols = {}
    for name, out in zip(CLASS_ORDER, PROB_COLUMNS):
        cols[out] = probs[labels.index(name)] if name in labels else F.lit(0.0)
    decode = IndexToString(inputCol="prediction", outputCol="predicted_label", labels=labels)
    out = decode.transform(scored).withColumns(cols)
    drop = [c for c in out.columns if c.startswith("f_")] + ["features", "rawPrediction",
                                                              "probability", "prediction"]
    return out.drop(*drop)


def decode_probabilities(df: DataFrame, probs=PROB_COLUMNS) -> DataFrame:
    """Winning label, code, confidence and rounded percentages from class probabilities.

    Ties go to the first class in HEALTHY, MILD_STRESS, STRESSED order.
    Confidence is the winning probability to three decimals (halves to even);
    percentages are rounded to one decimal the same way; ``raw_probs`` keeps
    the unrounded percentages by class name.
    """
    h, m, s = (F.col(c) for c in probs)
    label = (F.when((h >= m) & (h >= s), F.lit("HEALTHY"))
              .when(m >= s, F.lit("MILD_STRESS"))
              .otherwise(F.lit("STRESSED")))
    p = F.greatest(h, m, s)
    codes = F.create_map(*[x for k, v in STRESS_CODES.items() for x in (F.lit(k), F.lit(v))])
    return df.withColumns({
        "stress_label": label,
        "stress_label_code": F.element_at(codes, label).cast("int"),
        "confidence": round_half_even(p, 3),
        "stress_confidence": F.rint(p * F.lit(1000.0)) / F.lit(10.0),
        **{c: F.rint(F.col(c) * F.lit(1000.0)) / F.lit(10.0) for c in probs},
        "raw_probs": F.create_map(*[x for name, c in zip(CLASS_ORDER, probs)
                                    for x in (F.lit(name), F.col(c) * F.lit(100.0))]),
    })


def stratified_folds(df: DataFrame, keys: list[str], label: str = "stress_label",
                     k: int = DEFAULTS.cv_folds, seed: int = DEFAULTS.seed) -> DataFrame:
    """Add ``fold`` in 0..k-1; within a class, fold sizes differ by one at most.

    Rows are ranked within their class by a hash of the key.  The hash also cuts
    each class into ranges, whose counts give every range its first rank, so that a
    class with most of the rows is ranked by many tasks.
    """
    key = F.xxhash64(*[F.col(c) for c in keys], F.lit(seed))
    cut = df.withColumn("_hash", key).withColumn("_range", F.shiftright("_hash", 54))
    counts = cut.groupBy(F.col(label).alias("_class"), F.col("_range").alias("_of")).count()
    before = counts.select("_class", "_of", (F.sum("count").over(
        Window.partitionBy("_class").orderBy("_of")) - F.col("count")).alias("_before"))
    # At most 1,024 ranges of each class.
    placed = cut.join(F.broadcast(before), F.col(label).eqNullSafe(F.col("_class"))
                      & (F.col("_range") == F.col("_of")))
    within = F.row_number().over(Window.partitionBy(label, "_range").orderBy("_hash", *keys))
    return placed.withColumn("fold", F.pmod(F.col("_before") + within - 1, F.lit(k)).cast("int")).drop(
        "_hash", "_range", "_class", "_of", "_before")


def cross_validate(labelled: DataFrame, keys: list[str], k: int = DEFAULTS.cv_folds,
                   parallelism: int = 5, **params) -> DataFrame:
    """Macro F1 of the stress forest on each of ``k`` folds; mean and population deviation."""
    data = stratified_folds(labelled, keys, k=k).persist()

    def run(fold: int) -> float:
        train = data.where(F.col("fold") != fold)
        test = data.where(F.col("fold") == fold)
        model = fit_stress_forest(train, **params)
        scored = predict(model, test.withColumnRenamed("stress_label", "actual"))
        rep = {r["class"]: r for r in classification_report(
            scored, "actual", "predicted_label").collect()}
        return rep["macro avg"]["f1"] if "macro avg" in rep else 0.0

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        scores = list(pool.map(run, range(k)))
    data.unpersist()
    mean = sum(scores) / len(scores)
    std = (sum((x - mean) ** 2 for x in scores) / len(scores)) ** 0.5
    rows = [(i, f) for i, f in enumerate(scores)]
    spark = labelled.sparkSession
    per_fold = spark.createDataFrame(rows, "fold int, macro_f1 double")
    return per_fold.withColumns({"mean_macro_f1": F.lit(mean), "std_macro_f1": F.lit(std)})


def feature_importances(model: PipelineModel, names=MODEL_FEATURES, top: int = 10):
    """The ``top`` largest forest importances, rounded to four decimals."""
    forest = model.stages[3]
    imp = forest.featureImportances.toArray()
    pairs = sorted(zip(names, (float(x) for x in imp)), key=lambda t: (-t[1], t[0]))[:top]
    return [(i + 1, n, float(round(v, 4))) for i, (n, v) in enumerate(pairs)]
