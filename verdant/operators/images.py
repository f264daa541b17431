"""Leaf images: catalogue with quarantine, and a classifier on their embeddings."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdant.config import LEAF_CLASSES
from verdant.operators.stats import in_few_tasks

LAYOUT = r"^dataset/([^/]+)/([^/]+)/([^/]+)$"
SPLITS = ("train", "val")
IMAGE_EXTENSION = r"(?i)\.(jpg|jpeg|png)$"


def _canonical_class() -> F.Column:
    cls = F.lower(F.regexp_extract("path", LAYOUT, 2))
    out = None
    for name in LEAF_CLASSES:
        cond = cls == F.lit(name.lower())
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out


def _with_reasons(listing: DataFrame) -> DataFrame:
    p = F.col("path")
    split = F.regexp_extract(p, LAYOUT, 1)
    file = F.regexp_extract(p, LAYOUT, 3)
    reason = (F.when(~p.rlike(LAYOUT), F.lit("unexpected folder layout"))
               .when(~split.isin(*SPLITS), F.lit("unknown split folder"))
               .when(_canonical_class().isNull(), F.lit("unknown class folder"))
               .when(~file.rlike(IMAGE_EXTENSION), F.lit("not an image file"))
               .when(F.coalesce(F.col("length"), F.lit(0)) <= 0, F.lit("empty file")))
    return (listing.where(p.startswith("dataset/"))
            .withColumns({"split": split, "label": _canonical_class(), "reason": reason}))


def image_catalog(listing: DataFrame) -> DataFrame:
    """Training and validation images with split and class from their folders.

    Class folders match ignoring case and get the canonical spelling; only
    .jpg, .jpeg and .png files (any case) with bytes are catalogued.  Field
    photos (outside ``dataset/``) are not part of the catalogue.
    """
    return (_with_reasons(listing).where(F.col("reason").isNull())
            .select("path", "split", "label", F.col("length").cast("long")))


def quarantine(listing: DataFrame) -> DataFrame:
    """Files under ``dataset/`` that cannot be used, with the reason."""
    return (_with_reasons(listing).where(F.col("reason").isNotNull())
            .select("path", F.col("length").cast("long"), "reason"))


def busiest_backbone(embeddings: DataFrame) -> str | None:
    """The backbone covering the most distinct paths (ties: smallest name)."""
    row = (embeddings.groupBy("backbone").agg(F.count_distinct("path").alias("n"))
           .orderBy(F.desc("n"), "backbone").limit(1).collect())
    return row[0]["backbone"] if row else None


def labelled_embeddings(embeddings: DataFrame, catalog: DataFrame, backbone: str) -> DataFrame:
    """One embedding per catalogued image of ``backbone``, with split and label.

    Rows equal in (backbone, path) are copies, so one is kept per path.
    """
    one = (embeddings.where(F.col("backbone") == F.lit(backbone))
           .dropDuplicates(["backbone", "path"]))
    return one.join(catalog.select("path", "split", "label"), "path")


def leaf_classifier(max_iter: int = 200, reg: float = 1e-3) -> Pipeline:
    """Multinomial logistic regression on the embedding, classes in fixed order."""
    index = StringIndexer(inputCol="label", outputCol="label_idx", stringOrderType="alphabetAsc")
    lr = LogisticRegression(featuresCol="features", labelCol="label_idx", family="multinomial",
                            maxIter=max_iter, regParam=reg)
    return Pipeline(stages=[index, lr])


def with_vector(df: DataFrame, col: str = "embedding") -> DataFrame:
    return df.withColumn("features", array_to_vector(F.col(col).cast("array<double>")))


def fit_leaf_classifier(train: DataFrame) -> PipelineModel:
    rows = in_few_tasks(with_vector(train).select("label", "features"))
    model = leaf_classifier().fit(rows)
    rows.unpersist()
    return model


def classifier_classes(model: PipelineModel) -> list[str]:
    return list(model.stages[0].labels)


def classify_with_model(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``prediction``, ``confidence`` and ``probs`` (every leaf class, 0 if unseen)."""
    classes = classifier_classes(model)
    scored = model.stages[1].transform(with_vector(rows))
    arr = vector_to_array("probability")
    probs = F.create_map(*[x for name in LEAF_CLASSES for x in (
        F.lit(name), arr[classes.index(name)] if name in classes else F.lit(0.0))])
    pred = F.element_at(F.array(*[F.lit(c) for c in classes]),
                        (F.col("prediction").cast("int") + 1))
    return (scored.withColumns({"probs": probs, "prediction": pred})
            .withColumn("confidence", F.col("probs")[F.col("prediction")])
            .drop("features", "rawPrediction", "probability"))


def softmax_head(model: PipelineModel):
    """The fitted head as plain arrays: (classes, weights, intercepts)."""
    lr = model.stages[1]
    return (classifier_classes(model), lr.coefficientMatrix.toArray(),
            lr.interceptVector.toArray())
