"""Rule-based stress labels on observations, their box statistics and metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from verdant.functions.numeric import round_half_even
from verdant.operators.stats import exact_quantiles

GROUP_KEY = "group_key"


def rule_labels(obs: DataFrame, low: float = 0.3, drop: float = 0.25,
                recovery: float = 0.75) -> DataFrame:
    """Label observations 0 (stressed) or 1 and add the lag features.

    Sites are grouped by coordinates snapped to three decimals (halves to
    even); inside a group rows are ordered by date, lat and lon.  A row is
    stressed when NDVI is below ``low``, or when it dropped by at least
    ``drop`` relative to the previous row and the next row stays below
    ``recovery`` times the previous one.  Rows lacking a neighbour are then
    dropped, isolated stressed rows between two unstressed ones are relabelled
    1 (one pass: a flip needs its neighbours already 1, so flips cannot
    cascade), and the three-row mean is taken over the remaining rows.  Both
    window stages share one exchange and one sort on the group key.
    """
    df = obs.withColumns({
        "lat_r": round_half_even("lat", 3),
        "lon_r": round_half_even("lon", 3),
    })
    df = df.withColumn(GROUP_KEY, F.concat_ws(",", (F.col("lat_r") + F.lit(0.0)).cast("string"),
                                              (F.col("lon_r") + F.lit(0.0)).cast("string")))
    w = Window.partitionBy(GROUP_KEY).orderBy("date", "lat", "lon")
    v = F.col("ndvi")
    prev, nxt = F.lag(v, 1).over(w), F.lead(v, 1).over(w)
    df = df.withColumns({"prev_ndvi": prev, "next_ndvi": nxt})
    rel_drop = F.try_divide(F.col("prev_ndvi") - v, F.col("prev_ndvi") + F.lit(1e-6))
    stressed = (v < F.lit(low)) | ((rel_drop >= F.lit(drop))
                                   & (F.col("next_ndvi") < F.lit(recovery) * F.col("prev_ndvi")))
    df = df.withColumns({"ndvi_drop": rel_drop,
                         "label": F.when(stressed, F.lit(0)).otherwise(F.lit(1))})
    kept = df.where(F.col("prev_ndvi").isNotNull() & F.col("next_ndvi").isNotNull())
    lab_prev, lab_next = F.lag("label", 1).over(w), F.lead("label", 1).over(w)
    three = w.rowsBetween(-2, 0)
    return kept.withColumns({
        "label": F.when((F.col("label") == 0) & (lab_prev == 1) & (lab_next == 1), F.lit(1))
                  .otherwise(F.col("label")).cast("int"),
        "ndvi_mean_3": F.when(F.count(v).over(three) == 3, F.avg(v).over(three)),
        "month": F.month("date"),
        "ndvi_diff": v - F.col("prev_ndvi"),
    })


def box_stats(df: DataFrame, group: str, value: str) -> DataFrame:
    """Quartiles, 1.5-IQR whiskers and outlier counts of ``value`` per group.

    Quartiles are exact (linear interpolation between order statistics),
    computed per group with the distributed selection of
    :func:`verdant.operators.stats.exact_quantiles`; groups are the few rule
    labels, so the loop over them is bounded by the number of classes.  The
    whiskers and counts are one grouped aggregate against the broadcast
    per-group fences.
    """
    vals = df.where(F.col(value).isNotNull()).persist()
    groups = [r[0] for r in vals.select(group).distinct().collect()]
    rows = []
    for g in groups:
        q1, med, q3 = exact_quantiles(vals.where(F.col(group) == F.lit(g)), value,
                                      [0.25, 0.5, 0.75])
        rows.append((g, q1, med, q3))
    spark = df.sparkSession
    gtype = dict(df.dtypes)[group]
    fences = spark.createDataFrame(rows, f"{group} {gtype}, q1 double, median double, q3 double")
    fences = fences.withColumns({"iqr": F.col("q3") - F.col("q1")})
    fences = fences.withColumns({"lo": F.col("q1") - F.lit(1.5) * F.col("iqr"),
                                 "hi": F.col("q3") + F.lit(1.5) * F.col("iqr")})
    v = F.col(value)
    agg = (vals.join(F.broadcast(fences), group)
           .groupBy(group, "q1", "median", "q3", "iqr")
           .agg(F.count(F.lit(1)).alias("n"),
                F.min(F.when(v >= F.col("lo"), v)).alias("whisker_low"),
                F.max(F.when(v <= F.col("hi"), v)).alias("whisker_high"),
                F.count_if((v < F.col("lo")) | (v > F.col("hi"))).alias("n_outliers")))
    return agg.select(group, "n", "q1", "median", "q3", "iqr", "whisker_low",
                      "whisker_high", "n_outliers")


def classification_report(df: DataFrame, actual: str, predicted: str) -> DataFrame:
    """Accuracy, and precision, recall, F1 and support per class, macro and weighted.

    The confusion counts (classes x classes rows) are the only thing brought
    to the driver; the report is built from them.  A metric whose
    denominator is zero is 0.
    """
    pairs = (df.groupBy(F.col(actual).cast("string").alias("a"),
                        F.col(predicted).cast("string").alias("p"))
             .count().collect())
    total = sum(r["count"] for r in pairs)
    classes = sorted({r["a"] for r in pairs} | {r["p"] for r in pairs},
                     key=lambda c: (c is None, c))
    rows = []

    def ratio(a, b):
        return a / b if b else 0.0

    for c in classes:
        tp = sum(r["count"] for r in pairs if r["a"] == c and r["p"] == c)
        pred_c = sum(r["count"] for r in pairs if r["p"] == c)
        support = sum(r["count"] for r in pairs if r["a"] == c)
        prec, rec = ratio(tp, pred_c), ratio(tp, support)
        rows.append((c, prec, rec, ratio(2 * prec * rec, prec + rec), support))
    if rows:
        k = len(rows)
        rows.append(("macro avg", sum(r[1] for r in rows) / k, sum(r[2] for r in rows) / k,
                     sum(r[3] for r in rows) / k, total))
        cls_rows = rows[:k]
        rows.append(("weighted avg",
                     ratio(sum(r[1] * r[4] for r in cls_rows), total),
                     ratio(sum(r[2] * r[4] for r in cls_rows), total),
                     ratio(sum(r[3] * r[4] for r in cls_rows), total), total))
        correct = sum(r["count"] for r in pairs if r["a"] == r["p"] and r["a"] is not None)
        rows.append(("accuracy", None, None, ratio(correct, total), total))
    return df.sparkSession.createDataFrame(
        rows, "class string, precision double, recall double, f1 double, support bigint")


def macro_f1(df: DataFrame, actual: str, predicted: str) -> float:
    """Macro-averaged F1 over the classes present in either column."""
    rep = {r["class"]: r for r in classification_report(df, actual, predicted).collect()}
    return rep["macro avg"]["f1"] if "macro avg" in rep else 0.0
