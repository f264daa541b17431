"""Report tables over scored sites: distributions, profiles, heatmaps, texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from verdant.config import INDICES
from verdant.functions.numeric import fixed_decimals, round_half_even
from verdant.operators.stats import grouped_exact_quantiles, scalars

PROFILE_FEATURES = ("ndvi_mean", "ndwi_mean", "evi_mean", "savi_mean", "ndwi_stress_fraction",
                    "dual_stress_fraction")
HEATMAP_FEATURES = ("ndvi_mean", "ndvi_std", "ndvi_max_decline", "ndwi_mean",
                    "ndwi_stress_fraction", "evi_mean", "savi_mean", "dual_stress_fraction")
# Map colour of each stress class; any other label is gray.
LABEL_COLOURS = {"HEALTHY": "green", "MILD_STRESS": "orange", "STRESSED": "red"}


def filter_by_label(scored: DataFrame, labels, col: str = "stress_label") -> DataFrame:
    """Rows whose label is one of ``labels`` (exact, case-sensitive)."""
    labels = list(labels)
    return scored.where(F.col(col).isin(labels) if labels else F.lit(False))


def low_confidence(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Rows whose confidence is strictly below ``threshold``, with the flagged share."""
    flagged = F.col("confidence") < F.lit(threshold)
    scored = scored.persist()
    n, k = scalars(scored, F.count(F.lit(1)), F.count_if(flagged))
    share = k / n if n else None
    return scored.where(flagged).withColumn("flagged_share", F.lit(share).cast("double"))


def label_distribution(scored: DataFrame, col: str = "stress_label") -> DataFrame:
    """Sites per label and their percentage of all sites (k-row table)."""
    counts = scored.groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    return counts.select(col, "n", (F.lit(100.0) * F.col("n") / total).alias("pct"))


def label_profile(scored: DataFrame, col: str = "stress_label",
                  features=PROFILE_FEATURES) -> DataFrame:
    """Mean of each feature per label (NULLs skipped), to three decimals."""
    return scored.groupBy(col).agg(*[round_half_even(F.avg(c), 3).alias(c) for c in features])


def label_heatmap(scored: DataFrame, col: str = "stress_label",
                  features=HEATMAP_FEATURES) -> DataFrame:
    """Feature means per label, min-max scaled across labels (+1e-9 in the span)."""
    means = scored.groupBy(col).agg(*[F.avg(c).alias(c) for c in features])
    long = means.unpivot(col, list(features), "feature", "mean")
    per_feature = Window.partitionBy("feature")
    lo, hi = F.min("mean").over(per_feature), F.max("mean").over(per_feature)
    return long.select(col, "feature", "mean",
                       ((F.col("mean") - lo) / (hi - lo + F.lit(1e-9))).alias("scaled"))


def confidence_by_label(scored: DataFrame, col: str = "stress_label") -> DataFrame:
    """Sites and mean confidence per label, to three decimals."""
    return scored.groupBy(col).agg(F.count(F.lit(1)).alias("n"),
                                   round_half_even(F.avg("confidence"), 3).alias("mean_confidence"))


def site_report(scored: DataFrame) -> DataFrame:
    """Readable label, colour, tooltip and fixed-decimal texts per site."""
    colours = F.create_map(*[x for k, v in LABEL_COLOURS.items() for x in (F.lit(k), F.lit(v))])
    label = F.col("stress_label")
    return scored.select(
        "lat", "lon",
        F.regexp_replace(label, "_", " ").alias("label_text"),
        F.coalesce(F.try_element_at(colours, label), F.lit("gray")).alias("colour"),
        F.concat(label, F.lit(" ("), fixed_decimals("stress_confidence", 1), F.lit("%)"))
        .alias("tooltip"),
        fixed_decimals("lat", 6).alias("lat_text"),
        fixed_decimals("lon", 6).alias("lon_text"),
        fixed_decimals("ndvi_mean", 3).alias("ndvi_text"),
        fixed_decimals("ndwi_mean", 3).alias("ndwi_text"),
        fixed_decimals("evi_mean", 3).alias("evi_text"),
        fixed_decimals("savi_mean", 3).alias("savi_text"),
        fixed_decimals("dual_stress_fraction", 2).alias("dual_text"))


def labelled_series(smoothed: DataFrame, labels: DataFrame, col: str = "stress_label") -> DataFrame:
    """Raw and smoothed values per index in long form, with the site's label or UNKNOWN."""
    stack = ", ".join(f"'{v.upper()}', {v}, {v}_smooth" for v in INDICES)
    long = smoothed.select("lat", "lon", "date", F.expr(
        f"stack({len(INDICES)}, {stack}) AS (index_name, raw, smooth)"))
    return (long.join(labels.select("lat", "lon", col), ["lat", "lon"], "left")
            .withColumn(col, F.coalesce(F.col(col), F.lit("UNKNOWN"))))


FIELD_PHOTO = r"^field/([^/]+)/([^/_]+)_([^/_]+)/[^/]+$"


def field_photos(images: DataFrame) -> DataFrame:
    """Field photos with the area id and the coordinate texts of their folder."""
    p = F.col("path")
    return (images.where(p.rlike(FIELD_PHOTO))
            .select("path", F.regexp_extract(p, FIELD_PHOTO, 1).alias("area_id"),
                    F.regexp_extract(p, FIELD_PHOTO, 2).alias("lat_text"),
                    F.regexp_extract(p, FIELD_PHOTO, 3).alias("lon_text")))


def photos_at_sites(photos: DataFrame, sites: DataFrame) -> DataFrame:
    """Photos whose folder coordinates equal a site's (lat, lon) printed to 6 decimals.

    An equi-join on the printed texts; several sites can print alike.
    """
    keyed = sites.withColumns({"lat_text": fixed_decimals("lat", 6),
                               "lon_text": fixed_decimals("lon", 6)})
    return photos.join(keyed, ["lat_text", "lon_text"])


def describe(table: DataFrame, features) -> DataFrame:
    """Count, mean, sample deviation, extremes and exact quartiles per feature."""
    features = list(features)
    long = table.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value"))
        for c in features])).alias("kv")).select("kv.feature", "kv.value")
    basic = long.groupBy("feature").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"),
        F.max("value").alias("max"))
    qs = grouped_exact_quantiles(long, "feature", "value", [0.25, 0.5, 0.75])
    spark = table.sparkSession
    qrows = [(f, *qs.get(f, [None, None, None])) for f in features]
    qdf = spark.createDataFrame(qrows, "feature string, q25 double, q50 double, q75 double")
    return (basic.join(F.broadcast(qdf), "feature", "right")
            .select("feature", F.coalesce("count", F.lit(0)).cast("long").alias("count"),
                    "mean", "std", "min", "q25", "q50", "q75", "max"))


def histogram(values: DataFrame, col: str, bins: int = 50) -> DataFrame:
    """Equal-width bins over [min, max]; the last bin includes the maximum.

    Every bin appears, empty ones with count 0; a constant column gives one
    bin; no values give no rows.
    """
    spark = values.sparkSession
    schema = "bin int, lower double, upper double, count bigint"
    values = values.persist()
    lo, hi, n = scalars(values, F.min(col), F.max(col), F.count(col))
    if not n:
        return spark.createDataFrame([], schema)
    if lo == hi:
        return spark.createDataFrame([(1, lo, lo, n)], schema)
    w = (hi - lo) / bins
    b = F.least(F.floor((F.col(col) - F.lit(lo)) / F.lit(w)) + 1, F.lit(bins)).cast("int")
    counts = values.where(F.col(col).isNotNull()).groupBy(b.alias("bin")).count()
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return (grid.join(counts, "bin", "left")
            .select("bin", (F.lit(lo) + (F.col("bin") - 1) * F.lit(w)).alias("lower"),
                    (F.lit(lo) + F.col("bin") * F.lit(w)).alias("upper"),
                    F.coalesce("count", F.lit(0)).cast("long").alias("count")))
