"""Descriptive jobs over the site feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from verdant.config import SITE_FEATURES
from verdant.operators import reports
from verdant.plans.series import site_table
from verdant.plans.sql_fragments import SITE_TABLE_CTE

HISTOGRAM_BINS = 50


def describe_features(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, sample deviation, extremes and quartiles of each site feature."""
    table = site_table(spark, folder, with_phenology=False).persist()
    return reports.describe(table, SITE_FEATURES)


DESCRIBE_FEATURES_SQL = f"WITH {SITE_TABLE_CTE}\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, CAST(count({c}) AS BIGINT) AS count, avg({c}) AS mean, "
    f"stddev_samp({c}) AS std, min({c}) AS min, quantile_cont({c}, 0.25) AS q25, "
    f"quantile_cont({c}, 0.5) AS q50, quantile_cont({c}, 0.75) AS q75, max({c}) AS max "
    f"FROM site_table" for c in SITE_FEATURES)


def histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Sites in 50 equal-width bins of mean NDVI."""
    table = site_table(spark, folder, with_phenology=False).select("ndvi_mean").persist()
    return reports.histogram(table, "ndvi_mean", HISTOGRAM_BINS)


HISTOGRAM_SQL = f"""WITH {SITE_TABLE_CTE},
v AS (SELECT ndvi_mean AS x FROM site_table WHERE ndvi_mean IS NOT NULL),
b AS (SELECT min(x) AS lo, max(x) AS hi, count(*) AS n, (max(x) - min(x)) / {HISTOGRAM_BINS}.0 AS w
      FROM v),
c AS (SELECT CAST(least(floor((x - lo) / w) + 1, {HISTOGRAM_BINS}) AS INTEGER) AS bin,
             count(*) AS cnt FROM v, b WHERE hi > lo GROUP BY 1),
g AS (SELECT CAST(i AS INTEGER) AS bin FROM range(1, {HISTOGRAM_BINS + 1}) t(i))
SELECT g.bin, lo + (g.bin - 1) * w AS lower, lo + g.bin * w AS upper,
       CAST(coalesce(cnt, 0) AS BIGINT) AS count
FROM g CROSS JOIN b LEFT JOIN c USING (bin) WHERE n > 0 AND hi > lo
UNION ALL
SELECT 1, lo, lo, CAST(n AS BIGINT) FROM b WHERE n > 0 AND hi = lo"""
