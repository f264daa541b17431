"""Jobs that cut observation series into forecast windows and splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from verdant.operators.sequences import chronological_split as split_by_time
from verdant.operators.sequences import forecast_windows as cut_windows
from verdant.plans.inputs import usable_observations
from verdant.plans.sql_fragments import USABLE_CTE

FORECAST_LENGTH = 5


def forecast_window_table(spark: SparkSession, folder: str) -> DataFrame:
    return cut_windows(usable_observations(spark, folder), FORECAST_LENGTH)


def forecast_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Windows of the five previous NDVI values and the next as target, per site."""
    return forecast_window_table(spark, folder)


_W = "OVER (PARTITION BY lat, lon ORDER BY date)"
FORECAST_WINDOWS_CTE = USABLE_CTE + f""",
valued AS (SELECT * FROM usable WHERE ndvi IS NOT NULL),
lagged AS (
  SELECT lat, lon, date AS target_date, ndvi AS y, row_number() {_W} - 1 AS p,
         [""" + ", ".join(f"lag(ndvi, {k}) {_W}" for k in range(FORECAST_LENGTH, 0, -1)) + f"""] AS x
  FROM valued
),
fwindows AS (SELECT lat, lon, target_date, x, y FROM lagged WHERE p >= {FORECAST_LENGTH})"""

FORECAST_WINDOWS_SQL = f"WITH {FORECAST_WINDOWS_CTE}\nSELECT * FROM fwindows"


def chronological_split(spark: SparkSession, folder: str) -> DataFrame:
    """Train / val / test by the 0.8 date quantile, applied twice."""
    usable = usable_observations(spark, folder)
    return split_by_time(usable, 0.8).select("lat", "lon", "date", "split")


CHRONOLOGICAL_SPLIT_SQL = f"""WITH {USABLE_CTE},
d AS (SELECT lat, lon, date, CAST(date - DATE '1970-01-01' AS DOUBLE) AS dn FROM usable),
c1 AS (SELECT quantile_cont(dn, 0.8) AS cut1 FROM d),
c2 AS (SELECT quantile_cont(dn, 0.8) AS cut2 FROM d, c1 WHERE dn <= cut1)
SELECT lat, lon, date,
       CASE WHEN dn > cut1 THEN 'test' WHEN dn <= cut2 THEN 'train' ELSE 'val' END AS split
FROM d, c1, c2"""
