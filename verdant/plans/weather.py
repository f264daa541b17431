"""Jobs over stored weather responses and their join with observations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.operators.features import site_features
from verdant.operators.sequences import MinMaxScaling, multivariate_windows
from verdant.operators.series import whole_site
from verdant.operators.weather import (WEATHER_COLUMNS, attach_weather, daily_weather,
                                       weather_of_seasons)
from verdant.plans.inputs import clean_observations, usable_observations
from verdant.plans.sql_fragments import CLEAN_OBSERVATIONS_CTE, SITE_TABLE_CTE
from verdant.session import work_dir
from verdant.sources.tables import read_written, table_path, write_partitions
from verdant.sources.weather import PARAMETERS, quarantined_responses, read_weather_responses

WINDOW_FEATURES = ["ndvi", "temperature", "humidity"]
WINDOW_LENGTH = 10


def responses(spark: SparkSession, folder: str) -> DataFrame:
    return read_weather_responses(spark, table_path(folder, "weather_responses"))


def weather_daily_table(spark: SparkSession, folder: str) -> DataFrame:
    return daily_weather(responses(spark, folder))


def weather_daily(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Write daily temperature, humidity and precipitation per area from usable responses.

    Returns the table at ``out_path`` (by default a new one) as it is after the write.
    """
    out_path = out_path or work_dir(spark, "weather-daily")
    daily = weather_daily_table(spark, folder)
    write_weather_daily(daily, out_path)
    return read_written(daily, out_path)


def weather_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Responses that cannot be used, with the reason."""
    return quarantined_responses(responses(spark, folder))


def write_weather_daily(daily: DataFrame, path: str) -> None:
    """Write the daily weather table, one folder per area; other areas stay as they are.

    The id is also kept in the files, since a folder's name cannot tell '' from NULL.
    """
    write_partitions(daily.withColumn("folder_area", F.col("area_id")), path, ["folder_area"])


WEATHER_DAILY_CTE = """
usable_responses AS (
  SELECT request_id, area_id, fetched_at, body,
         coalesce(TRY_CAST(json_extract(body, '$.header.fill_value') AS DOUBLE), -999.0) AS fill
  FROM weather_responses
  WHERE status = 200 AND body IS NOT NULL AND json_valid(body)
    AND json_type(body, '$.properties.parameter') = 'OBJECT'
),
response_days AS (
  SELECT DISTINCT request_id, area_id, fetched_at, body, fill, k FROM (
    SELECT *, unnest(list_concat(
      CASE WHEN json_type(body, '$.properties.parameter.T2M') = 'OBJECT'
           THEN json_keys(body, '$.properties.parameter.T2M') ELSE [] END,
      CASE WHEN json_type(body, '$.properties.parameter.RH2M') = 'OBJECT'
           THEN json_keys(body, '$.properties.parameter.RH2M') ELSE [] END,
      CASE WHEN json_type(body, '$.properties.parameter.PRECTOTCORR') = 'OBJECT'
           THEN json_keys(body, '$.properties.parameter.PRECTOTCORR') ELSE [] END)) AS k
    FROM usable_responses)
),
response_values AS (
  SELECT request_id, area_id, fetched_at, TRY_CAST(try_strptime(k, '%Y%m%d') AS DATE) AS date,
""" + ",\n".join(
    f"    CASE WHEN TRY_CAST(json_extract(body, '$.properties.parameter.{p}.\"' || k || '\"') AS DOUBLE)"
    f" = fill THEN NULL ELSE TRY_CAST(json_extract(body, '$.properties.parameter.{p}.\"' || k || '\"')"
    f" AS DOUBLE) END AS {name}"
    for p, name in PARAMETERS.items()) + """
  FROM response_days
),
ranked_values AS (
  SELECT *, row_number() OVER (PARTITION BY area_id, date
                               ORDER BY fetched_at DESC, request_id DESC) AS rn
  FROM response_values WHERE date IS NOT NULL
),
weather AS (
  SELECT area_id, date, temperature, humidity, precipitation, request_id
  FROM ranked_values WHERE rn = 1
)"""

WEATHER_DAILY_SQL = f"WITH {WEATHER_DAILY_CTE}\nSELECT * FROM weather"


def joined_observations(spark: SparkSession, folder: str) -> DataFrame:
    obs = clean_observations(spark, folder)
    return attach_weather(obs, weather_daily_table(spark, folder))


def weather_joined_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Every clean observation with its area's weather that day, or NULLs."""
    return joined_observations(spark, folder).select(
        "lat", "lon", "date", "area_id", "ndvi", "ndwi", "evi", "savi", *WEATHER_COLUMNS)


WEATHER_JOINED_CTE = CLEAN_OBSERVATIONS_CTE + ",\n" + WEATHER_DAILY_CTE + """,
joined AS (
  SELECT c.lat, c.lon, c.date, c.area_id, c.ndvi, c.ndwi, c.evi, c.savi,
         w.temperature, w.humidity, w.precipitation
  FROM clean c LEFT JOIN weather w ON c.area_id = w.area_id AND c.date = w.date
)"""

WEATHER_JOINED_OBSERVATIONS_SQL = f"WITH {WEATHER_JOINED_CTE}\nSELECT * FROM joined"


def season_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Each site's greenness and stress beside the weather of its growing season."""
    usable = usable_observations(spark, folder).withColumn(
        "area_id", F.min("area_id").over(whole_site()))
    seasons = site_features(usable, with_phenology=True, within=("area_id",)).select(
        "lat", "lon", "area_id", "green_up_date", "senescence_date", "ndvi_mean",
        "dual_stress_fraction")
    return weather_of_seasons(seasons, weather_daily_table(spark, folder))


SEASON_WEATHER_SQL = f"""WITH {SITE_TABLE_CTE}, {WEATHER_DAILY_CTE},
areas AS (SELECT lat, lon, min(area_id) AS area_id FROM clean GROUP BY lat, lon)
SELECT s.lat, s.lon, a.area_id, s.green_up_date, s.senescence_date, s.ndvi_mean,
       s.dual_stress_fraction, count(w.date) AS weather_days,
       avg(w.temperature) AS temperature_mean, avg(w.humidity) AS humidity_mean,
       sum(w.precipitation) AS precipitation_total, count(w.precipitation) AS precipitation_days
FROM site_table s JOIN areas a USING (lat, lon)
LEFT JOIN weather w ON w.area_id = a.area_id AND w.date BETWEEN s.green_up_date AND s.senescence_date
GROUP BY ALL"""


def minmax_scale(spark: SparkSession, folder: str) -> DataFrame:
    """NDVI, temperature and humidity scaled to [0, 1] by their global range."""
    joined = joined_observations(spark, folder)
    scaler = MinMaxScaling(WINDOW_FEATURES).fit(joined)
    return scaler.transform(joined).select(
        "lat", "lon", "date", *[f"{c}_scaled" for c in WINDOW_FEATURES])


MINMAX_SCALE_SQL = f"""WITH {WEATHER_JOINED_CTE},
b AS (SELECT min(ndvi) AS n0, max(ndvi) AS n1, min(temperature) AS t0, max(temperature) AS t1,
             min(humidity) AS h0, max(humidity) AS h1 FROM joined)
SELECT lat, lon, date,
  CASE WHEN ndvi IS NULL THEN NULL WHEN n1 = n0 THEN 0.0 ELSE (ndvi - n0) / (n1 - n0) END AS ndvi_scaled,
  CASE WHEN temperature IS NULL THEN NULL WHEN t1 = t0 THEN 0.0
       ELSE (temperature - t0) / (t1 - t0) END AS temperature_scaled,
  CASE WHEN humidity IS NULL THEN NULL WHEN h1 = h0 THEN 0.0
       ELSE (humidity - h0) / (h1 - h0) END AS humidity_scaled
FROM joined, b"""


def window_table(spark: SparkSession, folder: str) -> DataFrame:
    return multivariate_windows(joined_observations(spark, folder), WINDOW_FEATURES,
                                WINDOW_LENGTH)


def multivariate_windows_job(spark: SparkSession, folder: str) -> DataFrame:
    """Sliding ten-step windows of [ndvi, temperature, humidity] per site."""
    return window_table(spark, folder)


_W = "OVER (PARTITION BY lat, lon ORDER BY date)"
MULTIVARIATE_WINDOWS_CTE = WEATHER_JOINED_CTE + f""",
complete_rows AS (
  SELECT * FROM joined
  WHERE ndvi IS NOT NULL AND temperature IS NOT NULL AND humidity IS NOT NULL
),
window_rows AS (
  SELECT lat, lon, date AS start_date,
         row_number() {_W} - 1 AS p, count(*) OVER (PARTITION BY lat, lon) AS m,
         [[ndvi, temperature, humidity], """ + ", ".join(
    f"lead([ndvi, temperature, humidity], {k}) {_W}" for k in range(1, WINDOW_LENGTH)) + f"""] AS x
  FROM complete_rows
),
windows AS (SELECT lat, lon, start_date, x FROM window_rows WHERE p < m - {WINDOW_LENGTH})"""

MULTIVARIATE_WINDOWS_SQL = f"WITH {MULTIVARIATE_WINDOWS_CTE}\nSELECT * FROM windows"
