"""DuckDB statements shared by the SQL statements of several jobs.

They restate, independently of the Spark code, how the clean observation
table and the smoothed series are defined; job modules build their own
statements from these common table expressions.
"""

from __future__ import annotations

INDEX_NAMES = ("ndvi", "ndwi", "evi", "savi")
BAND_NAMES = ("b2", "b3", "b4", "b8", "b11", "b12")


def _mask(v: str) -> str:
    return (f"CASE WHEN NOT isnan({v}) AND {v} >= -1.0::DOUBLE AND {v} <= 1.0::DOUBLE "
            f"THEN {v} END AS {v}")


# Clean observations: distinct samples, masked indices, one row per site and date.
CLEAN_OBSERVATIONS_CTE = f"""
samples AS (
  SELECT DISTINCT system_index, b11, b12, b2, b3, b4, b8, evi, ndvi, ndwi, savi,
         date, lat, lon, geo, area_id
  FROM point_samples
),
masked AS (
  SELECT lat, lon, date, area_id, {", ".join(_mask(v) for v in INDEX_NAMES)},
         {", ".join(BAND_NAMES)}
  FROM samples
),
clean AS (
  SELECT lat, lon, date, min(area_id) AS area_id,
         {", ".join(f"avg({v}) AS {v}" for v in INDEX_NAMES)},
         {", ".join(f"avg(CAST({b} AS DOUBLE)) AS {b}" for b in BAND_NAMES)},
         CAST(count(*) AS BIGINT) AS n_samples
  FROM masked GROUP BY lat, lon, date
)"""

# Usable rows: sites with at least ten dates.
USABLE_CTE = CLEAN_OBSERVATIONS_CTE + """,
counted AS (
  SELECT *, CAST(count(*) OVER (PARTITION BY lat, lon) AS BIGINT) AS n_obs FROM clean
),
usable AS (SELECT * FROM counted WHERE n_obs >= 10)"""


def _fill(v: str) -> str:
    part = "PARTITION BY lat, lon ORDER BY date"
    return f"""
    CASE WHEN count({v}) OVER (PARTITION BY lat, lon) < 3 THEN {v}
         WHEN {v} IS NOT NULL THEN {v}
         WHEN max(CASE WHEN {v} IS NOT NULL THEN t END) OVER ({part}
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) IS NULL
           THEN first_value({v} IGNORE NULLS) OVER ({part}
              ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
         WHEN min(CASE WHEN {v} IS NOT NULL THEN t END) OVER ({part}
              ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) IS NULL
           THEN last_value({v} IGNORE NULLS) OVER ({part}
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         ELSE
           last_value({v} IGNORE NULLS) OVER ({part}
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
           + (first_value({v} IGNORE NULLS) OVER ({part}
                ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
              - last_value({v} IGNORE NULLS) OVER ({part}
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
           * (CAST(t - max(CASE WHEN {v} IS NOT NULL THEN t END) OVER ({part}
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
              / CAST(min(CASE WHEN {v} IS NOT NULL THEN t END) OVER ({part}
                ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
                - max(CASE WHEN {v} IS NOT NULL THEN t END) OVER ({part}
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE))
    END AS {v}_filled,
    count({v}) OVER (PARTITION BY lat, lon) AS {v}_nvalid"""


def _smooth(v: str) -> str:
    f = f"{v}_filled"
    w = "OVER (PARTITION BY lat, lon ORDER BY date)"

    def lag(k):
        return f"lag({f}, {k}) {w}"

    def lead(k):
        return f"lead({f}, {k}) {w}"

    def comb(terms, weights):
        return "(" + " + ".join(f"{wt}.0 * {t}" for t, wt in zip(terms, weights)) + ") / 35.0"

    return f"""
    CASE WHEN {v}_nvalid < 3 THEN {v}
         WHEN n_obs < 5 THEN {f}
         WHEN pos = 0 THEN {comb([f, lead(1), lead(2), lead(3), lead(4)], (31, 9, -3, -5, 3))}
         WHEN pos = 1 THEN {comb([lag(1), f, lead(1), lead(2), lead(3)], (9, 13, 12, 6, -5))}
         WHEN pos = n_obs - 1 THEN {comb([lag(4), lag(3), lag(2), lag(1), f], (3, -5, -3, 9, 31))}
         WHEN pos = n_obs - 2 THEN {comb([lag(3), lag(2), lag(1), f, lead(1)], (-5, 6, 12, 13, 9))}
         ELSE {comb([lag(2), lag(1), f, lead(1), lead(2)], (-3, 12, 17, 12, -3))}
    END AS {v}_smooth"""


# Positions, filled and smoothed values of the usable sites.
SMOOTHED_CTE = USABLE_CTE + f""",
positioned AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY lat, lon ORDER BY date) - 1 AS INTEGER) AS pos,
         CAST(date - min(date) OVER (PARTITION BY lat, lon) AS INTEGER) AS t
  FROM usable
),
filled AS (
  SELECT *, {", ".join(_fill(v) for v in INDEX_NAMES)}
  FROM positioned
),
smoothed AS (
  SELECT *, {", ".join(_smooth(v) for v in INDEX_NAMES)}
  FROM filled
)"""


def _complete(v: str, agg: str) -> str:
    return f"CASE WHEN count({v}) = count(*) THEN {agg} END"


# One row per usable site: nineteen features and the season dates.
SITE_TABLE_CTE = SMOOTHED_CTE + f""",
helped AS (
  SELECT *, ndvi_smooth - lag(ndvi_smooth) OVER (PARTITION BY lat, lon ORDER BY date) AS step,
         max(ndvi_smooth) OVER (PARTITION BY lat, lon) AS smax
  FROM smoothed
),
site_table AS (
  SELECT lat, lon, CAST(count(*) AS BIGINT) AS n_obs,
    {_complete("ndvi_smooth", "max(ndvi_smooth)")} AS ndvi_max,
    {_complete("ndvi_smooth", "min(ndvi_smooth)")} AS ndvi_min,
    {_complete("ndvi_smooth", "avg(ndvi_smooth)")} AS ndvi_mean,
    {_complete("ndvi_smooth", "stddev_pop(ndvi_smooth)")} AS ndvi_std,
    {_complete("ndvi_smooth", "max(ndvi_smooth) - min(ndvi_smooth)")} AS ndvi_range,
    {_complete("ndvi_smooth", "min(step)")} AS ndvi_max_decline,
    {_complete("ndvi_smooth", "arg_max(ndvi_smooth, pos) - min(ndvi_smooth)")} AS ndvi_recovery,
    CAST(count(*) FILTER (WHERE ndvi_smooth < 0.35::DOUBLE) AS BIGINT) AS ndvi_below_thresh,
    CAST(coalesce(min(pos) FILTER (WHERE ndvi_smooth IS NULL),
                  min(pos) FILTER (WHERE ndvi_smooth = smax)) AS DOUBLE) / count(*) AS peak_timing,
    {_complete("ndwi_smooth", "avg(ndwi_smooth)")} AS ndwi_mean,
    {_complete("ndwi_smooth", "min(ndwi_smooth)")} AS ndwi_min,
    CAST(count(*) FILTER (WHERE ndwi_smooth < 0.0::DOUBLE) AS DOUBLE) / count(*) AS ndwi_stress_fraction,
    {_complete("evi_smooth", "avg(evi_smooth)")} AS evi_mean,
    {_complete("evi_smooth", "max(evi_smooth)")} AS evi_max,
    {_complete("evi_smooth", "stddev_pop(evi_smooth)")} AS evi_std,
    {_complete("savi_smooth", "avg(savi_smooth)")} AS savi_mean,
    {_complete("savi_smooth", "max(savi_smooth)")} AS savi_max,
    CASE WHEN count(*) <= 2 THEN 0.0::DOUBLE
         WHEN count(ndvi_smooth) < count(*) OR count(ndwi_smooth) < count(*) THEN NULL
         WHEN stddev_pop(ndvi_smooth) < 1e-12 OR stddev_pop(ndwi_smooth) < 1e-12 THEN NULL
         ELSE covar_pop(ndvi_smooth, ndwi_smooth)
              / (stddev_pop(ndvi_smooth) * stddev_pop(ndwi_smooth)) END AS ndvi_ndwi_corr,
    CAST(count(*) FILTER (WHERE ndvi_smooth < 0.35::DOUBLE AND ndwi_smooth < 0.0::DOUBLE) AS DOUBLE)
      / count(*) AS dual_stress_fraction,
    coalesce(min(date) FILTER (WHERE ndvi_smooth > 0.3::DOUBLE), min(date)) AS green_up_date,
    coalesce(min(date) FILTER (WHERE ndvi_smooth IS NULL),
             min(date) FILTER (WHERE ndvi_smooth = smax)) AS peak_date,
    coalesce(max(date) FILTER (WHERE ndvi_smooth > 0.3::DOUBLE), max(date)) AS senescence_date,
    CASE WHEN count(ndvi_smooth) = count(*) THEN max(ndvi_smooth) END AS peak_ndvi,
    CAST(coalesce(max(date) FILTER (WHERE ndvi_smooth > 0.3::DOUBLE), max(date))
         - coalesce(min(date) FILTER (WHERE ndvi_smooth > 0.3::DOUBLE), min(date)) AS INTEGER)
      AS season_length
  FROM helped GROUP BY lat, lon
)"""

FEATURE_NAMES = ("n_obs", "ndvi_max", "ndvi_min", "ndvi_mean", "ndvi_std", "ndvi_range",
                 "ndvi_max_decline", "ndvi_recovery", "ndvi_below_thresh", "peak_timing",
                 "ndwi_mean", "ndwi_min", "ndwi_stress_fraction", "evi_mean", "evi_max",
                 "evi_std", "savi_mean", "savi_max", "ndvi_ndwi_corr", "dual_stress_fraction")
