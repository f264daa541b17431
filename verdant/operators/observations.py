"""Clean observation table: one row per site and date from raw point exports.

A *site* is an exact ``(lat, lon)`` pair.  Deliveries repeat samples (the same
row with another ``fetched_at``), reprocessed scenes add a second sample for a
site and date, and some rows carry NaN or out-of-range indices.  The clean
table merges all of that into one row per ``(lat, lon, date)``.

Plan shape: two hash aggregations, each with a map-side partial step.  The
first removes repeated samples; the second merges samples per site and date.
Because both shuffle on keys that include the date, a site that holds a large
share of all rows is spread over as many tasks as it has dates, and the
partial step collapses re-deliveries before they cross the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verdant.config import BANDS, DEFAULTS, INDICES
from verdant.functions.cleaning import clip_range, mask_range, nan_to_null
from verdant.sources.tables import require_columns

OBSERVATION_COLUMNS = ("lat", "lon", "date", "area_id", *INDICES, *BANDS, "n_samples")


def site_key(lat="lat", lon="lon") -> Column:
    """String key of an exact (lat, lon) pair.

    Windows and aggregations keyed on this string share one hash exchange;
    keyed on the doubles themselves, Catalyst adds a float-normalizing
    projection and plans a second exchange.  Adding 0.0 folds -0.0 into 0.0,
    which grouping on the doubles would treat as equal.
    """
    la = (F.col(lat) if isinstance(lat, str) else lat) + F.lit(0.0)
    lo = (F.col(lon) if isinstance(lon, str) else lon) + F.lit(0.0)
    return F.concat_ws(",", la.cast("string"), lo.cast("string"))


def distinct_samples(exports: DataFrame) -> DataFrame:
    """Drop repeated deliveries: rows equal in every column but ``fetched_at``.

    NULL matches NULL and NaN matches NaN, as in grouping.
    """
    cols = [c for c in exports.columns if c != "fetched_at"]
    return exports.select(*cols).dropDuplicates()


def mask_indices(df: DataFrame, indices=INDICES) -> DataFrame:
    """Blank index values that are NaN or outside [-1, 1]; rows are kept."""
    return df.withColumns({c: mask_range(c) for c in indices})


def clip_indices(df: DataFrame, indices=INDICES) -> DataFrame:
    """Clamp index values into [-1, 1]; NULL and NaN become NULL."""
    return df.withColumns({c: clip_range(c) for c in indices})


def merge_observations(exports: DataFrame) -> DataFrame:
    """Clean observation table from raw point exports.

    One row per ``(lat, lon, date)``: each index is the mean of the masked,
    non-NULL values of the site's distinct samples that day; each band the
    mean of its non-NULL values as double; ``area_id`` the smallest one;
    ``n_samples`` the number of distinct samples.  Rows whose values are all
    NULL are kept.  The result does not depend on row order or delivery time.
    """
    require_columns(exports, ("lat", "lon", "date", "area_id", *INDICES, *BANDS),
                    "point export")
    samples = mask_indices(distinct_samples(exports))
    # min() of a string needs a sort-based aggregate; the few distinct areas
    # of a site and date kept in a set let the merge stay hash-based.
    aggs = [F.array_min(F.collect_set("area_id")).alias("area_id")]
    aggs += [F.avg(c).alias(c) for c in INDICES]
    aggs += [F.avg(F.col(c).cast("double")).alias(c) for c in BANDS]
    aggs += [F.count(F.lit(1)).alias("n_samples")]
    return samples.groupBy("lat", "lon", "date").agg(*aggs).select(*OBSERVATION_COLUMNS)


def with_site_counts(obs: DataFrame, key: str = "site_key",
                     within: tuple[str, ...] = ()) -> DataFrame:
    """Add ``site_key`` and ``n_obs``, the site's row count, as a window.

    With ``within``, a site's rows form a series for each value of these columns.
    """
    # Ordered like the series windows that follow, so one sort serves all.
    w = (Window.partitionBy(key).orderBy("date")
         .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return (obs.withColumn(key, F.concat_ws(",", *within, site_key()))
               .withColumn("n_obs", F.count(F.lit(1)).over(w)))


def min_observations(obs: DataFrame, min_obs: int = DEFAULTS.min_obs,
                     keep_key: bool = False, within: tuple[str, ...] = ()) -> DataFrame:
    """Rows of sites with at least ``min_obs`` dates, with ``n_obs`` added.

    With ``within``, dates are counted for each value of these columns.

    Rows count whether or not their index values are NULL; rows with a NULL
    coordinate never form a site.
    """
    obs = obs.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    kept = with_site_counts(obs, within=within).where(F.col("n_obs") >= F.lit(min_obs))
    return kept if keep_key else kept.drop("site_key")


def dataset_profile(exports: DataFrame) -> DataFrame:
    """One row: all rows, distinct exact sites, first and last date."""
    return exports.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(site_key()).alias("n_sites"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def distinct_sites(exports: DataFrame) -> DataFrame:
    """One row per exact site with its rows, distinct dates and date span."""
    per_day = (exports.groupBy("lat", "lon", "date")
               .agg(F.count(F.lit(1)).alias("n")))
    return (per_day.groupBy("lat", "lon")
            .agg(F.sum("n").cast("bigint").alias("n_rows"),
                 F.count("date").alias("n_dates"),
                 F.min("date").alias("first_date"),
                 F.max("date").alias("last_date")))


def trailing_window(df: DataFrame, as_of, days: int = DEFAULTS.lookback_days,
                    date_col: str = "date") -> DataFrame:
    """Rows dated on or after ``as_of - days`` and strictly before ``as_of``.

    Written as two plain comparisons against literals, so Parquet min/max
    statistics and date partitions prune the scan.
    """
    end = F.to_date(F.lit(str(as_of)))
    start = F.date_sub(end, days)
    return df.where((F.col(date_col) >= start) & (F.col(date_col) < end))


def site_lookup(obs: DataFrame, lat0: float, lon0: float) -> DataFrame:
    """Rows of one exact site; a neighbour differing in the last digit is excluded."""
    return obs.where((F.col("lat") == F.lit(float(lat0)))
                     & (F.col("lon") == F.lit(float(lon0))))


def ordered_preview(obs: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` rows in (lat, lon, date) order (a top-k, no full sort)."""
    return obs.orderBy("lat", "lon", "date").limit(n)


def busiest_site(exports: DataFrame) -> tuple[float, float] | None:
    """The (lat, lon) pair with the most rows; ties go to the smaller pair."""
    row = (exports.groupBy("lat", "lon").count()
           .orderBy(F.desc("count"), "lat", "lon").limit(1).collect())
    return (row[0]["lat"], row[0]["lon"]) if row else None


__all__ = [
    "OBSERVATION_COLUMNS", "site_key", "distinct_samples", "mask_indices",
    "clip_indices", "merge_observations", "min_observations", "dataset_profile",
    "distinct_sites", "trailing_window", "site_lookup", "ordered_preview",
    "busiest_site", "nan_to_null",
]
