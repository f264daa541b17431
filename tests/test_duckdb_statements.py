"""Every job with a DuckDB statement returns the same rows as DuckDB."""

import importlib

import pytest

from tests.oracle import assert_same_rows, duck_rows, spark_rows

# (module, job function, DuckDB statement) for the jobs stated in SQL.
CASES = [
    ("observations", "ingest_point_export", "INGEST_POINT_EXPORT_SQL"),
    ("observations", "mask_out_of_range", "MASK_OUT_OF_RANGE_SQL"),
    ("observations", "clip_range", "CLIP_RANGE_SQL"),
    ("observations", "dataset_profile", "DATASET_PROFILE_SQL"),
    ("observations", "distinct_sites", "DISTINCT_SITES_SQL"),
    ("observations", "min_observations", "MIN_OBSERVATIONS_SQL"),
    ("observations", "trailing_window", "TRAILING_WINDOW_SQL"),
    ("observations", "site_lookup", "SITE_LOOKUP_SQL"),
    ("observations", "ordered_preview", "ORDERED_PREVIEW_SQL"),
    ("observations", "point_coordinates", "POINT_COORDINATES_SQL"),
    ("observations", "point_export_roundtrip", "POINT_EXPORT_ROUNDTRIP_SQL"),
    ("series", "elapsed_days", "ELAPSED_DAYS_SQL"),
    ("series", "gap_fill", "GAP_FILL_SQL"),
    ("series", "savgol_smooth", "SAVGOL_SMOOTH_SQL"),
    ("series", "build_series", "BUILD_SERIES_SQL"),
    ("series", "site_features", "SITE_FEATURES_SQL"),
    ("series", "site_season_summary", "SITE_SEASON_SUMMARY_SQL"),
    ("series", "first_sites", "FIRST_SITES_SQL"),
    ("series", "progressive_stress", "PROGRESSIVE_STRESS_SQL"),
    ("scenes", "read_scene_pixels_job", "READ_SCENE_PIXELS_SQL"),
    ("scenes", "spectral_indices", "SPECTRAL_INDICES_SQL"),
    ("scenes", "ndre", "NDRE_SQL"),
    ("scenes", "cloud_filter", "CLOUD_FILTER_SQL"),
    ("scenes", "cloud_mask", "CLOUD_MASK_SQL"),
    ("scenes", "area_filter", "AREA_FILTER_SQL"),
    ("scenes", "median_composite", "MEDIAN_COMPOSITE_SQL"),
    ("scenes", "sample_pixels", "SAMPLE_PIXELS_SQL"),
    ("weather", "weather_daily", "WEATHER_DAILY_SQL"),
    ("weather", "weather_joined_observations", "WEATHER_JOINED_OBSERVATIONS_SQL"),
    ("weather", "minmax_scale", "MINMAX_SCALE_SQL"),
    ("weather", "multivariate_windows_job", "MULTIVARIATE_WINDOWS_SQL"),
    ("weather", "season_weather", "SEASON_WEATHER_SQL"),
    ("sequences", "forecast_windows", "FORECAST_WINDOWS_SQL"),
    ("sequences", "chronological_split", "CHRONOLOGICAL_SPLIT_SQL"),
    ("rules", "rule_label_observations", "RULE_LABEL_OBSERVATIONS_SQL"),
    ("rules", "box_stats", "BOX_STATS_SQL"),
    ("zones", "feature_matrix", "FEATURE_MATRIX_SQL"),
    ("zones", "standardize", "STANDARDIZE_SQL"),
    ("reports", "describe_features", "DESCRIBE_FEATURES_SQL"),
    ("reports", "histogram", "HISTOGRAM_SQL"),
    ("images", "image_catalog", "IMAGE_CATALOG_SQL"),
    ("images", "nearest_site", "NEAREST_SITE_SQL"),
]


@pytest.mark.parametrize("module,job,sql", CASES, ids=[c[1] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_duckdb_statement(spark, data_root, module, job, sql, scale):
    folder = f"{data_root}/{scale}"
    mod = importlib.import_module(f"verdant.plans.{module}")
    result = getattr(mod, job)(spark, folder)
    assert_same_rows(spark_rows(result), duck_rows(folder, getattr(mod, sql)))
