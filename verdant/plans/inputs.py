"""Shared inputs of the jobs: validated reads and the clean observation table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from verdant.config import DEFAULTS
from verdant.operators.observations import (merge_observations, min_observations,
                                            trailing_window)
from verdant.sources.point_export import read_point_export
from verdant.sources.tables import table_path


def point_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Raw point-export deliveries, validated against the declared schema."""
    return read_point_export(spark, table_path(folder, "point_samples"))


def clean_observations(spark: SparkSession, folder: str) -> DataFrame:
    """One row per site and date: masked index means and band means."""
    return merge_observations(point_exports(spark, folder))


def usable_observations(spark: SparkSession, folder: str, keep_key: bool = True,
                        as_of: str | None = None, days: int = DEFAULTS.lookback_days) -> DataFrame:
    """Clean rows of sites with at least the minimum number of dates.

    With ``as_of``, only the ``days`` before it are read and counted.
    """
    exports = point_exports(spark, folder)
    if as_of is not None:
        exports = trailing_window(exports, as_of, days)
    return min_observations(merge_observations(exports), keep_key=keep_key)
