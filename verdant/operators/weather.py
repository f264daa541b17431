"""Daily weather per area, and its attachment to observations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdant.sources.weather import PARAMETERS, daily_values

WEATHER_COLUMNS = tuple(PARAMETERS.values())


def daily_weather(responses: DataFrame) -> DataFrame:
    """One row per (area_id, date) found in any usable response.

    Overlapping requests can revise a day's values; the response with the
    latest ``fetched_at`` (then the larger ``request_id``) among those holding
    the date wins, and a parameter it lacks for that date stays NULL.  The
    aggregate is keyed on (area, date), so one busy area spreads over its days.
    """
    vals = daily_values(responses)
    pick = F.max_by(F.struct(*WEATHER_COLUMNS, "request_id"),
                    F.struct("fetched_at", "request_id"))
    return (vals.groupBy("area_id", "date").agg(pick.alias("p"))
            .select("area_id", "date", *[F.col(f"p.{c}").alias(c) for c in WEATHER_COLUMNS],
                    F.col("p.request_id").alias("request_id")))


def attach_weather(obs: DataFrame, daily: DataFrame) -> DataFrame:
    """Left join of observations and daily weather on (area_id, date).

    ``daily`` holds one row per key, so every observation appears exactly
    once.  Keying on the area keeps one area's weather away from another.
    Neither side is bounded in size, so the join strategy is left to
    adaptive execution.
    """
    return obs.join(daily.select("area_id", "date", *WEATHER_COLUMNS),
                    ["area_id", "date"], "left")


def weather_of_seasons(seasons: DataFrame, daily: DataFrame) -> DataFrame:
    """Add to each season the weather of its area from green-up to senescence.

    ``weather_days`` counts the days with weather, ``precipitation_days`` those whose rain is
    known, since gaps make ``precipitation_total`` too low.  A season is matched month by month,
    so it meets its own days and those of two more months at most.
    """
    first, last = F.col("green_up_date"), F.col("senescence_date")
    months = F.sequence(F.trunc(first, "month"), F.trunc(last, "month"), F.expr("interval 1 month"))
    days = daily.select(F.col("area_id").alias("of_area"), "date", *WEATHER_COLUMNS,
                        F.trunc("date", "month").alias("of_month"))
    met = seasons.withColumn("month", F.explode_outer(months)).join(
        days, (F.col("area_id") == F.col("of_area")) & (F.col("month") == F.col("of_month"))
        & F.col("date").between(first, last), "left")
    return met.groupBy(*seasons.columns).agg(
        F.count("date").alias("weather_days"), F.avg("temperature").alias("temperature_mean"),
        F.avg("humidity").alias("humidity_mean"), F.sum("precipitation").alias("precipitation_total"),
        F.count("precipitation").alias("precipitation_days"))
