"""Stored responses of a daily weather service, parsed into daily rows.

A usable response has status 200 and a body that parses as JSON with an
object at ``properties.parameter``.  ``T2M`` (degrees C), ``RH2M`` (%) and
``PRECTOTCORR`` (mm/day) map ``yyyyMMdd`` keys to numbers; the header's
fill value (-999) marks missing days.  Everything else is quarantined with a
reason instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from verdant.sources.tables import read_declared

RESPONSE_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("area_id", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

# Service parameter names and the column each becomes.
PARAMETERS = {"T2M": "temperature", "RH2M": "humidity", "PRECTOTCORR": "precipitation"}
# Declared shape of a response body; other members are ignored.  Values are read as
# text, so that one that is no number spoils no other.
BODY_SCHEMA = T.StructType([
    T.StructField("properties", T.StructType([
        T.StructField("parameter", T.StructType([
            T.StructField(p, T.MapType(T.StringType(), T.StringType())) for p in PARAMETERS])),
    ])),
    T.StructField("header", T.StructType([T.StructField("fill_value", T.StringType())])),
])

DEFAULT_FILL_VALUE = -999.0


def read_weather_responses(spark: SparkSession, path: str) -> DataFrame:
    return read_declared(spark, path, RESPONSE_SCHEMA, None, "weather responses")


def parse_responses(responses: DataFrame) -> DataFrame:
    """Add ``params`` (the parameter map), ``fill_value`` and ``reason``.

    ``reason`` is NULL for usable responses and names the defect otherwise.
    """
    # As the only element of a list, a body with text behind its end does not parse.
    bodies = F.from_json(F.concat(F.lit("["), F.col("body"), F.lit("]")),
                         T.ArrayType(BODY_SCHEMA), {"mode": "PERMISSIVE"})
    parsed = F.when(F.size(bodies) == 1, F.get(bodies, F.lit(0)))
    params = parsed["properties"]["parameter"]
    reason = (F.when(F.col("status").isNull() | (F.col("status") != 200),
                     F.concat(F.lit("status "), F.coalesce(F.col("status").cast("string"),
                                                           F.lit("missing"))))
               .when(F.col("body").isNull() | (F.trim(F.col("body")) == ""), F.lit("empty body"))
               .when(parsed.isNull() | params.isNull(), F.lit("unparsable body")))
    return responses.withColumns({
        "params": params,
        "fill_value": F.coalesce(parsed["header"]["fill_value"].try_cast("double"),
                                 F.lit(DEFAULT_FILL_VALUE)),
        "reason": reason,
    })


def quarantined_responses(responses: DataFrame) -> DataFrame:
    """Responses that cannot be used, with the reason."""
    return (parse_responses(responses).where(F.col("reason").isNotNull())
            .select("request_id", "area_id", "fetched_at", "status", "reason"))


def daily_values(responses: DataFrame) -> DataFrame:
    """One row per usable response and date key found under any parameter."""
    usable = parse_responses(responses).where(F.col("reason").isNull())
    empty = F.array().cast("array<string>")
    keys = F.array_distinct(F.concat(*[
        F.coalesce(F.map_keys(F.col("params")[p]), empty)
        for p in PARAMETERS]))
    rows = usable.select("request_id", "area_id", "fetched_at", "params", "fill_value",
                         F.explode(keys).alias("day"))
    values = {}
    for p, name in PARAMETERS.items():
        v = F.try_element_at(F.col("params")[p], F.col("day")).try_cast("double")
        values[name] = F.when((v != F.col("fill_value")) & (v != DEFAULT_FILL_VALUE), v)
    out = rows.select("request_id", "area_id", "fetched_at",
                      F.try_to_date(F.col("day"), "yyyyMMdd").alias("date"),
                      *[values[n].alias(n) for n in PARAMETERS.values()])
    # A key that is not a yyyyMMdd date names no day.
    return out.where(F.col("date").isNotNull())
