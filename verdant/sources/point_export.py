"""Point exports: one row per sampled point and scene, as delivered.

A delivery repeats the samples of its trailing window, so the same sample can
arrive many times with different ``fetched_at`` values.  The export's own
column names ``system:index`` and ``.geo`` are used in CSV files; inside the
engine they are ``system_index`` and ``geo``.
"""

from __future__ import annotations

import csv
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from verdant.sources.csv_records import csv_records, quotes
from verdant.sources.tables import SchemaMismatch, read_declared

POINT_EXPORT_SCHEMA = T.StructType([
    T.StructField("system_index", T.StringType()),
    T.StructField("b11", T.IntegerType()),
    T.StructField("b12", T.IntegerType()),
    T.StructField("b2", T.IntegerType()),
    T.StructField("b3", T.IntegerType()),
    T.StructField("b4", T.IntegerType()),
    T.StructField("b8", T.IntegerType()),
    T.StructField("evi", T.DoubleType()),
    T.StructField("ndvi", T.DoubleType()),
    T.StructField("ndwi", T.DoubleType()),
    T.StructField("savi", T.DoubleType()),
    T.StructField("date", T.DateType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("geo", T.StringType()),
    T.StructField("area_id", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
])

# Column names used by the export files themselves.
EXPORT_NAMES = {"system_index": "system:index", "geo": ".geo"}

# Columns that a file from the satellite service must have; its other columns may be absent.
REQUIRED_IN_EXPORT_FILES = ("lat", "lon", "date", "ndvi", "ndwi", "evi", "savi")

# Text of a NULL field in CSV exports.
NULL_MARKER = "\\N"
MARKER_TEXT = r"^\\+N$"

# Columns without which the clean observation table cannot be built.
REQUIRED_FOR_OBSERVATIONS = tuple(f.name for f in POINT_EXPORT_SCHEMA.fields)


def read_point_export(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet point export with the declared schema."""
    return read_declared(spark, path, POINT_EXPORT_SCHEMA,
                         REQUIRED_FOR_OBSERVATIONS, "point export")


def write_point_export_csv(df: DataFrame, path: str) -> None:
    """Write a point export as a CSV folder with a header and the export names.

    Quotes inside the GeoJSON field are escaped by doubling them, so the field
    survives intact.  NULL is written as ``\\N`` (the Hive convention) and an
    empty string as ``""``: a CSV reader cannot tell an empty field from an
    empty quoted string, so an explicit marker keeps them distinct.  Doubles
    are written with all their digits, NaN as ``NaN``.
    """
    cols = []
    for f in POINT_EXPORT_SCHEMA.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.DoubleType):
            # Full round-trip precision, with NaN spelled out.
            c = c.cast("string")
        elif isinstance(f.dataType, T.TimestampNTZType):
            c = F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
        elif isinstance(f.dataType, T.StringType):
            # A text that looks like the marker gets one more backslash.
            c = F.when(c.rlike(MARKER_TEXT), F.concat(F.lit("\\"), c)).otherwise(c)
        cols.append(c.alias(EXPORT_NAMES.get(f.name, f.name)))
    (df.select(*cols).write.mode("overwrite")
       .option("header", True).option("escape", '"').option("quoteAll", False)
       .option("nullValue", NULL_MARKER).option("emptyValue", '""')
       .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
       .csv(path))


def read_point_export_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV point export written by :func:`write_point_export_csv`."""
    csv_schema = T.StructType([
        T.StructField(EXPORT_NAMES.get(f.name, f.name),
                      T.StringType() if isinstance(f.dataType, (T.DoubleType, T.TimestampNTZType))
                      else f.dataType)
        for f in POINT_EXPORT_SCHEMA.fields])
    raw = (spark.read.schema(csv_schema).option("header", True)
           .option("escape", '"').option("mode", "FAILFAST")
           .option("nullValue", NULL_MARKER)
           .option("enforceSchema", False).option("multiLine", True)
           .csv(path))
    cols = []
    for f in POINT_EXPORT_SCHEMA.fields:
        c = F.col(f"`{EXPORT_NAMES.get(f.name, f.name)}`")
        if isinstance(f.dataType, T.DoubleType):
            c = c.cast("double")
        elif isinstance(f.dataType, T.TimestampNTZType):
            c = F.to_timestamp_ntz(c, F.lit("yyyy-MM-dd HH:mm:ss.SSSSSS"))
        elif isinstance(f.dataType, T.StringType):
            c = F.when(c.rlike(MARKER_TEXT), F.substring(c, 2, 1 << 30)).otherwise(c)
        cols.append(c.alias(f.name))
    return raw.select(*cols)


def _files_by_header(spark: SparkSession, path: str) -> dict[tuple[str, bool], list[str]]:
    """The files at ``path`` by their first line, and by whether a record spans several lines.

    Where each line has an even number of quotes, no line break is inside a field.  Only
    names and headers reach the driver.  A file that ends inside a field is an error.
    """
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"), "value", (quotes(F.col("value")) % 2).alias("odd"),
        F.struct("_metadata.file_block_start", F.monotonically_increasing_id()).alias("line"))
    found: dict[tuple[str, bool], list[str]] = {}
    for row in lines.groupBy("file").agg(F.min_by("value", "line").alias("header"),
                                         F.sum("odd").alias("odd")).collect():
        if row["odd"] % 2:
            raise SchemaMismatch(f"original export: a quote is never closed in {row['file']}")
        found.setdefault((row["header"], row["odd"] > 0), []).append(row["file"])
    return found


def read_original_export(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files as the satellite service writes them, as a point export.

    Columns are found by the names in each file's header, in any order and case;
    further columns are ignored.  A file without a band, the scene index or the
    geometry gives NULL for it.  If required columns are missing, one error names
    them all.  An empty field is NULL.  ``area_id`` and ``fetched_at`` are not part
    of such files; ``area_id`` is NULL here and ``fetched_at`` absent.

    A large file is read by many tasks.  Where it has line breaks inside quotes, its
    records are put together first, which takes two exchanges.
    """
    fields = [f for f in POINT_EXPORT_SCHEMA.fields if f.name not in ("area_id", "fetched_at")]
    files_of = _files_by_header(spark, path)
    headers = {header: [c.strip("\ufeff ").lower() for c in next(csv.reader([header]))]
               for header, _ in files_of}
    missing = sorted({c for names in headers.values() for c in REQUIRED_IN_EXPORT_FILES
                      if c not in names}, key=REQUIRED_IN_EXPORT_FILES.index)
    if missing or not headers:
        raise SchemaMismatch("original export: missing columns: "
                             + ", ".join(missing or REQUIRED_IN_EXPORT_FILES))
    parts = []
    for (header, spans), files in files_of.items():
        names = headers[header]
        schema = ", ".join(f"c{i} string" for i in range(len(names)))
        if spans:
            raw = csv_records(spark, files).where("NOT is_first").select(F.from_csv(
                "record", schema, {"escape": '"', "mode": "FAILFAST"}).alias("fields")).select("fields.*")
        else:
            raw = (spark.read.schema(schema).option("header", True).option("escape", '"')
                   .option("mode", "FAILFAST").csv(files))
        columns = []
        for f in fields:
            name = EXPORT_NAMES.get(f.name, f.name)
            value = F.col(f"c{names.index(name)}") if name in names else F.lit(None)
            # Bands can be written as whole numbers or as doubles.
            kind = "double" if isinstance(f.dataType, T.IntegerType) else f.dataType
            columns.append(value.cast(kind).alias(f.name))
        parts.append(raw.select(*columns, F.lit(None).cast("string").alias("area_id")))
    return reduce(DataFrame.unionByName, parts)
