"""Leaf image folders as binary-file listings, and their embeddings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from verdant.sources.tables import read_declared

IMAGE_LISTING_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modification_time", T.TimestampNTZType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

EMBEDDING_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("backbone", T.StringType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
    T.StructField("created_at", T.TimestampNTZType()),
])


def read_image_tree(spark: SparkSession, root: str) -> DataFrame:
    """List the files under ``root`` as (path relative to root, time, length, content).

    Spark's file sources plan no split for a zero-length file, so empty files
    do not appear here; a stored listing (``read_image_listing``) keeps them,
    and the catalogue then quarantines them as empty.
    """
    root = root.rstrip("/")
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root))
    rel = F.regexp_replace(F.col("path"), r"^.*?" + root.replace(".", r"\.") + "/", "")
    return files.select(rel.alias("path"),
                        F.col("modificationTime").cast("timestamp_ntz").alias("modification_time"),
                        "length", "content")


def read_image_listing(spark: SparkSession, path: str, with_content: bool = False) -> DataFrame:
    """Read a stored listing; the image bytes are only scanned when asked for."""
    df = read_declared(spark, path, IMAGE_LISTING_SCHEMA, ("path", "length"), "image listing")
    return df if with_content else df.select("path", "modification_time", "length")


def read_embeddings(spark: SparkSession, path: str) -> DataFrame:
    return read_declared(spark, path, EMBEDDING_SCHEMA, ("path", "backbone", "embedding"),
                         "image embeddings")
