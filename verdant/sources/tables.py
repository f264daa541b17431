"""Validated reading of Parquet tables against a declared schema.

Every job reads its input through :func:`read_declared`.  The declared schema
is compared with the schema stored in the files before any data is scanned, so
a missing or mistyped column fails the job at plan time with one error that
names every offending column, instead of surfacing later as NULLs or as a cast
failure deep inside a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from verdant.session import work_dir


class SchemaMismatch(ValueError):
    """Raised when an input lacks required columns or stores them with other types."""


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` inside a folder of ``<name>.parquet`` tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def check_schema(actual: T.StructType, declared: T.StructType,
                 required: tuple[str, ...] | None = None, what: str = "input") -> None:
    """Fail with one error naming every required column missing or mistyped."""
    have = {f.name.lower(): f.dataType for f in actual.fields}
    want = [f for f in declared.fields if required is None or f.name in required]
    missing = [f.name for f in want if f.name.lower() not in have]
    mistyped = [f"{f.name} ({have[f.name.lower()].simpleString()}, expected "
                f"{f.dataType.simpleString()})"
                for f in want
                if f.name.lower() in have and have[f.name.lower()] != f.dataType]
    if missing or mistyped:
        parts = []
        if missing:
            parts.append("missing columns: " + ", ".join(missing))
        if mistyped:
            parts.append("mistyped columns: " + ", ".join(mistyped))
        raise SchemaMismatch(f"{what}: " + "; ".join(parts))


def read_declared(spark: SparkSession, path: str, declared: T.StructType,
                  required: tuple[str, ...] | None = None,
                  what: str | None = None) -> DataFrame:
    """Read Parquet at ``path`` with ``declared`` as its schema after validation.

    Only the footer schema is inspected for validation.  Columns of the
    declared schema that are not required may be absent and read as NULL.
    """
    stored = spark.read.parquet(path).schema
    check_schema(stored, declared, required, what or path)
    return spark.read.schema(declared).parquet(path)


def write_partitions(df: DataFrame, path: str, columns: list[str]) -> None:
    """Write ``df`` partitioned by ``columns``, replacing only the partitions it has.

    The rows of a partition come together before they are written; adaptive
    execution splits one that is too large for a task and joins small ones.
    """
    (df.hint("rebalance", *columns).write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic").partitionBy(*columns).parquet(path))


def read_written(like: DataFrame, path: str) -> DataFrame:
    """Read a table that was written from ``like``, with its columns in their order."""
    return like.sparkSession.read.schema(like.schema).parquet(path).select(*like.columns)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new folder of the shared work folder, and read it from there."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return read_written(df, path)


def require_columns(df: DataFrame, columns: tuple[str, ...] | list[str],
                    what: str = "input") -> None:
    """Fail with one error naming every column of ``columns`` that ``df`` lacks."""
    have = {c.lower() for c in df.columns}
    missing = [c for c in columns if c.lower() not in have]
    if missing:
        raise SchemaMismatch(f"{what}: missing columns: " + ", ".join(missing))
