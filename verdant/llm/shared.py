"""Helpers that several corpus operators use."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdant.session import ensure_checkpoint_dir, work_dir

#: Maps A-Z to a-z and leaves every other byte of UTF-8 text alone.
LOWER_BYTES = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))

#: Like LOWER_BYTES, and every ASCII character but letters and digits becomes a space.
WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32
    for c in range(256))

#: The separators of :data:`WORD_BYTES` as a regular expression.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def stored(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, into the shared checkpoint folder, and read it from there.

    The copy survives the loss of executors, and later steps do not repeat
    what led to it.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once, as Parquet in the shared work folder, and read it from there."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_of(docs: DataFrame) -> Column:
    """The text column; a missing text counts as empty."""
    return F.coalesce(docs["text"], F.lit(""))


def lower_letters(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    ascii_only = F.octet_length(text) == F.length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase))


def let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with ``value`` computed once, however often ``then`` uses it."""
    return F.transform(F.array(value), then)[0]


def row_digest(docs: DataFrame) -> Column:
    """128-bit digest of the original text; with ``doc_id`` it names a row."""
    return F.unhex(F.md5(text_of(docs)))


def keep_named_rows(docs: DataFrame, named: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``named`` lists, each once, with the columns of ``docs``.

    ``named`` has ``row_id`` (a ``doc_id``, may be NULL), ``row_digest`` and
    ``n_rows``, the number of rows of ``docs`` with that id and text.  Rows that
    repeat both are one document: one of them is returned.
    """
    keys = named.select(F.col("row_id").alias("_named_id"),
                        F.col("row_digest").alias("_named_digest"),
                        F.col("n_rows").alias("_named_rows"))

    def chosen(part: DataFrame) -> DataFrame:
        return docs.join(part, docs["doc_id"].eqNullSafe(part["_named_id"])
                         & (row_digest(docs) == part["_named_digest"]), "left_semi")

    once = chosen(keys.where("_named_rows = 1"))
    repeated = keys.where("_named_rows > 1")
    if repeated.isEmpty():
        return once
    return once.unionByName(chosen(repeated).dropDuplicates(["doc_id", "text"]))
