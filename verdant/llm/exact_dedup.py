"""Exact deduplication by content hash, with a byte comparison inside groups.

Two texts are equal when they are identical after all ASCII white space is
deleted.  Documents are grouped by a 128-bit hash of that normal form; then the
normal forms themselves are compared, so that two texts whose hashes collide
stay apart.

Only ids, hashes and lengths are shuffled for all documents.  Texts are
shuffled for members of groups of two or more alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from verdant.llm.shared import keep_named_rows, row_digest, stored, text_of

#: ASCII white space, deleted before texts are compared.
WHITE_SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"

#: Number of buckets of document ids in the filter that :func:`_repeated_texts`
#: broadcasts: at most this many 8-byte numbers, whatever the number of documents.
ID_BUCKETS = 1 << 20


def md5_bytes(data: bytes) -> bytes:
    return hashlib.md5(data, usedforsecurity=False).digest()


def _hashes(content_hash: Callable[[bytes], bytes]):
    @F.pandas_udf("content binary, sha256 string")
    def hashes(text: pd.Series) -> pd.DataFrame:
        normal = [t.translate(None, WHITE_SPACE) for t in text]
        return pd.DataFrame({"content": [content_hash(t) for t in normal],
                             "sha256": [hashlib.sha256(t).hexdigest() for t in normal]})

    return hashes


@F.pandas_udf(BinaryType())
def _normal_form(text: pd.Series) -> pd.Series:
    return text.map(lambda t: t.translate(None, WHITE_SPACE))


def _id_bucket(column):
    return F.pmod(F.xxhash64(column), F.lit(ID_BUCKETS))


def _repeated_texts(docs: DataFrame, members: DataFrame) -> DataFrame:
    """Normal forms of the documents in ``members`` (row_id, row_digest, content).

    A filter on buckets of ids, of bounded size, keeps most other texts out of
    the shuffle; the join that follows is exact.
    """
    buckets = members.select(_id_bucket("row_id").alias("_bucket")).distinct()
    near = docs.select(F.col("doc_id").alias("_id"), text_of(docs).alias("_text")).join(
        F.broadcast(buckets), _id_bucket("_id") == F.col("_bucket"), "left_semi")
    near = near.select("_id", F.unhex(F.md5("_text")).alias("_digest"),
                       _normal_form(F.col("_text").cast("binary")).alias("normal"))
    own = members.select("row_id", "row_digest", "content").distinct()
    return near.join(own, F.col("_id").eqNullSafe(F.col("row_id"))
                     & (F.col("_digest") == F.col("row_digest"))
                     ).select("row_id", "row_digest", "content", "normal")


def _unlike_first(docs: DataFrame, members: DataFrame) -> DataFrame:
    """Members whose bytes differ from those of one chosen member of their group.

    Such a member gets its own normal form as a second part of its group's key
    (``apart``), so that equal texts among them still meet.
    """
    texts = stored(_repeated_texts(docs, members))
    chosen = texts.dropDuplicates(["content"]).select(
        F.col("content").alias("_content"), F.col("normal").alias("_normal"))
    # Lengths are join keys too: both sides are then exchanged for the join, and
    # adaptive execution can split a group that holds a large share of the rows.
    alike = ((F.col("content") == F.col("_content"))
             & (F.octet_length("normal") == F.octet_length("_normal")))
    return (texts.join(chosen, alike, "left").where("not (normal <=> _normal)")
            .select("row_id", "row_digest",
                    F.concat(F.lit(b"\x01"), F.col("normal")).alias("apart")).distinct())


def _with_group(rows: DataFrame, key: list[str]) -> DataFrame:
    """Add to every row the row that its group keeps, and the size of the group."""
    rank = F.struct((-F.col("n_chars")).alias("shorter"), F.col("row_id").isNull().alias("no_id"),
                    "row_id", "row_digest", "text_sha256")
    groups = rows.groupBy(*key).agg(F.min(rank).alias("keep"),
                                    F.count(F.lit(1)).alias("group_size"))
    groups = groups.withColumn("text_sha256", F.col("keep.text_sha256"))
    # Equal bytes have equal SHA-256, so the further key changes no match; it makes
    # Spark exchange both sides, which lets adaptive execution split a large group.
    return rows.join(groups, [*key, "text_sha256"])


def copy_groups(docs: DataFrame,
                content_hash: Callable[[bytes], bytes] = md5_bytes) -> DataFrame:
    """Name the group of equal texts of every document and the one that stays.

    Of a group, the document with the most code points in its original text
    stays; of those, the one with the smallest ``doc_id``.  Returns one row per
    row of ``docs``, in any order: ``doc_id``, ``row_digest`` (of the original
    text), ``keep_id``, ``keep_digest``, ``group_size``, ``kept`` and
    ``text_sha256`` (of the normal form).

    A NULL text counts as empty, and all empty texts are equal.  A NULL
    ``doc_id`` comes after all others.  Rows that repeat an id and its text are
    the same document: each counts in ``group_size``, and all are kept or none.
    An empty table gives an empty result; further columns are not read.
    """
    hashed = docs.select(
        F.col("doc_id").alias("row_id"), row_digest(docs).alias("row_digest"),
        F.length(text_of(docs)).alias("n_chars"),
        _hashes(content_hash)(text_of(docs).cast("binary")).alias("hashes"))
    rows = stored(hashed.select("row_id", "row_digest", "n_chars", "hashes.content",
                                F.col("hashes.sha256").alias("text_sha256")))
    # Stored, so that the join exchanges both sides and a large group can be split.
    grouped = stored(rows.groupBy("content").agg(F.count(F.lit(1)).alias("n")).where("n > 1"))
    apart = stored(_unlike_first(docs, rows.join(grouped, "content", "left_semi")))
    if apart.isEmpty():
        found = _with_group(rows, ["content"])
    else:
        other = apart.withColumnsRenamed({"row_id": "_id", "row_digest": "_digest"})
        found = _with_group(
            rows.join(other, F.col("row_id").eqNullSafe(F.col("_id"))
                      & (F.col("row_digest") == F.col("_digest")), "left")
            .withColumn("apart", F.coalesce("apart", F.lit(b""))), ["content", "apart"])
    return found.select(
        F.col("row_id").alias("doc_id"), "row_digest", F.col("keep.row_id").alias("keep_id"),
        F.col("keep.row_digest").alias("keep_digest"), "group_size",
        (F.col("row_id").eqNullSafe(F.col("keep.row_id"))
         & (F.col("row_digest") == F.col("keep.row_digest"))).alias("kept"),
        "text_sha256")


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of every group of equal texts (:func:`copy_groups`)."""
    kept = (stored(copy_groups(docs).where("kept").select(
        F.col("doc_id").alias("row_id"), "row_digest"))
        .groupBy("row_id", "row_digest").agg(F.count(F.lit(1)).alias("n_rows")))
    return keep_named_rows(docs, kept)
