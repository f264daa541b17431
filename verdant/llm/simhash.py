"""SimHash near-duplicate detection with meet-in-the-middle ball hashing.

Every document gets a 64-bit fingerprint of its word shingles.  Two
fingerprints that differ in at most ``2 r`` bits have a third within ``r`` bits
of both.  So every distinct fingerprint emits all variants within ``r`` bits,
and those that meet at a variant are linked.  No pair at the distance is
missed, however common a fingerprint is.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from verdant.llm.graph import connected_components
from verdant.llm.shared import (LOWER_BYTES, keep_named_rows, row_digest, stored, text_of)

#: Shingles whose bits are summed at once; bounds the memory that a long text takes.
CHUNK = 1 << 16


def fingerprint(text: bytes, shingle_words: int, seed: int = 42) -> int:
    """SimHash of a UTF-8 text: bit i is set if it is set in over half of the hashes.

    Words are runs of anything but ASCII white space, with A-Z in lower case.
    A text of fewer words than a shingle is one shingle; one without words
    gives 0.
    """
    words = text.translate(LOWER_BYTES).split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:n - 1] + 1).tolist()]
    ends = ends[-n:].tolist()
    ones = np.zeros(64, np.int64)
    of = xxhash.xxh64_intdigest
    for k in range(0, n, CHUNK):
        hashes = np.array([of(line[a:b], seed) for a, b in zip(starts[k:k + CHUNK],
                                                              ends[k:k + CHUNK])], np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def _fingerprints(shingle_words: int):
    @F.pandas_udf("long")
    def fingerprints(text: pd.Series) -> pd.Series:
        values = np.array([fingerprint(t, shingle_words) for t in text], np.uint64)
        return pd.Series(values.view(np.int64))

    return fingerprints


def ball_masks(radius: int) -> list[int]:
    """All 64-bit masks of at most ``radius`` ones, as signed numbers."""
    masks = [sum(1 << b for b in bits) for k in range(radius + 1)
             for bits in combinations(range(64), k)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def near_links(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Link distinct fingerprints so that those within ``max_bits`` bits are connected.

    ``fingerprints`` has one column, ``fp``; ``max_bits`` is even.  All that meet at
    a variant are within ``max_bits`` bits of each other, so each is linked to the
    next one alone, not to all.  No more than one ball of fingerprints can meet at
    a variant, which bounds the rows of a key.
    """
    if max_bits % 2:
        raise ValueError(f"max_bits must be even, not {max_bits}")
    masks = F.array(*[F.lit(m) for m in ball_masks(max_bits // 2)])
    balls = fingerprints.select("fp", F.explode(masks).alias("mask")).select(
        F.col("fp").bitwiseXOR(F.col("mask")).alias("variant"), "fp")
    before = F.lag("fp").over(Window.partitionBy("variant").orderBy("fp"))
    return (balls.select(before.alias("a"), F.col("fp").alias("b")).where("a is not null")
            .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits).distinct())


def _components(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """:func:`near_groups` with ``root``, a fingerprint that names the component."""
    rows = stored(docs.select("doc_id", row_digest(docs).alias("row_digest"),
                              _fingerprints(shingle_words)(text_of(docs).cast("binary"))
                              .alias("fp")))
    distinct = rows.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(near_links(distinct.select("fp"), max_bits))
    rooted = distinct.join(roots, distinct["fp"] == roots["node"], "left").select(
        "fp", "first_id", F.coalesce("root", "fp").alias("root"))
    named = rooted.join(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")), "root")
    return rows.join(named.select("fp", "component_id", "root"), "fp").select(
        "doc_id", "row_digest", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        "component_id", "root")


def near_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Fingerprint and group of near duplicates of every document.

    Returns one row per row of ``docs``: ``doc_id``, ``row_digest``,
    ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the smallest
    ``doc_id`` that can be reached over links of at most ``max_bits`` bits.

    A NULL text counts as empty; texts without words have fingerprint 0 and are
    linked like others.  A component in which every ``doc_id`` is NULL has a NULL
    ``component_id``.  An empty table gives an empty result.
    """
    return _components(docs, shingle_words, max_bits).drop("root")


def drop_near_copies(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one document of every group of near duplicates, the one of smallest id.

    Of a group without any id, the document of smallest digest stays.
    """
    rows = _components(docs, shingle_words, max_bits).groupBy(
        "root", "doc_id", "row_digest").agg(F.count(F.lit(1)).alias("n_rows"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_digest", "n_rows"))
    kept = stored(rows.groupBy("root").agg(first.alias("first")))
    return keep_named_rows(docs, kept.select(F.col("first.doc_id").alias("row_id"),
                                             "first.row_digest", "first.n_rows"))
