"""Removal of lines that many documents share, such as menus and legal notes.

Lines are compared by a 128-bit hash of their normal form.  What is shuffled are
hashes and ids: each document sends a line once, and a line that many documents
share is summed up before the exchange.  The text itself moves once, to meet the
places of its repeated lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdant.llm.shared import lower_letters, row_digest, text_of, written

WHITE_SPACE = " \t\n\v\f\r"


def line_hashes(text: Column, min_chars: int) -> Column:
    """Hashes of a text's lines in order; NULL for lines too short to count.

    White space around a line and the case of A-Z make no difference.
    """
    def hashed(line: Column) -> Column:
        # Two hashes with different seeds, together 128 bits.
        return F.when(F.length(line) >= min_chars, F.struct(
            F.xxhash64(line).alias("a"), F.xxhash64(F.lit(1), line).alias("b")))

    lines = F.split(lower_letters(text), "\n")
    return F.transform(F.transform(lines, lambda line: F.btrim(line, F.lit(WHITE_SPACE))), hashed)


def repeated_lines(docs: DataFrame, min_chars: int = 10, min_documents: int = 2) -> DataFrame:
    """Places of lines that occur in many documents and earlier in another one.

    Returns ``row_id``, ``row_digest`` and ``places``, the sorted numbers (from 0) of the
    lines to drop, for each document that has any.
    """
    rows = written(docs.select(docs["doc_id"].alias("row_id"), row_digest(docs).alias("row_digest"),
                               line_hashes(text_of(docs), min_chars).alias("lines")), "lines")
    shared = (rows.select("row_id", F.explode(F.array_distinct("lines")).alias("line"))
              .where("line is not null").groupBy("line.a", "line.b")
              .agg(F.count(F.lit(1)).alias("n_documents"), F.min("row_id").alias("first_id"))
              .where(F.col("n_documents") >= min_documents))
    # Read from storage, this side has no order of its own: the join exchanges both sides,
    # and adaptive execution can split a line that very many documents share.
    shared = written(shared, "shared_lines")
    places = rows.select("row_id", "row_digest", F.posexplode("lines").alias("place", "line"))
    return (places.join(shared, (F.col("line.a") == F.col("a")) & (F.col("line.b") == F.col("b")))
            .where(~F.col("row_id").eqNullSafe(F.col("first_id")))
            .groupBy("row_id", "row_digest")
            .agg(F.array_sort(F.collect_set("place")).alias("places")))


def _without(lines: Column, places: Column) -> Column:
    """``lines`` without those at the sorted ``places``: the stretches between them."""
    ends = F.concat(places, F.array(F.size(lines)))

    def stretch(end: Column, i: Column) -> Column:
        start = F.when(i > 0, F.get(places, i - 1) + 1).otherwise(0)
        return F.slice(lines, start + 1, end - start)

    return F.flatten(F.transform(ends, stretch))


def drop_repeated_lines(docs: DataFrame, min_chars: int = 10,
                        min_documents: int = 2) -> DataFrame:
    """``docs`` without lines that at least ``min_documents`` documents share.

    The document with the smallest ``doc_id`` that holds such a line keeps it, every time
    it occurs there.  Lines of fewer than ``min_chars`` characters always stay.  Returns
    the columns of ``docs`` with the remaining ``text``, ``n_lines`` (before) and
    ``n_dropped``; it replaces columns of these names.

    A NULL text has one empty line and stays NULL.  Each row counts as a document; rows
    with one ``doc_id`` keep or lose the same lines.  A NULL ``doc_id`` comes after all
    others.  An empty table gives an empty result.
    """
    found = repeated_lines(docs, min_chars, min_documents)
    rows = docs.select(F.struct("*").alias("row"), row_digest(docs).alias("digest"))
    lines = F.split(F.coalesce("row.text", F.lit("")), "\n")
    kept = F.when(F.col("places").isNull(), F.col("row.text")).otherwise(
        F.array_join(_without(lines, F.col("places")), "\n"))
    counted = F.col("row").withField("text", kept).withField(
        "n_lines", F.size(lines).cast("long")).withField(
        "n_dropped", F.coalesce(F.size("places"), F.lit(0)).cast("long"))
    return rows.join(found, F.col("row.doc_id").eqNullSafe(F.col("row_id"))
                     & (F.col("digest") == F.col("row_digest")), "left").select(
                         counted.alias("row")).select("row.*")
