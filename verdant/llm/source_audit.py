"""Audit of how far the sources of a language differ in their words.

Each source, and the language as a whole, gives every term a smoothed share.  The
divergence of two sources is a sum over all terms of a price that depends on the two
shares alone, hence on the two counts.  So it is enough to know how many terms have
count a in one source and count b in the other.  With one indicator column for each
source and count, and one row for each term, the product of the transposed indicator
matrix with itself holds all these joint tables.

Spark deals the matrix out in blocks of terms and tiles of sources; each task
multiplies one block for one pair of tiles and prices the tables.  All sums are exact.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verdant.llm.shared import text_of, written

#: Maps A-Z to a-z and all other ASCII characters but a-z to a space.
LETTER_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 else 32
                     for c in range(256))

#: Terms in a block of the indicator matrix, and sources in a tile, about.
BLOCK_TERMS = 512
TILE_SOURCES = 32
#: Terms that a task holds before it hands their counts on.
HELD_TERMS = 1_000_000
#: Whole of all shares.
SCALE = 1_000_000_000

COUNTS = "lang string, source string, term binary, n long, n_docs long"


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term by language and source.

    A source also gets a row without a term, so that one without any words is known.
    """
    counts: dict = defaultdict(Counter)
    documents: dict = defaultdict(Counter)

    def flush() -> Iterator[pa.RecordBatch]:
        for (lang, source), terms in documents.items():
            n = len(terms)
            yield pa.record_batch([
                pa.array([lang] * n, pa.string()), pa.array([source] * n, pa.string()),
                pa.array(terms.keys(), pa.binary()),
                pa.array(map(counts[lang, source].__getitem__, terms), pa.int64()),
                pa.array(terms.values(), pa.int64())], ["lang", "source", "term", "n", "n_docs"])
        counts.clear()
        documents.clear()

    for batch in batches:
        for lang, source, text in zip(*(batch.column(k).to_pylist() for k in range(3))):
            words = text.translate(LETTER_BYTES).split()
            counts[lang, source].update(words)
            documents[lang, source].update({None, *words})
        if sum(map(len, documents.values())) > HELD_TERMS:
            yield from flush()
    yield from flush()


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term``, ``n`` (occurrences) and ``n_docs`` (documents).

    Terms are runs of letters, A-Z in lower case.
    """
    texts = docs.select(F.coalesce(docs["lang"].cast("string"), F.lit("")).alias("lang"),
                        F.coalesce(docs["source"].cast("string"), F.lit("")).alias("source"),
                        text_of(docs).cast("binary").alias("text"))
    return texts.mapInArrow(_count_terms, COUNTS).groupBy(
        "lang", "source", F.col("term").cast("string").alias("term")).agg(
            F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))


def _levels(counts: np.ndarray, total: int, n_terms: int) -> tuple[np.ndarray, np.ndarray]:
    """Indicator columns of a source's distinct counts, and the share each count gives."""
    levels, place = np.unique(counts, return_inverse=True)
    shares = [1 + SCALE * (c + 2) // (total + 2 * n_terms) for c in levels.tolist()]
    # A product of indicators counts terms of one block, which float32 holds exactly.
    return np.eye(len(levels), dtype=np.float32)[place], np.array(shares, dtype=np.int64)


def _price_block(key: tuple, counts: pd.DataFrame, sources: pd.DataFrame) -> pd.DataFrame:
    """Divergence of every pair of sources over one block of terms.

    ``key`` is the language, the block and two tiles.  ``counts`` has the block's terms
    that occur in these tiles, ``sources`` all sources of the tiles.  Pairs within a tile
    belong to the tile's pair with itself.
    """
    lang, _, low, high = key
    row = np.unique(counts["term"].to_numpy(dtype=object), return_inverse=True)[1]
    members = pd.DataFrame({"row": row, "n": counts["n"]}).groupby(counts["source"]).indices
    columns = []
    for source in sources.itertuples():
        # Rows beyond the terms found stand for terms that none of these sources has.
        n = np.zeros(source.n_terms, dtype=np.int64)
        own = members.get(source.source, [])
        n[row[own]] = counts["n"].to_numpy()[own]
        columns.append((source.source, source.tile, *_levels(n, source.total, source.lang_terms)))
    found = []
    for (a, tile_a, ones_a, p), (b, tile_b, ones_b, q) in combinations(columns, 2):
        if (tile_a == tile_b) == (low == high):
            joint = (ones_a.T @ ones_b).astype(np.int64)
            prices = (p[:, None] - q) ** 2 // (p[:, None] + q)
            found.append((lang, *sorted([a, b]), int((joint * prices).sum())))
    return pd.DataFrame(found, columns=["lang", "source", "item", "value"])


def _share(n: Column, total: Column, n_terms: Column) -> Column:
    """Smoothed share of ``n`` in ``total``, in whole parts of :data:`SCALE`."""
    parts = (n + 2).cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(10,0)")
    return 1 + F.call_function("div", parts, (total + 2 * n_terms).cast("decimal(20,0)"))


def _sources(counts: DataFrame, kept: DataFrame) -> DataFrame:
    """One row for each source, with totals and its tile.

    ``total`` and ``lang_total`` count occurrences of kept terms, ``lang_terms`` those terms.
    """
    of_lang = Window.partitionBy("lang")
    totals = kept.groupBy("lang", "source").agg(
        F.sum("n").alias("total"), F.count_if("leads").alias("led_terms"))
    tiles = F.ceil(F.count(F.lit(1)).over(of_lang) / TILE_SOURCES).cast("int")
    return (counts.where("term is null").select("lang", "source")
            .join(totals, ["lang", "source"], "left").fillna(0)
            .withColumns({"lang_total": F.sum("total").over(of_lang),
                          "lang_terms": F.sum("led_terms").over(of_lang), "tiles": tiles})
            .withColumn("tile", F.pmod(F.xxhash64("source"), "tiles").cast("int"))
            .drop("led_terms"))


def _tile_pairs(rows: DataFrame) -> DataFrame:
    """Send each row to every pair of tiles that its own tile belongs to."""
    return (rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
            .withColumns({"low": F.least("tile", "other"), "high": F.greatest("tile", "other")}))


def _pair_divergence(terms: DataFrame, sources: DataFrame) -> DataFrame:
    """``value`` for each two sources of a language, in both directions."""
    n_blocks = F.ceil(F.col("lang_terms") / BLOCK_TERMS).cast("long")
    terms = terms.withColumn("block", F.pmod(F.xxhash64("term"), n_blocks))
    blocks = terms.where("leads").groupBy("lang", "block").agg(F.count(F.lit(1)).alias("n_terms"))
    # A language without kept terms has one empty block: its sources do not differ.
    frame = sources.join(blocks, "lang", "left").fillna(0, ["block", "n_terms"])
    key = ["lang", "block", "low", "high"]
    counts = _tile_pairs(terms).select(*key, "source", "term", "n")
    frame = _tile_pairs(frame).select(*key, "source", "tile", "total", "lang_terms", "n_terms")
    priced = counts.groupBy(*key).cogroup(frame.groupBy(*key)).applyInPandas(
        _price_block, "lang string, source string, item string, value long")
    pairs = priced.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    return pairs.union(pairs.select("lang", "item", "source", "value"))


def _marking_terms(terms: DataFrame) -> DataFrame:
    """``value`` for each term that is more frequent in a source than in its language."""
    shares = terms.select(
        "lang", "source", F.col("term").alias("item"),
        _share(F.col("n"), F.col("total"), F.col("lang_terms")).alias("p"),
        _share(F.col("lang_n"), F.col("lang_total"), F.col("lang_terms")).alias("q"))
    return shares.where("p > q").select("lang", "source", "item",
                                        F.expr("(p - q) * (p - q) div (p + q)").alias("value"))


def source_divergence(docs: DataFrame, min_docs: int = 10, top_terms: int = 10) -> DataFrame:
    """Tell how far each source of a language is from the others, and by which terms.

    Terms count if at least ``min_docs`` documents of the language hold them.  Returns
    ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` (from 1, the highest
    value first, then by ``item``).  In part ``pair``, ``item`` is another source of the
    language; in part ``term`` it is one of the ``top_terms`` terms that mark the source.

    A NULL text, language or source counts as empty.  Repeated rows are documents of their
    own.  A source without terms has all its pairs; a language with one source has none.
    An empty table gives an empty result; further columns are not read.
    """
    counts = written(term_counts(docs), "term_counts")
    of_term = Window.partitionBy("lang", "term")
    kept = written(counts.where("term is not null").select(
        "lang", "source", "term", "n", F.sum("n").over(of_term).alias("lang_n"),
        (F.col("source") == F.min("source").over(of_term)).alias("leads"),
        F.sum("n_docs").over(of_term).alias("lang_docs")).where(F.col("lang_docs") >= min_docs),
        "kept_terms")
    sources = written(_sources(counts, kept), "sources")
    terms = kept.join(sources, ["lang", "source"])

    def ranked(found: DataFrame, part: str) -> DataFrame:
        order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
        return found.select("lang", "source", F.lit(part).alias("part"), "item", "value",
                            F.row_number().over(order).alias("rank"))

    return ranked(_pair_divergence(terms, sources), "pair").union(
        ranked(_marking_terms(terms), "term").where(F.col("rank") <= top_terms))
