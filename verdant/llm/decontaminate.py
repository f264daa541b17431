"""Benchmark decontamination by word n-grams.

The n-grams of the benchmark's items are broadcast as a hash table and every
window of every document is looked up in it.  Hits are verified word by word.
All of this is one scan without an exchange of texts; what is shuffled is one
small row for each document and each hit.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdant.llm.shared import SEPARATORS, row_digest, stored, text_of

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Most benchmark windows in one broadcast (some 200 bytes each); a benchmark that
#: has more is looked up in several passes.
BROADCAST_WINDOWS = 500_000


def _words(text: Column) -> Column:
    """Words with A-Z in lower case; the first and the last one can be empty."""
    return F.split(F.translate(text, UPPER, LOWER), SEPARATORS)


def _window_hash(words: Column, start: Column, length: int) -> Column:
    return F.xxhash64(F.lit(length), *[F.get(words, start + k) for k in range(length)])


def benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Distinct windows of the items: ``item_id``, ``hash``, ``length``, ``gram``.

    An item with fewer words than a window, but not none, is one window.
    """
    items = benchmark.select("item_id", F.filter(_words(text_of(benchmark)), lambda w: w != "")
                             .alias("words")).where("size(words) > 0")
    length = F.least(F.size("words"), F.lit(window_words))
    grams = items.select("item_id", length.alias("length"), F.explode(F.transform(
        F.sequence(F.lit(1), F.size("words") - length + 1),
        lambda i: F.slice("words", i, length))).alias("gram")).distinct()
    hashed = F.coalesce(*[F.when(F.col("length") == n, _window_hash(F.col("gram"), F.lit(0), n))
                          for n in range(1, window_words + 1)])
    return grams.select("item_id", "length", "gram", hashed.alias("hash"))


def leaked_windows(docs: DataFrame, benchmark: DataFrame, window_words: int = 10) -> DataFrame:
    """Find the benchmark windows that occur in each document.

    Returns one row per row of ``docs``: ``doc_id``, ``row_digest``, ``n_words``,
    ``item_ids`` (sorted as strings, distinct) and ``spans``, the windows hit as
    ``start`` (words from 0) and ``length``.

    A NULL text has no words, and no more has an item with a NULL text.  Hits of an
    item without an id count, but ``item_ids`` does not name it.  Without a benchmark
    nothing is hit; further columns are not read.
    """
    windows = stored(benchmark_windows(benchmark, window_words))
    lengths = sorted(r[0] for r in windows.select("length").distinct().collect()) or [window_words]
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id",
                       row_digest(docs).alias("row_digest"), _words(text_of(docs)).alias("words"))
    places = rows.select("*", F.posexplode_outer("words").alias("start", "word")).drop("word")
    if len(lengths) == 1:
        places = places.withColumns({"length": F.lit(lengths[0]),
                                     "hash": _window_hash(F.col("words"), F.col("start"), lengths[0])})
    else:
        places = places.withColumn("of", F.explode(F.array(*[
            F.struct(F.lit(n).alias("length"),
                     _window_hash(F.col("words"), F.col("start"), n).alias("hash"))
            for n in lengths]))).withColumns({"length": F.col("of.length"), "hash": F.col("of.hash")})
    passes = -(-windows.count() // BROADCAST_WINDOWS) or 1
    hits = reduce(DataFrame.unionByName, [
        _look_up(places, windows.where(F.pmod("hash", F.lit(passes)) == k)) for k in range(passes)])
    # An empty first word, before a leading separator, is no word.
    first = F.when(F.max("led"), 1).otherwise(0)
    return hits.groupBy("row", "doc_id", "row_digest").agg(
        F.max("n_words").alias("n_words"),
        F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"),
        F.transform(F.array_sort(F.collect_set(F.when(F.col("hit"), F.struct("start", "length")))),
                    lambda s: F.struct((s["start"] - first).alias("start"),
                                       s["length"].alias("length"))).alias("spans")).drop("row")


def _look_up(places: DataFrame, windows: DataFrame) -> DataFrame:
    """Places where a window occurs, and the first place of every document."""
    grams = F.broadcast(windows.select("item_id", F.col("hash").alias("_hash"), "gram"))
    found = places.join(grams, (F.col("hash") == F.col("_hash")) & (
        F.slice("words", F.col("start") + 1, F.col("length")) == F.col("gram")), "left")
    words, size = F.col("words"), F.size("words")
    empty = F.when(words[0] == "", 1).otherwise(0) + F.when(
        (size > 1) & (F.get(words, size - 1) == ""), 1).otherwise(0)
    return found.where("start = 0 or gram is not null").select(
        "row", "doc_id", "row_digest", (size - empty).cast("long").alias("n_words"),
        (words[0] == "").alias("led"), "item_id", F.col("gram").isNotNull().alias("hit"),
        "start", "length")


def words_hit(spans: Column) -> Column:
    """Number of words inside any of the spans."""
    return F.size(F.array_distinct(F.flatten(F.transform(
        spans, lambda s: F.sequence(s["start"], s["start"] + s["length"] - 1))))).cast("long")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window_words: int = 10) -> DataFrame:
    """``docs`` without those whose text holds a window of the benchmark."""
    leaked = (leaked_windows(docs, benchmark, window_words).where("size(spans) > 0")
              .select(F.col("row_digest").alias("_leaked")).distinct())
    return docs.join(leaked, row_digest(docs) == F.col("_leaked"), "left_anti")
