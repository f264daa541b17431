"""Sharding by size with a histogram sort.

Documents are ordered by a hash of their content and id.  Candidate boundaries
between shards are probed by counting the exact bytes below each, over all
partitions, and refined until every boundary is as close to its target as asked.
Then the rows are exchanged once.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verdant.llm.shared import text_of

#: Bits of the key that each round of probes resolves.
ROUND_BITS = 12
#: Rows that are numbered together, about; bounds the work of one task.
RANGE_ROWS = 1 << 17
#: Bytes that a document takes besides its text.
OVERHEAD = 16


def document_size(docs: DataFrame) -> Column:
    """Bytes of the text in UTF-8 (NULL: none) and an overhead."""
    return F.octet_length(text_of(docs)).cast("long") + OVERHEAD


def _prefix(key: Column, bits: int) -> Column:
    """The first bits of a key, as a number from 0; keys are ordered as unsigned."""
    return F.shiftrightunsigned(key, 64 - bits)


def find_splitters(sized: DataFrame, n_shards: int, tolerance: float = 0.001) -> list[int]:
    """Keys that cut the rows into ``n_shards`` ranges of near equal size.

    ``sized`` has ``key`` (long) and ``size``.  A shard begins at each of the
    returned unsigned keys.  A boundary is off its target by at most ``tolerance``
    of a shard's share, or lies next to a single key that is larger.

    Each round splits the cells that hold a boundary into 2 ** ROUND_BITS cells and
    sums up their bytes; the driver gets at most that many sums for each boundary.
    """
    total = sized.agg(F.sum("size")).first()[0] or 0
    targets = {k: total * k / n_shards for k in range(1, n_shards)}
    splitters = dict.fromkeys(targets, 0)
    below = {None: 0}  # bytes below each cell under inspection
    cells = {None: list(targets)}
    bits = 0
    while cells and bits < 60 and total:
        bits += ROUND_BITS
        cell = _prefix(F.col("key"), bits)
        part = sized if None in cells else sized.where(
            _prefix(F.col("key"), bits - ROUND_BITS).isin([*cells]))
        sums = sorted(map(tuple, part.groupBy(cell.alias("cell")).agg(F.sum("size")).collect()))
        inside: dict = {}
        for parent, wanted in cells.items():
            own = [(c, s) for c, s in sums if parent is None or c >> ROUND_BITS == parent]
            starts = [below[parent], *accumulate((s for _, s in own), initial=below[parent])][1:]
            for k in wanted:
                i = max(0, min(len(own), bisect_right(starts, targets[k])) - 1)
                low, high = starts[i], starts[i + 1]
                near_low = targets[k] - low <= high - targets[k]
                splitters[k] = (own[i][0] + (not near_low)) << (64 - bits)
                if min(targets[k] - low, high - targets[k]) > tolerance * total / n_shards:
                    inside.setdefault(own[i][0], (low, []))[1].append(k)
        below = {c: low for c, (low, _) in inside.items()}
        cells = {c: wanted for c, (_, wanted) in inside.items()}
    return [splitters[k] for k in sorted(splitters)]


def shard_by_size(docs: DataFrame, n_shards: int) -> DataFrame:
    """Put every document into one of ``n_shards`` shards of near equal bytes.

    Returns the columns of ``docs`` with ``shard`` and ``slot`` (its place in the shard,
    without gaps from 0); it replaces columns of these names.

    A NULL text has no bytes but the overhead.  Rows that repeat id and text have one
    key and go to one shard.  A document larger than a share makes its shard larger.
    An empty table gives an empty result.
    """
    key = F.xxhash64(docs["doc_id"], docs["text"])
    sized = docs.select(key.alias("key"), document_size(docs).alias("size"))
    # Spark compares longs as signed; flipping the first bit keeps the order of prefixes.
    low = -(1 << 63)
    splitters = [s + low if s < 1 << 64 else None for s in find_splitters(sized, n_shards)]

    def shard(key: Column) -> Column:
        ordered = key.bitwiseXOR(F.lit(low))
        return sum((F.when(ordered >= s, 1).otherwise(0) for s in splitters if s is not None),
                   F.lit(0))

    rows = docs.count()
    bits = max(10, (rows // RANGE_ROWS).bit_length())
    # One row for each range of keys: at most rows / RANGE_ROWS * 2, or a few thousand.
    ranges = sized.groupBy(shard(F.col("key")).alias("_shard"), _prefix(F.col("key"), bits)
                           .alias("_range")).agg(F.count(F.lit(1)).alias("_rows"))
    so_far = Window.partitionBy("_shard").orderBy("_range")
    before = ranges.select("_shard", "_range",
                           (F.sum("_rows").over(so_far) - F.col("_rows")).alias("_before"))
    placed = docs.withColumn("_key", key).withColumns(
        {"_own_shard": shard(F.col("_key")), "_own_range": _prefix(F.col("_key"), bits)})
    placed = placed.join(F.broadcast(before), (F.col("_own_shard") == F.col("_shard"))
                         & (F.col("_own_range") == F.col("_range")))
    within = F.row_number().over(Window.partitionBy("_own_shard", "_own_range").orderBy("_key"))
    return placed.withColumns({"shard": F.col("_shard"), "slot": F.col("_before") + within - 1}).drop(
        "_key", "_own_shard", "_own_range", "_shard", "_range", "_before")
