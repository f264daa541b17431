"""Global statistics computed as distributed aggregates.

Only scalar results reach the driver: for exact quantiles, a total for each
partition and the values at the wanted ranks.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def scalars(df: DataFrame, *exprs: Column) -> tuple:
    """Evaluate global aggregate expressions; return their values as a tuple."""
    return tuple(df.agg(*exprs).first())


#: Points that one task of an iterative fit goes through, about.
POINTS_PER_TASK = 50_000


def in_few_tasks(points: DataFrame) -> DataFrame:
    """``points`` cached in no more partitions than an iterative fit needs.

    Every step of a fit is a job, and each of its tasks reports to the driver, however few
    points it has.
    """
    read = points.persist()
    data = read.coalesce(1 + read.count() // POINTS_PER_TASK).persist()
    data.count()  # fill the cache before a fit reads it
    read.unpersist()
    return data


def _at_ranks(values: DataFrame, ranks: dict) -> dict:
    """Values of ``_v`` at zero-based ranks within each ``_g``, as {(group, rank): value}.

    Equal values are counted first, so a value costs one row however often it
    occurs.  The counts are sorted by range over all partitions; the totals of each
    partition tell where a rank lies, and only the wanted values are fetched.
    """
    counts = (values.groupBy("_g", "_v").agg(F.count(F.lit(1)).alias("n"))
              .repartitionByRange("_g", "_v").withColumn("_p", F.spark_partition_id()).persist())
    totals = counts.groupBy("_g", "_p").agg(F.sum("n").alias("n")).orderBy("_g", "_p").collect()
    starts: dict = {}
    seen: dict = {}
    wanted = F.lit(False)
    end = F.sum("n").over(Window.partitionBy("_g", "_p").orderBy("_v"))
    for r in totals:
        start = starts[r["_g"], r["_p"]] = seen.get(r["_g"], 0)
        seen[r["_g"]] = start + r["n"]
        for k in ranks.get(r["_g"], ()):
            if start <= k < start + r["n"]:
                wanted = wanted | ((F.col("_g") == F.lit(r["_g"])) & (F.col("_p") == r["_p"])
                                   & (F.col("end") > k - start) & (F.col("end") - F.col("n") <= k - start))
    found = {}
    for r in counts.withColumn("end", end).where(wanted).collect():
        top = starts[r["_g"], r["_p"]] + r["end"]
        found |= {(r["_g"], k): r["_v"] for k in ranks[r["_g"]] if top - r["n"] <= k < top}
    counts.unpersist()
    return found


def grouped_exact_quantiles(df: DataFrame, group: str | Column, col: str, probs: list[float]) -> dict:
    """Exact quantiles of ``col`` for each value of ``group`` (a few groups).

    They are interpolated linearly at position p*(N-1) of the sorted values.
    NULLs are skipped; repeated values count each time.  Returns
    {group value: [quantiles]}; groups without values are absent.
    """
    group = F.col(group) if isinstance(group, str) else group
    values = df.select(group.alias("_g"), F.col(col).cast("double").alias("_v")).where(
        F.col("_v").isNotNull() & F.col("_g").isNotNull()).persist()
    places = {r["_g"]: [p * (r["count"] - 1) for p in probs]
              for r in values.groupBy("_g").count().collect()}
    at = _at_ranks(values, {g: {f(x) for x in xs for f in (math.floor, math.ceil)}
                            for g, xs in places.items()}) if places else {}
    values.unpersist()

    def between(g, x: float) -> float:
        low, high = at[g, math.floor(x)], at[g, math.ceil(x)]
        return low if low == high else low + (high - low) * (x - math.floor(x))

    return {g: [between(g, x) for x in xs] for g, xs in places.items()}


def exact_quantiles(df: DataFrame, col: str, probs: list[float]) -> list[float | None]:
    """Exact quantiles of ``col`` over all rows; NULLs when there are no values."""
    return grouped_exact_quantiles(df, F.lit(0), col, probs).get(0, [None for _ in probs])


def unit_hash(*cols: Column) -> Column:
    """Deterministic number in [0, 1) from the given columns (xxHash64)."""
    return (F.xxhash64(*cols).bitwiseAND(F.lit((1 << 53) - 1)).cast("double")
            / F.lit(float(1 << 53)))
