"""Records of CSV files whose fields have line breaks, read by many tasks.

A line break is inside a field where an odd number of quotes stands before it in
the file.  Each block of a file is read on its own, and its lines are numbered for
both cases, a field being open at its start or not.  One row for each block then
tells which case holds, and lines of one record are put together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def quotes(line: Column) -> Column:
    """Number of double quotes in ``line``."""
    return F.length(line) - F.length(F.replace(line, F.lit('"')))


def csv_records(spark: SparkSession, files: list[str]) -> DataFrame:
    """One row for each record of ``files``: ``file``, ``is_first`` and its text as ``record``.

    Every kind of line break inside a field becomes ``\\n``.  Blank lines between records
    are left out.  Quotes inside fields are doubled.  A field that is never closed takes
    in the rest of its file; callers check the number of quotes first.
    """
    in_block = Window.partitionBy("file", "block").orderBy("place")
    lines = spark.read.text(files).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"), "value", (quotes(F.col("value")) % 2).alias("odd")
    ).withColumn("inside", (F.sum("odd").over(in_block) - F.col("odd")) % 2)

    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    n_records = F.when(F.col("open") == 0, F.col("closed_lines")).otherwise(F.col("open_lines"))
    # One row for each block, so a file's rows are few.
    blocks = (lines.groupBy("file", "block").agg(
        F.sum("odd").alias("odd"), F.count_if(F.col("inside") == 0).alias("closed_lines"),
        F.count_if(F.col("inside") == 1).alias("open_lines"))
        .withColumn("open", F.coalesce(F.sum("odd").over(before) % 2, F.lit(0)))
        .withColumn("last", F.when(n_records > 0, F.struct("block", n_records.alias("nth"))))
        .select("file", "block", "open", F.last("last", ignorenulls=True).over(before).alias("unfinished")))

    nth = F.count_if(F.col("inside") == F.col("open")).over(in_block)
    return (lines.join(blocks, ["file", "block"])
            .withColumn("nth", nth)
            .withColumn("start", F.when(F.col("nth") > 0, F.struct("block", "nth"))
                        .otherwise(F.col("unfinished")))
            .groupBy("file", "start")
            .agg(F.array_sort(F.collect_list(F.struct("block", "place", "value"))).alias("lines"))
            .select("file", ((F.col("start.block") == 0) & (F.col("start.nth") == 1)).alias("is_first"),
                    F.array_join("lines.value", "\n").alias("record"))
            .where(F.trim("record") != ""))
