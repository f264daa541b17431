"""Pipeline from raw documents to training input.

Toxic documents go, then copies, near copies and documents that hold passages of
the benchmark; the rest is encoded as SentencePiece ids.  Every stage's result is
written as Parquet and read again, so a stage that fails can start over from the
one before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from verdant.llm import jobs
from verdant.llm.exact_dedup import drop_copies
from verdant.llm.simhash import drop_near_copies
from verdant.session import work_dir


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose clauses are scored as toxic."""
    return jobs.drop_toxic(spark, docs, sf_dir)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return drop_copies(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose fingerprints differ in 2 bits or fewer."""
    return drop_near_copies(docs, shingle_words=3, max_bits=2)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item."""
    return jobs.drop_benchmark_leaks(spark, docs, sf_dir)


def encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode texts as piece ids that decode to them again."""
    return jobs.encode_pieces(spark, docs)


STAGES = [("toxicity", toxicity), ("exact_dedup", exact_dedup), ("near_dedup", near_dedup),
          ("decontamination", decontamination), ("encoding", encoding)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir`` and return the last result."""
    docs = jobs.documents(spark, sf_dir)
    for name, stage in STAGES:
        path = work_dir(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
