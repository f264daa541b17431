"""Corpus jobs over a folder of ``<table>.parquet`` tables.

Each job applies one operator of this package to all documents and returns one
row for each.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.llm import (decontaminate, exact_dedup, licenses, line_dedup, manifest, ngram_lm,
                         pieces, pii, secret_scan, sharding, simhash, source_audit, toxicity)
from verdant.llm.shared import text_of
from verdant.sources.tables import table_path

#: Shards that :func:`shards` makes.
N_SHARDS = 40


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def _id_remainder(divisor: int) -> Column:
    """Splits documents into parts that do not depend on the other documents."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % divisor


def _id_list(ids: Column) -> Column:
    return F.sha2(F.concat_ws(",", ids), 256)


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices and identifier tags of every document."""
    return licenses.licenses(documents(spark, folder))


def surrogate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text with surrogates for personal data.

    They depend on SURROGATE_KEY.  Without it a key is drawn and forgotten, so nobody can
    tell the originals, and the next run gives others.
    """
    docs = documents(spark, folder).select("doc_id", "text")
    return pii.replace_pii(docs, os.environ.get("SURROGATE_KEY") or secrets.token_hex())


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by form, a digest of their places, and all spans."""
    found = secret_scan.secrets(documents(spark, folder))

    def listed(spans: Column) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"], s["end"])))

    known = F.filter("spans", lambda s: s["rank"] < len(secret_scan.FORMS))

    def number_of(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    counts = [number_of(kind).alias(f"n_{kind}") for kind, *_ in secret_scan.FORMS]
    return found.select("doc_id", *counts, F.sha2(listed(known), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def encode_pieces(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Sampled piece ids of every text, by the model in the folder TOKENIZER_DIR."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as model:
        return pieces.encode(docs, model.read())


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as sampled piece ids that decode to its text."""
    return encode_pieces(spark, documents(spark, folder))


def copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of equal texts, and which document of it stays."""
    return exact_dedup.copy_groups(documents(spark, folder)).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")


def shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and place in it; shards have near equal bytes."""
    docs = documents(spark, folder).select("doc_id", "text")
    return sharding.shard_by_size(docs, N_SHARDS).select(
        "doc_id", sharding.document_size(docs).alias("size"),
        F.crc32(text_of(docs)).alias("text_crc32"), F.lit("bytes").alias("law"), "shard",
        F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and group of near duplicates."""
    return simhash.near_groups(documents(spark, folder), shingle_words=3, max_bits=2).select(
        "doc_id", "fingerprint", "component_id")


def _held_out_toxicity(docs: DataFrame) -> Column:
    return _id_remainder(3) == 1


def _insults(spark: SparkSession, folder: str) -> dict[str, float]:
    """Lexicon learned from the labelled documents that are not held out."""
    docs = documents(spark, folder)
    return toxicity.learn_insults(docs, read_table(spark, folder, "labels").where(
        ~_held_out_toxicity(docs)))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; ``predicted`` is 1 for those to reject."""
    docs = documents(spark, folder)
    scored = docs.select("doc_id", _held_out_toxicity(docs).alias("held_out"),
                         toxicity.toxicity(docs, _insults(spark, folder)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= toxicity.REJECT_FROM).cast("int"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How much of the benchmark every document holds."""
    leaked = decontaminate.leaked_windows(documents(spark, folder),
                                          read_table(spark, folder, "benchmark"))
    n_hit = decontaminate.words_hit(F.col("spans"))
    return leaked.select("doc_id", "n_words", n_hit.alias("n_hit"),
                         F.size("item_ids").cast("long").alias("n_items"),
                         _id_list(F.col("item_ids")).alias("items_sha256"),
                         (F.size("spans") > 0).alias("contaminated"))


def text_probability(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document by a model of those that are not held out."""
    docs = documents(spark, folder)
    held_out = _id_remainder(7) == 2
    model = ngram_lm.train(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"),
                       ngram_lm.log_probability(docs, model).alias("found")).select(
                           "doc_id", "held_out", "found.*")


def manifest_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's proof against the root of all documents, and a test of it.

    For the test, the length of one document in seven is changed: the root that its proof
    then leads to must differ.
    """
    docs = documents(spark, folder)
    source, lang, length, text = (docs[c] for c in ("source", "lang", "n_chars", "text"))
    original = manifest.leaf(docs["doc_id"], source, lang, length, text)
    changed = manifest.leaf(docs["doc_id"], source, lang, length + 1, text)
    seen = F.when(_id_remainder(7) == 0, changed)
    found = manifest.proofs(manifest.build(docs, original, changed=seen))
    folded = found.select(
        F.col("carried.key").alias("doc_id"), "leaf", "subroot", "root",
        manifest.path_digest(F.col("path")).alias("proof_sha256"),
        manifest.fold(F.coalesce("carried.changed", "leaf"), F.col("path")).alias("folded_root"))
    return folded.withColumn("verified", F.col("folded_root") == F.col("root"))


def texts_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines of every document repeat those of others, and a digest of the rest."""
    docs = documents(spark, folder).select("doc_id", "text")
    return line_dedup.drop_repeated_lines(docs).select(
        "doc_id", "n_lines", "n_dropped",
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ, and by which terms."""
    return source_audit.source_divergence(documents(spark, folder))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` without those that are scored as toxic."""
    return docs.where(toxicity.toxicity(docs, _insults(spark, folder)) < toxicity.REJECT_FROM)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` without those that hold a passage of the benchmark."""
    return decontaminate.drop_contaminated(docs, read_table(spark, folder, "benchmark"))
