"""Merkle manifests against a plain version, on small rows made up for these tests."""

import pytest
from pyspark.sql import functions as F

from tests.llm import plain
from verdant.llm import manifest

SCHEMA = "doc_id long, lang string, text string, part string, position string, digest string"


def documents(spark, sizes):
    """Rows of languages with so many documents each; extra columns have names in use."""
    rows, i = [], 0
    for lang, n in sizes.items():
        for _ in range(n):
            i += 1
            rows.append(((i * 37) % 1009, lang, None if i % 9 == 0 else "é" * (i % 5), "x", "y", "z"))
    return spark.createDataFrame(rows, SCHEMA)


def proved(docs):
    digest = manifest.leaf(docs["doc_id"], docs["lang"], docs["text"])
    return manifest.proofs(manifest.build(docs, digest)).select(
        F.col("carried.key").alias("doc_id"), "leaf", "subroot", "root",
        manifest.path_digest(F.col("path")).alias("siblings"),
        manifest.fold(F.col("leaf"), F.col("path")).alias("folded")).collect()


@pytest.mark.parametrize("stored_every", [1, 2, 10])
@pytest.mark.parametrize("sizes", [
    {"en": 1}, {"en": 2, None: 1}, {"en": 37, "fr": 1, None: 8, "": 5, "é": 3, "zz": 17}])
def test_proofs_match_a_plain_tree(spark, monkeypatch, stored_every, sizes):
    monkeypatch.setattr(manifest, "STORED_EVERY", stored_every)
    docs = documents(spark, sizes)
    want = plain.manifest([(r[0], r[1], plain.leaf(*r[:3])) for r in docs.collect()])
    found = proved(docs)
    assert {r["doc_id"]: (r["leaf"], r["subroot"], r["root"], r["siblings"])
            for r in found} == want
    assert all(r["folded"] == r["root"] for r in found)


def test_repeated_rows_and_missing_keys_have_proofs_of_their_own(spark):
    docs = spark.createDataFrame([(1, None, "a")] * 5 + [(None, None, None)] * 3 + [(1, None, "b")],
                                 "doc_id long, lang string, text string")
    found, again = proved(docs), proved(docs.orderBy(F.rand(3)))
    assert len(found) == 9 and all(r["folded"] == r["root"] for r in found)
    assert {r["root"] for r in found} == {r["root"] for r in again}


def test_no_rows_give_no_proofs(spark):
    assert proved(documents(spark, {"en": 1}).limit(0)) == []
