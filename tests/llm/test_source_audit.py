"""Divergence of sources against a plain version, on small rows made up for these tests."""

import random
from collections import Counter

import pyarrow as pa
import pytest

from tests.llm import plain
from verdant.llm import source_audit

SCHEMA = "lang string, source string, text string, term string, n string"


def texts(n_sources):
    chance = random.Random(4)
    words = [f"w{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(90)] + ["Été", "the-end", "日本"]
    rows = []
    for i in range(160):
        source = f"s{chance.randrange(n_sources)}" if i % 11 else None
        picked = chance.choices(words, [1 / (k + 1) for k in range(len(words))], k=60)
        rows.append(("en" if i % 3 else "fr", source, " 12 ".join(picked) if i % 13 else None))
    # A language without any kept term, one with a single source, and rows without a language.
    return rows + [("xx", s, t) for s in "abc" for t in ("rare word", None)] + [
        ("one", "only", "a b c")] * 12 + [(None, "a", "w " * 40), (None, None, "W v")] * 10


@pytest.mark.parametrize("tile, block", [(32, 512), (2, 7)])
def test_divergence_matches_a_plain_version(spark, monkeypatch, tile, block):
    monkeypatch.setattr(source_audit, "TILE_SOURCES", tile)
    monkeypatch.setattr(source_audit, "BLOCK_TERMS", block)
    rows = texts(7)
    docs = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)
    found = [tuple(r) for r in source_audit.source_divergence(docs).collect()]
    assert len(found) == len(set(found))
    assert set(found) == plain.source_divergence(rows)


def test_counts_are_handed_on_in_parts(monkeypatch):
    monkeypatch.setattr(source_audit, "HELD_TERMS", 3)
    batch = pa.record_batch([["en"] * 3, ["a", "a", "b"], [b"one Two two", b"two", b""]],
                            ["lang", "source", "text"])
    parts = [p.to_pylist() for p in source_audit._count_terms(iter([batch, batch]))]
    total = Counter()
    for row in sum(parts, []):
        total.update({(row["source"], row["term"], k): row[k] for k in ("n", "n_docs")})
    assert len(parts) == 4  # two sources, each handed on after either batch
    assert total["a", b"two", "n"] == 6 and total["a", b"two", "n_docs"] == 4
    assert total["b", None, "n_docs"] == 2


def test_no_rows(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert source_audit.source_divergence(docs).collect() == []
