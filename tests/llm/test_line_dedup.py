"""Removal of shared lines against a plain version, on small rows made up for these tests."""

from pyspark.sql import functions as F

from tests.llm import plain
from verdant.llm.line_dedup import drop_repeated_lines

MENU = "Home | About us | Contact"
TEXTS = [
    (3, f"{MENU}\nFirst text\n\n  {MENU.upper()}\t\nshort\n"), (1, f"short\n \v{MENU.lower()} \r\nÄ" * 2),
    (7, MENU), (2, None), (4, ""), (5, "\n\n"), (6, f"ÄÖÜ the same line\n{MENU}\nthe rest of it"),
    (9, "äöü the same line\nÄÖÜ THE same LINE"), (8, "x\n" * 5000 + f"{MENU}\n" * 5000),
]
SCHEMA = "doc_id long, text string, row string, places string, n_lines string"


def documents(spark, texts=TEXTS):
    return spark.createDataFrame([(i, t, "a", "b", "c") for i, t in texts], SCHEMA)


def test_kept_lines_match_a_plain_version(spark):
    found = drop_repeated_lines(documents(spark))
    assert found.columns == [*documents(spark).columns, "n_dropped"]
    rows = found.select("doc_id", "n_lines", "n_dropped",
                        F.sha2(F.coalesce("text", F.lit("")), 256)).collect()
    assert {r[0]: tuple(r)[1:] for r in rows} == plain.without_repeated_lines(TEXTS)


def test_missing_ids_come_last_and_repeated_rows_stay_alike(spark):
    texts = [(None, f"one more\n{MENU}"), (None, f"{MENU}\nlast"), (5, MENU), (5, MENU)]
    found = drop_repeated_lines(documents(spark, texts)).select("doc_id", "text").collect()
    assert sorted((r[0] or 0, r[1]) for r in found) == [(0, "last"), (0, "one more"), (5, MENU), (5, MENU)]


def test_lines_stay_below_the_threshold(spark):
    texts = [(i, f"{MENU}\nonly twice in all\n{i}") for i in (1, 2)] + [(3, MENU)]
    found = drop_repeated_lines(documents(spark, texts), min_documents=3).collect()
    assert {r["doc_id"]: r["n_dropped"] for r in found} == {1: 0, 2: 1, 3: 1}


def test_no_rows(spark):
    assert drop_repeated_lines(documents(spark).limit(0)).collect() == []
