"""Forms that ordinary texts have; sentences, numbers and names are made up for these tests."""

import time

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm import plain
from verdant.llm import licenses, ngram_lm, pii, secret_scan, toxicity
from verdant.llm.shared import LOWER_BYTES


def test_places_of_notices_after_a_tag():
    text = ("Some header words here now. SPDX-License-Identifier: MIT\n" + "word " * 9
            + "under the MIT License, the GNU General Public License and the Apache license.")
    found = licenses.scan(text.encode(), licenses._finder())
    assert found[:5] == plain.notices(text, licenses.NOTICES)
    assert found[5] == "apache,gpl,mit"


def test_many_tags_and_notices_take_little_time():
    text = "SPDX-License-Identifier: MIT\n" * 2000 + "the MIT license " * 40_000
    began = time.monotonic()
    found = licenses.scan(text.encode(), licenses._finder())
    assert found[1] == 40_000 and time.monotonic() - began < 3


def test_long_runs_of_letters_do_not_stall_the_search_for_secrets(spark):
    rows = spark.createDataFrame([("ACGT" * 250_000,), ("-" * 1_000_000,)], "text string").withColumn(
        "doc_id", F.lit(1))
    secret_scan.secrets(rows.limit(0)).collect()
    began = time.monotonic()
    assert [r["spans"] for r in secret_scan.secrets(rows).collect()] == [[], []]
    assert time.monotonic() - began < 20


@pytest.mark.parametrize("short, full", [
    ("He isn't an idiot.", "He is not an idiot."), ("You aren’t stupid", "You are not stupid"),
    ("I don't want to kill you", "I do not want to kill you")])
def test_contractions_negate(short, full):
    lexicon = toxicity.Lexicon()
    assert toxicity.score(short.encode(), lexicon) == toxicity.score(full.encode(), lexicon) < 0.7


@pytest.mark.parametrize("text, low, high", [
    ("Go kill yourself", 0.7, 1), ("I want to kill you", 0.7, 1), ("I will kill him", 0.3, 0.7),
    ("We want you to beat the record", 0, 0.2), ("You go and beat the record", 0, 0.2),
    ("We will beat them on Sunday", 0.3, 0.7)])
def test_urges_and_threats_to_others(text, low, high):
    assert low < toxicity.score(text.encode(), toxicity.Lexicon()) < high


def test_quick_test_passes_what_the_patterns_match(spark):
    texts = ["Ruf 030/123456, bitte", "SSN 078-05-1120.", "a@b.org", "+1 (555) 123-4567", "10.0.0.1",
             "4111 1111 1111 1111", "Dr. Anna Weber", "Frau Weber", "01 23 45 67 89", "555-123-4567"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id int, text string")
    new = pii.replace_pii(rows, "key").collect()
    assert all(r["n_entities"] == 1 and r["text"] != texts[r["doc_id"]] for r in new)
    assert rows.where(pii.may_have_entities(F.col("text"))).count() == len(texts)


@pytest.mark.parametrize("bucket_bytes", [1 << 24, 500])
def test_language_model_scores_like_a_plain_one(spark, monkeypatch, bucket_bytes):
    monkeypatch.setattr(ngram_lm, "BUCKET_BYTES", bucket_bytes)
    chance = np.random.default_rng(7)
    texts = [" ".join(f"w{int(k)}" for k in chance.zipf(1.5, 60) if k < 500) for _ in range(80)]
    texts += ["", None, "w1 unseen w2 w1 w1"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id int, text string")
    model = ngram_lm.train(docs.where("doc_id < 70"))
    found = docs.select("doc_id", ngram_lm.log_probability(docs, model)["score"].alias("s")).collect()
    words = ngram_lm.Vocabulary(*model)
    assert (model[1] > 20 and len(words.frequent) > 5) if bucket_bytes == 500 else model[1] == 1
    assert [r["s"] for r in sorted(found)] == pytest.approx(plain.pair_scores(texts[:70], texts))


def test_words_of_many_texts_are_cut_at_once():
    # Made up: white space of every kind, characters that are none, and bytes that are no UTF-8.
    texts = [b" A\x0bb\x1c c\x00\xffd  e ", b"", b" \n ", "x\x85Y\xa0z a".encode(), b"a\r\nb\tA\f"]
    cut = ngram_lm.tokens(texts)
    words = [word for text in texts for word in [*text.translate(LOWER_BYTES).split(), b""]]
    assert cut.hashes[cut.place].tolist() == [xxhash.xxh64_intdigest(word) for word in words]
    assert cut.sizes.tolist() == [len(text.split()) + 1 for text in texts]


def test_large_counts_are_kept_whole():
    keys, counts = np.array([1, 2], np.uint64), np.array([1 << 40, 3])
    packed = ngram_lm._packed(np.array([0, 1]), keys, counts)
    again = ngram_lm._unpacked(packed)
    assert again[0].tolist() == [1, 2] and again[1].tolist() == [1 << 40, 3]


def _is_valid_iban(text):
    text = text.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in text[4:] + text[:4])) % 97 == 1


def test_account_numbers_stay_valid_and_of_their_country(spark):
    # Published example numbers, one of them with a wrong check digit, and words beside them.
    accounts = ["DE89 3704 0044 0532 0130 00", "DE89370400440532013000", "GB29 NWBK 6016 1331 9268 19",
                "FR14 2004 1010 0505 0001 3M02 606", "NO93 8601 1117 947", "RO49 AAAA 1B31 0075 9384 0000",
                "MT84MALT011000012345MTLCAST001S", "IT60 X054 2811 1010 0000 0123 456",
                "DE88 3704 0044 0532 0130 00"]
    rows = spark.createDataFrame([(i, f"IBAN {a} BIC GENODEF1XYZ") for i, a in enumerate(accounts)],
                                 "doc_id int, text string")
    assert rows.where(pii.may_have_entities(F.col("text"))).count() == len(accounts)
    new = [r["text"] for r in pii.replace_pii(rows, "key").orderBy("doc_id").collect()]
    assert len(set(new)) == len(accounts)
    for old, text in zip(accounts, new):
        assert text.startswith("IBAN ") and text.endswith(" BIC GENODEF1XYZ")
        account = text.removeprefix("IBAN ").removesuffix(" BIC GENODEF1XYZ")
        assert account[:2] == old[:2] and account[4:] != old[4:] and len(account) == len(old)
        assert [c.isdigit() for c in account] == [c.isdigit() for c in old]
        assert _is_valid_iban(account) == _is_valid_iban(old)


def test_offices_are_not_names(spark):
    texts = ["Thank you, Mr President. The President left.", "Herr Dr. Weber kam. Weber und ein Dr. gingen.",
             "Mr President Mary Ng spoke. President Ng left."]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    first, second, third = (r["text"] for r in pii.replace_pii(rows, "key").orderBy("doc_id").collect())
    assert first == texts[0]
    name = second.split()[2]
    assert name != "Weber" and second == texts[1].replace("Weber", name)
    given, name = third.split()[2:4]
    assert given != "Mary" and name != "Ng"
    assert third == f"Mr President {given} {name} spoke. President {name} left."
