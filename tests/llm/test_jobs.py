"""The corpus jobs and the pipeline over a folder of small tables, against plain versions."""

from collections import defaultdict
from hashlib import sha256
from zlib import crc32

import pytest

import corpus_pipeline
from tests.llm import plain
from verdant.llm import jobs, licenses
from verdant.session import work_dir

PASSAGE = "one two three four five six seven eight nine ten eleven twelve"
# Texts, keys and insults are made up for these tests.
TEXTS = [None, "", "\n", "Under the MIT License.", " Under the\tMIT License.", f"Here: {PASSAGE}, and more.",
         "password = hunter2hunter2 and 0123456789abcdef0123456789abcdef", "Été à la plage\nÉté à la plage",
         "You are an idiot, and I will kill you.", "lazy dog", "a shared line of text\nfirst",
         "second\nA SHARED line of text "] + [f"number {i} of the plain texts\nwith words {i * i}" for i in range(40)]
ROWS = [((i * 7) % 101, t, (None, "en", "fr")[i % 3], (None, "web", "news")[i % 4 % 3],
         None if i % 9 == 1 else len(t or "")) for i, t in enumerate(TEXTS)]
BY_ID = {r[0]: r for r in ROWS}


@pytest.fixture(scope="module")
def folder(spark):
    path = work_dir(spark, "corpus")
    tables = {
        "documents": (ROWS, "doc_id long, text string, lang string, source string, n_chars int"),
        "labels": ([(i, 1, int(i % 5 == 0)) for i in BY_ID], "doc_id long, quality int, toxic int"),
        "benchmark": ([("a", PASSAGE), ("b", "lazy dog"), ("c", None)], "item_id string, text string")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{path}/{name}.parquet")
    return path


def by_id(df):
    found = {r["doc_id"]: tuple(r)[1:] for r in df.collect()}
    assert set(found) == set(BY_ID)
    return found


def remainder(i, divisor):
    return crc32(str(i).encode()) % divisor


def test_notices_secrets_and_copies(spark, folder):
    for i, found in by_id(jobs.license_notices(spark, folder)).items():
        assert found[:5] == plain.notices(BY_ID[i][1], licenses.NOTICES)
    for i, found in by_id(jobs.secret_spans(spark, folder)).items():
        spans = plain.secret_spans(BY_ID[i][1])
        assert found[:3] == tuple(sum(s.startswith(k) for s in spans) for k in ("assign", "access", "hex"))
        assert found[3] == sha256(",".join(spans).encode()).hexdigest()
        assert set(spans) <= set(found[4].split(","))
    assert by_id(jobs.copy_groups(spark, folder)) == plain.copy_groups([r[:2] for r in ROWS])


def test_shards_have_gapless_slots(spark, folder):
    slots = defaultdict(list)
    for i, (size, crc, law, shard, slot, grown) in by_id(jobs.shards(spark, folder)).items():
        text = (BY_ID[i][1] or "").encode()
        assert (size, crc, law, grown) == (len(text) + 16, crc32(text), "bytes", None)
        slots[shard].append(slot)
    assert all(0 <= shard < 40 and sorted(s) == list(range(len(s))) for shard, s in slots.items())


def test_near_copies_and_benchmark_leaks(spark, folder):
    prints = {i: plain.fingerprint(r[1]) for i, r in BY_ID.items()}
    roots = plain.components(prints)
    assert by_id(jobs.near_copies(spark, folder)) == {i: (f"{p:016x}", roots[i]) for i, p in prints.items()}
    items = {"a": PASSAGE, "b": "lazy dog", "c": None}
    assert by_id(jobs.benchmark_leaks(spark, folder)) == {i: plain.leaks(r[1], items) for i, r in BY_ID.items()}


def test_models_learn_from_documents_that_are_not_held_out(spark, folder):
    train = [r[1] for r in ROWS if remainder(r[0], 7) != 2]
    expected = dict(zip(BY_ID, plain.base_scores(train, [r[1] for r in ROWS])))
    for i, (held_out, *found, score) in by_id(jobs.text_probability(spark, folder)).items():
        assert held_out == (remainder(i, 7) == 2) and score < 0
        assert found == pytest.approx(expected[i])
    for i, (held_out, score, predicted) in by_id(jobs.toxicity_scores(spark, folder)).items():
        assert held_out == (remainder(i, 3) == 1)
        assert predicted == (score >= 0.7) == ("idiot" in (BY_ID[i][1] or ""))


def test_manifest_lines_and_sources(spark, folder):
    want = plain.manifest([(i, lang, plain.leaf(i, source, lang, n, text)) for i, text, lang, source, n in ROWS])
    for i, (*found, folded, verified) in by_id(jobs.manifest_proofs(spark, folder)).items():
        assert tuple(found) == want[i]
        assert verified == (folded == found[2]) == (remainder(i, 7) != 0 or BY_ID[i][4] is None)
    assert by_id(jobs.texts_without_repeated_lines(spark, folder)) == plain.without_repeated_lines(
        [r[:2] for r in ROWS])
    rows = {tuple(r) for r in jobs.source_differences(spark, folder).collect()}
    assert rows == plain.source_divergence([(r[2], r[3], r[1]) for r in ROWS])


def test_pipeline_keeps_clean_documents_once(spark, folder):
    kept = {r["doc_id"] for r in corpus_pipeline.run(spark, folder).collect()}
    texts = {i: r[1] or "" for i, r in BY_ID.items()}
    assert not any("idiot" in texts[i] or PASSAGE in texts[i] or "lazy dog" in texts[i] for i in kept)
    assert sum("MIT" in texts[i] for i in kept) == 1
    assert sum(not texts[i].strip() for i in kept) == 1
    roots = plain.components({i: plain.fingerprint(t) for i, t in texts.items()})
    dropped = {i for i, t in texts.items() if "plain texts" in t} - kept
    assert all(any(roots[i] == roots[k] for k in kept) for i in dropped)
