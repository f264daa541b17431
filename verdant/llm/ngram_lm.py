"""Interpolated modified Kneser-Ney language model of word pairs.

Words and pairs are counted in Spark.  A task sums up its own part of the corpus
first and hands on packed arrays, cut into buckets by the words' hashes, so that a
frequent word takes no more room than a rare one.  A pair lies in the bucket of its
first word; the many pairs of a frequent first word are dealt out over all buckets.
The model is a folder of sorted arrays, which workers map into memory to score texts.

The folder must lie on a file system that is mounted on every machine.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple
from urllib.parse import urlparse

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdant.llm.shared import text_of
from verdant.session import work_dir

#: Bytes of text for each bucket of the model; sets how much one task merges.
BUCKET_BYTES = 16 << 20
#: Distinct pairs that a task gathers before it sums them up.
GATHERED = 2_000_000
#: Bytes of text that are cut into words together, about.
PART_BYTES = 4 << 20
PACKED = "bucket int, keys binary, counts binary"
#: Files of the model that a worker keeps open, at most.
OPEN_FILES = 400
#: Words that a model can have: two numbers of words make up a pair's key of 64 bits.
MOST_WORDS = (1 << 32) - 2
#: A word is frequent if it occurs BUCKET_BYTES / FREQUENT_SHARE times.  A token takes two
#: bytes or more, so there are at most FREQUENT_SHARE / 2 such words for each bucket.
FREQUENT_SHARE = 16
NONE = -1
#: The second word of a pair's key.
SECOND = np.uint64(0xFFFFFFFF)
#: Bits of each of them.
HALF = np.uint64(32)
#: An odd number near 2 ** 64 divided by the golden ratio; its multiples spread evenly.
SPREAD = np.uint64(0x9E3779B97F4A7C15)

class Tokens(NamedTuple):
    """The words of several texts, each text's followed by its end."""

    hashes: np.ndarray  #: of the different words
    place: np.ndarray   #: of each token's word among them
    sizes: np.ndarray   #: tokens of each text


def tokens(texts: Iterable[bytes]) -> Tokens:
    """Words between ASCII white space with A-Z in lower case, then the end.

    The end is the empty word, which is what follows the last white space of a text.
    """
    text = pc.ascii_trim_whitespace(pc.ascii_lower(
        pa.array(texts, pa.large_binary()).view(pa.large_string())))
    space, nothing = (pa.scalar(s, text.type) for s in (" ", ""))
    words = pc.ascii_split_whitespace(pc.if_else(
        pc.equal(text, nothing), text, pc.binary_join_element_wise(text, space, nothing)))
    coded = words.flatten().dictionary_encode()
    different = coded.dictionary.view(pa.large_binary()).to_pylist()
    return Tokens(np.fromiter(map(xxhash.xxh64_intdigest, different), np.uint64, len(different)),
                  coded.indices.to_numpy(), np.diff(words.offsets.to_numpy()).astype(np.int64))


def _parts(text: pd.Series) -> Iterator[pd.Series]:
    """Texts of about :data:`PART_BYTES` at a time, in order."""
    for _, part in text.groupby(text.map(len).cumsum() // PART_BYTES):
        yield part


def _sum(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sums of their counts."""
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    heads = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)])
    return keys[heads], np.add.reduceat(counts, heads) if len(heads) else counts


def _narrow(counts: np.ndarray) -> np.ndarray:
    """Counts in 32 bits if they fit, else in 64."""
    return counts.astype(np.uint32 if counts.max(initial=0) < 1 << 32 else np.int64)


def _runs(bucket: np.ndarray) -> list[tuple[int, slice]]:
    """Each bucket from 0 and the places that have it; ``bucket`` never falls."""
    cuts = np.flatnonzero(np.diff(bucket, prepend=NONE))
    return [(int(bucket[a]), slice(a, b)) for a, b in zip(cuts, [*cuts[1:], len(bucket)])]


def _packed(bucket: np.ndarray, keys: np.ndarray, counts: np.ndarray) -> pd.DataFrame:
    """A row for each bucket."""
    order = np.argsort(bucket, kind="stable")
    keys, counts, runs = keys[order], _narrow(counts[order]), _runs(bucket[order])
    return pd.DataFrame({"bucket": np.array([b for b, _ in runs], np.int32),
                         "keys": [keys[at].tobytes() for _, at in runs],
                         "counts": [counts[at].tobytes() for _, at in runs]})


def _unpacked(group: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    counts = [np.frombuffer(c, np.uint32 if len(c) < len(k) else np.int64)
              for k, c in zip(group["keys"], group["counts"])]
    return _sum(np.frombuffer(b"".join(group["keys"]), np.uint64),
                np.concatenate(counts).astype(np.int64))


def _save(folder: str, name: str, array: np.ndarray) -> None:
    """Write an array so that a task that is run twice leaves one whole file."""
    part = f"{folder}/{uuid.uuid4().hex}.part"
    with open(part, "wb") as out:
        np.save(out, array)
    os.replace(part, f"{folder}/{name}.npy")


def _gathered(batches: Iterator[pd.DataFrame], counted: Callable[[Tokens], tuple],
              bucket_of: Callable[[np.ndarray], np.ndarray]) -> Iterator[pd.DataFrame]:
    """Sum up the keys and counts of all texts of a task, and pack them by bucket."""
    held: list[tuple[np.ndarray, np.ndarray]] = [(np.empty(0, np.uint64), np.empty(0, np.int64))]
    for batch in batches:
        for part in _parts(batch["text"]):
            held.append(counted(tokens(part)))
            if sum(len(keys) for keys, _ in held[1:]) >= GATHERED:
                held = [_sum(*map(np.concatenate, zip(*held)))]
                if len(held[0][0]) >= GATHERED:
                    yield _packed(bucket_of(held[0][0]), *held[0])
                    held = [(held[0][0][:0], held[0][1][:0])]
    keys, counts = _sum(*map(np.concatenate, zip(*held)))
    if len(keys):
        yield _packed(bucket_of(keys), keys, counts)


@lru_cache(OPEN_FILES)
def _array(folder: str, name: str, dtype) -> np.ndarray:
    path = f"{folder}/{name}.npy"
    return np.load(path, mmap_mode="r") if os.path.exists(path) else np.empty(0, dtype)


class Arrays(Sequence):
    """One array for each bucket, mapped when it is asked for.

    The files that stay open do not grow with the model.
    """

    def __init__(self, folder: str, name: str, dtype, n_buckets: int):
        self.folder, self.name, self.dtype, self.n_buckets = folder, name, dtype, n_buckets

    def __len__(self) -> int:
        return self.n_buckets

    def __getitem__(self, bucket: int) -> np.ndarray:
        if not 0 <= bucket < self.n_buckets:
            raise IndexError(bucket)
        return _array(self.folder, f"{self.name}-{bucket}", self.dtype)


def bucket_edges(n_buckets: int) -> np.ndarray:
    """The first hash of each bucket: bucket b begins b / n_buckets of the way through 64 bits."""
    return np.array([-(-(b << 64) // n_buckets) for b in range(n_buckets)], np.uint64)


class Vocabulary:
    """Words by the order of their hashes, with counts; a word's place is its number.

    The number after the last word's stands for the start of a text.
    """

    def __init__(self, folder: str, n_buckets: int):
        self.hashes = Arrays(folder, "hashes", np.uint64, n_buckets)
        self.counts = Arrays(folder, "counts", np.int64, n_buckets)
        self.starts = np.array(_array(folder, "starts", np.int64))
        self.frequent = np.array(_array(folder, "frequent", np.int64))
        self.edges = bucket_edges(n_buckets)
        self.size, self.n_buckets = int(self.starts[-1]), n_buckets

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """The numbers of words by their hashes, or NONE."""
        order = np.argsort(hashes)
        found = np.full(len(hashes), NONE, np.int64)
        for b, run in _runs(np.searchsorted(self.edges, hashes[order], side="right") - 1):
            known, wanted = self.hashes[b], hashes[order[run]]
            if len(known):
                at = np.searchsorted(known, wanted)
                same = known[np.minimum(at, len(known) - 1)] == wanted
                found[order[run]] = np.where(same, self.starts[b] + at, NONE)
        return found

    def bucket(self, number: np.ndarray) -> np.ndarray:
        return np.minimum(np.searchsorted(self.starts, number, side="right") - 1,
                          self.n_buckets - 1)

    def pair_bucket(self, pair: np.ndarray) -> np.ndarray:
        """The bucket of the first word, or any one if that is frequent."""
        first = (pair >> HALF).astype(np.int64)
        spread = (pair * SPREAD >> HALF) * np.uint64(self.n_buckets) >> HALF
        return np.where(np.isin(first, self.frequent), spread.astype(np.int64), self.bucket(first))


def discounts(n: Iterable[int]) -> np.ndarray:
    """What is taken from counts of 0, 1, 2, and 3 or more.

    ``n`` has how many things were counted once, twice, three and four times.  Where a
    corpus is too small to have all of these, one half is taken.
    """
    n1, n2, n3, n4 = map(int, n)
    if not (n1 and n2 and n3 and n4):
        return np.array([0, 0.5, 0.5, 0.5])
    y = n1 / (n1 + 2 * n2)
    taken = [0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]
    return np.clip(taken, 0, [0, 1, 2, 3])


class Model:
    """A counted model, mapped into memory.

    The share of a word w after v is what its count keeps after a discount, over the
    count of v; what was taken is dealt out by the number of different words that w
    follows, which in turn leaves a share for unknown words.
    """

    def __init__(self, folder: str, n_buckets: int):
        self.words = Vocabulary(folder, n_buckets)
        self.pairs = Arrays(folder, "pairs", np.uint64, n_buckets)
        self.pair_counts = Arrays(folder, "pair_counts", np.uint32, n_buckets)
        # For each word, and the start as the last: followers seen once, twice, more often; all.
        self.after = Arrays(folder, "after", np.uint32, n_buckets)
        # For each word: how many different words, or the start, it follows.
        self.before = Arrays(folder, "before", np.uint32, n_buckets)
        total, kinds, *often = map(int, _array(folder, "sums", np.int64))
        self.total, self.kinds = total, max(1, kinds)
        self.taken, self.before_taken = discounts(often[:4]), discounts(often[4:8])
        left = self.before_taken @ [0, often[4], often[5], sum(often[6:])]
        self.unknown = (left / self.kinds if kinds else 1.0) / (self.words.size + 1)

    def _of_words(self, arrays: Arrays, number: np.ndarray, width: int = 0) -> np.ndarray:
        """Values of words, by number in rising order."""
        out = np.zeros((len(number), width) if width else len(number), np.float64)
        for b, run in _runs(self.words.bucket(number)):
            at = number[run] - self.words.starts[b]
            inside = at < len(arrays[b])
            out[run][inside] = arrays[b][at[inside]]
        return out

    def word_values(self, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count of each word (0 if unknown), and its share when the word before it is unknown."""
        distinct, back = np.unique(number, return_inverse=True)
        before = self._of_words(self.before, distinct)
        kept = before - self.before_taken[np.minimum(before, 3).astype(int)]
        share = np.maximum(kept, 0) / self.kinds + self.unknown
        return self._of_words(self.words.counts, distinct)[back], share[back]

    def log10(self, before: np.ndarray, word: np.ndarray, share: np.ndarray) -> np.ndarray:
        """Log probability of each word after the one before it."""
        distinct, back = np.unique(before, return_inverse=True)
        after = self._of_words(self.after, distinct, 4)
        total = after[:, 3]
        left = np.divide(after[:, :3] @ self.taken[1:], total, out=np.ones(len(total)), where=total > 0)
        known = np.flatnonzero((before >= 0) & (word >= 0))
        pair, pair_back = np.unique(before[known].astype(np.uint64) << HALF
                                    | word[known].astype(np.uint64), return_inverse=True)
        counts = np.zeros(len(pair), np.int64)
        bucket = self.words.pair_bucket(pair)
        order = np.argsort(bucket, kind="stable")
        for b, run in _runs(bucket[order]):
            if len(self.pairs[b]):
                wanted = pair[order[run]]
                at = np.minimum(np.searchsorted(self.pairs[b], wanted), len(self.pairs[b]) - 1)
                counts[order[run]] = np.where(self.pairs[b][at] == wanted, self.pair_counts[b][at], 0)
        kept = np.zeros(len(word))
        kept[known] = (counts - self.taken[np.minimum(counts, 3)])[pair_back]
        return np.log10(np.maximum(kept, 0) / np.maximum(total, 1)[back] + left[back] * share)


def _before(word: np.ndarray, sizes: np.ndarray, start: int) -> np.ndarray:
    """The word before each token; ``start`` before the first one of each text."""
    before = np.concatenate([[start], word[:-1]])
    before[np.cumsum(sizes) - sizes] = start
    return before


def train(docs: DataFrame) -> tuple[str, int]:
    """Count all ``docs`` and write the model; returns its folder and number of buckets."""
    spark = docs.sparkSession
    at = urlparse(work_dir(spark, "word-pairs"))
    if at.scheme not in ("", "file"):
        raise ValueError(f"the model must be on a mounted file system, not on {at.scheme}")
    folder = at.path
    os.makedirs(folder)
    texts = docs.select(text_of(docs).cast("binary").alias("text"))
    n_buckets = 1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BUCKET_BYTES

    def count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        edges = bucket_edges(n_buckets)
        yield from _gathered(
            batches, lambda t: (t.hashes, np.bincount(t.place, minlength=len(t.hashes))),
            lambda keys: np.searchsorted(edges, keys, side="right") - 1)

    frequent_from = max(1, BUCKET_BYTES // FREQUENT_SHARE)

    def write_words(group: pd.DataFrame) -> pd.DataFrame:
        hashes, counts = _unpacked(group)
        _save(folder, f"hashes-{group['bucket'][0]}", hashes)
        _save(folder, f"counts-{group['bucket'][0]}", counts)
        return pd.DataFrame({"bucket": group["bucket"][:1], "words": len(hashes),
                             "tokens": counts.sum(),
                             "frequent": [np.flatnonzero(counts >= frequent_from)]})

    found = texts.mapInPandas(count_words, PACKED).groupBy("bucket").applyInPandas(
        write_words, "bucket int, words long, tokens long, frequent array<long>").collect()
    sizes = np.zeros(n_buckets + 1, np.int64)
    for row in found:
        sizes[row["bucket"] + 1] = row["words"]
    starts = np.cumsum(sizes)
    n_words = int(starts[-1])
    if n_words > MOST_WORDS:
        raise ValueError(f"{n_words} different words; a model can have {MOST_WORDS}")
    _save(folder, "starts", starts)
    _save(folder, "frequent", np.array(
        [starts[row["bucket"]] + at for row in found for at in row["frequent"]] + [n_words], np.int64))

    def count_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = Vocabulary(folder, n_buckets)

        def pairs(cut: Tokens) -> tuple[np.ndarray, np.ndarray]:
            word = words.numbers(cut.hashes)[cut.place]
            pair = np.sort(_before(word, cut.sizes, words.size).astype(np.uint64) << HALF
                           | word.astype(np.uint64))
            heads = np.flatnonzero(np.concatenate([[True], pair[1:] != pair[:-1]]))
            return pair[heads], np.diff(heads, append=len(pair))

        yield from _gathered(batches, pairs, words.pair_bucket)

    def write_pairs(group: pd.DataFrame) -> pd.DataFrame:
        """Write a bucket's pairs; hand on what they tell of each word.

        The lower half of a key is the word.  The upper half tells what is counted: words
        before it (0), words after it that were seen once to four times or more often
        (1 to 5), or all places after it (6).
        """
        words, b = Vocabulary(folder, n_buckets), int(group["bucket"][0])
        pairs, counts = _unpacked(group)
        _save(folder, f"pairs-{b}", pairs)
        _save(folder, f"pair_counts-{b}", _narrow(counts))
        first, one = pairs >> HALF, np.ones(len(pairs), np.int64)
        keys, sums = _sum(
            np.concatenate([pairs & SECOND, np.minimum(counts, 5).astype(np.uint64) << HALF | first,
                            np.uint64(6) << HALF | first]), np.concatenate([one, one, counts]))
        return _packed(words.bucket((keys & SECOND).astype(np.int64)), keys, sums)

    def write_neighbours(group: pd.DataFrame) -> pd.DataFrame:
        """Write what lies before and after a bucket's words; return sums for the discounts."""
        words, b = Vocabulary(folder, n_buckets), int(group["bucket"][0])
        keys, sums = _unpacked(group)
        told = np.zeros((7, len(words.hashes[b]) + (b == n_buckets - 1)), np.int64)
        told[(keys >> HALF).astype(np.int64), (keys & SECOND).astype(np.int64) - words.starts[b]] = sums
        before, once, twice, *more, places = told
        _save(folder, f"before-{b}", _narrow(before))
        _save(folder, f"after-{b}", _narrow(np.stack([once, twice, sum(more), places], 1)))
        often = np.bincount(np.minimum(before, 5), minlength=6)[1:]
        return pd.DataFrame([[before.sum(), *told[1:5].sum(axis=1), *often]], columns=sums_of)

    sums_of = ["kinds", *[f"pairs_{k}" for k in range(1, 5)], *[f"words_{k}" for k in range(1, 6)]]
    sums = (texts.mapInPandas(count_pairs, PACKED).groupBy("bucket").applyInPandas(write_pairs, PACKED)
            .groupBy("bucket").applyInPandas(write_neighbours, ", ".join(f"{c} long" for c in sums_of))
            .agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in sums_of]).first())
    _save(folder, "sums", np.array([sum(row["tokens"] for row in found), *sums], np.int64))
    return folder, n_buckets


SCORES = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]


def scores(model: Model, texts: Iterable[bytes]) -> pd.DataFrame:
    """Counts and log probabilities of texts (:func:`log_probability`)."""
    different, place, sizes = tokens(texts)
    number = model.words.numbers(different)
    counts, share = model.word_values(number)
    base = np.log10((counts + 1) / (model.total + model.words.size + 1))
    word, starts = number[place], np.cumsum(sizes) - sizes
    found = model.log10(_before(word, sizes, model.words.size), word, share[place])
    return pd.DataFrame(dict(zip(SCORES, (
        sizes, np.add.reduceat((counts > 0).astype(np.int64)[place], starts), model.total,
        np.add.reduceat(base[place], starts), np.add.reduceat(found, starts)))))


def log_probability(docs: DataFrame, model: tuple[str, int]) -> Column:
    """Score every text of ``docs`` with a trained model.

    The column has ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (log10 probability by counts of single words plus one) and ``score``
    (log10 probability by the model); perplexity is 10 ** (-score / n_tokens).

    A NULL text counts as empty; an empty text is its end alone.  A model of no texts
    gives every token the same probability.
    """
    opened: list = []

    @F.pandas_udf("n_tokens long, n_known long, train_tokens long, base_score double, score double")
    def scored(text: pd.Series) -> pd.DataFrame:
        if not opened:
            opened.append(Model(*model))
        return pd.concat([scores(opened[0], part) for part in _parts(text)]
                         or [pd.DataFrame(columns=SCORES)], ignore_index=True)

    return scored(text_of(docs).cast("binary"))
