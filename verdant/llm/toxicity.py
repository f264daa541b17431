"""Toxicity scores from a weighted finite-state grammar of clauses.

A clause counts, not a word on its own.  A lexicon turns the words of a clause
into symbols: insult, violent verb, person, intention, negation, report, or other.
Small transducers read these symbols and are composed into one machine:

* ``SPEAKER``, ``MENACE``  a violent verb that the speaker intends is a menace;
* ``URGE``      one that the speaker wants or tells others to do needs a target after it;
* ``NEGATION``  what follows a negation weighs less;
* ``REPORT``    so does what follows a verb of reporting;
* ``TARGET``    an insult next to a person weighs more, and a menace after the
  person addressed is a threat;
* ``PENDING``   so is a menace that the person addressed follows;
* ``SCORER``    sums up the weights of what is left.

A document's score is the logistic function of the weight of its worst passage.
Words between two clauses take away from their sum, so that mentions scattered
over a long text do not add up.

The lexicon has a few common words and what :func:`learn_insults` finds in
labelled documents: whole words and beginnings of words that are more frequent in
toxic documents than in others, each with a weight from its log odds.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from functools import reduce

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdant.llm.shared import LOWER_BYTES, WORD_BYTES, stored, text_of

#: Common words of each class, in English, German, French and Spanish.
WORDS = {
    "I": "idiot moron stupid loser scum worthless pathetic disgusting dumb imbecile "
         "idioten dummkopf abschaum imbécile crétin connard estúpido imbécil escoria",
    "H": "kill hurt destroy beat shoot stab töten umbringen tuer frapper matar golpear",
    "Y": "you your yourself dich dir du euch toi te vous tu ti usted ustedes",
    "E": "they them he she him",
    "P": "i we ich wir je nous yo nosotros",
    "W": "will ll going gonna shall",
    "V": "want wanna",
    "G": "go",
    "F": "werde werden vais allons voy vamos",
    "N": "not no never nicht kein keine nie pas jamais nunca jamás",
    "R": "said says called wrote reported sagte schrieb nannte disait écrit dijo escribió llamó",
}

#: Labelled documents that a lexicon is learned from, at most.
LABELLED_DOCUMENTS = 20_000
#: Lengths of word beginnings that can enter the lexicon.
STEM_LENGTHS = range(4, 8)
#: Evidence (log-likelihood ratio) from which an entry is no work of chance, though millions
#: are tried, and the weight from which it marks an insult and not a topic.
LEAST_EVIDENCE, LEAST_WEIGHT = 30.0, 1.0

#: Weight of an insult that was not learned, and the most that a mention of one counts.
COMMON, MENTION = 2.7, 1.4
#: What each word between clauses takes away from a passage, and the length in words from
#: which a text's own length does: a long one has more passages to choose the worst from.
WORD_COST, LONG_TEXT = 0.01, 1000
#: Minus the weight from which a score is above one half, and the threshold to reject.
BIAS, REJECT_FROM = -2.0, 0.7

Machine = dict[int, dict[str, tuple[int, str, float]]]
#: Those of :data:`WORDS` and ``.`` for other words; weak insults (i), menaces (M) and those
#: without a target yet (m), threats to the reader (T) and to others (t).
SYMBOLS = "IHYEPWFVGNR.iMmTt"


def _reach(opens: str, span: int, inside: dict[str, tuple[str, float]]) -> Machine:
    """Machine that rewrites the symbols in ``inside`` up to ``span`` words after ``opens``.

    State 0 copies its input; state k has k words of reach left.
    """
    machine: Machine = {0: {s: (0, s, 0.0) for s in SYMBOLS}}
    for left in range(1, span + 1):
        machine[left] = {s: (left - 1, *inside.get(s, (s, 0.0))) for s in SYMBOLS}
    for state in machine.values():
        for symbol in opens:
            state[symbol] = (span, *state[symbol][1:])
    return machine


def compose(first: Machine, second: Machine) -> Machine:
    """The machine that does what ``second`` does to the output of ``first``."""
    number = {(0, 0): 0}
    made: Machine = {}
    todo = [(0, 0)]
    while todo:
        a, b = pair = todo.pop()
        moves = made[number[pair]] = {}
        for symbol, (a2, between, w1) in first[a].items():
            b2, out, w2 = second[b][between]
            if (a2, b2) not in number:
                number[a2, b2] = len(number)
                todo.append((a2, b2))
            moves[symbol] = (number[a2, b2], out, w1 + w2)
    return made


#: "I do not want to" is no wish, and "do not go" no order.
UNWANTED = _reach("N", 2, {"V": (".", 0.0), "G": (".", 0.0)})
#: "I will" and "we are going to" tell an intention of the speaker, as "voy" does alone.
SPEAKER = _reach("P", 3, {"W": ("F", 0.0), "V": ("G", 0.0)})
MENACE = _reach("F", 4, {"H": ("M", 0.0)})
#: "I want to kill", "go kill".
URGE = _reach("G", 2, {"H": ("m", 0.0)})
#: "not an idiot" is a weak insult (i), "will not hurt" no menace.
NEGATION = _reach("N", 2, {"I": ("i", 0.0), "M": ("H", 0.0), "m": ("H", 0.0)})
REPORT = _reach("R", 6, {"I": ("i", 0.0), "M": ("H", 0.0), "m": ("H", 0.0)})
#: "You, I will hurt" is a threat; "he" and "they" make an insult personal, but no threat.
TARGET = compose(_reach("Y", 4, {"M": ("T", 0.0), "I": ("I", 0.6)}),
                 _reach("E", 4, {"I": ("I", 0.6)}))
#: "I will hurt you": the target completes the threat.  "We will beat them" can be sport.
PENDING = _reach("Mm", 4, {"Y": ("T", 0.0), "E": ("t", 0.0)})
#: Weights of threats; insults have their own weights.  One common insult to nobody in
#: particular is not yet enough to reject a document; a personal one or a second one is.
SCORER: Machine = {0: {s: (0, s, {"T": 4.0, "t": 1.5}.get(s, 0.0)) for s in SYMBOLS}}


GRAMMAR = reduce(compose, [UNWANTED, SPEAKER, MENACE, URGE, NEGATION, REPORT, TARGET, PENDING,
                           SCORER])


def clause_weight(words: Iterable[tuple[str, float]], grammar: Machine = GRAMMAR) -> float:
    """Weight of a clause, given as its words' symbols and their weights as insults."""
    state, weight = 0, 0.0
    for symbol, insult in words:
        state, left, w = grammar[state][symbol]
        weight += w + (insult if left == "I" else min(insult, MENTION) if left == "i" else 0.0)
    return weight


class Lexicon:
    """Finds the clauses of a text that hold an insult or a threat.

    ``insults`` maps entries to weights.  An entry that ends in a space is a whole
    word, any other the beginning of a word.
    """

    def __init__(self, insults: Mapping[str, float] | None = None):
        self.insults = insults or {}
        self.symbol = {w: s for s, words in WORDS.items() for w in words.split()}
        self.finder = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for word, symbol in self.symbol.items():
            if symbol in "IH":
                self.finder.add_word(f" {word} ")
        for entry in self.insults:
            self.finder.add_word(f" {entry}")
        self.finder.make_automaton()

    def of(self, word: str) -> tuple[str, float]:
        """Symbol of a word, and its weight if it is an insult."""
        symbol = self.symbol.get(word, ".")
        if symbol in "I.":
            for entry in _entries(word):
                if entry in self.insults:
                    return "I", max(self.insults[entry], COMMON if symbol == "I" else 0.0)
        return symbol, COMMON if symbol == "I" else 0.0

    def worst_passage(self, text: bytes) -> float:
        """Highest weight of any run of clauses of a UTF-8 text, 0 without insult or threat."""
        text = text.translate(LOWER_BYTES)
        for contraction in (b"n't", "n’t".encode()):
            text = text.replace(contraction, b" not")
        line = f" {text.translate(WORD_BYTES).decode(errors='replace')} "
        if next(self.finder.iter(line), None) is None:
            return 0.0
        worst = passage = 0.0
        n_words = 0
        for clause in re.split(rb"[.!?;\n]+", text):
            words = clause.translate(WORD_BYTES).decode(errors="replace").split()
            n_words += len(words)
            passage = max(0.0, passage - WORD_COST * len(words))
            if next(self.finder.iter(f" {' '.join(words)} "), None) is not None:
                passage += clause_weight(map(self.of, words))
                worst = max(worst, passage)
        return max(0.0, worst - math.log1p(n_words / LONG_TEXT))


def score(text: bytes, lexicon: Lexicon) -> float:
    """Toxicity of a UTF-8 text, from 0 to 1."""
    return 1 / (1 + math.exp(-min(BIAS + lexicon.worst_passage(text), 30.0)))


def _entries(word: str) -> Iterator[str]:
    """Lexicon entries that fit a word."""
    for k in STEM_LENGTHS:
        if len(word) >= k:
            yield word[:k]
    if len(word) > 2:
        yield f"{word} "


def _count_entries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each possible entry, the toxic and other documents that hold it; all hold ""."""
    for batch in batches:
        counts = {0: Counter({"": 0}), 1: Counter({"": 0})}
        for text, toxic in zip(batch["text"], batch["toxic"]):
            words = set(text.translate(WORD_BYTES).decode(errors="replace").split(" ")) - {""}
            counts[toxic].update({e for w in words for e in _entries(w)} | {""})
        found = list(counts[0].keys() | counts[1].keys())
        yield pd.DataFrame({"entry": found, "toxic": [counts[1][e] for e in found],
                            "others": [counts[0][e] for e in found]})


def _evidence(toxic: Column, others: Column, all_toxic: Column, all_others: Column) -> Column:
    """Log-likelihood ratio of two shares of documents against one common share."""
    def fit(n: Column, total: Column, share: Column) -> Column:
        part = lambda k, p: F.when(k > 0, k * F.log(p)).otherwise(0.0)
        return part(n, share) + part(total - n, 1 - share)

    common = (toxic + others) / (all_toxic + all_others)
    return 2 * (fit(toxic, all_toxic, toxic / all_toxic) + fit(others, all_others, others / all_others)
                - fit(toxic, all_toxic, common) - fit(others, all_others, common))


def learn_insults(docs: DataFrame, labels: DataFrame) -> dict[str, float]:
    """Lexicon entries that mark toxic documents and their weights, learned from labels.

    ``labels`` has ``doc_id`` and ``toxic`` (1 or 0; rows with NULL are left out).  Of
    its rows, :data:`LABELLED_DOCUMENTS` at most are used, chosen by a hash of their
    id.  A weight is the log odds of an entry in toxic documents against others, with
    half a document added to each count, less two standard errors: what a few documents
    tell weighs less.  Without enough labelled documents there are no entries.
    """
    chosen = (labels.where("doc_id is not null and toxic in (0, 1)")
              .select(F.col("doc_id").alias("_id"), F.col("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("_id"), "toxic").limit(LABELLED_DOCUMENTS))
    sample = docs.join(F.broadcast(chosen), docs["doc_id"] == F.col("_id")).select(
        text_of(docs).cast("binary").alias("text"), "toxic")
    # Copies of one text would make all of its words look toxic; one toxic label is enough.
    sample = sample.groupBy("text").agg(F.max("toxic").alias("toxic"))
    counts = stored(sample.mapInPandas(_count_entries, "entry string, toxic long, others long")
                    .groupBy("entry").agg(F.sum("toxic").alias("toxic"),
                                          F.sum("others").alias("others")))
    total = counts.where("entry = ''").first()
    if total is None or not total["toxic"] or not total["others"]:
        return {}
    toxic, others = F.col("toxic"), F.col("others")
    all_toxic, all_others = F.lit(total["toxic"]), F.lit(total["others"])
    odds = (F.log((toxic + 0.5) / (all_toxic - toxic + 0.5))
            - F.log((others + 0.5) / (all_others - others + 0.5)))
    error = F.sqrt(1 / (toxic + 0.5) + 1 / (others + 0.5))
    found = (counts.where("toxic > 0 and entry != ''")
             .select("entry", (odds - 2 * error).alias("weight"),
                     _evidence(toxic, others, all_toxic, all_others).alias("evidence"))
             .where((F.col("weight") >= LEAST_WEIGHT) & (F.col("evidence") >= LEAST_EVIDENCE)))
    return without_overlap((r["entry"], r["weight"], r["evidence"]) for r in found.collect())


def without_overlap(found: Iterable[tuple[str, float, float]]) -> dict[str, float]:
    """Weights of the entries with most evidence, of which no two fit one word."""
    weights: dict[str, float] = {}
    beginnings: set[str] = set()
    for entry, weight, _ in sorted(found, key=lambda f: (-f[2], len(f[0]), f[0])):
        own = {entry[:k] for k in range(1, len(entry) + 1)}
        if entry not in beginnings and not any(e in weights for e in own):
            weights[entry] = weight
            beginnings |= own
    return weights


def toxicity(docs: DataFrame, insults: Mapping[str, float]):
    """Column with the toxicity score of every text of ``docs``, from 0 to 1.

    A NULL text counts as empty; an empty text scores as low as one without any
    match.
    """
    lexicon: list[Lexicon] = []

    @F.pandas_udf("double")
    def scores(text: pd.Series) -> pd.Series:
        if not lexicon:
            lexicon.append(Lexicon(insults))
        return text.map(lambda t: score(t, lexicon[0])).astype(float)

    return scores(text_of(docs).cast("binary"))
