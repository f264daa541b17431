"""Licence scan: phrases of notices, and expressions behind identifier tags.

An Aho-Corasick automaton finds all phrases in one pass over a text's words.
Where it meets an identifier tag, a shunting-yard parser evaluates the licence
expression that follows, such as ``MIT OR (GPL-2.0-only WITH Classpath-exception-2.0)``.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdant.llm.shared import WORD_BYTES, text_of

#: Phrases that count as places of a notice, with their labels.
NOTICES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Further phrases, as words in lower case.
MORE_NOTICES = {
    "bsd license": "bsd", "bsd 2 clause": "bsd", "bsd 3 clause": "bsd", "isc license": "isc",
    "mozilla public license": "mpl", "lesser general public license": "lgpl",
    "affero general public license": "agpl", "eclipse public license": "epl",
    "cc by nc": "cc-by-nc", "cc by sa": "cc-by-sa", "cc by 4 0": "cc-by", "cc by 3 0": "cc-by",
    "cc0": "cc0", "public domain": "public-domain", "all rights reserved": "all-rights-reserved",
}
TAG_WORDS = "spdx license identifier"
TAG = re.compile(r"spdx-license-identifier:[ \t]*([^\r\n]*?)(?=spdx-license-identifier:|[\r\n]|\Z)",
                 re.I)

#: How freely a label lets a text be used, from 0 (not at all) to 1.
FREEDOM = {
    "public-domain": 1.0, "cc0": 1.0, "mit": 0.9, "isc": 0.9, "bsd": 0.9, "apache": 0.9,
    "cc-by": 0.8, "mpl": 0.6, "epl": 0.6, "lgpl": 0.5, "cc-by-sa": 0.5, "gpl": 0.3, "agpl": 0.2,
    "cc-by-nc": 0.1, "all-rights-reserved": 0.0,
}
#: Operators of licence expressions; the higher number binds first.
PRECEDENCE = {"or": 1, "and": 2, "with": 3}


class Terms(NamedTuple):
    """Labels that an expression names, and how freely it lets a text be used."""

    labels: frozenset[str]
    freedom: float


def identifier_terms(identifier: str) -> Terms:
    """Terms of one identifier, such as ``Apache-2.0``; unknown ones allow nothing."""
    name = identifier.lower()
    label = next((x for x in sorted(FREEDOM, key=len, reverse=True)
                  if name == x or name.startswith(x + "-")), name)
    return Terms(frozenset([label]), FREEDOM.get(label, 0.0))


def _apply(operator: str, values: list[Terms]) -> None:
    b, a = values.pop(), values.pop()
    if operator == "with":  # an exception only ever adds permissions
        values.append(Terms(a.labels, min(1.0, a.freedom + 0.1)))
    else:
        best = max if operator == "or" else min
        values.append(Terms(a.labels | b.labels, best(a.freedom, b.freedom)))


def evaluate(expression: str) -> Terms | None:
    """Terms of a licence expression: the choice of ``or``, the strictest of ``and``.

    Returns None if it is malformed.
    """
    values: list[Terms] = []
    operators: list[str] = []
    ready = False  # whether a value has just ended
    for token in re.findall(r"[()]|[A-Za-z0-9.+:-]+|\S", expression):
        word = token.lower()
        if word in PRECEDENCE or token == ")":
            if not ready:
                return None
            while operators and operators[-1] != "(" and (
                    token == ")" or PRECEDENCE[operators[-1]] >= PRECEDENCE[word]):
                _apply(operators.pop(), values)
            if token != ")":
                operators.append(word)
                ready = False
            elif not operators:
                return None
            else:
                operators.pop()
        elif ready or not (token == "(" or re.match(r"[A-Za-z0-9]", token)):
            return None
        elif token == "(":
            operators.append(token)
        else:
            values.append(identifier_terms(token))
            ready = True
    if not ready or "(" in operators:
        return None
    while operators:
        _apply(operators.pop(), values)
    return values[0]


def leading_expression(line: str) -> str:
    """The longest licence expression that ``line`` starts with.

    What follows it, such as the end of a comment or prose, is left out.  In prose, "and"
    and "or" are followed by plain words: after an operator in lower case, a name counts
    only if it is a known one or has a hyphen or digit.
    """
    end, depth, ready, prose = 0, 0, False, False
    for match in re.finditer(r"[A-Za-z0-9]+(?:[.+:-][A-Za-z0-9]+)*\+?|\S", line):
        token = match[0]
        if token.lower() in PRECEDENCE or token == ")":
            if not ready or token == ")" and not depth:
                break
            ready, prose = token == ")", token.islower()
            depth -= ready
        elif ready or not (token == "(" or token[0].isascii() and token[0].isalnum()):
            break
        elif token == "(":
            depth += 1
        elif prose and not (re.search("[0-9-]", token) or token.lower() in FREEDOM):
            break
        else:
            ready = True
        if ready and not depth:
            end = match.end()
    return line[:end]


def _finder() -> ahocorasick.Automaton:
    finder = ahocorasick.Automaton()
    for phrase, label in (NOTICES | MORE_NOTICES | {TAG_WORDS: ""}).items():
        finder.add_word(f" {phrase} ", (phrase, label))
    finder.make_automaton()
    return finder


def scan(text: bytes, finder: ahocorasick.Automaton) -> tuple:
    """Words, places of notices, first and last place, their labels, all labels, score."""
    words = text.translate(WORD_BYTES).split()
    line = f" {b' '.join(words).decode(errors='replace')} "
    base, places, labels, freedom = set(), [], set(), []
    tagged, n_words, counted = False, 0, 0
    for end, (phrase, label) in finder.iter(line):
        if not label:
            tagged = True
            continue
        if phrase in NOTICES:
            # Matches come in the order of their ends; each word has a space before it.
            n_words += line.count(" ", counted, end)
            counted = end
            base.add(label)
            places.append(n_words - len(phrase.split()))
        labels.add(label)
        freedom.append(FREEDOM[label])
    for expression in set(TAG.findall(text.decode(errors="replace"))) if tagged else ():
        found = evaluate(leading_expression(expression))
        if found:
            labels |= found.labels
            freedom.append(found.freedom)
    return (len(words), len(places), min(places, default=None), max(places, default=None),
            ",".join(sorted(base)), ",".join(sorted(labels)), min(freedom, default=0.0))


SCAN_SCHEMA = ("n_words long, n_base long, first_word long, last_word long, base_labels string, "
               "labels string, score double")


def licenses(docs: DataFrame) -> DataFrame:
    """Scan every text for licence notices and identifier tags.

    Returns ``doc_id`` and, for each row of ``docs``: ``n_words``; ``n_base``, the places
    where a phrase of :data:`NOTICES` stands; ``first_word`` and ``last_word``, the first
    and last such place in words from 0; ``base_labels`` of those places; ``labels``,
    with those of :data:`MORE_NOTICES` and of tags; and ``score``, how freely the
    strictest notice lets the text be used (0 without any).

    A NULL text counts as empty: no words, no places, empty labels.  An empty table
    gives an empty result; further columns are not read.
    """
    finder: list[ahocorasick.Automaton] = []

    @F.pandas_udf(SCAN_SCHEMA)
    def scanned(text: pd.Series) -> pd.DataFrame:
        if not finder:
            finder.append(_finder())
        found = pd.DataFrame([scan(t, finder[0]) for t in text],
                             columns=[c.split()[0] for c in SCAN_SCHEMA.split(", ")])
        return found.astype({"first_word": "Int64", "last_word": "Int64"})

    return docs.select("doc_id", scanned(text_of(docs).cast("binary")).alias("found")).select(
        "doc_id", "found.*")
