"""Scan for secrets: known forms, and strings that look random.

Known forms are assignments to names like ``password``, access keys and long
hexadecimal strings.  Other candidates are long strings of letters and digits;
a window slides over each and its Shannon entropy is kept up to date from the
counts of the characters that leave and enter.  An allow-list clears the parts of a
string that only look random; what stands beside them is still examined.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verdant.llm.shared import let, text_of

ASSIGNMENT = (r"(?i)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?"
              r"([A-Za-z0-9+/_.=-]+)")
#: Kind of a span, its pattern, the group that must be long enough, and its least length.
FORMS = [("assign", ASSIGNMENT, 2, 6), ("access", "AKIA[A-Z0-9]+", 0, 20),
         ("hex", "[0-9a-f]{24,}", 0, 24)]

#: Characters in a window over a candidate.
WINDOW = 20
#: Candidates: runs of at least a window that have a digit.  Looked for only where a run
#: begins, since a long run without digits would else be read again from each character.
CANDIDATE = rf"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*+[0-9])[A-Za-z0-9+/_=-]{{{WINDOW},}}+"
#: Character classes, the first that fits counts, and the entropy in bits from which a
#: window looks random.  Random strings have about 3.0, 3.4, 3.9 and 4.1 bits a window.
CLASSES = [("^[0-9]+$", 2.6), ("^[0-9a-fA-F]+$", 2.9), ("^([0-9A-Z]+|[0-9a-z]+)$", 3.4), ("", 3.6)]
#: Parts of strings that are known to be harmless, though they may look random.
ALLOWED = r"(?i)example|sample|0123456789|abcdefghij|(.)\1{7,}"
#: Words with a short number at the end, harmless as a whole.
NUMBERED_WORDS = r"(?i)^[a-z]+([_=/+-][a-z]+)*[0-9]{1,4}$"


def _weight(count: Column) -> Column:
    """n log2 n for a count of up to a window, from a table."""
    table = F.array(*[F.lit(n * math.log2(n) if n else 0.0) for n in range(WINDOW + 1)])
    return F.get(table, count)


def _count(chars: Column, char: Column) -> Column:
    return F.size(F.filter(chars, lambda c: c == char))


def top_entropy(text: Column) -> Column:
    """Highest Shannon entropy, in bits, of a window over an ASCII string of that length or more.

    The entropy is log2 W - S / W with S the sum of n log2 n over the counts of
    the window's characters.  When the window moves, S changes by the terms of two
    characters alone.
    """
    def slide(chars: Column) -> Column:
        head = F.slice(chars, 1, WINDOW)
        start = F.aggregate(F.array_distinct(head), F.lit(0.0),
                            lambda s, c: s + _weight(_count(head, c)))

        def step(state: Column, i: Column) -> Column:
            shared = F.slice(chars, i - WINDOW + 1, WINDOW - 1)
            gone, come = _count(shared, chars[i - WINDOW - 1]), _count(shared, chars[i - 1])
            now = (state["now"] - _weight(gone + 1) + _weight(gone)
                   + _weight(come + 1) - _weight(come))
            return let(now, lambda s: F.struct(s.alias("now"),
                                               F.least(state["least"], s).alias("least")))

        moves = F.when(F.size(chars) > WINDOW, F.sequence(F.lit(WINDOW + 1), F.size(chars))
                       ).otherwise(F.array().cast("array<int>"))
        least = let(start, lambda s: F.aggregate(
            moves, F.struct(s.alias("now"), s.alias("least")), step)["least"])
        return math.log2(WINDOW) - least / WINDOW

    return let(F.split(text, ""), slide)


def looks_random(text: Column) -> Column:
    """Whether a candidate has a window as uneven as random strings of its character class.

    Windows lie between the parts that the allow-list clears.
    """
    def random(part: Column) -> Column:
        limit = F.coalesce(*[F.when(part.rlike(p), F.lit(bits)) for p, bits in CLASSES])
        return F.when(part.rlike(f"^{CANDIDATE}$") & ~part.rlike(NUMBERED_WORDS),
                      top_entropy(part) >= limit).otherwise(False)

    return ~text.rlike(NUMBERED_WORDS) & F.exists(F.split(text, ALLOWED), random)


def _matches(text: Column, rank: int, kind: str, pattern: str, accept) -> Column:
    """Every match of ``pattern``, with the length of the text before it and its own."""
    found = let(F.split(text, pattern), lambda gaps: F.transform(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda m, i: F.struct(F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), i.alias("i"),
                              F.length(gaps[i]).alias("gap"), F.length(m).alias("size"),
                              accept(m).alias("ok"))))
    return F.when(text.rlike(pattern), found)


def secrets(docs: DataFrame) -> DataFrame:
    """Find all spans of every text that look like secrets.

    Returns one row per row of ``docs``: ``doc_id`` and ``spans``, an array of ``start``,
    ``rank``, ``kind`` and ``end`` in that order, sorted.  Positions are code points, the
    end exclusive.  Kinds are those of :data:`FORMS`, whose matches are leftmost and do
    not overlap within a kind, and ``random``.

    A NULL text counts as empty and has no spans.  An empty table gives an empty
    result; further columns are not read.
    """
    text = F.col("text")
    forms = [_matches(text, k, kind, pattern, lambda m, p=pattern, g=group, n=least:
                      F.length(F.regexp_extract(m, p, g)) >= n)
             for k, (kind, pattern, group, least) in enumerate(FORMS)]
    forms.append(_matches(text, len(FORMS), "random", CANDIDATE, looks_random))
    none = F.array().cast("array<struct<rank:int,kind:string,i:int,gap:int,size:int,ok:boolean>>")
    found = (docs.select(F.monotonically_increasing_id().alias("row"), "doc_id",
                         text_of(docs).alias("text"))
             .select("row", "doc_id", F.concat(*[F.coalesce(f, none) for f in forms]).alias("all"))
             .select("row", "doc_id", F.explode_outer("all").alias("m")))
    # A text's matches of a kind are summed up in their order to get positions.
    before = Window.partitionBy("row", "m.rank").orderBy("m.i")
    end = F.sum(F.col("m.gap") + F.col("m.size")).over(before)
    spans = found.select("row", "doc_id", "m", end.alias("end"))
    return spans.groupBy("row", "doc_id").agg(F.array_sort(F.collect_list(F.when(
        F.col("m.ok"), F.struct((F.col("end") - F.col("m.size")).alias("start"),
                                F.col("m.rank").alias("rank"), F.col("m.kind").alias("kind"),
                                "end")))).alias("spans")).drop("row")
