"""Replacement of personal data by keyed surrogates.

Detected addresses, numbers and names get surrogates of the same type and form:
a digit becomes a digit, a vowel a vowel of the same script and case, a man's
name a man's name.  Within a type, a surrogate is a keyed one-to-one function of
the original, so equal entities stay equal and different ones differ, without a
table of them.  Names that follow a title are replaced wherever else the document
has them, too.  A check over all entities of the documents confirms it, and moves
on to another version of the key should two meet.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdant.llm.shared import let, stored, text_of

#: Characters that stand for each other, in lower case; all others stay.
ALPHABETS = ["0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "àâäéèêëíìîóòôöúùûüáœæ", "çñßšžčř",
             "аеиоуыэюя", "бвгджзйклмнпрстфхцчшщ", "αεηιουω", "βγδζθκλμνξπρστφχψ"]
#: Titles that tell a person's gender.
TITLES = {"male": "Mr|Herr|Monsieur|Señor|Sr|Господин|Κύριος",
          "female": "Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|Госпожа|Κυρία",
          "either": "Dr|Prof"}
#: Ranks and offices between a title and a name; they are no names themselves.
OFFICES = ("Ambassador|Chairman|Chairwoman|Chancellor|Docteur|Doctor|Doktor|Dr|Judge|Justice|Kanzler"
           "|Kanzlerin|Maire|Mayor|Minister|Ministerin|Ministre|President|Presidenta|Presidente"
           "|Président|Présidente|Präsident|Präsidentin|Prime|Prof|Professor|Professorin|Secretary"
           "|Speaker|Vice")
#: Common first names by gender and script; each is replaced by another of its row.
FIRST_NAMES = {
    "male": ["James John Robert Michael David Thomas Peter Hans Pierre Jean Carlos José".split(),
             "Иван Пётр Сергей Николай Алексей Дмитрий".split()],
    "female": ["Mary Anna Linda Susan Sarah Laura Julia Maria Marie Claire Carmen Lucía".split(),
               "Анна Мария Елена Ольга Наталья Ирина".split()]}

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_LOCAL = r"\p{L}\p{M}\p{N}._%+-"
#: Forms of phone numbers without a country: (555) 123-4567, 555-123-4567, 01 23 45 67 89,
#: 030 1234567.  Digits without any separator can be any number and do not count.
_NATIONAL = (r"\(\d{2,5}\)[ -]?\d{3,4}[ -]?\d{3,5}|(?:1[-. ])?\d{3}(?:-\d{3}-|\.\d{3}\.)\d{4}"
             r"|0\d(?:[ .-]\d{2}){4}|0\d{2,4}[ /-]\d{3,4}[ -]?\d{3,5}")
#: Account numbers: country, check digits, then groups of four.  After a space only a group
#: with a digit belongs to it, so that the next word does not.
_GROUP = r"(?: (?=[A-Z]{0,3}\d))?[A-Z\d]"
_IBAN = (r"(?<![\p{L}\p{N}])(?=(?: ?[A-Z\d]){15})[A-Z]{2}\d{2}(?= ?[A-Z]{0,4} ?\d ?[A-Z\d] ?\d ?\d)"
         rf" ?[A-Z\d]{{4}}(?:{_GROUP}{{4}}){{1,6}}(?:{_GROUP}{{1,3}})?(?![\p{{L}}\p{{N}}])")
_TITLE = (rf"(?<!\p{{L}})(?:{TITLES['male']}|{TITLES['female']}|{TITLES['either']})\.?"
          rf"(?: (?:Dr\.|Prof\.|{OFFICES})(?!\p{{L}}))*+ ")
#: Patterns by type; at one place the first that fits counts.
PATTERNS = {
    "email": rf"(?<![{_LOCAL}])[{_LOCAL}]++@[\p{{L}}\p{{N}}-]+(?:\.[\p{{L}}\p{{N}}-]+)*\.\p{{L}}{{2,}}",
    "iban": _IBAN,
    "phone": r"(?<![\w+])\+\d{1,3}[ -]?(?:\(\d{1,4}\)[ -]?)?\d{2,4}(?:[ -]?\d{2,4}){1,4}(?!\d)"
             rf"|(?<![\w.+/-])(?:{_NATIONAL})(?!\w|[.-]\d)",
    "ip": rf"(?<![\w.]){_OCTET}(?:\.{_OCTET}){{3}}(?!\w|\.\d)",
    "ssn": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "card": r"(?<![\w.])\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?!\w)",
    "person": rf"{_TITLE}\p{{Lu}}\p{{L}}+(?: \p{{Lu}}\p{{L}}+)?",
}
ANY = "|".join(PATTERNS.values())
#: Words that can be a name.
NAME = r"(?<!\p{L})\p{Lu}\p{L}+"


def may_have_entities(text: Column) -> Column:
    """Quick test that only texts without any entity fail."""
    titles = [t + end for row in TITLES.values() for t in row.split("|") for end in (" ", ". ")]
    return reduce(Column.__or__, [text.contains(t) for t in titles],
                  text.contains("@") | text.rlike("[0-9][0-9./() -]{6}|[A-Z][0-9]{2} ?[A-Z0-9]{4}"))


def _number(key: Column, so_far: Column) -> Column:
    """A keyed number from 0 to 2 ** 48, for what has been written so far."""
    digest = F.sha2(F.concat_ws("\x00", key, so_far), 256)
    return F.conv(F.substring(digest, 1, 12), 16, 10).cast("long")


def _shift(char: Column, number: Column) -> Column:
    """Another character of the same alphabet and case; other characters stay."""
    low = F.lower(char)

    def within(alphabet: str) -> Column:
        place = F.instr(F.lit(alphabet), low)  # from 1; 0 if it is not there
        other = (place + number % (len(alphabet) - 1)) % len(alphabet) + 1
        return F.when(place > 0, F.substr(F.lit(alphabet), other.cast("int"), F.lit(1)))

    moved = F.coalesce(*map(within, ALPHABETS), char)
    return F.when(low == char, moved).otherwise(F.upper(moved))


def cipher(text: Column, key: Column) -> Column:
    """Replace every letter and digit by another, one-to-one for texts of one key.

    Each character moves by a number that depends on the key, on the form of the
    text and on what has been written before it.  All three can be told from the
    result, so different texts have different results.
    """
    form = F.lower(text)
    for alphabet in ALPHABETS:
        form = F.translate(form, alphabet, alphabet[0] * len(alphabet))
    return let(F.concat_ws("\x01", key, form), lambda k: F.aggregate(
        F.split(text, ""), F.lit(""),
        lambda done, c: F.concat(done, _shift(c, _number(k, F.lower(done))))))


def _luhn(digits: Column) -> Column:
    """Weighted sum of the digits before a check digit, modulo 10."""
    return F.aggregate(F.transform(F.split(F.reverse(digits), ""), lambda d, i: let(
        d.cast("int") * F.when(i % 2 == 0, 2).otherwise(1), lambda n: F.when(n > 9, n - 9).otherwise(n))),
        F.lit(0), lambda a, b: a + b) % 10


def _card(text: Column, key: Column) -> Column:
    """The first digit stays, and so does whether the check digit is right."""
    body = F.substr(text, F.lit(1), F.length(text) - 1)
    plain = lambda t: F.regexp_replace(t, "[^0-9]", "")
    new = F.concat(F.substring(body, 1, 1), cipher(F.substr(body, F.lit(2)), key))
    return let(new, lambda n: F.concat(n, F.pmod(
        F.right(text, F.lit(1)).cast("int") + _luhn(plain(body)) - _luhn(plain(n)), F.lit(10)
    ).cast("string")))


def _iban(text: Column, key: Column) -> Column:
    """The country stays, and so does whether the check digits are right."""
    country, body = F.substring(text, 1, 2), F.substr(text, F.lit(5))

    def remainder(of: Column) -> Column:
        # Letters count as the numbers from 10 to 35.
        return F.aggregate(F.split(F.concat(F.replace(of, F.lit(" "), F.lit("")), country, F.lit("00")), ""),
                           F.lit(0), lambda done, c: F.when(
            c < "A", done * 10 + F.ascii(c) - 48).otherwise(done * 100 + F.ascii(c) - 55) % 97)

    return let(cipher(body, F.concat_ws("/", key, country)), lambda new: F.concat(country, F.lpad(F.pmod(
        F.substring(text, 3, 2).cast("int") + remainder(body) - remainder(new), F.lit(100)
    ).cast("string"), 2, "0"), new))


def _address(text: Column, key: Column) -> Column:
    """Every number of an IP address becomes another one from 0 to 255."""
    return F.substr(F.aggregate(F.split(text, r"\."), F.lit(""), lambda done, o: F.concat(
        done, F.lit("."), ((o.cast("int") + 1 + _number(key, done) % 255) % 256).cast("string"))),
        F.lit(2))


def _title(person: Column) -> Column:
    return F.regexp_extract(person, f"^{_TITLE}", 0)


def _person(text: Column, key: Column) -> Column:
    """The title stays; a common first name becomes another of its gender and script."""
    title = _title(text)
    words = F.split(F.substr(text, F.length(title) + 1), " ")
    known = [n for rows in FIRST_NAMES.values() for row in rows for n in row]

    def letters(name: Column) -> Column:
        # A new name that happens to be a common one would be taken twice.
        return let(cipher(name, key), lambda n: F.when(n.isin(known), cipher(n, key)).otherwise(n))

    def first(name: Column) -> Column:
        rows = [row for rows in FIRST_NAMES.values() for row in rows]
        return F.coalesce(*[F.when(name.isin(row), F.get(
            F.array(*map(F.lit, row)), ((F.array_position(F.array(*map(F.lit, row)), name)
                                         + _number(key, F.lit("")) % (len(row) - 1)) % len(row)
                                        ).cast("int"))) for row in rows], letters(name))

    return F.concat(title, F.concat_ws(" ", F.when(F.size(words) > 1, first(words[0])),
                                       letters(F.element_at(words, -1))))


def entity_type(entity: Column) -> Column:
    return F.coalesce(*[F.when(entity.rlike(f"^(?:{p})$"), F.lit(t)) for t, p in PATTERNS.items()])


def surrogate(entity: Column, key: Column) -> Column:
    """The replacement of a detected entity."""
    def of(kind: Column) -> Column:
        own = F.concat_ws("/", key, kind)
        country = F.regexp_extract(entity, r"^\+[0-9]{1,3}(?=[^0-9])|^\+[0-9]", 0)
        top = F.regexp_extract(entity, r"\.\p{L}+$", 0)
        return (F.when(kind == "email", F.concat(
                    cipher(F.substr(entity, F.lit(1), F.length(entity) - F.length(top)), own), top))
                .when(kind == "phone", F.concat(
                    country, cipher(F.substr(entity, F.length(country) + 1), own)))
                .when(kind == "iban", _iban(entity, own))
                .when(kind == "ssn", cipher(entity, own))
                .when(kind == "ip", _address(entity, own))
                .when(kind == "card", _card(entity, own))
                .otherwise(_person(entity, own)))

    return let(entity_type(entity), of)


def entities(docs: DataFrame) -> DataFrame:
    """Distinct entities of all texts, as ``entity``."""
    text = text_of(docs)
    return docs.where(may_have_entities(text)).select(
        F.explode(F.regexp_extract_all(text, F.lit(ANY), F.lit(0))).alias("entity")).distinct()


def sound_key(found: DataFrame, key: str) -> str:
    """The first version of ``key`` that gives different entities different surrogates.

    Entities that differ in case alone count as one.
    """
    for version in count():
        now = f"{key}/{version}"
        # In one step, the surrogate would be that of the entity in lower case.
        new = found.select("entity", surrogate(F.col("entity"), F.lit(now)).alias("new")).select(
            F.lower("entity").alias("entity"), F.lower("new").alias("new"))
        if new.groupBy("new").agg(F.min("entity").alias("a"), F.max("entity").alias("b")
                                  ).where("a != b").isEmpty():
            return now


def _names(found: Column, shown: Column) -> Column:
    """The names of all persons in ``found``, as ``shown`` has them at the same place."""
    def names(entity: Column, i: Column) -> Column:
        # Titles are the same in both.
        return F.when(entity.rlike(f"^(?:{PATTERNS['person']})$"), F.split(
            F.substr(F.get(shown, i), F.length(_title(entity)) + 1), " ")
        ).otherwise(F.array().cast("array<string>"))

    return F.flatten(F.transform(found, names))


def _rename(text: Column, names: Column, new: Column) -> Column:
    """``text`` with every word of ``names`` replaced by the one at its place in ``new``."""
    def renamed(words: Column) -> Column:
        return F.array_join(F.flatten(F.transform(F.split(text, NAME), lambda gap, i: F.array(
            gap, let(F.get(words, i), lambda w: F.coalesce(
                F.get(new, (F.array_position(names, w) - 1).cast("int")), w, F.lit("")))))), "")

    return F.when(F.size(names) > 0, let(F.regexp_extract_all(text, F.lit(NAME), F.lit(0)), renamed)
                  ).otherwise(text)


def replace_pii(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with surrogates for personal data in ``text``, and ``n_entities``.

    Equal keys and documents give equal surrogates.  A text without personal data, an
    empty one and NULL stay as they are, with 0 entities.  An empty table gives an
    empty result.  A column that is called ``n_entities`` is replaced.  Mentions of a
    person without the title get the same surrogate; ``n_entities`` leaves them out.
    """
    sound = F.lit(sound_key(stored(entities(docs)), key))
    text = docs["text"]
    found = F.regexp_extract_all(text, F.lit(ANY), F.lit(0))

    def joined(new: Column, names: Column) -> Column:
        # The text between entities, each followed by the surrogate of the next one.
        return F.array_join(F.flatten(F.transform(F.split(text, ANY), lambda gap, i: F.array(
            _rename(gap, names["old"], names["new"]), F.coalesce(F.get(new, i), F.lit(""))))), "")

    new = let(found, lambda old: let(F.transform(old, lambda e: surrogate(e, sound)), lambda new: let(
        F.struct(_names(old, old).alias("old"), _names(old, new).alias("new")), lambda names: F.struct(
            joined(new, names).alias("text"), F.size(old).alias("n")))))
    replaced = docs.withColumn("_new", F.when(may_have_entities(text), new))
    return replaced.withColumns({
        "text": F.coalesce("_new.text", "text"), "n_entities": F.coalesce("_new.n", F.lit(0))
    }).drop("_new")
