"""Plain versions of the corpus operators, for small inputs."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from hashlib import sha256
from math import log10

import xxhash

LOWER = {c: c + 32 for c in range(65, 91)}
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
TOKEN = re.compile(r"[^\x20\x09-\x0D]+")


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def tokens(text):
    return TOKEN.findall((text or "").translate(LOWER))


def notices(text, phrases):
    """Words, places of phrases, first and last place, and labels."""
    w = words(text)
    places = [(i, label) for phrase, label in phrases.items() for i in range(len(w))
              if w[i:i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in places]
    return (len(w), len(places), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in places})))


def secret_spans(text):
    """Spans of the known forms, in order."""
    text = text or ""
    forms = [("assign", r"(?i)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?"
                        r"([A-Za-z0-9+/_.=-]+)", 2, 6),
             ("access", r"AKIA[A-Z0-9]+", 0, 20), ("hex", r"[0-9a-f]+", 0, 24)]
    found = [(m.start(), k, kind, m.end()) for k, (kind, p, g, n) in enumerate(forms)
             for m in re.finditer(p, text, re.A) if len(m[g]) >= n]
    return [f"{kind}:{a}:{b}" for a, _, kind, b in sorted(found)]


def copy_groups(rows):
    """keep_id, size, kept and hash of each (doc_id, text)."""
    normal = {i: re.sub(r"[\x20\x09-\x0D]", "", t or "") for i, t in rows}
    groups = defaultdict(list)
    for i, t in rows:
        groups[normal[i]].append((-len(t or ""), i))
    return {i: (min(groups[normal[i]])[1], len(groups[normal[i]]), min(groups[normal[i]])[1] == i,
                sha256(normal[i].encode()).hexdigest()) for i, _ in rows}


def fingerprint(text, k=3):
    t = tokens(text)
    shingles = [" ".join(t[i:i + k]) for i in range(max(1, len(t) - k + 1))] if t else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints, bits=2):
    """Smallest id within reach of each id; prints maps ids to fingerprints."""
    ids = defaultdict(list)
    for i, f in prints.items():
        ids[f].append(i)
    todo, out = set(ids), {}
    while todo:
        group = [todo.pop()]
        for f in group:
            near = {g for g in todo if (f ^ g).bit_count() <= bits}
            todo -= near
            group += near
        members = [i for f in group for i in ids[f]]
        out |= dict.fromkeys(members, min(members))
    return out


def leaks(text, items, n=10):
    """Words, words hit and items that occur; items maps ids to texts."""
    grams = defaultdict(set)
    for i, t in items.items():
        w = words(t)
        for k in range(max(1, len(w) - n + 1)):
            if w:
                grams[tuple(w[k:k + n])].add(i)
    w, hit, found = words(text), set(), set()
    for size in {len(g) for g in grams}:
        for k in range(len(w) - size + 1):
            if (g := tuple(w[k:k + size])) in grams:
                hit |= set(range(k, k + size))
                found |= grams[g]
    ids = ",".join(sorted(map(str, found)))
    return len(w), len(hit), len(found), sha256(ids.encode()).hexdigest(), bool(hit)


def base_scores(train, texts):
    """Tokens, known tokens, training tokens and score by counts of words plus one."""
    counts = Counter(t for text in train for t in [*tokens(text), "\n"])
    total, size = sum(counts.values()), len(counts)
    out = []
    for text in texts:
        t = [*tokens(text), "\n"]
        out.append((len(t), sum(w in counts for w in t), total,
                    sum(log10((counts[w] + 1) / (total + size + 1)) for w in t)))
    return out


def pair_scores(train, texts):
    """Log10 probability by an interpolated modified Kneser-Ney model of word pairs."""
    def pairs(text):
        t = [*tokens(text), "\n"]
        return [*zip([None, *t], t)]

    def discounted(counts):
        n = [sum(c == k for c in counts) for k in range(5)]
        if not all(n[1:]):
            return [0, 0.5, 0.5, 0.5]
        y = n[1] / (n[1] + 2 * n[2])
        return [0] + [min(max(k - (k + 1) * y * n[k + 1] / n[k], 0), k) for k in (1, 2, 3)]

    seen = Counter(p for text in train for p in pairs(text))
    before, after, places = Counter(w for _, w in seen), defaultdict(list), Counter()
    for (v, _), c in seen.items():
        after[v].append(c)
        places[v] += c
    d, e = discounted(seen.values()), discounted(before.values())
    unknown = sum(e[min(c, 3)] for c in before.values()) / len(seen) / (len(before) + 1)

    def share(v, w):
        alone = max(before[w] - e[min(before[w], 3)], 0) / len(seen) + unknown
        if v not in after:
            return alone
        kept = max(seen[v, w] - d[min(seen[v, w], 3)], 0)
        return (kept + sum(d[min(c, 3)] for c in after[v]) * alone) / places[v]

    return [sum(log10(share(v, w)) for v, w in pairs(text)) for text in texts]


def sha(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def merkle(nodes):
    """Root of some digests, and the siblings of each from the bottom up."""
    paths, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, place in zip(paths, places):
            path += nodes[place ^ 1:(place ^ 1) + 1]
        nodes = [sha(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
        places = [p // 2 for p in places]
    return nodes[0], paths


def manifest(rows):
    """Leaf, subroot, root and digest of the siblings by id; rows are id, lang and leaf."""
    langs = defaultdict(list)
    for i, lang, digest in sorted(rows, key=lambda r: r[0]):
        langs[lang].append((i, digest))
    order = sorted(langs, key=lambda k: (k is not None, (k or "").encode()))
    trees = {k: merkle([d for _, d in langs[k]]) for k in order}
    root, above = merkle([trees[k][0] for k in order])
    return {i: (digest, trees[k][0], root, sha(*path, *up)) for k, up in zip(order, above)
            for (i, digest), path in zip(langs[k], trees[k][1])}


def without_repeated_lines(rows):
    """Lines, dropped lines and digest of the rest by id."""
    def key(line):
        return line.strip(" \t\n\v\f\r").translate(LOWER)

    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    out = {}
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or min(holders[key(x)]) == i]
        out[i] = len(lines), len(lines) - len(kept), sha("\n".join(kept))
    return out


def source_divergence(rows, min_docs=10, top=10):
    """Rows (lang, source, part, item, value, rank) from rows (lang, source, text)."""
    counts, docs, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for lang, source, text in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        sources[lang or ""].add(source or "")
        counts[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    out = set()
    for lang, names in sources.items():
        kept = [t for t, n in docs[lang].items() if n >= min_docs]
        whole = sum((counts[lang, s] for s in names), Counter())

        def shares(c):
            total = sum(c[t] for t in kept)
            return {t: 1 + 10 ** 9 * (c[t] + 2) // (total + 2 * len(kept)) for t in kept}

        share = {s: shares(counts[lang, s]) for s in names}
        q = shares(whole)
        for s in names:
            p = share[s]
            pairs = [(-sum((p[t] - share[o][t]) ** 2 // (p[t] + share[o][t]) for t in kept), o)
                     for o in names - {s}]
            marks = [(-((p[t] - q[t]) ** 2 // (p[t] + q[t])), t) for t in kept
                     if counts[lang, s][t] and p[t] > q[t]]
            for part, found in ("pair", pairs), ("term", marks):
                ranked = sorted(found, key=lambda f: (f[0], f[1].encode()))
                out |= {(lang, s, part, item, -v, k) for k, (v, item) in enumerate(ranked, 1)
                        if part == "pair" or k <= top}
    return out
