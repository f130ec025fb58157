"""Plain, slow versions of the corpus operators, to compare results with."""

import collections
import hashlib
import math
import re
import zlib

import numpy as np

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sha(data):
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def secrets(text):
    kinds = (
        ("assign", r"""(?a:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 1),
        ("access", r"AKIA[A-Z0-9]+", 20, 0),
        ("hex", r"[0-9a-f]+", 24, 0),
    )
    found = []
    for place, (kind, pattern, least, group) in enumerate(kinds):
        found += [(m.start(), place, f"{kind}:{m.start()}:{m.end()}") for m in re.finditer(pattern, text or "") if len(m[group]) >= least]
    return [x[2] for x in sorted(found)]


def shingles(text, size):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def near_groups(docs, size, percent):
    """doc -> (set size, smallest reachable doc), comparing all pairs."""
    sets = {d: shingles(t, size) for d, t in docs.items()}
    component = {d: d for d in docs}

    def root(d):
        while component[d] != d:
            d = component[d]
        return d

    holders = collections.defaultdict(list)
    for d, s in sets.items():
        for x in s:
            holders[x].append(d)
    shared = collections.Counter((a, b) for h in holders.values() for i, a in enumerate(h) for b in h[i + 1 :])
    for (a, b), both in shared.items():
        if 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
            a, b = sorted((root(a), root(b)))
            component[b] = a
    return {d: (len(sets[d]), root(d)) for d in docs}


def passages(docs, width):
    """doc -> (words, removed, digest of what stays); a window goes if it starts in an earlier document."""
    words = {d: WORD.findall(t or "") for d, t in docs.items()}
    first = {}
    for d in sorted(docs):
        for i in range(len(words[d]) - width + 1):
            first.setdefault(tuple(words[d][i : i + width]), d)
    out = {}
    for d, w in words.items():
        gone = set()
        for i in range(len(w) - width + 1):
            if first[tuple(w[i : i + width])] < d:
                gone |= set(range(i, i + width))
        out[d] = (len(w), len(gone), sha(" ".join(x for i, x in enumerate(w) if i not in gone)))
    return out


def byte_strings(docs, width):
    """doc -> (bytes, removed, runs, digest of what stays); a window goes if it occurs more than once."""
    raw = {d: (t or "").encode() for d, t in docs.items()}
    uses = collections.Counter(hash(b[i : i + width]) for b in raw.values() for i in range(len(b) - width + 1))
    out = {}
    for d, b in raw.items():
        gone = bytearray(len(b))
        for i in range(len(b) - width + 1):
            if uses[hash(b[i : i + width])] > 1:
                gone[i : i + width] = b"\1" * width
        out[d] = (len(b), sum(gone), len(re.findall(b"\1+", gone)), sha(bytes(c for c, g in zip(b, gone, strict=True) if not g)))
    return out


def equal_texts(docs):
    groups = collections.defaultdict(list)
    for d, t in docs.items():
        groups[t or ""].append(d)
    return {d: (max(g), len(g), d == max(g), sha(t)) for t, g in groups.items() for d in g}


def targets(sizes):
    """source -> words to take, by sharing out again and again what is above a limit."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    target, left, open_ = dict.fromkeys(order, 0.0), 1.5 * sum(sizes.values()), set(order)
    while open_ and left > 1e-9:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if weight[s] * level > 2 * sizes[s]}
        for s in full or open_:
            target[s] = 2 * sizes[s] if full else weight[s] * level
            left -= target[s]
        open_ = open_ - full if full else set()
    return target


def crc(ids):
    return zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids))


def usable(vector, zero=False):
    return vector is not None and all(x is not None and np.isfinite(x) for x in vector) and (zero or any(vector))


def vector_groups(rows, cosine):
    """Per row (id, vector, label) in turn: (id, links, smallest reachable id), comparing all pairs."""
    links, group = [[] for _ in rows], list(range(len(rows)))
    for i, (_, v, label) in enumerate(rows):
        for j in range(i):
            w = rows[j][1]
            if label is not None and label == rows[j][2] and usable(v) and usable(w) and len(v) == len(w):
                a, b = (np.array(x, float) / np.abs(x).max() for x in (v, w))
                if a @ b / np.sqrt((a @ a) * (b @ b)) >= cosine:
                    links[i].append(j)
                    links[j].append(i)
                    group = [group[j] if g == group[i] else g for g in group]
    least = {g: min(r[0] for r, h in zip(rows, group, strict=True) if h == g) for g in set(group)}
    return [(r[0], len(n), least[g]) for r, n, g in zip(rows, links, group, strict=True)]


TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return collections.Counter(TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))


def ranked(docs, items, most):
    """(item, rank, doc, score) of the best documents, scoring all of them."""
    held = {d: c for d, t in docs.items() if (c := terms(t))}
    every = sum(c.total() for c in held.values())
    df = collections.Counter(t for c in held.values() for t in c)
    out = []
    for item, text in items.items():
        scores = {}
        for d, c in held.items():
            m = 50 + 50 * c.total() * len(held) // every
            scores[d] = sum(math.floor(1000 * math.log((2 * len(held) + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in terms(text) if t in c)
        best = sorted((-s, d) for d, s in scores.items() if s > 0)[:most]
        out += [(item, rank + 1, d, -s) for rank, (s, d) in enumerate(best)]
    return out


def negatives(rows, is_anchor):
    """(anchor, positive, rank, negative, scores) of rows (id, vector, label), scoring all pairs."""
    rows = [(i, np.floor(256 * np.array(v, float)).astype(int), label) for i, v, label in rows if label is not None and usable(v, zero=True)]
    out = []
    for a, v, label in rows:
        if is_anchor(a):
            order = sorted((-int(v @ w), i, other == label) for i, w, other in rows)
            for p, positive, _ in [x for x in order if x[2] and x[1] != a][:5]:
                fits = [x for x in order if not x[2] and 30 * -p <= 100 * -x[0] <= 90 * -p][:10]
                out += [(a, positive, rank + 1, i, -p, -s) for rank, (s, i, _) in enumerate(fits)]
    return out
