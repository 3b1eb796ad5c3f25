"""Plain rebuilds of the corpus operators, in single-process Python, for comparison on small rows."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def components(nodes, links):
    """Smallest node reachable from each node."""
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {n: root(n) for n in nodes}


def near_copies(docs, width=3, percent=90):
    """doc_id -> (set size, component) by comparing all pairs."""
    sets = {}
    for doc_id, text in docs:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = {tuple(words[i : i + width]) for i in range(len(words) - width + 1)} or ({tuple(words)} if words else set())
        sets[doc_id] = frozenset(runs)
    ids = sorted(sets)
    links = [
        (a, b)
        for i, a in enumerate(ids) for b in ids[i + 1 :]
        if min(len(sets[a]), len(sets[b])) * 100 >= percent * max(len(sets[a]), len(sets[b])) > 0
        and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    of = components(ids, links)
    return {i: (len(sets[i]), of[i]) for i in ids}


def repeated_passages(docs, length=35):
    """Sorted (doc_id, words, words removed, digest of the rest)."""
    split = [(doc_id, WORD.findall(text or "")) for doc_id, text in docs]
    seen = Counter(tuple(w[i : i + length]) for _, w in split for i in range(len(w) - length + 1))
    out = []
    for doc_id, words in split:
        gone = set()
        for i in range(len(words) - length + 1):
            if seen[tuple(words[i : i + length])] > 1:
                gone.update(range(i, i + length))
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        out.append((doc_id, len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    return sorted(out, key=str)


SECRETS = {
    "assign": (re.compile(r"""(?ai:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)([A-Za-z0-9+/_.=-]+)"""), 2, 6),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile("[0-9a-f]+"), 0, 24),
}


def known_secrets(text):
    """Matches of each kind, and the digest of all in order of place and kind."""
    found = [
        (m.start(), place, m.end(), kind)
        for place, (kind, (pattern, group, least)) in enumerate(SECRETS.items())
        for m in pattern.finditer(text or "") if len(m[group]) >= least
    ]
    joined = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found))
    return (*(sum(f[3] == kind for f in found) for kind in SECRETS), hashlib.sha256(joined.encode()).hexdigest())


def base_counts(text):
    """Words, characters in words, symbols, repeated lines, words in repeated runs of eight."""
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    seen = defaultdict(list)
    for i in range(len(words) - 7):
        seen[tuple(words[i : i + 8])].append(i)
    covered = {j for places in seen.values() if len(places) > 1 for i in places for j in range(i, i + 8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def targets(sizes, weights=(5, 2, 1), share=1.5, repeats=2):
    """Source -> target, by sharing again what is above the limit until nothing is."""
    order = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [s for s in sizes if s is None]
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, open_, budget = {}, set(order), share * sum(sizes.values())
    while open_:
        level = budget / sum(weight[s] for s in open_)
        full = {s for s in open_ if level * weight[s] >= repeats * sizes[s]}
        if not full:
            target |= {s: level * weight[s] for s in open_}
            break
        target |= {s: repeats * sizes[s] for s in full}
        budget -= sum(repeats * sizes[s] for s in full)
        open_ -= full
    return target
