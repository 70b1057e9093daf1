"""Plain single-machine versions of the text operators, for comparison on small tables."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np

WHITE = " \t\n\x0b\x0c\r"
ASCII_LOWER = {c: c + 32 for c in range(65, 91)}


def words(text):
    return re.findall("[^\x20\x09-\x0d]+", text or "")


def shared_lines(rows, min_chars=40, min_docs=5):
    """rows: (id, text). Returns (id, n_lines, n_dropped, sha256 of the kept text), sorted."""
    key = lambda line: line.strip(WHITE).translate(ASCII_LOWER)
    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= min_chars:
                holders[key(line)].add(i)
    rank = lambda i: (i is not None, i)
    keeper = {k: max(ids, key=rank) for k, ids in holders.items() if len(ids) >= min_docs}
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if keeper.get(key(x), i) == i]
        out.append((i, len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()))
    return sorted(out, key=str)


def targets(sizes, weights=(3, 1, 2), share=1.5, most=2.0):
    """sizes: {source: words}. Targets by repeated sharing of what is cut off."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, out, free = share * sum(sizes.values()), dict.fromkeys(order, 0.0), set(order)
    while free:
        total = sum(weight[s] for s in free)
        over = {s for s in free if left * weight[s] / total > most * sizes[s]}
        if not over:
            return out | {s: left * weight[s] / total for s in free}
        for s in over:
            out[s] = most * sizes[s]
        left -= sum(out[s] for s in over)
        free -= over
    return out


def exact_copies(rows):
    groups = defaultdict(list)
    for i, text in rows:
        groups[text or ""].append(i)
    return sorted((i, max(groups[t or ""]), len(groups[t or ""]), i == max(groups[t or ""]), hashlib.sha256((t or "").encode()).hexdigest()) for i, t in rows)


def near_copies(rows, n=5, similarity=0.8):
    """Returns {id: (class id, number of other different texts linked)}."""
    texts = sorted({t or "" for _, t in rows})
    grams = []
    for t in texts:
        w = words(t.translate(ASCII_LOWER))
        k = min(n, len(w))
        grams.append({tuple(w[i : i + k]) for i in range(len(w) - k + 1)} if w else set())
    root, links = list(range(len(texts))), Counter()
    for a in range(len(texts)):
        for b in range(a):
            shared = len(grams[a] & grams[b])
            if shared and shared >= similarity * (len(grams[a]) + len(grams[b]) - shared):
                links.update((a, b))
                old, new = root[a], root[b]
                root = [new if r == old else r for r in root]
    at = {t: i for i, t in enumerate(texts)}
    least = defaultdict(list)
    for i, t in rows:
        least[root[at[t or ""]]].append(i)
    return {i: (min(least[root[at[t or ""]]]), links[at[t or ""]]) for i, t in rows}


def top_k(rows, is_query, k=5):
    ok = {i: np.floor(np.array(v, float) * 256).astype(int).tolist() for i, v in rows if v is not None and all(x is not None and np.isfinite(x) for x in v)}
    out = []
    for q in sorted(i for i in ok if is_query(i)):
        best = sorted((-sum(a * b for a, b in zip(ok[q], v)), i) for i, v in ok.items() if i != q and len(v) == len(ok[q]))
        out += [(q, r + 1, i, -s) for r, (s, i) in enumerate(best[:k])]
    return out


def single_token_scores(rows, learn):
    """Returns {id: (n_tokens, n_known, train_tokens, base score)}."""
    cut = lambda t: [*words((t or "").translate(ASCII_LOWER)), None]
    seen = Counter(w for i, t in rows if learn(i) for w in cut(t))
    total, kinds = sum(seen.values()), len(seen)
    return {
        i: (len(cut(t)), sum(seen[w] > 0 for w in cut(t)), total, sum(np.log10((seen[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in cut(t)))
        for i, t in rows
    }


def pair_scores(rows, learn, factor):
    """Returns {id: score} of the backoff model; factor: the discount for each count from 1."""
    cut = lambda t: [*words((t or "").translate(ASCII_LOWER)), None]
    with_context = lambda t: list(zip([None, *cut(t)], cut(t)))
    single = Counter(w for i, t in rows if learn(i) for w in cut(t))
    pairs = Counter(p for i, t in rows if learn(i) for p in with_context(t))
    whole = sum(single.values()) + 0.5 * (len(single) + 1)
    alone = lambda w: (single[w] + 0.5) / whole
    p = {(u, w): n * (factor[n - 1] if n <= len(factor) else 1) / (single[u] + 1) for (u, w), n in pairs.items()}
    seen, covered = Counter(), Counter()
    for (u, w), x in p.items():
        seen[u] += x
        covered[u] += alone(w)
    backoff = lambda u, w: (1 - seen[u]) / (1 - covered[u]) * alone(w)
    return {i: sum(np.log10(p[x] if x in p else backoff(*x)) for x in with_context(t)) for i, t in rows}
