"""The operators' results computed plainly, one row after another, to compare with."""

from __future__ import annotations

import re
from collections import Counter
from hashlib import sha256

import xxhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ITEM_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
CAPITALS = {c: c + 32 for c in range(65, 91)}


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def top_products(vectors: dict[int, list[int]], queries: list[int], k: int) -> set:
    out = set()
    for q in queries:
        scores = sorted((-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q)
        out |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)}
    return out


def simhash(text: str | None, size: int) -> int:
    words = WORD.findall((text or "").translate(CAPITALS))
    grams = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(gram.encode(), 42) for gram in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def near_duplicates(docs: list[tuple], size: int = 4, distance: int = 4) -> dict:
    prints = {i: simhash(text, size) for i, text in docs}
    root = {i: i for i in prints}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(prints)
    for n, i in enumerate(ids):
        for j in ids[n + 1:]:
            if (prints[i] ^ prints[j]).bit_count() <= distance:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: (f"{prints[i]:016x}", find(i)) for i in ids}


def benchmark_hits(docs: list[tuple], items: list[tuple], size: int = 10) -> dict:
    windows: dict[tuple, set] = {}
    for item, text in items:
        words = ITEM_WORD.findall((text or "").translate(CAPITALS))
        n = min(size, len(words))
        for i in range(len(words) - n + 1) if words else []:
            windows.setdefault(tuple(words[i:i + n]), set()).add(str(item))
    out = {}
    for doc, text in docs:
        words, hit, found = ITEM_WORD.findall((text or "").translate(CAPITALS)), set(), set()
        for n in {len(w) for w in windows}:
            for i in range(len(words) - n + 1):
                if own := windows.get(tuple(words[i:i + n])):
                    hit |= set(range(i, i + n))
                    found |= own
        out[doc] = (len(words), len(hit), len(found), digest(",".join(sorted(found))), bool(hit))
    return out


def repeated_passages(docs: list[tuple], length: int) -> dict:
    words = {doc: WORD.findall(text or "") for doc, text in docs}
    seen = Counter(tuple(own[i:i + length]) for own in words.values() for i in range(len(own) - length + 1))
    out = {}
    for doc, own in words.items():
        gone = {j for i in range(len(own) - length + 1) if seen[tuple(own[i:i + length])] > 1
                for j in range(i, i + length)}
        out[doc] = (len(own), len(gone), digest(" ".join(w for j, w in enumerate(own) if j not in gone)))
    return out


def repeated_lines(docs: list[tuple], least: int = 10) -> dict:
    def key(line):
        return line.strip(" \t\n\v\f\r").translate(CAPITALS)

    holders: dict[str, set] = {}
    for doc, text in docs:
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(doc)
    out = {}
    for doc, text in docs:
        lines = (text or "").split("\n")
        kept = [line for line in lines if len(key(line)) < least or min(holders[key(line)]) == doc]
        out[doc] = (len(lines), len(lines) - len(kept), digest("\n".join(kept)))
    return out


def url_verdict(url: str | None, rules: list[tuple]) -> tuple:
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    head = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(head):])[0]
    host = head.translate(CAPITALS)
    fits = [(len(h + p), h + p, v) for h, p, v in rules if ("." + host).endswith("." + h) and path.startswith(p)]
    best = max(fits, default=(0, None, "allow"))
    return host, path, best[1], best[2]


SECRETS = [
    ("assign", re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 12),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 16),
]


def secrets(text: str | None) -> tuple:
    found = [(m.start(), place, m.end(), name) for place, (name, pattern, group, least) in enumerate(SECRETS)
             for m in pattern.finditer(text or "") if len(m[group]) >= least]
    counts = Counter(name for *_, name in found)
    return (*(counts[name] for name, *_ in SECRETS), digest(",".join(f"{n}:{a}:{b}" for a, _, b, n in sorted(found))))


def targets(sizes: dict, weights: list, passes: float, total: float) -> dict:
    """Share by weight again and again until no source is above its cap."""
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    out, free, left = {}, list(order), total * sum(sizes.values())
    while free:
        level = left / sum(weight[s] for s in free)
        full = [s for s in free if level * weight[s] > passes * sizes[s]]
        if not full:
            return out | {s: level * weight[s] for s in free}
        for s in full:
            out[s] = passes * sizes[s]
            left -= out[s]
            free.remove(s)
    return out
