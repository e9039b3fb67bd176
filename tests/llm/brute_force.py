"""Brute-force reference implementations of the operators, using plain Python lists."""

import hashlib
import re
from collections import Counter

from xxhash import xxh64_intdigest


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def lower_ascii(text):
    return (text or "").encode().lower().decode()


def spaced_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def windows(words, size):
    return [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]


def without_repeats(rows, size):
    """Remove repeated n-grams and yield ``(doc_id, n_words, n_removed, remaining text)``."""
    tokenized = [spaced_words(text) for _, text in rows]
    counts = Counter(window for words in tokenized for window in windows(words, size))
    for (doc_id, _), words in zip(rows, tokenized):
        starts = [
            pos for pos, window in enumerate(windows(words, size)) if counts[window] > 1
        ]
        removed = {pos for start in starts for pos in range(start, start + size)}
        remaining_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )
        yield doc_id, len(words), len(removed), remaining_text


def contamination(rows, items, size):
    """Match benchmark n-grams and yield ``(doc_id, n_words, n_hit, item IDs)`` per document."""

    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))

    ngram_index = {}
    for item_id, text in items:
        words = tokenize(text)
        for window in windows(words, min(size, len(words))) if words else []:
            ngram_index.setdefault(window, set()).add(item_id)
    lengths = set(map(len, ngram_index))
    for doc_id, text in rows:
        words = tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for length in lengths:
            for start, window in enumerate(windows(words, length)):
                if window in ngram_index:
                    hit_positions.update(range(start, start + length))
                    matched_ids |= ngram_index[window]
        yield doc_id, len(words), len(hit_positions), sorted(
            map(str, matched_ids - {None})
        )


def simhash(text, size=4):
    words = spaced_words(lower_ascii(text))
    shingles = windows(words, min(size, len(words))) if words else []
    hashes = [
        format(xxh64_intdigest(" ".join(s).encode(), 42), "064b") for s in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(bits)] for bits in zip(*hashes)), 2
    )


def hamming_groups(fingerprints, distance):
    """Map each unsigned fingerprint to the minimum of its Hamming-distance connected component."""
    roots = {}
    for seed in sorted(set(fingerprints)):
        queue = [] if seed in roots else [seed]
        roots.setdefault(seed, seed)
        for node in queue:
            neighbours = [
                fp
                for fp in fingerprints
                if fp not in roots and (node ^ fp).bit_count() <= distance
            ]
            roots.update(dict.fromkeys(neighbours, seed))
            queue += neighbours
    return roots


def near_duplicates(rows, distance=4):
    """Group documents by SimHash and yield ``(doc_id, unsigned fingerprint, component_id)``."""
    fingerprints = [simhash(text) for _, text in rows]
    roots = hamming_groups(fingerprints, distance)
    ids_by_root = {}
    for (doc_id, _), fingerprint in zip(rows, fingerprints):
        ids_by_root.setdefault(roots[fingerprint], set()).add(doc_id)
    for (doc_id, _), fingerprint in zip(rows, fingerprints):
        yield doc_id, fingerprint, min(
            ids_by_root[roots[fingerprint]] - {None}, default=None
        )


def exact_nearest_neighbours(queries, vectors, k):
    """Yield ``(query_id, rank, vec_id, score)`` for each query's top ``k`` by dot product."""

    def dot_product(left, right):
        total = 0.0
        for a, b in zip(left, right):
            total += a * b
        return total

    for query_id, query in queries:
        candidates = [
            row for row in vectors if row[0] != query_id and len(row[1]) == len(query)
        ]
        ranked = sorted(
            (-dot_product(query, vector), vec_id) for vec_id, vector in candidates
        )
        for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1):
            yield query_id, rank, vec_id, -neg_score


def find_strong_secrets(text, whole=False):
    """Return ``(kind, start, end)`` per secret (or full match, if ``whole``), sorted by start."""
    keywords = "password|passwd|secret|token|api_?key"
    rules = [
        (
            "assign",
            rf"""(?ai)({keywords})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            6,
        ),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    findings = [
        (kind, *match.span(0 if whole else group))
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(findings, key=lambda span: span[1])
