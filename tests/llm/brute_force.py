"""Brute-force reference implementations of the operators."""

import re
import string
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping

import numpy as np

Texts = Mapping[int, str | None]

LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def windows(text: str | None, size: int) -> list[tuple[str, ...]]:
    tokens = words(text)
    return [
        tuple(tokens[start : start + size]) for start in range(len(tokens) - size + 1)
    ]


def shingles(text: str | None, size: int) -> set[tuple[str, ...]]:
    lowered = (text or "").translate(LOWER_CASE)
    return set(windows(lowered, size) or [tuple(words(lowered))]) - {()}


def connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def near_duplicate_groups(
    texts: Texts, size: int, threshold_pct: int = 80
) -> dict[int, tuple]:
    """Return each document's shingle count, component id and whether it is kept."""
    shingle_sets = {doc_id: shingles(text, size) for doc_id, text in texts.items()}
    inverted_index, edges = defaultdict(list), []
    for doc_id, doc_shingles in shingle_sets.items():
        for other_id, overlap in Counter(
            i for shingle in doc_shingles for i in inverted_index[shingle]
        ).items():
            if 100 * overlap >= threshold_pct * (
                len(doc_shingles) + len(shingle_sets[other_id]) - overlap
            ):
                edges.append((doc_id, other_id))
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    roots = connected_components(shingle_sets, edges)
    return {
        doc_id: (len(shingle_sets[doc_id]), root, root == doc_id)
        for doc_id, root in roots.items()
    }


def remove_repeated_windows(texts: Texts, size: int) -> dict[int, list[str]]:
    """Return each document's words after removing windows that occur in an earlier document."""
    seen, remaining = set(), {}
    for doc_id in sorted(texts):
        doc_windows = windows(texts[doc_id], size)
        removed = {
            pos + i
            for pos, window in enumerate(doc_windows)
            if window in seen
            for i in range(size)
        }
        remaining[doc_id] = [
            word for pos, word in enumerate(words(texts[doc_id])) if pos not in removed
        ]
        seen.update(doc_windows)
    return remaining


def text_counts(text: str | None) -> tuple:
    """Count words, word characters, symbols, duplicate lines and words in repeated 8-grams.

    The last element of the result is whether the text fails the base quality rules.
    """
    tokens, ngrams = words(text), windows(text, 8)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngram_counts = Counter(ngrams)
    n_repeated = len(
        {
            pos + i
            for pos, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for i in range(8)
        }
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(tokens) < 20 or 100 * n_repeated > 30 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def _digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def _is_card_number(value: str) -> bool:
    digits = _digits(value)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


ENTITY_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", _is_card_number),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 10 <= len(_digits(value)) <= 15,
    ),
}


def find_entity_spans(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in ENTITY_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def nearest(
    vectors: Mapping[int, list[float]], query_id: int, k: int
) -> list[tuple[float, int]]:
    ids = [vec_id for vec_id in vectors if vec_id != query_id]
    candidates = np.array([vectors[vec_id] for vec_id in ids], float).reshape(
        -1, len(vectors[query_id])
    )
    distances = np.sqrt(np.square(candidates - vectors[query_id]).sum(axis=1))
    return sorted(zip(distances.tolist(), ids, strict=True))[:k]
