"""Brute-force reference implementations of the corpus operators."""

import re
import string
from collections.abc import Iterable, Sequence
from itertools import combinations

from tests.llm.corpora import Doc

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_ENTITY_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def words(text: str | None, lower: bool = False) -> list[str]:
    text = text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text.translate(_LOWER) if lower else text)


def find_connected_components(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[set[int]]:
    """Return each node's connected component as a set of node indices."""
    components = [{node} for node in range(num_nodes)]
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            for node in components[dst]:
                components[node] = components[src]
    return components


def smallest_id(ids: Iterable[int | None]) -> int | None:
    return min((row_id for row_id in ids if row_id is not None), default=None)


def find_near_duplicates(
    docs: Sequence[Doc], width: int, threshold_pct: int = 80
) -> tuple[list, list]:
    """Return each document's shingle set and near-duplicate group."""
    shingle_sets = []
    for doc in docs:
        tokens = words(doc.text, lower=True)
        starts = range(max(len(tokens) - width + 1, bool(tokens)))
        shingle_sets.append({tuple(tokens[start : start + width]) for start in starts})
    edges = []
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        overlap = len(a & b)
        if overlap and 100 * overlap >= threshold_pct * (len(a) + len(b) - overlap):
            edges.append((i, j))
    return shingle_sets, find_connected_components(len(docs), edges)


def without_repeats(docs: Sequence[Doc], window_size: int) -> list[tuple]:
    """Remove passages that also occur in a document with a lower id.

    Returns each document's id, word count, removed word count and remaining text.
    """

    def build_ngrams(tokens: list[str]) -> list[tuple]:
        return [
            tuple(tokens[start : start + window_size])
            for start in range(len(tokens) - window_size + 1)
        ]

    min_id_by_ngram, rows = {}, []
    for doc in sorted(
        (doc for doc in docs if doc.doc_id is not None), key=lambda d: d.doc_id
    ):
        for ngram in build_ngrams(words(doc.text)):
            min_id_by_ngram.setdefault(ngram, doc.doc_id)
    for doc in docs:
        tokens, removed_indices = words(doc.text), set()
        for start, ngram in enumerate(build_ngrams(tokens)):
            if doc.doc_id is not None and min_id_by_ngram[ngram] < doc.doc_id:
                removed_indices.update(range(start, start + window_size))
        cleaned_text = " ".join(
            word for i, word in enumerate(tokens) if i not in removed_indices
        )
        rows.append((doc.doc_id, len(tokens), len(removed_indices), cleaned_text))
    return rows


def find_pii_entities(text: str | None) -> list[tuple[str, int, int]]:
    """Return the PII spans in a text, ordered by entity type and then position."""

    def is_valid(entity_type: str, value: str) -> bool:
        digits = [int(digit) for digit in reversed(value) if digit.isdigit()]
        if entity_type == "ip":
            return all(int(octet) <= 255 for octet in value.split("."))
        if entity_type == "card":
            luhn_sum = sum(digits[::2]) + sum(
                sum(divmod(2 * digit, 10)) for digit in digits[1::2]
            )
            return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return entity_type == "email" or 8 <= len(digits) <= 15

    return [
        (entity_type, *match.span())
        for entity_type, pattern in _ENTITY_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(entity_type, match[0])
    ]
