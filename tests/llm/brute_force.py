"""Brute-force Python reference implementations of the corpus operators, for small inputs."""

import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, groupby


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles(text: str, size: int) -> frozenset[tuple]:
    words = [word.encode().lower() for word in split_words(text)]
    starts = range(max(1, len(words) - size + 1)) if words else ()
    return frozenset(tuple(words[start : start + size]) for start in starts)


def jaccard_links(
    shingle_sets: dict[int, frozenset], threshold: str
) -> list[tuple[int, int, int, int]]:
    links, min_similarity = [], Fraction(threshold)
    for a, b in combinations(sorted(shingle_sets), 2):
        if intersection := len(shingle_sets[a] & shingle_sets[b]):
            union = len(shingle_sets[a]) + len(shingle_sets[b]) - intersection
            links += [(a, b, intersection, union)] * (
                intersection * min_similarity.denominator
                >= union * min_similarity.numerator
            )
    return links


def jaccard_components(
    texts: dict[int, str], shingle_size: int, threshold: str
) -> list[tuple]:
    shingle_sets = {
        doc_id: shingles(text, shingle_size) for doc_id, text in texts.items()
    }
    neighbors = defaultdict(set)
    for a, b, *_ in jaccard_links(shingle_sets, threshold):
        neighbors[a].add(b)
        neighbors[b].add(a)
    component_ids = {}
    for root_id in sorted(shingle_sets):
        stack = [root_id]
        while stack:
            if (doc_id := stack.pop()) not in component_ids:
                component_ids[doc_id] = root_id
                stack += neighbors[doc_id]
    return [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            component_ids[doc_id],
            len(neighbors[doc_id]),
        )
        for doc_id in shingle_sets
    ]


def remove_repeated_substrings(
    texts: dict[int, str], window: int
) -> dict[int, tuple[int, list[tuple], bytes]]:
    seen, result = set(), {}
    for doc_id, text in sorted(texts.items()):
        data = text.encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if (substring := data[start : start + window]) in seen:
                removal_mask[start : start + window] = b"\1" * window
            seen.add(substring)
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        result[doc_id] = (
            len(data),
            spans,
            bytes(
                byte for byte, is_removed in zip(data, removal_mask) if not is_removed
            ),
        )
    return result


def top_k_dot_products(
    candidates: dict[int, list[int]], queries: dict[int, list[int]], k: int
) -> list[tuple]:
    rows = []
    for query_id, query in queries.items():
        scores = {
            candidate_id: sum(a * b for a, b in zip(query, vector))
            for candidate_id, vector in candidates.items()
        }
        top_ids = sorted(
            scores.keys() - {query_id},
            key=lambda candidate_id: (-scores[candidate_id], candidate_id),
        )[:k]
        rows += [
            (query_id, rank, candidate_id, scores[candidate_id])
            for rank, candidate_id in enumerate(top_ids, 1)
        ]
    return rows


def compute_text_metrics(text: str) -> tuple:
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text)
    failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def count_bwt_runs(text: bytes) -> int:
    """Return the number of runs in the Burrows-Wheeler transform."""
    return len(
        list(
            groupby(
                text[start - 1]
                for start in sorted(range(len(text)), key=lambda start: text[start:])
            )
        )
    )
