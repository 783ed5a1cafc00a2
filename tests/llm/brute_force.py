"""Pure-Python reference implementations of the corpus operators."""

import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def windows(sequence: list[str], length: int) -> list[tuple]:
    return [
        tuple(sequence[start : start + length])
        for start in range(len(sequence) - length + 1)
    ]


def compute_base_signals(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngram_counts = Counter(windows(tokens, 5))
    repeat_starts = [
        start
        for start, ngram in enumerate(windows(tokens, 5))
        if ngram_counts[ngram] > 1
    ]
    repeated_positions = {start + i for start in repeat_starts for i in range(5)}
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        len("".join(tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def certain_spans(text: str | None) -> list[tuple[str, int, int]]:
    def extract_digits(match: str) -> list[int]:
        return [int(character) for character in match if character in "0123456789"]

    def is_valid_card(match: str) -> bool:
        luhn_terms = (
            digit * (1 + i % 2) for i, digit in enumerate(extract_digits(match)[::-1])
        )
        return (
            12 <= len(extract_digits(match)) <= 19
            and sum(n - 9 * (n > 9) for n in luhn_terms) % 10 == 0
        )

    detectors = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda match: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def without_repeats(texts: dict[int, str | None], length: int) -> dict[int, list[str]]:
    seen_ngrams, deduplicated = set(), {}
    for doc_id in sorted(texts):
        tokens = words(texts[doc_id])
        ngrams = windows(tokens, length)
        duplicate_positions = {
            start + i
            for start, ngram in enumerate(ngrams)
            if ngram in seen_ngrams
            for i in range(length)
        }
        deduplicated[doc_id] = [
            token for i, token in enumerate(tokens) if i not in duplicate_positions
        ]
        seen_ngrams.update(ngrams)
    return deduplicated


def shingles(text: str) -> Counter:
    tokens = words(text.lower())
    return Counter(windows(tokens, 5) or [tuple(tokens)])


def probability_jaccard(x: Counter, y: Counter) -> float:
    weights = Counter((x[key], y[key]) for key in x.keys() | y.keys())
    return sum(
        n / sum(m * max(xj / xi, yj / yi) for (xj, yj), m in weights.items())
        for (xi, yi), n in weights.items()
        if xi and yi
    )


def find_connected_components(nodes, edges) -> dict[int, int]:
    parents = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in parents}


def near_duplicate_classes(texts: dict[int, str | None]) -> dict[int, int]:
    bags = {
        doc_id: shingles(text) for doc_id, text in texts.items() if text is not None
    }
    inverted_index = defaultdict(list)
    for doc_id, bag in bags.items():
        for shingle in bag:
            inverted_index[shingle].append(doc_id)
    candidate_pairs = {
        pair
        for ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(ids, 2)
    }
    similar_pairs = [
        (a, b)
        for a, b in candidate_pairs
        if probability_jaccard(bags[a], bags[b]) >= 0.8 - 1e-9
    ]
    return find_connected_components(texts, similar_pairs)


def top_inner_products(queries: dict, candidates: dict, k: int) -> list[tuple]:
    rows = []
    for query_id, query in sorted(queries.items()):
        other_vectors = (
            (vec_id, vector)
            for vec_id, vector in candidates.items()
            if vec_id != query_id
        )
        ranked = sorted(
            (-sum(a * b for a, b in zip(query, vector)), i)
            for i, vector in other_vectors
        )
        rows += [
            (query_id, rank, i, -neg_score)
            for rank, (neg_score, i) in enumerate(ranked[:k], 1)
        ]
    return rows


def allocate_sainte_lague(votes: list[int], seats: int) -> list[int]:
    allocation = [0] * len(votes)
    for _ in range(seats if any(votes) else 0):
        allocation[
            max(
                range(len(votes)),
                key=lambda i: Fraction(votes[i], 2 * allocation[i] + 1),
            )
        ] += 1
    return allocation
