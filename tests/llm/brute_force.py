"""Brute-force reference implementations of the operators, used as test oracles."""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from itertools import groupby

import xxhash


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def rank(doc_id: int | None) -> float:
    return float("inf") if doc_id is None else doc_id


def sliding_windows(sequence, width: int) -> list:
    return [
        sequence[start : start + width] for start in range(len(sequence) - width + 1)
    ]


def contiguous_ranges(positions: set[int]) -> tuple[tuple[int, int], ...]:
    runs = (
        list(run)
        for _, run in groupby(
            enumerate(sorted(positions)), lambda pair: pair[1] - pair[0]
        )
    )
    return tuple((run[0][1], run[-1][1] + 1) for run in runs)


def covered_positions(starts, width: int) -> set[int]:
    return {
        position
        for start, end in contiguous_ranges(set(starts))
        for position in range(start, end + width - 1)
    }


def format_spans(spans) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def without_repeated_phrases(rows, width: int) -> list[tuple]:
    first_seen, results = {}, []
    for doc_id, text in sorted(rows, key=lambda row: rank(row[0])):
        tokens = tuple(words(text))
        starts = [
            i
            for i, window in enumerate(sliding_windows(tokens, width))
            if first_seen.setdefault(window, doc_id) != doc_id
        ]
        removed = covered_positions(starts, width)
        results.append(
            (
                doc_id,
                len(tokens),
                contiguous_ranges(removed),
                " ".join(w for i, w in enumerate(tokens) if i not in removed),
            )
        )
    return results


def without_repeated_bytes(rows, width: int) -> list[tuple]:
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_seen = {}
    results = []
    for doc_id, data in encoded:
        for start, window in enumerate(sliding_windows(data, width)):
            occurrence = rank(doc_id), start
            first_seen[window] = min(first_seen.get(window, occurrence), occurrence)
    for doc_id, data in encoded:
        removed = covered_positions(
            [
                i
                for i, window in enumerate(sliding_windows(data, width))
                if first_seen[window] < (rank(doc_id), i)
            ],
            width,
        )
        results.append(
            (
                doc_id,
                len(data),
                contiguous_ranges(removed),
                bytes(b for i, b in enumerate(data) if i not in removed),
            )
        )
    return results


def quality_metrics(text: str | None) -> tuple:
    tokens = tuple(words(text))
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngram_counts = Counter(sliding_windows(tokens, 5))
    n_repeated = len(
        covered_positions(
            [
                i
                for i, window in enumerate(sliding_windows(tokens, 5))
                if ngram_counts[window] > 1
            ],
            5,
        )
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    is_low_quality = len(tokens) < 10 or 100 * n_repeated > 20 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        is_low_quality,
    )


def simhash(text: str | None, width: int = 4) -> int:
    tokens = words(lower_ascii(text))
    shingles = sliding_windows(tokens, min(width, len(tokens))) if tokens else []
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def connected_components(fingerprints, max_distance: int) -> list[set[int]]:
    groups: list[set[int]] = []
    for fingerprint in set(fingerprints):
        adjacent = [
            group
            for group in groups
            if any((fingerprint ^ other).bit_count() <= max_distance for other in group)
        ]
        groups = [group for group in groups if group not in adjacent] + [
            {fingerprint}.union(*adjacent)
        ]
    return groups


def near_duplicate_groups(rows, max_distance: int = 4) -> list[tuple]:
    doc_fingerprints = [(doc_id, simhash(text)) for doc_id, text in rows]
    results = []
    for group in connected_components(
        [fingerprint for _, fingerprint in doc_fingerprints], max_distance
    ):
        members = [
            (doc_id, fingerprint)
            for doc_id, fingerprint in doc_fingerprints
            if fingerprint in group
        ]
        results += [
            (*member, min((doc_id for doc_id, _ in members), key=rank))
            for member in members
        ]
    return results


def measure_contamination(text: str | None, benchmark_items, width: int = 10) -> tuple:
    def tokenize(raw_text):
        return tuple(
            re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(raw_text))
        )

    tokens = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in benchmark_items:
        if size := min(width, len(tokenize(item_text))):
            item_ngrams = set(sliding_windows(tokenize(item_text), size))
            positions = covered_positions(
                [
                    i
                    for i, window in enumerate(sliding_windows(tokens, size))
                    if window in item_ngrams
                ],
                size,
            )
            hit_positions |= positions
            matched_ids |= (
                {str(item_id)} if positions and item_id is not None else set()
            )
    return (
        len(tokens),
        contiguous_ranges(hit_positions),
        len(hit_positions),
        tuple(sorted(matched_ids)),
        bool(hit_positions),
    )


def _find_spans(text: str | None, rules) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *m.span())
        for kind, regex, is_valid in rules
        for m in re.finditer(regex, text or "")
        if is_valid(m)
    ]
    return sorted(spans, key=lambda span: span[1])


def secrets(text: str | None) -> list[tuple[str, int, int]]:
    assignment_regex = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_regex, lambda m: len(m[2]) >= 12),
        ("access", "AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 18),
        ("hex", "[0-9a-f]+", lambda m: len(m[0]) >= 16),
    ]
    return _find_spans(text, rules)


def find_structured_pii(text: str | None) -> list[tuple[str, int, int]]:
    def get_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match[0])]

    def passes_luhn(match):
        return (
            sum(
                d if i % 2 == 0 else 2 * d - 9 * (d > 4)
                for i, d in enumerate(reversed(get_digits(match)))
            )
            % 10
            == 0
        )

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda m: max(map(int, m[0].split("."))) <= 255,
        ),
        (
            "card",
            r"[0-9]([\x20-]?[0-9])+",
            lambda m: 12 <= len(get_digits(m)) <= 19 and passes_luhn(m),
        ),
        (
            "phone",
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda m: 9 <= len(get_digits(m)) <= 15,
        ),
    ]
    return _find_spans(text, rules)
