"""Tokenization and span-level feature extraction for PII detection."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from itertools import chain
from zlib import crc32

import numpy as np

from cargomirror.llm.arrays import sizes_to_offsets, concat_ranges, splitmix64
from cargomirror.llm.pii_patterns import luhn_sum

MAX_TOKENS = 16
FEATURE_BITS = 16

# Honorifics in English, German, French and Spanish.
TITLES = ("Mr", "Mrs", "Ms", "Dr", "Prof", "Herr", "Frau", "Mme", "Sr", "Sra")
# Every entity must contain a token where a match of this pattern starts.
TRIGGER = rf"[0-9@]|[\[(]at[\])]|\b(?:{'|'.join(TITLES)})\b"

_TOKEN = re.compile(r"[0-9]+|[^\W\d_]+|\S")
_CONTEXT = 2
_MULTIPLIER = 0x9E3779B97F4A7C15
_ATTRIBUTES = (
    "word",
    "shape",
    "coarse",
    "digits",
    "letters",
    "beyond_byte",
    "at",
    "dot",
    "luhn_even",
    "luhn_odd",
)


def token_bounds(text: str) -> np.ndarray:
    """Return ``(start, end)`` for each token: a run of digits, a run of letters or any other non-whitespace character."""
    return np.fromiter(
        chain.from_iterable(map(re.Match.span, _TOKEN.finditer(text))), np.int64
    ).reshape(-1, 2)


def find_candidate_regions(text: str) -> Iterator[np.ndarray]:
    """Yield the token runs that could contain an entity or its context. Tokens outside them are always plain text."""
    bounds = token_bounds(text)
    radius = MAX_TOKENS + _CONTEXT
    triggers = _trigger_tokens(text, bounds)
    for cluster in (
        np.split(triggers, np.flatnonzero(np.diff(triggers) > 2 * radius) + 1)
        if len(triggers)
        else ()
    ):
        yield bounds[max(cluster[0] - radius, 0) : cluster[-1] + radius + 1]


class TokenRuns:
    """A batch of token runs concatenated into one array and separated by padding. Run ``i`` begins at ``starts[i]``."""

    def __init__(self, runs: Sequence[tuple[str, np.ndarray]]):
        self.sizes = np.array([len(bounds) for _, bounds in runs])
        *starts, padded_size = sizes_to_offsets(self.sizes + _CONTEXT) + _CONTEXT
        self.starts = np.array(starts)
        self.bounds = np.zeros((padded_size, 2), np.int64)
        self.bounds[concat_ranges(self.starts, self.sizes)] = np.concatenate(
            [bounds for _, bounds in runs]
        )

        vocab, (token_ids, gap, is_trigger) = {"": 0}, np.zeros(
            (3, padded_size), np.int64
        )
        gap += 1
        for start, (text, bounds) in zip(starts, runs):
            spans = bounds.tolist()
            token_ids[start : start + len(spans)] = [
                vocab.setdefault(text[a:b], len(vocab)) for a, b in spans
            ]
            separators = (
                text[left[1] : right[0]] for left, right in zip(spans, spans[1:])
            )
            gap[start + 1 : start + len(spans)] = [
                bool(separator) + ("\n" in separator) for separator in separators
            ]
            is_trigger[start + _trigger_tokens(text, bounds)] = 1
        self._of = dict(
            zip(
                _ATTRIBUTES,
                np.array([_token_attributes(token) for token in vocab])[token_ids].T,
            ),
            gap=gap,
        )

        attributes = self._of | {
            "trigger": is_trigger,
            "blanks": gap > 0,
            "breaks": gap > 1,
        }
        self._sums = {
            name: sizes_to_offsets(values) for name, values in attributes.items()
        }
        # Whether the Luhn checksum doubles a digit depends on how many digits follow it in the span.
        parity = self._sums["digits"][1:] % 2
        self._luhn = np.stack(
            [
                sizes_to_offsets(
                    np.where(
                        parity == end_parity,
                        self._of["luhn_even"],
                        self._of["luhn_odd"],
                    )
                )
                for end_parity in (0, 1)
            ]
        )
        self._powers = np.cumprod(np.full(padded_size, _MULTIPLIER, np.uint64))
        inverse_powers = np.cumprod(
            np.full(padded_size, pow(_MULTIPLIER, -1, 2**64), np.uint64)
        )
        self._rolling = {
            name: np.cumsum(splitmix64(self._of[name] * 3 + gap) * inverse_powers)
            for name in ("shape", "coarse")
        }

    def may_be_entity(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Return whether each token span contains a trigger."""
        return self._sums["trigger"][end] > self._sums["trigger"][start]

    def features(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Return one row of hashed features per span. Prefix sums make the cost independent of span length."""
        word, shape, coarse, gap = (
            self._of[name] for name in ("word", "shape", "coarse", "gap")
        )

        def capped_count(name: str, cap: int, skip: int = 0) -> np.ndarray:
            return np.minimum(
                self._sums[name][end] - self._sums[name][start + skip], cap
            )

        def hash_sequence(name: str) -> tuple[np.ndarray, np.ndarray]:
            prefix_hashes = self._rolling[name]
            return (
                self._of[name][start],
                (prefix_hashes[end - 1] - prefix_hashes[start]) * self._powers[start],
            )

        parity = self._sums["digits"][end] % 2
        passes_luhn = (self._luhn[parity, end] - self._luhn[parity, start]) % 10 == 0
        n_digits = capped_count("digits", 24)
        n_words = capped_count("letters", 6)
        n_gaps = capped_count("blanks", 6, skip=1)
        templates = (
            (end - start,),
            hash_sequence("shape"),
            (*hash_sequence("shape"), passes_luhn),
            (*hash_sequence("coarse"), capped_count("beyond_byte", 1)),
            (n_digits, n_words > 0, passes_luhn),
            (
                capped_count("at", 2),
                capped_count("dot", 1),
                n_gaps,
                coarse[start],
                coarse[end - 1],
            ),
            (capped_count("breaks", 1, skip=1), n_words, n_gaps),
            (word[start], end - start > 1),
            (word[end - 1], end - start > 1),
            (gap[start], coarse[start - 1], coarse[start]),
            (gap[end], coarse[end], coarse[end - 1]),
            (gap[start], coarse[start - 1], gap[start - 1], coarse[start - 2]),
            (gap[end], coarse[end], gap[end + 1], coarse[end + 1]),
            (word[start - 1],),
            (word[start - 2],),
        )
        feature_hashes = np.empty((len(start), len(templates)), np.uint64)
        for template_index, parts in enumerate(templates):
            combined_hash = np.full(len(start), template_index + 1, np.uint64)
            for part in parts:
                combined_hash = combined_hash * np.uint64(_MULTIPLIER) + part.astype(
                    np.uint64
                )
            feature_hashes[:, template_index] = combined_hash
        return (splitmix64(feature_hashes) >> (64 - FEATURE_BITS)).astype(np.int64)


def _trigger_tokens(text: str, bounds: np.ndarray) -> np.ndarray:
    matches = (
        re.compile(TRIGGER, re.ASCII).finditer(text, bounds[0, 0], bounds[-1, 1])
        if len(bounds)
        else ()
    )
    return np.unique(
        np.searchsorted(bounds[:, 0], [match.start() for match in matches], "right") - 1
    )


def _token_attributes(token: str) -> tuple[int, ...]:
    """Return a token's attribute values in ``_ATTRIBUTES`` order."""
    digits = token if token.isascii() and token.isdigit() else ""
    if digits:
        word = shape = f"0{min(len(digits), 20)}"
        coarse = "0"
    elif token.isalpha():
        word, shape, coarse = (
            token.lower(),
            "Aa" if token.istitle() else "A" if token.isupper() else "a",
            "a",
        )
    else:
        word = shape = coarse = token
    return (
        *(crc32(part.encode()) for part in (word, shape, coarse)),
        len(digits),
        token.isalpha(),
        int(digits[:4] or 0) > 255,
        word in ("@", "at"),
        word in (".", "dot"),
        luhn_sum(digits),
        luhn_sum(digits + "0"),
    )
