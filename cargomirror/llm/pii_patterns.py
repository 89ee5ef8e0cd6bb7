"""Regex detection of fixed-format PII: email and IP addresses, card numbers and international phone numbers."""

from __future__ import annotations

import re
from collections.abc import Iterator
from string import ascii_letters, digits

PATTERN_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART = ascii_letters + digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9][0-9]*+(?:[\x20-][0-9]++)*")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NOT_DIGIT = re.compile("[^0-9]")


def find_pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Return ``(kind, start, end)`` for each kind's leftmost non-overlapping matches that pass validation.

    Runs in linear time, even on long runs of letters or digits.
    """
    spans = [("email", *span) for span in _find_emails(text)]
    for kind, pattern, is_valid in (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    ):
        spans += [
            (kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return spans


def luhn_sum(number: str) -> int:
    """Return the Luhn sum of a digit string. For a valid card number, it is a multiple of 10."""
    return sum(map(int, number[::-2])) + sum(
        sum(divmod(2 * int(digit), 10)) for digit in number[-2::-2]
    )


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans by matching each domain and then scanning backwards for its local part."""
    search_start = 0
    for domain in _DOMAIN.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_LOCAL_PART)
        )
        if start < domain.start():
            yield start, domain.end()
        search_start = domain.end() if start < domain.start() else start + 1


def _is_ip(match: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in match.split(".")
    )


def _is_card(match: str) -> bool:
    number = _NOT_DIGIT.sub("", match)
    return 12 <= len(number) <= 19 and luhn_sum(number) % 10 == 0


def _is_phone(match: str) -> bool:
    return 9 <= len(_NOT_DIGIT.sub("", match)) <= 15
