"""Rule-based detection of the four kinds of PII that can be identified by format alone.

Each kind is matched independently, left to right and without overlap. A match that fails validation is discarded
without trying a shorter one. Every search runs in linear time, regardless of the input.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

SEED_KINDS = ("email", "ip", "card", "phone")

_EMAIL_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_PATTERN = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NON_DIGIT_PATTERN = re.compile("[^0-9]+")


class Span(NamedTuple):
    """A labelled text span. Offsets are in code points and ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def find_seed_spans(text: str) -> Iterator[Span]:
    """Yield email, IPv4 address, card number and international phone number spans, ordered by kind and then start."""
    yield from _find_emails(text)
    for kind, pattern, is_valid in (
        ("ip", _IP_PATTERN, _is_ip),
        ("card", _CARD_PATTERN, _is_card),
        ("phone", _PHONE_PATTERN, _is_phone),
    ):
        yield from (
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def _find_emails(text: str) -> Iterator[Span]:
    """Yield email spans by scanning backwards from each domain, to avoid testing every word as a local part."""
    min_start = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_EMAIL_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield Span("email", start, domain.end())
            min_start = domain.end()
        else:
            min_start = domain.start() + 1


def _is_ip(found: str) -> bool:
    octets = [octet.lstrip("0").zfill(3) for octet in found.split(".")]
    return all(len(octet) == 3 and octet <= "255" for octet in octets)


def _is_card(found: str) -> bool:
    """Return whether the match has 16 to 19 digits and a valid Luhn checksum."""
    digits = _NON_DIGIT_PATTERN.sub("", found)
    weighted_digits = (
        int(digit) * (1 + index % 2) for index, digit in enumerate(reversed(digits))
    )
    return (
        16 <= len(digits) <= 19
        and sum(value // 10 + value % 10 for value in weighted_digits) % 10 == 0
    )


def _is_phone(found: str) -> bool:
    return 8 <= len(_NON_DIGIT_PATTERN.sub("", found)) <= 15
