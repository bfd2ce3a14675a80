"""Pattern-based PII detection: email addresses, IPv4 addresses, card numbers and international phone numbers.

Each PII type uses its leftmost non-overlapping matches. A match that fails validation is dropped without retrying a
shorter match. All searches run in time linear in the text length, regardless of how long its words or numbers are.
"""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

BASE_KINDS = ("email", "ip", "card", "phone")

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_MAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGITS = re.compile(r"[^0-9]+")


class Span(NamedTuple):
    """A text span in code point offsets, with an exclusive end."""

    kind: str
    start: int
    end: int


def find_base_spans(text: str) -> list[Span]:
    """Return spans of all four kinds, sorted by start and then `BASE_KINDS` order. Different kinds may overlap."""
    spans = list(_find_emails(text))
    if has_digit(text):
        detectors = {
            "ip": (_IP, is_ip),
            "card": (_CARD, _is_card),
            "phone": (_PHONE, _is_phone),
        }
        for kind, (pattern, is_valid) in detectors.items():
            spans += [
                Span(kind, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match[0])
            ]
    return sorted(spans, key=lambda span: span.start)


def has_digit(text: str) -> bool:
    return any(digit in text for digit in string.digits)


def extract_digits(value: str) -> str:
    return _NOT_DIGITS.sub("", value)


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum modulo 10, which is 0 when the check digit is valid."""
    undoubled = map(int, digits[::-2])
    doubled = (2 * int(digit) for digit in digits[-2::-2])
    return (sum(undoubled) + sum(value - 9 * (value > 9) for value in doubled)) % 10


def is_ip(value: str) -> bool:
    """Return whether every octet of a dotted-decimal string is at most 255."""
    return all(
        len(octet := digits.lstrip("0")) <= 3 and int(octet or 0) <= 255
        for digits in value.split(".")
    )


def _find_emails(text: str) -> Iterator[Span]:
    """Match each domain, then scan back for its local part. This is much cheaper than matching at every character."""
    search_start = 0
    for domain in _MAIL_DOMAIN.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        search_start = domain.start()
        if start < domain.start():
            yield Span("email", start, domain.end())
            search_start = domain.end()


def _is_card(value: str) -> bool:
    digits = extract_digits(value)
    return 14 <= len(digits) <= 19 and luhn_remainder(digits) == 0


def _is_phone(value: str) -> bool:
    return 10 <= len(extract_digits(value)) <= 15
