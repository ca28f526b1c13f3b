"""Regex-based PII detection for email addresses, IP addresses, card numbers and phone numbers.

Matches of each kind are leftmost and non-overlapping. A match that fails validation is discarded without retrying a
shorter one. All searches run in time linear in the length of the text.
"""

import re
from collections.abc import Iterator
from string import ascii_letters, digits

IDENTIFIER_KINDS = ("email", "ip", "card", "phone")

# Patterns for the four identifier kinds, plus a prefilter that matches part of every identifier.
EMAIL_LOCAL_CHARS = ascii_letters + digits + "._%+-"
EMAIL_DOMAIN_PATTERN = re.compile(r"@(?:[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?")
IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
PREFILTER_PATTERN = "[@0-9]"

Span = tuple[str, int, int]


def find_identifiers(text: str) -> list[Span]:
    """Return each identifier's kind and start and end code point offsets, ordered by ``IDENTIFIER_KINDS``, then start."""
    spans = [("email", start, end) for start, end in _find_emails(text)]
    for kind, pattern, is_valid in (
        ("ip", IP_PATTERN, _is_ip),
        ("card", CARD_PATTERN, _is_card),
        ("phone", PHONE_PATTERN, _is_phone),
    ):
        spans += [
            (kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return spans


def normalize_identifier(kind: str, written: str) -> str:
    """Return the canonical form of an identifier, prefixed with its kind."""
    return f"{kind}:{_extract_digits(written) if kind in ('card', 'phone') else written.lower()}"


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans, scanning backward from each ``@`` to avoid a match attempt at every letter of a long word."""
    min_start = 0
    for domain_match in EMAIL_DOMAIN_PATTERN.finditer(text):
        at_index, end = domain_match.span()
        start = min_start + len(text[min_start:at_index].rstrip(EMAIL_LOCAL_CHARS))
        if is_address := start < at_index and end > at_index + 1:
            yield start, end
        min_start = end if is_address else at_index + 1


def _extract_digits(written: str) -> str:
    return "".join(filter(str.isdigit, written))


def _is_ip(written: str) -> bool:
    octets = (octet.lstrip("0") for octet in written.split("."))
    return all((len(octet), octet) <= (3, "255") for octet in octets)


def _is_card(written: str) -> bool:
    number = _extract_digits(written)
    luhn_terms = (
        sum(divmod(int(digit) * (1 + index % 2), 10))
        for index, digit in enumerate(reversed(number))
    )
    return 16 <= len(number) <= 19 and sum(luhn_terms) % 10 == 0


def _is_phone(written: str) -> bool:
    return 8 <= len(_extract_digits(written)) <= 15
