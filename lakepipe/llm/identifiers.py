"""Detect direct identifiers (PII) in text: email addresses, IP addresses, card numbers and phone numbers."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

IDENTIFIER_TYPES = ("email", "ip", "card", "phone")

_DIGITS = string.digits.encode()
_NOT_DIGITS = bytes(byte for byte in range(256) if byte not in _DIGITS)
_LOCAL_PART_CHARACTERS = (string.ascii_letters + string.digits + "._%+-").encode()
_DOMAIN = re.compile(rb"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++")
# The lookbehind does not affect the matches. It avoids retrying at every position in a long run of digits.
_IP = re.compile(rb"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(rb"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(rb"\+[0-9][ ().0-9-]+[0-9]")


def find_identifiers(text: bytes) -> list[tuple[str, int, int]]:
    """Return the kind and byte span of each identifier, ordered by kind and then by start offset.

    Matches of one kind are leftmost and do not overlap. A match that fails validation is dropped, not retried shorter.
    """
    identifiers = (
        [("email", *span) for span in _find_emails(text)] if b"@" in text else []
    )
    if len(_extract_digits(text)) >= 4:
        for kind, pattern, is_valid in (
            ("ip", _IP, _is_ip),
            ("card", _CARD, _is_card),
            ("phone", _PHONE, _is_phone),
        ):
            identifiers += [
                (kind, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match[0])
            ]
    return identifiers


def normalize_identifier(kind: str, written: bytes) -> bytes:
    """Return the canonical form of an identifier, so that formatting variants compare equal."""
    return (
        kind.encode()
        + b":"
        + (_extract_digits(written) if kind in ("card", "phone") else written.lower())
    )


def _find_emails(text: bytes) -> Iterator[tuple[int, int]]:
    """Yield email spans in worst-case linear time by matching each domain and scanning back for its local part."""
    previous_end = 0
    for domain in _DOMAIN.finditer(text):
        min_start = max(
            previous_end, text.rfind(b"@", previous_end, domain.start()) + 1
        )
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARACTERS)
        )
        if start < domain.start():
            previous_end = domain.end()
            yield start, previous_end


def _extract_digits(text: bytes) -> bytes:
    return text.translate(None, _NOT_DIGITS)


def _is_ip(written: bytes) -> bool:
    octets = [octet.lstrip(b"0") for octet in written.split(b".")]
    return all(len(octet) <= 3 and int(octet or b"0") <= 255 for octet in octets)


def _is_card(written: bytes) -> bool:
    digits = [digit - ord("0") for digit in reversed(_extract_digits(written))]
    luhn_sum = sum(digits[0::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(written: bytes) -> bool:
    return 9 <= len(_extract_digits(written)) <= 15
