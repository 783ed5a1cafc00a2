"""Pattern-based PII detection: emails, IPv4 addresses, card and international phone numbers.

Matches of each PII type are leftmost and non-overlapping. A match that fails validation is
discarded without retrying. All searches run in linear time, even on a megabyte of digits.
"""

import re
import string
from collections.abc import Callable, Iterator

HIGH_CONFIDENCE_KINDS = ("email", "ip", "card", "phone")

DIGIT = re.compile("[0-9]")
_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def is_ip(text: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in text.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def is_card(text: str) -> bool:
    """Return True if ``text`` has 12 to 19 digits and passes the Luhn check."""
    digits = [int(digit) for digit in reversed(DIGIT.findall(text))]
    checksum = sum(digits[0::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and checksum % 10 == 0


def is_phone(text: str) -> bool:
    return 9 <= len(DIGIT.findall(text)) <= 15


_NUMERIC_DETECTORS: dict[str, tuple[re.Pattern, Callable[[str], bool]]] = {
    "ip": (_IP, is_ip),
    "card": (_CARD, is_card),
    "phone": (_PHONE, is_phone),
}


def find_high_confidence_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield ``(kind, start, end)`` PII spans, grouped by kind. Offsets are in code points."""
    # Match the email domain first, then extend left over the local part, stopping at the
    # previous match to avoid overlaps.
    min_start = 0
    for domain in _DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        min_start = domain.start()
        if start < domain.start():
            min_start = domain.end()
            yield "email", start, domain.end()
    if DIGIT.search(text):
        for kind, (pattern, is_valid) in _NUMERIC_DETECTORS.items():
            yield from (
                (kind, *m.span()) for m in pattern.finditer(text) if is_valid(m[0])
            )
