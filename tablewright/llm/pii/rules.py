"""Rule-based PII detection using regexes and checksums. A model may add to these spans, but never removes one."""

from typing import NamedTuple

import regex

# Each digit's contribution to the Luhn checksum when it is in a doubled position.
LUHN_DOUBLED = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)


class Span(NamedTuple):
    """An entity's type and code point range; ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if "0" <= character <= "9"]


def luhn_remainder(digits: list[int]) -> int:
    return (
        sum(digits[-1::-2]) + sum(LUHN_DOUBLED[digit] for digit in digits[-2::-2])
    ) % 10


def _is_ip_address(found: str) -> bool:
    return all(
        len(octet) <= 3 and int(octet or 0) <= 255
        for octet in (part.lstrip("0") for part in found.split("."))
    )


def _is_card_number(found: str) -> bool:
    digits = extract_digits(found)
    return 13 <= len(digits) <= 19 and luhn_remainder(digits) == 0


# Maps each entity type to (required character, pattern, validator).
# (*SKIP) does not affect the matches; it prevents a failed search from restarting inside a long run.
_RULES = {
    "email": (
        "@",
        r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
        bool,
    ),
    "ip": (".", r"[0-9]++(*SKIP)(?:\.[0-9]++){3}", _is_ip_address),
    "card": ("", r"[0-9](?:[ -]?[0-9]++)++", _is_card_number),
    "phone": (
        "+",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda found: 9 <= len(extract_digits(found)) <= 15,
    ),
}
RULE_ENTITY_TYPES = tuple(_RULES)

# Every rule match contains at least one of these characters.
RULE_CUE = "[0-9@]"

_PATTERNS = {
    entity_type: regex.compile(pattern)
    for entity_type, (_, pattern, _) in _RULES.items()
}


def rule_spans(text: str) -> list[Span]:
    """Return each entity type's leftmost non-overlapping matches. Invalid matches are dropped, not retried."""
    return [
        Span(entity_type, *match.span())
        for entity_type, (required_char, _, is_valid) in _RULES.items()
        if required_char in text
        for match in _PATTERNS[entity_type].finditer(text)
        if is_valid(match[0])
    ]
