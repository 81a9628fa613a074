"""PII detection for a single text. Each mention has a canonical value shared by all variants of the same entity."""

from __future__ import annotations

import ipaddress
from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple

import regex

from logweir.llm.personal_names import SURNAME_ENDING, TITLES


class Mention(NamedTuple):
    start: int
    end: int
    kind: str
    value: str
    gender: str | None = None


class Detector(NamedTuple):
    """A regex detector. `pattern` captures the entity in group 1; `canonical` normalizes it or returns None if invalid."""

    kind: str
    pattern: regex.Pattern
    canonical: Callable[[str], str | None]


def luhn_remainder(digits: str) -> int:
    return (
        sum(
            sum(divmod(int(digit) << i % 2, 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
    )


def iban_remainder(iban: str) -> int:
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


def _strip_non_alphanumeric(written: str) -> str:
    return "".join(filter(str.isalnum, written))


def _normalize_card(written: str) -> str | None:
    """Normalize a card number. 16-digit numbers skip the Luhn check, since a mistyped number still exposes the card."""
    digits = _strip_non_alphanumeric(written)
    return digits if len(digits) == 16 or luhn_remainder(digits) == 0 else None


def _normalize_iban(written: str) -> str | None:
    return (
        _strip_non_alphanumeric(written)
        if iban_remainder(_strip_non_alphanumeric(written)) == 1
        else None
    )


def _normalize_ip_address(written: str) -> str | None:
    try:
        return str(ipaddress.ip_address(written))
    except ValueError:
        return None


_SECRET_NAMES = r"(?i)(?:token|secret|passw(?:or)?d|[a-z][_-]?key)"
_KEY_PREFIXES = r"(?:AKIA|gh[opsu]_|sk-|xox[abp]-)"

# Ordered by precedence: each detector's matches are masked before the next one runs.
DETECTORS = tuple(
    Detector(kind, regex.compile(pattern.replace(r"\d", "[0-9]")), canonical)
    for kind, pattern, canonical in (
        (
            "secret",
            _SECRET_NAMES + r"\W{0,8}[=:]\W{0,8}(?=\S{0,64}\d)([\w+/-]{8,})",
            str,
        ),
        ("secret", r"\b" + _KEY_PREFIXES + r"([A-Za-z0-9_-]{16,})", str),
        ("email", r"(?<![\w.+-])[.+-]*+(\w[\w.+-]*+@[\w-]++(?:\.[\w-]++)+)", str.lower),
        (
            "iban",
            r"\b([A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b",
            _normalize_iban,
        ),
        (
            "ip",
            r"(?<!\w|\d\.)(\d{1,3}(?:\.\d{1,3}){3})(?!\w|\.\d)",
            _normalize_ip_address,
        ),
        (
            "ip",
            r"(?i)(?<![\w:])([0-9a-f]{1,4}(?:::?[0-9a-f]{1,4}){2,7})(?![\w:])",
            _normalize_ip_address,
        ),
        (
            "card",
            r"(?<![\w+]|\d[.,])(\d{13,19}|\d{4}([ -])(?:\d{4}\2\d{4}\2\d{4}|\d{6}\2\d{5}))(?!\w)",
            _normalize_card,
        ),
        (
            "national_id",
            r"(?<![\w-])(\d{3}-\d\d-\d{4})(?![\w-])",
            _strip_non_alphanumeric,
        ),
        (
            "phone",
            r"(?<!\w)((?:\(\d{3}\)\W{0,5}|\d{3}[ .-])\d{3}[ .-]\d{4})(?!\w|-\d)",
            _strip_non_alphanumeric,
        ),
        (
            "phone",
            r"(?<!\w)\+(?:\d{1,3}[ .-]|[17]|\d\d)(\(?\d(?:\)?[ .-]?\d){6,11})(?!\w)",
            _strip_non_alphanumeric,
        ),
    )
)

# Every detector match also contains a match for this prefilter. Keys and IPv6 addresses may contain no digits.
_PREFILTER_PATTERN = regex.compile(r"[0-9@]|:[A-Fa-f]|" + _KEY_PREFIXES)
_LEADING_WORD = regex.compile(r"\b(\p{Lu}\p{L}+)(\.?) (?=\p{Lu})")
_NAME_WORDS = regex.compile(
    r"(?:(\p{Lu}\p{L}*(?:['’-]\p{Lu}\p{L}+)+|\p{Lu}\p{L}+)\b ?){1,3}"
)
_CAPITALISED = regex.compile(r"\b\p{Lu}\p{L}*(?:['’-]\p{Lu}\p{L}+)*")
_SURNAME_ENDING = regex.compile(SURNAME_ENDING)


def find_mentions(text: str, genders: Mapping[str, str]) -> list[Mention]:
    """Return non-overlapping mentions sorted by position. `genders` maps known lowercase given names to a gender."""
    mentions, masked_lines, offset = [], [], 0
    for line in text.split("\n"):
        for detector in DETECTORS if _PREFILTER_PATTERN.search(line) else ():
            line = detector.pattern.sub(
                lambda match: _record_and_mask(match, detector, offset, mentions), line
            )
        masked_lines.append(line)
        offset += len(line) + 1
    return sorted([*mentions, *_find_name_mentions("\n".join(masked_lines), genders)])


def _record_and_mask(
    match: regex.Match, detector: Detector, offset: int, mentions: list[Mention]
) -> str:
    """Append a valid match to `mentions` and mask it. Invalid matches are returned unchanged."""
    if (value := detector.canonical(match[1])) is None:
        return match[0]
    mentions.append(
        Mention(offset + match.start(1), offset + match.end(1), detector.kind, value)
    )
    return "\0" * len(match[0])


def _find_name_mentions(text: str, genders: Mapping[str, str]) -> Iterator[Mention]:
    """Find names that follow a title or start with a known given name, then yield every occurrence of their parts."""
    given_names, surname_stems = {}, set()
    for leading_match in _LEADING_WORD.finditer(text):
        word = leading_match[1].lower()
        if word in TITLES or word in genders and not leading_match[2]:
            name_match = _NAME_WORDS.match(
                text, leading_match.end() if word in TITLES else leading_match.start()
            )
            parts = (
                [part.lower() for part in name_match.captures(1)] if name_match else []
            )
            parts = [part for part in parts if part not in TITLES]
            if parts and (len(parts) > 1 or parts[0] not in genders):
                surname_stems.add(_SURNAME_ENDING.sub("", parts.pop()))
            given_names |= {
                part: genders.get(part) or TITLES.get(word) or genders.get(word)
                for part in parts
            }
    for match in _CAPITALISED.finditer(text) if given_names or surname_stems else ():
        word, stem = match[0].lower(), _SURNAME_ENDING.sub("", match[0])
        if word in given_names:
            yield Mention(*match.span(), "given_name", word, given_names[word])
        elif stem.lower() in surname_stems:
            yield Mention(
                match.start(), match.start() + len(stem), "surname", stem.lower()
            )
