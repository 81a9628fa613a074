"""Generate surrogate values for entities and format them to match each mention."""

import hmac
import ipaddress
import random
import string
from collections.abc import Mapping, Sequence

from logweir.llm.entities import iban_remainder, luhn_remainder
from logweir.llm.personal_names import ALPHABETS, get_script

Gazetteer = Mapping[tuple[str, str], Sequence[str]]

# After this many collisions, a surrogate grows by one name, syllable or character in case its value space is exhausted.
_ATTEMPTS_PER_VARIABLE_LENGTH = 2
_ATTEMPTS_PER_FIXED_LENGTH = 24

_NUMERIC_KINDS = ("card", "iban", "national_id", "phone")


def generate_surrogate(
    key: bytes,
    attempt: int,
    kind: str,
    value: str,
    gender: str | None,
    given_names: Gazetteer,
) -> str:
    """Generate a canonical surrogate with the same kind, gender, script and format as `value`.

    Without the key, the surrogate reveals nothing else about the original value.
    """

    def make_keyed_rng(*parts: object) -> random.Random:
        return random.Random(
            hmac.digest(key, "\0".join(map(str, parts)).encode(), "sha256")
        )

    rng = make_keyed_rng(kind, value, attempt)
    extra_length = attempt // (
        _ATTEMPTS_PER_FIXED_LENGTH
        if kind in _NUMERIC_KINDS
        else _ATTEMPTS_PER_VARIABLE_LENGTH
    )
    script = get_script(value[0])
    padded_value = value + "0" * extra_length
    name_pools = [
        given_names[group]
        for group in sorted(given_names)
        if group[0] == script and gender in (group[1], None)
    ]
    match kind:
        case "given_name" if name_pools:
            return "-".join(
                rng.choices(rng.choice(name_pools), k=1 + extra_length)
            ).lower()
        case "given_name" | "surname" if script in ALPHABETS:
            num_syllables = max(len(value) // 2, 2) + extra_length
            return "".join(
                rng.choice(ALPHABETS[script][i % 2])
                for i in range(2 * num_syllables + 1)
            )
        case "email":
            local_part, _, domain = value.rpartition("@")
            domain_prefix, _, tld = domain.rpartition(".")
            return f"{_randomize_characters(local_part + '0' * extra_length, rng)}@{_randomize_characters(domain_prefix, make_keyed_rng('domain', domain))}.{tld}"
        case "ip" if ":" in value:
            return str(ipaddress.IPv6Address(1 << 125 | rng.getrandbits(125)))
        case "ip":
            return str(ipaddress.IPv4Address(rng.randrange(1 << 24, 224 << 24)))
        case "card":
            payload = value[0] + _randomize_characters(padded_value[2:], rng)
            return f"{payload}{-luhn_remainder(payload + '0') % 10}"
        case "iban":
            account = _randomize_characters(padded_value[4:], rng)
            return f"{value[:2]}{98 - iban_remainder(f'{value[:2]}00{account}'):02}{account}"
    return _randomize_characters(padded_value, rng)


def spell(kind: str, surrogate: str, written: str) -> str:
    """Format a canonical surrogate with the separators or letter case of the original mention, `written`."""
    if kind in _NUMERIC_KINDS:
        surrogate_chars = iter(surrogate)
        return "".join(
            next(surrogate_chars) if char.isalnum() else char for char in written
        ) + "".join(surrogate_chars)
    if kind != "secret" and written.isupper():
        return surrogate.upper()
    if kind == "email":
        return "".join(
            char.upper() if written[i : i + 1].isupper() else char
            for i, char in enumerate(surrogate)
        )
    return surrogate.title() if kind in ("given_name", "surname") else surrogate


def _randomize_characters(value: str, rng: random.Random) -> str:
    """Replace each character with a random one of the same class. Long hexadecimal strings stay hexadecimal."""
    is_hexadecimal = len(value) >= 16 and set(value) <= set(string.hexdigits)
    letters = "abcdef" if is_hexadecimal else string.ascii_lowercase
    return "".join(rng.choice(_get_character_class(char, letters)) for char in value)


def _get_character_class(char: str, letters: str) -> str:
    """Return the valid replacements for `char`: digits for a digit, or letters of the same script and case."""
    for char_class in (string.digits, letters, letters.upper()):
        if char in char_class:
            return char_class
    if not char.isalpha():
        return char
    code_point_block = map(chr, range(ord(char) & ~63, (ord(char) | 63) + 1))
    same_case_letters = (
        other
        for other in code_point_block
        if other.isalpha() and other.isupper() == char.isupper()
    )
    return "".join(
        other for other in same_case_letters if get_script(other) == get_script(char)
    )
