"""General-purpose string expressions."""

import string
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

FINGERPRINT_BYTES = 16


def null_if_empty(text: Column) -> Column:
    return F.nullif(text, F.lit(""))


def full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string, including any trailing newline, matches the regex."""
    return text.rlike(rf"\A(?:{pattern})\z")


def replace_if_present(text: Column, replacements: Mapping[str, str]) -> Column:
    """Apply replacements in order, skipping substrings that are absent from the original text.

    ``contains`` scans several times faster than ``replace``, and replacing an empty string is a no-op.
    """
    result = text
    for substring, replacement in replacements.items():
        result = F.replace(
            result,
            F.when(text.contains(substring), substring).otherwise(""),
            F.lit(replacement),
        )
    return result


def remove_substrings(text: Column, *substrings: str) -> Column:
    return replace_if_present(text, dict.fromkeys(substrings, ""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def fingerprint(*texts: Column) -> Column:
    """Return a SHA-256 digest truncated to 128 bits, for use when keeping the full strings is too expensive.

    Lengths are hashed too, so moving a character or a null to an adjacent column changes the digest.
    """
    lengths = [
        F.coalesce(F.octet_length(text), F.lit(-1)).cast("string") for text in texts
    ]
    digest = F.sha2(F.concat_ws(",", *lengths, *texts), 256)
    return F.unhex(digest.substr(1, 2 * FINGERPRINT_BYTES))


def weighted_mode(value: Column, weight: Column) -> Column:
    """Aggregate pre-counted values to the most frequent non-null value, breaking ties by smallest value."""
    sort_key = F.struct((-weight).alias("rarity"), value.alias("value"))
    return F.min(F.when(value.isNotNull(), sort_key))["value"]
