"""Tests for replacing PII with surrogates. All people, addresses, numbers, tokens and keys are synthetic."""

import re

import pyarrow as pa
import pytest

from logweir.llm.entities import find_mentions, iban_remainder, luhn_remainder
from logweir.llm.personal_names import GIVEN_NAMES
from logweir.llm.replacements import generate_surrogate
from logweir.llm.surrogates import assign_surrogates, replace_personal_data
from logweir.llm.trials import personal_data_surrogates
from tests.llm.made_up import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    sorted_tuples,
    check_and_drop_conflicting_columns,
    with_conflicting_columns,
)

KEY = b"made-up key"
GENDERS = {
    name.lower(): gender for (_, gender), names in GIVEN_NAMES.items() for name in names
}

TEXTS = [
    "Mary Quill met John Quill. Ms. Quill told JOHN so.",
    "é😀 Анна Петрова и Иван Петров",
    "+1 (212) 555-0142, 212.555.0142, +44 20 7946 0958",
    "Jo.Doe7@mail.example.com jo.doe7@mail.example.com юля@mail.example.com",
    "4111 1111 1111 1111; 4111111111111111; DE89 3704 0044 0532 0130 00",
    "Dr. Quill",
]


def text_pattern(text: str) -> str:
    for pattern, placeholder in (
        ("[0-9]", "9"),
        ("[a-z]", "a"),
        ("[A-Z]", "A"),
        ("[\u0400-\u04ff]", "я"),
    ):
        text = re.sub(pattern, placeholder, text)
    return text


@pytest.fixture(scope="module")
def replaced(spark) -> list[str]:
    return [
        row.text
        for row in sorted(
            replace_personal_data(documents(spark, enumerate(TEXTS)), KEY).collect()
        )
    ]


def test_name_surrogates_preserve_gender_script_and_coreference(replaced):
    female_name, surname, male_name = re.fullmatch(
        r"(\S+) (\w+) met (\S+) \2\. Ms\. \2 told (?i:\3) so\.", replaced[0]
    ).groups()
    assert (
        female_name in GIVEN_NAMES["LATIN", "female"]
        and male_name in GIVEN_NAMES["LATIN", "male"]
    )
    assert male_name.upper() in replaced[0]
    assert {female_name, surname, male_name}.isdisjoint(TEXTS[0].split()) and replaced[
        5
    ] == f"Dr. {surname}"
    female_name, stem, male_name = re.fullmatch(
        r"é😀 (\S+) ([А-я]+)ова и (\S+) \2ов", replaced[1]
    ).groups()
    assert (
        female_name in GIVEN_NAMES["CYRILLIC", "female"]
        and male_name in GIVEN_NAMES["CYRILLIC", "male"]
        and stem != "Петр"
    )


def test_number_and_email_surrogates_preserve_format_and_match_across_variants(
    replaced,
):
    assert [text_pattern(text) for text in replaced[2:5]] == [
        text_pattern(text) for text in TEXTS[2:5]
    ]
    assert re.fullmatch(r"\+1 \((\d+)\) (\d+)-(\d+), \1\.\2\.\3, \+44 .*", replaced[2])
    assert "555-0142" not in replaced[2]
    mixed_case_email, email, cyrillic_email = replaced[3].split()
    assert (
        mixed_case_email.lower() == email
        and "example" not in email
        and email.split("@")[1] == cyrillic_email.split("@")[1]
    )
    spaced_card, card, iban = replaced[4].replace(" ", "").split(";")
    assert (
        spaced_card == card != "4111111111111111"
        and luhn_remainder(card) == 0
        and iban_remainder(iban) == 1
    )


def test_surrogates_are_deterministic_per_key():
    first_result, same_key_result, other_key_result = (
        generate_surrogate(key, 0, "phone", "2125550142", None, GIVEN_NAMES)
        for key in (KEY, KEY, b"other")
    )
    assert first_result == same_key_result != other_key_result


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ('api_key = "abc123def456"', [("secret", "abc123def456")]),
        ("at 10.1.2.3. Or 2001:DB8:0::1", [("ip", "10.1.2.3"), ("ip", "2001:db8::1")]),
        # Synthetic API keys and an IPv6 address, none of which contain digits.
        *[
            (f"use {prefix}{'X' * 16}", [("secret", "X" * 16)])
            for prefix in ("AKIA", "ghp_", "sk-", "xoxb-")
        ],
        ("at fdab:cafe::BEEF", [("ip", "fdab:cafe::beef")]),
        ("000-12-3456", [("national_id", "000123456")]),
        ("Frau Dr. Zelda O'Quill", [("given_name", "zelda"), ("surname", "o'quill")]),
        (
            "Version 1.2.3.4.5 of 2024-01-31 12:30:45 costs 1,299.00; pi is 3.1415926535897932.",
            [],
        ),
        ("999.1.1.1, password: required. The General Public License names Mary.", []),
    ],
)
def test_find_mentions_detects_only_pii(text, expected):
    assert [
        (mention.kind, mention.value) for mention in find_mentions(text, GENDERS)
    ] == expected


def test_surrogates_stay_unique_when_value_space_is_exhausted(spark):
    entities = [("secret", digit, None) for digit in "0123456789"] + [
        ("given_name", name, "female") for name in "abc"
    ]
    mentions_df = spark.createDataFrame(
        pa.table(list(zip(*entities * 2)), ["kind", "value", "gender"])
    )
    rows = assign_surrogates(
        mentions_df, KEY, {("LATIN", "female"): ["A", "B"]}
    ).collect()
    assert len(rows) == len({row.surrogate for row in rows}) == len(entities)
    assert all(
        row.surrogate != row.value and row.surrogate not in list("0123456789")
        for row in rows
    )


def test_replaces_corpus_pii_and_preserves_other_text(spark, shop_snapshot, corpus):
    pii_pattern = re.compile(
        r"(?i)[\w.]+@[\w.]+\w|\d+\.\d+\.\d+\.\d+|[0-9a-f]{40}|\d{16}|\(\d{3}\)\W+\d{3}-\d{4}"
    )
    original_pii = {
        value for text in corpus.values() for value in pii_pattern.findall(text)
    }
    rows = personal_data_surrogates(spark, shop_snapshot).collect()
    assert original_pii and len(rows) == len(corpus)
    for row in rows:
        assert original_pii.isdisjoint(pii_pattern.findall(row.text))
        assert pii_pattern.split(row.text) == pii_pattern.split(corpus[row.doc_id])


def test_handles_edge_case_documents(spark, no_broadcasts):
    pii_rows = [(None, f"{LONG_TEXT} 10.1.2.3", "xx", None)] * 2
    docs_df = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS + pii_rows))
    actual = check_and_drop_conflicting_columns(
        replace_personal_data(docs_df, KEY), "n_replaced"
    )
    replaced_row = (
        None,
        f"{LONG_TEXT} {generate_surrogate(KEY, 0, 'ip', '10.1.2.3', None, GIVEN_NAMES)}",
        "xx",
        None,
        1,
    )
    assert actual == sorted_tuples(
        [*((*row, 0) for row in EDGE_CASE_ROWS), replaced_row, replaced_row]
    )
