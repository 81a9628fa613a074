"""Tests for column expressions, using edge cases and Python reference implementations. All log lines are synthetic."""

import random
from collections.abc import Callable, Sequence
from datetime import datetime

import pytest
from pyspark.sql import Column
from pyspark.sql import functions as F

from logweir.functions import addresses, requests, sizes, text, times
from logweir.functions.lines import FIELDS, payload_line, split_by_pattern
from logweir.operators.parsing import normalize_lines, with_fields
from tests.made_up import make_lines_df, log_line


@pytest.fixture
def evaluate(spark) -> Callable:
    def evaluate_expression(
        expression: Callable[[Column], Column],
        values: Sequence,
        data_type: str = "string",
    ) -> list:
        df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
        return [row[0] for row in df.select(expression(F.col("value"))).collect()]

    return evaluate_expression


@pytest.fixture
def check(evaluate) -> Callable:
    def assert_results(
        expression: Callable[[Column], Column],
        expected: dict,
        data_type: str = "string",
    ) -> None:
        assert (
            dict(zip(expected, evaluate(expression, list(expected), data_type)))
            == expected
        )

    return assert_results


def seconds(*datetime_parts: int) -> int:
    return int((datetime(*datetime_parts) - datetime(1970, 1, 1)).total_seconds())


def reference_split_line(line: str) -> list[str | None]:
    fields, pos = [], 0
    while pos <= len(line):
        value = ""
        if line.startswith('"', pos):
            pos += 1
            while pos < len(line) and line[pos] != '"':
                pos += line.startswith('\\"', pos)
                value += line[pos]
                pos += 1
            pos += 2
        else:
            value = line[pos:].split(" ")[0]
            pos += len(value) + 1
        fields.append(value or None)
    return (fields + [None] * len(FIELDS))[: len(FIELDS)]


def test_split_matches_reference_for_every_line_prefix(spark):
    full_line = '10.0.0.1 -  [01/Jan/2024:00:00:00 +0530] "GET /a\\b HTTP/1.1" 200 5 "" " é \\"x\\", \uffff#" "-" more'
    lines = [full_line[:end] for end in range(len(full_line) + 1)] + [
        "# comment",
        "a\tb \x00 c",
        '"a b" c',
        "x" * 70_000,
    ]
    actual = with_fields(make_lines_df(spark, lines)).collect()
    assert {row.line: [row[name] for name in FIELDS] for row in actual} == {
        line: reference_split_line(line) for line in lines
    }


def test_fast_path_split_matches_regex_split(spark):
    rng, lines = random.Random(8), []
    for _ in range(20_000):
        characters = list('a b c d e "f g" h i "j" "k l" "m"')
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(characters) + 1)
            characters[pos : pos + rng.randrange(2)] = rng.choice(
                ["", " ", '"', "\\", "é", "\n"]
            )
        lines.append("".join(characters))
    for row in (
        with_fields(make_lines_df(spark, lines))
        .withColumn("slow", split_by_pattern(F.col("line")))
        .collect()
    ):
        expected = [token.replace('\\"', '"') or None for token in row.slow] + [
            None
        ] * len(FIELDS)
        assert [row[name] for name in FIELDS] == expected[: len(FIELDS)], row.line


def test_split_tolerates_malformed_lines(spark):
    rng = random.Random(1)
    lines = [
        "".join(rng.choices(' "\\a[\r\n\x00', k=rng.randrange(12))) for _ in range(3000)
    ]
    assert len(with_fields(make_lines_df(spark, lines)).collect()) == len(lines)


def test_normalizing_lines_preserves_parsed_fields(spark):
    lines_df = make_lines_df(
        spark,
        [
            log_line(),
            'a b c d e "f g" h i j "k \\"l\\"" m extra',
            'cut "in a quote',
            "a  b",
        ],
    )
    expected = with_fields(lines_df).select(*FIELDS).collect()
    assert with_fields(normalize_lines(lines_df)).select(*FIELDS).collect() == expected


def test_payload_line_strips_one_trailing_newline(check):
    check(
        payload_line,
        {"a\n": "a", "a\n\n": "a\n", "é": "é", "\n": "", "a\r\n": "a\r", None: None},
    )


def test_parses_log_times(check):
    valid = {
        "29/Feb/2024:23:59:59": seconds(2024, 2, 29, 23, 59, 59),
        "10/mAR/2024:02:30:00": seconds(2024, 3, 10, 2, 30),
        "31/DEC/1969:23:59:59": -1,
        "10/Oct/1582:00:00:00": seconds(1582, 10, 10),
    }
    invalid = [
        "29/Feb/2023:00:00:00",
        "01/Jan/2024:24:00:00",
        "01/Jan/2024:00:00:60",
        "01/Jan/2024:00:00:00\n",
    ]
    invalid += [
        "1/Jan/2024:00:00:00",
        "01/January/2024:00:00:00",
        "01/Abc/2024:00:00:00",
        "٠١/Jan/2024:00:00:00",
    ]
    check(
        times.parse_log_time,
        valid | dict.fromkeys([*invalid, "00/Jan/2024:00:00:00", "", None]),
    )


def test_parses_layer_times_and_hour_labels(check):
    invalid = dict.fromkeys(
        [
            "13/01/2024 00:00:00",
            "01/01/2024 00:00",
            " 01/01/2024 00:00:00",
            "04/31/2024 00:00:00",
        ]
    )
    check(
        times.parse_layer_time,
        {"03/10/2024 02:30:00": seconds(2024, 3, 10, 2, 30)} | invalid,
    )
    check(
        times.parse_hour_label,
        {"12/31/2023 23": seconds(2023, 12, 31, 23), "12/31/2023 24": None, None: None},
    )


def test_time_formats_round_trip(evaluate):
    rng = random.Random(2)
    values = [
        rng.randrange(seconds(1, 1, 1), seconds(9999, 12, 31)) for _ in range(2000)
    ]
    assert (
        evaluate(
            lambda value: times.parse_log_time(times.format_log_time(value)),
            values,
            "bigint",
        )
        == values
    )

    def round_trip_layer_time(value: Column) -> Column:
        return times.parse_layer_time(
            times.log_to_layer_time(times.format_log_time(value))
        )

    assert evaluate(round_trip_layer_time, values, "bigint") == values


def test_parses_utc_offsets(check):
    invalid = dict.fromkeys(["+1801", "+0060", "0530", "+530", "+05:30", "Z", None])
    check(
        times.parse_zone,
        {"+0530": 19_800, "-0800": -28_800, "-0000": 0, "+1800": 64_800} | invalid,
    )


def test_formats_and_parses_kilobyte_sizes(check):
    valid = {
        "0": "0.0 KB",
        "1": "0.001 KB",
        "178": "0.178 KB",
        "1000": "1.0 KB",
        "32900": "32.9 KB",
        "010": "0.01 KB",
    }
    largest = {"9" * 15: "999999999999.999 KB"}
    check(
        sizes.kb_text,
        valid | largest | dict.fromkeys(["-", "-1", "1.5", " 1", "9" * 16, "", None]),
    )
    invalid = dict.fromkeys(["1 KB", "1.0 kb", "1.0000 KB", "-1.0 KB", None])
    check(
        sizes.kb_bytes,
        {"1.005 KB": 1005, "32.9 KB": 32_900, "999999999999.999 KB": 10**15 - 1}
        | invalid,
    )


def test_strips_characters_in_single_pass(check):
    expected = {
        "/a?=b%20c,d-e?page=1": "/ab20cde?page=1",
        "?-=": "?=",
        "??==": "?=",
        "%,-": None,
    }
    check(requests.strip_characters, expected)


def test_extracts_sections_and_hosts(check):
    check(
        requests.section_of,
        {
            "/": "",
            "/?a/b": "",
            "/Item/1": "Item",
            "/a?b/c": "a",
            "//a": "",
            "a/b": None,
        },
    )
    check(
        requests.host_of,
        {
            "https://WWW.a-b.example:80/x": "www.a-b.example",
            "x://É#": "É",
            "://": None,
            "-": None,
        },
    )


def test_validates_ipv4_addresses(check):
    invalid = dict.fromkeys(
        ["256.0.0.1", "01.2.3.4", "1.2.3", "1.2.3.4.5", "1.2.3.4\n", " 1.2.3.4", "::1"],
        False,
    )
    check(addresses.is_ipv4, {"0.0.0.0": True, "255.255.255.255": True} | invalid)


def reference_increment_ip(address: str, steps: int) -> str:
    octets = [int(octet) for octet in address.split(".")]
    for _ in range(steps):
        incrementable_positions = [
            pos for pos, octet in enumerate(octets) if octet < 255
        ]
        if incrementable_positions:
            octets[incrementable_positions[-1]] += 1
        else:
            octets = [10, 0, 0, 0]
    return ".".join(map(str, octets))


def test_increment_address_matches_iterative_reference(evaluate):
    rng = random.Random(3)
    cases = [
        (
            ".".join(str(rng.choice((0, 7, 254, 255, 255))) for _ in range(4)),
            rng.choice((0, 1, 2, 300, 1012, 2500)),
        )
        for _ in range(400)
    ]
    actual = evaluate(
        lambda case: addresses.increment_address(
            addresses.parse_octets(case["address"]), case["steps"]
        ),
        cases,
        "struct<address string, steps int>",
    )
    assert actual == [reference_increment_ip(*case) for case in cases]


def test_fingerprint_distinguishes_field_boundaries_and_nulls(evaluate):
    pairs = [
        ("a", "b"),
        ("ab", ""),
        ("ab", None),
        (None, "ab"),
        ("a,", "b"),
        ("a", ",b"),
        ("", None),
        (None, None),
    ]
    fingerprints = evaluate(
        lambda pair: text.fingerprint(pair["a"], pair["b"]),
        pairs,
        "struct<a string, b string>",
    )
    assert len(set(map(bytes, fingerprints))) == len(pairs)
