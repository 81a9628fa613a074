"""Tests for URL allowlists and blocklists. All URLs are synthetic."""

from itertools import product

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from logweir.llm.statements import URL_VERDICTS_SQL
from logweir.llm.trials import URL_RULES, url_verdicts
from logweir.llm.url_filter import apply_url_rules
from tests.compare import assert_same_rows
from tests.llm.made_up import (
    CONFLICTING_COLUMNS,
    PAGES_SCHEMA,
    sorted_tuples,
    table,
    with_conflicting_columns,
)
from tests.llm.plain_sql import run_corpus_sql

RULES_SCHEMA = pa.schema(dict.fromkeys(["host", "path", "verdict"], pa.string()))


def test_url_verdicts_match_reference_sql(spark, shop_snapshot):
    assert_same_rows(
        url_verdicts(spark, shop_snapshot).toArrow(),
        run_corpus_sql(URL_VERDICTS_SQL, shop_snapshot),
    )


def test_prefix_collisions_do_not_affect_verdicts(spark, no_broadcasts):
    hosts = [
        ".".join(labels)
        for count in (1, 2, 3)
        for labels in product(("a", "b", "ab"), repeat=count)
    ]
    host_paths = list(product(hosts, ("", "/", "/a", "/ab", "/a/b", "/b")))
    rules = [
        (host, path, "block" if index % 3 else "allow")
        for index, (host, path) in enumerate(host_paths[3::5])
    ]
    pages_df = table(
        spark, PAGES_SCHEMA, [(0, f"http://{host}{path}") for host, path in host_paths]
    )
    for row in apply_url_rules(
        pages_df, table(spark, RULES_SCHEMA, rules), default="block", prefix_bytes=1
    ).collect():
        matching_rules = [
            (len(host + path), verdict, len(host), host + path)
            for host, path, verdict in rules
            if f".{row.host}".endswith(f".{host}") and row.path.startswith(path)
        ]
        assert (row.verdict, row.rule) == max(
            matching_rules, default=(0, "block", 0, None)
        )[1::2]


def test_handles_edge_case_pages_and_rules(spark):
    long_path = "/de/" + "x/" * 100_000
    cases = [
        (None, "", "", None, "allow"),
        ("example.org/es/", "", "", None, "allow"),
        ("http://example.org?/es/", "example.org", "", None, "allow"),
        (
            "HTTP://É.Example.ORG/en/12#://a/",
            "É.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://example.org/ES/\n", "example.org", "/ES/\n", "org/", "allow"),
        ("http://example.org:80/es/", "example.org:80", "/es/", None, "allow"),
        (f"http://com{long_path}", "com", long_path, "com/de/", "block"),
        ("http://a.test", "a.test", "", "test", "block"),
    ] * 2
    rules = [
        *URL_RULES,
        *URL_RULES,
        (None, None, "block"),
        ("TEST", None, "block"),
        ("test", "", "allow"),
    ]
    pages_df = with_conflicting_columns(
        table(spark, PAGES_SCHEMA, [(None, case[0]) for case in cases])
    ).withColumn("Host", F.lit(1))
    verdicts_df = apply_url_rules(pages_df, table(spark, RULES_SCHEMA, rules))
    assert verdicts_df.columns == [
        *PAGES_SCHEMA.names,
        *CONFLICTING_COLUMNS,
        "host",
        "path",
        "rule",
        "verdict",
    ]
    assert sorted_tuples(
        verdicts_df.select("url", "host", "path", "rule", "verdict").collect()
    ) == sorted_tuples(cases)


def test_rejects_rule_with_invalid_verdict(spark):
    with pytest.raises(ValueError, match="1 rules"):
        apply_url_rules(
            table(spark, PAGES_SCHEMA, []),
            table(spark, RULES_SCHEMA, [("org", "/", None)]),
        )
