"""Tests for license detection. All files and copyright holders are synthetic."""

import math
import re
import textwrap
from collections import Counter
from itertools import pairwise

import pyarrow as pa
import pytest

from logweir.llm.license_templates import NOTICES, ALL_RIGHTS_RESERVED, TEMPLATES
from logweir.llm.licenses import UNRECOGNISED, scan_licenses
from tests.llm.made_up import (
    LONG_TEXT,
    sorted_tuples,
    prose,
    table,
    with_conflicting_columns,
)

FILES_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "path": pa.string(), "text": pa.string()}
)

# Statements that do not appear verbatim in any template.
LICENSE_STATEMENTS = {
    "This library is released under the MIT licence.": "MIT",
    "// SPDX-License-Identifier: GPL-2.0-only": "GPL-2.0",
    "Photos are licensed under CC BY-NC-SA 4.0!": "CC-BY-NC-SA-4.0",
    "Distributed under the GNU Lesser General Public License version 3.0": "LGPL-3.0",
    "Copyright 2024 Example Ltd. All Rights Reserved.": ALL_RIGHTS_RESERVED,
    "The fishing license costs ten euros under the new rules.": None,
    "Mit.": None,
    "Licensed under the Frobnicator Evaluation Agreement.": None,
}


def header(notice: str) -> str:
    comment = textwrap.indent(textwrap.fill(notice, 72), " * ")
    return f"/* Copyright (c) 2024 Example Ltd.\n * All rights reserved.\n *\n{comment}\n */\n{prose(notice, 400)}"


def test_detects_headers_and_reworded_statements(spark):
    license_by_text = {header(notice): name for name, notice in NOTICES.items()}
    license_by_text |= {
        f"{prose(1)}.\n{prose(2)}. {statement}": name
        for statement, name in LICENSE_STATEMENTS.items()
    }
    rows = scan_licenses(
        table(
            spark,
            FILES_SCHEMA,
            [(n, f"{n}.c", text) for n, text in enumerate(license_by_text)],
        )
    ).collect()
    assert [row.license for row in sorted(rows)] == list(license_by_text.values())


def test_detects_every_template_in_non_license_files(spark):
    files = [
        (n, f"{n}.txt", f"{prose(1)}.\n{text}\n{prose(2)}.")
        for n, (_, text) in enumerate(TEMPLATES)
    ]
    rows = sorted(
        scan_licenses(
            table(spark, FILES_SCHEMA, [(-1, "LICENSE", NOTICES["MIT"]), *files])
        ).collect()
    )[1:]
    assert [(row.license, row.basis) for row in rows] == [
        (name, "own") for name, _ in TEMPLATES
    ]


def test_detects_custom_template_regardless_of_line_wrapping(spark):
    notice = "Share this freely. Keep our name on it. Never sell it. Send us your changes. Tell a friend about us."
    texts = [
        f"{prose(1)}. {textwrap.fill(notice, width)} {prose(2)}."
        for width in (10, 30, 200)
    ]
    files_df = table(
        spark, FILES_SCHEMA, [(n, f"{n}.txt", text) for n, text in enumerate(texts)]
    )
    rows = scan_licenses(
        files_df, [("Friendly", notice), ("Closed", "Hands off.")]
    ).collect()
    assert [(row.license, row.cosine) for row in rows] == [("Friendly", 1.0)] * len(
        texts
    )


def test_line_at_threshold_scores_same_as_in_license_file(spark):
    templates = [("A", "use it freely 2.0"), ("B", "never use it")]
    line = "Friend use it freely 2.0 today"
    (baseline,) = scan_licenses(
        table(spark, FILES_SCHEMA, [(1, "COPYING", line)]), templates, min_cosine=0.1
    ).collect()
    files_df = table(
        spark, FILES_SCHEMA, [(1, "x.txt", f"{prose(1)}\n{line}\n{prose(2)}")]
    )
    (row,) = scan_licenses(files_df, templates, min_cosine=baseline.cosine).collect()
    assert (row.license, row.cosine) == ("A", baseline.cosine)


def test_cosine_similarity_matches_tfidf_reference(spark):
    def count_terms(text: str) -> Counter:
        words = re.findall(r"\w+", text)
        return Counter([*words, *pairwise(words)])

    def vectorize(text: str) -> dict:
        doc_freq = Counter(
            term for _, template in templates for term in count_terms(template)
        )
        weights = {
            term: (1 + math.log(n)) * (1 + math.log(3 / (1 + doc_freq[term])))
            for term, n in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    templates = [("A", "use it use it freely"), ("B", "never use it")]
    text = "use it freely friend use"
    (row,) = scan_licenses(
        table(spark, FILES_SCHEMA, [(1, "COPYING", text)]), templates, min_cosine=0.1
    ).collect()
    expected = sum(
        weight * vectorize(templates[0][1]).get(term, 0)
        for term, weight in vectorize(text).items()
    )
    assert (row.license, row.cosine) == ("A", pytest.approx(expected, abs=1e-6))


def test_files_inherit_from_nearest_license_file_including_edge_cases(
    spark, no_broadcasts
):
    cases = [
        ("LICENSE", NOTICES["MIT"], "MIT", "own", "LICENSE"),
        ("a/licence.md", NOTICES["ISC"], "ISC", "own", "a/licence.md"),
        ("a/LICENSE-MPL", NOTICES["MPL-2.0"], "MPL-2.0", "own", "a/LICENSE-MPL"),
        ("a/b/COPYING", None, UNRECOGNISED, "own", "a/b/COPYING"),
        ("a/b/c/x.c", "", UNRECOGNISED, "inherited", "a/b/COPYING"),
        *[("/a//bc/./x.c", None, "ISC", "inherited", "a/licence.md")] * 2,
        ("ab/license.py", prose(1), "MIT", "inherited", "LICENSE"),
        (
            "ab/long.txt",
            f"{LONG_TEXT}\nLicensed under CC BY 4.0.",
            "CC-BY-4.0",
            "own",
            "ab/long.txt",
        ),
        ("", "", "MIT", "inherited", "LICENSE"),
        (None, prose(2), None, None, None),
    ]
    files_df = with_conflicting_columns(
        table(spark, FILES_SCHEMA, [(None, path, text) for path, text, *_ in cases])
    )
    actual = (
        scan_licenses(files_df)
        .select("path", "license", "basis", "declared_in")
        .collect()
    )
    assert sorted_tuples(actual) == sorted_tuples(
        (path, *expected) for path, _, *expected in cases
    )
