"""Tests for license detection on a small set of synthetic repositories."""

import textwrap

import numpy as np
import pyarrow as pa
import pytest

from larder.llm.license_templates import PROPRIETARY, standard_templates
from larder.llm.licenses import MIN_SIMILARITY, TemplateIndex, scan_licenses
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import create_df, collect_tuples

FILE_SCHEMA = "doc_id long, repository string, path string, text string"
TEMPLATES = standard_templates()
MIT = TEMPLATES["MIT"][0]
GPL = (
    "GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007\n\n"
    + "Further terms.\n" * 600
)


def match_licenses(texts):
    return (
        TemplateIndex(TEMPLATES)
        .match(pa.array(texts), MIN_SIMILARITY)
        .field("license")
        .to_pylist()
    )


def test_matches_every_template_in_wrapped_comment_with_copyright():
    cases = [
        (name, template)
        for name, variants in TEMPLATES.items()
        for template in variants
    ]
    headers = [
        textwrap.indent(textwrap.fill(template, 100), " * ") for _, template in cases
    ]
    files = [
        f"/*\n * Copyright 2020 Jo Doe. All rights reserved.\n *\n{header}\n */\nint x = 1;\n"
        for header in headers
    ]
    assert match_licenses(files) == [name for name, _ in cases]


def test_detects_notices_at_any_position_and_ignores_incidental_mentions():
    expected_by_text = {
        "word\n" * 100_000 + "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "Copyright 2020 Jo Doe and others. All rights reserved.": PROPRIETARY,
        "They lost their driving licence under the new rules.": None,
        "Ask for permission before you copy the software.": None,
        "## License": None,
    }
    assert match_licenses(list(expected_by_text)) == list(expected_by_text.values())


def test_cosine_similarity_matches_manual_calculation():
    # "a" occurs in both licenses, so its IDF is 1. "b" and "a b" occur in one; out-of-vocabulary "z" and "b z" get weight 1.
    rare_idf = 1 + np.log(2)
    name, similarity = TemplateIndex({"first": ["a b"], "second": ["a c"]}).closest(
        "A, b z"
    )
    assert name == "first" and similarity == pytest.approx(
        np.sqrt((1 + 2 * rare_idf**2) / (3 + 2 * rare_idf**2))
    )


@pytest.mark.usefixtures("large_table_plans")
def test_files_inherit_license_from_nearest_ancestor_directory(spark):
    no_license = (None, None, None)
    cases = [
        ("r", "LICENSE", MIT, "MIT", "license_file", "LICENSE"),
        (
            "r",
            "COPYING",
            "Released under the ISC License, mostly.",
            "ISC",
            "license_file",
            "COPYING",
        ),
        ("r", "./src//deep/license.py", "code", "MIT", "inherited", "LICENSE"),
        (
            "r",
            "src/own.c",
            "SPDX-License-Identifier: Apache-2.0",
            "Apache-2.0",
            "notice",
            "src/own.c",
        ),
        ("r", "lib/Licence.md", GPL, "GPL-3.0", "license_file", "lib/Licence.md"),
        ("r", "lib/x/y.c", "code", "GPL-3.0", "inherited", "lib/Licence.md"),
        ("r", "library/y.c", "code", "MIT", "inherited", "LICENSE"),
        ("r", "odd/LICENSE", None, "NOASSERTION", "license_file", "odd/LICENSE"),
        ("r", "odd/y.c", "code", "NOASSERTION", "inherited", "odd/LICENSE"),
        *(
            ("r", "same.txt", text, "MIT", "inherited", "LICENSE")
            for text in EDGE_CASE_TEXTS
        ),
        ("r/lib", "y.c", "code", *no_license),
        ("r", None, "code", *no_license),
        (None, "LICENSE", MIT, "MIT", "license_file", "LICENSE"),
        (None, "y.c", "code", *no_license),
    ]
    files = with_conflicting_columns(
        create_df(
            spark,
            FILE_SCHEMA,
            [(i or None, *case[:3]) for i, case in enumerate(cases)] * 2,
        )
    )
    actual = collect_tuples(
        scan_licenses(files), "doc_id", "license", "origin", "license_path"
    )
    assert actual == [
        (i or None, *case[3:]) for i, case in enumerate(cases) for _ in range(2)
    ]


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(create_df(spark, FILE_SCHEMA, [])).isEmpty()
