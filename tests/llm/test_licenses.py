"""Tests for license scanning on synthetic repositories. All copyright holders are fictional."""

from __future__ import annotations

import math
import textwrap
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fundkeel.llm.corpus import Corpus
from fundkeel.llm.license_templates import (
    LICENSE_PASSAGES,
    ALL_RIGHTS_RESERVED,
    build_standard_templates,
)
from fundkeel.llm.licenses import LicenseMatcher, detect_license, scan_licenses
from tests.llm.samples import EDGE_CASE_ROWS, prose

FILE_SCHEMA = "doc_id long, repository string, path string, text string"
MIT = "Released under the MIT License."
APACHE = "Licensed under the Apache License, Version 2.0."

# License notices in the sample corpus, mapped to their expected license IDs.
NOTICES = {
    MIT: "MIT",
    APACHE: "Apache-2.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "All rights reserved.": ALL_RIGHTS_RESERVED,
}


@pytest.fixture(scope="module")
def matcher():
    return LicenseMatcher()


def test_cosine_similarity_matches_worked_example():
    matcher = LicenseMatcher([("one", "red green"), ("two", "red blue")])
    common_idf = 1
    rare_idf = 1 + math.log(3 / 2)
    unseen_idf = 1 + math.log(3)
    template_norm = math.hypot(common_idf, rare_idf, rare_idf)
    passage_norm = math.hypot(common_idf, rare_idf, rare_idf, unseen_idf, unseen_idf)
    expected = {
        0: (common_idf**2 + 2 * rare_idf**2) / template_norm / passage_norm,
        1: common_idf**2 / template_norm / passage_norm,
    }
    assert matcher.similarities(b"red green pink") == pytest.approx(expected)


def test_each_template_matches_its_own_license(matcher):
    for license_id, template in build_standard_templates():
        assert matcher.best_match(template.encode()) == (license_id, pytest.approx(1))


@pytest.mark.parametrize("licence", LICENSE_PASSAGES)
def test_detects_line_wrapped_header_in_block_comment(matcher, licence):
    header = textwrap.indent(textwrap.fill(LICENSE_PASSAGES[licence][-1], 72), " * ")
    text = f"/*\n * Copyright 2020 Example Org. All rights reserved.\n *\n{header}\n */\n{prose(0, 3_000)}"
    assert matcher.best_match(text.encode())[0] == licence


@pytest.mark.parametrize(
    "text",
    [
        "She lost her driving licence under the sofa.",
        "Permission denied.",
        "The licence fee rose in version 2.",
    ],
)
def test_incidental_license_keywords_do_not_match(matcher, text):
    assert matcher.best_match(text.encode()) == (None, None)


def test_detects_corpus_notices_without_false_positives(spark, corpus, matcher):
    rows = (
        Corpus(spark, corpus)["documents"]
        .select("text", detect_license(matcher)["license"])
        .collect()
    )
    for text, license_id in rows:
        if declared_licenses := {
            NOTICES[line] for line in text.split("\n") if line in NOTICES
        }:
            assert license_id in declared_licenses
        elif "icense" not in text and "reserved" not in text:
            assert license_id is None
    assert {license_id for _, license_id in rows} >= set(NOTICES.values())


def test_files_inherit_nearest_license_unless_they_declare_their_own(nothing_is_small):
    expected = {
        ("r", "LICENSE", MIT): ("MIT", "license_file", "LICENSE"),
        ("r", "a.py", None): ("MIT", "inherited", "LICENSE"),
        ("r", "lib/COPYING.txt", APACHE): (
            "Apache-2.0",
            "license_file",
            "lib/COPYING.txt",
        ),
        ("r", "/lib//./deep/er/b.py", ""): (
            "Apache-2.0",
            "inherited",
            "lib/COPYING.txt",
        ),
        ("r", "library/c.py", "c"): ("MIT", "inherited", "LICENSE"),
        ("r", "library/license.py", f"{prose(0, 9_000)}\n{APACHE}"): (
            "Apache-2.0",
            "header",
            "library/license.py",
        ),
        ("r", "own/LICENSE", "Ask us first."): (None, "inherited", "own/LICENSE"),
        ("r", "own/d.py", "d"): (None, "inherited", "own/LICENSE"),
        ("r", "dual/LICENSE-B", "ISC License"): (
            "ISC",
            "license_file",
            "dual/LICENSE-B",
        ),
        ("r", "dual/LICENSE-A", "MIT License"): (
            "MIT",
            "license_file",
            "dual/LICENSE-A",
        ),
        ("r", "dual/e.py", "e"): ("MIT", "inherited", "dual/LICENSE-A"),
        ("r", None, "f"): (None, "none", None),
        ("r/lib", "g.py", "g"): (None, "none", None),
        (None, "LICENCE.md", APACHE): ("Apache-2.0", "license_file", "LICENCE.md"),
        (None, "h.py", "h"): ("Apache-2.0", "inherited", "LICENCE.md"),
        ("", "", "i"): (None, "none", None),
    }
    files = nothing_is_small.createDataFrame(
        [(doc_id, *file) for doc_id, file in enumerate(expected)] * 2, FILE_SCHEMA
    )
    actual = (
        scan_licenses(files)
        .select("doc_id", "license", "origin", "declared_in")
        .collect()
    )
    assert Counter(actual) == {
        (doc_id, *result): 2 for doc_id, result in enumerate(expected.values())
    }


def test_handles_edge_case_rows_and_empty_input(spark, odd_documents):
    rows = scan_licenses(
        odd_documents.withColumn("repository", F.col("source"))
    ).collect()
    assert [(row.license, row.origin) for row in rows] == [(None, "none")] * len(
        EDGE_CASE_ROWS
    )
    assert scan_licenses(spark.createDataFrame([], FILE_SCHEMA)).collect() == []
