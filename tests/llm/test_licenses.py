"""Tests for license detection."""

from collections import Counter
from random import Random

import pytest

from lakerecon.llm import queries
from lakerecon.llm.corpus import read_table
from lakerecon.llm.license_templates import LicenseTemplate, build_standard_templates
from lakerecon.llm.licenses import scan_licenses
from tests.llm.support import documents, tokenize_words, generate_text
from tests.support.results import collect_sorted_rows

LICENSE_STATEMENTS = {
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
}


def get_longest_template(license_id):
    return max(
        (text for name, _, text in build_standard_templates() if name == license_id),
        key=len,
    )


def scan_texts(spark, texts, *columns, **options):
    result = collect_sorted_rows(
        scan_licenses(documents(spark, enumerate(texts)), **options), "doc_id", *columns
    )
    return [row[1:] if len(columns) > 1 else row[1] for row in result]


def test_identifies_every_template_embedded_in_text(spark):
    templates = build_standard_templates()
    texts = [
        f"{generate_text(n, 30)}\n{text}\n{generate_text(-n, 9)}"
        for n, (_, _, text) in enumerate(templates)
    ]
    assert scan_texts(spark, texts, "license", "category") == [
        template[:2] for template in templates
    ]


def test_detects_license_versions_and_ignores_incidental_mentions(spark):
    expected = LICENSE_STATEMENTS | {
        "Distributed under the terms of the GNU General Public Licence, v. 2": "GPL-2.0",
        "licensed under the GNU General Public License.": "LicenseRef-GPL-Any-Version",
        "Shared under CC BY-NC-SA 3.0": "CC-BY-NC-SA-3.0",
        "This work is licensed under the Foo License.": None,
        "She studied at MIT under the license of a visitor.": None,
    }
    assert scan_texts(spark, expected, "license") == list(expected.values())


def test_edited_license_in_comment_ranks_above_copyright_notice(spark):
    edited_license = get_longest_template("BSD-3-Clause").replace(
        "the copyright holder", "Example Corp"
    )
    comment = "# " + edited_license.replace("\n", "\n# ").lower()
    text = f"😀 {generate_text(0, 70_000)}\n# (c) Example Corp. All rights reserved.\n{comment}\nimport os"
    (matches,) = scan_texts(spark, [text], "matches")
    assert [
        (match["license"], text[match["start"] : match["end"]]) for match in matches
    ] == [
        ("BSD-3-Clause", comment[2:-1]),
        ("LicenseRef-All-Rights-Reserved", "All rights reserved"),
    ]
    assert 0.95 < matches[0]["dice"] < 1


def test_pruning_preserves_brute_force_matches(spark):
    def count_bigrams(words):
        return Counter(zip(words, words[1:]))

    def compute_dice(words):
        return (
            2
            * (count_bigrams(words) & count_bigrams(template_words)).total()
            / (len(words) + len(template_words) - 2)
        )

    rng = Random(2)
    template_words = rng.choices("abcd", k=12)
    texts = [" ".join(rng.choices("abcde", k=40)) for _ in range(150)]
    templates = [LicenseTemplate("X", "made up", " ".join(template_words))]
    results = scan_texts(spark, texts, "matches", templates=templates, min_dice=0.6)
    for text, matches in zip(texts, results):
        words = text.split()
        best_score = max(
            compute_dice(words[start:end])
            for start in range(40)
            for end in range(start + 2, 41)
        )
        assert bool(matches) == (best_score >= 0.6)
        for match in matches:
            assert match["dice"] == pytest.approx(
                compute_dice(text[match["start"] : match["end"]].split())
            )
    assert 20 < sum(map(bool, results)) < 130


def test_handles_edge_case_rows_and_templates(spark):
    edge_cases = [
        (None, "under the MIT License"),
        (1, None),
        (1, None),
        (2, ""),
        (3, "under the"),
    ]
    result = scan_licenses(
        documents(spark, [*edge_cases, (4, "MIT License")], partitions=1)
    )
    unlicensed = [(doc_id, None) for doc_id in (1, 1, 2, 3, 4)]
    assert collect_sorted_rows(result, "doc_id", "license") == [
        (None, "MIT"),
        *unlicensed,
    ]
    assert scan_licenses(documents(spark, [])).isEmpty()
    for templates in (
        [],
        [LicenseTemplate("X", "x", "word"), LicenseTemplate("Y", "y", None)],
    ):
        assert scan_texts(spark, ["word word"], "matches", templates=templates) == [[]]
    duplicate_templates = [LicenseTemplate(name, "x", "same words") for name in "BA"]
    assert scan_texts(
        spark, ["same words"], "license", templates=duplicate_templates
    ) == ["B"]


def test_sample_document_licenses_match_their_statements(spark, data_dir):
    input_dir = str(data_dir / "sf0.01")
    license_by_statement = {
        " ".join(tokenize_words(text)): name
        for text, name in LICENSE_STATEMENTS.items()
    }
    expected = {
        doc_id: {
            name
            for statement, name in license_by_statement.items()
            if statement in " ".join(tokenize_words(text))
        }
        for doc_id, text in collect_sorted_rows(
            read_table(spark, input_dir, "documents"), "doc_id", "text"
        )
    }
    actual = collect_sorted_rows(
        queries.license_scan(spark, input_dir), "doc_id", "matches"
    )
    assert {
        doc_id: {match["license"] for match in matches} for doc_id, matches in actual
    } == expected
