"""Tests for license detection, using full-text shingle containment as the reference."""

from __future__ import annotations

import pytest
import regex

from adloom.llm import reports
from adloom.llm.license_templates import TEMPLATES, LicenseTemplate
from adloom.llm.licenses import required_band_count, scan_licenses
from tests.comparing import assert_same_rows
from tests.llm.corpora import documents, random_prose, read_documents


def shingles(text):
    words = regex.findall(r"[\p{L}\p{N}]+", (text or "").lower())
    return set(zip(words, words[1:], words[2:]))


def expected_license_match(text):
    doc_shingles, scores = shingles(text), {}
    for name, template_text, strict in TEMPLATES:
        containment = len(shingles(template_text) & doc_shingles) / len(
            shingles(template_text)
        )
        if containment == 1 or not strict:
            scores[name] = max(containment, scores.get(name, 0))
    matches = sorted(
        (name for name in scores if scores[name] >= 0.8), key=lambda n: (-scores[n], n)
    )
    return (
        (matches[0], scores[matches[0]], ",".join(matches))
        if matches
        else (None, None, "")
    )


def test_report_matches_brute_force(spark, corpus_dir):
    expected = [
        (doc_id, *expected_license_match(text))
        for doc_id, text in read_documents(corpus_dir)
    ]
    assert_same_rows(reports.license_notices(spark, corpus_dir).collect(), expected)


def test_detects_every_template_at_every_window_offset(spark):
    cases = [
        (template, n_before, n_after)
        for template in TEMPLATES
        for n_before in range(8)
        for n_after in (0, 9)
    ]
    texts = [
        f"{random_prose(0, a)}\n{template.text.upper()}. {random_prose(1, b)}"
        for template, a, b in cases
    ]
    actual = sorted(scan_licenses(documents(spark, enumerate(texts))).collect())
    assert [[m.license for m in row.matches] for row in actual] == [
        [c[0].license] for c in cases
    ]


def test_distinguishes_related_licenses_and_versions(spark):
    def make_gnu_notice(variant, version):
        return (
            f"under the terms of the GNU {variant} General Public License as published by\n"
            f"# the Free Software Foundation, either version {version} of the License, or later."
        )

    cases = {
        make_gnu_notice("", 2): ["GPL-2.0"],
        make_gnu_notice("", 3): ["GPL-3.0"],
        make_gnu_notice("Lesser", 3): ["LGPL"],
        make_gnu_notice("Affero", 3): ["AGPL"],
        "subject to the terms of the Mozilla Public License, v. 2.0": ["MPL-2.0"],
        "subject to the terms of the Mozilla Public License, v. 1.1": [],
        "// SPDX-License-Identifier: LGPL-3.0-or-later": ["LGPL"],
        "// SPDX-License-Identifier: GPL-2.0-only": ["GPL-2.0"],
        "See https://creativecommons.org/licenses/by-nc-sa/4.0/": ["CC-BY-NC-SA-4.0"],
        "See https://creativecommons.org/licenses/by-nc-sa/3.0/": [],
    }
    actual = sorted(scan_licenses(documents(spark, enumerate(cases))).collect())
    assert [[m.license for m in row.matches] for row in actual] == list(cases.values())


@pytest.mark.parametrize("rows_per_band", [1, 2])
def test_matching_uses_exact_containment(spark, rows_per_band):
    words = [f"term{n}" for n in range(17)]
    one_edit = [*words[:8], "x", *words[9:]]
    two_edits = ["y", *words[1:8], "x", *words[9:]]
    long_text = f"{random_prose(0, 50_000)} {' '.join(one_edit)}"
    rows = [
        (1, long_text),
        (1, long_text),
        (1, " ".join(two_edits)),
        (None, " ".join(words)),
    ]
    result_df = scan_licenses(
        documents(spark, rows),
        [LicenseTemplate("own", " ".join(words))],
        rows_per_band=rows_per_band,
    )
    scores = result_df.selectExpr("doc_id", "matches.containment").collect()
    assert_same_rows(scores, [(1, [0.8]), (1, [0.8]), (1, []), (None, [1.0])])


def test_band_count_bounds_false_negative_rate_for_shortest_template():
    assert (7 / 8) ** required_band_count(1, 80, 1, 1e-6) <= 1e-6


def test_rejects_template_shorter_than_one_shingle(spark):
    with pytest.raises(ValueError, match="3 words or more"):
        scan_licenses(documents(spark, []), [LicenseTemplate("MIT", "MIT License")])
