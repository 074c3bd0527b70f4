import pytest

from tests.llm.corpus import (
    documents,
    mutate_text,
    sorted_rows,
    plain_words,
    random_text,
)
from tidewell.llm.license_templates import TEMPLATES, LicenseTemplate
from tidewell.llm.licenses import BAND_ROWS, required_band_count, scan_licenses


def collect_license_scan(spark, texts, *args):
    return scan_licenses(documents(spark, texts), *args).orderBy("doc_id").collect()


def shingles(text):
    words = plain_words(text)
    return set(zip(words, words[1:], words[2:]))


def containment(template, text):
    return len(shingles(template) & shingles(text)) / len(shingles(template))


def test_each_template_is_the_only_match_at_any_offset(spark):
    cases = [
        (template, offset) for template in TEMPLATES for offset in (0, 1, 2, 7, 33, 190)
    ]
    texts = [
        f"{random_text(1, offset)}\n{template.text.upper()} {random_text(2, offset % 5)}"
        for template, offset in cases
    ]
    for row, (template, _) in zip(
        collect_license_scan(spark, texts), cases, strict=True
    ):
        (match,) = row.matches
        assert (match.license, match.category, match.containment) == (
            template.license,
            template.category,
            1,
        )
        assert plain_words(row.text[match.first_byte : match.end_byte]) == plain_words(
            template.text
        )


def test_edited_notice_matches_agree_with_brute_force(spark):
    templates = [
        LicenseTemplate(f"own-{size}", "custom", random_text(size, size))
        for size in (12, 40, 90, 300)
    ]
    texts = [
        f"{random_text(seed, 3 * seed)} {mutate_text(template.text, seed, len(template.text) * seed // 1200)} the end"
        for template in templates
        for seed in range(13, 40)
    ]
    expected = [
        [
            (template.license, score)
            for template in templates
            if (score := containment(template.text, text)) >= 0.7
        ]
        for text in texts
    ]
    rows = collect_license_scan(spark, texts, templates, 0.7)
    actual = [
        [(match.license, match.containment) for match in row.matches] for row in rows
    ]
    assert actual == expected and 20 < sum(map(len, actual)) < len(texts) - 20


def test_detects_multiple_notices_and_ignores_incidental_mentions(spark):
    multi_notice_text = f"Été © 2020. All rights reserved. {random_text(0, 100_000)} Licensed under CC BY-NC 4.0."
    rows = collect_license_scan(
        spark,
        [
            multi_notice_text,
            "She went to MIT and has a driving license.",
            "All rights",
            "reserved",
        ],
    )
    assert [row.licenses for row in rows] == [
        ["All-Rights-Reserved", "CC-BY-NC-4.0"],
        [],
        [],
        [],
    ]
    assert (
        multi_notice_text.encode()[
            rows[0].matches[0].first_byte : rows[0].matches[0].end_byte
        ]
        == b"All rights reserved"
    )


def test_detects_bare_license_names_and_older_creative_commons_versions(spark):
    # Synthetic notices, worded as they might appear on web pages.
    notices = {
        "License: CC BY-NC 4.0": ("CC-BY-NC-4.0", "restricted"),
        "Licensed under CC BY-NC 3.0": ("CC-BY-NC-3.0", "restricted"),
        "Photo (CC BY-NC-SA 2.5)": ("CC-BY-NC-SA-2.5", "restricted"),
        "Creative Commons Attribution-NonCommercial-NoDerivs 3.0 Unported": (
            "CC-BY-NC-ND-3.0",
            "restricted",
        ),
        "under a Creative Commons Attribution-No Derivative Works 2.0 License": (
            "CC-BY-ND-2.0",
            "restricted",
        ),
        "under the Creative Commons Attribution Non-Commercial License": (
            "CC-BY-NC",
            "restricted",
        ),
        "https://creativecommons.org/licenses/by-nc/1.0/": (
            "CC-BY-NC-1.0",
            "restricted",
        ),
        "Shared as CC BY-ND": ("CC-BY-ND", "restricted"),
        "CC BY-SA 3.0": ("CC-BY-SA-3.0", "copyleft"),
        "CC BY 2.0": ("CC-BY-2.0", "permissive"),
        "License: GPL-3.0": ("GPL-3.0", "copyleft"),
        "GNU General Public License, version 2": ("GPL-2.0", "copyleft"),
        "Apache License 2.0": ("Apache-2.0", "permissive"),
        "The MIT License": ("MIT", "permissive"),
    }
    rows = collect_license_scan(
        spark,
        [f"{random_text(1, 9)} {notice} {random_text(2, 9)}" for notice in notices],
    )
    actual = [
        [(match.license, match.category) for match in row.matches] for row in rows
    ]
    assert actual == [[expected] for expected in notices.values()]


@pytest.mark.parametrize("similarity", [0.15, 0.3, 0.9])
def test_band_count_is_minimal_for_target_miss_rate(similarity):
    band_miss_prob = 1 - similarity**BAND_ROWS
    bands = required_band_count(similarity, 1e-4)
    assert band_miss_prob**bands <= 1e-4 < band_miss_prob ** (bands - 1)


def test_edge_case_rows_empty_input_and_invalid_templates(odd_docs, no_docs):
    result_df = scan_licenses(odd_docs)
    assert sorted_rows(result_df.drop("matches", "licenses")) == sorted_rows(
        odd_docs.drop("matches", "licenses")
    )
    assert all(
        row.matches == row.licenses == []
        for row in result_df.union(scan_licenses(odd_docs, [])).collect()
    )
    assert scan_licenses(no_docs).isEmpty()
    with pytest.raises(ValueError, match="words"):
        scan_licenses(no_docs, [LicenseTemplate("short", "custom", "two words")])
