"""Tests for licence detection: known licence texts, and the pruned search against a brute-force search."""

from collections import Counter
from itertools import combinations, pairwise
from pathlib import Path

import pytest

from epimart.llm import licence_templates
from epimart.llm.licence_templates import (
    ALL_RIGHTS_RESERVED,
    Template,
    read_templates,
    standard_templates,
)
from epimart.llm.licences import Match, scan_licences
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    generate_random_text,
    documents,
    prose,
    build_rows_with_edge_cases,
)


def test_distinguishes_each_template_embedded_in_other_text(spark):
    templates = standard_templates()
    rows = [
        (i, f"{prose(i, 30)}.\n{template.text}\n{prose(-i, 30)}")
        for i, template in enumerate(templates)
    ]
    results = collect_sorted_rows(
        scan_licences(documents(spark, rows)), "doc_id", "licences", "similarity"
    )
    assert results == [
        (i, [template.licence], 1.0) for i, template in enumerate(templates)
    ]


def test_detection_tolerates_case_comment_markers_spelling_and_small_edits(spark):
    mit = next(
        template.text for template in standard_templates() if template.licence == "MIT"
    )
    # Altered on purpose for the test.
    altered = "".join(
        f" * {line}\n"
        for line in mit.replace("free of charge, ", "").upper().splitlines()
    )
    notices = f"Ünï. {prose(0, 60000)}. All rights reserved. Released under the “MIT” Licence! Bye"
    altered_row, notices_row = (
        scan_licences(documents(spark, [(1, altered), (2, notices)]))
        .orderBy("doc_id")
        .collect()
    )
    assert altered_row.licences == ["MIT"] and 0.95 < altered_row.similarity < 1
    assert [
        (match.licence, notices[match.start : match.end])
        for match in notices_row.matches
    ] == [
        (ALL_RIGHTS_RESERVED, "All rights reserved."),
        ("MIT", "Released under the “MIT” Licence!"),
    ]


def test_detects_notice_inside_longer_sentence(spark):
    # These notices are synthetic test data.
    notices = {
        "This code is licensed under the MIT License.": (
            "MIT",
            "licensed under the MIT License.",
        ),
        "Licensed under the MIT License (see LICENSE).": (
            "MIT",
            "Licensed under the MIT License",
        ),
        "This article is licensed under CC BY-NC 4.0.": (
            "CC-BY-NC-4.0",
            "licensed under CC BY-NC 4.0.",
        ),
        "Copyright 2024 Acme, all rights reserved.": (
            ALL_RIGHTS_RESERVED,
            "all rights reserved.",
        ),
        "Ünï—released under the ISC licence—is small": (
            "ISC",
            "released under the ISC licence",
        ),
    }
    results = (
        scan_licences(documents(spark, enumerate(notices))).orderBy("doc_id").collect()
    )
    for row, (text, expected) in zip(results, notices.items(), strict=True):
        assert [
            (match.licence, text[match.start : match.end]) for match in row.matches
        ] == [expected]
        assert row.similarity == 1


def test_notice_prefix_alone_does_not_match(spark):
    # These notices are synthetic test data.
    texts = [
        "This software is distributed under the terms of your contract.",
        "This work is released under the radar",
    ]
    assert (
        collect_sorted_rows(
            scan_licences(documents(spark, enumerate(texts))), "licences"
        )
        == [([],)] * 2
    )


def test_lgpl_and_agpl_are_not_misclassified_as_gpl(spark):
    header = """
     * This library is free software; you can redistribute it and/or
     * modify it under the terms of the GNU Lesser General Public
     * License as published by the Free Software Foundation; either
     * version 2.1 of the License, or (at your option) any later version.
     *
     * This library is distributed in the hope that it will be useful,
     * but WITHOUT ANY WARRANTY; without even the implied warranty of
     * MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the GNU
     * Lesser General Public License for more details.
    """
    # The product name is fictional.
    affero = (
        header.replace("Lesser", "Affero")
        .replace("2.1", "3")
        .replace("This library", "Frobnicator")
    )
    title = "    GNU LESSER GENERAL PUBLIC LICENSE\n      Version 3, 29 June 2007\n\n Everyone is permitted to copy"
    result_df = scan_licences(documents(spark, enumerate([header, affero, title])))
    assert collect_sorted_rows(result_df, "doc_id", "licences") == [
        (0, ["LGPL-2.1"]),
        (1, ["AGPL-3.0"]),
        (2, ["LGPL-3.0"]),
    ]


def test_detects_long_licences_with_and_without_title_and_appendix(spark):
    templates = read_templates(
        Path(licence_templates.__file__).parent / "licence_texts" / "whole"
    )
    # Truncated on purpose for the test.
    bodies = [
        template.text[300:].split("END OF TERMS")[0].split("ADDENDUM: How")[0]
        for template in templates
    ]
    result_df = scan_licences(
        documents(
            spark, enumerate([*(template.text for template in templates), *bodies])
        )
    )
    # The MPL-1.1 exhibit contains an "All Rights Reserved" notice.
    detected = [
        set(licences) - {ALL_RIGHTS_RESERVED}
        for _, licences in collect_sorted_rows(result_df, "doc_id", "licences")
    ]
    assert (
        len(templates) == 13
        and detected == [{template.licence} for template in templates] * 2
    )


def test_reads_full_licence_templates_from_directory(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_templates(tmp_path)
    clauses_by_licence = {
        f"Own-{i}.0": [prose(100 * i + j, 30) for j in range(60)] for i in range(20)
    }
    for licence, clauses in clauses_by_licence.items():
        (tmp_path / f"{licence}.txt").write_text("\n".join(clauses))
    truncated_text = "\n".join([prose(-1, 500), *clauses_by_licence["Own-7.0"][5:]])
    (result,) = scan_licences(
        documents(spark, [(1, truncated_text)]), read_templates(tmp_path)
    ).collect()
    assert result.licences == ["Own-7.0"] and result.similarity == pytest.approx(
        2 * 1649 / (1649 + 1799)
    )


@pytest.mark.parametrize("threshold", [0.6, 0.8])
def test_length_pruning_has_no_false_negatives(spark, threshold):
    templates = [
        Template(f"T{seed}", generate_random_text(seed, 3 + 4 * seed, "a b c d e"))
        for seed in range(1, 6)
    ]
    texts = [
        [
            generate_random_text(100 * doc + n, 1 + (doc + n) % 7, "a b c d e")
            for n in range(6)
        ]
        for doc in range(1, 200)
    ]
    texts += [["d", template.text, "e e"] for template in templates]

    def dice_similarity(left, right):
        left = Counter(pairwise(left.split()))
        right = Counter(pairwise(right.split()))
        return 2 * (left & right).total() / (left.total() + right.total())

    def find_best_score(lines):
        words = " ".join(lines).split()
        spans = (
            " ".join(words[start:end])
            for start, end in combinations(range(len(words) + 1), 2)
        )
        score = max(
            dice_similarity(span, template.text)
            for span in spans
            for template in templates
        )
        return score if score >= threshold else None

    result_df = scan_licences(
        documents(spark, enumerate(map("\n".join, texts))), templates, threshold
    )
    assert collect_sorted_rows(result_df, "doc_id", "similarity") == list(
        enumerate(map(find_best_score, texts))
    )


@pytest.mark.parametrize("threshold", [0.5, 0.85])
def test_selects_best_non_overlapping_spans_within_sentence(spark, threshold):
    templates = [
        Template(
            f"T{seed}",
            generate_random_text(seed, 2 + 2 * seed, "a b c"),
            "a" * (seed % 2),
        )
        for seed in range(1, 6)
    ]
    texts = [
        generate_random_text(seed, 30, "a b c a b c d") for seed in range(100, 160)
    ]

    def find_candidates(words):
        for first, last in combinations(range(len(words)), 2):
            span_bigrams = Counter(pairwise(words[first : last + 1]))
            for template in templates:
                template_bigrams = Counter(pairwise(template.text.split()))
                score = (
                    2
                    * (span_bigrams & template_bigrams).total()
                    / (span_bigrams.total() + template_bigrams.total())
                )
                if score >= threshold and any(
                    template.keyword in ("", *bigram)
                    for bigram in span_bigrams & template_bigrams
                ):
                    yield Match(template.licence, score, 2 * first, 2 * last + 1)

    def select_best_matches(text):
        selected = []
        for span in sorted(
            find_candidates(text.split()),
            key=lambda match: (-match.similarity, match.start - match.end, match),
        ):
            if all(
                span.end <= other.start or other.end <= span.start for other in selected
            ):
                selected.append(span)
        return sorted(selected, key=lambda match: match.start)

    results = (
        scan_licences(documents(spark, enumerate(texts)), templates, threshold)
        .orderBy("doc_id")
        .collect()
    )
    assert [[Match(*match) for match in row.matches] for row in results] == list(
        map(select_best_matches, texts)
    )


def test_detects_no_licence_in_plain_or_edge_case_text(spark):
    rows = build_rows_with_edge_cases(
        [prose(0, 500), "Not all rights of way are reserved.", "Licensed under"]
    )
    for templates in (None, [], [Template("short", "one")]):
        result_df = scan_licences(documents(spark, rows), templates)
        assert collect_sorted_rows(result_df, "licences", "similarity") == [
            ([], None)
        ] * len(rows)
    assert scan_licences(documents(spark, [])).isEmpty()
