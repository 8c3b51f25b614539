"""Test quality metrics against a pure-Python reference, and filtering of clean and low-quality texts."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from epimart.llm import quality
from tests.comparing import get_physical_plan, collect_sorted_rows
from tests.llm.corpora import (
    generate_random_text,
    documents,
    sort_rows,
    prose,
    build_rows_with_edge_cases,
    words,
)

# Synthetic texts, deliberately corrupted for these tests.
LOW_QUALITY_TEXTS = [
    prose(1, 200).upper(),
    prose(2, 200).replace(" ", "### "),
    " ".join(word for word in words(prose(3, 400)) if len(word) > 4),
    " ".join(map(str, range(1000, 1200))),
    "spam " * 20000,
]


@pytest.fixture(scope="module")
def references(spark):
    rows = [
        (seed, prose(seed, 300, lang), lang)
        for seed in range(30)
        for lang in ("en", "xx")
    ]
    return quality.build_language_references(
        documents(
            spark, [*rows, *enumerate(LOW_QUALITY_TEXTS), (0, prose(0, 99), "rare")]
        )
    )


def compute_expected_metrics(doc_id, text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, base_failed = sum(map((text or "").count, "#*$%&|<>")), len(
        tokens
    ) < 50 or 2 * n_repeated > len(tokens)
    return (
        doc_id,
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        base_failed,
    )


def test_metrics_match_reference_implementation(spark, references):
    half_repeated = (
        f"{prose(1, 25)} {' '.join(f'w{n}' for n in range(50))} {prose(1, 25)}"
    )
    texts = [generate_random_text(seed, 3 * seed, "a b c d E") for seed in range(30)]
    texts += [
        prose(2, 49),
        prose(2, 50),
        half_repeated,
        half_repeated.replace("w0 ", ""),
        "a a a",
        "a a a a",
    ]
    rows = build_rows_with_edge_cases(
        [*texts, "x\n\n \n \nx\nx \nx\r\n<#>", prose(3, 100_000)]
    )
    assessed_df = quality.assess_quality(documents(spark, rows), references)
    assert collect_sorted_rows(
        assessed_df, "doc_id", *quality.METRIC_COLUMNS, "base_failed"
    ) == sort_rows(compute_expected_metrics(*row) for row in rows)
    assert assessed_df.filter("kept IS NULL OR kept AND base_failed").isEmpty()


def test_references_are_robust_to_spam(references):
    assert [
        (lang, common_words[:2])
        for lang, common_words in collect_sorted_rows(
            references, "lang", "common_words"
        )
    ] == [
        ("en", ["the", "of"]),
        ("xx", ["ka", "lo"]),
    ]


@pytest.mark.parametrize("broadcast_bytes", ["10m", "-1"])
def test_references_deduplicate_frequent_texts_and_exclude_keyword_lists(
    spark, configure, broadcast_bytes
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    rows = [(seed, prose(seed, 300)) for seed in range(30)]
    spam_rows = [
        (i, text)
        for i in range(100)
        for text in (prose(0, 300, "xx"), prose(i, 300).replace(" ", " | "))
    ]
    baseline_rows = [*rows, spam_rows[0]]
    expected_df, actual_df = (
        quality.build_language_references(documents(spark, corpus))
        for corpus in (baseline_rows, rows + spam_rows)
    )
    assert actual_df.collect() == expected_df.collect() != []


def test_references_deduplicate_any_number_of_frequent_texts(spark):
    prefix = " ".join(list(dict.fromkeys(words(prose(0, 100))))[:30])

    def collect_reference_word_counts(copies):
        text = F.concat_ws(" ", F.lit(prefix), F.expr(f"id DIV {copies}"))
        corpus_df = spark.range(10_100 * copies).select(
            text.alias("text"), F.lit("en").alias("lang")
        )
        return collect_sorted_rows(
            quality.build_language_references(corpus_df, min_words=1), "lang", "words"
        )

    assert collect_reference_word_counts(copies=1) == [("en", 10_100 * 31)]
    assert collect_reference_word_counts(copies=10) == [("en", 10_100 * 31)]


def test_fully_duplicated_corpus_has_same_references_as_distinct_texts(spark):
    rows = [
        (seed, prose(seed, 300, lang), lang)
        for seed in range(8)
        for lang in ("en", "xx")
    ]
    mislabelled = (9, prose(0, 300), "xx")
    duplicated_rows = [row for row in rows for _ in range(10 + row[0] % 3)] + [
        mislabelled
    ] * 3
    expected_df, actual_df = (
        quality.build_language_references(documents(spark, corpus))
        for corpus in ([*rows, mislabelled], duplicated_rows)
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df) != []
    assert quality.drop_low_quality(
        documents(spark, enumerate(LOW_QUALITY_TEXTS)), actual_df
    ).isEmpty()


def test_drops_low_quality_and_keeps_clean_texts_of_any_length_or_label(
    spark, references
):
    clean_rows = [
        (seed, prose(100 + seed, 50 + seed**2 // 9), "en") for seed in range(150)
    ]
    clean_rows += [
        (200, prose(7, 300, "xx"), lang) for lang in ("xx", "en", "rare", None)
    ]
    low_quality_rows = [(-1, text, "en") for text in LOW_QUALITY_TEXTS] + [
        (-1, LOW_QUALITY_TEXTS[0], None)
    ]
    filtered_df = quality.drop_low_quality(
        documents(spark, clean_rows + low_quality_rows), references
    )
    assert collect_sorted_rows(filtered_df) == collect_sorted_rows(
        documents(spark, clean_rows)
    )
    assert "Python" not in get_physical_plan(
        filtered_df
    ) and "Arrow" not in get_physical_plan(filtered_df)


def test_word_check_applies_to_texts_with_null_language(spark, references):
    rows = [
        (1, LOW_QUALITY_TEXTS[2], None),
        (2, prose(7, 300), None),
        (3, prose(7, 300, "xx"), None),
    ]
    assessed_df = quality.assess_quality(documents(spark, rows), references)
    assert collect_sorted_rows(assessed_df, "doc_id", "kept") == [
        (1, False),
        (2, True),
        (3, True),
    ]


def test_language_without_reference_skips_word_check_only_when_labelled(
    spark, references
):
    foreign_text = " ".join(word + "q" for word in words(prose(7, 300, "xx")))
    assessed_df = quality.assess_quality(
        documents(spark, [(1, foreign_text, "rare"), (2, foreign_text, None)]),
        references,
    )
    assert collect_sorted_rows(assessed_df, "doc_id", "kept") == [(1, True), (2, False)]


def test_keeps_mislabelled_text_regardless_of_language_frequency(spark):
    def generate_dialect_text(seed, letter):
        return " ".join(
            word + letter if len(word) == 2 else word
            for word in words(prose(seed, 300, "xx"))
        )

    letters = "abcdefghijkl"
    rows = [
        (seed, generate_dialect_text(seed, letter), letter)
        for rank, letter in enumerate(letters)
        for seed in range(20 - rank)
    ]
    references = quality.build_language_references(documents(spark, rows))
    clean_rows = [
        (1, generate_dialect_text(99, letter), lang)
        for letter in letters
        for lang in ("a", None)
    ]
    filtered_df = quality.drop_low_quality(
        documents(spark, clean_rows + [(-1, text, "a") for text in LOW_QUALITY_TEXTS]),
        references,
    )
    assert collect_sorted_rows(filtered_df) == collect_sorted_rows(
        documents(spark, clean_rows)
    )


def test_only_base_rules_apply_without_references(spark):
    empty_references = quality.build_language_references(documents(spark, []))
    assessed_df = quality.assess_quality(
        documents(spark, [(1, LOW_QUALITY_TEXTS[0]), (2, "short")]), empty_references
    )
    assert collect_sorted_rows(assessed_df, "doc_id", "kept", "word_distance") == [
        (1, True, None),
        (2, False, None),
    ]
    assert quality.assess_quality(documents(spark, []), empty_references).isEmpty()


def test_jensen_shannon_distance_matches_known_values(spark):
    pairs = [([1, 3], [2, 6]), ([5, 0], [0, 1]), ([1, 0], [1, 1])]
    distances_df = spark.range(1).select(
        *(quality.jensen_shannon_distance(F.lit(p), F.lit(q)) for p, q in pairs)
    )
    assert tuple(distances_df.first()) == pytest.approx(
        (0, 1, math.sqrt(1.5 - 0.75 * math.log2(3)))
    )
