"""Test language-model scores against a byte-by-byte PPM reference implementation."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from epimart.llm.ppm import compute_log_probabilities
from epimart.llm.scoring import score_documents
from epimart.llm.tallies import get_most_frequent_keys
from epimart.operators.rows import create_literal_df
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    documents,
    sort_rows,
    lower,
    prose,
    build_rows_with_edge_cases,
    words,
)


def tokenize(text):
    return [word.encode() for word in words(lower(text))] + [b"\xff"]


def iter_token_contexts(text, order):
    data = b"\xfe" * order + b" ".join(tokenize(text))
    for i in range(order, len(data)):
        yield [data[i - depth : i] for depth in range(order, -1, -1)], data[i]


def compute_ppm_score(text, trie, order):
    score = 0.0
    for contexts, byte in iter_token_contexts(text, order):
        excluded = set()
        for context in contexts:
            counts = {
                symbol: count
                for symbol, count in trie[context].items()
                if symbol not in excluded
            }
            if counts:
                score += math.log10(
                    counts.get(byte, len(counts)) / (sum(counts.values()) + len(counts))
                )
            if byte in counts:
                break
            excluded |= set(counts)
        else:
            score -= math.log10(256 - len(excluded))
    return score


@pytest.mark.parametrize(("order", "shared_rows"), [(4, 1 << 19), (2, 40), (0, 0)])
def test_scores_match_reference_implementation_for_any_shared_row_limit(
    spark, order, shared_rows
):
    rows = build_rows_with_edge_cases(
        [prose(seed, 40) for seed in range(9)] + ["THE " + "x" * 300, prose(9, 3000)]
    )
    training_texts = [
        text for doc_id, text in rows if doc_id is not None and doc_id % 3
    ]
    counts = Counter(token for text in training_texts for token in tokenize(text))
    trie = defaultdict(Counter)
    for contexts, byte in (
        pair for text in training_texts for pair in iter_token_contexts(text, order)
    ):
        for context in contexts:
            trie[context][byte] += 1

    def compute_expected_scores(doc_id, text):
        token_counts = [counts[token] for token in tokenize(text)]
        base_score = sum(
            math.log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in token_counts
        )
        return (
            doc_id,
            len(token_counts),
            sum(map(bool, token_counts)),
            counts.total(),
            base_score,
            compute_ppm_score(text, trie, order),
        )

    scores_df = score_documents(
        documents(spark, rows), F.col("doc_id") % 3 > 0, order, shared_rows
    )
    expected = sort_rows(compute_expected_scores(*row) for row in rows)
    assert collect_sorted_rows(scores_df.drop("bits_per_byte")) == [
        pytest.approx(row) for row in expected
    ]


def test_probabilities_sum_to_one_per_context(spark):
    training_counts = {b"aab": 3, b"aac": 1, b"bad": 2, b"bbe": 5}
    ngrams = [
        context + bytes([byte])
        for context in (b"aa", b"ba", b"bb", b"za", b"zz")
        for byte in range(256)
    ]
    rows = [
        (int.from_bytes(ngram, "big"), training_counts.get(ngram, 0), 1)
        for ngram in ngrams
    ]
    scores_df = compute_log_probabilities(
        create_literal_df(spark, rows, "key bigint, count bigint, uses bigint"), 2
    )
    totals_df = scores_df.groupBy(F.shiftright("key", 8)).agg(
        F.sum(F.pow(10, "score")).alias("total")
    )
    assert [
        total for (total,) in collect_sorted_rows(totals_df, "total")
    ] == pytest.approx([1] * 5)


def test_untrained_model_is_uniform_and_empty_input_returns_no_rows(spark):
    untrained_df = score_documents(documents(spark, [(1, "ab")]), F.lit(False), order=1)
    assert collect_sorted_rows(
        untrained_df, "n_known", "base_score", "bits_per_byte"
    ) == [pytest.approx((0, 0, 8))]
    assert score_documents(documents(spark, []), order=1).isEmpty()


def test_most_frequent_keys_respect_limit_with_ties(spark):
    counts_df = spark.range(100).selectExpr("id AS key", "if(id < 5, 50, 1) AS uses")
    assert [
        get_most_frequent_keys(counts_df, limit).count() for limit in (4, 99, 100)
    ] == [0, 5, 100]
