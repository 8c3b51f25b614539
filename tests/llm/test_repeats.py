"""Test repeated-passage removal against brute-force n-gram counting."""

from collections import Counter

import numpy as np
import pytest

from epimart.llm import repeats
from epimart.llm.repeats import remove_repeats
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    generate_random_text,
    documents,
    sort_rows,
    prose,
    build_rows_with_edge_cases,
    words,
)


def brute_force_remove_repeats(rows, window):
    def extract_ngrams(text):
        tokens = words(text)
        return [tuple(tokens[i : i + window]) for i in range(len(tokens) - window + 1)]

    counts = Counter(ngram for _, text in rows for ngram in extract_ngrams(text))
    for doc_id, text in rows:
        starts = [
            i for i, ngram in enumerate(extract_ngrams(text)) if counts[ngram] > 1
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(window)
        }
        yield doc_id, len(words(text)), len(removed_positions), [
            word for i, word in enumerate(words(text)) if i not in removed_positions
        ]


def run_repeat_removal(spark, rows, window):
    result = remove_repeats(documents(spark, rows), window).collect()
    return sort_rows(
        (row.doc_id, row.n_words, row.n_removed, words(row.text)) for row in result
    )


@pytest.mark.parametrize("window", [1, 7])
def test_matches_brute_force_on_graph_with_branches_and_cycles(spark, window):
    rows = build_rows_with_edge_cases(
        [generate_random_text(seed, 5 * seed) for seed in range(25)]
    )
    assert run_repeat_removal(spark, rows, window) == sort_rows(
        brute_force_remove_repeats(rows, window)
    )


def test_handles_repeats_at_length_threshold_at_boundaries_and_within_document(spark):
    min_length_passage = prose(1, 35)
    short_passage = prose(2, 34)
    long_passage = prose(3, 400)
    texts = [
        prose(4, 80),
        f"{min_length_passage} {prose(5, 20)} x {short_passage} x",
        f"y {short_passage} y {prose(6, 20)} {min_length_passage}",
        min_length_passage.upper(),
        long_passage,
        long_passage.replace(" ", "\n "),
        " ".join(words(long_passage)[100:200])
        + " edited "
        + " ".join(words(long_passage)[201:230]),
        "once " * 35,
        "twice " * 36,
        "round and round " * 500,
        f"{prose(7, 200_000)} {prose(8, 50)} between {prose(8, 50)}",
    ]
    rows = build_rows_with_edge_cases(texts)
    assert run_repeat_removal(spark, rows, 35) == sort_rows(
        brute_force_remove_repeats(rows, 35)
    )


def test_hash_collisions_do_not_remove_text(spark, monkeypatch):
    # With base 1, a window's hash is the sum of its word hashes, so permutations collide.
    monkeypatch.setattr(repeats, "_HASH_BASE", np.uint64(1))
    rows = [(1, "a b a b"), (2, "b a b a")]
    assert run_repeat_removal(spark, rows, 4) == sort_rows(
        brute_force_remove_repeats(rows, 4)
    )


def test_preserves_remaining_whitespace_and_reports_removed_spans(spark):
    rows = [(1, "Title\n\na b c\nend."), (2, "a b c")]
    result_df = remove_repeats(documents(spark, rows), 3)
    assert collect_sorted_rows(result_df, "doc_id", "text", "spans") == [
        (1, "Title\n\nend.", [(1, 4)]),
        (2, "", [(0, 3)]),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).isEmpty()
