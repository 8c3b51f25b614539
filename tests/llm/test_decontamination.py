"""Tests for benchmark decontamination against a brute-force comparison of all token positions."""

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from epimart.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    find_longest_matches,
)
from epimart.llm.suffix_array import SENTINEL, sort_suffixes
from epimart.operators.rows import create_literal_df
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    generate_random_text,
    documents,
    sort_rows,
    lower,
    prose,
    with_clashing_columns,
    build_rows_with_edge_cases,
)

BENCHMARK_ITEMS = [
    (seed, generate_random_text(-seed, 3 + 2 * seed)) for seed in range(1, 12)
]
BENCHMARK_ITEMS += [
    (20, None),
    (21, "?!"),
    (22, "One"),
    (22, "lead-and"),
    BENCHMARK_ITEMS[3],
    (None, "trail"),
    (23, "z " * 9),
]
ROWS = build_rows_with_edge_cases(
    [generate_random_text(100 + seed, 3 * seed) for seed in range(20)]
    + ["z, " * 40, "z z z", "z z z"]
)


def benchmark(spark, items):
    return with_clashing_columns(
        create_literal_df(spark, items, "item_id bigint, text string")
    )


def tokenize(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def find_shared_runs(text, item):
    """Yield (end offset in `text`, length) of the common token run ending at each matching position pair."""
    lengths = {}
    for i, token in enumerate(tokenize(text)):
        lengths = {
            j: lengths.get(j - 1, 0) + 1
            for j, item_token in enumerate(tokenize(item))
            if item_token == token
        }
        yield from ((i + 1, length) for length in lengths.values())


def brute_force_contamination(doc_id, text, window):
    runs = [
        ("" if item_id is None else str(item_id), range(end - length, end))
        for item_id, item in BENCHMARK_ITEMS
        for end, length in find_shared_runs(text, item)
        if length >= min(window, len(tokenize(item)))
    ]
    matched_positions = {i for _, run in runs for i in run}
    longest = max((len(run) for _, run in runs), default=0)
    return (
        doc_id,
        len(tokenize(text)),
        len(matched_positions),
        sorted({item for item, _ in runs}),
        longest,
    )


@settings(database=None, deadline=None)
@given(st.lists(st.integers(0, 2), max_size=60))
def test_suffixes_are_sorted_up_to_sentinel(values):
    values.append(SENTINEL)
    suffix_array = sort_suffixes(np.array(values)).tolist()
    suffixes = [values[start : values.index(SENTINEL, start)] for start in suffix_array]
    assert sorted(suffix_array) == list(range(len(values))) and suffixes == sorted(
        suffixes
    )


@pytest.mark.parametrize("block_bytes", [1 << 20, 150])
def test_contamination_matches_brute_force_across_block_sizes(spark, block_bytes):
    result_df = find_contamination(
        documents(spark, ROWS), benchmark(spark, BENCHMARK_ITEMS), 6, block_bytes
    )
    assert collect_sorted_rows(result_df.drop("matches")) == sort_rows(
        brute_force_contamination(*row, 6) for row in ROWS
    )


def test_finds_longest_match_and_offsets_for_each_item(spark):
    texts = dict(ROWS[:20])
    items = dict(BENCHMARK_ITEMS[:11])
    matches = find_longest_matches(
        documents(spark, texts.items()), benchmark(spark, items.items())
    ).collect()
    assert len(matches) == len(items)
    for item_id, length, item_start, doc_id, doc_start in matches:
        item = items[int(item_id)]
        assert length == max(
            size for text in texts.values() for _, size in find_shared_runs(text, item)
        )
        assert (
            tokenize(item)[item_start:][:length]
            == tokenize(texts[doc_id])[doc_start:][:length]
        )


def test_drops_long_document_ending_in_ten_word_overlap_but_keeps_nine_word_overlap(
    spark,
):
    item = prose(0, 30).split()
    clean = [(1, " ".join(item[5:14])), (None, None), (2, "shares an id")]
    contaminated = [
        (2, f"{prose(1, 700_000)} {'-'.join(item[5:15]).upper()}"),
        (None, " ".join(item)),
    ]
    result_df = drop_contaminated(
        documents(spark, clean + contaminated), benchmark(spark, [(1, " ".join(item))])
    )
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        documents(spark, clean)
    )


def test_empty_tables(spark):
    assert find_contamination(
        documents(spark, []), benchmark(spark, BENCHMARK_ITEMS)
    ).isEmpty()
    result_df = find_contamination(documents(spark, [(1, "a b")]), benchmark(spark, []))
    assert collect_sorted_rows(result_df) == [(1, 2, 0, [], [], 0)]
