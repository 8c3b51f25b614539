"""Tests for data mixing: per-source targets, shard quota allocation and the resulting mixture."""

from collections import Counter

import numpy as np
import pytest

from epimart.llm import mixing
from epimart.llm.mixing import MixtureConfig
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import documents, build_rows_with_edge_cases, words

WEIGHTS = {"big": 1, "small": 3, "middle": 2, None: 1, "silent": 2}
RECIPE = MixtureConfig(block_words=20, min_shards=7)


@pytest.fixture(scope="module")
def corpus(spark):
    sources = ["big"] * 14 + ["middle"] * 4 + ["small", "unweighted"]
    rows = [(100 + i, "w " * (1 + i % 13), "en", sources[i % 20]) for i in range(1200)]
    edge_case_rows = [
        (*row, None, None)
        for row in build_rows_with_edge_cases(["a few words"] * 200 + ["long " * 700])
    ]
    return documents(spark, [*rows, *edge_case_rows, (-1, None, "en", "silent")])


@pytest.fixture(scope="module")
def mixture(corpus):
    return mixing.plan_mixture(mixing.measure(corpus), WEIGHTS, RECIPE)


def test_redistributes_excess_until_no_source_exceeds_its_cap():
    assert mixing.compute_capped_targets(
        [10, 90, 900, 0], [3, 1, 2, 3], MixtureConfig()
    ) == [30, 270, 700, 0]
    assert mixing.compute_capped_targets(
        [50, 50], [1, 3], MixtureConfig(share=0.5)
    ) == [12.5, 37.5]
    assert mixing.compute_capped_targets([1, 2], [1, 0], MixtureConfig(share=10)) == [
        3,
        0,
    ]


def test_shard_quotas_assign_each_block_once_and_balance_shards():
    quotas = np.array([1000, 0, 37, 1, 300])
    offsets, counts = np.array(
        [mixing.compute_shard_quotas(quotas, 11, shard, 0) for shard in range(11)]
    ).swapaxes(0, 1)
    assert (counts.sum(axis=0) == quotas).all() and (
        offsets == counts.cumsum(axis=0) - counts
    ).all()
    assert np.ptp(counts.sum(axis=1)) <= 1


def test_shard_quotas_have_hypergeometric_mean_and_variance():
    samples = [
        mixing.compute_shard_quotas(np.array([40, 60]), 4, 2, seed)[1][0]
        for seed in range(3000)
    ]
    assert np.mean(samples) == pytest.approx(10, abs=0.15)
    assert np.var(samples) == pytest.approx(25 * 0.4 * 0.6 * 75 / 99, rel=0.1)


def test_each_source_is_within_half_a_document_of_target(corpus, mixture):
    summary_pdf = mixing.summarize_sampling(mixture).toPandas()
    assert len(summary_pdf) == corpus.count() and summary_pdf.copies.max() == 3
    for _, source_pdf in summary_pdf.groupby("source", dropna=False):
        assert (
            abs(source_pdf.taken.sum() - source_pdf.target.iloc[0])
            <= source_pdf["size"].max() / 2
        )
        assert source_pdf.copies[source_pdf["size"] > 0].nunique() <= 2
    assert summary_pdf.groupby(
        "source", dropna=False
    ).target.first().sum() == pytest.approx(summary_pdf["size"].sum())


def test_materializes_planned_copies_in_mixed_shards_with_contiguous_positions(
    corpus, mixture
):
    mixed_rows = mixing.materialize_mixture(corpus, mixture).collect()
    planned_copies = Counter()
    for doc_id, copies in collect_sorted_rows(
        mixing.summarize_sampling(mixture), "doc_id", "copies"
    ):
        planned_copies[doc_id] += copies
    assert Counter(row.doc_id for row in mixed_rows) == planned_copies and {
        row.key for row in mixed_rows
    } == {"theirs"}
    for shard in range(7):
        shard_rows = [row for row in mixed_rows if row.shard == shard]
        assert [row.position for row in shard_rows] == list(range(len(shard_rows)))
        assert {row.source for row in shard_rows} >= {"big", "middle", "small"}


def test_truncating_last_copy_meets_source_target_to_nearest_word(corpus):
    mixture = mixing.plan_mixture(
        mixing.measure(corpus), WEIGHTS, RECIPE._replace(whole_documents=False)
    )
    planned_words = Counter()
    actual_words = Counter()
    targets = {}
    for row in mixing.summarize_sampling(mixture).collect():
        assert row.taken <= 3 * row.size
        planned_words[row.source] += row.taken
        targets[row.source] = row.target
    for source, text in collect_sorted_rows(
        mixing.materialize_mixture(corpus, mixture), "source", "text"
    ):
        actual_words[source] += len(words(text))
    assert actual_words == planned_words and dict(planned_words) == pytest.approx(
        targets, abs=0.5
    )
    assert set(
        collect_sorted_rows(
            mixture.drawn.where("taken < size").groupBy("source").count(), "count"
        )
    ) == {(1,)}


def test_truncating_very_long_document_preserves_whitespace(spark):
    corpus = documents(spark, [(1, " ü\n\tb" * 200_000)])
    mixture = mixing.plan_mixture(
        mixing.measure(corpus),
        {"web": 1},
        MixtureConfig(share=0.5, whole_documents=False),
    )
    assert collect_sorted_rows(mixing.materialize_mixture(corpus, mixture), "text") == [
        (" ü\n\tb" * 100_000,)
    ]


def test_mixture_depends_on_seed_but_not_row_order(corpus, mixture):
    measured = mixing.measure(corpus.repartition(3))
    columns = ("shard", "position", "key.doc_id", "epoch")
    same_seed_plan, other_seed_plan = (
        mixing.plan_mixture(measured, WEIGHTS, RECIPE._replace(seed=seed))
        for seed in (0, 1)
    )
    assert (
        collect_sorted_rows(same_seed_plan.drawn, *columns)
        == collect_sorted_rows(mixture.drawn, *columns)
        != collect_sorted_rows(other_seed_plan.drawn, *columns)
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_corpus_without_words_produces_empty_mixture(spark, rows):
    mixture = mixing.plan_mixture(mixing.measure(documents(spark, rows)), {"web": 1})
    assert collect_sorted_rows(
        mixing.summarize_sampling(mixture), "target", "taken"
    ) == [(0.0, 0)] * len(rows)
