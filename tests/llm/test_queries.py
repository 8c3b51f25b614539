"""Test the standalone queries against their SQL definitions, and the pipeline end to end."""

import zlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from epimart.definitions import render_definition
from epimart.llm import queries
from epimart.llm.__main__ import main
from tests.comparing import assert_frames_match, connect_duckdb, collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose

TABLES = ("documents", "benchmark", "pages")

DEFINITIONS = {
    "unigram_scores": queries.language_model_scores,
    "repeated_passages": queries.repeated_passages,
    "quality_measures": queries.document_quality,
    "benchmark_overlap": queries.benchmark_overlap,
    "archived_pages": queries.archived_pages,
}


@pytest.fixture(scope="module")
def text_dir(data_root, tmp_path_factory):
    """Write the smallest sample tables, adding edge-case texts and duplicates of the first text under new IDs."""
    output_dir = tmp_path_factory.mktemp("texts")
    for name in TABLES:
        table = pq.read_table(data_root / "sf0.001" / f"{name}.parquet")
        key_column, text_column = table.column_names[0], (
            "html" if name == "pages" else "text"
        )
        texts = [*EDGE_CASE_TEXTS, *[table[text_column][0].as_py()] * 2]
        edge_cases = pa.Table.from_pylist(
            [{key_column: 9000 + i, text_column: text} for i, text in enumerate(texts)],
            table.schema,
        )
        pq.write_table(
            pa.concat_tables([table, edge_cases]), output_dir / f"{name}.parquet"
        )
    return output_dir


@pytest.mark.parametrize("name", DEFINITIONS)
def test_query_matches_sql_definition(spark, text_dir, name):
    with connect_duckdb(text_dir) as connection:
        connection.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
        )
        expected = connection.sql(render_definition(name))
        assert_frames_match(
            DEFINITIONS[name](spark, str(text_dir)).select(*expected.columns), expected
        )


def test_quality_rules_agree_with_labels(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    labelled_df = queries.document_quality(spark, data_dir).join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )
    misclassified = labelled_df.filter(
        "NOT base_failed AND kept != (quality = 1)"
    ).collect()
    # The tolerance for sampling noise admits some short low-quality texts so that no clean text is dropped.
    assert (
        all(row.kept and row.n_words < 150 for row in misclassified)
        and len(misclassified) < labelled_df.count() / 100
    )


def test_shards_include_sizes_and_checksums(spark, text_dir):
    rows = pq.read_table(text_dir / "documents.parquet").to_pylist()
    encoded_texts = sorted(
        (row["doc_id"], (row["text"] or "").encode()) for row in rows
    )
    shards_df = queries.document_shards(spark, str(text_dir))
    expected = [
        (doc_id, len(data) + 16, zlib.crc32(data)) for doc_id, data in encoded_texts
    ]
    assert collect_sorted_rows(shards_df, "doc_id", "size", "text_crc32") == expected
    assert shards_df.filter("grown_shard NOT IN (shard, 40)").isEmpty()


@pytest.mark.parametrize(
    ("query", "table"),
    [
        ("page_texts", "pages"),
        ("document_licences", "documents"),
        ("near_duplicates", "documents"),
    ],
)
def test_cli_writes_one_row_per_input_row(spark, text_dir, tmp_path, query, table):
    main([query, str(text_dir), str(tmp_path / "result")])
    input_df = queries.read_table(spark, str(text_dir), table)
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "result")), input_df.columns[0]
    ) == collect_sorted_rows(input_df, input_df.columns[0])


def test_source_weights_cycle_in_code_point_order_with_nulls_last(spark, tmp_path):
    sources = ["B", "a", "\uffff", "\U00010000", None]
    input_df = documents(
        spark, [(i, "w " * 9, "en", source) for i, source in enumerate(sources)]
    )
    input_df.write.parquet(str(tmp_path / "documents.parquet"))
    mixture_df = queries.source_mixture(spark, str(tmp_path))
    assert collect_sorted_rows(mixture_df, "doc_id", "target") == list(
        enumerate([5.0, 10.0, 15.0, 5.0, 10.0])
    )


@pytest.mark.parametrize("size", [40, 0])
def test_pipeline_applies_every_stage(spark, tmp_path, size):
    benchmark_text = prose(500, 20)
    clean_rows = [(i, prose(i, 200), "en", "ab"[i % 2]) for i in range(size)]
    # Deliberately bad inputs: a low-quality text, a near-duplicate and a benchmark-contaminated text.
    bad_texts = [
        prose(100, 200).upper(),
        prose(1, 200).replace(" ", "  "),
        f"{prose(101, 200)} {benchmark_text}",
        *EDGE_CASE_TEXTS,
    ]
    bad_rows = [(100 + i, text, "en", "a") for i, text in enumerate(bad_texts[:size])]
    input_df = documents(spark, clean_rows + clean_rows[:2] + bad_rows)
    input_df.write.parquet(str(tmp_path / "documents.parquet"))
    pq.write_table(
        pa.table({"item_id": [1], "text": [benchmark_text]}),
        tmp_path / "benchmark.parquet",
    )

    result = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {(row.doc_id, row.text, row.lang, row.source) for row in result} <= set(
        clean_rows
    )
    assert Counter(row.source for row in result) == Counter(
        a=round(size / 3), b=round(2 * size / 3)
    )
    assert len({(row.shard, row.slot) for row in result}) == size
    assert all(row.key == row.kept == row.size == "theirs" for row in result)
