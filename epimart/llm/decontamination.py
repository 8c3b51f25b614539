"""Detect benchmark contamination in training documents using suffix arrays built over the corpus.

Each task splits its documents into shards, builds a suffix array per shard, and binary-searches it
for every benchmark suffix. The search does not shuffle the corpus. Instead, the benchmark is broadcast
in blocks of bounded size, with one pass over the corpus per block.

Tokenization lowercases A-Z and treats all non-alphanumeric ASCII characters as word delimiters.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epimart.llm.batches import (
    LOWER_CASE_UNPUNCTUATED,
    lengths_to_offsets,
    changes,
    iter_chunks,
    encode_texts,
    merge_spans,
    concat_ranges,
    split_words,
)
from epimart.llm.columns import (
    KEY_TYPE,
    document_key,
    pack_columns,
    text_or_empty,
    unpack_columns,
)
from epimart.llm.offsets import with_offsets
from epimart.llm.staging import stage_and_free_shuffle
from epimart.llm.suffix_array import SENTINEL, search_suffixes, sort_suffixes
from epimart.operators.rows import union_all

BLOCK_BYTES = 8 << 20
SHARD_BYTES = 4 << 20

_MATCH_FIELDS = {"start": pa.int32(), "end": pa.int32(), "item_id": pa.string()}
_MATCHES_TYPE = "array<struct<start: int, end: int, item_id: string>>"


class _EncodedTexts(NamedTuple):
    """Texts encoded as token ids. `SENTINEL` terminates each text and replaces out-of-vocabulary words."""

    values: np.ndarray
    bounds: np.ndarray
    vocabulary: pa.Array

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds) - 1

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map flat positions to text indices and word offsets within those texts."""
        text_indices = np.searchsorted(self.bounds, positions, side="right") - 1
        return text_indices, positions - self.bounds[text_indices]


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find document spans matching `window` consecutive words of a benchmark item, or all of a shorter item.

    Returns one row per input row, including duplicates and null ids. Extra columns are ignored. Null
    or empty documents and items never match. Items that share an id count as one, and a null item_id
    is reported as the empty string.

    Returns:
        doc_id; n_words; n_hit, the number of words covered by matches; item_ids as sorted strings; matches,
        each with start, end and item_id; longest_match, the most consecutive words matching a single item.
    """
    return _find_overlaps(documents, benchmark, window, block_bytes).select(
        "key.doc_id",
        "n_words",
        _count_covered_positions(F.col("matches")).alias("n_hit"),
        F.sort_array(F.array_distinct("matches.item_id")).alias("item_ids"),
        "matches",
        "longest_match",
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop the rows in which `find_contamination` finds a match, preserving all input columns."""
    contaminated = _find_overlaps(documents, benchmark, window, BLOCK_BYTES).filter(
        "longest_match > 0"
    )
    contaminated_keys = stage_and_free_shuffle(contaminated.select("key").distinct())
    return unpack_columns(
        pack_columns(documents, document_key()).join(
            contaminated_keys, "key", "left_anti"
        )
    )


def find_longest_matches(
    documents: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Find one occurrence of the longest exact match for each item that shares any word with the corpus.

    Returns:
        item_id, length, item_start, doc_id and doc_start.
    """
    texts = documents.select(
        F.col("doc_id").cast("bigint"), text_or_empty().alias("text")
    )
    schema = "item_id string, length bigint, item_start bigint, doc_id bigint, doc_start bigint"
    shard_matches = union_all(
        texts.mapInArrow(partial(_longest_per_item, block=block), schema)
        for block in _blocks(benchmark, block_bytes)
    )
    longest_match = F.max(F.struct(*shard_matches.columns[1:])).alias("best")
    return (
        shard_matches.groupBy("item_id").agg(longest_match).select("item_id", "best.*")
    )


def _find_overlaps(
    documents: DataFrame, benchmark: DataFrame, window: int, block_bytes: int
) -> DataFrame:
    if window < 1:
        raise ValueError(f"A window needs at least one word, not {window}")
    texts = documents.select(document_key(), text_or_empty().alias("text"))
    schema = (
        f"key {KEY_TYPE}, n_words bigint, matches {_MATCHES_TYPE}, longest_match bigint"
    )
    overlaps, *remaining_overlaps = (
        texts.mapInArrow(
            partial(_matches_per_document, block=block, window=window), schema
        )
        for block in _blocks(benchmark, block_bytes)
    )
    if remaining_overlaps:
        hits = union_all(remaining_overlaps).filter("longest_match > 0").groupBy("key")
        extra_hits = hits.agg(
            F.flatten(F.collect_set("matches")).alias("more"),
            F.max("longest_match").alias("longer"),
        )
        overlaps = overlaps.join(
            stage_and_free_shuffle(extra_hits), "key", "left"
        ).withColumns(
            {
                "matches": F.concat("matches", F.coalesce("more", F.array())),
                "longest_match": F.greatest("longest_match", "longer"),
            }
        )
    return overlaps.withColumn("matches", F.sort_array("matches"))


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[Broadcast]:
    """Deduplicate benchmark items and broadcast them in blocks that exceed `block_bytes` by at most one item."""
    items = benchmark.select(
        text_or_empty("item_id").alias("item_id"), text_or_empty().alias("text")
    ).distinct()
    size = F.octet_length("text") + F.octet_length("item_id")
    single_group = items.withColumn("group", F.lit(0))
    staged = stage_and_free_shuffle(
        with_offsets(
            single_group, "offset", size, "group", items.columns, share=F.lit(1)
        )
    )
    for block in range(
        (staged.agg(F.max("offset")).first()[0] or 0) // block_bytes + 1
    ):
        block_items = (
            staged.filter(f"offset DIV {block_bytes} = {block}")
            .select(*items.columns)
            .toArrow()
        )
        yield benchmark.sparkSession.sparkContext.broadcast(block_items)


def _count_covered_positions(matches: Column) -> Column:
    """Count the distinct positions covered by the spans, which must be sorted by start."""

    def make_state(word_count: Column, max_end: Column) -> Column:
        return F.struct(
            word_count.cast("bigint").alias("words"), max_end.alias("reach")
        )

    def add_span(acc: Column, span: Column) -> Column:
        max_end = F.greatest(acc.reach, span.end)
        return make_state(
            acc.words + max_end - F.greatest(acc.reach, span.start), max_end
        )

    return F.aggregate(matches, make_state(F.lit(0), F.lit(0)), add_span).words


def _matches_per_document(
    batches: Iterable[pa.RecordBatch], block: Broadcast, window: int
) -> Iterator[pa.RecordBatch]:
    items = _encode_tokens(block.value["text"])
    item_ids = block.value["item_id"].to_pylist()
    window_sizes = np.minimum(items.counts, window)
    for chunk in iter_chunks(batches, SHARD_BYTES):
        shard = _encode_tokens(chunk["text"], items.vocabulary)
        suffix_array = sort_suffixes(shard.values)
        match_lengths = np.zeros(len(suffix_array), np.int64)
        window_hits = [np.empty((0, 3), np.int64)]
        for hits in search_suffixes(shard.values, suffix_array, items.values):
            item_idx, _ = items.locate(hits.starts)
            suffix_ranges = np.stack([item_idx, hits.low, hits.high - hits.low], axis=1)
            window_hits.append(suffix_ranges[window_sizes[item_idx] == hits.length])
            low, sizes = np.unique(
                suffix_ranges[window_sizes[item_idx] <= hits.length, 1:], axis=0
            ).T
            match_lengths[suffix_array[concat_ranges(low, sizes)]] = hits.length

        matches = [[] for _ in range(len(chunk))]
        unique_hits = np.unique(np.concatenate(window_hits), axis=0)
        for item_hits in np.split(
            unique_hits, np.flatnonzero(changes(unique_hits[:, 0]))
        )[1:]:
            item_idx = item_hits[0, 0]
            positions = suffix_array[concat_ranges(item_hits[:, 1], item_hits[:, 2])]
            starts, ends = merge_spans(positions, positions + window_sizes[item_idx])
            for doc_idx, start, length in zip(*shard.locate(starts), ends - starts):
                matches[doc_idx].append((start, start + length, item_ids[item_idx]))
        yield pa.record_batch(
            {
                "key": chunk["key"],
                "n_words": shard.counts,
                "matches": pa.array(matches, pa.list_(pa.struct(_MATCH_FIELDS))),
                "longest_match": np.maximum.reduceat(match_lengths, shard.bounds[:-1]),
            }
        )


def _longest_per_item(
    batches: Iterable[pa.RecordBatch], block: Broadcast
) -> Iterator[pa.RecordBatch]:
    items = _encode_tokens(block.value["text"])
    item_ids = block.value["item_id"].combine_chunks()
    for chunk in iter_chunks(batches, SHARD_BYTES):
        shard = _encode_tokens(chunk["text"], items.vocabulary)
        suffix_array = sort_suffixes(shard.values)
        lengths, item_starts, positions = np.zeros((3, len(item_ids)), np.int64)
        for hits in search_suffixes(shard.values, suffix_array, items.values):
            item_idx, starts = items.locate(hits.starts)
            first = changes(item_idx)
            lengths[item_idx] = hits.length
            item_starts[item_idx[first]], positions[item_idx[first]] = (
                starts[first],
                suffix_array[hits.low[first]],
            )
        matched = np.flatnonzero(lengths)
        doc_idx, doc_starts = shard.locate(positions[matched])
        yield pa.record_batch(
            {
                "item_id": item_ids.take(matched),
                "length": lengths[matched],
                "item_start": item_starts[matched],
                "doc_id": chunk["doc_id"].take(doc_idx),
                "doc_start": doc_starts,
            }
        )


def _encode_tokens(
    texts: pa.Array, vocabulary: pa.Array | None = None
) -> _EncodedTexts:
    words = split_words(encode_texts(texts), LOWER_CASE_UNPUNCTUATED)
    vocabulary = words.array().unique() if vocabulary is None else vocabulary
    ids = pc.index_in(words.array(), vocabulary).fill_null(SENTINEL - 1).to_numpy() + 1
    return _EncodedTexts(
        np.insert(ids, words.bounds[1:], SENTINEL),
        lengths_to_offsets(words.counts + 1),
        vocabulary,
    )
