"""Remove repeated passages using a compacted word-level de Bruijn graph.

Every window of k words is an edge from its first k - 1 words to its last k - 1. The steps are:

1. Prefilter. Identical windows have the same minimiser, their short n-gram with the smallest hash. A
   window with a unique minimiser cannot repeat, and adjacent windows usually share one. So about
   one row per dozen words is enough to find the candidate *passages* containing all repeated edges.
2. Build. Count the edges of the distinct passages. Keep those that occur more than once, and flag
   whether paths merge at their start or fork at their end.
3. Compact. Join the edges back to their occurrences and merge those between branches into one path.
   The start or end of a text counts as a branch, so every text traverses a path fully or not at all,
   and one join is enough regardless of path length.
4. Verify. Read each walk from its source offsets and keep it only if the same words occur in
   another walk. An edge hash collision therefore never removes a word.

To handle skew, frequent minimisers, passages, edges and paths are counted before the shuffle and then
joined to a materialised table with one row per key, which lets Spark split hot keys across tasks.
"""

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epimart.llm.batches import (
    TokenizedTexts,
    changes,
    iter_chunks,
    encode_texts,
    merge_spans,
    segment_ids,
    concat_ranges,
    split_words,
)
from epimart.llm.columns import KEY_TYPE, SPANS_TYPE, document_key, text_or_empty
from epimart.llm.staging import stage_and_free_shuffle
from epimart.runtime.files import TemporaryFolder
from epimart.runtime.scratch import create_scratch_folder

Batches = Iterable[pa.RecordBatch]

# An odd multiplier with well-mixed bits: 2^64 divided by the golden ratio.
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)

# Sentinel for the missing adjacent edge at the start or end of a passage.
_NO_EDGE = np.iinfo(np.int64).min

_ARROW_SPANS = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))


def remove_repeats(documents: DataFrame, window: int = 35) -> DataFrame:
    """Remove every word covered by a sequence of `window` words that also occurs at another position.

    All occurrences are removed, including the first and those within a single document. The
    remaining words keep their trailing whitespace.

    Each input row produces one output row regardless of its id, and other columns are ignored. Duplicate
    rows count as repeats. Null text is treated as empty, and text shorter than a window is unchanged.

    Returns:
        doc_id, n_words before removal, n_removed, the removed spans and the remaining text.
    """
    if window < 1:
        raise ValueError(f"A window needs at least one word, not {window}")
    texts = documents.select(document_key(), text_or_empty().alias("text"))
    with create_scratch_folder(documents.sparkSession) as scratch:
        occurrences = stage_and_free_shuffle(
            _find_candidate_passages(texts, window, scratch), scratch
        )
        deduplicated = occurrences.groupBy("digest", "text").agg(
            F.count("*").alias("copies")
        )
        # Sort first so that passage ids are deterministic across task retries.
        with_ids = deduplicated.sortWithinPartitions("digest").withColumn(
            "passage", F.monotonically_increasing_id()
        )
        passages = stage_and_free_shuffle(with_ids, scratch)
        walks = _compact_paths(passages, window, scratch)
        verified = stage_and_free_shuffle(
            _verify_repeats(walks, passages, scratch), scratch
        )
        absolute_spans = F.transform(
            "spans",
            lambda span: _span(span.start + F.col("start"), span.end + F.col("start")),
        )
        by_document = occurrences.join(verified, "digest").groupBy("key")
        spans = stage_and_free_shuffle(
            by_document.agg(F.flatten(F.collect_set(absolute_spans)).alias("spans"))
        )
    schema = f"doc_id bigint, n_words bigint, n_removed bigint, spans {SPANS_TYPE}, text string"
    return (
        texts.join(spans, "key", "left")
        .select("key.doc_id", "text", "spans")
        .mapInArrow(_remove_spans, schema)
    )


def _find_candidate_passages(
    texts: DataFrame, window: int, scratch: TemporaryFolder
) -> DataFrame:
    """Return the key, start, text and text digest of each passage that may contain repeated windows."""
    schema = f"key {KEY_TYPE}, start int, end int, minimiser bigint, copies int"
    runs = stage_and_free_shuffle(
        texts.mapInArrow(partial(_minimiser_runs, window=window), schema), scratch
    )
    candidates = stage_and_free_shuffle(
        _collect_spans_by("key", _filter_repeated(runs, "minimiser", scratch)), scratch
    )
    passages = texts.join(candidates, "key").mapInArrow(
        _extract_passages, f"key {KEY_TYPE}, start int, text binary"
    )
    return passages.withColumn("digest", F.unhex(F.sha2("text", 256)))


def _compact_paths(
    passages: DataFrame, window: int, scratch: TemporaryFolder
) -> DataFrame:
    """Return the passage, start and end of each walk along a repeated non-branching path."""
    schema = "passage bigint, copies bigint, position int, edge bigint, before bigint, after bigint"
    edges = passages.drop("digest").mapInArrow(
        partial(_build_edges, window=window), schema
    )

    def is_branching(neighbour_col: str) -> Column:
        return (F.min(neighbour_col) != F.max(neighbour_col)) | (
            F.min(neighbour_col) == _NO_EDGE
        )

    edge_stats = edges.groupBy("edge").agg(
        F.sum("copies").alias("copies"),
        is_branching("before").alias("merges"),
        is_branching("after").alias("forks"),
    )
    graph = stage_and_free_shuffle(
        edge_stats.filter("copies > 1").drop("copies"), scratch
    )
    passage_window = Window.partitionBy("passage").orderBy("position")
    return (
        edges.join(graph, "edge")
        .withColumn(
            "opens", F.col("merges") | F.lag("forks", default=True).over(passage_window)
        )
        .withColumn("walk", F.count_if("opens").over(passage_window))
        .groupBy("passage", "walk")
        .agg(
            F.min("position").alias("start"), (F.max("position") + window).alias("end")
        )
    )


def _verify_repeats(
    walks: DataFrame, passages: DataFrame, scratch: TemporaryFolder
) -> DataFrame:
    """For each passage digest, return the spans of walks whose text occurs in at least two walks."""
    passages_with_spans = passages.drop("digest").join(
        _collect_spans_by("passage", walks), "passage"
    )
    schema = "passage bigint, copies bigint, start int, end int, wording binary"
    walk_digests = stage_and_free_shuffle(
        passages_with_spans.mapInArrow(_extract_walk_phrases, schema), scratch
    )
    verified = _collect_spans_by(
        "passage", _filter_repeated(walk_digests, "wording", scratch)
    )
    return verified.join(passages, "passage").select("digest", "spans")


def _filter_repeated(
    rows: DataFrame, key_col: str, scratch: TemporaryFolder
) -> DataFrame:
    repeated_keys = (
        rows.groupBy(key_col).agg(F.sum("copies").alias("copies")).filter("copies > 1")
    )
    return rows.join(
        stage_and_free_shuffle(repeated_keys.select(key_col), scratch),
        key_col,
        "left_semi",
    )


def _collect_spans_by(key_col: str, rows: DataFrame) -> DataFrame:
    """Collect the distinct spans of each text into an array, whose size is bounded by the text's word count."""
    return rows.groupBy(key_col).agg(
        F.collect_set(_span(F.col("start"), F.col("end"))).alias("spans")
    )


def _span(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))


def _minimiser_runs(batches: Batches, window: int) -> Iterator[pa.RecordBatch]:
    """Yield one row per run of windows sharing a minimiser. `copies` is 2 if the minimiser recurs within the run."""
    ngram_size = -(-window // 3)
    for chunk in iter_chunks(batches):
        words = split_words(encode_texts(chunk["text"]))
        row_ids, starts = _windows(words, window)
        hashes = _phrase_hashes(words, ngram_size)
        min_indices = _sliding_argmin(hashes, window - ngram_size + 1)[starts]
        is_run_start = changes(hashes[min_indices]) | changes(row_ids)
        is_run_end = np.roll(is_run_start, -1)
        positions = (starts - words.bounds[row_ids]).astype(np.int32)
        yield pa.record_batch(
            {
                "key": chunk["key"].take(row_ids[is_run_start]),
                "start": positions[is_run_start],
                "end": positions[is_run_end] + window,
                "minimiser": hashes[min_indices[is_run_start]],
                "copies": np.where(
                    min_indices[is_run_start] == min_indices[is_run_end], 1, 2
                ).astype(np.int32),
            }
        )


def _extract_passages(batches: Batches) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        words = split_words(encode_texts(chunk["text"]))
        row_ids, starts, ends = _merge_row_spans(chunk["spans"])
        phrases = words.phrases(
            words.bounds[row_ids] + starts, words.bounds[row_ids] + ends
        )
        yield pa.record_batch(
            {"key": chunk["key"].take(row_ids), "start": starts, "text": list(phrases)}
        )


def _build_edges(batches: Batches, window: int) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        words = split_words(encode_texts(chunk["text"]))
        row_ids, starts = _windows(words, window)
        edges = _phrase_hashes(words, window)[starts]
        is_first = changes(row_ids)
        yield pa.record_batch(
            {
                "passage": chunk["passage"].take(row_ids),
                "copies": chunk["copies"].take(row_ids),
                "position": (starts - words.bounds[row_ids]).astype(np.int32),
                "edge": edges,
                "before": np.where(is_first, _NO_EDGE, np.roll(edges, 1)),
                "after": np.where(np.roll(is_first, -1), _NO_EDGE, np.roll(edges, -1)),
            }
        )


def _extract_walk_phrases(batches: Batches) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        words = split_words(encode_texts(chunk["text"]))
        row_ids, starts, ends = _flatten_spans(chunk["spans"])
        phrases = words.phrases(
            words.bounds[row_ids] + starts, words.bounds[row_ids] + ends
        )
        yield pa.record_batch(
            {
                "passage": chunk["passage"].take(row_ids),
                "copies": chunk["copies"].take(row_ids),
                "start": starts,
                "end": ends,
                "wording": [
                    hashlib.blake2b(phrase, digest_size=20).digest()
                    for phrase in phrases
                ],
            }
        )


def _remove_spans(batches: Batches) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        texts = encode_texts(chunk["text"])
        spans = [[] for _ in texts]
        for row_id, start, end in zip(
            *(arr.tolist() for arr in _merge_row_spans(chunk["spans"]))
        ):
            spans[row_id].append((start, end))
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_words": [len(text.split()) for text in texts],
                "n_removed": [
                    sum(end - start for start, end in row_spans) for row_spans in spans
                ],
                "spans": pa.array(spans, _ARROW_SPANS),
                "text": pa.array(
                    map(_remove_byte_ranges, texts, spans), pa.binary()
                ).view(pa.string()),
            }
        )


def _remove_byte_ranges(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    if not spans:
        return text
    data = np.frombuffer(text, np.uint8)
    in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    word_starts = np.append(np.flatnonzero(in_word & changes(in_word)), len(text))
    offsets = [0, *word_starts[np.ravel(spans)].tolist(), len(text)]
    return b"".join(text[start:end] for start, end in zip(offsets[::2], offsets[1::2]))


def _flatten_spans(spans: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten a column of span lists into arrays of row indices, starts and ends."""
    starts, ends = spans.flatten().flatten()
    return (
        segment_ids(spans.value_lengths().fill_null(0).to_numpy()),
        starts.to_numpy(),
        ends.to_numpy(),
    )


def _merge_row_spans(spans: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten spans and merge overlapping or adjacent ones per row, packing the row index into the upper 32 bits."""
    row_ids, starts, ends = _flatten_spans(spans)
    starts, ends = merge_spans(row_ids << 32 | starts, row_ids << 32 | ends)
    return starts >> 32, starts.astype(np.int32), ends.astype(np.int32)


def _windows(words: TokenizedTexts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and first word offset of every window that fits within a single text."""
    counts = np.maximum(words.counts - size + 1, 0)
    return segment_ids(counts), concat_ranges(words.bounds[:-1], counts)


def _phrase_hashes(words: TokenizedTexts, size: int) -> np.ndarray:
    """Hash the n-gram of `size` words starting at each word. Hashes that cross a text boundary are invalid."""
    encoded = words.array().dictionary_encode()
    vocab_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(False)), np.uint64
    )
    word_hashes = vocab_hashes[encoded.indices.to_numpy()]
    hashes = word_hashes.copy()
    for shift in range(1, size):
        hashes *= _HASH_BASE
        hashes[:-shift] += word_hashes[shift:]
    return hashes.view(np.int64)


def _sliding_argmin(hashes: np.ndarray, size: int) -> np.ndarray:
    """Return the index of the first minimum in each sliding window of `size` hashes, comparing the upper 32 bits."""
    minima = hashes >> 32 << 32 | np.arange(len(hashes))
    width = 1
    while width < size:
        step = min(width, size - width)
        minima[:-step] = np.minimum(minima[:-step], minima[step:])
        width += step
    return minima & 0xFFFFFFFF
