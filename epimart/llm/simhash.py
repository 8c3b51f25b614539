"""Near-duplicate detection using connected components of similar SimHash fingerprints."""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epimart.llm.batches import (
    LOWER_CASE,
    lengths_to_offsets,
    iter_chunks,
    encode_texts,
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
from epimart.llm.pigeonhole import find_hamming_pairs
from epimart.llm.staging import stage_and_free_shuffle
from epimart.operators.components import connected_components
from epimart.runtime.scratch import create_scratch_folder

# Matches the seed of Spark's xxhash64, so fingerprints can be verified in SQL.
HASH_SEED = 42

_EDGE_BATCH_SIZE = 1 << 20


def find_near_duplicate_groups(
    documents: DataFrame, shingle: int = 3, distance: int = 2
) -> DataFrame:
    """Return each document's doc_id, hex fingerprint and component_id, the smallest id in its group.

    Fingerprints within a Hamming distance of `distance` are connected. Returns one row per input
    row, including duplicates. Extra columns are ignored. Null and empty texts have fingerprint 0,
    so they form one group. component_id is null only if every id in the group is null.
    """
    fingerprints = stage_and_free_shuffle(compute_fingerprints(documents, shingle))
    return fingerprints.join(
        _find_representatives(fingerprints, distance).hint("merge"), "fingerprint"
    ).select(
        "key.doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("leader.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame, shingle: int = 3, distance: int = 2
) -> DataFrame:
    """Keep one row with the smallest id per `find_near_duplicate_groups` group, preserving all columns."""
    representatives = (
        _find_representatives(compute_fingerprints(documents, shingle), distance)
        .filter("leads")
        .selectExpr("leader AS key")
    )
    representative_docs = pack_columns(documents, document_key()).join(
        representatives, "key", "left_semi"
    )
    return unpack_columns(representative_docs.dropDuplicates(["key"]))


def compute_fingerprints(documents: DataFrame, shingle: int = 3) -> DataFrame:
    """Return each document's `key` and 64-bit SimHash `fingerprint`.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's shingles. A shingle
    is `shingle` consecutive words with A-Z lowercased, or the whole text if it has fewer words.
    """
    texts = documents.select(document_key(), text_or_empty().alias("text"))
    return texts.mapInArrow(
        partial(_fingerprint_batches, shingle=shingle),
        f"key {KEY_TYPE}, fingerprint bigint",
    )


def _find_representatives(fingerprints: DataFrame, distance: int) -> DataFrame:
    """Return a staged table mapping each distinct fingerprint to its group's representative.

    `leader` is the representative's key, and `leads` flags the representative's own fingerprint.
    Fingerprints are deduplicated first, so a heavily duplicated text is searched for only once.
    """
    min_key = F.min(F.struct(F.isnull("key.doc_id"), "key")).key
    with create_scratch_folder(fingerprints.sparkSession) as scratch:
        distinct_fingerprints = stage_and_free_shuffle(
            fingerprints.groupBy("fingerprint").agg(min_key.alias("key")), scratch
        )
        edges = stage_and_free_shuffle(
            find_hamming_pairs(distinct_fingerprints, distance, scratch), scratch
        )
        components = connected_components(
            edges.mapInArrow(_contract_local_edges, "node bigint, root bigint")
        )
        with_components = distinct_fingerprints.join(
            components, F.col("fingerprint") == F.col("node"), "left"
        )
        root = F.coalesce("root", "fingerprint").alias("root")
        members = stage_and_free_shuffle(
            with_components.select("fingerprint", "key", root), scratch
        )
        representatives = stage_and_free_shuffle(
            members.groupBy("root").agg(min_key.alias("leader")), scratch
        )
        # Avoid a broadcast join: there are nearly as many representatives as documents.
        with_representatives = members.join(representatives.hint("merge"), "root")
        return stage_and_free_shuffle(
            with_representatives.selectExpr(
                "fingerprint", "leader", "key = leader AS leads"
            )
        )


def _fingerprint_batches(
    batches: Iterable[pa.RecordBatch], shingle: int
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        words = split_words(encode_texts(chunk["text"]), LOWER_CASE)
        shingle_sizes = np.minimum(words.counts, shingle)
        shingle_counts = np.where(
            shingle_sizes > 0, words.counts - shingle_sizes + 1, 0
        )
        starts = concat_ranges(words.bounds[:-1], shingle_counts)
        shingles = words.phrases(starts, starts + shingle_sizes.repeat(shingle_counts))
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
        )
        bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
        bit_counts = np.array(
            [
                bits[start:end].sum(0, np.int32)
                for start, end in pairwise(lengths_to_offsets(shingle_counts))
            ]
        )
        fingerprints = np.packbits(bit_counts > shingle_counts[:, None] // 2).view(
            np.int64
        )
        yield pa.record_batch({"key": chunk["key"], "fingerprint": fingerprints})


def _contract_local_edges(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Contract a partition's edges while preserving connectivity, to speed up global connected components."""
    edge_buffer = []
    for batch in batches:
        edge_buffer.append(
            np.stack([batch["low"].to_numpy(), batch["high"].to_numpy()], axis=1)
        )
        if sum(map(len, edge_buffer)) >= _EDGE_BATCH_SIZE:
            yield _build_star_edges(np.concatenate(edge_buffer))
            edge_buffer = []
    if edge_buffer:
        yield _build_star_edges(np.concatenate(edge_buffer))


def _build_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(-1, 2)
    parent = np.arange(len(nodes))
    while len(endpoints):
        np.minimum.at(parent, endpoints.max(axis=1), endpoints.min(axis=1))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        endpoints = parent[endpoints]
        endpoints = endpoints[endpoints[:, 0] != endpoints[:, 1]]
    return pa.record_batch({"node": nodes, "root": nodes[parent]})
