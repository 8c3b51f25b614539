"""Score documents with a byte-level PPM model and a unigram baseline.

Both models are tables that grow with the corpus, and a score is a sum of lookups in them. The most
frequent keys, which would also skew a join, are broadcast and looked up within each task. All
other keys are resolved by a join, so the result does not depend on how many rows are broadcast.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epimart.llm import ppm
from epimart.llm.batches import LOWER_CASE, iter_chunks, encode_texts, split_words
from epimart.llm.columns import text_or_empty
from epimart.llm.staging import stage_and_free_shuffle
from epimart.llm.tallies import SharedLookup, count_keys
from epimart.runtime.scratch import create_scratch_folder

# Two bytes that never occur in valid UTF-8: the start-of-text padding and the end-of-text token.
BEFORE_TEXT, END_OF_TEXT = b"\xfe", b"\xff"

_SUMS = {
    "n_tokens": "bigint",
    "n_known": "bigint",
    "base_score": "double",
    "n_bytes": "bigint",
    "score": "double",
}


def score_documents(
    documents: DataFrame,
    learn_from: Column | None = None,
    order: int = 4,
    max_broadcast_rows: int = 1 << 19,
) -> DataFrame:
    """Train both models on a subset of the documents, then score every document.

    Each text is tokenized into words with A-Z lowercased, followed by an end token. The PPM model
    encodes the space-separated tokens byte by byte. The baseline uses add-one smoothing.

    Returns one row per input row, including duplicates and null ids. Extra columns are ignored. A
    null text is treated as empty and contains only the end token. Without training data, each byte
    has probability 1/256.

    Args:
        learn_from: predicate that selects the training documents. Defaults to all documents.
        order: maximum context length, in bytes.
        max_broadcast_rows: maximum number of rows to broadcast per model.

    Returns:
        doc_id; n_tokens; n_known, the number of those tokens seen in training; train_tokens;
        base_score and score, the baseline and PPM log10 probabilities; bits_per_byte under PPM.
    """
    if not 0 <= order <= ppm.MAX_ORDER:
        raise ValueError(
            f"The order must be between 0 and {ppm.MAX_ORDER}, not {order}"
        )
    is_training = (
        F.lit(True) if learn_from is None else F.coalesce(learn_from, F.lit(False))
    )
    texts = documents.select(
        F.col("doc_id").cast("bigint"),
        text_or_empty().alias("text"),
        is_training.alias("learn"),
    )
    extract_ngrams = partial(_extract_byte_ngrams, order=order)

    with create_scratch_folder(documents.sparkSession) as scratch:
        token_counts = stage_and_free_shuffle(
            count_keys(texts, _tokenize, "binary"), scratch
        )
        train_tokens, token_model = _fit_unigram_model(token_counts)
        ngram_counts = stage_and_free_shuffle(
            count_keys(texts, extract_ngrams, "bigint"), scratch
        )
        ngram_model = stage_and_free_shuffle(
            ppm.compute_log_probabilities(ngram_counts, order).selectExpr(
                "*", "1L AS n_bytes"
            ),
            scratch,
        )
        lookups = {
            "rare_tokens": SharedLookup.of(token_model, _tokenize, max_broadcast_rows),
            "rare_grams": SharedLookup.of(
                ngram_model, extract_ngrams, max_broadcast_rows
            ),
        }
        broadcast_scores = stage_and_free_shuffle(
            _sum_shared_key_scores(texts, lookups), scratch
        )
        partial_scores = broadcast_scores.drop(*lookups)
        for rare_keys_col, model in zip(lookups, (token_model, ngram_model)):
            rare_keys = broadcast_scores.select(
                "row", "doc_id", F.explode(rare_keys_col).alias("key")
            )
            partial_scores = partial_scores.unionByName(
                rare_keys.join(model, "key").drop("key", "uses"),
                allowMissingColumns=True,
            )
        totals = stage_and_free_shuffle(
            partial_scores.groupBy("row", "doc_id").agg(
                *(F.sum(name).alias(name) for name in _SUMS)
            )
        )

    return totals.selectExpr(
        "doc_id",
        "n_tokens",
        "n_known",
        f"{train_tokens}L AS train_tokens",
        "base_score",
        "score",
        "-score * log2(10) / n_bytes AS bits_per_byte",
    )


def _fit_unigram_model(token_counts: DataFrame) -> tuple[int, DataFrame]:
    """Return the training token count and each token's contribution to a document's totals."""
    total_tokens, vocab_size = token_counts.selectExpr(
        "coalesce(sum(count), 0)", "count_if(count > 0)"
    ).first()
    return total_tokens, token_counts.selectExpr(
        "key",
        "uses",
        "1L AS n_tokens",
        "if(count > 0, 1L, 0L) AS n_known",
        f"log10((count + 1) / {total_tokens + vocab_size + 1}D) AS base_score",
    )


def _sum_shared_key_scores(
    texts: DataFrame, lookups: dict[str, SharedLookup]
) -> DataFrame:
    """Return each document's sums over the broadcast keys, its unmatched keys, and a unique `row` id."""

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            columns = {"doc_id": chunk["doc_id"]}
            for name, lookup in lookups.items():
                sums, columns[name] = lookup.add_up(chunk["text"])
                columns |= sums
            yield pa.record_batch(columns).select(["doc_id", *_SUMS, *lookups])

    sum_fields = ", ".join(f"{name} {data_type}" for name, data_type in _SUMS.items())
    schema = f"doc_id bigint, {sum_fields}, rare_tokens array<binary>, rare_grams array<bigint>"
    return (
        texts.drop("learn")
        .mapInArrow(score_batches, schema)
        .withColumn("row", F.monotonically_increasing_id())
    )


def _append_end_tokens(texts: pa.Array) -> Iterator[bytes]:
    """Lowercase each text and append the end token, dropping any marker bytes found in invalid UTF-8."""
    return (
        text.translate(LOWER_CASE, BEFORE_TEXT + END_OF_TEXT) + b" " + END_OF_TEXT
        for text in encode_texts(texts)
    )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    words = split_words(_append_end_tokens(texts))
    return words.array(), words.counts


def _extract_byte_ngrams(texts: pa.Array, order: int) -> tuple[pa.Array, np.ndarray]:
    """Return each byte with its context as a big-endian integer, and the n-gram count per text."""
    normalized_texts = [b" ".join(text.split()) for text in _append_end_tokens(texts)]
    padding = BEFORE_TEXT * 7
    data = padding + padding.join(normalized_texts)
    windows = np.ndarray(len(data) - len(padding), ">i8", data, strides=1)
    is_text_byte = np.frombuffer(data, np.uint8, offset=len(padding)) != ord(
        BEFORE_TEXT
    )
    ngrams = windows & (1 << 8 * (order + 1)) - 1
    return pa.array(ngrams[is_text_byte]), np.array(
        [len(text) for text in normalized_texts]
    )
