"""Tokenize Arrow batches into flat arrays, so that NumPy operations are vectorized across texts."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Translation tables for `bytes.translate`. Bytes mapped to a space act as word delimiters.
LOWER_CASE = bytes(range(256)).lower()
LOWER_CASE_UNPUNCTUATED = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in LOWER_CASE
)

CHUNK_BYTES = 1 << 20


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of several texts in one buffer, indexed consecutively across texts.

    Attributes:
        data: all words in UTF-8, each followed by one space.
        offsets: the byte offset of each word in `data`, followed by the total byte length.
        bounds: the index of each text's first word, followed by the total word count.
    """

    data: bytes
    offsets: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.bounds)

    def array(self) -> pa.Array:
        """Return a zero-copy Arrow array of the words, each with its trailing space."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)

    def phrases(self, starts: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
        """Yield the space-separated words of each span. Spans must be non-empty."""
        data = self.data
        byte_ranges = zip(
            self.offsets[starts].tolist(), (self.offsets[ends] - 1).tolist()
        )
        return (data[start:end] for start, end in byte_ranges)


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices with about `chunk_bytes` bytes of `text` to bound task memory. Rows are never split."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        chunk_starts = np.flatnonzero(
            changes(lengths_to_offsets(lengths)[:-1] // chunk_bytes)
        )
        for start, end in pairwise([*chunk_starts.tolist(), len(batch)]):
            yield batch.slice(start, end - start)


def encode_texts(texts: pa.Array) -> list[bytes]:
    """Encode texts as UTF-8, treating nulls as empty."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def split_words(
    texts: Iterable[bytes], translation: bytes | None = None
) -> TokenizedTexts:
    """Apply the optional byte translation table, then split texts on ASCII whitespace."""
    normalized_texts, counts = [], []
    for text in texts:
        words = text.translate(translation).split()
        counts.append(len(words))
        words.append(b"")
        normalized_texts.append(b" ".join(words))
    data = b"".join(normalized_texts)
    ends = np.flatnonzero(np.frombuffer(data, np.uint8) == ord(" ")) + 1
    return TokenizedTexts(data, np.append(0, ends), lengths_to_offsets(counts))


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the total length."""
    return np.append(0, np.cumsum(lengths, dtype=np.int64))


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    return np.repeat(starts - lengths_to_offsets(lengths)[:-1], lengths) + np.arange(
        lengths.sum()
    )


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first value and every value that differs from its predecessor."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans and return their starts and ends in sorted order."""
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > max_ends[:-1]
    return starts[is_new_span], max_ends[np.roll(is_new_span, -1)]
