"""Detect licences in documents using the Dice coefficient over word bigrams.

Text is normalised to lower-case ASCII letters and digits in American spelling. Every span of words
is a candidate, so both inline notices and full licences are found anywhere
in a long document. For bigram multisets A and B, Dice is 2|A & B| / (|A| + |B|). It can reach t only
if t / (2 - t) <= |A| / |B| <= (2 - t) / t, and the same lower bound applies to the overlap. These
size bounds prune nearly all templates for a document, and nearly all spans for a template,
without losing a match. No shuffle is needed.
"""

import heapq
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epimart.llm.batches import LOWER_CASE_UNPUNCTUATED, iter_chunks, encode_texts, segment_ids, concat_ranges, split_words
from epimart.llm.columns import text_or_empty
from epimart.llm.licence_templates import Template, standard_templates

Bigram = tuple[bytes, bytes]

_ASCII_WORDS = LOWER_CASE_UNPUNCTUATED[:128] + b" " * 128

# British spellings found in licences, mapped to their American forms.
_SPELLINGS = {b"licence": b"license", b"authorise": b"authorize", b"organisation": b"organization"}

_SENTENCE = re.compile(r"\S.*?(?:[.!?](?=\s)|$)", re.MULTILINE)
_WORD = re.compile(r"[A-Za-z0-9]+")

_EPSILON = 1e-9
_ARROW_MATCHES = pa.list_(
    pa.struct({"licence": pa.string(), "similarity": pa.float64(), "start": pa.int32(), "end": pa.int32()})
)


class Match(NamedTuple):
    """A text span that matches a template, with zero-based character offsets."""

    licence: str
    similarity: float
    start: int
    end: int


def scan_licences(
    documents: DataFrame, templates: Sequence[Template] | None = None, threshold: float = 0.85
) -> DataFrame:
    """Find the spans in each document whose similarity to a template is at least `threshold`.

    Overlapping matches are resolved by highest similarity, then greatest length, then licence
    name. Every input row produces one output row, including duplicates and null ids, and extra columns are
    ignored. Null or empty text has no matches, and a template needs at least two words to match. A match
    at the start or end of a sentence includes the leading or trailing punctuation.

    Returns:
        doc_id; `licences`, the sorted identifiers found; the highest `similarity`, or null; and the
        `matches`, ordered by start offset.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"The threshold must be above 0 and at most 1, not {threshold}")
    scanner = _LicenceScanner(standard_templates() if templates is None else templates, threshold)
    texts = documents.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    schema = "doc_id bigint, matches array<struct<licence: string, similarity: double, start: int, end: int>>"
    return texts.mapInArrow(scanner.scan, schema).select(
        "doc_id",
        F.sort_array(F.array_distinct("matches.licence")).alias("licences"),
        F.array_max("matches.similarity").alias("similarity"),
        "matches",
    )


class _LicenceScanner:
    """Scanner backed by per-template bigram counts and an inverted index from bigram to (template, count)."""

    def __init__(self, templates: Sequence[Template], threshold: float):
        bags = ((t, Counter(pairwise(_normalise_text(t.text.encode()).split()))) for t in templates)
        self.bags = [(template, bag) for template, bag in bags if bag]
        self.threshold = threshold
        self.needed = np.array([bag.total() for _, bag in self.bags]) * threshold / (2 - threshold) - _EPSILON
        words = sorted({word for _, bag in self.bags for bigram in bag for word in bigram})
        word_ids = {word: word_id for word_id, word in enumerate(words)}
        self.vocabulary = split_words(words).array()
        postings = sorted(
            (word_ids[first] << 32 | word_ids[second], template_id, count)
            for template_id, (_, bag) in enumerate(self.bags)
            for (first, second), count in bag.items()
        )
        codes, self.templates, self.counts = np.array(postings, np.int64).reshape(-1, 3).T
        codes, self.list_starts, self.list_lengths = np.unique(codes, return_index=True, return_counts=True)
        self.codes = pa.array(codes)

    def scan(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            texts = encode_texts(chunk["text"])
            matches = [self._matches(text, candidates) for text, candidates in zip(texts, self._candidates(texts))]
            yield pa.record_batch({"doc_id": chunk["doc_id"], "matches": pa.array(matches, _ARROW_MATCHES)})

    def _candidates(self, texts: list[bytes]) -> Iterator[np.ndarray]:
        """Yield, for each text, the indices of templates with enough bigram overlap, ignoring position."""
        words = split_words(map(_normalise_text, texts))
        word_ids = pc.index_in(words.array(), self.vocabulary).fill_null(-1).to_numpy().astype(np.int64)
        text_ids = segment_ids(words.counts)
        positions = np.flatnonzero((word_ids[:-1] >= 0) & (word_ids[1:] >= 0) & (text_ids[:-1] == text_ids[1:]))
        bigrams = pc.index_in(word_ids[positions] << 32 | word_ids[positions + 1], self.codes).fill_null(-1).to_numpy()
        positions, bigrams = positions[bigrams >= 0], bigrams[bigrams >= 0]
        for start, end in pairwise(np.searchsorted(positions, words.bounds)):
            text_bigrams = np.unique(bigrams[start:end])
            posting_indices = concat_ranges(self.list_starts[text_bigrams], self.list_lengths[text_bigrams])
            overlap = np.bincount(self.templates[posting_indices], self.counts[posting_indices], len(self.bags))
            yield np.flatnonzero(overlap >= self.needed)

    def _matches(self, text: bytes, candidates: np.ndarray) -> list[Match]:
        if not len(candidates):
            return []
        indexed = _IndexedText(text.decode(errors="replace"))
        searches = [_TemplateSearch(indexed, *self.bags[template_id], self.threshold) for template_id in candidates]
        matched_mask, queue, matches = bytearray(len(indexed.starts)), [], []

        def enqueue_best_match(search_id: int, start: int, limit: int) -> None:
            if result := searches[search_id].best_run(start, limit):
                match, end = result
                heapq.heappush(queue, (-match.similarity, match.start - match.end, match, search_id, start, end))

        for search_id, search in enumerate(searches):
            for start in search.firsts:
                enqueue_best_match(search_id, start, len(matched_mask))
        # Only the best span from each word is queued. If it overlaps a better match, queue the best shorter span.
        while queue:
            *_, match, search_id, start, end = heapq.heappop(queue)
            overlap_start = matched_mask.find(1, start, end)
            if overlap_start < 0:
                matched_mask[start:end] = b"\1" * (end - start)
                matches.append(match)
            elif overlap_start > start + 1:
                enqueue_best_match(search_id, start, overlap_start)
        return sorted(matches, key=lambda m: m.start)


class _IndexedText:
    """Positional index of a text: the word positions of each bigram and the character offsets of each word."""

    def __init__(self, text: str):
        self.starts, self.ends = [], []
        for sentence in _SENTENCE.finditer(text):
            if spans := [word.span() for word in _WORD.finditer(text, *sentence.span())]:
                starts, ends = zip(*spans)
                self.starts += sentence.start(), *starts[1:]
                self.ends += *ends[:-1], sentence.end()
        self.places: dict[Bigram, list[int]] = {}
        for position, bigram in enumerate(pairwise(_normalise_text(text.encode()).split())):
            self.places.setdefault(bigram, []).append(position)


class _TemplateSearch:
    """Search a text for word spans that match one template.

    Hits are the positions of the template's bigrams in the text. Any other bigram at the edge of a span
    only lowers its similarity, so spans start and end on a hit.
    """

    def __init__(self, text: _IndexedText, template: Template, bag: Counter[Bigram], threshold: float):
        self.text, self.licence, self.size, self.threshold = text, template.licence, bag.total(), threshold
        self.longest = int(self.size * (2 - threshold) / threshold + _EPSILON)
        keyword, hits = _normalise_text(template.keyword.encode()).strip(), []
        for bigram, count in bag.items():
            positions, has_keyword = text.places.get(bigram, ()), not keyword or keyword in bigram
            # A hit adds no overlap if the span already includes `count` earlier occurrences of this bigram.
            hits += ((pos, positions[i - count] if i >= count else -1, has_keyword) for i, pos in enumerate(positions))
        self.hits, self.used_up_from, self.names = np.array(sorted(hits), np.int64).reshape(-1, 3).T.copy()
        hits_in_window = self.hits.searchsorted(self.hits + self.longest) - np.arange(len(hits))
        self.firsts = self.hits[hits_in_window >= self.size * threshold / (2 - threshold) - _EPSILON].tolist()

    def best_run(self, start: int, limit: int) -> tuple[Match, int] | None:
        """Return the most similar, then longest, match from word `start` ending before `limit`, and its end index."""
        window = slice(*self.hits.searchsorted((start, min(start + self.longest, limit - 1))))
        hits, overlap = self.hits[window], (self.used_up_from[window] < start).cumsum()
        similarity = 2 * overlap / (hits - start + 1 + self.size) * np.maximum.accumulate(self.names[window])
        best = len(hits) - 1 - similarity[::-1].argmax()
        if similarity[best] < self.threshold:
            return None
        last = int(hits[best]) + 1
        return Match(self.licence, float(similarity[best]), self.text.starts[start], self.text.ends[last]), last + 1


def _normalise_text(text: bytes) -> bytes:
    text = text.translate(_ASCII_WORDS)
    for british, american in _SPELLINGS.items():
        text = text.replace(british, american)
    return text
