"""Suffix array construction and vectorized multi-pattern search for one corpus shard."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from epimart.llm.batches import changes

# Terminates a suffix or pattern and matches nothing, not even itself. All other symbols are positive.
SENTINEL = 0


class Matches(NamedTuple):
    """The patterns whose first `length` symbols match, and their ranges in the suffix array."""

    length: int
    starts: np.ndarray
    low: np.ndarray
    high: np.ndarray


def sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. The last symbol must be `SENTINEL`.

    Each iteration doubles the prefix length and sorts only the suffixes that are still tied.
    """
    order = np.argsort(symbols)
    is_group_start = changes(symbols[order]) | (symbols[order] == SENTINEL)
    active_indices = np.arange(len(order))
    rank = np.empty_like(order)
    prefix_length = 1
    while len(active_indices):
        rank[order[active_indices]] = np.maximum.accumulate(
            np.where(is_group_start, active_indices, 0)
        )
        active_indices = active_indices[~(is_group_start & np.roll(is_group_start, -1))]
        tied_suffixes = order[active_indices]
        sort_keys = (
            rank[tied_suffixes] * len(order) + rank[tied_suffixes + prefix_length]
        )
        sort_indices = np.argsort(sort_keys)
        order[active_indices], is_group_start = tied_suffixes[sort_indices], changes(
            sort_keys[sort_indices]
        )
        prefix_length *= 2
    return order


def search_suffixes(
    symbols: np.ndarray, order: np.ndarray, patterns: np.ndarray
) -> Iterator[Matches]:
    """Binary-search every suffix of `patterns`, extending matches one symbol at a time until none remain."""
    starts = np.flatnonzero(patterns != SENTINEL)
    matches = Matches(
        0, starts, np.zeros_like(starts), np.full_like(starts, len(order))
    )
    while len(matches.starts):
        targets = patterns[matches.starts + matches.length]
        shifted_symbols = symbols[matches.length :]
        low = _lower_bound(shifted_symbols, order, targets, matches.low, matches.high)
        high = _lower_bound(shifted_symbols, order, targets + 1, low, matches.high)
        has_match = (low < high) & (targets != SENTINEL)
        matches = Matches(
            matches.length + 1,
            matches.starts[has_match],
            low[has_match],
            high[has_match],
        )
        yield matches


def _lower_bound(
    symbols: np.ndarray,
    order: np.ndarray,
    targets: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
) -> np.ndarray:
    low, high = low.copy(), high.copy()
    while len(active_indices := np.flatnonzero(low < high)):
        middle = (low[active_indices] + high[active_indices]) // 2
        below_target = symbols[order[middle]] < targets[active_indices]
        low[active_indices[below_target]] = middle[below_target] + 1
        high[active_indices[~below_target]] = middle[~below_target]
    return low
