"""A linear-chain conditional random field with binary labels (Lafferty et al., 2001)."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from epimart.llm.batches import segment_ids

# Adam's standard decay rates, and a learning rate suited to binary features.
_MOMENTUM, _SCALE_DECAY, _STEP = 0.9, 0.999, 0.3


class Chain(NamedTuple):
    """An input sequence: each position's feature names and whether it is closely tied to the previous one."""

    features: list[list[str]]
    tied: list[bool]


class Crf(NamedTuple):
    """Feature weights for the true label, and transition scores indexed by [tied][previous label][label]."""

    weights: dict[str, float]
    transitions: list[list[list[float]]]

    def decode(self, chain: Chain) -> list[bool]:
        """Return the most likely labels using Viterbi decoding. The start state is the false label."""
        best, backpointers = (0.0, -np.inf), []
        for features, tied in zip(*chain):
            from_false, from_true = self.transitions[tied]
            path_scores = [
                (best[0] + from_false[label], best[1] + from_true[label])
                for label in (0, 1)
            ]
            backpointers.append(
                [via_true > via_false for via_false, via_true in path_scores]
            )
            best = max(path_scores[0]), max(path_scores[1]) + sum(
                self.weights.get(name, 0.0) for name in features
            )
        labels, label = [], best[1] > best[0]
        for prev_labels in reversed(backpointers):
            labels.append(label)
            label = prev_labels[label]
        return labels[::-1]


def fit_crf(
    examples: Sequence[tuple[Chain, list[bool]]], penalty: float = 0.3, steps: int = 120
) -> Crf:
    """Fit a CRF with Adam, minimizing negative log-likelihood plus `penalty` / 2 times the squared L2 norm."""
    if not examples:
        raise ValueError("There is no labelled block to learn from")
    lengths = np.array([len(labels) for _, labels in examples])
    feature_lists = [features for chain, _ in examples for features in chain.features]
    vocabulary: dict[str, int] = {}
    feature_ids = np.array(
        [
            vocabulary.setdefault(name, len(vocabulary))
            for names in feature_lists
            for name in names
        ]
    )
    position_ids = segment_ids(np.array([len(names) for names in feature_lists]))
    tied = np.concatenate([chain.tied for chain, _ in examples]).astype(int)
    labels = np.concatenate([labels for _, labels in examples]).astype(int)
    prev_labels = np.concatenate(
        [[False, *labels[:-1]] for _, labels in examples]
    ).astype(int)
    observed_counts = np.bincount(4 * tied + 2 * prev_labels + labels, minlength=8)

    parameters, first_moment, second_moment = np.zeros((3, len(vocabulary) + 8))
    weights = parameters[:-8]
    transitions = parameters[-8:].reshape(2, 2, 2)
    for step in range(1, steps + 1):
        scores = transitions[tied]
        scores[:, :, 1] += np.bincount(position_ids, weights[feature_ids], len(labels))[
            :, None
        ]
        marginals = pair_marginals(scores, lengths)
        residuals = marginals[:, :, 1].sum(axis=1) - labels
        expected_counts = np.ravel(
            [marginals[tied == is_tied].sum(axis=0) for is_tied in (0, 1)]
        )
        gradient = np.append(
            np.bincount(feature_ids, residuals[position_ids]),
            expected_counts - observed_counts,
        )
        gradient += penalty * parameters
        first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
        second_moment += (1 - _SCALE_DECAY) * (gradient**2 - second_moment)
        denominator = np.sqrt(second_moment / (1 - _SCALE_DECAY**step)) + 1e-8
        parameters -= _STEP * first_moment / (1 - _MOMENTUM**step) / denominator
    return Crf(dict(zip(vocabulary, weights.tolist())), transitions.tolist())


def pair_marginals(scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute pairwise marginals with forward-backward, vectorized across concatenated chains.

    Both `scores` and the returned probabilities are indexed by [position, previous label, label].
    """
    factors = np.exp(scores - scores.max(axis=(1, 2), keepdims=True))
    chain_starts = np.cumsum(lengths) - lengths
    positions_by_step = [
        chain_starts[lengths > step] + step for step in range(1, lengths.max())
    ]
    forward = np.tile([1.0, 0.0], (len(scores), 1))
    backward = np.ones((len(scores), 2))
    for positions in positions_by_step:
        forward[positions] = _normalise_rows(
            np.einsum("pa,pab->pb", forward[positions - 1], factors[positions - 1])
        )
    for positions in reversed(positions_by_step):
        backward[positions - 1] = _normalise_rows(
            np.einsum("pab,pb->pa", factors[positions], backward[positions])
        )
    joint = forward[:, :, None] * factors * backward[:, None, :]
    return joint / joint.sum(axis=(1, 2), keepdims=True)


def _normalise_rows(rows: np.ndarray) -> np.ndarray:
    return rows / rows.sum(axis=1, keepdims=True)
