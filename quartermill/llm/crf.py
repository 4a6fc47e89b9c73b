"""A linear-chain conditional random field (Lafferty et al., 2001) over sparse binary features."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from quartermill.llm.batches import lengths_to_offsets, parent_indices, concat_ranges

LEARNING_RATE = 0.1
TRANSITION_LEARNING_RATE = 0.5


class SequenceBatch(NamedTuple):
    """Sequences as a ragged array of item type IDs (`kinds`); items of a type share features.

    Features are stored in sparse coordinate format: type `holders[i]` has feature `features[i]`.
    """

    kinds: np.ndarray
    offsets: np.ndarray
    n_kinds: int
    holders: np.ndarray
    features: np.ndarray


@dataclass
class LinearChainCRF:
    """A CRF with per-label feature weights and label-to-label transition weights."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        batches: list[tuple[SequenceBatch, np.ndarray]],
        n_labels: int,
        n_features: int,
        epochs: int,
    ) -> LinearChainCRF:
        """Train with AdaGrad to maximise the conditional likelihood of each batch's labels."""
        model = cls(
            np.zeros((n_labels, n_features), np.float32),
            np.zeros((n_labels, n_labels), np.float32),
        )
        params = (model.weights, model.transitions)
        accumulators = [np.ones_like(param) for param in params]
        for batch, labels in batches * epochs:
            updates = zip(
                model.gradient(batch, labels), (LEARNING_RATE, TRANSITION_LEARNING_RATE)
            )
            for param, accumulator, (gradient, learning_rate) in zip(
                params, accumulators, updates
            ):
                accumulator += gradient**2
                param += learning_rate * gradient / np.sqrt(accumulator)
        return model

    def marginals(self, batch: SequenceBatch) -> np.ndarray:
        """Return each item's marginal label probabilities, conditioned on its whole sequence."""
        return self._forward_backward(batch, None)

    def gradient(
        self, batch: SequenceBatch, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the feature and transition gradients: observed minus expected counts."""
        expected_transitions = np.zeros_like(self.transitions)
        residuals = -self._forward_backward(batch, expected_transitions)
        residuals[np.arange(len(labels)), labels] += 1
        weight_gradient = np.empty_like(self.weights)
        for label, label_residuals in enumerate(residuals.T):
            entry_residuals = np.bincount(batch.kinds, label_residuals, batch.n_kinds)[
                batch.holders
            ]
            weight_gradient[label] = np.bincount(
                batch.features, entry_residuals, weight_gradient.shape[1]
            )
        successors = np.flatnonzero(concat_ranges(0, np.diff(batch.offsets)))
        observed_transitions = np.zeros_like(expected_transitions)
        np.add.at(observed_transitions, (labels[successors - 1], labels[successors]), 1)
        return weight_gradient, observed_transitions - expected_transitions

    def _potentials(self, batch: SequenceBatch) -> np.ndarray:
        scores = np.column_stack(
            [
                np.bincount(batch.holders, w[batch.features], batch.n_kinds)
                for w in self.weights
            ]
        )
        return np.exp(scores - scores.max(axis=1, keepdims=True)).astype(np.float32)

    def _forward_backward(
        self, batch: SequenceBatch, expected_transitions: np.ndarray | None
    ) -> np.ndarray:
        """Run forward-backward, vectorized over the sequences still active at each time step."""
        packed_indices, step_offsets = _time_major_layout(batch.offsets)
        type_ids = np.empty_like(batch.kinds)
        type_ids[packed_indices] = batch.kinds
        beliefs = self._potentials(batch).take(type_ids, axis=0)
        steps = [
            beliefs[start:stop] for start, stop in zip(step_offsets, step_offsets[1:])
        ]
        transition_potentials = np.exp(self.transitions)
        ones = np.ones((len(transition_potentials), 1), np.float32)
        for prev_step, step in zip([None, *steps], steps):
            if prev_step is not None:
                step *= prev_step[: len(step)].dot(transition_potentials)
            step /= step.dot(ones)
        for prev_step, step in zip(steps[-2::-1], steps[::-1]):
            prev_step = prev_step[: len(step)]
            correction = step / prev_step.dot(transition_potentials)
            if expected_transitions is not None:
                expected_transitions += transition_potentials * prev_step.T.dot(
                    correction
                )
            prev_step *= correction.dot(transition_potentials.T)
        return beliefs.take(packed_indices, axis=0)


def _time_major_layout(offsets: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """Return each item's time-major index (longest sequence first) and the time step offsets."""
    lengths = np.diff(offsets)
    ranks = np.argsort(np.argsort(-lengths))
    step_offsets = lengths_to_offsets(
        len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    )
    return (
        step_offsets[concat_ranges(0, lengths)] + ranks[parent_indices(offsets)],
        step_offsets.tolist(),
    )
