"""Batched forward-backward inference for a linear-chain conditional random field."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Sequences are concatenated and split into segments of this length, so each step is vectorized across segments.
SEGMENT = 192


@dataclass(frozen=True)
class Lattice:
    """Potentials and forward/backward messages for concatenated sequences, each of shape (labels, positions)."""

    potentials: np.ndarray
    moves: np.ndarray
    opens: np.ndarray
    forward: np.ndarray
    backward: np.ndarray

    @classmethod
    def of(
        cls, emissions: np.ndarray, is_start: np.ndarray, transitions: np.ndarray
    ) -> Lattice:
        """Run the forward-backward algorithm.

        ``emissions[a, i]`` is the score of label a at position i, and ``transitions[a, b]`` is the score of label b
        following label a. ``is_start`` marks the first position of each sequence.
        """
        potentials = np.exp(emissions - emissions.max(axis=0))
        transition_weights = np.exp(transitions - transitions.max())
        backward = _propagate_messages(
            potentials[:, ::-1], np.roll(is_start, -1)[::-1], transition_weights
        )[:, ::-1]
        return cls(
            potentials,
            transition_weights,
            is_start,
            _propagate_messages(potentials, is_start, transition_weights.T),
            backward,
        )

    def posteriors(self) -> np.ndarray:
        """Return the posterior probability of each label at each position."""
        joint = self.forward * self.potentials * self.backward
        return joint / joint.sum(axis=0)

    def expected_moves(self) -> np.ndarray:
        """Return the expected count of each transition."""
        alpha = self.forward * self.potentials
        weighted_beta = self.potentials * self.backward
        weighted_beta *= ~self.opens / (self.forward * weighted_beta).sum(axis=0)
        return self.moves * (
            (alpha / alpha.sum(axis=0))[:, :-1] @ weighted_beta[:, 1:].T
        )


def _propagate_messages(
    potentials: np.ndarray, is_start: np.ndarray, transition_weights: np.ndarray
) -> np.ndarray:
    """Compute each position's incoming message from the preceding positions.

    A segment's first message depends on the previous segment, so boundary messages are found by fixed-point
    iteration from an initial guess. The guess's influence decays quickly, so two passes are usually enough.
    """
    n_labels, n_positions = potentials.shape
    padding = -n_positions % SEGMENT
    step_potentials = np.pad(
        potentials, ((0, 0), (0, padding)), constant_values=1
    ).reshape(n_labels, -1, SEGMENT)
    step_potentials = np.ascontiguousarray(step_potentials.transpose(2, 0, 1))
    reset_mask = (
        np.pad(is_start, (0, padding), constant_values=True).reshape(-1, SEGMENT).T
    )
    incoming = np.empty_like(step_potentials)
    boundary_messages = np.ones_like(step_potentials[0])
    for _ in range(boundary_messages.shape[1]):
        message = boundary_messages
        for step in range(SEGMENT):
            incoming[step] = np.where(reset_mask[step], 1.0, message)
            belief = incoming[step] * step_potentials[step]
            message = transition_weights @ (belief / belief.sum(axis=0))
        boundary_messages, previous_messages = (
            np.roll(message, 1, axis=1),
            boundary_messages,
        )
        if np.allclose(boundary_messages, previous_messages, rtol=1e-12, atol=0):
            break
    return incoming.transpose(1, 2, 0).reshape(n_labels, -1)[:, :n_positions]
