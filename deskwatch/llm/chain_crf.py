"""Batched forward-backward inference for a linear-chain conditional random field (CRF)."""

from itertools import pairwise

import numpy as np

from deskwatch.llm.numerics import run_offsets, positions_in_runs


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / (matrix @ np.ones((matrix.shape[1], 1)))


class Posterior:
    """The posterior distribution over label sequences for a batch of concatenated chains.

    ``emissions`` scores each label at each position, ``transitions[a, b]`` scores label ``b`` after
    label ``a``, and ``lengths`` holds the length of each chain.
    """

    def __init__(
        self, emissions: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
    ) -> None:
        # Pack positions by time step, longest chain first, so each step is a contiguous slice.
        self._steps = positions_in_runs(lengths)
        step_offsets = run_offsets(np.bincount(self._steps))
        ranks = np.argsort(np.argsort(-lengths, kind="stable"))
        self._places = step_offsets[self._steps] + np.repeat(ranks, lengths)
        self._moves = np.exp(transitions - transitions.max())
        self._evidence = np.empty(emissions.shape)
        self._evidence[self._places] = np.exp(
            emissions - emissions.max(axis=1, keepdims=True)
        )

        self._forward = self._evidence.copy()
        self._backward = np.ones(emissions.shape)
        step_slices = [
            (slice(prev_start, prev_start + end - start), slice(start, end))
            for (prev_start, _), (start, end) in pairwise(
                pairwise(step_offsets.tolist())
            )
        ]
        for prev, curr in step_slices:
            forward_message = self._forward[prev] @ self._moves
            self._forward[curr] *= forward_message / forward_message[:, :1]
        for prev, curr in reversed(step_slices):
            backward_message = (
                self._evidence[curr] * self._backward[curr]
            ) @ self._moves.T
            self._backward[prev] = backward_message / backward_message[:, :1]

    def marginals(self) -> np.ndarray:
        """Return the marginal probability of each label at each position."""
        return _normalize_rows(self._forward * self._backward)[self._places]

    def expected_transitions(self) -> np.ndarray:
        """Return the expected transition count for each label pair, summed over all chains."""
        non_initial_idx = np.flatnonzero(self._steps)
        prev_forward = self._forward[self._places[non_initial_idx - 1]]
        curr = self._places[non_initial_idx]
        weighted_backward = self._evidence[curr] * self._backward[curr]
        normalizer = ((prev_forward @ self._moves) * weighted_backward).sum(
            axis=1, keepdims=True
        )
        return self._moves * (prev_forward.T @ (weighted_backward / normalizer))
