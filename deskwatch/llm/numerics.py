"""NumPy helpers shared by the models."""

import numpy as np


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return (1 + np.tanh(log_odds / 2)) / 2


def run_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each concatenated run, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run, for concatenated runs."""
    offsets = run_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


class Adagrad:
    """In-place Adagrad optimizer. Step sizes shrink as squared gradients accumulate."""

    def __init__(self, values: np.ndarray, rate: float, damping: float = 1e-6) -> None:
        self._values, self._rate = values, rate
        self._squares = np.full_like(values, damping)

    def step(
        self, gradient: np.ndarray, row_indices: np.ndarray | slice = slice(None)
    ) -> None:
        """Apply a gradient step to the whole array, or to ``row_indices``, which must be unique."""
        self._squares[row_indices] += gradient**2
        self._values[row_indices] -= (
            self._rate * gradient / np.sqrt(self._squares[row_indices])
        )

    def step_rows(self, row_indices: np.ndarray, gradients: np.ndarray) -> None:
        """Apply a sparse update with one gradient per index, summing those of duplicate indices."""
        unique_indices, inverse = np.unique(row_indices, return_inverse=True)
        gradient_sums = [
            np.bincount(inverse, column, len(unique_indices)) for column in gradients.T
        ]
        self.step(np.column_stack(gradient_sums), unique_indices)
