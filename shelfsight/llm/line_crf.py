"""A linear-chain conditional random field over the lines of a text.

Two states: 1 for content, 0 for boilerplate.  A line scores ``features @
weights`` for content and 0 for boilerplate; ``moves[a, b]`` scores going from
state a to b.  Plain numpy: it runs inside tasks, and training sees a bounded
sample.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class LineCrf:
    weights: np.ndarray
    moves: np.ndarray

    def decode(self, features: np.ndarray) -> np.ndarray:
        """The most likely states of one text's lines (Viterbi)."""
        if not len(features):
            return np.zeros(0, np.int8)
        (stay0, to1), (to0, stay1) = self.moves.tolist()
        out, content, back = 0.0, 0.0, []
        for n, score in enumerate((features @ self.weights).tolist()):
            if n:
                a, b, c, d = out + stay0, content + to0, out + to1, content + stay1
                back.append((b > a, d >= c))
                out, content = max(a, b), max(c, d)
            content += score
        state = int(content >= out)
        states = [state]
        for pair in reversed(back):
            state = int(pair[state])
            states.append(state)
        return np.array(states[::-1], np.int8)


def train(sequences: list[tuple[np.ndarray, np.ndarray]], rounds: int = 200, rate: float = 0.1,
          penalty: float = 1e-3) -> LineCrf:
    """Fit by gradient ascent (Adam) on the mean log-likelihood of ``(features, states)``.

    All sequences advance together, padded to the longest.  Deterministic.
    """
    sequences = [s for s in sequences if len(s[0])]
    if not sequences:
        raise ValueError("no labelled lines to train on")
    n, longest, width = len(sequences), max(len(x) for x, _ in sequences), sequences[0][0].shape[1]
    x, y, on = np.zeros((longest, n, width)), np.zeros((longest, n), int), np.zeros((longest, n), bool)
    for i, (features, states) in enumerate(sequences):
        x[:len(features), i], y[:len(states), i], on[:len(features), i] = features, states, True
    lines = on.sum()
    pairs = on[1:]
    seen = np.zeros((2, 2))
    np.add.at(seen, (y[:-1][pairs], y[1:][pairs]), 1)
    theta, first, second = np.zeros(width + 4), np.zeros(width + 4), np.zeros(width + 4)
    for step in range(1, rounds + 1):
        weights, moves = theta[:width], theta[width:].reshape(2, 2)
        score = np.zeros((longest, n, 2))
        score[..., 1] = x @ weights
        ahead, behind = np.zeros((longest, n, 2)), np.zeros((longest, n, 2))
        ahead[0] = score[0]
        for t in range(1, longest):
            reach = np.logaddexp.reduce(ahead[t - 1][:, :, None] + moves, axis=1) + score[t]
            ahead[t] = np.where(on[t][:, None], reach, ahead[t - 1])
        for t in range(longest - 2, -1, -1):
            reach = np.logaddexp.reduce(moves + (score[t + 1] + behind[t + 1])[:, None, :], axis=2)
            behind[t] = np.where(on[t + 1][:, None], reach, 0)
        total = np.logaddexp.reduce(ahead[-1], axis=1)
        content = np.exp(ahead[..., 1] + behind[..., 1] - total) * on
        joint = np.exp(ahead[:-1, :, :, None] + moves + (score[1:] + behind[1:])[:, :, None, :]
                       - total[:, None, None])[pairs].sum(axis=0)
        slope = np.concatenate([np.einsum("tn,tnf->f", (y == 1) * on - content, x),
                                (seen - joint).ravel()]) / lines - penalty * theta
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope ** 2
        theta = theta + rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return LineCrf(theta[:width], theta[width:].reshape(2, 2))
