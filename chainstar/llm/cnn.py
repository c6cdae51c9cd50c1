"""A small convolutional network over short sequences of symbols, in numpy.

Symbols are embedded, filters of several widths slide over them, each filter
keeps its strongest response, and a softmax layer turns those into class
probabilities. Training uses Adam; only the strongest position of each filter
receives a gradient, which keeps a step cheap.
"""

from __future__ import annotations

import copy
from collections.abc import Iterable

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view


class SequenceCNN:
    """Network over integer arrays of shape ``(rows, length)``; symbol 0 is padding."""

    def __init__(self, symbols: int, classes: int, widths: tuple[int, ...] = (2, 3, 4),
                 filters: int = 8, size: int = 8, seed: int = 5):
        draw = np.random.default_rng(seed)
        self.widths, self.filters, self.size = widths, filters, size
        self.layers = {"embed": draw.normal(0, 0.5, (symbols, size)),
                       "out": draw.normal(0, 0.3, (len(widths) * filters, classes)),
                       "out_bias": np.zeros(classes)}
        for w in widths:
            self.layers[f"w{w}"] = draw.normal(0, 1 / np.sqrt(w * size), (w * size, filters))
            self.layers[f"b{w}"] = np.zeros(filters)
        self.layers = {k: v.astype(np.float32) for k, v in self.layers.items()}

    def _windows(self, embedded: np.ndarray, width: int) -> np.ndarray:
        rows, length, size = embedded.shape
        view = sliding_window_view(embedded.reshape(rows, length * size), width * size, axis=1)
        return view[:, ::size]

    def _responses(self, x: np.ndarray):
        embedded = self.layers["embed"][x]
        for w in self.widths:
            windows = self._windows(embedded, w)
            yield w, windows, windows.reshape(-1, w * self.size) @ self.layers[f"w{w}"]

    @staticmethod
    def _softmax(z: np.ndarray) -> np.ndarray:
        z = np.exp(z - z.max(1, keepdims=True))
        return z / z.sum(1, keepdims=True)

    def probabilities(self, x: np.ndarray, batch: int = 64) -> np.ndarray:
        """Class probabilities per row.

        A filter's response is a sum of one value per symbol and place, so these
        are looked up in small tables instead of multiplying matrices again.
        """
        tables = {w: [self.layers["embed"] @ part for part in np.split(self.layers[f"w{w}"], w)]
                  for w in self.widths}
        out = [np.zeros((0, len(self.layers["out_bias"])), np.float32)]
        for at in range(0, len(x), batch):
            part = np.ascontiguousarray(x[at:at + batch].T).astype(np.intp)
            pooled = []
            for w, own in tables.items():
                span = len(part) - w + 1
                total = own[0].take(part[:span], 0)
                for j in range(1, w):
                    total += own[j].take(part[j:j + span], 0)
                pooled.append(np.maximum(total.max(0) + self.layers[f"b{w}"], 0))
            out.append(self._softmax(np.concatenate(pooled, 1) @ self.layers["out"]
                                     + self.layers["out_bias"]))
        return np.concatenate(out)

    def _gradients(self, x: np.ndarray, target: np.ndarray) -> dict[str, np.ndarray]:
        rows = np.arange(len(x))[:, None]
        pooled, kept = [], []
        for w, windows, y in self._responses(x):
            y = y.reshape(len(x), -1, self.filters)
            best = y.argmax(1)
            pooled.append(np.take_along_axis(y, best[:, None], 1)[:, 0] + self.layers[f"b{w}"])
            kept.append((w, best, windows[rows, best]))
        before = np.concatenate(pooled, 1)
        hidden = np.maximum(before, 0)
        wrong = self._softmax(hidden @ self.layers["out"] + self.layers["out_bias"])
        wrong[np.arange(len(x)), target] -= 1
        wrong /= len(x)
        grads = {"out": hidden.T @ wrong, "out_bias": wrong.sum(0),
                 "embed": np.zeros_like(self.layers["embed"])}
        back = (wrong @ self.layers["out"].T) * (before > 0)
        for i, (w, best, seen) in enumerate(kept):
            own = back[:, i * self.filters:(i + 1) * self.filters]
            grads[f"w{w}"] = np.einsum("rf,rfk->kf", own, seen)
            grads[f"b{w}"] = own.sum(0)
            deep = (own[:, :, None] * self.layers[f"w{w}"].T[None]).reshape(-1, w, self.size)
            symbols = x[rows[:, :, None], best[:, :, None] + np.arange(w)].reshape(-1, w).astype(np.intp)
            places = symbols[:, :, None] * self.size + np.arange(self.size)
            np.add.at(grads["embed"].reshape(-1), places.ravel(), deep.ravel())
        return grads

    def fit(self, x: np.ndarray, target: np.ndarray, steps: int = 600, batch: int = 64,
            rate: float = 0.01, seed: int = 6) -> SequenceCNN:
        """Train on rows ``x`` with class numbers ``target``; classes are drawn evenly."""
        draw = np.random.default_rng(seed)
        groups = [np.flatnonzero(target == c) for c in np.unique(target)]
        return self._descend(x, target, (np.concatenate([draw.choice(g, max(1, batch // len(groups))) for g in groups])
                                         for _ in range(steps)), steps, rate)

    def go_over(self, x: np.ndarray, target: np.ndarray, batch: int = 256, rate: float = 0.002,
                seed: int = 6) -> SequenceCNN:
        """Train further on every row once, in a shuffled order."""
        order = np.random.default_rng(seed).permutation(len(x))
        steps = -(-len(x) // batch)
        return self._descend(x, target, (order[i * batch:(i + 1) * batch] for i in range(steps)), steps, rate)

    def _descend(self, x: np.ndarray, target: np.ndarray, batches: Iterable[np.ndarray], steps: int,
                 rate: float) -> SequenceCNN:
        mean = {k: np.zeros_like(v) for k, v in self.layers.items()}
        square = {k: np.zeros_like(v) for k, v in self.layers.items()}
        for step, rows in enumerate(batches, 1):
            pace = rate * min(1.0, 2 * (1 - step / (steps + 1)))
            for k, g in self._gradients(x[rows], target[rows]).items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g * g
                self.layers[k] -= (pace * (mean[k] / (1 - 0.9**step))
                                   / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-7)).astype(np.float32)
        return self

    def weights(self) -> np.ndarray:
        """All weights in one row."""
        return np.concatenate([v.ravel() for v in self.layers.values()])

    def with_weights(self, weights: np.ndarray) -> SequenceCNN:
        """A network of this shape with other ``weights``."""
        other, at = copy.copy(self), 0
        other.layers = {}
        for k, v in self.layers.items():
            other.layers[k] = np.asarray(weights[at:at + v.size], np.float32).reshape(v.shape).copy()
            at += v.size
        return other
