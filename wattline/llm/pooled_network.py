"""A small convolutional text classifier in numpy.

Tokens (bytes or hashed words) have embeddings; filters of several widths run
over them. The largest response of each filter is taken in overlapping chunks
that cover the whole text, and the mean and the maximum over the chunks go into
one logistic output. Training is plain back-propagation over a stream of texts.
Scoring adds up table entries, since a filter over embeddings is a sum of one
table lookup per token. Both run inside tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import batched

import numpy as np

_SEGMENT = 1 << 15


class PooledNetwork:
    """``slots`` token ids per position, each below ``vocabulary``; chunks are two steps of ``hop`` positions."""

    def __init__(self, vocabulary: int, widths: Sequence[int], filters: int, hop: int, slots: int = 1, size: int = 8, seed: int = 0):
        random = np.random.default_rng(seed)
        self.widths, self.filters, self.hop, self.slots = tuple(widths), filters, hop, slots
        features = 2 * filters * len(self.widths) + 1
        self.weights = {
            "embedding": random.normal(0, 0.3, (vocabulary * slots, size)).astype(np.float32),
            "output": random.normal(0, 0.1, features).astype(np.float32),
            "bias": np.zeros(1, np.float32),
        }
        for width in self.widths:
            self.weights[f"filter{width}"] = random.normal(0, 0.3, (width, size, filters)).astype(np.float32)
        self._tables = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_tables": None}

    def _chunks(self, steps: np.ndarray) -> np.ndarray:
        return np.maximum(steps[:-1], steps[1:]) if len(steps) > 1 else steps

    def features(self, ids: np.ndarray) -> np.ndarray:
        """Pooled responses to a text of token ids, shape (positions, slots)."""
        if self._tables is None:
            self._tables = {w: [self.weights["embedding"] @ part for part in self.weights[f"filter{w}"]] for w in self.widths}
        pooled = []
        for width in self.widths:
            padded = np.concatenate([ids, np.zeros((max(0, width - len(ids)), self.slots), ids.dtype)]) if len(ids) < width else ids
            steps, positions = [], len(padded) - width + 1
            segment = max(_SEGMENT // self.hop, 1) * self.hop
            for start in range(0, positions, segment):
                n = min(segment, positions - start)
                total = np.zeros((n, self.filters), np.float32)
                for i, table in enumerate(self._tables[width]):
                    for slot in range(self.slots):
                        total += table.take(padded[start + i : start + i + n, slot], axis=0)
                steps.append(np.maximum.reduceat(total, np.arange(0, n, self.hop), axis=0))
            chunks = self._chunks(np.concatenate(steps))
            pooled += [chunks.mean(axis=0), chunks.max(axis=0)]
        return np.concatenate([*pooled, [np.log1p(len(ids)) / 10]]).astype(np.float32)

    def logit(self, ids: np.ndarray) -> float:
        return float(self.features(ids) @ self.weights["output"] + self.weights["bias"][0])

    def _gradients(self, ids: np.ndarray, label: float, weight: float, into: dict[str, np.ndarray]) -> None:
        """Add the gradient of one text's loss to ``into``."""
        w = self.weights
        short = max(self.widths) - len(ids)
        ids = np.concatenate([ids, np.zeros((short, self.slots), ids.dtype)]) if short > 0 else ids
        found = {width: [] for width in self.widths}
        segment = max(_SEGMENT // self.hop, 1) * self.hop
        for start in range(0, len(ids), segment):
            part = ids[start : start + segment + max(self.widths) - 1]
            x = w["embedding"].take(part[:, 0], axis=0)
            for slot in range(1, self.slots):
                x += w["embedding"].take(part[:, slot], axis=0)
            for width in self.widths:
                n = min(segment, len(x) - width + 1)
                if n > 0:
                    response = sum(x[i : i + n] @ w[f"filter{width}"][i] for i in range(width))
                    at = np.stack([s + response[s : s + self.hop].argmax(axis=0) for s in range(0, n, self.hop)])
                    found[width].append((start + at, np.take_along_axis(response, at, axis=0)))
        seen, pooled = [], []
        for width in self.widths:
            best, value = (np.concatenate(parts) for parts in zip(*found[width], strict=True))
            if len(best) > 1:
                later = value[1:] > value[:-1]
                best, value = np.where(later, best[1:], best[:-1]), np.where(later, value[1:], value[:-1])
            seen.append((width, best, value.argmax(axis=0)))
            pooled += [value.mean(axis=0), value.max(axis=0)]
        size = w["embedding"].shape[1]
        features = np.concatenate([*pooled, [np.log1p(len(ids)) / 10]])
        error = weight * (1 / (1 + np.exp(-np.clip(features @ w["output"] + w["bias"][0], -30, 30))) - label)
        into["output"] += error * features
        into["bias"] += error
        at = 0
        for width, best, top in seen:
            share = np.tile(error * w["output"][at : at + self.filters] / len(best), (len(best), 1))
            share[top, np.arange(self.filters)] += error * w["output"][at + self.filters : at + 2 * self.filters]
            at += 2 * self.filters
            for i in range(width):
                into[f"filter{width}"][i] += np.einsum("kf,kfd->df", share, w["embedding"][ids[best + i]].sum(axis=2))
                back = (share[:, :, None] * w[f"filter{width}"][i].T[None]).astype(np.float32).ravel()
                for slot in range(self.slots):
                    # Adding to a flat array is several times faster than adding rows.
                    np.add.at(into["embedding"].reshape(-1), (ids[best + i, slot, None].astype(np.int64) * size + np.arange(size)).ravel(), back)

    def start_from_counts(self, with_token: np.ndarray, totals: np.ndarray, prior: float = 3.0) -> None:
        """Let the first embedding value be how much likelier a token is in texts of label 1, as log odds.

        ``with_token`` counts the texts that hold each token, one row per label; ``totals`` counts all texts per label.
        """
        shares = np.log((with_token + prior) / (totals[:, None] + 2 * prior))
        self.weights["embedding"][:, 0] = shares[1] - shares[0]
        for width in self.widths:
            self.weights[f"filter{width}"][:, 0, 0] = 1

    def fit(self, texts: Iterable[tuple[np.ndarray, int]], label_weights: Sequence[float], batch: int, done: int, updates: int) -> None:
        """Steps of Adam on the logistic loss, one per ``batch`` of (token ids, label).

        The rate falls to nothing over ``updates`` steps, of which ``done`` were taken before.
        """
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step, rows in enumerate(batched(texts, batch), 1):
            gradients = {k: np.zeros_like(v) for k, v in self.weights.items()}
            for ids, label in rows:
                self._gradients(ids, label, label_weights[label] / len(rows), gradients)
            scale = 0.01 * max(1 - (done + step - 1) / updates, 0) / (1 - 0.9**step)
            for k, g in gradients.items():
                first[k] *= 0.9
                first[k] += 0.1 * g
                second[k] *= 0.99
                second[k] += 0.01 * np.square(g, out=g)
                # In place, as the embeddings are many.
                np.sqrt(np.multiply(second[k], 1 / (1 - 0.99**step), out=g), out=g)
                g += 1e-6
                np.divide(first[k], g, out=g)
                g *= scale
                self.weights[k] -= g
        self._tables = None
