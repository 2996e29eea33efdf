"""A small convolutional network over bytes, trained and run in numpy.

Each byte becomes a learned vector. Filters look at chunks of two neighbouring
blocks of bytes, so chunks overlap by half and cover a text from its first to
its last byte. Each filter keeps its largest response over the whole text, and
a logistic unit combines these into one probability.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

BLOCK = 8  # bytes; a chunk is two blocks
WIDTH = 8  # numbers per byte vector
FILTERS = 24
BATCH_BYTES = 100_000  # whole blocks
TRAINING_PASSES = 15_000  # texts seen in training, counting repeats: small samples are seen more often
TRAINING_VOLUME = 120_000_000  # bytes after which no further pass begins


class ByteNetwork:
    def __init__(self, seed: int = 0):
        draw = np.random.default_rng(seed).normal
        self.weights = {
            "bytes": draw(0, 0.5, (256, WIDTH)).astype(np.float32),
            "filters": draw(0, 0.1, (2, BLOCK * WIDTH, FILTERS)).astype(np.float32),
            "shift": np.zeros(FILTERS, np.float32),
            "combine": draw(0, 0.1, FILTERS).astype(np.float32),
            "bias": np.zeros(1, np.float32),
        }

    @staticmethod
    def blocks(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Texts one after another, each filled with zeros to whole blocks, two at least; and each first block."""
        counts = np.array([max(2, -(-len(text) // BLOCK)) for text in texts])
        joined = b"".join(text.ljust(n * BLOCK, b"\0") for text, n in zip(texts, counts.tolist(), strict=True))
        return np.frombuffer(joined, np.uint8).reshape(-1, BLOCK), np.cumsum([0, *counts[:-1]])

    def responses(self, blocks: np.ndarray) -> np.ndarray:
        """Response of every filter to the chunk that starts at each block but the last."""
        vectors = self.weights["bytes"].take(blocks, axis=0, mode="clip").reshape(len(blocks), -1)
        return (vectors @ self.weights["filters"][0])[:-1] + (vectors @ self.weights["filters"][1])[1:]

    def pooled(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        blocks, first = self.blocks(texts)
        found = self.responses(blocks)
        found[first[1:] - 1] = -np.inf  # chunks that would span two texts
        return np.maximum.reduceat(found, first), found, blocks

    @staticmethod
    def _parts(texts: Sequence[bytes]) -> Iterator[tuple[list[int], list[bytes]]]:
        """(numbers of the texts, their bytes), a bounded number of bytes at a time.

        Very long texts go in parts that share one block, so no chunk is missed.
        """
        numbers, held, held_bytes = [], [], 0
        for number, text in enumerate(texts):
            for at in range(0, max(1, len(text) - BLOCK), BATCH_BYTES):
                numbers.append(number)
                held.append(text[at : at + BATCH_BYTES + BLOCK])
                held_bytes += len(held[-1])
                if held_bytes >= BATCH_BYTES:
                    yield numbers, held
                    numbers, held, held_bytes = [], [], 0
        if held:
            yield numbers, held

    def probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        """Probability of label 1 for each text."""
        largest = np.full((len(texts), FILTERS), -np.inf, np.float32)
        for numbers, parts in self._parts(texts):
            np.maximum.at(largest, numbers, self.pooled(parts)[0])
        return self._combine(largest)

    def _strongest(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """For each text and filter the largest response, and the two blocks that give it."""
        largest = np.full((len(texts), FILTERS), -np.inf, np.float32)
        chosen = np.zeros((len(texts), FILTERS, 2, BLOCK), np.uint8)
        for numbers, parts in self._parts(texts):
            _, found, blocks = self.pooled(parts)
            ends = np.cumsum([max(2, -(-len(part) // BLOCK)) for part in parts]).tolist()
            for number, start, end in zip(numbers, [0, *ends], ends, strict=False):
                best = start + found[start : end - 1].argmax(axis=0)
                responses = found[best, np.arange(FILTERS)]
                better = responses > largest[number]
                largest[number, better] = responses[better]
                chosen[number, better] = blocks[best[better, None] + [0, 1]]
        return largest, chosen

    def _combine(self, largest: np.ndarray) -> np.ndarray:
        hidden = np.tanh(largest + self.weights["shift"])
        return 1 / (1 + np.exp(-(hidden @ self.weights["combine"] + self.weights["bias"]).astype(float)))

    def fit(self, texts: Sequence[bytes], labels: Sequence[int], batch: int = 32, rate: float = 0.01):
        """Adam on the logistic loss; only the chunk with a filter's largest response passes its gradient on."""
        epochs = min(-(-TRAINING_PASSES // len(texts)), -(-TRAINING_VOLUME // max(1, sum(map(len, texts)))))
        truth, order = np.asarray(labels, np.float32), np.random.default_rng(1)
        moments = {k: (np.zeros_like(w), np.zeros_like(w)) for k, w in self.weights.items()}
        step = 0
        for epoch in range(epochs):
            for rows in np.array_split(order.permutation(len(texts)), -(-len(texts) // batch)):
                step += 1
                for name, slope in self._slopes([texts[r] for r in rows], truth[rows]).items():
                    mean, square = moments[name]
                    mean += 0.1 * (slope - mean)
                    square += 0.001 * (slope * slope - square)
                    scaled = mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
                    self.weights[name] -= (rate * (1 - epoch / epochs)) * scaled
        return self

    def _slopes(self, texts: list[bytes], truth: np.ndarray) -> dict[str, np.ndarray]:
        largest, strongest = self._strongest(texts)
        w = self.weights
        hidden = np.tanh(largest + w["shift"])
        error = ((self._combine(largest) - truth) / len(texts)).astype(np.float32)
        inner = error[:, None] * w["combine"] * (1 - hidden**2)
        slopes = {"combine": hidden.T @ error, "bias": error.sum(keepdims=True), "shift": inner.sum(axis=0)}
        slopes["filters"], slopes["bytes"] = np.zeros_like(w["filters"]), np.zeros_like(w["bytes"])
        for half in (0, 1):
            chosen = strongest[:, :, half]  # (texts, filters, bytes of a block)
            vectors = w["bytes"][chosen].reshape(*largest.shape, -1)
            slopes["filters"][half] = np.einsum("tfi,tf->if", vectors, inner)
            back = (inner[..., None] * w["filters"][half].T).reshape(*chosen.shape, WIDTH)
            np.add.at(slopes["bytes"], chosen.ravel(), back.reshape(-1, WIDTH))
        return slopes
