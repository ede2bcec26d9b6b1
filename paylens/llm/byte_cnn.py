"""A small byte-level CNN text classifier with backpropagation, implemented in NumPy.

Each text is split into overlapping chunks. Bytes are embedded, convolved with a filter bank and
max-pooled within each chunk. The results are mean- and max-pooled across chunks, then passed
through one hidden layer to produce a probability.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from paylens.llm.arrays import (
    chunk_rows,
    flatten_values,
    lengths_to_offsets,
    element_row_indices,
)

EMBEDDING_DIM = 4
FILTER_WIDTH = 6
NUM_FILTERS = 32
HIDDEN_DIM = 16
CHUNK_STRIDE = 256

_CHUNK_SIZE = CHUNK_STRIDE + FILTER_WIDTH - 1
_PADDING_ID = 256
_CHUNKS_PER_BATCH = 16
_TEXTS_PER_BATCH = 32
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 0.05


def _chunk_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the chunks of all texts and their offsets. Every receptive field fits in some chunk.

    Texts are padded on both sides so that every filter tap also covers the first and last bytes.
    A text's last chunk ends with that padding, unless the text is shorter than one chunk.
    """
    data, offsets = flatten_values(texts)
    sizes = np.diff(offsets)
    padding = FILTER_WIDTH - 1
    text_idx, starts, _ = chunk_rows(sizes + padding, CHUNK_STRIDE)
    starts = np.minimum(starts, np.maximum(sizes[text_idx] + padding - CHUNK_STRIDE, 0))
    windows = np.lib.stride_tricks.sliding_window_view(
        np.pad(data, (padding, _CHUNK_SIZE)), _CHUNK_SIZE
    )
    chunks = windows[offsets[text_idx] + starts].astype(np.int16)
    boundary_idx = np.flatnonzero(
        (starts < padding) | (starts + CHUNK_STRIDE > sizes[text_idx])
    )
    positions = starts[boundary_idx, None] + np.arange(-padding, CHUNK_STRIDE)
    in_bounds = (positions >= 0) & (positions < sizes[text_idx[boundary_idx], None])
    chunks[boundary_idx] = np.where(in_bounds, chunks[boundary_idx], _PADDING_ID)
    return chunks, lengths_to_offsets(np.bincount(text_idx))


@dataclass(frozen=True)
class ByteCnn:
    """A byte-level CNN with its weights keyed by name."""

    weights: dict[str, np.ndarray]

    @classmethod
    def untrained(cls, rng: np.random.Generator, prior: float = 0.5) -> "ByteCnn":
        """Initialize a random network whose output layer predicts ``prior`` for every text."""
        fan_in = FILTER_WIDTH * EMBEDDING_DIM
        weights = {
            "embedding": rng.normal(0, 1, (EMBEDDING_DIM, _PADDING_ID + 1)),
            "filters": rng.normal(
                0, 0.5 * fan_in**-0.5, (NUM_FILTERS, EMBEDDING_DIM, FILTER_WIDTH)
            ),
            "filter_bias": np.full(NUM_FILTERS, -1.0),
            "hidden": rng.normal(
                0, (2 * NUM_FILTERS) ** -0.5, (2 * NUM_FILTERS, HIDDEN_DIM)
            ),
            "hidden_bias": np.zeros(HIDDEN_DIM),
            "output": np.zeros(HIDDEN_DIM),
            "output_bias": np.log([prior / (1 - prior)]),
        }
        return cls(
            {name: values.astype(np.float32) for name, values in weights.items()}
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text. Nulls are treated as empty texts."""
        chunks, offsets = _chunk_texts(texts)
        maxima = np.concatenate(
            [block.max(axis=2).T for block in self._responses(chunks)]
        )
        return self._combine(maxima, offsets)[-1]

    def gradients(self, texts: pa.Array, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Return the gradient of the batch's mean cross-entropy with respect to each weight."""
        w = self.weights
        chunks, offsets = _chunk_texts(texts)
        results = [
            (block.max(axis=2).T, block.argmax(axis=2).T)
            for block in self._responses(chunks)
        ]
        maxima, max_positions = (np.concatenate(parts) for parts in zip(*results))
        pooled, hidden, probabilities = self._combine(maxima, offsets)

        d_logit = (probabilities - labels) / len(labels)
        d_hidden = np.outer(d_logit, w["output"]) * (1 - hidden**2)
        d_mean, d_max = np.split(d_hidden @ w["hidden"].T, 2, axis=1)
        counts = np.diff(offsets)
        text_idx = element_row_indices(counts)
        is_max = maxima == np.maximum.reduceat(maxima, offsets[:-1])[text_idx]
        ties = np.add.reduceat(is_max, offsets[:-1])
        d_maxima = (d_mean / counts[:, None])[text_idx] + is_max * (d_max / ties)[
            text_idx
        ]

        # Max pooling only propagates gradients to the bytes at each filter's maximum activation.
        taps = max_positions[:, :, None] + np.arange(FILTER_WIDTH)
        byte_ids = chunks[np.arange(len(chunks))[:, None, None], taps]
        shape = (NUM_FILTERS, FILTER_WIDTH, _PADDING_ID + 1)
        flat_idx = (
            byte_ids
            + np.arange(NUM_FILTERS * FILTER_WIDTH).reshape(shape[:2]) * shape[2]
        )
        d_flat = np.repeat(d_maxima, FILTER_WIDTH)
        d_taps = np.bincount(flat_idx.ravel(), d_flat, np.prod(shape)).reshape(shape)
        return {
            "embedding": np.einsum("fkb,fek->eb", d_taps, w["filters"]),
            "filters": np.einsum("fkb,eb->fek", d_taps, w["embedding"]),
            "filter_bias": (d_mean + d_max).sum(axis=0),
            "hidden": pooled.T @ d_hidden,
            "hidden_bias": d_hidden.sum(axis=0),
            "output": hidden.T @ d_logit,
            "output_bias": d_logit.sum(keepdims=True),
        }

    def _responses(self, chunks: np.ndarray):
        """Yield convolution outputs of shape (filter, chunk, position) for each batch of chunks."""
        filters = self.weights["filters"].reshape(NUM_FILTERS, -1)
        for start in range(0, len(chunks), _CHUNKS_PER_BATCH):
            batch = chunks[start : start + _CHUNKS_PER_BATCH]
            embedded = self.weights["embedding"].take(batch, axis=1)
            taps = np.stack(
                [embedded[..., k : k + CHUNK_STRIDE] for k in range(FILTER_WIDTH)], 1
            )
            responses = filters @ taps.reshape(filters.shape[1], -1)
            yield responses.reshape(NUM_FILTERS, len(batch), CHUNK_STRIDE)

    def _combine(self, maxima: np.ndarray, offsets: np.ndarray):
        w = self.weights
        maxima = maxima.astype(np.float64) + w["filter_bias"]
        means = np.add.reduceat(maxima, offsets[:-1]) / np.diff(offsets)[:, None]
        pooled = np.hstack([means, np.maximum.reduceat(maxima, offsets[:-1])])
        hidden = np.tanh(pooled @ w["hidden"] + w["hidden_bias"])
        return (
            pooled,
            hidden,
            1 / (1 + np.exp(-(hidden @ w["output"] + w["output_bias"]))),
        )


def train(texts: pa.Array, labels: np.ndarray, steps: int, seed: int) -> ByteCnn:
    """Train a network with AdamW on random mini-batches of whole texts.

    With fewer than two distinct labels, training is skipped and the network always predicts the
    label mean, Laplace-smoothed towards 0.5.
    """
    rng = np.random.default_rng(seed)
    network = ByteCnn.untrained(rng, (labels.sum() + 1) / (len(labels) + 2))
    if len(np.unique(labels)) < 2:
        return network
    exp_avg = dict.fromkeys(network.weights, 0.0)
    exp_avg_sq = dict.fromkeys(network.weights, 0.0)
    for step in range(1, steps + 1):
        batch = rng.choice(
            len(labels), min(_TEXTS_PER_BATCH, len(labels)), replace=False
        )
        lr = _LEARNING_RATE * min(1.0, 2 * (1 - (step - 1) / steps))
        for name, gradient in network.gradients(
            texts.take(batch), labels[batch]
        ).items():
            exp_avg[name] = 0.9 * exp_avg[name] + 0.1 * gradient
            exp_avg_sq[name] = 0.99 * exp_avg_sq[name] + 0.01 * gradient**2
            denom = np.sqrt(exp_avg_sq[name] / (1 - 0.99**step)) + 1e-6
            param = network.weights[name]
            param -= lr * (
                exp_avg[name] / (1 - 0.9**step) / denom + _WEIGHT_DECAY * param
            )
    return network
