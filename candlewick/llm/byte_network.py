"""A small byte-level convolutional network (based on Kim, 2014), implemented in NumPy.

The network consists of a byte embedding, convolution filters of several widths, max pooling over
each window, and a softmax layer that outputs class probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Padding symbol, in addition to the 256 byte values. Its embedding is fixed at zero.
PADDING = 256

_MIN_CROP_LENGTH = 6
_SHORT_CROP_FRACTION = 0.3


@dataclass(frozen=True)
class NetworkSettings:
    """Network architecture and training hyperparameters."""

    window_bytes: int = 128
    embedding_size: int = 8
    widths: tuple[int, ...] = (2, 3, 4)
    filters_per_width: int = 16
    steps: int = 500
    batch_windows: int = 64
    learning_rate: float = 0.02
    seed: int = 0


class ByteNetwork(NamedTuple):
    """Network weights. Narrower filters are zero-padded to the maximum width."""

    embedding: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    output: np.ndarray
    intercept: np.ndarray

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each window."""
        return self._classify(self._convolve(windows)[1].max(axis=0))[1]

    def gradient(self, windows: np.ndarray, labels: np.ndarray) -> ByteNetwork:
        """Return the mean cross-entropy gradient, backpropagated through each filter's argmax."""
        patches, activations = self._convolve(windows)
        max_positions = activations.argmax(axis=0)
        rows = np.arange(len(windows))[:, None]
        hidden, grad_logits = self._classify(activations.max(axis=0))
        grad_logits[rows[:, 0], labels] -= 1
        grad_logits /= len(windows)
        grad_pooled = (grad_logits @ self.output.T) * (hidden > 0)
        grad_patches = grad_pooled[:, :, None] * self.filters.T
        symbols = self._padded(windows)[
            rows[:, :, None], max_positions[:, :, None] + np.arange(self.width)
        ]
        grads_by_dim = grad_patches.reshape(symbols.size, -1).T
        grad_embedding = [
            np.bincount(symbols.ravel(), grad, PADDING + 1) for grad in grads_by_dim
        ]
        return ByteNetwork(
            np.stack(grad_embedding, axis=1),
            np.einsum("bfk,bf->kf", patches[max_positions, rows], grad_pooled),
            grad_pooled.sum(axis=0),
            hidden.T @ grad_logits,
            grad_logits.sum(axis=0),
        )

    @property
    def width(self) -> int:
        """The maximum filter width, in bytes."""
        return len(self.filters) // self.embedding.shape[1]

    def _padded(self, windows: np.ndarray) -> np.ndarray:
        return np.hstack(
            [windows, np.full((len(windows), self.width - 1), PADDING, windows.dtype)]
        )

    def _convolve(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the input patches and filter activations, indexed by position and then window."""
        embedded = self.embedding.take(self._padded(windows), axis=0).reshape(
            len(windows), -1
        )
        views = sliding_window_view(embedded, len(self.filters), axis=1)
        patches = np.ascontiguousarray(
            views[:, :: self.embedding.shape[1]].swapaxes(0, 1)
        )
        activations = patches.reshape(-1, len(self.filters)) @ self.filters
        return patches, activations.reshape(*patches.shape[:2], -1)

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self.bias, 0)
        logits = hidden @ self.output + self.intercept
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return hidden, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def extract_windows(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, window_size: int
) -> np.ndarray:
    """Return one row per slice of ``data``, right-padded to ``window_size`` with ``PADDING``."""
    positions = np.arange(window_size)
    symbols = data.take(starts[:, None] + positions, mode="clip").astype(np.int16)
    symbols[positions >= lengths[:, None]] = PADDING
    return symbols


def train_network(
    data: np.ndarray, borders: np.ndarray, labels: np.ndarray, settings: NetworkSettings
) -> ByteNetwork:
    """Train a network with Adam on random windows of the texts delimited by ``borders``.

    Some windows are truncated, so that it also learns to classify short texts and trailing windows.
    """
    rng = np.random.default_rng(settings.seed)
    network = _initialise_network(rng, int(labels.max()) + 1, settings)
    trainable_masks = ByteNetwork(
        network.embedding != 0, network.filters != 0, True, True, True
    )
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    text_sizes = np.diff(borders)
    window_size = settings.window_bytes
    batch_size = settings.batch_windows
    for step in range(1, settings.steps + 1):
        text_indices = rng.integers(len(labels), size=batch_size)
        crop_lengths = rng.integers(
            min(_MIN_CROP_LENGTH, window_size), window_size + 1, batch_size
        )
        lengths = np.where(
            rng.random(batch_size) < _SHORT_CROP_FRACTION, crop_lengths, window_size
        )
        lengths = np.minimum(lengths, text_sizes[text_indices])
        starts = borders[text_indices] + rng.integers(
            text_sizes[text_indices] - lengths + 1
        )
        grads = network.gradient(
            extract_windows(data, starts, lengths, window_size), labels[text_indices]
        )
        learning_rate = settings.learning_rate * (1 - (step - 1) / settings.steps)
        learning_rate *= (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        for weights, grad, m, v, mask in zip(
            network, grads, first_moments, second_moments, trainable_masks
        ):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad * grad - v)
            weights -= learning_rate * mask * m / (np.sqrt(v) + 1e-8)
    return network


def _initialise_network(
    rng: np.random.Generator, num_classes: int, settings: NetworkSettings
) -> ByteNetwork:
    fan_in = (
        np.repeat(settings.widths, settings.filters_per_width) * settings.embedding_size
    )
    embedding = rng.normal(size=(PADDING + 1, settings.embedding_size)) * 0.5
    embedding[PADDING] = 0
    width_mask = np.arange(fan_in.max())[:, None] < fan_in
    filters = rng.normal(size=width_mask.shape) * width_mask / np.sqrt(fan_in)
    output = rng.normal(size=(len(fan_in), num_classes)) / len(fan_in)
    params = embedding, filters, np.zeros(len(fan_in)), output, np.zeros(num_classes)
    return ByteNetwork(*(param.astype(np.float32) for param in params))
