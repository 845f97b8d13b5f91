"""A small convolutional network over byte windows, with multiple kernel widths, max pooling and softmax."""

from functools import cached_property
from typing import NamedTuple

import numpy as np

from porchlight.llm.texts import concat_ranges

WINDOW_SIZE = 128
KERNEL_WIDTHS = (1, 2, 3, 4)
PADDING = 256

_VOCAB_SIZE = PADDING + 1
_MAX_KERNEL_WIDTH = max(KERNEL_WIDTHS)
_WINDOWS_PER_BATCH = 8
_ADAM_BETAS = (0.9, 0.999)


class TrainingConfig(NamedTuple):
    """Model size and training hyperparameters."""

    filters_per_width: int = 16
    steps: int = 400
    windows_per_step: int = 64
    learning_rate: float = 0.03
    seed: int = 0


def extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return one window per start offset, padded from its end offset, with extra bytes for the last kernel positions."""
    padded = np.concatenate([data, np.zeros(WINDOW_SIZE + _MAX_KERNEL_WIDTH, np.uint8)])
    windows = np.lib.stride_tricks.sliding_window_view(
        padded, WINDOW_SIZE + _MAX_KERNEL_WIDTH - 1
    )[starts].astype(np.int32)
    windows[np.arange(windows.shape[1]) >= (ends - starts)[:, None]] = PADDING
    return windows


def split_into_windows(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into windows covering every byte, and return the windows and the text index of each."""
    counts = -(-np.diff(offsets) // WINDOW_SIZE)
    text_ids = np.repeat(np.arange(len(counts)), counts)
    starts = offsets[text_ids] + WINDOW_SIZE * concat_ranges(
        np.zeros_like(counts), counts
    )
    return extract_windows(data, starts, offsets[text_ids + 1]), text_ids


class ByteNetwork:
    """Byte-level CNN. Inputs are one-hot, so ``filters[tap, byte]`` is a byte's contribution to each filter at that tap."""

    def __init__(
        self, num_classes: int, filters_per_width: int, rng: np.random.Generator
    ):
        widths = np.repeat(KERNEL_WIDTHS, filters_per_width)
        self._has_tap = (np.arange(_MAX_KERNEL_WIDTH)[:, None, None] < widths).astype(
            np.float32
        )
        self.filters = (
            rng.normal(0, 0.1, (_MAX_KERNEL_WIDTH, _VOCAB_SIZE, len(widths))).astype(
                np.float32
            )
            * self._has_tap
        )
        self.filter_bias = np.zeros(len(widths), np.float32)
        self.output = rng.normal(0, 0.1, (len(widths), num_classes)).astype(np.float32)
        self.output_bias = np.zeros(num_classes, np.float32)

    @property
    def parameters(self) -> list[np.ndarray]:
        """The trainable parameters."""
        return [self.filters, self.filter_bias, self.output, self.output_bias]

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return class probabilities for each window. Batches are small enough to fit in the CPU cache."""
        pooled = np.empty((len(windows), len(self.filter_bias)), np.float32)
        pairs = windows[:, :-1] * _VOCAB_SIZE + windows[:, 1:]
        first_table, second_table = self._pair_tables
        for start in range(0, len(windows), _WINDOWS_PER_BATCH):
            batch = pairs[start : start + _WINDOWS_PER_BATCH].T
            activations = first_table.take(batch[:WINDOW_SIZE], axis=0)
            activations += second_table.take(batch[2:], axis=0)
            activations.max(axis=0, out=pooled[start : start + _WINDOWS_PER_BATCH])
        return self._classify(pooled)[1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradient of the mean cross-entropy loss with respect to each of the ``parameters``."""
        activations = sum(
            self.filters[tap].take(windows.T[tap : tap + WINDOW_SIZE], axis=0)
            for tap in range(_MAX_KERNEL_WIDTH)
        )
        max_positions = activations.argmax(axis=0)
        hidden, logit_grad = self._classify(activations.max(axis=0))
        logit_grad[np.arange(len(windows)), labels] -= 1
        logit_grad /= len(windows)
        pooled_grad = logit_grad @ self.output.T * (hidden > 0)
        # Max pooling propagates the gradient only to the bytes at each filter's argmax position.
        filter_grad = np.zeros_like(self.filters)
        for tap in range(_MAX_KERNEL_WIDTH):
            bytes_at_max = np.take_along_axis(windows, max_positions + tap, axis=1)
            np.add.at(
                filter_grad[tap],
                (bytes_at_max, np.arange(max_positions.shape[1])),
                pooled_grad,
            )
        return [
            filter_grad * self._has_tap,
            pooled_grad.sum(axis=0),
            hidden.T @ logit_grad,
            logit_grad.sum(axis=0),
        ]

    @cached_property
    def _pair_tables(self) -> list[np.ndarray]:
        """Precomputed sums of the first two and last two taps for every byte pair, halving the number of lookups."""
        return [
            (self.filters[tap][:, None] + self.filters[tap + 1]).reshape(
                _VOCAB_SIZE**2, -1
            )
            for tap in (0, 2)
        ]

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self.filter_bias, 0)
        logits = hidden @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return hidden, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def train_network(
    data: np.ndarray, offsets: np.ndarray, labels: np.ndarray, config: TrainingConfig
) -> ByteNetwork:
    """Train a network with Adam on random windows of non-empty texts, using class-balanced sampling.

    Half of the windows are truncated so that the network learns to be less confident on short inputs.
    """
    rng = np.random.default_rng(config.seed)
    class_sizes = np.bincount(labels)
    network = ByteNetwork(len(class_sizes), config.filters_per_width, rng)
    sample_probs = 1 / (class_sizes[labels] * len(class_sizes))
    batches = rng.choice(
        len(labels), (config.steps, config.windows_per_step), p=sample_probs
    )
    moments = [
        (np.zeros_like(param), np.zeros_like(param)) for param in network.parameters
    ]
    beta1, beta2 = _ADAM_BETAS
    for step, text_ids in enumerate(batches, 1):
        sizes = np.minimum(
            rng.integers(1, 2 * WINDOW_SIZE, len(text_ids)),
            offsets[text_ids + 1] - offsets[text_ids],
        )
        starts = rng.integers(offsets[text_ids], offsets[text_ids + 1] - sizes + 1)
        gradients = network.gradients(
            extract_windows(data, starts, starts + sizes), labels[text_ids]
        )
        learning_rate = config.learning_rate * (1 - (step - 1) / config.steps)
        for param, gradient, (first_moment, second_moment) in zip(
            network.parameters, gradients, moments
        ):
            first_moment += (1 - beta1) * (gradient - first_moment)
            second_moment += (1 - beta2) * (gradient**2 - second_moment)
            param -= (
                learning_rate
                * first_moment
                / (1 - beta1**step)
                / (np.sqrt(second_moment / (1 - beta2**step)) + 1e-8)
            )
    return network
