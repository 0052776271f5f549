"""A small convolutional network over byte windows (based on Kim, 2014).

The layers are a byte embedding, convolutions of several widths, global max pooling, and a softmax
output that gives class probabilities.
"""

from dataclasses import dataclass

import numpy as np

PADDING = 256

_ADAM_DECAYS = (0.9, 0.999)


@dataclass(frozen=True)
class NetworkConfig:
    """Architecture and training hyperparameters."""

    window: int = 128
    embedding: int = 8
    widths: tuple[int, ...] = (2, 3, 4)
    filters_per_width: int = 16
    steps: int = 600
    batch: int = 64
    rate: float = 0.03
    seed: int = 0


@dataclass(frozen=True)
class ByteNetwork:
    """Network weights. Narrower filters are right-padded with zeros to the largest width."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_biases: np.ndarray
    output: np.ndarray
    output_biases: np.ndarray

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return class probabilities for each row of bytes, padded with ``PADDING``."""
        patches = self._patches(windows)
        pooled = patches[:, 0] @ self.filters
        for position in range(1, patches.shape[1]):
            np.maximum(pooled, patches[:, position] @ self.filters, out=pooled)
        return self._classify(pooled)[1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> "ByteNetwork":
        """Compute mean cross-entropy gradients, which flow only through each filter's argmax."""
        patches = self._patches(windows)
        rows = np.arange(len(windows))
        positions = (
            self.filters.T @ np.ascontiguousarray(patches).swapaxes(1, 2)
        ).argmax(axis=2)
        max_patches = patches[rows[:, None], positions]
        features, logit_grads = self._classify(
            np.einsum("nfk,kf->nf", max_patches, self.filters)
        )
        logit_grads[rows, labels] -= 1
        logit_grads /= len(windows)
        pooled_grads = logit_grads @ self.output.T * (features > 0)

        embedding_dim = self.embedding.shape[1]
        byte_positions = positions[:, :, None] + np.arange(
            len(self.filters) // embedding_dim
        )
        byte_ids = windows[rows[:, None, None], byte_positions].ravel()
        byte_grads = (pooled_grads[:, :, None] * self.filters.T).reshape(
            -1, embedding_dim
        )
        return ByteNetwork(
            np.stack(
                [np.bincount(byte_ids, grad, PADDING + 1) for grad in byte_grads.T],
                axis=1,
            ),
            np.einsum("nfk,nf->kf", max_patches, pooled_grads) * (self.filters != 0),
            pooled_grads.sum(axis=0),
            features.T @ logit_grads,
            logit_grads.sum(axis=0),
        )

    def _patches(self, windows: np.ndarray) -> np.ndarray:
        """Return a view of the widest filter's input patches, indexed by window and position."""
        embedded = self.embedding.take(windows, axis=0).reshape(len(windows), -1)
        patches = np.lib.stride_tricks.sliding_window_view(
            embedded, len(self.filters), axis=1
        )
        return patches[:, :: self.embedding.shape[1]]

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.filter_biases, 0)
        logits = features @ self.output + self.output_biases
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return features, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def train(
    windows: np.ndarray, labels: np.ndarray, design: NetworkConfig
) -> ByteNetwork:
    """Train a network with Adam, truncating about half of each batch so it handles short texts.

    Classes are sampled in proportion to the square root of their size, so rare ones are learned.
    """
    rng = np.random.default_rng(design.seed)
    weights = np.bincount(labels)[labels] ** -0.5
    samples = rng.choice(
        len(windows), (design.steps, design.batch), p=weights / weights.sum()
    )
    network = init_network(design, labels.max() + 1)
    params = list(vars(network).values())
    first_moments, second_moments = (
        [np.zeros_like(param) for param in params] for _ in range(2)
    )
    beta1, beta2 = _ADAM_DECAYS
    for step, batch_indices in enumerate(samples, 1):
        lengths = rng.integers(
            design.window // 8, 2 * design.window, size=(design.batch, 1)
        )
        batch = np.where(
            np.arange(design.window) < lengths, windows[batch_indices], PADDING
        )
        grads = vars(network.gradients(batch, labels[batch_indices])).values()
        learning_rate = design.rate * (1 - (step - 1) / design.steps)
        learning_rate *= (1 - beta2**step) ** 0.5 / (1 - beta1**step)
        for param, grad, m, v in zip(params, grads, first_moments, second_moments):
            m += (1 - beta1) * (grad - m)
            v += (1 - beta2) * (grad**2 - v)
            param -= learning_rate * m / (np.sqrt(v) + 1e-8)
    return network


def init_network(design: NetworkConfig, n_classes: int) -> ByteNetwork:
    """Initialize a network with small random weights."""
    rng = np.random.default_rng(design.seed)

    def init_weights(n_rows: int, n_columns: int, scale: float) -> np.ndarray:
        return rng.normal(0, scale, (n_rows, n_columns)).astype(np.float32)

    filter_sizes = np.repeat(design.widths, design.filters_per_width) * design.embedding
    filter_mask = np.arange(filter_sizes.max())[:, None] < filter_sizes
    return ByteNetwork(
        init_weights(PADDING + 1, design.embedding, 0.3),
        init_weights(*filter_mask.shape, filter_sizes.max() ** -0.5) * filter_mask,
        np.zeros(len(filter_sizes), np.float32),
        init_weights(len(filter_sizes), n_classes, len(filter_sizes) ** -0.5),
        np.zeros(n_classes, np.float32),
    )
