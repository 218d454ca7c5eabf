"""A log-bilinear model of token classes (Mnih and Hinton, 2007), trained with NCE.

The two preceding classes u and v predict a vector r[u] C[0] + r[v] C[1]. The score of class w is
that vector's dot product with q[w], plus a bias and w's log corpus frequency. With few classes, all
context-target products can be precomputed per batch, so scoring a token only takes table lookups.
"""

import numpy as np

CLASS_COUNT = 1024
END_CLASS = 0

_DIMENSIONS = 32
_SHAPES = [
    (CLASS_COUNT, _DIMENSIONS),
    (CLASS_COUNT, _DIMENSIONS),
    (2, _DIMENSIONS, _DIMENSIONS),
    (CLASS_COUNT,),
]

_NOISE_SAMPLES = 4
_NOISE_TABLE_SIZE = 1 << 18
_LEARNING_RATE = 0.02
_ADAM_DECAYS = 0.9, 0.99


def build_contexts(classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the two classes before each token of complete texts, left-padded with end tokens."""
    prev1 = np.roll(classes, 1)
    return np.where(prev1 == END_CLASS, END_CLASS, np.roll(classes, 2)), prev1


def init_parameters(seed: int) -> np.ndarray:
    """Return a flat parameter vector that predicts corpus frequencies in every context."""
    parameters = np.zeros(sum(np.prod(shape) for shape in _SHAPES), np.float32)
    context_vectors, _, projections, _ = _unpack_parameters(parameters)
    context_vectors[:] = np.random.default_rng(seed).normal(
        0, 0.1, context_vectors.shape
    )
    projections[:] = np.eye(_DIMENSIONS)
    return parameters


class Trainer:
    """Trains with Adam by noise-contrastive estimation (Mnih and Teh, 2012) with unigram noise."""

    def __init__(
        self, parameters: np.ndarray, frequencies: np.ndarray, seed: list[int]
    ):
        self.parameters = parameters.copy()
        quantiles = (np.arange(_NOISE_TABLE_SIZE) + 0.5) / _NOISE_TABLE_SIZE
        self._noise = np.searchsorted(np.cumsum(frequencies), quantiles).astype(
            np.int16
        )
        self._random = np.random.default_rng(seed)
        self._moments = np.zeros((2, len(parameters)), np.float32)
        self._steps = 0

    def step(self, prev2: np.ndarray, prev1: np.ndarray, classes: np.ndarray) -> None:
        """Run one minibatch update, contrasting true classes with noise in the same contexts."""
        context_vectors, target_vectors, projections, _ = _unpack_parameters(
            self.parameters
        )
        noise_indices = self._random.integers(
            _NOISE_TABLE_SIZE, size=(_NOISE_SAMPLES, len(classes))
        )
        targets = np.vstack([classes, self._noise[noise_indices]])
        flat_indices = [
            (context * CLASS_COUNT + targets).ravel() for context in (prev2, prev1)
        ]
        tables = _build_score_tables(self.parameters)
        odds = np.exp(
            np.minimum(
                tables[0].take(flat_indices[0]) + tables[1].take(flat_indices[1]), 30
            )
        )
        errors = (odds / (odds + _NOISE_SAMPLES)).astype(np.float64)
        errors[: len(classes)] -= 1

        gradient = np.zeros_like(self.parameters)
        grad_contexts, grad_targets, grad_projections, grad_biases = _unpack_parameters(
            gradient
        )
        for position, projection in enumerate(projections):
            grad_scores = np.bincount(
                flat_indices[position], errors, CLASS_COUNT**2
            ).astype(np.float32)
            grad_scores = grad_scores.reshape(CLASS_COUNT, CLASS_COUNT)
            grad_predictions = grad_scores @ target_vectors
            grad_contexts += grad_predictions @ projection.T
            grad_projections[position] = context_vectors.T @ grad_predictions
            grad_targets += grad_scores.T @ (context_vectors @ projection)
        grad_biases += grad_scores.sum(axis=0)
        self._descend(gradient)

    def _descend(self, gradient: np.ndarray) -> None:
        """Apply an Adam update. Gradients sum over tokens, so epsilon = 1 damps rare classes."""
        self._steps += 1
        decays = np.array(_ADAM_DECAYS, np.float32)[:, None]
        self._moments += (1 - decays) * (
            np.stack([gradient, gradient**2]) - self._moments
        )
        first_moment, second_moment = self._moments / (1 - decays**self._steps)
        self.parameters -= _LEARNING_RATE * first_moment / (np.sqrt(second_moment) + 1)


class Scorer:
    """Computes exactly normalised probabilities, using one matrix product for all normalisers."""

    def __init__(self, parameters: np.ndarray, frequencies: np.ndarray):
        prev2_factors, prev1_factors = np.exp(
            _build_score_tables(parameters).astype(np.float64)
        )
        prev1_factors *= frequencies
        self._tables = np.log10(
            [prev2_factors, prev1_factors, prev2_factors @ prev1_factors.T]
        ).astype(np.float32)

    def log10_probabilities(self, classes: np.ndarray) -> np.ndarray:
        """Return log10 p(class | context) for each token. Expects complete texts."""
        prev2, prev1 = build_contexts(classes)
        prev2_scores, prev1_scores, log_normalisers = self._tables
        return (
            prev2_scores.take(prev2 * CLASS_COUNT + classes)
            + prev1_scores.take(prev1 * CLASS_COUNT + classes)
            - log_normalisers.take(prev2 * CLASS_COUNT + prev1)
        )


def _build_score_tables(parameters: np.ndarray) -> np.ndarray:
    """Return score contributions indexed by (context position, context class, target class)."""
    context_vectors, target_vectors, projections, biases = _unpack_parameters(
        parameters
    )
    tables = context_vectors @ projections @ target_vectors.T
    tables[1] += biases
    return tables


def _unpack_parameters(parameters: np.ndarray) -> list[np.ndarray]:
    parts = np.split(parameters, np.cumsum([np.prod(shape) for shape in _SHAPES])[:-1])
    return [part.reshape(shape) for part, shape in zip(parts, _SHAPES)]
