"""A NumPy log-bilinear language model over integer unit ids.

The embeddings of the context units are linearly projected to a predicted embedding, and each unit is scored by the
dot product of its embedding with that prediction. Training uses noise-contrastive estimation (Mnih and Teh, "A Fast
and Simple Algorithm for Training Neural Probabilistic Language Models", 2012). A class-factored softmax keeps exact
probabilities cheap: units form equal-sized classes, and a softmax over classes is multiplied by one within the class.
"""

from dataclasses import dataclass

import numpy as np

from milepost.llm.batches import sizes_to_offsets

TOKENS_PER_STEP = 2048
# Tokens in a group use the same N_NOISE noise samples, so the group needs only one matrix multiplication.
TOKENS_PER_GROUP, N_NOISE = 32, 8
LEARNING_RATE = 0.15
TOKENS_PER_MATMUL = 2048


@dataclass(frozen=True)
class ModelShape:
    n_classes: int = 64
    class_size: int = 64
    n_dimensions: int = 16
    n_context: int = 3

    @property
    def n_units(self) -> int:
        return self.n_classes * self.class_size

    @property
    def n_rows(self) -> int:
        """Number of embeddings: one per unit, one per class, and a last one for start-of-text padding."""
        return self.n_units + self.n_classes + 1


class LogBilinear:
    """Learns context-dependent adjustments to unigram probabilities. Untrained, it is close to the unigram model."""

    def __init__(
        self,
        shape: ModelShape,
        unigram_probs: np.ndarray,
        parameters: np.ndarray | None = None,
    ):
        self.shape, self.shares = shape, unigram_probs
        self._class_shares = unigram_probs.reshape(shape.n_classes, -1).sum(axis=1)
        self._log_shares = np.log(
            np.concatenate([unigram_probs, self._class_shares])
        ).astype(np.float32)
        parameters = self._first_parameters() if parameters is None else parameters
        # An unpickled array has its own dtype instance, which sends ``np.add.at`` down a path ten times slower.
        self.parameters = parameters.view(parameters.dtype.type)

    def contexts(self, units: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the units preceding each token in its text, nearest first. ``offsets`` marks the text boundaries."""
        position = np.arange(len(units)) - np.repeat(offsets[:-1], np.diff(offsets))
        lags = range(1, self.shape.n_context + 1)
        return np.stack(
            [
                np.where(position >= lag, np.roll(units, lag), self.shape.n_rows - 1)
                for lag in lags
            ],
            axis=1,
        )

    def log_probabilities(self, contexts: np.ndarray, units: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each unit given its context, normalized over all units."""
        embeddings, biases, projection = self._parts(self.parameters)
        class_size = self.shape.class_size
        class_rows = slice(self.shape.n_units, self.shape.n_rows - 1)

        def log_softmax(
            predicted: np.ndarray, rows: slice, targets: np.ndarray | int
        ) -> np.ndarray:
            logits = embeddings[rows] @ predicted.T
            logits += (biases[rows] + self._log_shares[rows])[:, None]
            logits -= logits.max(axis=0)
            return logits[targets, np.arange(len(predicted))] - np.log(
                np.exp(logits).sum(axis=0)
            )

        log_probs = np.empty(len(units))
        class_ids = (units // class_size).astype(np.uint16)
        order = np.argsort(class_ids, kind="stable")
        offsets = sizes_to_offsets(np.bincount(class_ids))
        for class_id, members in enumerate(np.split(order, offsets[1:-1])):
            for start in range(0, len(members), TOKENS_PER_MATMUL):
                batch = members[start : start + TOKENS_PER_MATMUL]
                predicted = (
                    embeddings.take(contexts.take(batch, axis=0), axis=0).reshape(
                        len(batch), -1
                    )
                    @ projection
                )
                within_class = log_softmax(
                    predicted,
                    slice(class_id * class_size, (class_id + 1) * class_size),
                    units[batch] % class_size,
                )
                log_probs[batch] = (
                    log_softmax(predicted, class_rows, class_id) + within_class
                )
        return log_probs

    def train(
        self,
        contexts: np.ndarray,
        units: np.ndarray,
        grad_sq_sum: np.ndarray,
        rng: np.random.Generator,
    ) -> None:
        """Run one Adagrad pass over the tokens. The squared gradient sum ``grad_sq_sum`` is updated in place."""
        order = np.resize(
            rng.permutation(len(units)), len(units) + -len(units) % TOKENS_PER_GROUP
        )
        for start in range(0, len(order), TOKENS_PER_STEP):
            batch = order[start : start + TOKENS_PER_STEP]
            noise_shape = (len(batch) // TOKENS_PER_GROUP, N_NOISE)
            noise = [
                rng.choice(len(probs), noise_shape, p=probs)
                for probs in (self.shares, self._class_shares)
            ]
            gradient = self.gradient(contexts.take(batch, axis=0), units[batch], *noise)
            grad_sq_sum += gradient * gradient
            self.parameters -= LEARNING_RATE * gradient / np.sqrt(grad_sq_sum + 1)

    def gradient(
        self,
        contexts: np.ndarray,
        units: np.ndarray,
        noise_units: np.ndarray,
        noise_classes: np.ndarray,
    ) -> np.ndarray:
        """Return the gradient of the noise-contrastive loss over the tokens' units and classes.

        Tokens are split into equal-sized groups, one per row of noise samples. Noise is sampled from the unigram
        distribution, so the unigram probabilities cancel out of the odds.
        """
        embeddings, biases, projection = self._parts(self.parameters)
        gradient = np.zeros_like(self.parameters)
        d_embeddings, d_biases, d_projection = self._parts(gradient)
        inputs = embeddings.take(contexts, axis=0).reshape(len(units), -1)
        predicted = inputs @ projection
        d_predicted = np.zeros_like(predicted)
        grouped = predicted.reshape(len(noise_units), -1, predicted.shape[1])

        class_offset = self.shape.n_units
        class_rows = (
            class_offset + units // self.shape.class_size,
            class_offset + noise_classes,
        )
        for targets, noise in ((units, noise_units), class_rows):
            target_embeddings = embeddings.take(targets, axis=0)
            log_n_noise = float(np.log(noise.shape[1]))
            d_target = (
                _sigmoid(
                    np.einsum("td,td->t", predicted, target_embeddings)
                    + biases[targets]
                    - log_n_noise
                )
                - 1
            )
            d_noise = _sigmoid(
                embeddings[noise] @ grouped.swapaxes(1, 2)
                + (biases[noise] - log_n_noise)[..., None]
            )
            d_predicted += d_target[:, None] * target_embeddings
            d_predicted += (d_noise.swapaxes(1, 2) @ embeddings[noise]).reshape(
                predicted.shape
            )
            _scatter_add(d_embeddings, targets, d_target[:, None] * predicted)
            _scatter_add(d_embeddings, noise.ravel(), d_noise @ grouped)
            np.add.at(d_biases, targets, d_target)
            np.add.at(d_biases, noise.ravel(), d_noise.sum(axis=2).ravel())
        d_projection += inputs.T @ d_predicted
        _scatter_add(d_embeddings, contexts.ravel(), d_predicted @ projection.T)
        return gradient

    def _parts(self, flat: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split a flat parameter array into views of the embeddings, biases and context projection matrix."""
        n_rows = self.shape.n_rows
        n_dimensions = self.shape.n_dimensions
        embeddings, biases, projection = np.split(
            flat, [n_rows * n_dimensions, n_rows * (n_dimensions + 1)]
        )
        return (
            embeddings.reshape(-1, n_dimensions),
            biases,
            projection.reshape(-1, n_dimensions),
        )

    def _first_parameters(self) -> np.ndarray:
        shape = self.shape
        embeddings = np.random.default_rng(0).normal(
            0, 0.1, shape.n_rows * shape.n_dimensions
        )
        mean_projection = np.tile(
            np.eye(shape.n_dimensions) / shape.n_context, (shape.n_context, 1)
        )
        return np.concatenate(
            [embeddings, np.zeros(shape.n_rows), mean_projection.ravel()],
            dtype=np.float32,
        )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _scatter_add(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Apply ``table[rows] += values``, accumulating duplicate indices. NumPy does this much faster on a flat array."""
    width = table.shape[1]
    np.add.at(
        table.reshape(-1),
        (rows[:, None] * width + np.arange(width)).ravel(),
        values.ravel(),
    )
