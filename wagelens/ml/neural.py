"""A neural salary regressor trained with full-batch gradient descent.

In each pass, tasks compute partial gradients, Spark sums them, and Adam applies one update (Kingma
and Ba, ICLR 2015). The model is therefore independent of how the examples are partitioned. Weights,
gradients and Adam's moment estimates stay on the executors, partitioned into slices by term.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml import Transformer
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from wagelens.ml.features import term_indexes
from wagelens.ml.sliced import Slice, SlicedModel
from wagelens.ml.sparse import TermBatch
from wagelens.ml.training import TrainingSet

# The weight matrix has a column per hidden unit and a row per term, followed by these two rows.
_BIAS, _OUTPUT = -2, -1
# A nonzero slope for negative inputs prevents dead units.
_LEAKY_RELU_SLOPE = 0.1
_HUBER_DELTA = 3
_MOMENTUM, _SQUARE_MOMENTUM = 0.8, 0.99
# Damps updates for gradients smaller than this, which limits overfitting on rare terms.
_ADAM_EPSILON = 1e-4


def _forward_hidden_layer(
    batch: TermBatch, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the L2-normalized input value of each entry and the hidden activations of each row."""
    inputs = (1 / np.sqrt(batch.lengths.clip(min=1)))[batch.rows]
    pre_activation = batch.times(weights, inputs) + weights[_BIAS]
    return inputs, np.maximum(pre_activation, _LEAKY_RELU_SLOPE * pre_activation)


def _add_gradient(
    labels: Row, gradient: np.ndarray, weights: np.ndarray, examples: pa.RecordBatch
) -> None:
    """Accumulate the batch's contribution to the gradient of the mean Huber loss.

    Errors are clipped to a few standard deviations so that salary outliers do not dominate the
    gradient.
    """
    batch = TermBatch(examples["terms"])
    inputs, hidden = _forward_hidden_layer(batch, weights)
    target = (examples["label"].to_numpy() - labels.mean) / labels.deviation
    errors = (hidden @ weights[_OUTPUT] - target).clip(-_HUBER_DELTA, _HUBER_DELTA)
    output_grad = errors * examples["weight"].to_numpy() / labels.weight
    hidden_grad = np.outer(output_grad, weights[_OUTPUT]) * np.where(
        hidden > 0, 1, _LEAKY_RELU_SLOPE
    )
    batch.add_transposed_times(gradient, hidden_grad, inputs)
    gradient[_BIAS] += hidden_grad.sum(0)
    gradient[_OUTPUT] += output_grad @ hidden


def _init_weights(width: int, hidden_units: int, seed: int, part: Slice) -> None:
    """Initialize random biases to break symmetry, and output weights with alternating signs.

    Term weights start at zero, so terms that occur only in held-out postings have no effect.
    """
    part.model, part.mean, part.square = np.zeros((3, len(part.rows), hidden_units))
    negative_indexes = part.rows - (width + 2)
    part.model[negative_indexes == _BIAS] = np.random.default_rng(seed).normal(
        0, 0.3, hidden_units
    )
    part.model[negative_indexes == _OUTPUT] = (-1.0) ** np.arange(
        hidden_units
    ) / np.sqrt(hidden_units)


def _adam_step(step_size: float, step: int, part: Slice) -> None:
    gradient = part.sums
    mean = part.mean
    mean_sq = part.square
    mean += (gradient - mean) * (1 - _MOMENTUM) / (1 - _MOMENTUM**step)
    mean_sq += (
        (gradient**2 - mean_sq) * (1 - _SQUARE_MOMENTUM) / (1 - _SQUARE_MOMENTUM**step)
    )
    part.model -= step_size * mean / (np.sqrt(mean_sq) + _ADAM_EPSILON)


class NeuralModel(Transformer):
    """Adds the network's output as ``prediction``."""

    def __init__(self, weights: np.ndarray, mean: float, stddev: float) -> None:
        super().__init__()
        self.weights = weights
        self.mean = mean
        self.deviation = stddev

    def _transform(self, dataset: DataFrame) -> DataFrame:
        weights = self.weights
        mean = self.mean
        stddev = self.deviation

        @F.arrow_udf("double")
        def predict(terms: pa.Array) -> pa.Array:
            # Sum unit by unit so that a prediction does not depend on the rest of its batch.
            _, hidden = _forward_hidden_layer(TermBatch(terms), weights)
            return pa.array(mean + stddev * sum((hidden * weights[_OUTPUT]).T))

        return dataset.withColumn("prediction", predict(term_indexes()))


@dataclass(frozen=True)
class NeuralNetwork:
    """A network with one leaky ReLU hidden layer over binary term features."""

    hidden_units: int = 8
    passes: int = 40
    step_size: float = 0.1
    seed: int = 0

    def fit(self, training: TrainingSet) -> NeuralModel:
        label_stats = training.labels
        width = training.width
        model = SlicedModel(
            training.placed_blocks, width, self.hidden_units, shared_rows=2
        )
        model.step(partial(_init_weights, width, self.hidden_units, self.seed))
        for step in range(1, self.passes + 1):
            model.sum_over_examples(partial(_add_gradient, label_stats))
            model.step(partial(_adam_step, self.step_size, step))
        return NeuralModel(
            model.fetch("model"), label_stats.mean, label_stats.deviation
        )
