"""Train MLlib's multilayer perceptron on large datasets.

MLlib's implementation does not support sample weights, so each iteration processes a track once per
listener. Here tasks compute the same loss and gradient once per distinct row, weighted by its
count. The architecture, initial weights and optimizer (full-batch L-BFGS) match MLlib's.
"""

import math
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.classification import (
    MultilayerPerceptronClassificationModel,
    MultilayerPerceptronClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_repeat, lit

from listenlab.models.forest import to_matrix
from listenlab.models.settings import TrainingSettings
from listenlab.models.splitting import repartition_for_training
from listenlab.models.subtrees import serialize_arrays, deserialize_arrays
from listenlab.session import run_concurrently, pickle_module_by_value

pickle_module_by_value(__name__)

# Below this row count, task launch overhead exceeds the compute time.
_MIN_TASK_ROWS = 16_000
_BATCH_SIZE = 512
_LBFGS_HISTORY_SIZE = 10
_CONVERGENCE_WINDOW = 20
_MAX_LINE_SEARCH_STEPS = 20


def count_network_tasks(
    num_distinct: int, num_cores: int, settings: TrainingSettings
) -> int:
    """Return the number of tasks used to compute the loss over ``num_distinct`` rows."""
    return settings.fitting_tasks or min(
        num_cores, math.ceil(num_distinct / _MIN_TASK_ROWS)
    )


def train_network(
    counts_df: DataFrame,
    num_classes: int,
    settings: TrainingSettings,
    on_ready: Callable[[], None] = lambda: None,
) -> MultilayerPerceptronClassificationModel:
    """Train on materialized, distinct (``point``, ``label``) rows weighted by ``count``.

    Setup uses all cores. After ``on_ready`` is called, training runs only the number of tasks given
    by ``count_network_tasks``.
    """
    layers = [len(settings.features), *settings.hidden_layers, num_classes]
    num_distinct, total_count = counts_df.selectExpr("count(*)", "sum(count)").first()
    spark = counts_df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    num_tasks = count_network_tasks(num_distinct, num_cores, settings)
    serialized_df = repartition_for_training(
        counts_df, ["point", "label"], num_tasks
    ).mapInArrow(_pack_batches, "rows binary")
    blocks = serialized_df.rdd.map(lambda block: deserialize_arrays(block["rows"]))

    def compute_mean_loss(weights: np.ndarray) -> tuple[float, np.ndarray]:
        means = (
            blocks.map(partial(_loss_and_gradient, layers, weights)).reduce(np.add)
            / total_count
        )
        return means[0], means[1:]

    def build_model(**params: np.ndarray) -> MultilayerPerceptronClassificationModel:
        # With maxIter=0, MLlib learns nothing from the data and returns the initial weights.
        # Loading MLlib takes seconds per executor. One row per core warms them all up in parallel.
        zeros = array_to_vector(array_repeat(lit(0.0), layers[0])).alias("features")
        dummy_df = spark.range(0, num_cores, 1, num_cores).select(
            zeros, lit(0.0).alias("label")
        )
        mlp = MultilayerPerceptronClassifier(
            layers=layers, maxIter=0, seed=settings.seed, **params
        )
        return mlp.fit(dummy_df)

    blocks.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        initial_model, _ = run_concurrently(spark, build_model, blocks.count)
        on_ready()
        weights = _minimize_lbfgs(
            compute_mean_loss, initial_model.weights.toArray(), settings
        )
    finally:
        blocks.unpersist()
    return build_model(initialWeights=weights)


def _pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        labels, counts = (np.asarray(batch[name], int) for name in ("label", "count"))
        yield pa.record_batch(
            {"rows": [serialize_arrays(to_matrix(batch["point"]), labels, counts)]}
        )


def _split_weights_by_layer(
    layers: Sequence[int], weights: np.ndarray
) -> list[np.ndarray]:
    """Return a matrix view of each layer's weights, with one row per input and a final bias row."""
    end_offsets = np.cumsum(
        [(inputs + 1) * units for inputs, units in pairwise(layers)]
    )
    parts = zip(np.split(weights, end_offsets[:-1]), layers[1:], strict=True)
    return [part.reshape(-1, units) for part, units in parts]


def _loss_and_gradient(
    layers: Sequence[int], weights: np.ndarray, block: list[np.ndarray]
) -> np.ndarray:
    """Return one array holding a block's total cross-entropy loss followed by its gradient."""
    sums = np.zeros(1 + len(weights))
    matrices = _split_weights_by_layer(layers, weights)
    gradients = _split_weights_by_layer(layers, sums[1:])
    # Reuse the hidden layer buffers: allocating them per batch would cost as much as the math.
    outputs, delta_buffers = (
        [np.empty((_BATCH_SIZE, n)) for n in layers[1:-1]] for _ in range(2)
    )
    for start in range(0, len(block[0]), _BATCH_SIZE):
        features, labels, counts = (
            column[start : start + _BATCH_SIZE] for column in block
        )
        activations = [features]
        label_idx = (np.arange(len(labels)), labels)
        for matrix, output in zip(matrices[:-1], outputs, strict=True):
            activations.append(
                _sigmoid_layer(activations[-1], matrix, output[: len(labels)])
            )
        log_probs = activations[-1] @ matrices[-1][:-1] + matrices[-1][-1]
        log_probs -= log_probs.max(axis=1, keepdims=True)
        log_probs -= np.log(np.exp(log_probs).sum(axis=1, keepdims=True))
        sums[0] -= log_probs[label_idx] @ counts
        deltas = np.exp(log_probs) * counts[:, None]
        deltas[label_idx] -= counts
        for layer, activation in reversed(list(enumerate(activations))):
            gradients[layer][:-1] += activation.T @ deltas
            gradients[layer][-1] += deltas.sum(axis=0)
            if layer:
                deltas = np.matmul(
                    deltas,
                    matrices[layer][:-1].T,
                    delta_buffers[layer - 1][: len(activation)],
                )
                deltas *= activation
                deltas *= np.subtract(1, activation, activation)
    return sums


def _sigmoid_layer(
    inputs: np.ndarray, matrix: np.ndarray, output: np.ndarray
) -> np.ndarray:
    np.subtract(-matrix[-1], np.matmul(inputs, matrix[:-1], output), output)
    with np.errstate(over="ignore"):
        np.exp(output, output)
    output += 1
    return np.reciprocal(output, output)


def _minimize_lbfgs(
    loss_fn: Callable, weights: np.ndarray, settings: TrainingSettings
) -> np.ndarray:
    """Run L-BFGS, doubling or bisecting the step size until it meets the Wolfe conditions."""
    loss, gradient = loss_fn(weights)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    min_improvement = settings.tolerance * loss
    recent_losses = deque([math.inf], maxlen=_CONVERGENCE_WINDOW)
    for _ in range(settings.max_iterations):
        if recent_losses[0] - loss <= min_improvement or not gradient.any():
            break
        direction = _compute_search_direction(gradient, history)
        slope = gradient @ direction
        step_size = 1.0
        lower_bound = 0.0
        upper_bound = math.inf
        for _ in range(_MAX_LINE_SEARCH_STEPS):
            new_loss, new_gradient = loss_fn(weights + step_size * direction)
            if not new_loss <= loss + 1e-4 * step_size * slope:
                upper_bound = step_size
            elif new_gradient @ direction <= 0.9 * slope:
                lower_bound = step_size
            else:
                break
            step_size = min(2 * step_size, (lower_bound + upper_bound) / 2)
        else:
            break
        history.append((step_size * direction, new_gradient - gradient))
        weights = weights + step_size * direction
        loss = new_loss
        gradient = new_gradient
        recent_losses.append(loss)
    return weights


def _compute_search_direction(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return -gradient / np.linalg.norm(gradient)
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        direction += (alphas.pop() - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
