"""Mini-batch training of the feed-forward network, for training sides of many rows.

In every pass each task goes over its rows in small batches, from the weights all tasks
share; the weights they end on are averaged. A pass makes many updates instead of one, so
the number of passes needn't grow with the rows. Weights are laid out as in MLlib's
perceptron: sigmoid hidden units, softmax output, cross-entropy loss.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.session import cut_lineage

PASSES = 40
BATCH_ROWS = 64
TASK_ROWS = 50_000
RATE = 0.01
_RESULT = "fitted long, fitted_loss double, held_out long, held_out_loss double, weights array<double>"


def _layers(weights: np.ndarray, sizes: tuple[int, ...]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Views of each layer's matrix (inputs by outputs) and bias."""
    out, at = [], 0
    for m, n in zip(sizes, sizes[1:]):
        out.append((weights[at : at + m * n].reshape(m, n), weights[at + m * n : at + m * n + n]))
        at += m * n + n
    return out


def _outputs(layers: list[tuple[np.ndarray, np.ndarray]], x: np.ndarray) -> list[np.ndarray]:
    """The input and every layer's output; the last one holds log probabilities."""
    seen = [x]
    for matrix, bias in layers[:-1]:
        seen.append(0.5 + 0.5 * np.tanh(0.5 * (seen[-1] @ matrix + bias)))
    z = seen[-1] @ layers[-1][0] + layers[-1][1]
    z -= z.max(axis=1, keepdims=True)
    return [*seen, z - np.log(np.exp(z).sum(axis=1, keepdims=True))]


def loss_sum(weights: np.ndarray, sizes: tuple[int, ...], x: np.ndarray, y: np.ndarray) -> float:
    """Cross-entropy of the rows, summed."""
    return -float(_outputs(_layers(weights, sizes), x)[-1][np.arange(len(y)), y].sum())


def gradient(weights: np.ndarray, sizes: tuple[int, ...], x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Gradient of the rows' mean cross-entropy."""
    layers, found = _layers(weights, sizes), np.empty_like(weights)
    *seen, logs = _outputs(layers, x)
    delta = np.exp(logs)
    delta[np.arange(len(y)), y] -= 1
    delta /= len(y)
    for (matrix, _), (to_matrix, to_bias), inputs in zip(layers[::-1], _layers(found, sizes)[::-1], seen[::-1]):
        np.matmul(inputs.T, delta, out=to_matrix)
        delta.sum(axis=0, out=to_bias)
        delta = (delta @ matrix.T) * inputs * (1 - inputs)
    return found


def _one_pass(rows: DataFrame, weights: np.ndarray, sizes: tuple[int, ...], rate: float, seed: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w, mean, square, step = weights.copy(), np.zeros_like(weights), np.zeros_like(weights), 0
        draw, counts, losses = np.random.default_rng(seed), [0, 0], [0.0, 0.0]
        for batch in batches:
            x = batch["features"].flatten().to_numpy(zero_copy_only=False).reshape(-1, sizes[0])
            y = batch["label"].to_numpy(zero_copy_only=False).astype(int)
            held_out = batch["held_out"].to_numpy(zero_copy_only=False)
            for side, chosen in enumerate((~held_out, held_out)):
                counts[side] += int(chosen.sum())
                losses[side] += loss_sum(weights, sizes, x[chosen], y[chosen])
            order = draw.permutation(np.flatnonzero(~held_out))
            for at in range(0, len(order), BATCH_ROWS):
                some, step = order[at : at + BATCH_ROWS], step + 1
                g = gradient(w, sizes, x[some], y[some])
                # Adam: steps by the running mean of the gradient over its running size.
                mean += 0.1 * (g - mean)
                square += 0.001 * (g * g - square)
                w -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        if sum(counts):
            values = [[counts[0]], [losses[0]], [counts[1]], [losses[1]], [w.tolist()]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(v, t) for v, t in zip(values, (pa.int64(), pa.float64(), pa.int64(), pa.float64(), pa.list_(pa.float64())))],
                ["fitted", "fitted_loss", "held_out", "held_out_loss", "weights"],
            )

    return rows.mapInArrow(run, _RESULT)


def first_weights(sizes: tuple[int, ...], seed: int) -> np.ndarray:
    """Small random weights, smaller for layers of many inputs."""
    draw = np.random.default_rng(seed)
    return np.concatenate([draw.uniform(-2.4, 2.4, m * n + n) / m**0.5 for m, n in zip(sizes, sizes[1:])])


def fit_in_batches(
    train: DataFrame, count: int, sizes: tuple[int, ...], seed: int, passes: int = PASSES
) -> tuple[np.ndarray, list[float]]:
    """The weights with the least held-out loss over ``passes`` passes, and the training loss up to there.

    ``train`` has ``features``, ``label`` and ``held_out``; held-out rows are only measured.
    Steps get smaller from pass to pass. Every task hands back one set of weights.
    """
    rows = cut_lineage(train.select("features", "label", "held_out").repartition(count // TASK_ROWS + 1))
    best = weights = first_weights(sizes, seed)
    losses, least, until = [], float("inf"), 0
    for done in range(passes + 1):
        # The last pass only measures the weights of the one before.
        found = _one_pass(rows, weights, sizes, RATE * (1 - done / passes), seed + done).collect()
        total = lambda name: sum(r[name] for r in found)
        losses.append(total("fitted_loss") / max(total("fitted"), 1))
        held_out = total("held_out_loss") / total("held_out") if total("held_out") else losses[-1]
        if held_out < least:
            best, least, until = weights, held_out, done
        weights = np.average([r["weights"] for r in found], axis=0, weights=[r["fitted"] for r in found])
    return best, losses[: until + 1]
