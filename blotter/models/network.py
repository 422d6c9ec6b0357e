"""Feed-forward network for four-class offence prediction (MLlib perceptron).

Eight standardized inputs, three hidden layers of 50 units and four outputs,
trained on the training side only: with L-BFGS where that has few rows, else in
mini-batches, as L-BFGS needs more and more iterations over all rows. MLlib's
perceptron uses sigmoid hidden units and a softmax output with cross-entropy
loss; the prediction is the class with the highest output.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import MultilayerPerceptronClassificationModel, MultilayerPerceptronClassifier
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.models.batches import fit_in_batches
from blotter.session import cut_lineage

HIDDEN = (50, 50, 50)
LAYERS = (8, *HIDDEN, 4)
SEED = 6
# Without weight decay a long run overfits small training sides, so its length is chosen
# on held-out training rows: from FIRST_ITERATIONS on it grows by half as long as that helps.
FIRST_ITERATIONS, MAX_ITERATIONS = 20, 1000
TASK_ROWS = 1_000
# Training sides of more rows are fitted in mini-batches.
FULL_BATCH_ROWS = 20_000


def _estimator(layers: tuple[int, ...], seed: int, iterations: int) -> MultilayerPerceptronClassifier:
    return MultilayerPerceptronClassifier(
        layers=list(layers), seed=seed, maxIter=iterations, featuresCol="vec", labelCol="label"
    )


@dataclass
class FittedNetwork:
    """The model, its training loss per iteration, and the scored test rows."""

    model: MultilayerPerceptronClassificationModel
    losses: list[float]
    test: DataFrame


def _held_out(seed: int) -> Column:
    """Whether a training row is only used to see how well the fit does on rows it doesn't know."""
    return F.pmod(F.xxhash64(F.lit(seed), "features"), F.lit(5)) == 0


def _fit_until_best(train: DataFrame, layers: tuple[int, ...], seed: int) -> tuple[MultilayerPerceptronClassificationModel, list[float]]:
    """Fit on four fifths of the training rows until the others' log loss falls no further.

    Every step goes on from the weights of the one before; the model of the best step is kept.
    """
    fitting, checking = train.where(~_held_out(seed)), train.where(_held_out(seed))
    log_loss = MulticlassClassificationEvaluator(metricName="logLoss")
    done, best, found, losses = 0, float("inf"), None, []
    while done < MAX_ITERATIONS:
        estimator = _estimator(layers, seed, min(done // 2 or FIRST_ITERATIONS, MAX_ITERATIONS - done))
        model = (estimator if found is None else estimator.setInitialWeights(found.weights)).fit(fitting)
        unseen = model.transform(checking)
        loss = best if unseen.isEmpty() else log_loss.evaluate(unseen)
        if found is not None and loss >= best:
            break
        done, best, found = done + estimator.getMaxIter(), loss, model
        # The first loss of a further step is the last one of the step before.
        losses += model.summary().objectiveHistory[bool(losses) :]
    return found, losses


def fit_network(rows: DataFrame, layers: tuple[int, ...] = LAYERS, seed: int = SEED,
                iterations: int | None = None) -> FittedNetwork:
    """Fit on rows with ``side`` train. Without ``iterations`` held-out training rows choose the fit's length."""
    vectors = rows.withColumn("vec", array_to_vector("features"))
    train = cut_lineage(vectors.filter(F.col("side") == "train"))
    count = train.count()
    # Each iteration is a job, so few rows are kept in few tasks.
    train = train.coalesce(count // TASK_ROWS + 1)
    if iterations:
        model = _estimator(layers, seed, iterations).fit(train)
        losses = model.summary().objectiveHistory
    elif count > FULL_BATCH_ROWS:
        weights, losses = fit_in_batches(train.withColumn("held_out", _held_out(seed)), count, layers, seed)
        # No iterations: the model takes the weights as they are.
        model = _estimator(layers, seed, 0).setInitialWeights(Vectors.dense(weights)).fit(train)
    else:
        model, losses = _fit_until_best(train, layers, seed)
    return FittedNetwork(model, list(map(float, losses)), model.transform(vectors.filter(F.col("side") == "test")))


def layers_for(classes: int, inputs: int = 8, hidden: tuple[int, ...] = HIDDEN) -> tuple[int, ...]:
    """Layer sizes for ``inputs`` features and ``classes`` output classes."""
    return (inputs, *hidden, classes)
