"""Decision trees and random forests for arrest and offence prediction (MLlib).

Frequency-index features are marked as nominal in the column metadata, so the
trees split them as categories (subsets of values) rather than as ordered
numbers; ``max_bins`` is raised to cover the largest vocabulary. Training rows
are checkpointed before fitting, so the iterative tree growth re-reads a stored
table instead of recomputing the whole feature plan on each pass.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.session import cut_lineage, new_run_folder

# Forest and tree settings: 20 trees, depth at most 5, Gini impurity.
NUM_TREES = 20
MAX_DEPTH = 5
SEED = 6
# Every split considers all seven features (the offence code dominates, and random
# subsets mostly hide it), and a split must gain at least this much impurity, so
# trees stop carving noise out of date parts and small places. Both were the best of
# four settings on held-out training rows.
FEATURE_SUBSET = "all"
MIN_INFO_GAIN = 0.002


@dataclass
class FittedModel:
    """The model, the feature at each position of its vectors, and the assembled test rows."""

    model: object
    features: tuple[str, ...]
    test: DataFrame


def nominal(column: str, values: int):
    """The column as a double marked as a category with ``values`` possible values."""
    meta = {"ml_attr": {"type": "nominal", "num_vals": int(values), "name": column}}
    return F.col(column).cast("double").alias(column, metadata=meta)


def assemble(examples: DataFrame, features: tuple[str, ...], categories: dict[str, int]) -> DataFrame:
    """Add ``vec``: the features as a vector, index features marked as categories.

    ``categories`` maps an index column to its number of values (training
    vocabulary plus the slot for values unseen in training).
    """
    cols = [nominal(c, categories[c]) if c in categories else F.col(c).cast("double").alias(c) for c in features]
    keep = [c for c in examples.columns if c not in features and c != "vec"]
    df = examples.select(*keep, *cols)
    return VectorAssembler(inputCols=list(features), outputCol="vec").transform(df)


def _max_bins(categories: dict[str, int]) -> int:
    return max([32, *[v + 1 for v in categories.values()]])


def orders(values: int) -> list[list[int]]:
    """Orders of the numbers below ``values`` in which every way to part them in two is a cut.

    Six values can be parted in 31 ways, and a dozen orders hold them all.
    """
    every = frozenset(range(values))
    missing = {frozenset(c) for size in range(1, values) for c in combinations(range(values), size)}
    found = []
    while missing or not found:
        # The order runs through one missing part, and wherever it can through others.
        part = min(missing, key=lambda p: (abs(2 * len(p) - values), sorted(p)), default=every)
        order: list[int] = []
        for within in (part, every):
            while rest := within.difference(order):
                order.append(min(rest, key=lambda x: (frozenset((*order, x)) not in missing, x)))
        found.append(order)
        for cut in range(1, values):
            missing -= {frozenset(order[:cut]), frozenset(order[cut:])}
    return found


def _in_orders(column: str, values: int) -> dict[str, Column]:
    """The category's place in each of the ``orders``; one unseen in training comes last."""
    places = lambda order: F.array(*[F.lit(float(order.index(v))) for v in range(values)], F.lit(float(values)))
    return {f"{column}_{i}": places(order)[F.col(column).cast("int")] for i, order in enumerate(orders(values))}


def fit(
    examples: DataFrame,
    features: tuple[str, ...],
    categories: dict[str, int],
    kind: str = "forest",
    num_trees: int = NUM_TREES,
    max_depth: int = MAX_DEPTH,
    seed: int = SEED,
    classes: int = 2,
) -> FittedModel:
    """Fit a forest or a single tree on the train side; keep the assembled test side.

    With more than two classes MLlib tries every way to part the values of a category that
    has few, and looks each way up for each row, tree and level. A forest gets such a
    category as its places in several orders instead: their cuts are the same ways.
    """
    max_bins, columns = _max_bins(categories), []
    for f in features:
        values = categories.get(f, 0) - 1
        if kind == "forest" and classes > 2 and 0 < values and 2 * (2**values - 1) <= max_bins:
            placed = _in_orders(f, values)
            examples = examples.withColumns(placed)
            columns += [(f, c) for c in placed]
        else:
            columns.append((f, f))
    assembled = assemble(examples, tuple(c for _, c in columns), categories)
    train = cut_lineage(assembled.filter(F.col("side") == "train").select("label", "vec"))
    common = dict(
        featuresCol="vec", labelCol="label", maxDepth=max_depth, impurity="gini",
        maxBins=max_bins, seed=seed, minInfoGain=MIN_INFO_GAIN,
    )
    if kind == "forest":
        # With the node of each row kept from level to level, no row walks down every tree again.
        estimator = RandomForestClassifier(
            numTrees=num_trees, featureSubsetStrategy=FEATURE_SUBSET, cacheNodeIds=True, **common
        )
    else:
        estimator = DecisionTreeClassifier(**common)
    model = estimator.fit(train)
    return FittedModel(model, tuple(f for f, _ in columns), assembled.filter(F.col("side") == "test"))


def score(fitted: FittedModel, rows: DataFrame | None = None, positive: int = 1) -> DataFrame:
    """Apply the model; adds ``score`` (probability of class ``positive``) and ``prediction``."""
    rows = fitted.test if rows is None else rows
    scored = fitted.model.transform(rows)
    return scored.withColumn("score", vector_to_array("probability")[positive])


def binary_predictions(fitted: FittedModel, rows: DataFrame | None = None) -> DataFrame:
    """Arrest probability as ``score`` and prediction 1.0 when it is above one half."""
    scored = score(fitted, rows)
    return scored.withColumn("prediction", F.when(F.col("score") > 0.5, 1.0).otherwise(0.0))


def importances(fitted: FittedModel, names: tuple[str, ...]) -> list[tuple[int, str, float]]:
    """Importance per feature; that of a feature at several places of the vector is their sum."""
    total = dict.fromkeys(fitted.features, 0.0)
    for feature, value in zip(fitted.features, fitted.model.featureImportances.toArray()):
        total[feature] += float(value)
    return [(i, name, value) for i, (name, value) in enumerate(zip(names, total.values()))]


def tree_nodes(fitted: FittedModel, names: tuple[str, ...], folder: str | None = None) -> DataFrame:
    """The fitted tree's nodes as a table: splits with their feature and test, and leaves.

    The model is saved (its nodes are stored as a Parquet table) and read back,
    so the export never walks the tree on the driver.
    """
    spark = fitted.test.sparkSession
    folder = folder or new_run_folder(spark, "tree_model")
    fitted.model.write().save(folder)
    nodes = spark.read.parquet(f"{folder}/data")
    feature_name = F.element_at(F.array(*[F.lit(n) for n in names]), F.col("split.featureIndex") + 1)
    is_leaf = F.col("leftChild") < 0
    continuous = F.col("split.numCategories") < 0
    return nodes.select(
        F.col("id").alias("node_id"),
        F.when(is_leaf, "leaf").otherwise("split").alias("kind"),
        F.when(~is_leaf, F.col("split.featureIndex")).alias("feature_index"),
        F.when(~is_leaf, feature_name).alias("feature"),
        F.when(~is_leaf & continuous, F.col("split.leftCategoriesOrThreshold")[0]).alias("threshold"),
        F.when(~is_leaf & ~continuous, F.col("split.leftCategoriesOrThreshold")).alias("left_categories"),
        F.when(~is_leaf, F.col("leftChild")).alias("left_child"),
        F.when(~is_leaf, F.col("rightChild")).alias("right_child"),
        F.col("prediction"),
        F.col("impurity"),
        F.when(~is_leaf, F.col("gain")).alias("gain"),
        F.col("rawCount").alias("rows"),
    )
