"""Named model jobs: arrest and offence trees and forests, their importances, rules and
row scores; prostitution clusters; the offence network and its loss curve.

Model results have no single exact value; their tests check laws instead
(accuracy at least the majority share, importances summing to one, each row
nearest its own centre, falling loss).
"""

from __future__ import annotations

from itertools import product

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions import to_double
from blotter.models import clusters, network, trees
from blotter.operators import evaluation as E
from blotter.operators import features as FT
from blotter.operators import reports
from blotter.plans.extracts import training_table
from blotter.operators import training_rows as T
from blotter.session import cut_lineage, new_run_folder
from blotter.plans.features import indexed_tree_input
from blotter.sources.tables import REPORT_COLUMNS, exists, read_reports, read_table

# Feature names of the two tasks as reported in importances and rules.
ARREST_NAMES = ("Year", "Day", "Month", "LocationDescription", "CommunityArea", "Ward", "FBICode")
OFFENCE_NAMES = ("Year", "Day", "Month", "LocationDescription", "CommunityArea", "Arrest", "Ward")


def _categories(sizes: dict[str, int], features: tuple[str, ...]) -> dict[str, int]:
    # One extra slot per feature for values seen only outside training.
    return {f"idx_{f}": sizes.get(f, 0) + 1 for f in FT.INDEXED_FEATURES if f"idx_{f}" in features}


def _fit(
    spark: SparkSession, data_dir: str, task: str, kind: str,
    num_trees: int = trees.NUM_TREES, max_depth: int = trees.MAX_DEPTH,
) -> trees.FittedModel:
    indexed, _, sizes = indexed_tree_input(spark, data_dir)
    if task == "arrest":
        examples, features, classes = FT.arrest_examples(indexed), FT.ARREST_FEATURES, 2
    else:
        examples, features, classes = FT.offence_examples(indexed), FT.OFFENCE_FEATURES, sizes.get("FBICode", 0)
    categories = _categories(sizes, features)
    return trees.fit(
        examples, features, categories, kind=kind, num_trees=num_trees, max_depth=max_depth, classes=classes
    )


def _write_importances(fitted: trees.FittedModel, names: tuple[str, ...], report_dir: str | None) -> None:
    spark = fitted.test.sparkSession
    rows = spark.createDataFrame(trees.importances(fitted, names), "position int, feature string, importance double")
    rows.write.parquet(f"{report_dir or new_run_folder(spark, 'forest_report')}/importances")


def _write_rules(fitted: trees.FittedModel, names: tuple[str, ...], report_dir: str | None) -> None:
    report_dir = report_dir or new_run_folder(fitted.test.sparkSession, "tree_report")
    trees.tree_nodes(fitted, names).write.parquet(f"{report_dir}/rules")


def _arrest_metrics(fitted: trees.FittedModel, with_errors: bool) -> DataFrame:
    scored = cut_lineage(trees.binary_predictions(fitted).select("label", "score", "prediction"))
    auc = E.roc_auc(scored).withColumnRenamed("auc", "roc_auc")
    out = E.metrics_table(auc).unionByName(E.metrics_table(E.accuracy_columns(scored)))
    if with_errors:
        out = out.unionByName(E.metrics_table(E.error_counts(scored).drop("test_rows")))
    return out


def _offence_metrics(fitted: trees.FittedModel) -> DataFrame:
    scored = cut_lineage(fitted.model.transform(fitted.test).select("label", "prediction"))
    return E.metrics_table(E.weighted_f1(E.class_report(scored))).unionByName(
        E.metrics_table(E.accuracy_columns(scored))
    )


def arrest_forest(
    spark: SparkSession, data_dir: str, num_trees: int = trees.NUM_TREES, max_depth: int = trees.MAX_DEPTH,
    report_dir: str | None = None,
) -> DataFrame:
    """Forest for arrest: test ROC AUC, accuracy, majority share, FP and FN.

    The same forest's importances are written to ``importances`` under ``report_dir`` (by
    default a new folder of the run).
    """
    fitted = _fit(spark, data_dir, "arrest", "forest", num_trees, max_depth)
    _write_importances(fitted, ARREST_NAMES, report_dir)
    return _arrest_metrics(fitted, with_errors=True)


def offence_forest(
    spark: SparkSession, data_dir: str, num_trees: int = trees.NUM_TREES, max_depth: int = trees.MAX_DEPTH,
    report_dir: str | None = None,
) -> DataFrame:
    """Forest for the offence index: test weighted F1, accuracy, majority share; importances
    are written as by ``arrest_forest``."""
    fitted = _fit(spark, data_dir, "offence", "forest", num_trees, max_depth)
    _write_importances(fitted, OFFENCE_NAMES, report_dir)
    return _offence_metrics(fitted)


def arrest_tree(
    spark: SparkSession, data_dir: str, max_depth: int = trees.MAX_DEPTH, report_dir: str | None = None
) -> DataFrame:
    """One decision tree for arrest: test ROC AUC, accuracy, majority share.

    The same tree's splits and leaves are written to ``rules`` under ``report_dir`` (by
    default a new folder of the run).
    """
    fitted = _fit(spark, data_dir, "arrest", "tree", max_depth=max_depth)
    _write_rules(fitted, ARREST_NAMES, report_dir)
    return _arrest_metrics(fitted, with_errors=False)


def offence_tree(
    spark: SparkSession, data_dir: str, max_depth: int = trees.MAX_DEPTH, report_dir: str | None = None
) -> DataFrame:
    """One decision tree for the offence index: test weighted F1, accuracy, majority share;
    rules are written as by ``arrest_tree``."""
    fitted = _fit(spark, data_dir, "offence", "tree", max_depth=max_depth)
    _write_rules(fitted, OFFENCE_NAMES, report_dir)
    return _offence_metrics(fitted)


def arrest_forest_search(
    spark: SparkSession, data_dir: str, tree_counts: tuple[int, ...] = (10, 20), depths: tuple[int, ...] = (5, 10)
) -> DataFrame:
    """Choose the arrest forest's size on held-out training rows.

    Every pair of tree count and depth is fitted on four fifths of the training rows and
    scored on the rest. The best pair is fitted again on all of them; only that forest
    sees the test rows.
    """
    indexed, _, sizes = indexed_tree_input(spark, data_dir)
    examples = cut_lineage(FT.arrest_examples(indexed).select("side", "bucket", "label", *FT.ARREST_FEATURES))
    categories = _categories(sizes, FT.ARREST_FEATURES)
    fit_side = F.when(F.col("bucket") < FT.TRAIN_BUCKETS * 4 // 5, "train").otherwise("test")
    tuning = examples.where(F.col("side") == "train").withColumn("side", fit_side)

    def auc(rows: DataFrame, size: tuple[int, int]) -> float | None:
        fitted = trees.fit(rows, FT.ARREST_FEATURES, categories, num_trees=size[0], max_depth=size[1])
        return E.roc_auc(trees.binary_predictions(fitted)).first()["auc"]

    held_out = tuning.where(F.col("side") == "test").count()
    found = {size: auc(tuning, size) for size in product(tree_counts, depths)}
    best = min(found, key=lambda size: (found[size] is None, -(found[size] or 0.0), size))
    rows = [(*size, held_out, found[size], size == best, auc(examples, size) if size == best else None) for size in found]
    return spark.createDataFrame(
        rows, "trees int, max_depth int, validation_rows long, validation_auc double, chosen boolean, test_auc double"
    )


def area_arrest_forests(
    spark: SparkSession, data_dir: str, k: int = 3, num_trees: int = trees.NUM_TREES, max_depth: int = trees.MAX_DEPTH
) -> DataFrame:
    """An arrest forest for each of ``k`` areas of the city beside one for the whole city.

    Areas are the clusters of the training rows' places. Each area's test rows are scored by
    its own forest and by the citywide one; the shares of right predictions are null where
    an area has no test rows.
    """
    indexed, _, sizes = indexed_tree_input(spark, data_dir, also=("lat", "lon"))
    examples = cut_lineage(FT.arrest_examples(indexed).where(F.col("lon").isNotNull()))
    # Rounds end when no centre moves, long before this limit.
    areas, _ = clusters.fit_clusters(examples.where(F.col("side") == "train"), k, max_rounds=500, features=("lat", "lon"))
    placed = areas.transform(VectorAssembler(inputCols=["lat", "lon"], outputCol="loc").transform(examples))
    placed = cut_lineage(placed.drop("loc"))

    def fit(rows: DataFrame) -> trees.FittedModel:
        categories = _categories(sizes, FT.ARREST_FEATURES)
        return trees.fit(rows, FT.ARREST_FEATURES, categories, num_trees=num_trees, max_depth=max_depth)

    city, rows = fit(placed), []
    for area, centre in enumerate(areas.clusterCenters()):
        within = placed.where(F.col("cluster") == area)
        own = fit(within)
        by_city = city.model.transform(own.test).select("label", "vec", F.col("prediction").alias("city"))
        right = lambda column: F.avg((F.col(column) == F.col("label")).cast("double"))
        found = own.model.transform(by_city).agg(
            F.count("*"), right("prediction"), right("city"), F.greatest(F.avg("label"), 1 - F.avg("label"))
        ).first()
        rows.append((area, *map(float, centre), within.where(F.col("side") == "train").count(), *found))
    return spark.createDataFrame(
        rows,
        "area int, lat double, lon double, train_rows long, test_rows long, "
        "area_accuracy double, city_accuracy double, majority_accuracy double",
    )


def feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """The arrest forest's importance per feature position."""
    fitted = _fit(spark, data_dir, "arrest", "forest")
    return spark.createDataFrame(
        trees.importances(fitted, ARREST_NAMES), "position int, feature string, importance double"
    )


def offence_feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """The offence forest's importance per feature position."""
    fitted = _fit(spark, data_dir, "offence", "forest")
    return spark.createDataFrame(
        trees.importances(fitted, OFFENCE_NAMES), "position int, feature string, importance double"
    )


def tree_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The arrest tree's splits and leaves as a node table."""
    fitted = _fit(spark, data_dir, "arrest", "tree")
    return trees.tree_nodes(fitted, ARREST_NAMES)


def offence_tree_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The offence tree's splits and leaves as a node table (predictions are offence indexes)."""
    fitted = _fit(spark, data_dir, "offence", "tree")
    return trees.tree_nodes(fitted, OFFENCE_NAMES)


def score_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrest probability and prediction of the arrest forest for every example, both sides."""
    indexed, _, sizes = indexed_tree_input(spark, data_dir)
    examples = FT.arrest_examples(indexed)
    categories = _categories(sizes, FT.ARREST_FEATURES)
    fitted = trees.fit(examples, FT.ARREST_FEATURES, categories)
    every = trees.assemble(examples, FT.ARREST_FEATURES, categories)
    scored = trees.binary_predictions(fitted, every)
    return scored.select("ID", "side", F.col("score").alias("probability"), "prediction")


# --- clusters --------------------------------------------------------------------------------

def cluster_rows(spark: SparkSession, data_dir: str, code: str = "16") -> DataFrame:
    """Valid rows of one offence, complete in every column both extracts share, with a
    readable longitude and a parsed month: ID, lat, lon, month."""
    raw = reports.valid(read_reports(spark, data_dir)).filter(F.col("FBICode") == code)
    shared = [c for c in REPORT_COLUMNS if c != "ReportedVia"]
    complete = F.lit(True)
    for c in shared:
        complete = complete & F.col(c).isNotNull()
    rows = reports.enrich(raw.filter(complete)).select(
        "ID", to_double("Longitude").alias("lon"), to_double("Latitude").alias("lat"), F.col("Month").alias("month")
    )
    return rows.filter(F.col("lon").isNotNull() & F.col("month").isNotNull())


def prostitution_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three k-means clusters of prostitution incidents by location and month, per row."""
    _, labelled = clusters.fit_clusters(cluster_rows(spark, data_dir))
    return labelled.select("ID", "lon", "lat", "month", "cluster")


def cluster_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centres and sizes of the three prostitution clusters."""
    model, labelled = clusters.fit_clusters(cluster_rows(spark, data_dir))
    return clusters.centres(model, labelled).select("cluster", "lat", "lon", "month", "size")


# --- network ---------------------------------------------------------------------------------

def _network(spark: SparkSession, data_dir: str, report_dir: str | None = None) -> str:
    """Fit the offence network once and write all that is reported of it to a folder.

    ``metrics``, ``confusion`` and ``loss`` are written there, ``metrics`` last. If they are
    in ``report_dir`` already, nothing is fitted again.
    """
    if report_dir and exists(spark, f"{report_dir}/metrics/_SUCCESS"):
        return report_dir
    report_dir = report_dir or new_run_folder(spark, "network_report")
    # As many output classes as the class dictionary lists (four by default).
    classes = read_table(spark, data_dir, "offence_classes").count()
    rows = T.standardize(T.exact_split(training_table(spark, data_dir)), classes=classes)
    fitted = network.fit_network(rows, layers=network.layers_for(classes))
    scored = cut_lineage(fitted.test.select("label", "prediction"))
    E.confusion_counts(scored).write.parquet(f"{report_dir}/confusion")
    losses = spark.createDataFrame(list(enumerate(fitted.losses, 1)), "iteration int, loss double")
    losses.write.parquet(f"{report_dir}/loss")
    macro = E.class_report(scored).agg(
        F.avg("precision").alias("macro_precision"),
        F.avg("recall").alias("macro_recall"),
        F.avg("f1").alias("macro_f1"),
    )
    metrics = E.metrics_table(E.accuracy_columns(scored)).unionByName(E.metrics_table(macro))
    metrics.write.parquet(f"{report_dir}/metrics")
    return report_dir


def offence_network(spark: SparkSession, data_dir: str, report_dir: str | None = None) -> DataFrame:
    """Feed-forward network on the standardized training file: test accuracy, majority
    share and macro precision, recall and F1.

    With the same ``report_dir``, ``network_confusion`` and ``training_loss`` report the same fit.
    """
    return spark.read.parquet(f"{_network(spark, data_dir, report_dir)}/metrics")


def offence_network_five(
    spark: SparkSession, data_dir: str, codes: tuple[str, ...] = ("06", "08B", "14", "18", "26"),
    report_dir: str | None = None,
) -> DataFrame:
    """The network for a chosen list of offence codes: quality on test rows per code.

    Test rows per true and predicted class are written to ``confusion`` under ``report_dir``
    (by default a new folder of the run).
    """
    classes = spark.createDataFrame(list(zip(codes, range(len(codes)))), "FBICode string, class_id long")
    rows = T.standardize(T.exact_split(training_table(spark, data_dir, classes)), classes=len(codes))
    fitted = network.fit_network(rows, layers=network.layers_for(len(codes)))
    scored = cut_lineage(fitted.test.select("label", "prediction"))
    E.confusion_counts(scored).write.parquet(f"{report_dir or new_run_folder(spark, 'network_report')}/confusion")
    report = cut_lineage(E.class_report(scored).withColumnRenamed("code", "class_id"))
    figures = [F.coalesce(c, F.lit(0)).alias(c) for c in ("support", "predicted", "correct")]
    figures += [F.coalesce(c, F.lit(0.0)).alias(c) for c in ("precision", "recall", "f1")]
    accuracy = report.agg(F.max("accuracy")).scalar().alias("accuracy")
    return classes.join(report, "class_id", "left").select(F.col("FBICode").alias("code"), "class_id", *figures, accuracy)


def network_confusion(spark: SparkSession, data_dir: str, report_dir: str | None = None) -> DataFrame:
    """Test rows per true and predicted class of the offence network."""
    return spark.read.parquet(f"{_network(spark, data_dir, report_dir)}/confusion")


def training_loss(spark: SparkSession, data_dir: str, report_dir: str | None = None) -> DataFrame:
    """The network's training loss per iteration."""
    return spark.read.parquet(f"{_network(spark, data_dir, report_dir)}/loss")
