"""Model jobs have no single exact output; these tests check their laws."""

import math

import numpy as np
import pytest

from blotter.plans import features as P
from blotter.plans import models as M


def metrics(df) -> dict:
    return {r["metric"]: r["value"] for r in df.collect()}


@pytest.fixture(scope="module")
def arrest_forest(spark, sf001):
    return metrics(M.arrest_forest(spark, sf001))


def test_arrest_forest_beats_majority_and_stand_in(spark, sf001, arrest_forest):
    m = arrest_forest
    assert set(m) == {"roc_auc", "accuracy", "majority_accuracy", "false_positives", "false_negatives"}
    assert m["accuracy"] >= m["majority_accuracy"]
    stand_in = P.roc_auc(spark, sf001).collect()[0]["auc"]
    assert m["roc_auc"] >= 0.95 * stand_in


def test_arrest_forest_errors_match_accuracy(spark, sf001, arrest_forest):
    m = arrest_forest
    test_rows = P.arrest_examples(spark, sf001).filter("side = 'test'").count()
    errors = m["false_positives"] + m["false_negatives"]
    assert math.isclose(errors, test_rows * (1 - m["accuracy"]), abs_tol=1e-6)


@pytest.mark.parametrize("job", [M.offence_forest, M.offence_tree], ids=["forest", "tree"])
def test_offence_models_beat_majority(spark, sf001, job):
    m = metrics(job(spark, sf001))
    assert set(m) == {"weighted_f1", "accuracy", "majority_accuracy"}
    assert m["accuracy"] > m["majority_accuracy"]
    assert all(0.0 <= v <= 1.0 for v in m.values())


def test_arrest_tree_metrics(spark, sf001):
    m = metrics(M.arrest_tree(spark, sf001))
    assert m["accuracy"] >= m["majority_accuracy"]
    assert all(0.0 <= v <= 1.0 for v in m.values())


def test_importances_sum_to_one_and_code_leads(spark, sf001):
    rows = M.feature_importances(spark, sf001).orderBy("position").collect()
    assert [r["feature"] for r in rows] == list(M.ARREST_NAMES)
    values = [r["importance"] for r in rows]
    assert all(v >= 0 for v in values)
    assert math.isclose(sum(values), 1.0, abs_tol=1e-6)
    assert max(rows, key=lambda r: r["importance"])["feature"] == "FBICode"


def test_tree_rules_form_a_tree(spark, sf001):
    nodes = {r["node_id"]: r for r in M.tree_rules(spark, sf001).collect()}
    children = [c for r in nodes.values() if r["kind"] == "split" for c in (r["left_child"], r["right_child"])]
    assert sorted(children + [0]) == sorted(nodes)
    for r in nodes.values():
        if r["kind"] == "split":
            assert nodes[r["left_child"]]["rows"] + nodes[r["right_child"]]["rows"] == r["rows"]


def test_score_rows_cover_examples_and_agree_on_equal_features(spark, sf001):
    scored = M.score_rows(spark, sf001)
    examples = P.arrest_examples(spark, sf001)
    assert scored.count() == examples.count()
    rows = scored.collect()
    assert all(0.0 <= r["probability"] <= 1.0 for r in rows)
    assert all(r["prediction"] == (1.0 if r["probability"] > 0.5 else 0.0) for r in rows)
    joined = scored.join(examples.select("ID", "side", "features"), ["ID", "side"])
    per_features = joined.groupBy("features").agg({"probability": "max", "*": "count"})
    spread = joined.groupBy("features").agg({"probability": "min"}).join(per_features, "features")
    for r in spread.collect():
        assert r["min(probability)"] == r["max(probability)"]


def test_clusters_nearest_centre_and_month_ranges(spark, sf001):
    labelled = M.prostitution_clusters(spark, sf001).collect()
    centres = {r["cluster"]: r for r in M.cluster_centres(spark, sf001).collect()}
    assert sum(r["size"] for r in centres.values()) == len(labelled)
    assert len({(c["lat"], c["lon"], c["month"]) for c in centres.values()}) == len(centres)
    for r in labelled:
        p = np.array([r["lat"], r["lon"], r["month"]])
        d = {k: np.linalg.norm(p - np.array([c["lat"], c["lon"], c["month"]])) for k, c in centres.items()}
        assert d[r["cluster"]] <= min(d.values()) + 1e-9
    ranges = sorted(
        (min(x["month"] for x in labelled if x["cluster"] == k), max(x["month"] for x in labelled if x["cluster"] == k))
        for k in centres
    )
    assert all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))


def test_network_beats_majority_and_loss_falls(spark, sf001):
    m = metrics(M.offence_network(spark, sf001))
    assert set(m) == {"accuracy", "majority_accuracy", "macro_precision", "macro_recall", "macro_f1"}
    assert m["accuracy"] > m["majority_accuracy"]
    assert all(0.0 <= v <= 1.0 for v in m.values())
    loss = M.training_loss(spark, sf001).orderBy("iteration").collect()
    assert [r["iteration"] for r in loss] == list(range(1, len(loss) + 1))
    assert all(r["loss"] >= 0 for r in loss)
    assert loss[-1]["loss"] < loss[0]["loss"]


def test_offence_tree_rules_and_importances(spark, sf001):
    nodes = {r["node_id"]: r for r in M.offence_tree_rules(spark, sf001).collect()}
    children = [c for r in nodes.values() if r["kind"] == "split" for c in (r["left_child"], r["right_child"])]
    assert sorted(children + [0]) == sorted(nodes)
    rows = M.offence_feature_importances(spark, sf001).orderBy("position").collect()
    assert [r["feature"] for r in rows] == list(M.OFFENCE_NAMES)
    assert math.isclose(sum(r["importance"] for r in rows), 1.0, abs_tol=1e-6)


def test_reloaded_forest_predicts_the_same(spark, sf001):
    import tempfile

    from pyspark.ml.classification import RandomForestClassificationModel

    from blotter.models import trees

    fitted = M._fit(spark, sf001, "arrest", "forest")
    folder = tempfile.mkdtemp(prefix="forest-") + "/model"
    fitted.model.write().save(folder)
    reloaded = trees.FittedModel(RandomForestClassificationModel.load(folder), fitted.features, fitted.test)
    before = trees.binary_predictions(fitted).select("ID", "score", "prediction")
    after = trees.binary_predictions(reloaded).select("ID", "score", "prediction")
    assert before.exceptAll(after).count() == 0 and after.exceptAll(before).count() == 0


def test_converged_centres_are_means_of_their_rows(spark, sf001):
    from pyspark.sql import functions as F

    from blotter.models import clusters

    model, labelled = clusters.fit_clusters(M.cluster_rows(spark, sf001))
    if model.summary.numIter >= clusters.MAX_ROUNDS:
        pytest.skip("k-means stopped at the round limit before converging")
    means = {
        r["cluster"]: r
        for r in labelled.groupBy("cluster").agg(F.avg("lat").alias("lat"), F.avg("lon").alias("lon"),
                                                 F.avg("month").alias("month")).collect()
    }
    for k, centre in enumerate(model.clusterCenters()):
        for value, name in zip(centre, ("lat", "lon", "month")):
            assert math.isclose(value, means[k][name], rel_tol=1e-6)


def test_reports_come_from_the_fit_that_is_measured(spark, sf001, tmp_path):
    M.arrest_tree(spark, sf001, max_depth=2, report_dir=str(tmp_path / "tree"))
    assert spark.read.parquet(str(tmp_path / "tree/rules")).count() <= 7
    M.arrest_forest(spark, sf001, num_trees=2, report_dir=str(tmp_path / "forest"))
    total = spark.read.parquet(str(tmp_path / "forest/importances")).agg({"importance": "sum"}).first()[0]
    assert math.isclose(total, 1.0, abs_tol=1e-6)


def test_five_class_network_reports_every_code(spark, sf001, tmp_path):
    rows = M.offence_network_five(spark, sf001, report_dir=str(tmp_path / "network")).collect()
    assert {r["code"] for r in rows} == {"06", "08B", "14", "18", "26"}
    support = sum(r["support"] for r in rows)
    assert support == sum(r["predicted"] for r in rows) > 0
    assert math.isclose(rows[0]["accuracy"], sum(r["correct"] for r in rows) / support)
    assert spark.read.parquet(str(tmp_path / "network/confusion")).agg({"rows": "sum"}).first()[0] == support


def test_forest_search_chooses_on_held_out_rows(spark, sf0001):
    rows = M.arrest_forest_search(spark, sf0001, tree_counts=(2, 4), depths=(2, 3)).collect()
    assert len(rows) == 4
    (chosen,) = [r for r in rows if r["chosen"]]
    assert chosen["validation_auc"] == max(r["validation_auc"] for r in rows)
    assert [r["test_auc"] is not None for r in rows] == [r["chosen"] for r in rows]


def test_area_forests_cover_all_examples(spark, sf001):
    rows = M.area_arrest_forests(spark, sf001).collect()
    sides = dict(P.arrest_examples(spark, sf001).groupBy("side").count().collect())
    assert sorted(r.area for r in rows) == [0, 1, 2]
    assert 0 < sum(r.train_rows for r in rows) <= sides["train"] and 0 < sum(r.test_rows for r in rows) <= sides["test"]
    for r in rows:
        assert 0 <= r.city_accuracy <= 1 and (r.test_rows < 1000 or r.area_accuracy > r.majority_accuracy)


@pytest.fixture(scope="module")
def many_rows(spark):
    """30,000 made-up training and 3,000 test rows; the label says in which quarter of the plane a row lies."""
    from pyspark.sql import functions as F

    values = F.array(*[F.rand(i) * 2 - 1 for i in range(8)])
    rows = spark.range(33_000, numPartitions=4).select(F.when(F.col("id") % 11 == 0, "test").otherwise("train").alias("side"), values.alias("features"))
    label = (F.col("features")[0] > 0).cast("double") + 2 * (F.col("features")[1] > 0).cast("double")
    return rows.withColumn("label", label)


def test_network_fit_on_many_rows_takes_a_bounded_number_of_passes(spark, many_rows):
    from blotter.models import batches, network

    fitted = network.fit_network(many_rows)
    assert 2 < len(fitted.losses) <= batches.PASSES + 1
    assert fitted.losses[-1] < 0.2 * fitted.losses[0]
    assert fitted.test.where("label = prediction").count() > 0.95 * fitted.test.count()


@pytest.mark.parametrize("values", range(2, 8))
def test_orders_cut_values_every_way(values):
    from blotter.models.trees import orders

    found = orders(values)
    assert all(sorted(order) == list(range(values)) for order in found)
    parts = {frozenset(order[:cut]) for order in found for cut in range(1, values)}
    every = frozenset(range(values))
    assert len({frozenset((part, every - part)) for part in parts}) == 2 ** (values - 1) - 1


@pytest.fixture(scope="module")
def few_values_forest(spark):
    """A forest of single splits on made-up rows: values 0 and 2 of ``few`` mean label 0, the others 1 or seldom 2."""
    from pyspark.sql import functions as F

    from blotter.models import trees

    few = (F.col("id") % 4).cast("int")
    label = F.when(few % 2 == 0, 0.0).when(F.col("id") % 40 == 1, 2.0).otherwise(1.0)
    side = F.when(F.col("id") % 5 == 0, "test").otherwise("train")
    rows = spark.range(4000).select(few.alias("few"), (F.col("id") % 61).alias("many"), label.alias("label"), side.alias("side"))
    return trees.fit(rows, ("few", "many"), {"few": 5, "many": 62}, num_trees=3, max_depth=1, classes=3)


def test_forest_parts_few_values_without_looking_up_every_way(few_values_forest):
    # Only the category of many values is left to MLlib as a category.
    nominal = few_values_forest.test.schema["vec"].metadata["ml_attr"]["attrs"]["nominal"]
    assert [a["name"] for a in nominal] == ["many"]
    scored = few_values_forest.model.transform(few_values_forest.test)
    assert scored.where("(label = 0) != (prediction = 0)").isEmpty()


def test_importances_sum_over_the_orders_of_a_category(few_values_forest):
    from blotter.models import trees

    rows = trees.importances(few_values_forest, ("few", "many"))
    assert [(i, name) for i, name, _ in rows] == [(0, "few"), (1, "many")]
    assert math.isclose(sum(value for *_, value in rows), 1.0)


def test_forest_keeps_the_node_of_each_row(few_values_forest):
    assert few_values_forest.model.getCacheNodeIds()
