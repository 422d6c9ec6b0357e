"""Tree-feature and evaluation jobs against their SQL statements."""

import pytest

from blotter.operators import features as FT
from blotter.plans import features as P
from tests.helpers import assert_same_rows

CASES = [
    (P.tree_input, P.TREE_INPUT_SQL),
    (P.train_test_split, P.TRAIN_TEST_SPLIT_SQL),
    (P.category_indexes, P.CATEGORY_INDEXES_SQL),
    (P.arrest_examples, P.ARREST_EXAMPLES_SQL),
    (P.offence_examples, P.OFFENCE_EXAMPLES_SQL),
    (P.labelled_examples, P.LABELLED_EXAMPLES_SQL),
    (P.error_counts, P.ERROR_COUNTS_SQL),
    (P.roc_auc, P.ROC_AUC_SQL),
    (P.class_report, P.CLASS_REPORT_SQL),
    (P.weighted_f1, P.WEIGHTED_F1_SQL),
    (P.confusion_counts, P.CONFUSION_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_job_matches_sql(spark, request, tables, job, sql):
    data_dir = request.getfixturevalue(tables)
    assert_same_rows(job(spark, data_dir), sql, data_dir)


def test_label_is_never_a_feature(spark, sf0001):
    rows = P.labelled_examples(spark, sf0001, "Ward", numbers=("Year",), texts=("Ward", "FBICode"))
    assert {len(r["features"]) for r in rows.select("features").collect()} == {2}


def test_each_feature_decides_on_its_own_broadcast(spark):
    sided = spark.createDataFrame([("a", "x", "train")], "few string, many string, side string")
    indexes = FT.category_indexes(sided, ("few", "many"))
    joined = FT.with_indexes(sided, indexes, {"few": 2, "many": 50}, ("few", "many"), max_broadcast_rows=10)
    assert joined._jdf.queryExecution().logical().toString().count("strategy=broadcast") == 1
