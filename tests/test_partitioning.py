"""Results do not depend on the number of shuffle partitions."""

import pytest

from blotter.plans import extracts as X
from blotter.plans import features as P
from blotter.plans import reports as R
from tests.helpers import assert_same_rows

CASES = [
    (R.district_month_counts, R.DISTRICT_MONTH_COUNTS_SQL),
    (R.offence_ranking, R.OFFENCE_RANKING_SQL),
    (X.exact_split, X.EXACT_SPLIT_SQL),
    (P.roc_auc, P.ROC_AUC_SQL),
    (P.category_indexes, P.CATEGORY_INDEXES_SQL),
]


@pytest.mark.parametrize("partitions", [1, 37])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_same_rows_at_any_partition_count(spark, sf001, partitions, job, sql):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        assert_same_rows(job(spark, sf001), sql, sf001)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
