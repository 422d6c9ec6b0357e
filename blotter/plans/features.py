"""Named jobs preparing tree-model examples and evaluating the frequency-rule
predictors on the hash-split test side.

``*_SQL`` constants state the same results in SQL (DuckDB dialect) over the raw
report tables; the test suite compares both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions import arrest_label, hour_of_day
from blotter.operators import evaluation as E
from blotter.operators import features as FT
from blotter.operators import reports
from blotter.session import cut_lineage
from blotter.sources.tables import read_reports
from blotter.plans.reports import REPORTS_CTE_SQL


def sided_tree_input(spark: SparkSession, data_dir: str, also: tuple[str, ...] = ()) -> DataFrame:
    """Tree-input rows with their hash bucket and side, and the columns of ``also``."""
    return FT.with_side(FT.tree_input(reports.valid_enriched(read_reports(spark, data_dir)), also=also))


def indexed_tree_input(
    spark: SparkSession, data_dir: str, also: tuple[str, ...] = ()
) -> tuple[DataFrame, DataFrame, dict[str, int]]:
    """Sided tree input with frequency indexes, the (materialized) index table and the
    number of training values per feature."""
    sided = sided_tree_input(spark, data_dir, also)
    indexes = cut_lineage(FT.category_indexes(sided))
    sizes = FT.vocabulary_sizes(indexes)
    return FT.with_indexes(sided, indexes, sizes), indexes, sizes


# --- SQL statement of the tree input and its split ------------------------------------------

_NOT_NULL = " AND ".join(f"{c} IS NOT NULL" for c in FT.TREE_COLUMNS)

TREE_CTE_SQL = REPORTS_CTE_SQL + f"""
, tree AS (
  SELECT ID, {', '.join(FT.TREE_COLUMNS)},
         CAST(CAST('0x' || substr(md5('6:' || ID), 1, 8) AS BIGINT) % 100 AS INTEGER) AS bucket
  FROM valid WHERE {_NOT_NULL}
), sided AS (
  SELECT *, CASE WHEN bucket < 80 THEN 'train' ELSE 'test' END AS side FROM tree
), idx AS (
  SELECT feature, value, count(*) AS frequency,
         CAST(row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, value) - 1 AS INTEGER) AS idx
  FROM (
    SELECT 'LocationDescription' AS feature, LocationDescription AS value FROM sided WHERE side = 'train'
    UNION ALL SELECT 'CommunityArea', CommunityArea FROM sided WHERE side = 'train'
    UNION ALL SELECT 'Arrest', Arrest FROM sided WHERE side = 'train'
    UNION ALL SELECT 'Ward', Ward FROM sided WHERE side = 'train'
    UNION ALL SELECT 'FBICode', FBICode FROM sided WHERE side = 'train'
  ) GROUP BY feature, value
), sizes AS (
  SELECT feature, CAST(count(*) AS INTEGER) AS n FROM idx GROUP BY feature
), indexed AS (
  SELECT s.*,
    {', '.join(
        f"coalesce((SELECT idx FROM idx WHERE feature = '{f}' AND value = s.{f}), "
        f"(SELECT n FROM sizes WHERE feature = '{f}'), 0) AS idx_{f}"
        for f in FT.INDEXED_FEATURES)}
  FROM sided s
), arrest AS (
  SELECT *, CASE WHEN Arrest = 'True' THEN 1.0 ELSE 0.0 END AS label FROM sided WHERE Arrest IN ('True', 'False')
), rates AS (
  SELECT FBICode, avg(label) AS rate FROM arrest WHERE side = 'train' GROUP BY FBICode
), scored AS (
  SELECT a.label, coalesce(r.rate, 0.0) AS score,
         CASE WHEN coalesce(r.rate, 0.0) > 0.5 THEN 1.0 ELSE 0.0 END AS prediction
  FROM arrest a LEFT JOIN rates r USING (FBICode) WHERE a.side = 'test'
), place_counts AS (
  SELECT LocationDescription, FBICode, count(*) AS n FROM sided WHERE side = 'train' GROUP BY 1, 2
), modes AS (
  SELECT LocationDescription, arg_min(FBICode, (-n, FBICode)) AS mode FROM place_counts GROUP BY 1
), overall AS (
  SELECT arg_min(FBICode, (-n, FBICode)) AS mode
  FROM (SELECT FBICode, count(*) AS n FROM sided WHERE side = 'train' GROUP BY 1)
), predicted AS (
  SELECT s.FBICode AS label, coalesce(m.mode, (SELECT mode FROM overall)) AS prediction
  FROM sided s LEFT JOIN modes m USING (LocationDescription) WHERE s.side = 'test'
), report AS (
  SELECT code, coalesce(support, 0) AS support, coalesce(predicted, 0) AS predicted, coalesce(correct, 0) AS correct
  FROM (SELECT label AS code, count(*) AS support, count(*) FILTER (WHERE label = prediction) AS correct
        FROM predicted GROUP BY 1) l
  FULL OUTER JOIN (SELECT prediction AS code, count(*) AS predicted FROM predicted GROUP BY 1) p USING (code)
), report_ratios AS (
  SELECT *, CASE WHEN predicted > 0 THEN correct / predicted ELSE 0.0 END AS precision,
            CASE WHEN support > 0 THEN correct / support ELSE 0.0 END AS recall
  FROM report
), report_f1 AS (
  SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1
  FROM report_ratios
)
"""


def tree_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid rows complete in the eleven model columns: ID and those columns."""
    return FT.tree_input(reports.enrich(reports.valid(read_reports(spark, data_dir))))


TREE_INPUT_SQL = TREE_CTE_SQL + f"SELECT ID, {', '.join(FT.TREE_COLUMNS)} FROM tree"


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every tree-input row with its MD5 bucket and 80/20 side."""
    return sided_tree_input(spark, data_dir).select("ID", "bucket", "side")


TRAIN_TEST_SPLIT_SQL = TREE_CTE_SQL + "SELECT ID, bucket, side FROM sided"


def category_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency index of each value of the five text features on training rows."""
    return FT.category_indexes(sided_tree_input(spark, data_dir)).select("feature", "value", "frequency", "idx")


CATEGORY_INDEXES_SQL = TREE_CTE_SQL + "SELECT feature, value, frequency, idx FROM idx"


def arrest_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled arrest examples with the seven-number feature vector."""
    indexed, _, _ = indexed_tree_input(spark, data_dir)
    return FT.arrest_examples(indexed).select("ID", "side", "label", "features")


ARREST_EXAMPLES_SQL = TREE_CTE_SQL + """
SELECT ID, side, CAST(CASE WHEN Arrest = 'True' THEN 1.0 ELSE 0.0 END AS DOUBLE) AS label,
       [Year, Day, Month, idx_LocationDescription, idx_CommunityArea, idx_Ward, idx_FBICode]::DOUBLE[] AS features
FROM indexed WHERE Arrest IN ('True', 'False')
"""


def offence_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled offence examples (label = offence index) with seven features."""
    indexed, _, _ = indexed_tree_input(spark, data_dir)
    return FT.offence_examples(indexed).select("ID", "side", "label", "features")


OFFENCE_EXAMPLES_SQL = TREE_CTE_SQL + """
SELECT ID, side, CAST(idx_FBICode AS DOUBLE) AS label,
       [Year, Day, Month, idx_LocationDescription, idx_CommunityArea, idx_Arrest, idx_Ward]::DOUBLE[] AS features
FROM indexed
"""


def labelled_examples(
    spark: SparkSession,
    data_dir: str,
    label: str = "Domestic",
    numbers: tuple[str, ...] = ("Year", "Day", "Month", "Hour"),
    texts: tuple[str, ...] = ("LocationDescription", "CommunityArea", "Ward", "FBICode"),
) -> DataFrame:
    """Examples for a chosen text label from chosen number and text columns."""
    valid = reports.enrich(reports.valid(read_reports(spark, data_dir)))
    return FT.labelled_examples(valid.withColumn("Hour", hour_of_day("Date")), label, numbers, texts)


_TEXTS = ("Domestic", "LocationDescription", "CommunityArea", "Ward", "FBICode")
_COUNTED = " UNION ALL ".join(f"SELECT '{c}' AS feature, {c} AS value FROM whole WHERE side = 'train'" for c in _TEXTS)
_NUMBERED = ", ".join(
    f"coalesce(i_{c}.idx, (SELECT count(*) FROM numbers WHERE feature = '{c}')) AS n_{c}" for c in _TEXTS
)
_LOOKUPS = " ".join(
    f"LEFT JOIN numbers i_{c} ON i_{c}.feature = '{c}' AND i_{c}.value = w.{c}" for c in _TEXTS
)

LABELLED_EXAMPLES_SQL = REPORTS_CTE_SQL + f"""
, timed AS (
  SELECT *, CASE WHEN regexp_full_match(substr(Date, 12, 2), '0[1-9]|1[0-2]') AND right(Date, 2) IN ('AM', 'PM')
                 THEN CAST(substr(Date, 12, 2) AS INTEGER) % 12 + CASE right(Date, 2) WHEN 'PM' THEN 12 ELSE 0 END
            END AS Hour
  FROM valid
), whole AS (
  SELECT *, CASE WHEN CAST('0x' || substr(md5('6:' || ID), 1, 8) AS BIGINT) % 100 < 80 THEN 'train' ELSE 'test' END AS side
  FROM timed
  WHERE Year IS NOT NULL AND Hour IS NOT NULL AND {' AND '.join(f'{c} IS NOT NULL' for c in _TEXTS)}
), numbers AS (
  SELECT feature, value, row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, value) - 1 AS idx
  FROM ({_COUNTED}) GROUP BY feature, value
), numbered AS (
  SELECT w.*, {_NUMBERED} FROM whole w {_LOOKUPS}
)
SELECT ID, side, CAST(n_Domestic AS DOUBLE) AS label,
       [Year, Day, Month, Hour, n_LocationDescription, n_CommunityArea, n_Ward, n_FBICode]::DOUBLE[] AS features
FROM numbered
"""


# --- frequency-rule predictors and their metrics ---------------------------------------------

def _arrest_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    sided = sided_tree_input(spark, data_dir)
    return sided.withColumn("label", arrest_label("Arrest")).filter(F.col("label").isNotNull())


def rate_scored_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows scored by their offence code's training arrest rate."""
    rows = _arrest_rows(spark, data_dir)
    rates = E.code_arrest_rates(rows.filter(F.col("side") == "train"))
    return E.rate_scores(rows.filter(F.col("side") == "test"), rates)


def mode_predicted_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows with the training-mode offence of their place as prediction."""
    sided = sided_tree_input(spark, data_dir)
    return E.mode_predictions(sided.filter(F.col("side") == "test"), sided.filter(F.col("side") == "train"))


def error_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """False positives and negatives of the code-rate arrest rule on test rows."""
    return E.error_counts(rate_scored_test(spark, data_dir))


ERROR_COUNTS_SQL = TREE_CTE_SQL + """
SELECT count(*) FILTER (WHERE prediction = 1 AND label = 0) AS false_positives,
       count(*) FILTER (WHERE prediction = 0 AND label = 1) AS false_negatives,
       count(*) AS test_rows
FROM scored
"""


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC of the code-rate arrest scores on test rows."""
    return E.roc_auc(rate_scored_test(spark, data_dir))


ROC_AUC_SQL = TREE_CTE_SQL + """
, ranked AS (
  SELECT label, rank() OVER (ORDER BY score) AS r, count(*) OVER (PARTITION BY score) AS c FROM scored
), t AS (
  SELECT sum(CASE WHEN label = 1 THEN r + (c - 1) / 2.0 ELSE 0 END) AS rank_sum,
         sum(label) AS p, count(*) - sum(label) AS q
  FROM ranked
)
SELECT CAST(CASE WHEN p > 0 AND q > 0 THEN (rank_sum - p * (p + 1) / 2.0) / (p * q) END AS DOUBLE) AS auc FROM t
"""


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and accuracy of the place-mode offence rule."""
    report = E.class_report(mode_predicted_test(spark, data_dir))
    return report.select("code", "support", "predicted", "correct", "precision", "recall", "f1", "accuracy")


CLASS_REPORT_SQL = TREE_CTE_SQL + """
SELECT code, support, predicted, correct, CAST(precision AS DOUBLE) AS precision,
       CAST(recall AS DOUBLE) AS recall, CAST(f1 AS DOUBLE) AS f1,
       CAST((SELECT count(*) FILTER (WHERE label = prediction) / count(*) FROM predicted) AS DOUBLE) AS accuracy
FROM report_f1
"""


def weighted_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Support-weighted F1 of the place-mode offence rule on test rows."""
    return E.weighted_f1(E.class_report(mode_predicted_test(spark, data_dir)))


WEIGHTED_F1_SQL = TREE_CTE_SQL + """
SELECT CAST(sum(f1 * support) / sum(support) AS DOUBLE) AS weighted_f1 FROM report_f1
"""


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows per true and predicted offence code under the place-mode rule."""
    return E.confusion_counts(mode_predicted_test(spark, data_dir))


CONFUSION_COUNTS_SQL = TREE_CTE_SQL + """
SELECT label, prediction, count(*) AS rows FROM predicted GROUP BY 1, 2
"""
