"""Extract-text jobs against their SQL statements, on the small and the dirty tables."""

import pytest

from blotter.operators import training_rows as T
from blotter.plans import extracts as X
from tests.helpers import assert_same_rows

CASES = [
    (X.file_layouts, X.FILE_LAYOUTS_SQL),
    (X.parse_report_files, X.PARSE_REPORT_FILES_SQL),
    (X.drop_blank_rows, X.DROP_BLANK_ROWS_SQL),
    (X.network_training_file, X.NETWORK_TRAINING_FILE_SQL),
    (X.restart_training_file, X.RESTART_TRAINING_FILE_SQL),
    (X.ingest_counts, X.INGEST_COUNTS_SQL),
    (X.labelled_csv_scan, X.LABELLED_CSV_SCAN_SQL),
    (X.exact_split, X.EXACT_SPLIT_SQL),
    (X.first_batch, X.FIRST_BATCH_SQL),
    (X.standardize, X.STANDARDIZE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_job_matches_sql(spark, request, tables, job, sql):
    data_dir = request.getfixturevalue(tables)
    assert_same_rows(job(spark, data_dir), sql, data_dir)


def test_training_file_reports_ingest(spark, sf001):
    import tempfile

    from blotter.sources import training_file

    target = tempfile.mkdtemp(prefix="tf-") + "/out"
    X.network_training_file(spark, sf001, target=target)
    assert_same_rows(
        training_file.read_ingest_report(spark, target).select("file_name", "position", "kept", "cumulative"),
        X.INGEST_COUNTS_SQL,
        sf001,
    )


@pytest.mark.parametrize("n", [0, 1, 2, 3, 4, 9])
def test_first_batch_ends_inside_or_between_files(spark, n):
    keys = [("b", 2), ("a", 1), ("b", 1), ("a", 7), ("b", 5)]
    rows = spark.createDataFrame(keys, "file_name string, line_no long")
    assert sorted(tuple(r) for r in T.first_batch(rows, n).collect()) == sorted(keys)[:n]
