"""Streaming jobs: final results equal the batch statements, and a rerun on the same
checkpoint neither loses nor repeats rows."""

import os
import tempfile

import pytest

from blotter.plans import extracts as X
from blotter.plans import reports as R
from blotter.plans import streams as S
from blotter.sources.tables import read_table
from blotter.streaming import reports as streaming
from tests.helpers import assert_same_rows

CASES = [
    (S.load_reports_stream, R.LOAD_REPORTS_SQL),
    (S.district_month_counts_stream, S.DISTRICT_MONTH_COUNTS_STREAM_SQL),
    (S.ingest_counts_stream, X.INGEST_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_matches_sql(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), sql, odd)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_rerun_resumes_exactly_once(spark, sf0001, job, sql):
    base = tempfile.mkdtemp(prefix="stream-")
    out, ck = os.path.join(base, "out"), os.path.join(base, "ck")
    job(spark, sf0001, out=out, checkpoint=ck)
    assert_same_rows(job(spark, sf0001, out=out, checkpoint=ck), sql, sf0001)


def test_load_stream_stopped_after_first_batch_resumes_exactly_once(spark, odd):
    import time

    from blotter.operators import reports as ops
    from blotter.sources.tables import read_reports, read_table
    from blotter.streaming import reports as streaming

    base = tempfile.mkdtemp(prefix="stream-stop-")
    paths = []
    for name in ("reports_hist", "reports_recent"):
        path = os.path.join(base, name)
        read_table(spark, odd, name).repartition(3).write.parquet(path)
        paths.append(path)
    out, ck = os.path.join(base, "out"), os.path.join(base, "ck")

    first = streaming.load_stream(spark, paths, out, ck, files_per_batch=1)
    deadline = time.time() + 120
    while (first.lastProgress is None or first.lastProgress["batchId"] < 0) and time.time() < deadline:
        time.sleep(0.2)
    first.stop()
    partial = spark.read.parquet(out).count() if os.path.exists(os.path.join(out, "_spark_metadata")) else 0

    streaming.load_stream(spark, paths, out, ck).awaitTermination()
    expected = ops.enrich(read_reports(spark, odd))
    got = spark.read.schema(expected.schema).parquet(out).select(*expected.columns)
    assert partial < got.count()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_late_rows_update_their_old_keys(spark):
    from blotter.streaming import reports as streaming
    from tests.test_edge_cases import report_rows

    base = tempfile.mkdtemp(prefix="stream-late-")
    src = os.path.join(base, "src")
    # Made-up reports: a recent file, then a later file holding old incidents.
    report_rows(spark, [{"ID": "1", "Date": "05/01/2016 10:00:00 AM"}]).write.parquet(os.path.join(src, "p1"))
    report_rows(spark, [{"ID": "2", "Date": "03/07/2005 11:30:00 PM"}, {"ID": "3", "Date": "05/01/2016 09:00:00 AM"}]).write.parquet(
        os.path.join(src, "p2")
    )
    files = [os.path.join(root, f) for root, _, fs in os.walk(src) for f in fs if f.endswith(".parquet")]
    flat = os.path.join(base, "flat")
    os.makedirs(flat)
    for i, f in enumerate(sorted(files)):
        os.link(f, os.path.join(flat, f"part-{i}.parquet"))
    out, ck = os.path.join(base, "out"), os.path.join(base, "ck")
    streaming.district_month_stream(spark, [flat], out, ck).awaitTermination()
    got = {r["district_month"]: r["incidents"] for r in streaming.read_latest_snapshot(spark, out).collect()}
    assert got == {"11.0 5 2016": 2, "11.0 3 2005": 1}


def test_lines_wait_for_their_header(spark, sf0001, tmp_path):
    """A stream whose first part holds no header counts the same lines as the batch job."""
    lines = read_table(spark, sf0001, "report_lines")
    for rows in (lines.where("line_no > 1"), lines.where("line_no = 1")):
        rows.coalesce(1).write.mode("append").parquet(str(tmp_path / "report_lines.parquet"))
    streaming.ingest_stream(
        spark, str(tmp_path / "report_lines.parquet"), read_table(spark, sf0001, "location_vocab"),
        read_table(spark, sf0001, "offence_classes"), str(tmp_path / "out"), str(tmp_path / "checkpoint"),
        files_per_batch=1,
    ).awaitTermination()
    kept = streaming.read_batches(spark, str(tmp_path / "out/kept"))
    assert kept.count() == X.network_training_file(spark, sf0001).count() > 0
