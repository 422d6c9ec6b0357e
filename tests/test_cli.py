"""The command-line runner finds jobs by name and writes their results."""

import os
import tempfile

import pytest

from blotter.__main__ import find_job, main
from blotter.plans import reports


def test_find_job():
    assert find_job("offence_ranking") is reports.offence_ranking
    with pytest.raises(SystemExit):
        find_job("no_such_job")


def test_write_result(spark, sf0001):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "counts")
    main(["report_counts", sf0001, "--write", out, "--format", "json"], stop_session=False)
    row = spark.read.json(out).first()
    assert row["total_rows"] >= row["valid_rows"] > 0
