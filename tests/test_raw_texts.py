"""Raw texts at the edge of the rules: quotes inside fields, numbers that are no plain
decimals, late headers, unfinished attempts and finished targets. All rows are made up."""

import pytest

from blotter.functions import to_double
from blotter.operators.reports import latest_records
from blotter.plans.extracts import network_training_file
from blotter.plans.reports import ARREST_OFFENCE_RANKING_SQL, arrest_offence_ranking, current_incidents
from blotter.session import build_session
from blotter.sources.extracts import parse_report_files
from blotter.sources.training_file import IncompleteOutputError
from blotter.streaming.reports import read_batches
from tests.helpers import assert_same_rows

LINES = "file_name string, line_no long, line string"


@pytest.mark.parametrize(
    ("line", "fields"),
    [
        ('1,x "p,q" y,3', ["1", 'x "p,q" y', "3"]),
        ('1, "p,q",3', ["1", ' "p,q"', "3"]),
        ('"a ""b"", c",,""', ['a "b", c', None, None]),
        ('1,open " quote,3', ["1", 'open " quote', "3"]),
        ("1,\u0001b\u0001,3", ["1", "\u0001b\u0001", "3"]),
    ],
)
def test_quotes(spark, line, fields):
    row = parse_report_files(spark.createDataFrame([("f", 1, "a,b,c"), ("f", 2, line)], LINES)).first()
    assert [row.a, row.b, row.c] == fields


def test_plain_decimals(spark):
    texts = ["41.9", "-87.", ".5", "1e3", "41.9d", "41.9f", "0x1.8p5", "NaN", "Infinity", " 41.9", "41.9\n", "", "1e999", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(to_double("t")).collect()] == [41.9, -87.0, 0.5, 1000.0] + [None] * 10


def test_finished_target_needs_no_input(spark, tmp_path):
    target = tmp_path / "done"
    spark.range(3).write.parquet(f"{target}/rows")
    with pytest.raises(IncompleteOutputError):
        network_training_file(spark, str(tmp_path / "no-tables"), str(target))
    (target / "_COMPLETE").touch()
    assert network_training_file(spark, str(tmp_path / "no-tables"), str(target)).count() == 3


def test_unfinished_attempts_are_not_read(spark, tmp_path):
    spark.range(2).write.parquet(f"{tmp_path}/batch=0/attempt=a1")
    (tmp_path / "batch=0/attempt=a1/_SUCCESS").unlink()
    spark.range(5).write.parquet(f"{tmp_path}/batch=0/attempt=a2")
    assert read_batches(spark, str(tmp_path)).count() == 5


def test_running_session_keeps_its_settings(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    assert build_session(shuffle_partitions=77).conf.get("spark.sql.shuffle.partitions") == before


def test_latest_record_is_taken_whole(spark):
    schema = "ID string, Ward string, source_file string"
    old = spark.createDataFrame([("1", "9", "a"), ("1", "8", "b"), ("1", "8", "b"), ("2", "5", "a")], schema)
    new = spark.createDataFrame([("1", None, "b")], schema)
    found = {r.ID: (r.Ward, r.source_file, r.first_file, r.files, r.report_rows) for r in latest_records([old, new]).collect()}
    assert found == {"1": (None, "b", "a", 2, 4), "2": ("5", "a", "a", 1, 1)}


def test_latest_record_of_odd_rows(spark):
    schema = "ID string, CaseNumber string, District string, Ward string, source_file string"
    old = [(None, "c", "1", None, "a"), (None, None, "2", "", "b"), ("", "d", None, "7", None), ("", None, None, None, "a"), ("3", "e", "4", "5", None)]
    new = [(None, "f", None, "9", "b"), ("3", None, "", None, None)]
    found = latest_records([spark.createDataFrame(rows * 2, schema) for rows in (old, new)])
    columns = ["ID", "CaseNumber", "District", "Ward", "source_file", "first_file", "files", "report_rows"]
    assert {tuple(r) for r in found.select(columns).collect()} == {
        (None, "f", None, "9", "b", "a", 2, 6),
        ("", None, None, None, "a", "a", 1, 4),
        ("3", None, "", None, None, None, 0, 4),
    }
    assert latest_records([spark.createDataFrame([], schema)]).count() == 0


def test_facts_of_latest_records_are_found_without_their_descriptions(spark, sf0001):
    plan = current_incidents(spark, sf0001).select("ID", "Date", "District")._jdf.queryExecution().optimizedPlan().toString()
    scans = [line for line in plan.splitlines() if "Aggregate" in line or "Project" in line]
    assert scans and not any(c in line for line in scans for c in ("CaseNumber", "Block", "Description", "UpdatedOn"))


def test_ranking_by_outcome_matches_sql(spark, odd):
    assert_same_rows(arrest_offence_ranking(spark, odd), ARREST_OFFENCE_RANKING_SQL, odd)
