"""Busy-week alerts and arrest scores over streams. Added reports are made up for the tests."""

import os

from pyspark.sql import functions as F

from blotter.operators import evaluation as E
from blotter.plans import streams
from blotter.sources.tables import REPORT_COLUMNS, read_reports
from blotter.streaming.reports import read_batches
from tests.helpers import assert_same_rows, duckdb_rows


def test_alerts_match_their_sql(spark, sf0001, odd):
    for data in (sf0001, odd):
        assert_same_rows(streams.district_alerts_stream(spark, data), streams.DISTRICT_ALERTS_STREAM_SQL, data)


def test_late_rows_withdraw_alerts_after_a_restart(spark, tmp_path):
    def add(table, ids, day, source):
        values = {"Date": f"{day} 01:00:00 PM", "Latitude": "41.9", "Longitude": "-87.6", "District": "7.0", "source_file": source}
        columns = [F.lit(values.get(c)).cast("string").alias(c) for c in REPORT_COLUMNS if c != "ID"]
        rows = spark.range(*ids).select(F.col("id").cast("string").alias("ID"), *columns)
        rows.write.mode("append").parquet(str(tmp_path / f"{table}.parquet"))

    def run():
        done = streams.district_alerts_stream(spark, str(tmp_path), str(tmp_path / "out"), str(tmp_path / "checkpoint"))
        return {str(r.week): (r.incidents, r.expected, r.alert) for r in done.collect()}

    add("reports_hist", (0, 1), "01/05/2015", "a")
    add("reports_recent", (10, 20), "03/10/2015", "b")
    first = run()
    assert first == {"2015-01-05": (1, None, False), "2015-03-09": (10, 0.0, True)}
    # Late rows raise what was to be expected; a repeated export changes nothing.
    add("reports_hist", (100, 180), "03/03/2015", "a")
    add("reports_recent", (10, 20), "03/10/2015", "c")
    assert run() == {"2015-01-05": (1, None, False), "2015-03-02": (80, 0.125, True), "2015-03-09": (10, 10.0, False)}
    changes = read_batches(spark, str(tmp_path / "out/alerts")).collect()
    assert sorted((str(r.week), r.change) for r in changes) == [
        ("2015-03-02", "raised"), ("2015-03-09", "raised"), ("2015-03-09", "withdrawn"),
    ]


def test_scores_come_from_the_saved_forest_once(spark, sf001, tmp_path):
    folders = [str(tmp_path / name) for name in ("model", "out", "checkpoint")]
    scores = streams.arrest_scores_stream(spark, sf001, *folders)
    written = os.path.getmtime(tmp_path / "model/forest/metadata/_SUCCESS")
    recent = read_reports(spark, sf001, ("reports_recent",))
    assert scores.count() == recent.count()
    assert scores.where("probability IS NULL OR probability NOT BETWEEN 0 AND 1 OR prediction != int(probability > 0.5)").count() == 0
    # A second start has nothing left to score and fits nothing.
    assert streams.arrest_scores_stream(spark, sf001, *folders).count() == recent.count()
    assert os.path.getmtime(tmp_path / "model/forest/metadata/_SUCCESS") == written

    rates = duckdb_rows("SELECT FBICode, avg((Arrest = 'True')::INT) FROM reports_hist WHERE Arrest IN ('True', 'False') GROUP BY 1", sf001)[1]
    rates = spark.createDataFrame([(c, r) for c, r in rates if c], "FBICode string, rate double")
    known = recent.where("Arrest IN ('True', 'False')").select("ID", "FBICode", (F.col("Arrest") == "True").cast("double").alias("label"))
    once = known.dropDuplicates(["ID"])
    auc = lambda rows: E.roc_auc(rows).first()["auc"]
    own = auc(once.join(scores.dropDuplicates(["ID"]), "ID").select("ID", "label", F.col("probability").alias("score")))
    assert own >= 0.9 * auc(once.join(rates, "FBICode", "left").select("ID", "label", F.coalesce("rate", F.lit(0.0)).alias("score")))
