"""Named streaming jobs: each runs its stream over the tables of a data folder until
the input is consumed, then returns the table the stream wrote.

Output and checkpoint folders are fresh folders under the session's checkpoint
root unless given; rerunning a job with the same folders resumes from its
checkpoint instead of starting over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.models import saved
from blotter.operators import reports
from blotter.operators import training_rows as T
from blotter.plans.reports import ENRICHED_COLUMNS, REPORTS_CTE_SQL
from blotter.session import new_run_folder
from blotter.sources.tables import REPORT_TABLES, exists, read_reports, read_table, table_path
from blotter.streaming import reports as S


def _folders(spark: SparkSession, name: str, out: str | None, checkpoint: str | None) -> tuple[str, str]:
    base = None if out and checkpoint else new_run_folder(spark, name)
    return out or f"{base}/table", checkpoint or f"{base}/checkpoint"


def load_reports_stream(
    spark: SparkSession, data_dir: str, out: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Stream both report extracts into the enriched table partitioned by year."""
    out, checkpoint = _folders(spark, "enriched_stream", out, checkpoint)
    query = S.load_stream(spark, [table_path(data_dir, t) for t in REPORT_TABLES], out, checkpoint)
    query.awaitTermination()
    schema = reports.enrich(read_reports(spark, data_dir)).schema
    return spark.read.schema(schema).parquet(out).select(*ENRICHED_COLUMNS)


def district_month_counts_stream(
    spark: SparkSession, data_dir: str, out: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Keep district-month-year counts of valid incidents current while reports stream in."""
    out, checkpoint = _folders(spark, "district_month_stream", out, checkpoint)
    query = S.district_month_stream(spark, [table_path(data_dir, t) for t in REPORT_TABLES], out, checkpoint)
    query.awaitTermination()
    return S.read_latest_snapshot(spark, out).select("district_month", "incidents")


DISTRICT_MONTH_COUNTS_STREAM_SQL = REPORTS_CTE_SQL + """
SELECT DistrictMonth AS district_month, count(Year) AS incidents FROM valid GROUP BY DistrictMonth
"""


def ingest_counts_stream(
    spark: SparkSession, data_dir: str, out: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Count kept training lines per extract file as raw lines stream in, with the
    running total over files in name order."""
    out, checkpoint = _folders(spark, "ingest_stream", out, checkpoint)
    query = S.ingest_stream(
        spark,
        table_path(data_dir, "report_lines"),
        read_table(spark, data_dir, "location_vocab"),
        read_table(spark, data_dir, "offence_classes"),
        out,
        checkpoint,
    )
    query.awaitTermination()
    files = S.read_batches(spark, f"{out}/files").select("file_name")
    kept = S.read_batches(spark, f"{out}/kept")
    return T.ingest_counts(files, kept)


def district_alerts_stream(
    spark: SparkSession, data_dir: str, out: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Every district's weeks with expected incidents and alerts, kept while reports stream in."""
    out, checkpoint = _folders(spark, "alert_stream", out, checkpoint)
    query = S.alert_stream(spark, [table_path(data_dir, t) for t in REPORT_TABLES], out, checkpoint)
    query.awaitTermination()
    return S.read_latest_snapshot(spark, f"{out}/weeks")


DISTRICT_ALERTS_STREAM_SQL = REPORTS_CTE_SQL + """
, weeks AS (
  SELECT District AS district, date_trunc('week', TRY_CAST(printf('%04d-%02d-%02d', Year, Month, Day) AS DATE))::DATE AS week,
         count(DISTINCT ID) AS incidents
  FROM valid WHERE TRY_CAST(printf('%04d-%02d-%02d', Year, Month, Day) AS DATE) IS NOT NULL GROUP BY ALL
), compared AS (
  SELECT *, CASE WHEN week - min(week) OVER (PARTITION BY district) >= 56 THEN coalesce(sum(incidents) OVER (
    PARTITION BY district ORDER BY week RANGE BETWEEN INTERVAL 56 DAY PRECEDING AND INTERVAL 7 DAY PRECEDING), 0) / 8 END AS expected
  FROM weeks
)
SELECT *, coalesce(incidents >= 5 AND incidents > expected + 3 * sqrt(expected), false) AS alert FROM compared
"""


def arrest_scores_stream(
    spark: SparkSession, data_dir: str, model_dir: str | None = None, out: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Arrest probabilities of recent reports as they stream in, by a forest of the historic ones.

    The forest is fitted and saved only if ``model_dir`` (by default a new folder of the run)
    doesn't hold one yet.
    """
    historic, recent = REPORT_TABLES
    model_dir = model_dir or new_run_folder(spark, "arrest_forest")
    if not exists(spark, f"{model_dir}/{saved.FOREST}/metadata/_SUCCESS"):
        saved.fit(reports.valid_enriched(read_reports(spark, data_dir, (historic,))), model_dir)
    out, checkpoint = _folders(spark, "score_stream", out, checkpoint)
    query = S.score_stream(spark, table_path(data_dir, recent), model_dir, out, checkpoint)
    query.awaitTermination()
    return spark.read.schema("ID string, probability double, prediction double").parquet(out)
