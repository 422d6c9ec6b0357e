"""Structured Streaming versions of the report loading and counting jobs.

Sources are Parquet folders read as file streams (new files are new input).
Every query keeps a checkpoint folder: the file source log records which files
each micro-batch took, and the sinks are idempotent per batch, so a query
stopped at any point and restarted neither loses nor repeats a row.

- ``load_stream`` appends enriched rows to a Parquet table partitioned by year
  (the file sink commits each batch once, through its own log).
- ``district_month_stream`` keeps per-key counts as streaming state and, after
  every batch, writes a snapshot table of all counts. Rows reporting old
  incidents update their old key; no watermark drops them, and the state holds
  one row per district-month-year key, a number bounded by the calendar.
- ``ingest_stream`` parses each batch of raw extract lines and writes its kept
  training lines under the batch id.
- ``alert_stream`` keeps the records of each district and week, and raises and withdraws
  alerts for unusually busy weeks.
- ``score_stream`` scores new reports with a saved arrest forest.

Per-batch outputs go to a new folder per attempt (``batch=<id>/attempt=<uuid>``);
nothing is overwritten or deleted. A batch replayed after a restart writes a
second attempt with the same rows, and the readers below keep one attempt per
batch.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions import calendar_day
from blotter.models import saved
from blotter.operators import reports
from blotter.operators.alerts import alert_changes, week_of, weekly_alerts
from blotter.operators.training_rows import training_rows
from blotter.sources.tables import REPORT_COLUMNS, union_by_name

#: New files that one micro-batch takes from each table at most.
FILES_PER_BATCH = 1000
#: Files that one micro-batch of reports writes for a year at most.
FILES_PER_YEAR = 8


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def read_table_stream(spark: SparkSession, path: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """A Parquet table as a file stream, ``files_per_batch`` new files per micro-batch.

    A table stored as a single file is streamed from its folder with a file-name
    filter, since a file stream watches folders.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
    if _is_dir(spark, path):
        return reader.parquet(path)
    folder, name = path.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(folder)


def report_stream(spark: SparkSession, paths: list[str], files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Report rows of several extract tables as one stream, columns matched by name."""
    return union_by_name([read_table_stream(spark, p, files_per_batch) for p in paths], REPORT_COLUMNS)


def load_stream(
    spark: SparkSession, paths: list[str], out: str, checkpoint: str, files_per_batch: int = FILES_PER_BATCH
):
    """Start appending enriched report rows to ``out``, partitioned by year.

    Runs until the input present at start is consumed, then stops. Rows of a year are
    brought together before they are written, in a few parts so that no year is one task.
    """
    enriched = reports.enrich(report_stream(spark, paths, files_per_batch))
    return (
        enriched.repartition("Year", F.pmod(F.xxhash64("ID"), F.lit(FILES_PER_YEAR)))
        .writeStream.format("parquet")
        .partitionBy("Year")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(out)
    )


def district_month_stream(
    spark: SparkSession, paths: list[str], out: str, checkpoint: str, files_per_batch: int = FILES_PER_BATCH
):
    """Start keeping valid incidents per district-month-year key, snapshotted to ``out``."""
    valid = reports.enrich(reports.valid(report_stream(spark, paths, files_per_batch)))
    counts = valid.groupBy(F.col("DistrictMonth").alias("district_month")).agg(
        F.count("Year").alias("incidents")
    )

    def write_snapshot(batch: DataFrame, batch_id: int) -> None:
        batch.write.parquet(attempt_folder(out, batch_id))

    return (
        counts.writeStream.outputMode("complete")
        .foreachBatch(write_snapshot)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def ingest_stream(
    spark: SparkSession, lines_path: str, location_vocab: DataFrame, offence_classes: DataFrame,
    out: str, checkpoint: str, files_per_batch: int = FILES_PER_BATCH,
):
    """Start parsing raw extract lines as they arrive; per batch, write the kept
    training lines, the headers seen and the file names seen under the batch id."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.filter(F.col("line_no") == 1).write.parquet(attempt_folder(f"{out}/headers", batch_id))
        known = read_batches(spark, f"{out}/headers").dropDuplicates(["file_name", "line_no"])
        # Lines wait, from batch to batch, until their file's header has come.
        lines = batch.filter(F.col("line_no") != 1)
        if batch_id > 0:
            lines = lines.unionByName(read_batches(spark, f"{out}/waiting", only=batch_id - 1))
        lines.join(known, "file_name", "left_anti").write.parquet(attempt_folder(f"{out}/waiting", batch_id))
        if not known.isEmpty():
            ready = known.unionByName(lines.join(known, "file_name", "left_semi"))
            kept = training_rows(ready, location_vocab, offence_classes)
            kept.write.parquet(attempt_folder(f"{out}/kept", batch_id))
        batch.select("file_name").distinct().write.parquet(attempt_folder(f"{out}/files", batch_id))

    return (
        read_table_stream(spark, lines_path, files_per_batch)
        .writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def alert_stream(
    spark: SparkSession, paths: list[str], out: str, checkpoint: str, weeks_before: int = 8,
    files_per_batch: int = FILES_PER_BATCH,
):
    """Start watching every district for busy weeks as reports arrive, however late.

    Repeats of a record count once: its district, week and ID stay in the streaming state,
    one small row each. After every batch all weeks are written to ``weeks`` and what changed
    in the alerts to ``alerts``, so an alert that late rows undo is withdrawn there.
    """
    valid = reports.valid(report_stream(spark, paths, files_per_batch))
    dated = valid.select(F.col("District").alias("district"), week_of(calendar_day("Date")).alias("week"), "ID")
    records = dated.where("week IS NOT NULL").dropDuplicates(["district", "week", "ID"])
    weeks = records.groupBy("district", "week").agg(F.count("*").alias("incidents"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        weekly_alerts(batch, weeks_before).write.parquet(attempt_folder(f"{out}/weeks", batch_id))
        now = read_batches(spark, f"{out}/weeks", only=batch_id)
        earlier = read_batches(spark, f"{out}/weeks", only=batch_id - 1) if batch_id else None
        alert_changes(now, earlier).write.parquet(attempt_folder(f"{out}/alerts", batch_id))

    return (
        weeks.writeStream.outputMode("complete")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def score_stream(
    spark: SparkSession, path: str, model_dir: str, out: str, checkpoint: str, files_per_batch: int = FILES_PER_BATCH
):
    """Start appending the arrest probability of every new report to ``out``, by a saved forest."""
    rows = reports.enrich(union_by_name([read_table_stream(spark, path, files_per_batch)], REPORT_COLUMNS))
    return (
        saved.score(rows, model_dir).writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(out)
    )


def attempt_folder(out: str, batch_id: int) -> str:
    """A new folder for one attempt at writing one micro-batch's output."""
    # A letter first keeps the attempt id text when partition values are inferred.
    return f"{out}/batch={batch_id}/attempt=a{uuid.uuid4().hex}"


def finished_attempts(spark: SparkSession, out: str) -> dict[int, str]:
    """For each batch under ``out`` the folder of one attempt that was written to its end."""
    jvm = spark.sparkContext._jvm
    marks = jvm.org.apache.hadoop.fs.Path(f"{out}/batch=*/attempt=*/_SUCCESS")
    fs = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    folders = sorted(str(status.getPath().getParent()) for status in fs.globStatus(marks))
    return {int(folder.split("/batch=")[-1].split("/")[0]): folder for folder in reversed(folders)}


def read_batches(spark: SparkSession, out: str, only: int | None = None) -> DataFrame:
    """The outputs of all batches under ``out``, or of one, each from one finished attempt."""
    attempts = finished_attempts(spark, out)
    return spark.read.parquet(*(attempts.values() if only is None else [attempts[only]]))


def read_latest_snapshot(spark: SparkSession, out: str) -> DataFrame:
    """The snapshot written after the latest batch."""
    return read_batches(spark, out, only=max(finished_attempts(spark, out)))
