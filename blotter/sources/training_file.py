"""The numeric training file: headerless comma-separated text, written at most once.

A run writes into a target folder:

- ``numbers/``: the nine numbers per kept line as headerless CSV text, in order;
- ``rows/``: the same rows with their ``file_name`` and ``line_no`` keys (Parquet),
  so a rerun can be checked row for row;
- ``ingest_report/``: kept lines per extract file and the running total;
- ``_COMPLETE``: an empty marker created last, after both writes committed.

A folder holding the marker is a finished run and is left untouched. A folder
without it is a stopped run: the job refuses to write into it rather than add a
second, partial copy of the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.operators.training_rows import LABEL_INDEX, NUM_CLASSES, NUMBER_COLUMNS, ingest_counts, onehot

MARKER = "_COMPLETE"
NUMBERS_SCHEMA = T.StructType([T.StructField(c, T.DoubleType()) for c in NUMBER_COLUMNS])


class IncompleteOutputError(RuntimeError):
    """The target folder exists but holds no completion marker (a stopped run)."""


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def output_state(spark: SparkSession, target: str) -> str:
    """``complete``, ``incomplete`` or ``absent`` for a training-file folder."""
    fs, path, jvm = _fs(spark, target)
    if not fs.exists(path):
        return "absent"
    return "complete" if fs.exists(jvm.org.apache.hadoop.fs.Path(path, MARKER)) else "incomplete"


def is_written(spark: SparkSession, target: str) -> bool:
    """Whether a finished run is there; raises for a stopped one. Runs no Spark job."""
    state = output_state(spark, target)
    if state == "incomplete":
        raise IncompleteOutputError(f"{target} exists without {MARKER}; remove or inspect the stopped run")
    return state == "complete"


def write_training_file(
    spark: SparkSession, rows: DataFrame, target: str, lines: DataFrame | None = None
) -> str:
    """Write the training file once; returns ``written`` or ``skipped``.

    With the raw ``lines`` given, an ingest report (kept lines per file in name
    order and the running total) is written to ``ingest_report/`` as well.
    Raises ``IncompleteOutputError`` when the folder exists without the marker.
    """
    if is_written(spark, target):
        return "skipped"
    # The keyed rows are written first; the text is then produced from them, so the
    # raw extracts are parsed once.
    rows.select("file_name", "line_no", *NUMBER_COLUMNS).write.parquet(f"{target}/rows")
    read_training_rows(spark, target).select(*NUMBER_COLUMNS).write.csv(f"{target}/numbers", header=False)
    if lines is not None:
        ingest_counts(lines, read_training_rows(spark, target)).write.parquet(f"{target}/ingest_report")
    fs, path, jvm = _fs(spark, target)
    fs.create(jvm.org.apache.hadoop.fs.Path(path, MARKER), False).close()
    return "written"


def read_training_rows(spark: SparkSession, target: str) -> DataFrame:
    """The keyed rows of a completed training-file folder."""
    return spark.read.parquet(f"{target}/rows")


def labelled_csv_scan(spark: SparkSession, path: str, classes: int = NUM_CLASSES) -> DataFrame:
    """Headerless numeric CSV text read back as labelled examples.

    The sixth number is the class label; the other eight, in order, are the
    features; ``onehot`` marks the label among ``classes`` classes.
    """
    numbers = spark.read.schema(NUMBERS_SCHEMA).csv(path, header=False)
    label = F.col(NUMBER_COLUMNS[LABEL_INDEX])
    features = [F.col(c) for i, c in enumerate(NUMBER_COLUMNS) if i != LABEL_INDEX]
    return numbers.select(
        label.alias("label"), F.array(*features).alias("features"), onehot(label, classes).alias("onehot")
    )


def read_ingest_report(spark: SparkSession, target: str) -> DataFrame:
    """The ingest report of a completed training-file folder."""
    return spark.read.parquet(f"{target}/ingest_report")
