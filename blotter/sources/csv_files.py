"""Reading period extract CSV files directly.

Each extract (a file, or a folder of part files sharing one header layout) is
read with its own header, every column as text, and extracts are combined by
column name. A multi-path CSV read would bind every file to the first file's
column order; reading per extract and aligning by name avoids that.

Spark's CSV reader handles quoted commas, doubled quotes (``escape='"'``),
carriage returns and blank lines; empty and ``""`` fields read as null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.sources.tables import REPORT_COLUMNS, union_by_name

CSV_READ_OPTIONS = {"header": "true", "escape": '"', "inferSchema": "false", "mode": "PERMISSIVE"}


CORRUPT = "_corrupt_record"


def read_extract(
    spark: SparkSession, path: str, source_name: str | None = None, strict: bool = True
) -> DataFrame:
    """One extract read by its own header; ``source_file`` is ``source_name`` or, by
    default, the name of the file each row came from.

    With ``strict`` (the default) a line whose field count differs from the
    header's, and a header line repeated inside the file, are dropped instead of
    being padded, cut or read as data.
    """
    names = spark.read.options(**CSV_READ_OPTIONS).csv(path).columns
    if strict:
        schema = T.StructType([T.StructField(n, T.StringType()) for n in names] + [T.StructField(CORRUPT, T.StringType())])
        df = spark.read.options(**CSV_READ_OPTIONS, columnNameOfCorruptRecord=CORRUPT).schema(schema).csv(path)
        repeated_header = F.lit(True)
        for n in names:
            repeated_header = repeated_header & (F.col(n).eqNullSafe(F.lit(n)))
        df = df.filter(F.col(CORRUPT).isNull() & ~repeated_header).drop(CORRUPT)
    else:
        df = spark.read.options(**CSV_READ_OPTIONS).csv(path)
    source = F.lit(source_name) if source_name else F.col("_metadata.file_name")
    return df.withColumn("source_file", source)


def read_report_csvs(
    spark: SparkSession,
    paths: list[str],
    names: list[str] | None = None,
    columns: tuple[str, ...] = REPORT_COLUMNS,
) -> DataFrame:
    """All extracts as one report table, columns matched by name, repeats kept.

    ``names`` optionally gives each extract's source name (for folders of part files).
    """
    names = names or [None] * len(paths)
    return union_by_name([read_extract(spark, p, n) for p, n in zip(paths, names)], columns)


def write_report_csv(df: DataFrame, path: str) -> None:
    """Write rows as CSV text with a header, quoting fields as the reader expects."""
    df.write.options(header="true", escape='"').csv(path)
