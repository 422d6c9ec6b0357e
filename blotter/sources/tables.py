"""Reading the incident tables.

Report extracts arrive as several tables whose columns are in different orders
and whose column sets differ (the recent extract adds ``ReportedVia``). They are
always combined by column name, never by position.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Report tables of the historic and the recent period extracts.
REPORT_TABLES = ("reports_hist", "reports_recent")

# Raw report columns in the order the enriched table presents them.
REPORT_COLUMNS = (
    "ID", "CaseNumber", "Date", "Block", "IUCR", "PrimaryType", "Description",
    "LocationDescription", "Arrest", "Domestic", "Beat", "District", "Ward",
    "CommunityArea", "FBICode", "XCoordinate", "YCoordinate", "Year", "UpdatedOn",
    "Latitude", "Longitude", "Location", "ReportedVia", "source_file",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def union_by_name(frames: list[DataFrame], columns: tuple[str, ...] | None = None) -> DataFrame:
    """UNION ALL of frames matched by column name; a column missing from a frame is null.

    With ``columns`` the result is projected to that order, adding any missing
    column as null text, so every caller sees one stable schema.
    """
    combined = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    if columns is None:
        return combined
    present = set(combined.columns)
    return combined.select(
        *[F.col(c) if c in present else F.lit(None).cast("string").alias(c) for c in columns]
    )


def read_reports(spark: SparkSession, data_dir: str, tables: tuple[str, ...] = REPORT_TABLES) -> DataFrame:
    """All report rows of the period extracts, aligned by column name, repeats kept."""
    return union_by_name([read_table(spark, data_dir, t) for t in tables], REPORT_COLUMNS)


def read_enriched(spark: SparkSession, path: str, years: list[int] | None = None) -> DataFrame:
    """An enriched report table written partitioned by year, optionally only some years.

    The year filter is a partition filter: folders of other years are never listed
    or read.
    """
    df = spark.read.parquet(path)
    return df if years is None else df.filter(F.col("Year").isin(years))
