"""Enriching and screening report rows.

``enrich`` adds the parsed date parts and the district-month key; ``valid`` keeps
rows whose location can be mapped; ``rejected`` is its complement with the
first failing reason, for a quarantine table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions import (
    date_parts,
    district_month_key,
    rejection_reason,
    to_double,
    valid_location,
)
from blotter.sources.tables import REPORT_COLUMNS, union_by_name


def enrich(reports: DataFrame) -> DataFrame:
    """Replace ``Year`` by the year parsed from ``Date``; add ``Month``, ``Day`` and
    ``DistrictMonth``. All other raw columns keep their text and position."""
    month, day, year = date_parts("Date")
    columns = [year.alias("Year") if c == "Year" else F.col(c) for c in reports.columns]
    out = reports.select(*columns, month.alias("Month"), day.alias("Day"))
    return out.withColumn("DistrictMonth", district_month_key("District", "Month", "Year"))


def valid(reports: DataFrame, min_latitude: float = 40.0) -> DataFrame:
    """Rows with a usable location (see ``valid_location``)."""
    return reports.filter(valid_location(min_latitude=min_latitude))


def with_coordinates(df: DataFrame) -> DataFrame:
    """Add ``lat`` and ``lon``: the coordinate texts read as numbers (null if unreadable)."""
    return df.withColumns({"lat": to_double("Latitude"), "lon": to_double("Longitude")})


def valid_enriched(reports: DataFrame, min_latitude: float = 40.0) -> DataFrame:
    """Valid rows of the enriched table, with numeric ``lat`` and ``lon``."""
    return with_coordinates(enrich(valid(reports, min_latitude)))


def rejected(reports: DataFrame, min_latitude: float = 40.0) -> DataFrame:
    """Rows failing the location check, with the first failing ``reason``."""
    reason = rejection_reason(min_latitude=min_latitude)
    return reports.withColumn("reason", reason).filter(F.col("reason").isNotNull())


#: When and where an incident happened and its offence: what jobs on patterns use of a record.
RECORD_FACTS = ("Date", "District", "Ward", "CommunityArea", "FBICode", "XCoordinate", "YCoordinate", "Latitude", "Longitude")


def latest_records(extracts: list[DataFrame]) -> DataFrame:
    """One row per ``ID`` of overlapping extracts, later tables of the list counting as newer.

    The row is that of the greatest ``source_file``, taken whole: its nulls stay. Rows of a
    table with the same ``ID`` and ``source_file`` are copies. Added are ``first_file``, the
    number of ``files`` and that of ``report_rows``. The rows of a record are reduced before
    the shuffle, so often exported records cost no more. Facts and descriptions are taken
    separately, so jobs that use only the facts neither read nor shuffle the rest.
    """
    numbered = [df.withColumn("__age", F.lit(i)) for i, df in enumerate(extracts)]
    rows = union_by_name(numbered, (*REPORT_COLUMNS, "__age"))
    descriptions = [c for c in REPORT_COLUMNS if c not in ("ID", "source_file", *RECORD_FACTS)]
    newest = lambda columns: F.max_by(F.struct(*columns), F.struct("source_file", "__age"))
    records = rows.groupBy("ID").agg(
        newest(RECORD_FACTS).alias("facts"),
        newest(descriptions).alias("descriptions"),
        F.collect_set("source_file").alias("files"),
        F.count("*").alias("report_rows"),
    )
    named = records.select("ID", "facts.*", "descriptions.*", F.array_max("files").alias("source_file"), "files", "report_rows")
    first_file, files = F.array_min("files").alias("first_file"), F.size("files").cast("long").alias("files")
    return named.select(*REPORT_COLUMNS, first_file, files, "report_rows")
