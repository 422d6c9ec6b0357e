"""Counting and ranking incidents.

All counts are single ``groupBy`` aggregations: Spark combines partial counts on
the map side before the shuffle, so a hot key (one block or district holding a
large share of rows) costs one partial row per task, not a skewed partition.
Names are joined after aggregation, never before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions import arrest_outcome
from blotter.operators.dimensions import with_offence_names
from blotter.operators.ordering import top_rows, with_global_position

# Order of count tables: busiest first, ties by key ascending with null last.
def _count_order(key: str, count: str = "incidents") -> list[Column]:
    return [F.col(count).desc(), F.col(key).asc_nulls_last()]


def row_counts(reports: DataFrame, is_valid: Column) -> DataFrame:
    """One row: all rows and rows passing ``is_valid``, in one scan."""
    return reports.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(is_valid).alias("valid_rows"),
    )


def arrest_counts(valid: DataFrame) -> DataFrame:
    """One row: rows whose Arrest is exactly ``True`` and exactly ``False``."""
    return valid.agg(
        F.count_if(F.col("Arrest") == "True").alias("arrested"),
        F.count_if(F.col("Arrest") == "False").alias("not_arrested"),
    )


def yearly_counts(valid: DataFrame, code: str | None = None) -> DataFrame:
    """Per parsed year (null a group): rows with a non-null offence code."""
    rows = valid if code is None else valid.filter(F.col("FBICode") == code)
    return rows.groupBy(F.col("Year").alias("year")).agg(F.count("FBICode").alias("incidents"))


def yearly_counts_each(valid: DataFrame, offence_codes: DataFrame) -> DataFrame:
    """Per known offence code and parsed year: rows, with the offence name."""
    counts = valid.groupBy("FBICode", "Year").agg(F.count(F.lit(1)).alias("incidents"))
    codes = offence_codes.select(F.col("code").alias("FBICode"), "name")
    return counts.join(codes, "FBICode").select(
        F.col("FBICode").alias("code"), "name", F.col("Year").alias("year"), "incidents"
    )


def offence_counts(valid: DataFrame) -> DataFrame:
    """Per exact code text (null a group): rows whose parsed year is non-null."""
    return valid.groupBy("FBICode").agg(F.count("Year").alias("incidents"))


def offence_arrest_counts(valid: DataFrame) -> DataFrame:
    """Per arrest outcome and code: rows whose parsed year is non-null."""
    return (
        valid.withColumn("outcome", arrest_outcome())
        .filter(F.col("outcome").isNotNull())
        .groupBy("outcome", "FBICode")
        .agg(F.count("Year").alias("incidents"))
    )


def ranked_by_outcome(counts: DataFrame) -> DataFrame:
    """``offence_arrest_counts`` with each offence's ``position`` within its outcome."""
    order = Window.partitionBy("outcome").orderBy(F.desc("incidents"), F.col("FBICode").asc_nulls_last())
    return counts.withColumn("position", F.row_number().over(order))


def arrest_rates(valid: DataFrame) -> DataFrame:
    """Per code: arrests, non-arrests and the arrest rate among rows with a clear outcome."""
    counts = (
        valid.filter(F.col("Arrest").isin("True", "False"))
        .groupBy("FBICode")
        .agg(
            F.count_if(F.col("Arrest") == "True").alias("arrests"),
            F.count_if(F.col("Arrest") == "False").alias("no_arrests"),
        )
    )
    rate = F.col("arrests") / (F.col("arrests") + F.col("no_arrests"))
    return counts.withColumn("rate", rate.cast("double"))


def district_month_counts(valid: DataFrame) -> DataFrame:
    """Per district-month-year key: rows with a parsed year, ranked busiest first."""
    counts = valid.groupBy(F.col("DistrictMonth").alias("district_month")).agg(
        F.count("Year").alias("incidents")
    )
    ranked = with_global_position(counts, _count_order("district_month"))
    return ranked.select("district_month", "incidents", F.col("position").cast("int"))


def distinct_count(valid: DataFrame, column: str, alias: str) -> DataFrame:
    """Number of distinct exact texts of ``column``, null counting as one value."""
    return valid.agg(
        (F.count_distinct(column) + F.max(F.col(column).isNull().cast("int"))).cast("bigint").alias(alias)
    ).na.fill(0, [alias])


def distinct_estimate(valid: DataFrame, column: str, alias: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the distinct non-null texts of ``column``.

    ``rsd`` is the relative standard deviation of the sketch; 0.01 keeps the error
    well inside 5% while each task holds a fixed-size sketch, whatever the data size.
    """
    return valid.agg(F.approx_count_distinct(column, rsd).cast("bigint").alias(alias))


def distinct_values(valid: DataFrame, column: str) -> DataFrame:
    """Each distinct exact text of ``column``, one row for null if present."""
    return valid.select(column).distinct()


def ranked_offences(valid: DataFrame, offence_codes: DataFrame | None = None) -> DataFrame:
    """All code groups ranked by count, ties by code with null last, optionally named."""
    counts = offence_counts(valid)
    ranked = with_global_position(counts, _count_order("FBICode"))
    if offence_codes is not None:
        ranked = with_offence_names(ranked, offence_codes)
        return ranked.select(F.col("position").cast("int"), "FBICode", "name", "incidents")
    return ranked.select(F.col("position").cast("int"), "FBICode", "incidents")


def top_offences(valid: DataFrame, k: int = 6) -> DataFrame:
    """The ``k`` code groups with the most rows, in rank order."""
    top = top_rows(offence_counts(valid), _count_order("FBICode"), k)
    return top.select(F.col("position").cast("int"), "FBICode", "incidents")


def arrest_bars(
    valid: DataFrame, offence_codes: DataFrame, codes: list[str]
) -> DataFrame:
    """Arrest and no-arrest counts for each listed code, zero-filled, with names.

    The frame of all (outcome, code) pairs is built from the parameter list, so
    every bar is present even when a code has no rows for an outcome.
    """
    spark: SparkSession = valid.sparkSession
    grid = spark.createDataFrame([(c,) for c in codes], "code string").select(
        F.explode(F.array(F.lit("arrest"), F.lit("no_arrest"))).alias("outcome"), "code"
    )
    counts = (
        offence_arrest_counts(valid.filter(F.col("FBICode").isin(codes)))
        .withColumnRenamed("FBICode", "code")
    )
    bars = grid.join(counts, ["outcome", "code"], "left")
    bars = with_offence_names(bars, offence_codes, code_col="code")
    return bars.select("outcome", "code", "name", F.coalesce("incidents", F.lit(0)).alias("incidents"))
