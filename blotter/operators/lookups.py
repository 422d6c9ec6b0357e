"""Dictionary lookups: offence names to codes, place descriptions to vocabulary ids,
offence codes to class ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions import strip_quotes


class UnknownOffenceError(ValueError):
    """Raised when a requested offence name is not in the offence dictionary."""


def _name_key(c):
    return F.lower(F.trim(c))


def offence_codes_for_names(offence_codes: DataFrame, names: list[str]) -> DataFrame:
    """Codes of the listed offence names, matched ignoring case and outer blanks.

    Fails with ``UnknownOffenceError`` naming every listed name without a match;
    only the short parameter list is inspected on the driver.
    """
    spark = offence_codes.sparkSession
    wanted = spark.createDataFrame([(n,) for n in dict.fromkeys(names)], "name string")
    dictionary = offence_codes.select(_name_key(F.col("name")).alias("__key"), "code")
    matched = wanted.join(dictionary, _name_key(F.col("name")) == F.col("__key"), "left")
    unknown = [r["name"] for r in matched.filter(F.col("code").isNull()).select("name").collect()]
    if unknown:
        raise UnknownOffenceError(f"unknown offence names: {unknown}")
    return matched.select("name", "code")


def location_encoding(reports: DataFrame, location_vocab: DataFrame) -> DataFrame:
    """Per distinct place text: quote-stripped text, vocabulary id (exact match) and rows.

    Rows are counted first, so the vocabulary join touches one row per distinct text.
    """
    counts = reports.groupBy("LocationDescription").agg(F.count(F.lit(1)).alias("rows"))
    vocab = location_vocab.select(F.col("location").alias("stripped"), "location_id")
    stripped = counts.withColumn("stripped", strip_quotes("LocationDescription"))
    return stripped.join(vocab, "stripped", "left").select(
        "LocationDescription", "stripped", "location_id", "rows"
    )


def encode_location(df: DataFrame, location_vocab: DataFrame, column: str = "LocationDescription") -> DataFrame:
    """Inner-join the vocabulary id of the quote-stripped place text; unknown places drop."""
    vocab = location_vocab.select(F.col("location").alias("__place"), "location_id")
    return df.join(vocab, strip_quotes(column) == F.col("__place"), "inner").drop("__place")


def encode_class(df: DataFrame, offence_classes: DataFrame, column: str = "FBICode") -> DataFrame:
    """Inner-join the class id of the exact offence code; other codes drop."""
    classes = offence_classes.select(F.col("FBICode").alias("__code"), "class_id")
    return df.join(classes, F.col(column) == F.col("__code"), "inner").drop("__code")
