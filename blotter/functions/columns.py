"""Column expressions for incident reports.

Every function here returns a ``pyspark.sql.Column`` built from native Spark
expressions, so callers stay inside whole-stage code generation and Catalyst can
push the null checks of ``valid_location`` into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Seed text prefixed to the row key before hashing for reproducible splits.
DEFAULT_SPLIT_SEED = 6
# Latitudes at or below this bound are outside the mapped area.
DEFAULT_MIN_LATITUDE = 40.0
# Series value per offence code on the combined map layer; other codes get 1.0.
SERIES_BY_CODE = {"16": 16.0, "03": 3.0}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_parts(date: Column | str) -> tuple[Column, Column, Column]:
    """Month, day and year from characters 1-2, 4-5 and 7-10 of an ``MM/DD/YYYY`` text.

    No calendar check is made (month 13 passes). All three parts are null unless all
    three slices are digits only, so unpadded (``3/7/2005``), ISO and null dates give
    no parts rather than a failure.
    """
    date = _col(date)
    month, day, year = F.substring(date, 1, 2), F.substring(date, 4, 2), F.substring(date, 7, 4)
    # One pattern for all three: each part, and each null check on it, matches it again.
    complete = date.rlike(r"(?s)\A[0-9]{2}.[0-9]{2}.[0-9]{4}")
    return tuple(F.when(complete, part.cast("int")) for part in (month, day, year))


def calendar_day(date: Column | str) -> Column:
    """The date that ``date_parts`` form; null if they are none or no day of the calendar."""
    month, day, year = date_parts(date)
    return F.format_string("%04d-%02d-%02d", year, month, day).try_cast("date")


def hour_of_day(date: Column | str) -> Column:
    """Hour 0 to 23 of an ``MM/DD/YYYY hh:mm:ss AM`` text; null for any other hour or half."""
    hour, half = F.substring(_col(date), 12, 2), F.substring(_col(date), -2, 2)
    readable = hour.rlike("^(0[1-9]|1[0-2])$") & half.isin("AM", "PM")
    return F.when(readable, hour.try_cast("int") % 12 + F.when(half == "PM", 12).otherwise(0))


def null_text(c: Column | str) -> Column:
    """Text of a value, with null written as the word ``null``."""
    return F.coalesce(_col(c).cast("string"), F.lit("null"))


def district_month_key(district: Column | str, month: Column | str, year: Column | str) -> Column:
    """District, month and year joined by single spaces, unpadded; null parts read ``null``."""
    return F.concat_ws(" ", null_text(district), null_text(month), null_text(year))


#: A decimal number and nothing else, as a regular expression.
DECIMAL = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def to_double(c: Column | str) -> Column:
    """Text read as a plain decimal number; null for any other text.

    Blanks around the number, type suffixes, hexadecimal digits, ``NaN`` and infinities
    are no plain decimals.
    """
    number = _col(c).try_cast("double")
    return F.when(_col(c).cast("string").rlike(DECIMAL) & (F.abs(number) < float("inf")), number)


def is_finite(x: Column) -> Column:
    """True for a non-null number that is neither NaN nor infinite."""
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))


def valid_location(
    latitude: Column | str = "Latitude",
    longitude: Column | str = "Longitude",
    district: Column | str = "District",
    min_latitude: float = DEFAULT_MIN_LATITUDE,
) -> Column:
    """The usable-location rule: latitude, longitude and district present, latitude a
    finite number above ``min_latitude``. Unreadable latitude text fails the rule."""
    # A number that ``to_double`` reads is finite.
    above = F.coalesce(to_double(latitude) > F.lit(min_latitude), F.lit(False))
    return _col(latitude).isNotNull() & _col(longitude).isNotNull() & _col(district).isNotNull() & above


def rejection_reason(
    latitude: Column | str = "Latitude",
    longitude: Column | str = "Longitude",
    district: Column | str = "District",
    min_latitude: float = DEFAULT_MIN_LATITUDE,
) -> Column:
    """The first reason a row fails ``valid_location``, or null for a valid row."""
    lat = to_double(latitude)
    return (
        F.when(_col(latitude).isNull(), "no_latitude")
        .when(_col(longitude).isNull(), "no_longitude")
        .when(_col(district).isNull(), "no_district")
        .when(~is_finite(lat), "bad_latitude")
        .when(lat <= F.lit(min_latitude), "low_latitude")
    )


def arrest_outcome(arrest: Column | str = "Arrest") -> Column:
    """``arrest`` for exactly ``True``, ``no_arrest`` for exactly ``False``, else null."""
    arrest = _col(arrest)
    return F.when(arrest == "True", "arrest").when(arrest == "False", "no_arrest")


def arrest_label(arrest: Column | str = "Arrest") -> Column:
    """1.0 for exactly ``True``, 0.0 for exactly ``False``, else null."""
    arrest = _col(arrest)
    return F.when(arrest == "True", 1.0).when(arrest == "False", 0.0)


def strip_quotes(c: Column | str) -> Column:
    """Text with every double quote removed (inner ones too); null stays null."""
    return F.translate(_col(c), '"', "")


def offence_series(code: Column | str = "FBICode") -> Column:
    """Series value of an offence code on the combined map layer."""
    code = _col(code)
    expr = None
    for key, value in SERIES_BY_CODE.items():
        expr = F.when(code == key, value) if expr is None else expr.when(code == key, value)
    return expr.otherwise(1.0)


def md5_hex(*parts: Column | str, seed: int = DEFAULT_SPLIT_SEED) -> Column:
    """Lower-case hex MD5 of ``'<seed>:'`` followed by the parts joined with ``:``."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.concat_ws(":", *[_col(p).cast("string") for p in parts])))


def md5_bucket(key: Column | str, seed: int = DEFAULT_SPLIT_SEED, buckets: int = 100) -> Column:
    """Bucket 0..buckets-1 from the first eight hex digits of ``md5('<seed>:' || key)``.

    A pure function of the key, so the split does not depend on row order,
    partitioning or re-execution, and rows sharing a key share a bucket.
    """
    head = F.substring(md5_hex(key, seed=seed), 1, 8)
    return (F.conv(head, 16, 10).cast("bigint") % F.lit(buckets)).cast("int")


def grid_cell(x: Column, cells_per_degree: int = 100) -> Column:
    """Index of the map grid cell holding coordinate ``x`` (floor of x times cells per degree)."""
    return F.floor(x * F.lit(float(cells_per_degree))).cast("bigint")
