"""What is missing or unusable in the reports, and filling in areas from nearby incidents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions import calendar_day, strip_quotes, to_double
from blotter.session import cut_lineage

#: Area columns that can be restored, and the names of the columns that say from where.
AREAS = {"District": "district_from", "Ward": "ward_from", "CommunityArea": "community_area_from"}
AUDITED_NUMBERS = ("Beat", "District", "Ward", "CommunityArea", "XCoordinate", "YCoordinate", "Year", "Latitude", "Longitude")


def is_missing(text: Column | str) -> Column:
    """Null or empty text."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")) == ""


def extract_audit(reports: DataFrame, offence_codes: DataFrame, location_vocab: DataFrame) -> DataFrame:
    """Per extract file and audited column: missing and unusable values, and the commonest of the latter.

    Only rows with a problem are unfolded into one row for each, so sound values cost no
    shuffle; one more row stands for the report itself.
    """
    codes = offence_codes.select(F.col("code").alias("FBICode")).distinct().withColumn("known_code", F.lit(True))
    places = location_vocab.select(F.col("location").alias("place")).distinct().withColumn("known_place", F.lit(True))
    rows = reports.withColumn("place", strip_quotes("LocationDescription")).join(codes, "FBICode", "left").join(places, "place", "left")
    usable = {
        "Date": calendar_day("Date").isNotNull(),
        "FBICode": F.col("known_code"),
        "LocationDescription": F.col("known_place"),
        "Arrest": F.col("Arrest").isin("True", "False"),
        "Domestic": F.col("Domestic").isin("True", "False"),
        **{c: to_double(c) > 40 if c == "Latitude" else to_double(c).isNotNull() for c in AUDITED_NUMBERS},
    }
    entry = lambda name, value: F.struct(F.lit(name).alias("column_name"), value.alias("value"))
    problems = [
        F.when(is_missing(c), entry(c, F.lit(None).cast("string"))).when(~F.coalesce(fine, F.lit(False)), entry(c, F.col(c)))
        for c, fine in usable.items()
    ]
    whole = entry(None, F.lit(None).cast("string"))
    found = rows.select("source_file", F.explode(F.array_compact(F.array(whole, *problems))).alias("p"))
    counts = cut_lineage(found.groupBy("source_file", "p.column_name", "p.value").agg(F.count("*").alias("n")))
    files = counts.where("column_name IS NULL").select("source_file", F.col("n").alias("report_rows"))
    every = files.withColumn("column_name", F.explode(F.array(*map(F.lit, usable))))
    bad = F.col("value").isNotNull()
    sums = counts.groupBy("source_file", "column_name").agg(
        F.sum(F.when(~bad, F.col("n"))).alias("missing"), F.sum(F.when(bad, F.col("n"))).alias("unusable"),
        F.min(F.when(bad, F.struct(-F.col("n"), "value")))["value"].alias("commonest"),
    )
    count = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return every.join(sums, ["source_file", "column_name"], "left").select(
        "source_file", "column_name", "report_rows", count("missing"), count("unusable"), "commonest"
    )


def restore_areas(incidents: DataFrame, limit: float = 1320.0) -> DataFrame:
    """Missing districts, wards and community areas copied from the nearest incident that has them.

    ``incidents`` has one row per ``ID``. Distances are in feet, at most ``limit``; of equally
    near incidents the one with the smallest ID is taken. Incidents in one place are one
    there. What no incident of the place itself has is first looked for close by, then in ever
    larger cells: where many places lie together, a near one is found before the many are compared.
    """
    number = lambda c: F.when(to_double(c) > 0, to_double(c))
    rows = cut_lineage(incidents.select("ID", *AREAS, number("XCoordinate").alias("x"), number("YCoordinate").alias("y")))
    # One row per place, with the first incident that has each area.
    first = [F.min(F.when(~is_missing(c), F.struct("ID", F.col(c).alias("value")))).alias(c) for c in AREAS]
    gaps = [F.max(is_missing(c)).alias(f"no_{c}") for c in AREAS]
    places = cut_lineage(rows.where("x IS NOT NULL AND y IS NOT NULL").groupBy("x", "y").agg(*first, *gaps))
    wanted = F.array(*[F.when(F.col(f"no_{c}"), F.struct(F.lit(c).alias("area"), F.col(c).alias("from"))) for c in AREAS])
    asking = places.select("x", "y", F.inline(F.array_compact(wanted)))
    found = asking.where("from IS NOT NULL").select("area", "x", "y", "from")
    left = asking.where("from IS NULL").select("area", "x", "y")
    known = places.select(F.col("x").alias("x2"), F.col("y").alias("y2"), *AREAS).where(F.coalesce(*AREAS).isNotNull())
    for size in (limit / 64, limit / 8, limit):
        cell = lambda c, size=size: F.floor(F.col(c) / size)
        around = lambda c: F.explode(F.sequence(cell(c) - 1, cell(c) + 1)).alias(f"{c}_cell")
        asked = left.select("*", around("x")).select("*", around("y"))
        apart = (F.col("x") - F.col("x2")) ** 2 + (F.col("y") - F.col("y2")) ** 2
        near = (cell("x2") == F.col("x_cell")) & (cell("y2") == F.col("y_cell")) & (apart <= size * size)
        value = F.coalesce(*[F.when(F.col("area") == c, F.col(c)) for c in AREAS])
        pairs = known.join(asked, near).select("area", "x", "y", apart.alias("apart"), value.alias("from")).where("from IS NOT NULL")
        nearest = F.min_by("from", F.struct("apart", "from.ID")).alias("from")
        best = cut_lineage(pairs.groupBy("area", "x", "y").agg(nearest))
        found = found.unionByName(best)
        left = cut_lineage(left.join(best, ["area", "x", "y"], "left_anti"))
    by_place = found.groupBy("x", "y").agg(*[F.max(F.when(F.col("area") == c, F.col("from"))).alias(f"new_{c}") for c in AREAS])
    # Only rows with a place and a gap are looked up. Both sides grow with the input, so none is broadcast.
    gap = F.col("x").isNotNull() & F.col("y").isNotNull() & (is_missing("District") | is_missing("Ward") | is_missing("CommunityArea"))
    looked_up = rows.where(gap).join(by_place.hint("merge"), ["x", "y"], "left")
    filled = looked_up.unionByName(rows.where(~gap), allowMissingColumns=True)
    use = lambda c: is_missing(c) & F.col(f"new_{c}").isNotNull()
    restored = [F.when(use(c), F.col(f"new_{c}.value")).otherwise(F.col(c)).alias(c) for c in AREAS]
    return filled.select("ID", *restored, *[F.when(use(c), F.col(f"new_{c}.ID")).alias(name) for c, name in AREAS.items()])
