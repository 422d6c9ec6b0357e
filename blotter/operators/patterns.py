"""Patterns in when, where and in which circumstances incidents happen.

All functions first count rows that agree in what matters, so the work after that grows with
the number of places, days and values, not with the number of reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions import grid_cell
from blotter.session import cut_lineage

#: What may be combined when looking for circumstances in which arrests are likely.
CIRCUMSTANCES = ("FBICode", "LocationDescription", "CommunityArea", "Ward", "Hour")


def near_repeats(incidents: DataFrame, weeks: int = 4, cells_per_degree: int = 1000) -> DataFrame:
    """Pairs of nearby incidents per offence and week between them, against chance.

    ``incidents`` has ``FBICode``, ``day``, ``lat`` and ``lon``. A pair is near if its map
    cells are equal or touch. ``expected`` is the number of near pairs there would be if
    places and dates had nothing to do with each other. Every cell is sent to itself and to
    half of its neighbours, so any two cells that touch meet once, and looks ahead in time
    there. No two incidents are ever joined.
    """
    cell = [grid_cell(F.col(c), cells_per_degree).alias(c) for c in ("lat", "lon")]
    placed = incidents.select("FBICode", F.unix_date("day").alias("day"), *cell)
    counts = cut_lineage(placed.groupBy("FBICode", "lat", "lon", "day").agg(F.count("*").alias("n")))

    def pairs(rows: DataFrame, *place: str) -> DataFrame:
        """Pairs of a place's own incidents with each other and with its guests: all, and those of each week.

        ``own`` is ``n`` for a place's own rows and 0 for guests, which are no pairs with each other here.
        """
        here = Window.partitionBy(*place)
        is_own = F.col("own") > 0
        met = lambda window: F.coalesce(F.when(is_own, F.sum("n").over(window)).otherwise(F.sum("own").over(window)), F.lit(0))
        ahead = lambda first, last: met(here.orderBy("day").rangeBetween(first, last))
        later = [ahead(max(1, 7 * w), 7 * w + 6).alias(f"later_{w}") for w in range(weeks)]
        seen = rows.select("n", "FBICode", is_own.cast("int").alias("itself"), met(here).alias("all"), ahead(0, 0).alias("same"), *later)
        # Pairs of one day, and those of any gap, are seen from both sides; no incident pairs with itself.
        twice = lambda column: F.expr(f"sum(n * (`{column}` - itself)) div 2")
        by_week = [F.sum(F.col("n") * F.col(f"later_{w}")) + (twice("same") if w == 0 else 0) for w in range(weeks)]
        return seen.groupBy("FBICode").agg(twice("all").alias("any"), F.array(*by_week).alias("by_week"))

    steps = F.array(*[F.struct(F.lit(i).alias("lat"), F.lit(j).alias("lon")) for i, j in ((0, 0), (0, 1), (1, -1), (1, 0), (1, 1))])
    stays = (F.col("step.lat") == 0) & (F.col("step.lon") == 0)
    around = counts.withColumn("step", F.explode(steps)).select(
        "FBICode", "day", "n", *[(F.col(c) + F.col(f"step.{c}")).alias(c) for c in ("lat", "lon")],
        F.when(stays, F.col("n")).otherwise(0).alias("own"),
    )
    near = pairs(around, "FBICode", "lat", "lon")
    days = counts.groupBy("FBICode", "day").agg(F.sum("n").alias("n")).withColumn("own", F.col("n"))
    every = pairs(days, "FBICode").select("FBICode", F.col("any").alias("total"), F.col("by_week").alias("all_by_week"))
    rows = near.join(every, "FBICode").where("total > 0").select(
        "*", F.posexplode(F.arrays_zip("by_week", "all_by_week")).alias("week", "w")
    )
    expected = F.col("any").cast("double") * F.col("w.all_by_week") / F.col("total")
    return rows.select(
        "FBICode", (F.col("week") + 1).cast("int").alias("week"), F.col("w.by_week").alias("pairs"), expected.alias("expected")
    ).withColumn("ratio", F.when(F.col("expected") > 0, F.col("pairs") / F.col("expected")))


def turning_points(incidents: DataFrame, months: int = 12) -> DataFrame:
    """The month in which each offence's level changed most in each district.

    ``incidents`` has ``District``, ``FBICode`` and ``day``. The ``months`` before each month
    are compared with as many from it on, where the data cover both: the squared difference
    over the sum, which chance alone keeps near 1. The earliest of equal months is taken.
    """
    month = (F.year("day") * 12 + F.month("day") - 1).alias("m")
    counts = cut_lineage(incidents.groupBy("District", "FBICode", month).agg(F.count("*").alias("n")))
    # A month's incidents count before each of the next months, and after itself and those behind it.
    told = counts.withColumn("step", F.explode(F.sequence(F.lit(1 - months), F.lit(months)))).withColumn("m", F.col("m") + F.col("step"))
    covered = F.col("m").between(
        counts.agg(F.min("m") + months).scalar(), counts.agg(F.max("m") - months + 1).scalar()
    )
    side = lambda on: F.coalesce(F.sum(F.when(on, F.col("n"))), F.lit(0))
    compared = told.where(covered).groupBy("District", "FBICode", "m").agg(
        side(F.col("step") > 0).alias("before"), side(F.col("step") <= 0).alias("after")
    )
    change = F.col("after") - F.col("before")
    score = (change * change) / (F.col("after") + F.col("before"))
    best = compared.groupBy("District", "FBICode").agg(F.max(F.struct(score.alias("score"), -F.col("m"), "before", "after")).alias("b"))
    first_day = F.make_date(F.expr("-b.col2 div 12").cast("int"), F.expr("-b.col2 % 12 + 1").cast("int"), F.lit(1))
    return best.select("District", "FBICode", first_day.alias("month"), "b.before", "b.after", "b.score")


def arrest_circumstances(labelled: DataFrame, least: int = 200, columns: tuple[str, ...] = CIRCUMSTANCES) -> DataFrame:
    """Combinations of circumstances that hold 1 in ``least`` rows or more, with their arrest rates.

    ``labelled`` has ``columns`` and ``label`` (1.0 for an arrest, else 0.0). A null is no
    circumstance. ``part_rate`` is the greatest rate left when one circumstance is taken away.
    Values that are too rare alone are set aside first: at most ``least`` of a column remain,
    and at most ``least`` combinations of the same columns can be found.
    """
    counts = cut_lineage(labelled.groupBy(*columns).agg(F.count("*").alias("incidents"), F.sum("label").cast("long").alias("arrests")))
    total, arrests = counts.agg(F.coalesce(F.sum("incidents"), F.lit(0)), F.sum("arrests")).first()
    enough = F.col("incidents") * least >= total
    alone = F.explode(F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).cast("string").alias("value")) for c in columns]))
    common = counts.select(alone.alias("c"), "incidents").groupBy("c").agg(F.sum("incidents").alias("incidents")).where(enough)
    values: dict[str, list[str]] = {c: [] for c in columns}
    for row in common.where("c.value IS NOT NULL").select("c.*").collect():
        values[row["name"]].append(row["value"])
    kept = [F.when(F.col(c).cast("string").isin(values[c]), F.col(c)).alias(c) for c in columns]
    sums = [F.sum(c).alias(c) for c in ("incidents", "arrests")]
    real = F.lit(True)
    for c in columns:
        real &= (F.grouping(c) == 1) | F.col(c).isNotNull()
    cube = counts.select(*kept, "incidents", "arrests").groupBy(*columns).agg(*sums).cube(*columns)
    found = cube.agg(*sums, real.alias("real")).where(F.col("real") & enough & F.coalesce(*[F.col(c).cast("string") for c in columns]).isNotNull())

    # Null fields are left out, so taking a circumstance away gives the key of what remains.
    key = lambda names: F.to_json(F.struct(*names), {"ignoreNullFields": "true"})
    found = cut_lineage(found.select(*columns, "incidents", "arrests", (F.col("arrests") / F.col("incidents")).alias("rate"), key(columns).alias("key")))
    fewer = F.array(*[F.when(F.col(c).isNotNull(), key([x for x in columns if x != c])) for c in columns])
    parts = found.select("key", F.explode(F.array_compact(fewer)).alias("part"))
    rates = found.select(F.col("key").alias("part"), F.col("rate").alias("part_rate"))
    everywhere = F.lit(arrests / total if total else None).cast("double")
    best = parts.join(rates, "part", "left").groupBy("key").agg(F.max(F.coalesce("part_rate", everywhere)).alias("part_rate"))
    return found.join(best, "key").select(*columns, "incidents", "arrests", "rate", "part_rate")
