"""Tables behind the maps and trend charts.

Each chart is one projection or one aggregation over the valid rows. Point
tables stay distributed (they are written or streamed to a renderer, never
collected); ``density_grid`` replaces point dumps with per-cell counts when the
point count is too large to draw.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions import grid_cell, offence_series, to_double
from blotter.operators.counts import yearly_counts
from blotter.operators.links import components
from blotter.operators.ordering import with_global_position
from blotter.session import cut_lineage


def offence_points(valid: DataFrame, code: str = "16") -> DataFrame:
    """Map points (ID, lon, lat) of one offence code."""
    return valid.filter(F.col("FBICode") == code).select(
        "ID", to_double("Longitude").alias("lon"), to_double("Latitude").alias("lat")
    )


def multi_offence_points(valid: DataFrame, codes: tuple[str, ...] = ("01A", "03", "16")) -> DataFrame:
    """One map layer of several offences with a series value per offence."""
    return valid.filter(F.col("FBICode").isin(list(codes))).select(
        "ID",
        to_double("Latitude").alias("lat"),
        to_double("Longitude").alias("lon"),
        offence_series("FBICode").alias("series"),
    )


def district_points(valid: DataFrame, code: str = "03") -> DataFrame:
    """Points of one offence with their numeric police district, in one projection."""
    return valid.filter(F.col("FBICode") == code).select(
        "ID",
        to_double("Longitude").alias("lon"),
        to_double("Latitude").alias("lat"),
        to_double("District").alias("district"),
    )


def yearly_series(valid: DataFrame, code: str | None = None) -> DataFrame:
    """Yearly trend line: coded rows per parsed year in thousands, in year order.

    Years without rows are not filled in; the null year group is not plotted.
    """
    counts = yearly_counts(valid, code).filter(F.col("year").isNotNull())
    series = counts.select("year", (F.col("incidents") / F.lit(1000.0)).alias("thousands"))
    ranked = with_global_position(series, [F.col("year").asc()])
    return ranked.select(F.col("position").cast("int"), "year", "thousands")


def density_grid(valid: DataFrame, cells_per_degree: int = 100, by: tuple[str, ...] = ()) -> DataFrame:
    """Rows per offence code and map grid cell (cell = floor(coordinate x cells per degree)),
    counted apart for each value of the columns ``by``."""
    lat, lon = to_double("Latitude"), to_double("Longitude")
    return (
        valid.filter(lon.isNotNull() & F.col("FBICode").isNotNull())
        .groupBy(
            "FBICode",
            grid_cell(lat, cells_per_degree).alias("lat_cell"),
            grid_cell(lon, cells_per_degree).alias("lon_cell"),
            *by,
        )
        .agg(F.count(F.lit(1)).alias("incidents"))
    )


def hotspot_hit_rate(valid: DataFrame, one_in: int = 10) -> DataFrame:
    """How many incidents of a year fall into the offence's busiest cells of all years before.

    One cell in ``one_in``, rounded up, is predicted. Ranking runs over the map cells of one
    offence and year, whose number the city bounds.
    """
    cells = cut_lineage(density_grid(valid.where(F.col("Year").isNotNull()), by=("Year",)))
    targets = cells.select("FBICode", F.col("Year").alias("year_to")).distinct()
    before, within = F.col("Year") < F.col("year_to"), F.col("Year") == F.col("year_to")
    history = (
        cells.join(targets, "FBICode")
        .where(before | within)
        .groupBy("FBICode", "year_to", "lat_cell", "lon_cell")
        .agg(F.sum(F.when(before, F.col("incidents"))).alias("past"), F.sum(F.when(within, F.col("incidents"))).alias("now"))
    )
    each = Window.partitionBy("FBICode", "year_to")
    busiest = each.orderBy(F.col("past").desc_nulls_last(), "lat_cell", "lon_cell")
    ranked = history.withColumn("rank", F.row_number().over(busiest)).withColumn("past_cells", F.count("past").over(each))
    ranked = ranked.withColumn("predicted_cells", F.ceil(F.col("past_cells") / one_in))
    hits = F.coalesce(F.sum(F.when(F.col("rank") <= F.col("predicted_cells"), F.col("now"))), F.lit(0))
    return (
        ranked.where("past_cells > 0")
        .groupBy("FBICode", F.col("year_to").alias("year"), "past_cells", "predicted_cells")
        .agg(F.sum("now").alias("incidents"), hits.alias("hits"))
        .withColumn("hit_rate", F.col("hits") / F.col("incidents"))
    )


def hotspots(valid: DataFrame, times: float = 3.0) -> DataFrame:
    """Connected areas of the map where an offence is unusually frequent.

    A cell is hot if it holds at least ``times`` the offence's mean over the cells where it
    occurs. Hot cells that touch at a side or a corner are one hotspot, named by its smallest
    cell.
    """
    cells = cut_lineage(density_grid(valid))
    totals = cells.groupBy("FBICode").agg(F.sum("incidents").alias("total"), F.count("*").alias("occupied"))
    hot = cells.join(totals, "FBICode").where(F.col("incidents") * F.col("occupied") >= times * F.col("total"))
    hot = cut_lineage(hot.withColumn("cell", F.struct("FBICode", "lat_cell", "lon_cell")))
    # Half of the eight neighbours; the other half are the same pairs from the other side.
    around = [
        F.struct("FBICode", (F.col("lat_cell") + up).alias("lat_cell"), (F.col("lon_cell") + right).alias("lon_cell"))
        for up, right in ((0, 1), (1, -1), (1, 0), (1, 1))
    ]
    pairs = hot.select(F.col("cell").alias("a"), F.explode(F.array(*around)).alias("b"))
    found = components(pairs.join(hot.select(F.col("cell").alias("b")), "b"))
    return (
        hot.join(found, F.col("cell") == F.col("node"), "left")
        .groupBy(F.coalesce("component", "cell").alias("first"), "total")
        .agg(F.count("*").alias("cells"), F.sum("incidents").alias("incidents"))
        .select("first.*", "cells", "incidents", (F.col("incidents") / F.col("total")).alias("share"))
    )
