"""Forecasts of incident numbers from earlier incidents."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.session import cut_lineage


def district_days(valid: DataFrame, year: int, steady: float = 300.0) -> DataFrame:
    """``expected`` and ``actual`` incidents of each known district on each day of ``year``.

    A district's mean number a day is multiplied by the city's share of the month and of the
    latest year against its mean. Both shares count ``steady`` incidents at the mean rate
    beside the real ones, so that few incidents change little. Only rows dated before the
    year are used for ``expected``; rows without a calendar date are left out.
    """
    day = F.format_string("%04d-%02d-%02d", "Year", "Month", "Day").try_cast("date")
    dated = valid.select(F.col("District").alias("district"), day.alias("day")).where("day IS NOT NULL")
    daily = cut_lineage(dated.groupBy("district", "day").agg(F.count("*").alias("incidents")))
    start, end = F.lit(date(year, 1, 1)), F.lit(date(year, 12, 31))
    history = daily.where(F.col("day") < start)

    days = history.agg(F.min("day").alias("first")).select(F.explode(F.sequence("first", F.date_sub(start, 1))).alias("day"))
    city = days.join(history.groupBy("day").agg(F.sum("incidents").alias("n")), "day", "left")
    latest = F.col("day") >= F.add_months(start, -12)
    months = city.groupBy(F.month("day").alias("month")).agg(
        F.count("*").alias("days"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("n"),
        F.count(F.when(latest, 1)).alias("latest_days"),
        F.coalesce(F.sum(F.when(latest, F.col("n"))), F.lit(0)).alias("latest_n"),
    )
    every_month = history.sparkSession.range(1, 13).select(F.col("id").cast("int").alias("month"))
    # Twelve rows, so that windows over all of them are small.
    total = lambda column: F.sum(column).over(Window.partitionBy())
    rate = total("n") / total("days")
    share = lambda n, n_days: (F.coalesce(n, F.lit(0)) + steady) / (F.coalesce(n_days, F.lit(0)) * rate + steady)
    factors = every_month.join(months, "month", "left").select(
        "month",
        (share(F.col("n"), F.col("days")) * share(total("latest_n"), total("latest_days")) / total("days")).alias("factor"),
    )

    districts = history.groupBy("district").agg(F.sum("incidents").alias("known"))
    asked = districts.withColumn("day", F.explode(F.sequence(start, end))).withColumn("month", F.month("day"))
    return (
        asked.join(F.broadcast(factors), "month")
        .join(daily, ["district", "day"], "left")
        .select("district", "day", (F.col("known") * F.col("factor")).alias("expected"), F.coalesce("incidents", F.lit(0)).alias("actual"))
    )
