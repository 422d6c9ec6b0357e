"""Alerts for police districts with an unusually busy week."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def week_of(day: Column) -> Column:
    """The Monday of the day's week."""
    return F.date_trunc("week", day).cast("date")


def weekly_alerts(weeks: DataFrame, before: int = 8, at_least: int = 5) -> DataFrame:
    """Expected incidents and alerts for counts by ``district`` and ``week``.

    A district's mean over the ``before`` weeks before is expected, weeks without a row
    counting 0; in its first ``before`` weeks nothing is. There is an alert if incidents
    exceed that by three times its square root, which is the usual spread of such counts.
    """
    number = F.datediff("week", F.lit("1970-01-05").cast("date")) / 7
    district = Window.partitionBy("district")
    earlier = district.orderBy("number").rangeBetween(-before, -1)
    known = F.col("number") - F.min("number").over(district) >= before
    counted = weeks.withColumn("number", number.cast("int"))
    expected = F.when(known, F.coalesce(F.sum("incidents").over(earlier), F.lit(0)) / F.lit(float(before)))
    rows = counted.withColumn("expected", expected)
    busy = (F.col("incidents") >= at_least) & (F.col("incidents") > F.col("expected") + 3 * F.sqrt("expected"))
    return rows.select("district", "week", "incidents", "expected", F.coalesce(busy, F.lit(False)).alias("alert"))


def alert_changes(now: DataFrame, earlier: DataFrame | None) -> DataFrame:
    """Alerts that are new, and earlier ones that no longer hold, as ``raised`` and ``withdrawn``."""
    key = ["district", "week"]
    raised = now.where("alert").select(*key)
    if earlier is None:
        return raised.withColumn("change", F.lit("raised"))
    held = earlier.where("alert").select(*key)
    return (
        raised.join(held, key, "left_anti").withColumn("change", F.lit("raised"))
        .unionByName(held.join(raised, key, "left_anti").withColumn("change", F.lit("withdrawn")))
    )
