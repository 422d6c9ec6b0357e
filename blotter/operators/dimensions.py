"""Joins to small dimension tables (offence codes, place vocabulary, class ids).

Dimension joins carry no broadcast hint. The planner broadcasts a side whose
estimated size (for a table scan, the size of its files) is under
``spark.sql.autoBroadcastJoinThreshold``, and adaptive execution re-checks the
materialized size at run time, so a dimension that grows past the bound falls
back to a shuffle join instead of flooding every executor. Names are joined
after aggregation, so the fact side of such joins is already small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_offence_names(
    df: DataFrame, offence_codes: DataFrame, code_col: str = "FBICode", name_col: str = "name"
) -> DataFrame:
    """Left-join the offence name for each exact code; unknown and null codes get null."""
    names = offence_codes.select(F.col("code").alias("__code"), F.col("name").alias(name_col))
    joined = df.join(names, F.col(code_col) == F.col("__code"), "left")
    return joined.drop("__code")


# Largest table, in rows, that a job broadcasts after counting it.
MAX_BROADCAST_ROWS = 1_000_000


def checked_broadcast(small: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Materialize a table expected to be small, count it, and mark it for broadcast
    only if it holds at most ``max_rows`` rows; otherwise leave the join to the planner.

    For aggregates keyed by a vocabulary (offence codes, places), whose size the
    planner cannot estimate before running them.
    """
    from blotter.session import cut_lineage

    stored = cut_lineage(small)
    return F.broadcast(stored) if stored.count() <= max_rows else stored
