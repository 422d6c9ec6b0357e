"""Mix sources to target weights by Pareto order sampling.

Every source gets a target in words. Whole copies that the target certainly holds are
taken of each document; the rest is a sample without replacement: documents are ranked
by the odds of a random number divided by the odds of their inclusion, and the first
ones that fill the remaining words are taken.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.llm.text import word_count
from blotter.operators.dimensions import checked_broadcast
from blotter.session import cut_lineage

#: Ranks are summed in this many slices per source, so that only the documents of the
#: slice in which a target falls are ever put in order.
SLICES = 1 << 14
#: Documents on either side of a sample's end among which the best fit is chosen, and the
#: number of different sums that are told apart there.
CHOSEN, SUMS = 100, 1 << 20
#: Words of a document that is half as likely to be sampled, in odds, as a very short one.
LONG = 1000


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Targets of sources given (``source``, ``source_size``), one row each.

    Sources in code-point order, null last, take the weights in turn. Together they get
    ``share`` of all words; none gets over ``most`` times its own, and what it leaves goes
    to the others by weight. At the end each has the lesser of its limit and its weight
    times one common level, so the level follows from the sources in the order in which
    they reach their limits.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    repeated = F.array(*[F.lit(float(w)) for w in weights])
    ranked = sizes.withColumn("_weight", F.get(repeated, (F.row_number().over(order) - 1) % len(weights)))
    ranked = ranked.withColumn("_limit", most * F.col("source_size").cast("double"))
    reach = Window.orderBy(F.col("_limit") / F.col("_weight"), F.col("source").asc_nulls_last())
    before = reach.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    level = (share * F.sum("source_size").over(everything) - F.coalesce(F.sum("_limit").over(before), F.lit(0.0))) / (
        F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(before), F.lit(0.0))
    )
    # A source that reaches its limit leaves a higher level to those after it; the first
    # that doesn't sets the level of all that follow.
    ranked = ranked.withColumn("_level", F.when(level * F.col("_weight") <= F.col("_limit"), level))
    first = F.first("_level", ignorenulls=True).over(reach.rowsBetween(Window.unboundedPreceding, 0))
    return ranked.withColumn("target", F.coalesce(F.least("_limit", first * F.col("_weight")), "_limit")).select(
        "source", "source_size", "target"
    )


def uniform(*keys: str | Column, seed: int) -> Column:
    """A number between 0 and 1 that depends on the keys and the seed alone."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) + 0.5) / float(1 << 53)


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2.0,
    preference: Column | None = None,
    seed: int = 17,
) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``copies`` added.

    ``preference`` (positive) multiplies a document's odds of inclusion. By default long
    documents have lower odds, so that few of them don't make up a source's sample; ``LONG``
    words halve them. Of the documents ranked around the end of the sample those are taken
    that bring the source closest to its target, the first ones if there is a choice. Documents without words
    get no copies from the sample; documents of the null source are a source of their own.
    Repeated rows are ranked alike and counted one by one. Other columns pass unchanged;
    columns of the input that carry an added name are replaced. The result is the same for
    any partitioning and rerun.
    """
    added = ("size", "source_size", "target", "copies")
    odds = F.col("_draw") / (1 - F.col("_draw")) / (LONG / (LONG + F.col("size")) if preference is None else preference)
    sized = (
        docs.drop(*added)
        .withColumn("size", word_count(F.col("text")))
        .withColumn("_draw", uniform("doc_id", seed=seed))
        .withColumn("_odds", odds)
    )
    # One narrow row per document, stored once: everything about targets is read from it.
    units = cut_lineage(sized.groupBy("source", "_odds").agg(F.sum("size").alias("size")))
    targets = source_targets(units.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    plan = checked_broadcast(_sample_ends(units, targets).withColumnRenamed("source", "_source"))
    inclusion = F.col("_part") / (1 - F.col("_part"))
    sampled = (F.try_divide("_odds", inclusion) < F.col("_from")) | F.array_contains("_chosen", F.col("_odds"))
    return (
        sized.join(plan, F.col("source").eqNullSafe(F.col("_source")), "left")
        .withColumn("copies", (F.col("_whole") + F.coalesce(sampled, F.lit(False)).cast("long")).cast("long"))
        .select(*[c for c in docs.columns if c not in added], *added)
    )


def _sample_ends(units: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: whole copies, the part of a copy left, and where its sample ends.

    Documents ranked before ``_from`` are taken, and those with the odds ``_chosen``.
    """
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = targets.withColumn("_whole", F.floor(rate)).withColumn("_part", rate - F.col("_whole"))
    plan = plan.withColumn("_words", F.col("target") - F.col("_whole") * F.col("source_size"))
    plan = checked_broadcast(plan.withColumnRenamed("source", "_source"))
    ranked = (
        units.join(plan, F.col("source").eqNullSafe(F.col("_source")))
        .where("_part > 0 AND size > 0")
        .withColumn("_rank", F.try_divide("_odds", F.col("_part") / (1 - F.col("_part"))))
        .withColumn("_slice", F.floor(F.lit(SLICES) * F.col("_odds") / (1 + F.col("_odds"))))
    )
    by_source = Window.partitionBy("source")
    before = by_source.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = (
        ranked.groupBy("source", "_slice", "_words")
        .agg(F.sum("size").alias("_sum"))
        .withColumn("_before", F.coalesce(F.sum("_sum").over(before), F.lit(0)))
        .where("_before <= _words AND _before + _sum > _words")
        .select(F.col("source").alias("_s"), F.col("_slice").alias("_last"), "_before")
    )
    slices = checked_broadcast(slices)
    running = by_source.orderBy("_rank").rowsBetween(Window.unboundedPreceding, 0)
    ends = (
        ranked.join(slices, F.col("source").eqNullSafe(F.col("_s")) & (F.col("_slice") == F.col("_last")))
        .withColumn("_sum", F.col("_before") + F.sum("size").over(running))
        .withColumn("_over", F.col("_sum") > F.col("_words"))
        .groupBy("source")
        .agg(
            F.min(F.when(F.col("_over"), F.col("_rank"))).alias("_end"),
            (F.first("_words") - F.coalesce(F.max(F.when(~F.col("_over"), F.col("_sum"))), F.first("_before"))).alias("_gap"),
        )
        .withColumnRenamed("source", "_s")
    )
    ends = checked_broadcast(ends)
    # Those ranked next to the end on either side are chosen anew, to come closest to the target.
    side = Window.partitionBy("source", "_sure").orderBy(F.when(F.col("_sure"), -F.col("_rank")).otherwise(F.col("_rank")), "_odds")
    near = (
        ranked.join(ends, F.col("source").eqNullSafe(F.col("_s")) & F.col("_end").isNotNull())
        .withColumn("_sure", F.col("_rank") < F.col("_end"))
        .withColumn("_n", F.row_number().over(side))
        .where(F.col("_n") <= CHOSEN)
        .select("source", "_rank", "_odds", "size", "_sure", "_gap")
    )
    chosen = near.groupBy("source").applyInPandas(_closest, "source string, _from double, _chosen array<double>")
    same_source = F.col("_source").eqNullSafe(F.col("_s"))
    return (
        plan.join(ends, same_source, "left")
        .drop("_s")
        .join(chosen.withColumnRenamed("source", "_s"), same_source, "left")
        .select(F.col("_source").alias("source"), "source_size", "target", "_whole", "_part", "_from", "_chosen")
    )


def _closest(rows: pd.DataFrame) -> pd.DataFrame:
    """Choose documents whose sizes add up to what is left of the target, or nearly so."""
    rows = rows.sort_values(["_rank", "_odds"])
    unit = int(rows["size"].sum()) // SUMS + 1
    goal = round(float(rows["_gap"].iloc[0] + rows["size"][rows["_sure"]].sum()) / unit)
    sizes = [round(size / unit) for size in rows["size"]]
    # Bit n is set if some of the documents from here on have n words.
    sums = [1]
    for size in reversed(sizes):
        sums.append(sums[-1] | sums[-1] << size)
    below, above = sums[-1] & ((2 << goal) - 1), sums[-1] >> goal
    low, high = below.bit_length() - 1, goal + (above & -above).bit_length() - 1
    left = high if above and high - goal < goal - low else low
    chosen = []
    for i, (size, odds) in enumerate(zip(sizes, rows["_odds"], strict=True), 2):
        if size <= left and sums[-i] >> (left - size) & 1:
            chosen.append(odds)
            left -= size
    return pd.DataFrame({"source": rows["source"][:1], "_from": rows["_rank"][:1], "_chosen": [chosen]})


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that the mix takes of every document, repeats counted."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "source", "text")
    return mix_sources(docs).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies", "source"
    )
