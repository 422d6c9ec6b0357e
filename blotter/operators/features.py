"""Feature preparation for the tree models.

Rows are split by a hash of their ID (not by sampling), so the split survives
re-execution and repartitioning and rows sharing an ID land on the same side.
Text features are numbered by training-side frequency with one distributed
aggregation; the vocabulary tables are small (one row per distinct value) and
join back to the examples by value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions import arrest_label, md5_bucket
from blotter.session import cut_lineage

# Columns a row needs (all non-null) to enter the tree models.
TREE_COLUMNS = (
    "Block", "LocationDescription", "Arrest", "CommunityArea", "Beat", "Ward",
    "District", "Year", "FBICode", "Day", "Month",
)
# Text features numbered by training-side frequency.
INDEXED_FEATURES = ("LocationDescription", "CommunityArea", "Arrest", "Ward", "FBICode")
# Share of hash buckets (out of 100) on the training side.
TRAIN_BUCKETS = 80

# Feature vectors of the two tasks, in order. ``idx_X`` is the frequency index of X.
ARREST_FEATURES = ("Year", "Day", "Month", "idx_LocationDescription", "idx_CommunityArea", "idx_Ward", "idx_FBICode")
OFFENCE_FEATURES = ("Year", "Day", "Month", "idx_LocationDescription", "idx_CommunityArea", "idx_Arrest", "idx_Ward")


def tree_input(valid: DataFrame, subset: tuple[str, ...] = TREE_COLUMNS, also: tuple[str, ...] = ()) -> DataFrame:
    """ID, the eleven model columns and those of ``also``, of valid rows where none of
    ``subset`` is null."""
    complete = F.lit(True)
    for c in subset:
        complete = complete & F.col(c).isNotNull()
    return valid.filter(complete).select("ID", *TREE_COLUMNS, *also)


def with_side(df: DataFrame, key: str = "ID", seed: int = 6, train_buckets: int = TRAIN_BUCKETS) -> DataFrame:
    """Add ``bucket`` (MD5 of seed and key, 0..99) and ``side`` (train below ``train_buckets``)."""
    bucket = md5_bucket(key, seed=seed)
    return df.withColumn("bucket", bucket).withColumn(
        "side", F.when(F.col("bucket") < train_buckets, "train").otherwise("test")
    )


def category_indexes(sided: DataFrame, features: tuple[str, ...] = INDEXED_FEATURES) -> DataFrame:
    """Per feature and distinct value on train rows: frequency and index.

    Index 0 is the most frequent value; ties go by value in binary order. The
    ranking window is partitioned by feature and runs over one row per value.
    """
    train = sided.filter(F.col("side") == "train")
    pairs = train.select(
        F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("value")) for f in features])).alias("p")
    ).select("p.feature", "p.value")
    counts = pairs.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("frequency"))
    order = Window.partitionBy("feature").orderBy(F.col("frequency").desc(), F.col("value").asc())
    return counts.withColumn("idx", (F.row_number().over(order) - 1).cast("int"))


def vocabulary_sizes(indexes: DataFrame) -> dict[str, int]:
    """Number of training values per feature (a handful of integers, for model metadata)."""
    return {r["feature"]: r["n"] for r in indexes.groupBy("feature").agg(F.count(F.lit(1)).alias("n")).collect()}


def with_indexes(
    sided: DataFrame,
    indexes: DataFrame,
    sizes: dict[str, int],
    features: tuple[str, ...] = INDEXED_FEATURES,
    max_broadcast_rows: int = 1_000_000,
) -> DataFrame:
    """Add ``idx_<feature>`` for each feature; a value unseen in train gets the
    feature's number of train values (``sizes``).

    Each feature whose counted vocabulary has at most ``max_broadcast_rows`` values is
    broadcast, whatever the size of the others, so the example rows are joined in place
    and a feature with few values is never shuffled on them.
    """
    out = sided
    for f in features:
        lookup = indexes.filter(F.col("feature") == f).select(
            F.col("value").alias(f"__v_{f}"), F.col("idx").alias(f"__i_{f}")
        )
        lookup = F.broadcast(lookup) if sizes.get(f, 0) <= max_broadcast_rows else lookup
        out = out.join(lookup, F.col(f) == F.col(f"__v_{f}"), "left")
        out = out.withColumn(f"idx_{f}", F.coalesce(F.col(f"__i_{f}"), F.lit(sizes.get(f, 0))))
        out = out.drop(f"__v_{f}", f"__i_{f}")
    return out


def _as_double_array(columns: tuple[str, ...]) -> Column:
    return F.array(*[F.col(c).cast("double") for c in columns])


def arrest_examples(indexed: DataFrame) -> DataFrame:
    """Rows with Arrest exactly True (label 1.0) or False (0.0) and the arrest features."""
    labelled = indexed.withColumn("label", arrest_label("Arrest")).filter(F.col("label").isNotNull())
    return labelled.withColumn("features", _as_double_array(ARREST_FEATURES))


def offence_examples(indexed: DataFrame) -> DataFrame:
    """All rows; label is the frequency index of the offence code, never a feature."""
    labelled = indexed.withColumn("label", F.col("idx_FBICode").cast("double"))
    return labelled.withColumn("features", _as_double_array(OFFENCE_FEATURES))


def labelled_examples(valid: DataFrame, label: str, numbers: tuple[str, ...], texts: tuple[str, ...]) -> DataFrame:
    """``ID``, ``side``, ``label`` and ``features`` for any text label and columns.

    Rows with a null in a chosen column are left out. The label and the text columns are
    numbered by their frequency on the training side. The label is never a feature, also
    if it is listed among the columns.
    """
    numbers, texts = (tuple(c for c in chosen if c != label) for chosen in (numbers, texts))
    indexed = tuple(dict.fromkeys((label, *texts)))
    rows = with_side(valid.dropna(subset=[*indexed, *numbers]))
    indexes = cut_lineage(category_indexes(rows, indexed))
    numbered = with_indexes(rows, indexes, vocabulary_sizes(indexes), indexed)
    features = _as_double_array((*numbers, *(f"idx_{c}" for c in texts)))
    return numbered.select("ID", "side", F.col(f"idx_{label}").cast("double").alias("label"), features.alias("features"))
