"""The numeric training table of the offence network and its preparation.

Raw extract lines become nine numbers per kept line (place id, beat, district,
ward, community area, class id, X, Y, raw year). The steps after that -- the
reproducible shuffle and exact 65% split, the first-batch cut, and
standardization with training-side statistics -- are all DataFrame jobs; no
step gathers the rows in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions import md5_hex, to_double
from blotter.operators.dimensions import checked_broadcast
from blotter.operators.lookups import encode_class, encode_location
from blotter.operators.ordering import with_global_position
from blotter.sources.extracts import complete_lines, files_in_order

# The nine numbers of a training line, in file order: source column -> output name.
NUMERIC_FIELDS = (
    ("location_id", "location_id"),
    ("Beat", "beat"),
    ("District", "district"),
    ("Ward", "ward"),
    ("CommunityArea", "community_area"),
    ("class_id", "class_id"),
    ("XCoordinate", "x_coordinate"),
    ("YCoordinate", "y_coordinate"),
    ("Year", "year"),
)
NUMBER_COLUMNS = tuple(name for _, name in NUMERIC_FIELDS)
# The eight network features, in order; the class id (sixth number) is the label.
FEATURE_COLUMNS = tuple(n for n in NUMBER_COLUMNS if n != "class_id")
LABEL_INDEX = 5
# Default number of offence classes; jobs take the count from the class dictionary.
NUM_CLASSES = 4
TRAIN_FRACTION = 0.65


def training_rows(lines: DataFrame, location_vocab: DataFrame, offence_classes: DataFrame) -> DataFrame:
    """Kept lines as ``file_name``, ``line_no`` and the nine numbers as doubles.

    A line is kept when no field of its file is empty, its offence code has a
    class id, its quote-stripped place text is in the vocabulary, and all nine
    numbers are readable.
    """
    complete = complete_lines(lines)
    coded = encode_location(encode_class(complete, offence_classes), location_vocab)
    numbers = coded.select(
        "file_name", "line_no", *[to_double(F.col(src)).alias(dst) for src, dst in NUMERIC_FIELDS]
    )
    return numbers.filter(_all_readable())


def _all_readable() -> Column:
    cond = F.lit(True)
    for c in NUMBER_COLUMNS:
        cond = cond & F.col(c).isNotNull()
    return cond


def ingest_counts(lines: DataFrame, rows: DataFrame) -> DataFrame:
    """Kept lines per file in name order, with the running total over files.

    Counting happens per file before the join, so the window runs over one row
    per file.
    """
    kept = rows.groupBy("file_name").agg(F.count(F.lit(1)).alias("kept"))
    files = files_in_order(lines)
    joined = files.join(kept, "file_name", "left").withColumn("kept", F.coalesce("kept", F.lit(0)))
    running = Window.orderBy("position").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return joined.select(
        "file_name", "position", "kept", F.sum("kept").over(running).cast("bigint").alias("cumulative")
    )


def shuffle_key(seed: int = 6) -> Column:
    """Reproducible shuffle key of a training line: MD5 of seed, file and line number."""
    return md5_hex("file_name", "line_no", seed=seed)


def exact_split(rows: DataFrame, train_fraction: float = TRAIN_FRACTION, seed: int = 6) -> DataFrame:
    """Number rows in MD5 shuffle order; exactly the first floor(fraction x n) train."""
    keyed = rows.withColumn("__h", shuffle_key(seed))
    ordered = with_global_position(keyed, [F.col("__h"), F.col("file_name"), F.col("line_no")])
    total = rows.select(F.count(F.lit(1))).scalar()
    # Exact decimal arithmetic, so floor(0.65 x n) has no binary rounding error.
    cut = F.floor(total.cast("decimal(20,0)") * F.lit(str(train_fraction)).cast("decimal(20,10)"))
    side = F.when(F.col("position") <= cut, "train").otherwise("test")
    return ordered.withColumn("side", side).drop("__h")


def first_batch(rows: DataFrame, n: int = 50000) -> DataFrame:
    """The first n rows by file name, then line number.

    Rows are counted per file; files that fit are taken whole, and only the file in which
    the batch ends is put in order.
    """
    until = Window.orderBy("file_name").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    files = rows.groupBy("file_name").agg(F.count(F.lit(1)).alias("__n")).withColumn("__end", F.sum("__n").over(until))
    placed = rows.join(checked_broadcast(files.where(F.col("__end") - F.col("__n") < n)), "file_name")
    cut = with_global_position(placed.where(F.col("__end") > n), [F.col("line_no")], name="__pos")
    cut = cut.where(F.col("__end") - F.col("__n") + F.col("__pos") <= n)
    return placed.where(F.col("__end") <= n).select(rows.columns).union(cut.select(rows.columns))


def onehot(label: Column, classes: int = NUM_CLASSES) -> Column:
    """Indicator array with 1.0 at the label position."""
    return F.array(*[F.when(label == F.lit(float(i)), 1.0).otherwise(0.0) for i in range(classes)])


def standardize(
    split_rows: DataFrame, features: tuple[str, ...] = FEATURE_COLUMNS, classes: int = NUM_CLASSES
) -> DataFrame:
    """Zero-mean, unit-variance features from training-side mean and sample deviation.

    The sixteen statistics come from one aggregation over train rows, referenced
    as a single scalar subquery; a feature with zero or undefined deviation
    becomes 0.0.
    """
    train = split_rows.filter(F.col("side") == "train")
    stats = train.agg(
        F.struct(
            *[F.avg(c).alias(f"m_{c}") for c in features],
            *[F.stddev_samp(c).alias(f"s_{c}") for c in features],
        )
    ).scalar()
    scaled = []
    for c in features:
        mean, dev = stats[f"m_{c}"], stats[f"s_{c}"]
        undefined = dev.isNull() | F.isnan(dev) | (dev == 0.0)
        scaled.append(F.when(undefined, F.lit(0.0)).otherwise((F.col(c) - mean) / dev))
    return split_rows.select(
        "file_name",
        "line_no",
        "side",
        F.col("class_id").alias("label"),
        F.array(*scaled).alias("features"),
        onehot(F.col("class_id"), classes).alias("onehot"),
    )
