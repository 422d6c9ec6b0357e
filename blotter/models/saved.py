"""An arrest forest saved together with the numbers of its text values.

What a row scores depends on the saved folder and on the row's own features alone, so rows
can be scored one by one, later and elsewhere.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.models import trees
from blotter.operators import features as FT

FOREST, VALUES = "forest", "values"
TEXTS = tuple(f.removeprefix("idx_") for f in FT.ARREST_FEATURES if f.startswith("idx_"))


def _categories(sizes: dict[str, int]) -> dict[str, int]:
    # One more for values that are missing or were not seen in training.
    return {f"idx_{text}": sizes.get(text, 0) + 1 for text in TEXTS}


def fit(valid: DataFrame, folder: str) -> None:
    """Fit a forest on all complete valid rows with a known outcome and save it to ``folder``.

    The forest is written last: where it is complete, so are the numbers of the text values.
    """
    rows = FT.tree_input(valid).withColumn("side", F.lit("train"))
    FT.category_indexes(rows, TEXTS).write.parquet(f"{folder}/{VALUES}")
    indexes = valid.sparkSession.read.parquet(f"{folder}/{VALUES}")
    sizes = FT.vocabulary_sizes(indexes)
    examples = FT.arrest_examples(FT.with_indexes(rows, indexes, sizes, TEXTS))
    trees.fit(examples, FT.ARREST_FEATURES, _categories(sizes)).model.write().save(f"{folder}/{FOREST}")


def score(rows: DataFrame, folder: str) -> DataFrame:
    """``ID``, arrest ``probability`` and ``prediction`` of enriched rows, streamed or not.

    Missing date parts count as 0; missing and unknown texts share one value.
    """
    indexes = rows.sparkSession.read.parquet(f"{folder}/{VALUES}")
    sizes = FT.vocabulary_sizes(indexes)
    numbered = FT.with_indexes(rows, indexes, sizes, TEXTS)
    features = [F.coalesce(f, F.lit(0)).alias(f) for f in FT.ARREST_FEATURES]
    model = RandomForestClassificationModel.load(f"{folder}/{FOREST}")
    assembled = trees.assemble(numbered.select("ID", *features), FT.ARREST_FEATURES, _categories(sizes))
    scored = trees.binary_predictions(trees.FittedModel(model, FT.ARREST_FEATURES, assembled))
    return scored.select("ID", F.col("score").alias("probability"), "prediction")
