"""Write conversations as training windows with a loss mask, in SQL functions alone.

Prefix sums of the turns' tokens cut a conversation into spans of whole turns. Each window
holds the conversation's system turn, the last few turns of the span before, and its own
span. Only assistant turns of its own span are under the loss mask, so each is learned
once.

A turn is written ``<turn ROLE>TEXT</turn>`` and a line feed. Inside roles and texts a
backslash becomes ``\\b``, ``<`` becomes ``\\l`` and ``>`` in a role ``\\g``, so that marks
can't occur there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.text import word_count

OPENING, CLOSING = "<turn ", "</turn>\n"
#: Tokens that a turn's marks count for.
MARKS = 4


def escaped(text: Column) -> Column:
    text = F.replace(text, F.lit("\\"), F.lit("\\b"))
    return F.replace(F.replace(text, F.lit("<"), F.lit("\\l")), F.lit(">"), F.lit("\\g"))


def unescaped(text: Column) -> Column:
    text = F.replace(F.replace(text, F.lit("\\g"), F.lit(">")), F.lit("\\l"), F.lit("<"))
    return F.replace(text, F.lit("\\b"), F.lit("\\"))


def format_windows(conversations: DataFrame, budget: int = 2048, history: int = 256) -> DataFrame:
    """Windows of ``conversations`` (``conv_id, turn, role, text``), one row each.

    Returns ``conv_id, window, formatted, n_repeated, loss``: how many leading turns were
    shown before, and the places (``start`` from 0, ``length``, in code points) that are
    learned. Tokens are words, and a few for the marks. A window keeps to ``budget`` unless
    a single turn is longer than half of what is left beside the history and the system
    turn, or the system turn takes over half the budget; turns are never cut. Turns without
    a number come last; turns with the same number follow by role and text, and repeated
    rows stay. Null roles and texts are empty. Other columns are ignored.
    """
    turns = conversations.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    ).withColumn("tokens", word_count(F.col("text")) + MARKS)
    whole = Window.partitionBy("conv_id")
    order = whole.orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    past = order.rowsBetween(Window.unboundedPreceding, 0)
    turns = turns.withColumn("place", F.row_number().over(order)).withColumn("end", F.sum("tokens").over(past))
    system = (F.col("place") == 1) & (F.col("role") == "system")
    room = F.greatest(budget - history - F.coalesce(F.first(F.when(system, F.col("tokens"))).over(past), F.lit(0)), F.lit(budget // 2 - history))
    turns = turns.withColumn("half", F.floor(room / 2))
    turns = turns.withColumn("stretch", F.floor((F.col("end") - F.col("tokens")) / F.col("half"))).withColumn("long", F.col("tokens") > F.col("half"))
    new = (F.lag("stretch").over(order) != F.col("stretch")) | F.col("long") | F.lag("long").over(order)
    turns = turns.withColumn("new", F.coalesce(new & (F.col("place") > 1), F.lit(False)).cast("int"))
    turns = turns.withColumn("span", F.sum("new").over(past))
    span = Window.partitionBy("conv_id", "span")
    turns = turns.withColumn("last", F.max("span").over(whole)).withColumn("span_end", F.max("end").over(span))

    near = (F.col("span") < F.col("last")) & (F.col("span_end") - F.col("end") + F.col("tokens") <= history)
    shown = F.when(system, F.sequence("span", "last")).when(near, F.array("span", F.col("span") + 1)).otherwise(F.array("span"))
    text = escaped(F.col("text"))
    opening = F.concat(F.lit(OPENING), escaped(F.col("role")), F.lit(">"))
    turn = F.struct(
        "place",
        (F.col("window") == F.col("span")).alias("own"),
        ((F.col("window") == F.col("span")) & (F.col("role") == "assistant")).alias("learned"),
        F.char_length(opening).alias("before"),
        F.char_length(text).alias("length"),
        F.concat(opening, text, F.lit(CLOSING)).alias("written"),
    )
    windows = (
        turns.withColumn("window", F.explode(shown))
        .groupBy("conv_id", "window")
        .agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    )
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("loss"))

    def add(seen: Column, t: Column) -> Column:
        place = F.struct((seen["at"] + t["before"]).alias("start"), t["length"].alias("length"))
        return F.struct(
            (seen["at"] + F.char_length(t["written"])).alias("at"),
            F.when(t["learned"], F.array_append(seen["loss"], place)).otherwise(seen["loss"]).alias("loss"),
        )

    return windows.select(
        "conv_id",
        "window",
        F.array_join(F.transform("turns", lambda t: t["written"]), "").alias("formatted"),
        F.size(F.filter("turns", lambda t: ~t["own"])).alias("n_repeated"),
        F.aggregate("turns", start, add)["loss"].alias("loss"),
    )


def read_back(windows: DataFrame) -> DataFrame:
    """What a reader of the windows finds in each conversation.

    Returns ``conv_id, n_turns``, digests of all turns (role and text, each followed by a
    line feed) and of the text under the loss mask, its length and that of all windows.
    """
    parts = F.split("formatted", CLOSING)
    own = F.slice(parts, F.col("n_repeated") + 1, F.size(parts) - 1 - F.col("n_repeated"))

    def plain(turn: Column) -> Column:
        role = F.substring_index(turn, ">", 1)
        text = F.substring(turn, F.char_length(role) + 2, F.char_length(turn))
        role = F.substring(role, F.lit(len(OPENING) + 1), F.char_length(role))
        return F.concat(unescaped(role), F.lit("\n"), unescaped(text), F.lit("\n"))

    learned = F.transform("loss", lambda s: unescaped(F.substring(F.col("formatted"), s["start"] + 1, s["length"])))
    read = windows.select(
        "conv_id",
        F.size(own).alias("n"),
        F.char_length("formatted").alias("chars"),
        F.struct("window", F.array_join(F.transform(own, plain), "").alias("turns"), F.array_join(learned, "").alias("loss")).alias("w"),
    )
    found = read.groupBy("conv_id").agg(
        F.sum("n").alias("n_turns"), F.sum("chars").alias("formatted_chars"), F.array_sort(F.collect_list("w")).alias("w")
    )
    turns = F.array_join(F.transform("w", lambda w: w["turns"]), "")
    loss = F.array_join(F.transform("w", lambda w: w["loss"]), "")
    return found.select(
        "conv_id",
        "n_turns",
        F.sha2(turns, 256).alias("turns_sha256"),
        F.char_length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"),
        "formatted_chars",
    )
