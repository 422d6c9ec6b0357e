"""Raw extract files as text lines: header binding and CSV field parsing.

Input is a table of lines ``(file_name, line_no, line)``, one row per line of each
extract file, so every file is parsed in parallel by all tasks. Each file's
first line is its header; files may order their columns differently, so fields
are always bound to names through their own file's header.

Parsing stays in native expressions and takes linear time. A comma between two
double quotes belongs to its field, wherever in the field the quotes stand; all
other commas separate fields. Only the distinct header layouts (a handful of short strings)
reach the driver, to build one projection per output column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.operators.dimensions import checked_broadcast

# Stands for a comma inside quotes while a line is split, with a letter after it; the
# character itself, should a line hold it, is written with another letter.
HIDDEN = "\u0001"


def without_carriage_return(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def fields(line: Column) -> Column:
    """The fields of a line as an array of text; empty fields are null.

    A field in quotes loses them, and its doubled quotes become one. A last quote without
    a partner is ordinary text.
    """
    parts = F.split(F.replace(line, F.lit(HIDDEN), F.lit(HIDDEN + "a")), '"', -1)
    quoted = lambda i: (i % 2 == 1) & (i < F.size(parts) - 1)
    hidden = F.transform(parts, lambda p, i: F.when(quoted(i), F.replace(p, F.lit(","), F.lit(HIDDEN + "b"))).otherwise(p))

    def plain(field: Column) -> Column:
        in_quotes = field.startswith('"') & field.endswith('"') & (F.length(field) > 1)
        inner = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
        text = F.when(in_quotes, inner).otherwise(field)
        text = F.replace(F.replace(text, F.lit(HIDDEN + "b"), F.lit(",")), F.lit(HIDDEN + "a"), F.lit(HIDDEN))
        return F.nullif(text, F.lit(""))

    return F.transform(F.split(F.array_join(hidden, '"'), ",", -1), plain)


def quote_name(name: str) -> str:
    """A column name quoted for SQL text."""
    return "`" + name.replace("`", "``") + "`"


def headers(lines: DataFrame) -> DataFrame:
    """One row per file: ``file_name`` and its ``header`` text (line 1, no carriage return)."""
    return lines.filter(F.col("line_no") == 1).select(
        "file_name", without_carriage_return(F.col("line")).alias("header")
    )


def file_layouts(lines: DataFrame) -> DataFrame:
    """One row per file and header field: ``file_name``, ``column_name``, ``position`` from 0."""
    return headers(lines).select(
        "file_name", F.posexplode(F.split("header", ",", -1)).alias("position", "column_name")
    ).select("file_name", "column_name", F.col("position").cast("int"))


def _layout_table(lines: DataFrame) -> tuple[DataFrame, list[tuple[int, list[str]]]]:
    """Per-file header with a layout id, and the distinct layouts as (id, names)."""
    # One header row per file, stored, counted and broadcast: the layouts below read
    # the stored copy, and a file holding a large share of all lines costs no
    # shuffle and makes no oversized partition when lines meet their header.
    per_file = checked_broadcast(headers(lines).withColumn("layout_id", F.xxhash64("header")))
    # Layouts in the order of the first file using them, so names keep file order.
    distinct = per_file.groupBy("layout_id", "header").agg(F.min("file_name").alias("first_file"))
    layouts = [
        (r["layout_id"], r["header"].split(","))
        for r in distinct.orderBy("first_file").collect()
    ]
    return per_file, layouts


def union_of_names(layouts: list[tuple[int, list[str]]]) -> list[str]:
    """Column names of all layouts, in first-seen order."""
    return list(dict.fromkeys(n for _, names in layouts for n in names))


def data_lines(lines: DataFrame, per_file: DataFrame) -> DataFrame:
    """Data lines with their file's header: not line 1, not empty, not a repeated header."""
    text = without_carriage_return(F.col("line")).alias("text")
    body = lines.select("file_name", "line_no", text)
    joined = body.join(per_file, "file_name")
    return joined.filter(
        (F.col("line_no") != 1) & (F.col("text") != "") & (F.col("text") != F.col("header"))
    )


def parse_lines(lines: DataFrame) -> tuple[DataFrame, list[str]]:
    """Parse extract lines into text columns aligned by header name.

    Returns the parsed frame (``file_name``, ``line_no``, one column per name of
    any header, null where a file lacks the column, plus ``__complete``: every
    field its own header names is non-empty) and the list of names.
    Lines whose field count differs from their header's are dropped.
    """
    per_file, layouts = _layout_table(lines)
    names = union_of_names(layouts)
    if not layouts:
        return lines.selectExpr("file_name", "line_no", "false AS __complete").limit(0), names
    # A generated column stays one: a plain one would be copied into every place that reads it.
    split = data_lines(lines, per_file).select("*", F.explode(F.array(fields(F.col("text")))).alias("__f"))
    parsed = split.filter(F.size("__f") == F.size(F.split("header", ",", -1)))

    # The per-column projections are written as SQL text and sent in one call: a
    # CASE over the layout id picks each name's field position in that layout.
    def pick(name: str) -> str:
        arms = [
            f"WHEN {layout_id} THEN get(__f, {layout_names.index(name)})"
            for layout_id, layout_names in layouts
            if name in layout_names
        ]
        return f"CASE layout_id {' '.join(arms)} END AS {quote_name(name)}"

    out = parsed.selectExpr(
        *[pick(n) for n in names], "file_name", "line_no", "forall(__f, x -> x IS NOT NULL) AS __complete"
    )
    return out, names


def parse_report_files(lines: DataFrame) -> DataFrame:
    """Parsed data lines with one text column per header name, plus file and line."""
    parsed, names = parse_lines(lines)
    return parsed.select(*[F.col(quote_name(n)) for n in names], "file_name", "line_no")


def complete_lines(lines: DataFrame) -> DataFrame:
    """Parsed lines whose every field (by their own header) is non-empty."""
    parsed, names = parse_lines(lines)
    return parsed.filter("__complete").select(*[F.col(quote_name(n)) for n in names], "file_name", "line_no")


def files_in_order(lines: DataFrame) -> DataFrame:
    """Distinct files, numbered by name from 1 (one row per file)."""
    files = lines.select("file_name").distinct()
    return files.withColumn("position", F.row_number().over(Window.orderBy("file_name")).cast("int"))
