"""Named jobs over raw extract text: header layouts, parsing, the network training file
and its preparation (split, first batch, standardization).

The ``*_SQL`` constants state the same results in SQL over ``report_lines``,
``location_vocab`` and ``offence_classes`` (DuckDB dialect), with CSV fields
split by a regular expression; the test suite compares both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.operators import training_rows as T
from blotter.session import cut_lineage, new_run_folder
from blotter.sources import extracts, training_file
from blotter.sources.tables import read_table

# Column names of the parsed extracts (all header names, in file order).
PARSED_COLUMNS = (
    "ID", "CaseNumber", "Date", "Block", "IUCR", "PrimaryType", "Description",
    "LocationDescription", "Arrest", "Domestic", "Beat", "District", "Ward",
    "CommunityArea", "FBICode", "XCoordinate", "YCoordinate", "Year", "UpdatedOn",
    "Latitude", "Longitude", "Location", "ReportedVia",
)


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "report_lines")


def _training_rows(spark: SparkSession, data_dir: str, classes: DataFrame | None = None) -> DataFrame:
    return T.training_rows(
        _lines(spark, data_dir),
        read_table(spark, data_dir, "location_vocab"),
        read_table(spark, data_dir, "offence_classes") if classes is None else classes,
    )


def training_table(spark: SparkSession, data_dir: str, classes: DataFrame | None = None) -> DataFrame:
    """The keyed training rows, checkpointed once; ``classes`` replaces the table of offence classes.

    The stored copy cuts the lineage: the split, scaling and training steps
    re-read it instead of re-parsing the raw text for every pass.
    """
    return cut_lineage(_training_rows(spark, data_dir, classes))


# --- SQL statement of parsed lines -----------------------------------------------------

_PICKS = ",\n    ".join(f"vals[list_position(names, '{c}')] AS {c}" for c in PARSED_COLUMNS)

# Lines without carriage returns, headers per file, and data lines split into fields.
LINES_CTE_SQL = f"""
WITH cleaned AS (
  SELECT file_name, line_no,
         CASE WHEN suffix(line, chr(13)) THEN substr(line, 1, length(line) - 1) ELSE line END AS text
  FROM report_lines
), hdr AS (
  SELECT file_name, text AS header, string_split(text, ',') AS names FROM cleaned WHERE line_no = 1
), body AS (
  SELECT c.file_name, c.line_no, h.names,
         regexp_extract_all(c.text || ',', '("(?:[^"]|"")*"|[^,"]*),', 1) AS raw
  FROM cleaned c JOIN hdr h USING (file_name)
  WHERE c.line_no <> 1 AND c.text <> '' AND c.text <> h.header
), fields AS (
  SELECT file_name, line_no, names,
         list_transform(raw, lambda f: nullif(CASE WHEN f LIKE '"%'
             THEN replace(substr(f, 2, length(f) - 2), '""', '"') ELSE f END, '')) AS vals
  FROM body WHERE len(raw) = len(names)
), parsed AS (
  SELECT {_PICKS},
    file_name, line_no,
    NOT list_contains(list_transform(vals, lambda v: v IS NULL), true) AS complete
  FROM fields
), numbers AS (
  SELECT p.file_name, p.line_no,
         CAST(v.location_id AS DOUBLE) AS location_id, TRY_CAST(p.Beat AS DOUBLE) AS beat,
         TRY_CAST(p.District AS DOUBLE) AS district, TRY_CAST(p.Ward AS DOUBLE) AS ward,
         TRY_CAST(p.CommunityArea AS DOUBLE) AS community_area, CAST(k.class_id AS DOUBLE) AS class_id,
         TRY_CAST(p.XCoordinate AS DOUBLE) AS x_coordinate, TRY_CAST(p.YCoordinate AS DOUBLE) AS y_coordinate,
         TRY_CAST(p.Year AS DOUBLE) AS year
  FROM parsed p
  JOIN offence_classes k ON p.FBICode = k.FBICode
  JOIN location_vocab v ON replace(p.LocationDescription, '"', '') = v.location
  WHERE p.complete
), training AS (
  SELECT * FROM numbers
  WHERE location_id IS NOT NULL AND beat IS NOT NULL AND district IS NOT NULL AND ward IS NOT NULL
    AND community_area IS NOT NULL AND class_id IS NOT NULL AND x_coordinate IS NOT NULL
    AND y_coordinate IS NOT NULL AND year IS NOT NULL
), split AS (
  SELECT *, row_number() OVER (ORDER BY md5('6:' || file_name || ':' || CAST(line_no AS VARCHAR)),
                                        file_name, line_no) AS position,
         count(*) OVER () AS n
  FROM training
)
"""


def file_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each extract file's header fields with their positions."""
    return extracts.file_layouts(_lines(spark, data_dir))


FILE_LAYOUTS_SQL = """
SELECT file_name, unnest(names) AS column_name, CAST(unnest(range(len(names))) AS INTEGER) AS position
FROM (
  SELECT file_name, string_split(CASE WHEN suffix(line, chr(13)) THEN substr(line, 1, length(line) - 1)
                                      ELSE line END, ',') AS names
  FROM report_lines WHERE line_no = 1
)
"""


def parse_report_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw extract lines parsed into text columns aligned by header name."""
    return extracts.parse_report_files(_lines(spark, data_dir))


PARSE_REPORT_FILES_SQL = LINES_CTE_SQL + f"SELECT {', '.join(PARSED_COLUMNS)}, file_name, line_no FROM parsed"


def drop_blank_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys of parsed lines with no empty field in any column of their file."""
    return extracts.complete_lines(_lines(spark, data_dir)).select("file_name", "line_no")


DROP_BLANK_ROWS_SQL = LINES_CTE_SQL + "SELECT file_name, line_no FROM parsed WHERE complete"


def network_training_file(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Build the nine-number training file, write it once, and return its keyed rows."""
    target = target or new_run_folder(spark, "training_file")
    # Looked at first: a finished run needs no input.
    if not training_file.is_written(spark, target):
        training_file.write_training_file(spark, _training_rows(spark, data_dir), target, _lines(spark, data_dir))
    return training_file.read_training_rows(spark, target)


NETWORK_TRAINING_FILE_SQL = LINES_CTE_SQL + "SELECT * FROM training"


def restart_training_file(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Run the training-file job twice against one folder: the rerun finds the
    completion marker and leaves the folder as it is, so rows appear exactly once."""
    target = target or new_run_folder(spark, "training_file")
    network_training_file(spark, data_dir, target)
    return network_training_file(spark, data_dir, target)


RESTART_TRAINING_FILE_SQL = NETWORK_TRAINING_FILE_SQL


def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept training lines per extract file in name order, with the running total."""
    return T.ingest_counts(_lines(spark, data_dir), _training_rows(spark, data_dir))


INGEST_COUNTS_SQL = LINES_CTE_SQL + """
SELECT f.file_name, CAST(row_number() OVER (ORDER BY f.file_name) AS INTEGER) AS position,
       coalesce(k.kept, 0) AS kept,
       CAST(sum(coalesce(k.kept, 0)) OVER (ORDER BY f.file_name ROWS UNBOUNDED PRECEDING) AS BIGINT) AS cumulative
FROM (SELECT DISTINCT file_name FROM report_lines) f
LEFT JOIN (SELECT file_name, count(*) AS kept FROM training GROUP BY file_name) k USING (file_name)
"""


def labelled_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training file, then read its headerless text back as labelled examples."""
    target = new_run_folder(spark, "training_file")
    training_file.write_training_file(spark, _training_rows(spark, data_dir), target)
    classes = read_table(spark, data_dir, "offence_classes").count()
    return training_file.labelled_csv_scan(spark, f"{target}/numbers", classes)


LABELLED_CSV_SCAN_SQL = LINES_CTE_SQL + """
SELECT class_id AS label,
       [location_id, beat, district, ward, community_area, x_coordinate, y_coordinate, year] AS features,
       [CASE WHEN class_id = 0 THEN 1.0 ELSE 0.0 END, CASE WHEN class_id = 1 THEN 1.0 ELSE 0.0 END,
        CASE WHEN class_id = 2 THEN 1.0 ELSE 0.0 END, CASE WHEN class_id = 3 THEN 1.0 ELSE 0.0 END]::DOUBLE[] AS onehot
FROM training
"""


def exact_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows in reproducible MD5 order; exactly the first 65% train."""
    split = T.exact_split(training_table(spark, data_dir))
    return split.select("file_name", "line_no", "position", "side")


EXACT_SPLIT_SQL = LINES_CTE_SQL + """
SELECT file_name, line_no, position,
       CASE WHEN position <= floor(n * 0.65) THEN 'train' ELSE 'test' END AS side
FROM split
"""


def first_batch(spark: SparkSession, data_dir: str, n: int = 50000) -> DataFrame:
    """The first n training rows in file order."""
    return T.first_batch(training_table(spark, data_dir), n)


FIRST_BATCH_SQL = LINES_CTE_SQL + """
SELECT * FROM training ORDER BY file_name, line_no LIMIT 50000
"""


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows with train-standardized features, label and one-hot label."""
    split = T.exact_split(training_table(spark, data_dir))
    classes = read_table(spark, data_dir, "offence_classes").count()
    return T.standardize(split, classes=classes)


_Z = ", ".join(
    f"CASE WHEN coalesce(s_{c}, 0) = 0 THEN 0.0 ELSE ({c} - m_{c}) / s_{c} END"
    for c in T.FEATURE_COLUMNS
)
_STATS = ", ".join(f"avg({c}) AS m_{c}, stddev_samp({c}) AS s_{c}" for c in T.FEATURE_COLUMNS)

STANDARDIZE_SQL = LINES_CTE_SQL + f"""
, sided AS (
  SELECT *, CASE WHEN position <= floor(n * 0.65) THEN 'train' ELSE 'test' END AS side FROM split
), stats AS (
  SELECT {_STATS} FROM sided WHERE side = 'train'
)
SELECT file_name, line_no, side, class_id AS label, [{_Z}] AS features,
       [CASE WHEN class_id = 0 THEN 1.0 ELSE 0.0 END, CASE WHEN class_id = 1 THEN 1.0 ELSE 0.0 END,
        CASE WHEN class_id = 2 THEN 1.0 ELSE 0.0 END, CASE WHEN class_id = 3 THEN 1.0 ELSE 0.0 END]::DOUBLE[] AS onehot
FROM sided, stats
"""
