"""Named report jobs: load, screen, count and rank incidents.

Each job takes a session and a folder holding the report tables and returns one
result DataFrame. The ``*_SQL`` constants state the same results in plain SQL
over the raw tables (DuckDB dialect); the test suite runs both and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions import valid_location
from blotter.operators import charts, counts, forecasts, lookups, reports
from blotter.operators.dimensions import with_offence_names
from blotter.operators.ordering import top_rows
from blotter.session import new_run_folder
from blotter.sources.tables import REPORT_COLUMNS, REPORT_TABLES, read_reports, read_table

ENRICHED_COLUMNS = REPORT_COLUMNS + ("Month", "Day", "DistrictMonth")
# The five offences of the arrest bar chart: larceny, simple battery, vandalism,
# drug abuse and other non-index offences.
BAR_CODES = ["06", "08B", "14", "18", "26"]


def _valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.valid_enriched(read_reports(spark, data_dir))


# --- SQL statement of the shared inputs -------------------------------------------------

_RAW = ", ".join(REPORT_COLUMNS)
_ENRICHED = ", ".join(
    "CASE WHEN date_ok THEN CAST(substr(Date, 7, 4) AS INTEGER) END AS Year" if c == "Year" else c
    for c in REPORT_COLUMNS
)

# Report rows of both extracts matched by name, enriched, and the valid subset.
REPORTS_CTE_SQL = f"""
WITH reports AS (
  SELECT {_RAW}
  FROM (SELECT * FROM reports_hist UNION ALL BY NAME SELECT * FROM reports_recent)
), dated AS (
  SELECT *, coalesce(regexp_full_match(substr(Date, 1, 2), '[0-9]{{2}}')
                 AND regexp_full_match(substr(Date, 4, 2), '[0-9]{{2}}')
                 AND regexp_full_match(substr(Date, 7, 4), '[0-9]{{4}}'), false) AS date_ok
  FROM reports
), enriched AS (
  SELECT {_ENRICHED},
         CASE WHEN date_ok THEN CAST(substr(Date, 1, 2) AS INTEGER) END AS Month,
         CASE WHEN date_ok THEN CAST(substr(Date, 4, 2) AS INTEGER) END AS Day,
         coalesce(District, 'null') || ' '
           || coalesce(CASE WHEN date_ok THEN CAST(CAST(substr(Date, 1, 2) AS INTEGER) AS VARCHAR) END, 'null') || ' '
           || coalesce(CASE WHEN date_ok THEN CAST(CAST(substr(Date, 7, 4) AS INTEGER) AS VARCHAR) END, 'null')
           AS DistrictMonth
  FROM dated
), valid AS (
  SELECT *, TRY_CAST(Latitude AS DOUBLE) AS lat, TRY_CAST(Longitude AS DOUBLE) AS lon
  FROM enriched
  WHERE Latitude IS NOT NULL AND Longitude IS NOT NULL AND District IS NOT NULL
    AND coalesce(isfinite(TRY_CAST(Latitude AS DOUBLE)), false)
    AND TRY_CAST(Latitude AS DOUBLE) > 40
)
"""


# --- loading and screening ---------------------------------------------------------------

def load_reports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load both period extracts as one enriched table and write it partitioned by year.

    Returns the written table. Partitioning by the parsed year lets later jobs
    prune whole years at the scan.
    """
    out = out_dir or new_run_folder(spark, "enriched_reports")
    enriched = reports.enrich(read_reports(spark, data_dir))
    # Rebalancing by year lets adaptive execution write a few well-sized files per
    # year (splitting a year that holds many rows) instead of one small file per
    # year from every input task.
    enriched.hint("rebalance", "Year").write.mode("errorifexists").partitionBy("Year").parquet(out)
    return spark.read.schema(enriched.schema).parquet(out).select(*ENRICHED_COLUMNS)


LOAD_REPORTS_SQL = REPORTS_CTE_SQL + "SELECT * FROM enriched"


def valid_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched rows with a usable location, with numeric ``lat`` and ``lon``."""
    return _valid(spark, data_dir).select(*ENRICHED_COLUMNS, "lat", "lon")


VALID_REPORTS_SQL = REPORTS_CTE_SQL + "SELECT * FROM valid"


def rejected_reports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write failing rows with their first reason to a quarantine table; return its keys."""
    out = out_dir or new_run_folder(spark, "rejected_reports")
    reports.rejected(read_reports(spark, data_dir)).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out).select("ID", "source_file", "reason")


REJECTED_REPORTS_SQL = REPORTS_CTE_SQL + """
SELECT ID, source_file, reason FROM (
  SELECT ID, source_file,
    CASE WHEN Latitude IS NULL THEN 'no_latitude'
         WHEN Longitude IS NULL THEN 'no_longitude'
         WHEN District IS NULL THEN 'no_district'
         WHEN NOT coalesce(isfinite(TRY_CAST(Latitude AS DOUBLE)), false) THEN 'bad_latitude'
         WHEN TRY_CAST(Latitude AS DOUBLE) <= 40 THEN 'low_latitude' END AS reason
  FROM reports
) WHERE reason IS NOT NULL
"""


# --- counts ------------------------------------------------------------------------------

def report_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All report rows and valid rows, in one pass."""
    return counts.row_counts(read_reports(spark, data_dir), valid_location())


REPORT_COUNTS_SQL = REPORTS_CTE_SQL + """
SELECT (SELECT count(*) FROM reports) AS total_rows, (SELECT count(*) FROM valid) AS valid_rows
"""


def arrest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid rows with an arrest (exactly True) and without (exactly False)."""
    return counts.arrest_counts(_valid(spark, data_dir))


ARREST_COUNTS_SQL = REPORTS_CTE_SQL + """
SELECT count(*) FILTER (WHERE Arrest = 'True') AS arrested,
       count(*) FILTER (WHERE Arrest = 'False') AS not_arrested
FROM valid
"""


def yearly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid rows with an offence code per parsed year."""
    return counts.yearly_counts(_valid(spark, data_dir))


YEARLY_COUNTS_SQL = REPORTS_CTE_SQL + """
SELECT Year AS year, count(FBICode) AS incidents FROM valid GROUP BY Year
"""


def yearly_counts_one(spark: SparkSession, data_dir: str, code: str = "03") -> DataFrame:
    """Valid rows of one exact offence code per parsed year."""
    return counts.yearly_counts(_valid(spark, data_dir), code)


YEARLY_COUNTS_ONE_SQL = REPORTS_CTE_SQL + """
SELECT Year AS year, count(*) AS incidents FROM valid WHERE FBICode = '03' GROUP BY Year
"""


def yearly_counts_each(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid rows per known offence code and parsed year, one trend line per offence."""
    return counts.yearly_counts_each(_valid(spark, data_dir), read_table(spark, data_dir, "offence_codes"))


YEARLY_COUNTS_EACH_SQL = REPORTS_CTE_SQL + """
SELECT o.code, o.name, v.Year AS year, count(*) AS incidents
FROM valid v JOIN offence_codes o ON v.FBICode = o.code
GROUP BY o.code, o.name, v.Year
"""


def offence_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid rows with a parsed year per exact offence code text."""
    return counts.offence_counts(_valid(spark, data_dir))


OFFENCE_COUNTS_SQL = REPORTS_CTE_SQL + """
SELECT FBICode, count(Year) AS incidents FROM valid GROUP BY FBICode
"""


def offence_arrest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrest outcome and offence code: valid rows with a parsed year."""
    return counts.offence_arrest_counts(_valid(spark, data_dir))


OFFENCE_ARREST_COUNTS_SQL = REPORTS_CTE_SQL + """
SELECT CASE WHEN Arrest = 'True' THEN 'arrest' ELSE 'no_arrest' END AS outcome,
       FBICode, count(Year) AS incidents
FROM valid WHERE Arrest IN ('True', 'False')
GROUP BY 1, 2
"""


def arrest_rate_by_offence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per offence code: arrests, non-arrests and arrest rate over valid rows."""
    return counts.arrest_rates(_valid(spark, data_dir))


ARREST_RATE_BY_OFFENCE_SQL = REPORTS_CTE_SQL + """
SELECT FBICode, count(*) FILTER (WHERE Arrest = 'True') AS arrests,
       count(*) FILTER (WHERE Arrest = 'False') AS no_arrests,
       (count(*) FILTER (WHERE Arrest = 'True')) / count(*) AS rate
FROM valid WHERE Arrest IN ('True', 'False') GROUP BY FBICode
"""


def district_month_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """District-month-year keys ranked by valid incidents, busiest first."""
    return counts.district_month_counts(_valid(spark, data_dir))


DISTRICT_MONTH_COUNTS_SQL = REPORTS_CTE_SQL + """
SELECT DistrictMonth AS district_month, count(Year) AS incidents,
       CAST(row_number() OVER (ORDER BY count(Year) DESC, DistrictMonth ASC) AS INTEGER) AS position
FROM valid GROUP BY DistrictMonth
"""


def distinct_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct exact block texts among valid rows, null counting as one."""
    return counts.distinct_count(_valid(spark, data_dir), "Block", "blocks")


DISTINCT_BLOCKS_SQL = REPORTS_CTE_SQL + """
SELECT count(*) AS blocks FROM (SELECT DISTINCT Block FROM valid)
"""


def distinct_blocks_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch estimate of the distinct non-null block texts among valid rows."""
    return counts.distinct_estimate(_valid(spark, data_dir), "Block", "blocks_estimate")


def distinct_offences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct exact offence code texts among valid rows, null counting as one."""
    return counts.distinct_count(_valid(spark, data_dir), "FBICode", "codes")


DISTINCT_OFFENCES_SQL = REPORTS_CTE_SQL + """
SELECT count(*) AS codes FROM (SELECT DISTINCT FBICode FROM valid)
"""


def distinct_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct offence code text among valid rows (null included once)."""
    return counts.distinct_values(_valid(spark, data_dir), "FBICode")


DISTINCT_CODES_SQL = REPORTS_CTE_SQL + "SELECT DISTINCT FBICode FROM valid"


def top_offences(spark: SparkSession, data_dir: str, k: int = 6) -> DataFrame:
    """The k offence codes with the most valid incidents, in rank order."""
    return counts.top_offences(_valid(spark, data_dir), k)


TOP_OFFENCES_SQL = REPORTS_CTE_SQL + """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY count(Year) DESC, FBICode ASC NULLS LAST) AS INTEGER) AS position,
         FBICode, count(Year) AS incidents
  FROM valid GROUP BY FBICode
) WHERE position <= 6
"""


def offence_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """All offence codes by valid incident count, with their names."""
    return counts.ranked_offences(_valid(spark, data_dir), read_table(spark, data_dir, "offence_codes"))


OFFENCE_RANKING_SQL = REPORTS_CTE_SQL + """
SELECT c.position, c.FBICode, o.name, c.incidents FROM (
  SELECT CAST(row_number() OVER (ORDER BY count(Year) DESC, FBICode ASC NULLS LAST) AS INTEGER) AS position,
         FBICode, count(Year) AS incidents
  FROM valid GROUP BY FBICode
) c LEFT JOIN offence_codes o ON c.FBICode = o.code
"""


def homicide_preview(spark: SparkSession, data_dir: str, code: str = "01A", n: int = 20) -> DataFrame:
    """The first n valid homicide rows by numeric ID, then source file, for inspection."""
    rows = _valid(spark, data_dir).filter(F.col("FBICode") == code)
    order = [F.col("ID").try_cast("bigint").asc_nulls_last(), F.col("source_file").asc(), F.col("ID").asc()]
    head = top_rows(rows, order, n)
    return head.select(
        F.col("position").cast("int"), "ID", "Date", "Block", "LocationDescription", "Arrest",
        "District", "Latitude", "Longitude",
    )


HOMICIDE_PREVIEW_SQL = REPORTS_CTE_SQL + """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY TRY_CAST(ID AS BIGINT) ASC NULLS LAST, source_file, ID) AS INTEGER) AS position,
         ID, Date, Block, LocationDescription, Arrest, District, Latitude, Longitude
  FROM valid WHERE FBICode = '01A'
) WHERE position <= 20
"""


def arrest_offence_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """The offences of each arrest outcome by number of incidents, with their names."""
    ranked = counts.ranked_by_outcome(offence_arrest_counts(spark, data_dir))
    named = with_offence_names(ranked, read_table(spark, data_dir, "offence_codes"))
    return named.select("outcome", "position", "FBICode", "name", "incidents")


ARREST_OFFENCE_RANKING_SQL = REPORTS_CTE_SQL + """
SELECT outcome, CAST(row_number() OVER (PARTITION BY outcome ORDER BY incidents DESC, FBICode ASC NULLS LAST) AS INTEGER)
         AS position, FBICode, name, incidents
FROM (
  SELECT CASE WHEN Arrest = 'True' THEN 'arrest' ELSE 'no_arrest' END AS outcome, FBICode, count(Year) AS incidents
  FROM valid WHERE Arrest IN ('True', 'False') GROUP BY ALL
) LEFT JOIN offence_codes ON FBICode = code
"""


def current_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per incident record, as the latest extract that holds it has it."""
    return reports.latest_records([read_table(spark, data_dir, t) for t in REPORT_TABLES])


def offence_code_lookup(spark: SparkSession, data_dir: str, names: list[str] | None = None) -> DataFrame:
    """Codes for a list of offence names; fails naming any name that is not known.

    Without a list, the names of the five bar-chart offences are looked up.
    """
    offence_codes = read_table(spark, data_dir, "offence_codes")
    if names is None:
        rows = offence_codes.filter(F.col("code").isin(BAR_CODES)).select("name").collect()
        names = [r["name"] for r in rows]
    return lookups.offence_codes_for_names(offence_codes, names)


OFFENCE_CODE_LOOKUP_SQL = """
SELECT name, code FROM offence_codes WHERE code IN ('06', '08B', '14', '18', '26')
"""


def location_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every place text of the reports with its quote-stripped form, vocabulary id and rows."""
    return lookups.location_encoding(read_reports(spark, data_dir), read_table(spark, data_dir, "location_vocab"))


LOCATION_ENCODING_SQL = REPORTS_CTE_SQL + """
SELECT r.LocationDescription, r.stripped, v.location_id, r.rows FROM (
  SELECT LocationDescription, replace(LocationDescription, '"', '') AS stripped, count(*) AS rows
  FROM reports GROUP BY LocationDescription
) r LEFT JOIN location_vocab v ON r.stripped = v.location
"""


# --- chart tables ------------------------------------------------------------------------

def offence_points(spark: SparkSession, data_dir: str, code: str = "16") -> DataFrame:
    """Map points of one offence's valid incidents."""
    return charts.offence_points(_valid(spark, data_dir), code)


OFFENCE_POINTS_SQL = REPORTS_CTE_SQL + "SELECT ID, lon, lat FROM valid WHERE FBICode = '16'"


def multi_offence_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """One map layer of homicide, robbery and prostitution with a series value each."""
    return charts.multi_offence_points(_valid(spark, data_dir))


MULTI_OFFENCE_POINTS_SQL = REPORTS_CTE_SQL + """
SELECT ID, lat, lon,
       CAST(CASE WHEN FBICode = '16' THEN 16.0 WHEN FBICode = '03' THEN 3.0 ELSE 1.0 END AS DOUBLE) AS series
FROM valid WHERE FBICode IN ('01A', '03', '16')
"""


def district_points(spark: SparkSession, data_dir: str, code: str = "03") -> DataFrame:
    """Robbery points with their numeric police district."""
    return charts.district_points(_valid(spark, data_dir), code)


DISTRICT_POINTS_SQL = REPORTS_CTE_SQL + """
SELECT ID, lon, lat, TRY_CAST(District AS DOUBLE) AS district FROM valid WHERE FBICode = '03'
"""


def yearly_series(spark: SparkSession, data_dir: str, code: str | None = None) -> DataFrame:
    """Yearly trend line of valid coded incidents in thousands, in year order."""
    return charts.yearly_series(_valid(spark, data_dir), code)


YEARLY_SERIES_SQL = REPORTS_CTE_SQL + """
SELECT CAST(row_number() OVER (ORDER BY Year) AS INTEGER) AS position, Year AS year,
       count(FBICode) / 1000.0 AS thousands
FROM valid WHERE Year IS NOT NULL GROUP BY Year
"""


def arrest_bars(spark: SparkSession, data_dir: str, codes: list[str] | None = None) -> DataFrame:
    """Arrest and no-arrest bar heights for the five leading offences, with names."""
    return counts.arrest_bars(
        _valid(spark, data_dir), read_table(spark, data_dir, "offence_codes"), codes or BAR_CODES
    )


ARREST_BARS_SQL = REPORTS_CTE_SQL + """
, grid AS (
  SELECT outcome, code FROM (VALUES ('arrest'), ('no_arrest')) o(outcome),
                            (VALUES ('06'), ('08B'), ('14'), ('18'), ('26')) c(code)
), bars AS (
  SELECT CASE WHEN Arrest = 'True' THEN 'arrest' ELSE 'no_arrest' END AS outcome,
         FBICode AS code, count(Year) AS incidents
  FROM valid WHERE Arrest IN ('True', 'False') GROUP BY 1, 2
)
SELECT g.outcome, g.code, o.name, coalesce(b.incidents, 0) AS incidents
FROM grid g LEFT JOIN bars b ON g.outcome = b.outcome AND g.code = b.code
LEFT JOIN offence_codes o ON g.code = o.code
"""


def offence_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid incidents per offence code and 0.01-degree map cell."""
    return charts.density_grid(_valid(spark, data_dir))


OFFENCE_DENSITY_GRID_SQL = REPORTS_CTE_SQL + """
SELECT FBICode, CAST(floor(lat * 100.0) AS BIGINT) AS lat_cell,
       CAST(floor(lon * 100.0) AS BIGINT) AS lon_cell, count(*) AS incidents
FROM valid WHERE lon IS NOT NULL AND FBICode IS NOT NULL
GROUP BY 1, 2, 3
"""


def hotspot_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each offence's busiest past map cells foretell where it happens next year."""
    return charts.hotspot_hit_rate(_valid(spark, data_dir))


HOTSPOT_HIT_RATE_SQL = REPORTS_CTE_SQL + """
, placed AS (
  SELECT FBICode, Year AS y, floor(lat * 100.0) AS a, floor(lon * 100.0) AS o
  FROM valid WHERE lon IS NOT NULL AND FBICode IS NOT NULL AND Year IS NOT NULL
), years AS (
  SELECT FBICode, y AS target, count(*) AS incidents FROM placed GROUP BY 1, 2
), past AS (
  SELECT p.FBICode, target, a, o,
         row_number() OVER (PARTITION BY p.FBICode, target ORDER BY count(*) DESC, a, o) AS place,
         count(*) OVER (PARTITION BY p.FBICode, target) AS cells
  FROM placed p JOIN years t ON p.FBICode = t.FBICode AND p.y < t.target GROUP BY 1, 2, 3, 4
), hit AS (
  SELECT q.FBICode, target, count(*) AS hits
  FROM past q JOIN placed p ON p.FBICode = q.FBICode AND p.y = q.target AND p.a = q.a AND p.o = q.o
  WHERE place <= (cells + 9) // 10 GROUP BY 1, 2
)
SELECT t.FBICode, t.target AS year, c.cells AS past_cells, (c.cells + 9) // 10 AS predicted_cells, t.incidents,
       coalesce(h.hits, 0) AS hits, coalesce(h.hits, 0) / t.incidents AS hit_rate
FROM years t JOIN (SELECT DISTINCT FBICode, target, cells FROM past) c USING (FBICode, target)
LEFT JOIN hit h USING (FBICode, target)
"""


def offence_hotspots(spark: SparkSession, data_dir: str, times: float = 3.0) -> DataFrame:
    """Connected map areas where an offence is at least ``times`` as frequent as on average."""
    return charts.hotspots(_valid(spark, data_dir), times)


OFFENCE_HOTSPOTS_SQL = REPORTS_CTE_SQL.replace("WITH", "WITH RECURSIVE", 1) + """
, cells AS (
  SELECT FBICode, CAST(floor(lat * 100.0) AS BIGINT) AS a, CAST(floor(lon * 100.0) AS BIGINT) AS o, count(*) AS n
  FROM valid WHERE lon IS NOT NULL AND FBICode IS NOT NULL GROUP BY ALL
), hot AS (
  SELECT * FROM (SELECT *, sum(n) OVER (PARTITION BY FBICode) AS total, count(*) OVER (PARTITION BY FBICode) AS k FROM cells)
  WHERE n * k >= 3 * total
), reach AS (
  SELECT FBICode, a, o, a AS a0, o AS o0 FROM hot
  UNION
  SELECT h.FBICode, h.a, h.o, r.a0, r.o0
  FROM reach r JOIN hot h ON h.FBICode = r.FBICode AND abs(h.a - r.a) <= 1 AND abs(h.o - r.o) <= 1
), owned AS (
  SELECT FBICode, a, o, min((a0, o0)) AS first FROM reach GROUP BY ALL
)
SELECT FBICode, first[1] AS lat_cell, first[2] AS lon_cell, count(*) AS cells, CAST(sum(n) AS BIGINT) AS incidents,
       CAST(sum(n) / any_value(total) AS DOUBLE) AS share
FROM owned JOIN hot USING (FBICode, a, o) GROUP BY FBICode, first
"""


def district_day_forecast(spark: SparkSession, data_dir: str, year: int = 2017) -> DataFrame:
    """Expected and actual incidents of every district on every day of ``year``."""
    return forecasts.district_days(_valid(spark, data_dir), year)
