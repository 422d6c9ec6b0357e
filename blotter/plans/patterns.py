"""Named jobs on patterns in the incidents and on the quality of the extracts, with SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions import arrest_label, calendar_day, hour_of_day
from blotter.operators import patterns, repairs, reports
from blotter.plans.reports import REPORTS_CTE_SQL, current_incidents
from blotter.sources.tables import read_reports, read_table


def _dated_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One valid row per incident record, with its offence code, coordinates and calendar day."""
    valid = reports.with_coordinates(reports.valid(current_incidents(spark, data_dir)))
    return valid.withColumn("day", calendar_day("Date")).where("day IS NOT NULL AND FBICode IS NOT NULL")


DATED_INCIDENTS_SQL = REPORTS_CTE_SQL + """
, latest AS (
  SELECT * FROM enriched QUALIFY row_number() OVER (PARTITION BY ID ORDER BY source_file DESC) = 1
), incidents AS (
  SELECT *, TRY_CAST(Latitude AS DOUBLE) AS lat, TRY_CAST(Longitude AS DOUBLE) AS lon,
         TRY_CAST(printf('%04d-%02d-%02d', Year, Month, Day) AS DATE) AS at_day
  FROM latest
  WHERE Longitude IS NOT NULL AND District IS NOT NULL AND FBICode IS NOT NULL AND TRY_CAST(Latitude AS DOUBLE) > 40
    AND isfinite(TRY_CAST(Latitude AS DOUBLE)) AND TRY_CAST(printf('%04d-%02d-%02d', Year, Month, Day) AS DATE) IS NOT NULL
)
"""


def near_repeats(spark: SparkSession, data_dir: str, weeks: int = 4) -> DataFrame:
    """How much likelier than by chance another incident of an offence follows nearby, per week."""
    return patterns.near_repeats(_dated_incidents(spark, data_dir).where("lon IS NOT NULL"), weeks)


NEAR_REPEATS_SQL = DATED_INCIDENTS_SQL + """
, placed AS (
  SELECT ID, FBICode, at_day, floor(lat * 1000) AS a, floor(lon * 1000) AS o FROM incidents WHERE lon IS NOT NULL
), pairs AS (
  SELECT x.FBICode, abs(x.at_day - y.at_day) // 7 + 1 AS week, abs(x.a - y.a) <= 1 AND abs(x.o - y.o) <= 1 AS near, count(*) AS n
  FROM placed x JOIN placed y ON x.FBICode = y.FBICode AND x.ID < y.ID GROUP BY ALL
), counted AS (
  SELECT FBICode, w.week, coalesce(sum(n) FILTER (near AND p.week = w.week), 0) AS pairs,
         coalesce(sum(n) FILTER (near), 0) * coalesce(sum(n) FILTER (p.week = w.week), 0) / sum(n) AS expected
  FROM pairs p, (VALUES (1), (2), (3), (4)) w(week) GROUP BY ALL
)
SELECT FBICode, week, CAST(pairs AS BIGINT) AS pairs, expected, CASE WHEN expected > 0 THEN pairs / expected END AS ratio FROM counted
"""


def offence_turning_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """The month in which each offence's level changed most in each police district."""
    return patterns.turning_points(_dated_incidents(spark, data_dir))


OFFENCE_TURNING_POINTS_SQL = DATED_INCIDENTS_SQL + """
, months AS (
  SELECT unnest(generate_series(min(date_trunc('month', at_day)) + INTERVAL 12 MONTH,
                                max(date_trunc('month', at_day)) - INTERVAL 11 MONTH, INTERVAL 1 MONTH))::DATE AS since FROM incidents
), compared AS (
  SELECT District, FBICode, since, count(*) FILTER (at_day < since) AS before, count(*) FILTER (at_day >= since) AS after
  FROM months JOIN incidents ON at_day >= since - INTERVAL 12 MONTH AND at_day < since + INTERVAL 12 MONTH GROUP BY ALL
)
SELECT District, FBICode, since AS month, before, after, (after - before) * (after - before) / (after + before) AS score FROM compared
QUALIFY row_number() OVER (PARTITION BY District, FBICode ORDER BY score DESC, since) = 1
"""


def arrest_circumstances(spark: SparkSession, data_dir: str, least: int = 200) -> DataFrame:
    """Combinations of offence, place, area and hour with their arrest rates, and those of their parts."""
    rows = reports.valid(read_reports(spark, data_dir)).withColumns({"Hour": hour_of_day("Date"), "label": arrest_label("Arrest")})
    return patterns.arrest_circumstances(rows.where(F.col("label").isNotNull()), least)


ARREST_CIRCUMSTANCES_SQL = REPORTS_CTE_SQL + """
, timed AS (
  SELECT FBICode AS a, LocationDescription AS b, CommunityArea AS c, Ward AS d, Arrest = 'True' AS arrest,
         CASE WHEN regexp_full_match(substr(Date, 12, 2), '0[1-9]|1[0-2]') AND right(Date, 2) IN ('AM', 'PM')
              THEN CAST(substr(Date, 12, 2) AS INTEGER) % 12 + CASE right(Date, 2) WHEN 'PM' THEN 12 ELSE 0 END END AS e
  FROM valid WHERE Arrest IN ('True', 'False')
), found AS (
  SELECT a, b, c, d, e, count(*) AS incidents, count(*) FILTER (arrest) AS arrests, arrests / incidents AS rate,
         GROUPING(a, b, c, d, e) AS left_out
  FROM timed GROUP BY CUBE (a, b, c, d, e)
  HAVING incidents * 200 >= (SELECT count(*) FROM timed)
     AND left_out = (a IS NULL)::INT * 16 + (b IS NULL)::INT * 8 + (c IS NULL)::INT * 4 + (d IS NULL)::INT * 2 + (e IS NULL)::INT
)
SELECT f.a AS FBICode, f.b AS LocationDescription, f.c AS CommunityArea, f.d AS Ward, f.e AS Hour,
       f.incidents, f.arrests, f.rate, max(p.rate) AS part_rate
FROM found f JOIN found p ON bit_count(xor(p.left_out, f.left_out)) = 1 AND p.left_out > f.left_out
 AND (p.a IS NULL OR p.a = f.a) AND (p.b IS NULL OR p.b = f.b) AND (p.c IS NULL OR p.c = f.c)
 AND (p.d IS NULL OR p.d = f.d) AND (p.e IS NULL OR p.e = f.e)
GROUP BY ALL
"""


def extract_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing and unusable values of every extract file, column by column."""
    read = lambda name: read_table(spark, data_dir, name)
    return repairs.extract_audit(read_reports(spark, data_dir), read("offence_codes"), read("location_vocab"))


def _audited(column: str, usable: str) -> str:
    return f"SELECT source_file, '{column}' AS column_name, {column} AS value, {usable} AS usable FROM enriched_texts"


def _number(column: str) -> str:
    decimal = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return f"regexp_full_match({column}, '{decimal}') AND isfinite(TRY_CAST({column} AS DOUBLE))"


EXTRACT_AUDIT_SQL = REPORTS_CTE_SQL + f"""
, enriched_texts AS (SELECT e.* EXCLUDE (Year, Day), r.Year, e.Year AS y, e.Day AS d
                     FROM (SELECT *, row_number() OVER () AS i FROM enriched) e POSITIONAL JOIN (SELECT Year FROM reports) r)
, texts AS (
{' UNION ALL '.join([
    _audited("Date", "TRY_CAST(printf('%04d-%02d-%02d', y, Month, d) AS DATE) IS NOT NULL"),
    _audited("FBICode", "FBICode IN (SELECT code FROM offence_codes)"),
    _audited("LocationDescription", "replace(LocationDescription, '\"', '') IN (SELECT location FROM location_vocab)"),
    *[_audited(c, f"{c} IN ('True', 'False')") for c in ("Arrest", "Domestic")],
    *[_audited(c, _number(c) + (" AND TRY_CAST(Latitude AS DOUBLE) > 40" if c == "Latitude" else "")) for c in repairs.AUDITED_NUMBERS],
])}
), states AS (
  SELECT source_file, column_name, value, coalesce(value, '') = '' AS missing, coalesce(value, '') <> '' AND NOT coalesce(usable, false) AS bad FROM texts
), worst AS (
  SELECT source_file, column_name, value FROM states WHERE bad GROUP BY 1, 2, 3
  QUALIFY row_number() OVER (PARTITION BY source_file, column_name ORDER BY count(*) DESC, value) = 1
)
SELECT s.source_file, s.column_name, count(*) AS report_rows, count(*) FILTER (missing) AS missing,
       count(*) FILTER (bad) AS unusable, any_value(w.value) AS commonest
FROM states s LEFT JOIN worst w ON w.source_file = s.source_file AND w.column_name = s.column_name GROUP BY 1, 2
"""


def restore_areas(spark: SparkSession, data_dir: str, limit: float = 1320.0) -> DataFrame:
    """Every incident with its areas, missing ones taken from the nearest incident that has them."""
    return repairs.restore_areas(current_incidents(spark, data_dir), limit)


_AREAS = {"District": "district_from", "Ward": "ward_from", "CommunityArea": "community_area_from"}
_NEAREST = ", ".join(
    f"""n_{c} AS (
  SELECT m.ID, k.ID AS from_id, k.{c} AS value FROM latest_placed m JOIN latest_placed k
    ON coalesce(m.{c}, '') = '' AND coalesce(k.{c}, '') <> '' AND (m.x - k.x) ** 2 + (m.y - k.y) ** 2 <= 1320 ** 2
  QUALIFY row_number() OVER (PARTITION BY m.ID ORDER BY (m.x - k.x) ** 2 + (m.y - k.y) ** 2, k.ID) = 1)"""
    for c in _AREAS
)

RESTORE_AREAS_SQL = DATED_INCIDENTS_SQL + f"""
, latest_placed AS (
  SELECT *, TRY_CAST(XCoordinate AS DOUBLE) AS x, TRY_CAST(YCoordinate AS DOUBLE) AS y FROM latest
  WHERE {_number("XCoordinate")} AND {_number("YCoordinate")} AND TRY_CAST(XCoordinate AS DOUBLE) > 0 AND TRY_CAST(YCoordinate AS DOUBLE) > 0
), {_NEAREST}
SELECT l.ID, {', '.join(f'coalesce(n_{c}.value, l.{c}) AS {c}' for c in _AREAS)}, {', '.join(f'n_{c}.from_id AS {name}' for c, name in _AREAS.items())}
FROM latest l {' '.join(f'LEFT JOIN n_{c} ON n_{c}.ID = l.ID' for c in _AREAS)}
"""
