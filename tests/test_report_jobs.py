"""Report jobs against their SQL statements, on the small and the dirty tables."""

import pytest

from blotter.operators import charts
from blotter.plans import reports as R
from tests.helpers import assert_same_rows, duckdb_rows

CASES = [
    (R.load_reports, R.LOAD_REPORTS_SQL),
    (R.valid_reports, R.VALID_REPORTS_SQL),
    (R.rejected_reports, R.REJECTED_REPORTS_SQL),
    (R.report_counts, R.REPORT_COUNTS_SQL),
    (R.arrest_counts, R.ARREST_COUNTS_SQL),
    (R.yearly_counts, R.YEARLY_COUNTS_SQL),
    (R.yearly_counts_one, R.YEARLY_COUNTS_ONE_SQL),
    (R.yearly_counts_each, R.YEARLY_COUNTS_EACH_SQL),
    (R.offence_counts, R.OFFENCE_COUNTS_SQL),
    (R.offence_arrest_counts, R.OFFENCE_ARREST_COUNTS_SQL),
    (R.arrest_rate_by_offence, R.ARREST_RATE_BY_OFFENCE_SQL),
    (R.district_month_counts, R.DISTRICT_MONTH_COUNTS_SQL),
    (R.distinct_blocks, R.DISTINCT_BLOCKS_SQL),
    (R.distinct_offences, R.DISTINCT_OFFENCES_SQL),
    (R.distinct_codes, R.DISTINCT_CODES_SQL),
    (R.top_offences, R.TOP_OFFENCES_SQL),
    (R.offence_ranking, R.OFFENCE_RANKING_SQL),
    (R.homicide_preview, R.HOMICIDE_PREVIEW_SQL),
    (R.offence_code_lookup, R.OFFENCE_CODE_LOOKUP_SQL),
    (R.location_encoding, R.LOCATION_ENCODING_SQL),
    (R.offence_points, R.OFFENCE_POINTS_SQL),
    (R.multi_offence_points, R.MULTI_OFFENCE_POINTS_SQL),
    (R.district_points, R.DISTRICT_POINTS_SQL),
    (R.yearly_series, R.YEARLY_SERIES_SQL),
    (R.arrest_bars, R.ARREST_BARS_SQL),
    (R.offence_density_grid, R.OFFENCE_DENSITY_GRID_SQL),
    (R.hotspot_hit_rate, R.HOTSPOT_HIT_RATE_SQL),
    (R.offence_hotspots, R.OFFENCE_HOTSPOTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_job_matches_sql(spark, request, tables, job, sql):
    data_dir = request.getfixturevalue(tables)
    assert_same_rows(job(spark, data_dir), sql, data_dir)


def test_touching_hot_cells_are_one_hotspot(spark):
    # A diagonal chain of five hot cells, one hot cell apart from it, and ordinary ones.
    hot = [(40 + i, i) for i in range(5)] + [(60, 3)]
    cells = [(a, o, 20) for a, o in hot] + [(80 + 2 * i, 0, 1) for i in range(40)]
    rows = [("05", f"{41 + a / 100 + 0.005:.3f}", f"{o / 100 + 0.005:.3f}") for a, o, n in cells for _ in range(n)]
    found = charts.hotspots(spark.createDataFrame(rows, "FBICode string, Latitude string, Longitude string"))
    assert sorted((r.lat_cell, r.lon_cell, r.cells, r.incidents) for r in found.collect()) == [(4140, 0, 5, 100), (4160, 3, 1, 20)]


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_forecast_covers_every_day_and_is_no_worse_than_a_constant(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    rows = R.district_day_forecast(spark, data_dir).collect()
    constant = """
, by_day AS (
  SELECT District, TRY_CAST(format('{:04d}-{:02d}-{:02d}', Year, Month, Day) AS DATE) AS day FROM valid WHERE Year IS NOT NULL
), history AS (SELECT * FROM by_day WHERE day < DATE '2017-01-01')
SELECT District, count(*) / (SELECT DATE '2017-01-01' - min(day) FROM history),
       (SELECT count(*) FROM by_day d WHERE d.District = h.District AND year(day) = 2017)
FROM history h GROUP BY District
"""
    flat = {d: (rate, n) for d, rate, n in duckdb_rows(R.REPORTS_CTE_SQL + constant, data_dir)[1]}
    assert len(rows) == len({(r.district, r.day) for r in rows}) == 365 * len(flat)
    assert sum(r.actual for r in rows) == sum(n for _, n in flat.values())
    assert all(r.expected >= 0 for r in rows)
    error = sum((r.expected - r.actual) ** 2 for r in rows)
    assert error <= 1.05 * sum((flat[r.district][0] - r.actual) ** 2 for r in rows)
