"""Jobs on patterns and data quality against their SQL statements, on small and dirty tables."""

import random
import re
from datetime import date, timedelta
from itertools import combinations

import pytest

from blotter.operators import patterns, repairs
from blotter.plans import patterns as P
from tests.helpers import assert_same_rows

CASES = [
    (P.near_repeats, P.NEAR_REPEATS_SQL),
    (P.offence_turning_points, P.OFFENCE_TURNING_POINTS_SQL),
    (P.arrest_circumstances, P.ARREST_CIRCUMSTANCES_SQL),
    (P.extract_audit, P.EXTRACT_AUDIT_SQL),
    (P.restore_areas, P.RESTORE_AREAS_SQL),
]
INCIDENT = "ID string, District string, Ward string, CommunityArea string, XCoordinate string, YCoordinate string"


@pytest.mark.parametrize("data", ["sf0001", "sf001", "odd"])
@pytest.mark.parametrize("job, sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_its_sql(spark, request, job, sql, data):
    folder = request.getfixturevalue(data)
    assert_same_rows(job(spark, folder), sql, folder)


def test_restored_areas_are_joined_without_copying_them_to_every_task(spark):
    rows = [("1", "7.0", "2.0", "3.0", "1000.0", "1000.0"), ("2", None, "5.0", "", "1010.0", "1000.0"), ("3", None, "4.0", "6.0", None, "1000.0")]
    restored = repairs.restore_areas(spark.createDataFrame(rows, INCIDENT), 1320.0)
    assert "BroadcastHashJoin" not in restored._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, restored.collect())) == [
        ("1", "7.0", "2.0", "3.0", None, None, None),
        ("2", "7.0", "5.0", "3.0", "1", None, "1"),
        ("3", None, "4.0", "6.0", None, None, None),
    ]


@pytest.mark.parametrize("seed", [1, 2])
def test_areas_come_from_the_nearest_incident_that_has_them(spark, seed):
    """Made-up incidents, many in one place or equally near, against a search through all of them."""
    draw = random.Random(seed)
    at = lambda: draw.choice([None, "", "0", "x", *["5.0", "1000", "1000.0", "1002", "1010", "1019.5", "1150", "2200", "3519"] * 3])
    rows = [(str(i), *[draw.choice([None, "", f"{c}{i}"]) for c in "dwc"], at(), at()) for i in range(150)] + [(None, None, "w", "", "1000", "1000")]
    place = lambda row: tuple(float(v) if v and v[0].isdigit() and float(v) > 0 else None for v in row[4:])

    def nearest(row, i):
        if row[i] or None in place(row):
            return row[i], None
        apart = lambda other: sum((a - b) ** 2 for a, b in zip(place(row), place(other), strict=True))
        known = [(apart(r), r[0] or "", r[i], r[0]) for r in rows if r[i] and None not in place(r) and apart(r) <= 1320**2]
        return min(known)[2:] if known else (row[i], None)

    restored = repairs.restore_areas(spark.createDataFrame(rows, INCIDENT)).collect()
    areas = {row[0]: [nearest(row, i) for i in (1, 2, 3)] for row in rows}
    assert {r[0]: [*zip(r[1:4], r[4:7], strict=True)] for r in restored} == areas
    assert len(restored) == len(rows)
    assert repairs.restore_areas(spark.createDataFrame([], INCIDENT)).count() == 0


def test_a_place_is_stored_once_for_all_areas(spark, monkeypatch):
    stored, cut = [], repairs.cut_lineage
    monkeypatch.setattr(repairs, "cut_lineage", lambda df: stored.append(cut(df)) or stored[-1])
    rows = [(str(i), "1.0", "2.0", "3.0" if i else None, f"{1000 + i}", "1000") for i in range(20)]
    repairs.restore_areas(spark.createDataFrame(rows, INCIDENT))
    assert max(df.count() for df in stored) == len(rows)


@pytest.mark.parametrize("seed", [1, 2])
def test_near_repeats_count_every_pair_once(spark, seed):
    """Made-up incidents, many in one cell or on one day, against a count of all pairs."""
    draw = random.Random(seed)
    at = lambda: draw.choice([-2.5, -1.5, -0.5, 0.5, 0.7, 1.5, 6.5])
    rows = [(draw.choice("aab"), date(2020, 2, 20) + timedelta(draw.choice([0, 0, 1, 6, 7, 13, 14, 20, 27, 28, 90])), at(), at()) for _ in range(120)]
    rows.append(("alone", date(2020, 1, 1), 0.5, 0.5))
    expected = {}
    for code in "ab":
        pairs = [
            (abs((x[1] - y[1]).days) // 7 + 1, all(abs(x[i] // 1 - y[i] // 1) <= 1 for i in (2, 3)))
            for x, y in combinations([r for r in rows if r[0] == code], 2)
        ]
        near = [week for week, is_near in pairs if is_near]
        for week in (1, 2, 3, 4):
            by_chance = len(near) * sum(w == week for w, _ in pairs) / len(pairs)
            expected[code, week] = (near.count(week), pytest.approx(by_chance))
    found = patterns.near_repeats(spark.createDataFrame(rows, "FBICode string, day date, lat double, lon double"), 4, 1).collect()
    assert {(r.FBICode, r.week): (r.pairs, r.expected) for r in found} == expected


def test_cells_are_sent_to_half_of_their_neighbours(spark):
    rows = [("a", date(2020, 1, 1), 0.5, 0.5)]
    found = patterns.near_repeats(spark.createDataFrame(rows, "FBICode string, day date, lat double, lon double"))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    sent = next(line for line in plan.splitlines() if "Generate explode([[" in line)
    assert len(re.findall(r"\[-?\d+,-?\d+\]", sent)) == 5
