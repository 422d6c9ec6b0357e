"""Edge cases on small rows built here, one changed thing at a time."""

import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from blotter.functions import date_parts, rejection_reason, valid_location
from blotter.operators import counts, evaluation, reports
from blotter.operators.ordering import with_global_position
from blotter.sources import extracts, training_file
from blotter.sources.tables import REPORT_COLUMNS, union_by_name


def report_rows(spark, rows: list[dict]):
    """Report rows with every raw column as text; unspecified columns take valid defaults."""
    base = {c: None for c in REPORT_COLUMNS}
    base.update({
        "ID": "1", "Date": "03/07/2005 11:30:00 PM", "District": "11.0", "Latitude": "41.8",
        "Longitude": "-87.6", "FBICode": "06", "Arrest": "True", "Year": "2005", "Block": "001XX A ST",
        "source_file": "f.csv",
    })
    data = [{**base, **r} for r in rows]
    schema = ", ".join(f"{c} string" for c in REPORT_COLUMNS)
    return spark.createDataFrame([tuple(d[c] for c in REPORT_COLUMNS) for d in data], schema)


@pytest.mark.parametrize(
    "date,expected",
    [
        ("03/07/2005 11:30:00 PM", (3, 7, 2005)),
        (None, (None, None, None)),
        ("Date", (None, None, None)),
        ("3/7/2005 9:05 PM", (None, None, None)),
        ("03/07/05", (None, None, None)),
        ("2005-03-07T21:05:00", (None, None, None)),
        ("13/45/2003 10:00:00 AM", (13, 45, 2003)),
    ],
)
def test_date_parts(spark, date, expected):
    df = spark.createDataFrame([(date,)], "Date string")
    m, d, y = date_parts("Date")
    assert tuple(df.select(m, d, y).first()) == expected


def test_texts_are_matched_once_for_a_date_part_and_a_location(spark):
    patterns = lambda column: str(column).upper().count("RLIKE")
    assert [patterns(part) for part in date_parts("Date")] == [1, 1, 1]
    assert patterns(valid_location()) == 1


def test_any_character_may_part_a_date(spark):
    df = spark.createDataFrame([("03\n07\n2005",), ("\n03/07/2005",)], "Date string")
    assert [tuple(r) for r in df.select(*date_parts("Date")).collect()] == [(3, 7, 2005), (None, None, None)]


def test_enrich_replaces_year_and_builds_key(spark):
    df = report_rows(spark, [{"Year": "1999"}, {"District": None, "Date": None}])
    out = reports.enrich(df).select("Year", "Month", "Day", "DistrictMonth").collect()
    assert tuple(out[0]) == (2005, 3, 7, "11.0 3 2005")
    assert tuple(out[1]) == (None, None, None, "null null null")


@pytest.mark.parametrize(
    "lat,kept,reason",
    [
        ("40.5", True, None),
        ("40", False, "low_latitude"),
        ("36.6", False, "low_latitude"),
        ("NaN", False, "bad_latitude"),
        ("junk", False, "bad_latitude"),
        ("Infinity", False, "bad_latitude"),
        (None, False, "no_latitude"),
    ],
)
def test_valid_location(spark, lat, kept, reason):
    df = report_rows(spark, [{"Latitude": lat}])
    row = df.select(valid_location().alias("v"), rejection_reason().alias("r")).first()
    assert bool(row["v"]) is kept
    assert row["r"] == reason


def test_reason_order(spark):
    df = report_rows(spark, [
        {"Latitude": None, "Longitude": None},
        {"Longitude": None, "District": None},
        {"District": None, "Latitude": "junk"},
    ])
    assert [r[0] for r in df.select(rejection_reason()).collect()] == ["no_latitude", "no_longitude", "no_district"]


def test_null_district_key_and_valid_drop(spark):
    df = report_rows(spark, [{"District": None}])
    assert reports.enrich(df).first()["DistrictMonth"].startswith("null ")
    assert reports.valid(df).count() == 0


def test_arrest_outcomes_are_exact(spark):
    df = report_rows(spark, [{"Arrest": a} for a in ["True", "False", "true", "yes", "Y", None]])
    assert tuple(counts.arrest_counts(df).first()) == (1, 1)


def test_null_code_groups_and_unknown_code_name(spark):
    df = reports.enrich(report_rows(spark, [{"FBICode": None}, {"FBICode": "99"}, {"FBICode": "06"}]))
    codes = spark.createDataFrame([("06", "Larceny")], "code string, name string")
    ranked = {r["FBICode"]: r for r in counts.ranked_offences(df, codes).collect()}
    assert set(ranked) == {None, "99", "06"}
    assert ranked["99"]["name"] is None and ranked["06"]["name"] == "Larceny"
    assert counts.yearly_counts(df).first()["incidents"] == 2


def test_ties_go_to_lower_code_with_null_last(spark):
    df = reports.enrich(report_rows(spark, [{"FBICode": c} for c in ["08B", "06", None, "14", "14"]]))
    top = [(r["position"], r["FBICode"]) for r in counts.top_offences(df, 4).orderBy("position").collect()]
    assert top == [(1, "14"), (2, "06"), (3, "08B"), (4, None)]


def test_union_by_name_aligns_reordered_columns(spark):
    a = spark.createDataFrame([("1", "x")], "ID string, Block string")
    b = spark.createDataFrame([("y", "2", "PHONE")], "Block string, ID string, ReportedVia string")
    rows = union_by_name([a, b], ("ID", "Block", "ReportedVia")).collect()
    assert [tuple(r) for r in rows] == [("1", "x", None), ("2", "y", "PHONE")]


def lines_frame(spark, files: dict[str, list[str]]):
    rows = [(f, i + 1, line) for f, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def test_extract_parsing(spark):
    header = "ID,Place,Code"
    lines = lines_frame(spark, {
        "a.csv": [
            header,
            '1,"SCHOOL, PUBLIC, BUILDING",06',
            '2,"CTA ""L"" TRAIN",06',
            "",
            header,
            "3,,06",
            '4,"",06',
            "5,x",
            "6,x,06,extra",
            "7, ,06",
        ],
        "b.csv": ["Code,ID\r", "18,8\r"],
    })
    parsed = {r["ID"]: r for r in extracts.parse_report_files(lines).collect()}
    assert set(parsed) == {"1", "2", "3", "4", "7", "8"}
    assert parsed["1"]["Place"] == "SCHOOL, PUBLIC, BUILDING"
    assert parsed["2"]["Place"] == 'CTA "L" TRAIN'
    assert parsed["3"]["Place"] is None and parsed["4"]["Place"] is None
    assert parsed["8"]["Code"] == "18" and parsed["8"]["Place"] is None
    complete = {r["ID"] for r in extracts.complete_lines(lines).collect()}
    assert complete == {"1", "2", "7", "8"}


def test_file_layouts_keep_repeated_names(spark):
    lines = lines_frame(spark, {"a.csv": ["ID,ID,Code", "1,2,3"]})
    got = sorted(tuple(r) for r in extracts.file_layouts(lines).collect())
    assert got == [("a.csv", "Code", 2), ("a.csv", "ID", 0), ("a.csv", "ID", 1)]


def test_training_file_written_once(spark):
    target = os.path.join(tempfile.mkdtemp(prefix="tf-"), "out")
    rows = spark.createDataFrame(
        [("a.csv", 2, 1.0, 2.0, 3.0, 4.0, 5.0, 2.0, 7.0, 8.0, 2005.0)],
        "file_name string, line_no long, location_id double, beat double, district double, ward double, "
        "community_area double, class_id double, x_coordinate double, y_coordinate double, year double",
    )
    assert training_file.write_training_file(spark, rows, target) == "written"
    assert training_file.write_training_file(spark, rows, target) == "skipped"
    assert training_file.read_training_rows(spark, target).count() == 1
    scanned = training_file.labelled_csv_scan(spark, f"{target}/numbers").first()
    assert scanned["label"] == 2.0
    assert scanned["features"] == [1.0, 2.0, 3.0, 4.0, 5.0, 7.0, 8.0, 2005.0]
    assert scanned["onehot"] == [0.0, 0.0, 1.0, 0.0]
    stopped = os.path.join(tempfile.mkdtemp(prefix="tf-"), "out")
    os.makedirs(stopped)
    with pytest.raises(training_file.IncompleteOutputError):
        training_file.write_training_file(spark, rows, stopped)


@pytest.mark.parametrize("partitions", [1, 3, 16])
def test_global_position_is_a_permutation_in_order(spark, partitions):
    rng = random.Random(partitions)
    values = [(rng.randint(0, 50), i) for i in range(500)]
    df = spark.createDataFrame(values, "v int, k int").repartition(7)
    out = with_global_position(df, [F.col("v"), F.col("k")], partitions=partitions).collect()
    assert sorted(r["position"] for r in out) == list(range(1, 501))
    ordered = [(r["v"], r["k"]) for r in sorted(out, key=lambda r: r["position"])]
    assert ordered == sorted(values)


def brute_auc(pairs):
    pos = [s for y, s in pairs if y == 1]
    neg = [s for y, s in pairs if y == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_exact_auc_matches_pair_count(spark, seed):
    rng = random.Random(seed)
    pairs = [(rng.randint(0, 1), rng.choice([0.1, 0.2, 0.25, 0.5, 0.9]) if rng.random() < 0.5 else rng.random())
             for _ in range(300)]
    df = spark.createDataFrame([(float(y), s) for y, s in pairs], "label double, score double")
    assert evaluation.roc_auc(df).first()["auc"] == pytest.approx(brute_auc(pairs), abs=1e-12)


def test_auc_null_with_one_label(spark):
    df = spark.createDataFrame([(1.0, 0.3), (1.0, 0.6)], "label double, score double")
    assert evaluation.roc_auc(df).first()["auc"] is None


def test_never_predicted_class_scores_zero(spark):
    df = spark.createDataFrame([("a", "a"), ("b", "a"), ("c", "c")], "label string, prediction string")
    report = {r["code"]: r for r in evaluation.class_report(df).collect()}
    assert report["b"]["precision"] == 0.0 and report["b"]["f1"] == 0.0 and report["b"]["predicted"] == 0
    assert report["a"]["precision"] == 0.5 and report["a"]["recall"] == 1.0
    assert report["a"]["accuracy"] == pytest.approx(2 / 3)
    f1 = evaluation.weighted_f1(evaluation.class_report(df)).first()["weighted_f1"]
    assert f1 == pytest.approx((2 / 3 + 0 + 1) / 3)


def test_place_mode_ties_go_to_smaller_code(spark):
    train = spark.createDataFrame(
        [("P", "14"), ("P", "06"), ("Q", "18")], "LocationDescription string, FBICode string"
    )
    test = spark.createDataFrame([("P", "06"), ("R", "14")], "LocationDescription string, FBICode string")
    got = {r["label"]: r["prediction"] for r in evaluation.mode_predictions(test, train).collect()}
    assert got == {"06": "06", "14": "06"}


def test_approximate_distinct_within_five_percent(spark):
    df = spark.range(20000).select((F.col("id") % 5000).cast("string").alias("Block"))
    estimate = counts.distinct_estimate(df, "Block", "n").first()["n"]
    assert abs(estimate - 5000) <= 0.05 * 5000


def test_plans_stay_in_the_jvm_without_cross_joins(spark, sf001):
    from blotter.plans import extracts as X
    from blotter.plans import features as P
    from blotter.plans import reports as R

    jobs = (
        R.district_month_counts, R.offence_ranking, R.arrest_bars, R.location_encoding,
        R.offence_density_grid, R.homicide_preview, X.parse_report_files, X.ingest_counts,
        X.exact_split, P.arrest_examples, P.roc_auc, P.class_report,
    )
    banned = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")
    for job in jobs:
        plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert not [b for b in banned if b in plan], job.__name__


def test_csv_extracts_round_trip_by_name(spark):
    from blotter.sources.csv_files import read_report_csvs, write_report_csv

    base = tempfile.mkdtemp(prefix="csv-")
    # Made-up incident rows; the second extract orders its columns differently.
    first = spark.createDataFrame(
        [("1", "SCHOOL, PUBLIC, BUILDING", "06"), ("2", 'CTA "L" TRAIN', None)],
        "ID string, LocationDescription string, FBICode string",
    )
    second = spark.createDataFrame([("18", "3", "PHONE")], "FBICode string, ID string, ReportedVia string")
    write_report_csv(first.coalesce(1), os.path.join(base, "a"))
    write_report_csv(second.coalesce(1), os.path.join(base, "b"))
    got = read_report_csvs(spark, [os.path.join(base, "a"), os.path.join(base, "b")], ["a.csv", "b.csv"])
    rows = {r["ID"]: r for r in got.collect()}
    assert rows["1"]["LocationDescription"] == "SCHOOL, PUBLIC, BUILDING"
    assert rows["2"]["LocationDescription"] == 'CTA "L" TRAIN' and rows["2"]["FBICode"] is None
    assert rows["3"]["FBICode"] == "18" and rows["3"]["ReportedVia"] == "PHONE"
    assert rows["3"]["source_file"] == "b.csv" and rows["1"]["ReportedVia"] is None


def test_enriched_table_prunes_years(spark, sf0001):
    from blotter.plans import reports as R
    from blotter.sources.tables import read_enriched

    out = os.path.join(tempfile.mkdtemp(prefix="enriched-"), "t")
    full = R.load_reports(spark, sf0001, out_dir=out)
    some = read_enriched(spark, out, [2005, 2006])
    plan = some._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [Year" in plan and "2005" in plan
    assert some.count() == full.filter(F.col("Year").isin(2005, 2006)).count()


def test_five_classes_widen_onehot(spark):
    from blotter.operators.training_rows import onehot

    df = spark.createDataFrame([(4.0,)], "class_id double")
    assert df.select(onehot(F.col("class_id"), 5)).first()[0] == [0.0, 0.0, 0.0, 0.0, 1.0]


def test_offence_lookup_ignores_case_and_blanks_and_names_unknowns(spark):
    from blotter.operators.lookups import UnknownOffenceError, offence_codes_for_names

    codes = spark.createDataFrame([("06", "Larceny / theft"), ("14", "Vandalism")], "code string, name string")
    got = {r["name"]: r["code"] for r in offence_codes_for_names(codes, ["  larceny / THEFT ", "Vandalism"]).collect()}
    assert got == {"  larceny / THEFT ": "06", "Vandalism": "14"}
    with pytest.raises(UnknownOffenceError, match="Larcent"):
        offence_codes_for_names(codes, ["Vandalism", "Larcent"])


def test_rejected_and_valid_rows_make_up_all_rows(spark, odd):
    from blotter.plans import reports as R

    total = R.report_counts(spark, odd).first()["total_rows"]
    assert R.valid_reports(spark, odd).count() + R.rejected_reports(spark, odd).count() == total


def test_block_estimate_ignores_repeats_and_is_close(spark, sf001):
    from blotter.sources.tables import read_reports

    valid = reports.valid(read_reports(spark, sf001))
    once = counts.distinct_estimate(valid, "Block", "n").first()["n"]
    twice = counts.distinct_estimate(valid.unionByName(valid).repartition(5), "Block", "n").first()["n"]
    exact = valid.filter(F.col("Block").isNotNull()).select("Block").distinct().count()
    assert once == twice
    assert abs(once - exact) <= 0.05 * exact


def test_yearly_series_for_one_code(spark, sf001):
    from blotter.plans import reports as R

    series = {r["year"]: r["thousands"] for r in R.yearly_series(spark, sf001, code="03").collect()}
    one = {r["year"]: r["incidents"] for r in R.yearly_counts_one(spark, sf001, code="03").collect() if r["year"]}
    assert series == {y: n / 1000.0 for y, n in one.items()}


def test_preview_orders_ids_as_numbers(spark):
    from blotter.operators.ordering import top_rows

    df = report_rows(spark, [{"ID": i, "FBICode": "01A"} for i in ["10", "9", "100", "9"]])
    order = [F.col("ID").try_cast("bigint").asc_nulls_last(), F.col("ID").asc(), F.col("source_file").asc()]
    got = [(r["position"], r["ID"]) for r in top_rows(df, order, 3).orderBy("position").collect()]
    assert got == [(1, "9"), (2, "9"), (3, "10")]


def test_location_encoding_strips_quotes_and_keeps_null_text(spark):
    from blotter.operators.lookups import location_encoding

    df = report_rows(spark, [{"LocationDescription": v} for v in ['TRANSIT "EL" CAR', "null", None, "", "null"]])
    vocab = spark.createDataFrame([("TRANSIT EL CAR", 0), ("null", 1)], "location string, location_id long")
    got = {r["LocationDescription"]: (r["stripped"], r["location_id"], r["rows"]) for r in location_encoding(df, vocab).collect()}
    assert got == {
        'TRANSIT "EL" CAR': ("TRANSIT EL CAR", 0, 1),
        "null": ("null", 1, 2),
        None: (None, None, 1),
        "": ("", None, 1),
    }


def test_ingest_counts_list_files_without_kept_lines(spark):
    from blotter.operators.training_rows import ingest_counts, training_rows

    header = "ID,LocationDescription,Beat,District,Ward,CommunityArea,FBICode,XCoordinate,YCoordinate,Year"
    lines = lines_frame(spark, {
        "a.csv": [header, '1,"CTA ""L"" TRAIN",0421,4.0,8.0,14.0,06,1176927.0,1918790.0,2001'],
        "b.csv": [header, "2,STREET,0421,4.0,8.0,14.0,26,1176927.0,1918790.0,2001"],
        "c.csv": [header, "3,STREET,0421,4.0,8.0,14.0,18,1176927.0,1918790.0,2002"],
    })
    vocab = spark.createDataFrame([("CTA L TRAIN", 5), ("STREET", 7)], "location string, location_id long")
    classes = spark.createDataFrame([("06", 0), ("18", 3)], "FBICode string, class_id long")
    rows = training_rows(lines, vocab, classes)
    got = [tuple(r) for r in ingest_counts(lines, rows).orderBy("position").collect()]
    assert got == [("a.csv", 1, 1, 1), ("b.csv", 2, 0, 1), ("c.csv", 3, 1, 2)]
    first = rows.filter("file_name = 'a.csv'").first()
    assert (first["location_id"], first["beat"], first["class_id"]) == (5.0, 421.0, 0.0)
