"""Round trip: records written as CSV text by Python's csv module parse back to the
same fields (empty fields read as null), whatever commas, quotes and blanks they hold."""

import csv
import io

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from blotter.sources import extracts

FIELD = st.text(alphabet=st.sampled_from(list('ab ,"\'x1.-')), max_size=12)
NAMES = ["ID", "Place", "Code", "Note"]


def as_line(fields: list[str]) -> str:
    buf = io.StringIO()
    csv.writer(buf, lineterminator="").writerow(fields)
    return buf.getvalue()


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(FIELD, min_size=3, max_size=3), min_size=1, max_size=40))
def test_parse_round_trip(spark, records):
    # Made-up records: an ID column plus three random text fields.
    rows = [[str(i)] + r for i, r in enumerate(records)]
    lines = [as_line(NAMES)] + [as_line(r) for r in rows]
    df = spark.createDataFrame(
        [("f.csv", i + 1, line) for i, line in enumerate(lines)], "file_name string, line_no long, line string"
    )
    parsed = {r["ID"]: [r["Place"], r["Code"], r["Note"]] for r in extracts.parse_report_files(df).collect()}
    expected = {r[0]: [v if v != "" else None for v in r[1:]] for r in rows if as_line(r) != as_line(NAMES)}
    assert parsed == expected
