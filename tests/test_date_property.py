"""Date parts against a plain Python statement of the rule, on random texts."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from blotter.functions import date_parts

TEXT = st.one_of(
    st.none(),
    st.text(alphabet=st.sampled_from(list("0123456789/ -T:AMP")), max_size=24),
    st.from_regex(r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{2,4}( [0-9]{1,2}:[0-9]{2}(:[0-9]{2})? [AP]M)?", fullmatch=True),
)


def expected(text):
    if text is None or len(text) < 10:
        return (None, None, None)
    parts = (text[0:2], text[3:5], text[6:10])
    if all(p.isascii() and p.isdigit() for p in parts):
        return tuple(int(p) for p in parts)
    return (None, None, None)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(TEXT, min_size=1, max_size=200))
def test_date_parts_match_rule(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, Date string")
    m, d, y = date_parts("Date")
    got = {r["i"]: (r[1], r[2], r[3]) for r in df.select("i", m, d, y).collect()}
    assert got == {i: expected(t) for i, t in enumerate(texts)}
