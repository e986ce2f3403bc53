"""Title case agrees with a plain Python statement of the rule on generated names."""

import regex
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shoplake.functions import title_case

ALPHABET = "abcxyzABCXYZéÉøØåÅñÑüÜ0189 '-./&_\t"


def expected(s):
    return regex.sub(r"[\p{L}\p{N}]+", lambda m: m.group(0)[0].upper() + m.group(0)[1:].lower(), s)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.text(alphabet=ALPHABET, max_size=24), min_size=50, max_size=50))
def test_title_case_matches_rule(spark, names):
    df = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "i int, s string")
    got = {r.i: r.t for r in df.select("i", title_case("s").alias("t")).collect()}
    assert [got[i] for i in range(len(names))] == [expected(n) for n in names]
