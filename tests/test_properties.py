"""Properties of the weighted mean: within the group's range, unchanged by scaling the
weights, duplicating the table or repartitioning it."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from strata.operators import usage

ROWS = st.lists(
    st.tuples(
        st.sampled_from(["A", "B", " C", "C\t"]),
        st.floats(min_value=0, max_value=100, allow_nan=False).map(lambda v: f"{v:.1f}"),
        st.integers(min_value=1, max_value=5000).map(str),
    ),
    min_size=1,
    max_size=40,
)


def _means(spark, rows, parts=1):
    df = spark.createDataFrame(rows, "LocationDesc string, Data_Value string, Sample_Size string").repartition(parts)
    return {r.LocationDesc: r.usage for r in usage.weighted_usage(df, ["LocationDesc"]).collect()}


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS, factor=st.integers(min_value=2, max_value=7), parts=st.integers(min_value=1, max_value=5))
def test_weighted_mean_properties(spark, rows, factor, parts):
    base = _means(spark, rows)
    by_key: dict = {}
    for k, v, _ in rows:
        by_key.setdefault(k.strip(), []).append(float(v) / 100)
    for k, m in base.items():
        assert min(by_key[k]) - 1e-12 <= m <= max(by_key[k]) + 1e-12
    scaled = _means(spark, [(k, v, str(int(w) * factor)) for k, v, w in rows])
    doubled = _means(spark, rows + rows, parts)
    for k, m in base.items():
        assert abs(scaled[k] - m) <= 1e-9 and abs(doubled[k] - m) <= 1e-9
