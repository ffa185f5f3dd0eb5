"""Property test: exact quantiles equal numpy's on random lists with ties and gaps."""

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tabflow.operators.quantiles import exact_quantiles

values = st.lists(st.one_of(st.none(), st.integers(-5, 5).map(float), st.floats(-1e6, 1e6)), min_size=1,
                  max_size=60)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(xs=values, p=st.floats(0, 1))
def test_exact_quantile_matches_numpy(spark, xs, p):
    df = spark.createDataFrame([(x,) for x in xs], "x double").repartition(3)
    got = exact_quantiles(df, ["x"], [p], collect_limit=4, accuracy=10)["x"][0]
    present = np.array([x for x in xs if x is not None])
    if present.size == 0:
        assert got is None
    else:
        expected = np.quantile(present, p)
        assert abs(got - expected) <= 1e-9 * max(1.0, abs(expected))
