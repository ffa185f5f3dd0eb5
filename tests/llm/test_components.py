"""Connected components of long chains."""

import pytest

from tabflow.llm.components import connected_components


def test_unfinished_components_are_never_returned(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)], "a long, b long")
    with pytest.raises(RuntimeError, match="unfinished"):
        connected_components(edges, max_rounds=1)
    assert {tuple(r) for r in connected_components(edges).collect()} == {(i, 0) for i in range(41)}
