"""Summaries of text columns, on values made up for the test."""

from collections import Counter

from tabflow.operators.profile import HEAD_CHARS, describe_categorical


def test_most_frequent_value_and_ties(spark):
    same_start = "x" * HEAD_CHARS
    columns = {
        "tied_late": [same_start + "b", same_start + "a", same_start + "b", same_start + "a", "y", same_start],
        "tied_early": ["é", "z", "Z", "", None, None],
        "frequent": ["b", "b", "a", "b ", "B", "b"],
        "missing": [None] * 6,
    }
    df = spark.createDataFrame(list(zip(*columns.values())), ", ".join(f"{c} string" for c in columns)).repartition(3)
    got = {r.column_name: tuple(r)[1:] for r in describe_categorical(df, list(columns)).collect()}
    for name, values in columns.items():
        counts = Counter(v for v in values if v is not None)
        top = min(counts, key=lambda v: (-counts[v], v), default=None)
        assert got[name] == (sum(counts.values()), len(counts), top, counts[top] if counts else 0)


def test_no_rows(spark):
    assert [tuple(r) for r in describe_categorical(spark.createDataFrame([], "a string"), ["a"]).collect()] == [("a", 0, 0, None, 0)]
