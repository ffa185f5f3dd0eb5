"""Encoders: dense code-point ranks across many range partitions; one-hot maps."""

from pyspark.sql import functions as F

from tabflow.operators.encode import one_hot_map, ordinal_codes, vocabulary


def test_ordinal_codes_over_many_partitions(spark):
    # Made-up texts with repeats, case and space variants and non-ASCII letters.
    words = ["b", "a", "B", " a", "é", "a", "zz", "Z", "", "ä", "b", "µ", "a b", "ab"] * 3
    df = spark.createDataFrame([(w,) for w in words], "t string")
    codes, n = ordinal_codes(df, "t", partitions=5)
    got = {r.value: r.code for r in codes.collect()}
    expected = {w: i for i, w in enumerate(sorted(set(words)))}
    assert n == len(expected) and got == expected


def test_one_hot_map(spark):
    df = spark.createDataFrame([("b",), ("a",), (None,)], "g string")
    vocab = vocabulary(df, "g")
    rows = [r.m for r in df.select(one_hot_map("g", vocab).alias("m")).collect()]
    assert vocab == ["a", "b"]
    assert rows == [{"a": 0, "b": 1}, {"a": 1, "b": 0}, {"a": 0, "b": 0}]
    assert df.select(F.size(one_hot_map("g", [])).alias("s")).first().s == 0


def test_one_hot_map_of_a_large_vocabulary(spark):
    df = spark.range(20_000).select(F.concat(F.lit("g'\"\\"), "id").alias("g"))
    vocab = vocabulary(df, "g")
    one = df.where("id = 7").select("g", one_hot_map("g", vocab).alias("m")).first()
    assert len(vocab) == 20_000 and sorted(one.m) == vocab
    assert [k for k, v in one.m.items() if v] == [one.g]
