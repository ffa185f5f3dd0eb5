"""Fingerprints of short and of very long texts."""

from pyspark.sql import functions as F

from tabflow.llm import fingerprints


def test_short_texts_show_moved_passages(spark):
    rows = []
    for n in range(40):
        words = [f"w{n}x{i}" for i in range(40)]
        rows.append((" ".join(words), " ".join(words[20:] + words[:20])))
    df = spark.createDataFrame(rows, "a string, b string")
    df = fingerprints.with_fingerprint(fingerprints.with_fingerprint(df, "a", "fa"), "b", "fb")
    # Nearly all k-mers stay, but half of all pairs change their order.
    assert 0.3 < df.agg(F.avg(fingerprints.likeness(F.col("fa"), F.col("fb")))).first()[0] < 0.6


def test_places_in_very_long_texts_differ(spark):
    places = [0, 1 << 22, (1 << 22) + 1, (1 << 31) - 1]
    df = spark.createDataFrame([(p,) for p in places], "p long")
    packed = fingerprints._packed(F.lit(-1).cast("long"), F.col("p"))
    assert [r[0] for r in df.select(fingerprints._place(packed)).collect()] == places
