"""Near duplicates in long chains of texts, each like its neighbours only; all texts are made up."""

from pyspark.sql import functions as F

from tabflow.llm import ngram_join


def chain(spark, length):
    """Text i shares at least 0.8 of its n-grams with the three texts before and after it."""
    rows = [(i, " ".join(f"w{k}" for k in range(2 * i, 2 * i + 60))) for i in range(length)]
    return spark.createDataFrame(rows, "doc_id long, text string")


def test_chains_are_found_whole(spark):
    n = 300
    got = {r.doc_id: r for r in ngram_join.near_duplicates(chain(spark, n), block_sets=10).collect()}
    assert {r.class_id for r in got.values()} == {0}
    expected = {i: min(i, 3) + min(n - 1 - i, 3) for i in range(n)}
    assert sum(r.n_links for r in got.values()) >= 0.98 * sum(expected.values())
    assert all(got[i].n_links <= expected[i] for i in range(n))


def test_work_grows_with_the_length_of_a_chain(spark):
    bands, rows = ngram_join.choose_bands()
    copies = {}
    for n in (400, 1600):
        signed = chain(spark, n).select(F.length("text").alias("chars"), ngram_join.signature(F.col("text"), bands, rows).alias("s"))
        met = ngram_join.meetings(signed.select("chars", "s.*"), block_sets=10)
        copies[n] = met.agg(F.sum(F.size("meetings"))).first()[0]
    assert copies[1600] < 4.6 * copies[400]
