"""Source distances and overused terms against SQL, on the test table and on rows made up here."""

import random

import duckdb
import pytest

from tabflow.llm.source_divergence import SOURCE_DIVERGENCE_SQL, document_source_divergence, source_divergence


def expected(relation):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM {relation}")
    return sorted(con.execute(SOURCE_DIVERGENCE_SQL).fetchall())


@pytest.mark.parametrize("table", ["sf0.01", "sf0.001"])
def test_equals_sql(spark, data_root, table):
    got = sorted(tuple(r) for r in document_source_divergence(spark, f"{data_root}/{table}").collect())
    assert got == expected(f"'{data_root}/{table}/documents.parquet'") and got


def test_odd_rows_and_small_blocks(spark, tmp_path):
    rng = random.Random(5)
    words = ["The", "the", "éÀ", "a1b", "x_y", "naïve", "ß", "İ", "q"]
    rows = [(i, " ".join(rng.choice(words) for _ in range(rng.randint(0, 30))), rng.choice(["en", None, "de"]), rng.choice(["a", "b", "", None, "é"]), "x")
            for i in range(400)]
    rows += [(400, None, "fr", "a", "x"), (401, "", "fr", "b", "x"), (402, "rare words only", "it", "a", "x"), *rows[:3]]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, term string").repartition(5)
    df.write.parquet(f"{tmp_path}/docs")
    want = expected(f"'{tmp_path}/docs/*.parquet'")
    for cells in (4_000_000, 3):
        assert sorted(tuple(r) for r in source_divergence(df, block_cells=cells).collect()) == want
    assert [r[3:] for r in want if r[0] == "fr"] == [("b", 0, 1), ("a", 0, 1)]
    assert source_divergence(df.limit(0)).collect() == []
