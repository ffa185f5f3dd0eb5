"""Merging exports into a stored catalog; all films are made up."""

from tabflow.plans.stored_catalog import merge_export, version_numbers, write_next
from tabflow.sources.schemas import FILM_CATALOG

NAN = float("nan")


def film(i, title="t", runtime=90.0, genres=None):
    return (i, title, "en", "Released", 5, 9, runtime, NAN, None, "2001", genres, "text")


def changes(df):
    return {r.film_id: (r.change, r.title) for r in df.collect()}


def test_merge_marks_changes_and_sets_contradictions_aside(spark, tmp_path):
    table = lambda *films: spark.createDataFrame(list(films), FILM_CATALOG)
    path = str(tmp_path / "catalog")
    write_next(table(film(1), film(2), film(3), film(4, runtime=None), film(5)), path)
    export = table(film(1), film(1), film(2, "T"), film(4, runtime=NAN), film(5), film(5, "other"), film(5), film(6), film(7), film(7, " t"))
    merged = merge_export(spark, path, export, str(tmp_path / "apart"))
    assert merged.count() == 6 and merged.columns == [*FILM_CATALOG.fieldNames(), "change"]
    assert changes(merged) == {1: ("unchanged", "t"), 2: ("changed", "T"), 3: ("kept", "t"), 4: ("changed", "t"), 5: ("kept", "t"), 6: ("new", "t")}
    apart = [r.film_id for r in spark.read.parquet(str(tmp_path / "apart")).collect()]
    assert sorted(apart) == [5, 5, 5, 7, 7]

    again = merge_export(spark, path, export.repartition(5), str(tmp_path / "apart-again"))
    assert {c for c, _ in changes(again).values()} == {"unchanged", "kept"}
    rows = lambda df: sorted(map(repr, df.drop("change").collect()))
    assert rows(again) == rows(merged) and version_numbers(spark, path) == [1, 2, 3]


def test_first_export_makes_the_table(spark, tmp_path):
    merged = merge_export(spark, str(tmp_path / "new"), spark.createDataFrame([film(1), film(None)], FILM_CATALOG), str(tmp_path / "apart"))
    assert changes(merged) == {1: ("new", "t"), None: ("new", "t")}
