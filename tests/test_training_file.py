"""CSV exports: exact text, missing spellings, and the training file with its exact column names.

The cells are made up for the tests.
"""

import csv

import pytest

from tabflow.plans import training_file
from tabflow.sources.files import MISSING_SPELLINGS, read_csv, read_export, write_csv
from tabflow.sources.schemas import FILM_CATALOG
from tabflow.sources.tables import MissingColumnsError

TEXTS = [" padded ", "line\nbreak", "carriage\r\nreturn", "\r", 'quo"ted"', '"', "back\\slash\\", "a,b", "\ttab", "é 電影", "", None, "#x", " NA", "na", "\\N", "'", '\\"']


def test_text_survives_writing_and_reading(spark, tmp_path):
    df = spark.createDataFrame([(i, t, t) for i, t in enumerate(TEXTS)], "i int, first string, `last one` string").repartition(3)
    write_csv(df, f"{tmp_path}/t")
    back = read_csv(spark, f"{tmp_path}/t", df.schema)
    assert sorted(map(tuple, back.collect())) == [(i, t, t) for i, t in enumerate(TEXTS)]


def raw_export(path, rows, columns):
    with open(path, "w", newline="", encoding="utf-8") as f:
        writer = csv.writer(f, quoting=csv.QUOTE_ALL, lineterminator="\n")
        writer.writerows([columns, *rows])


def test_export_is_typed_and_missing_spellings_are_null(spark, tmp_path):
    columns = ["film_id", "title", "budget", "vote_average", "extra"]
    rows = [(str(i), t, t if t in MISSING_SPELLINGS else "12", "6.50", "x") for i, t in enumerate([*MISSING_SPELLINGS, *filter(None, TEXTS)])]
    raw_export(f"{tmp_path}/x.csv", rows, columns)
    got = {r.film_id: r for r in read_export(spark, f"{tmp_path}/x.csv", FILM_CATALOG).collect()}
    for i, t, budget, _, _ in rows:
        known = t not in MISSING_SPELLINGS
        assert tuple(got[int(i)]) == (int(i), t if known else None, 12 if known else None, 6.5, "x")
    raw_export(f"{tmp_path}/bad.csv", [("1", "a", "many", "1", "")], columns)
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        read_export(spark, f"{tmp_path}/bad.csv", FILM_CATALOG).collect()


def films(genres):
    """Forty ordinary films for each genre, with returns on both sides of the class limits."""
    return [(str(100 * g + i), str(1000 + i), str((1000 + i) * (i % 3 + 1) // 1 + (7 if i % 3 else -7)), str(90 + i), "6.5", str(50 + i), f"{1990 + i % 20}-05-01",
             f'[{{"id": 1, "name": "{name}"}}]') for g, name in enumerate(genres) for i in range(40)]


COLUMNS = ["film_id", "budget", "revenue", "runtime", "vote_average", "vote_count", "release_date", "genres"]


def test_training_file_has_a_column_for_every_exact_genre(spark, tmp_path):
    genres = ["drama", "Drama", " Drama", "A.b, c", "Sci-Fi"]
    raw_export(f"{tmp_path}/raw.csv", films(genres), COLUMNS)
    summary = training_file.write_training_file(spark, f"{tmp_path}/raw.csv", f"{tmp_path}/out").orderBy("position").collect()
    names = ["film_id", "budget", "revenue", "runtime", "rating", "votes", "year", "roi", *[f"genre_{g}" for g in sorted(genres)], "label"]
    assert [r.column_name for r in summary] == names and [r.position for r in summary] == list(range(1, 15))
    assert {r.rows for r in summary} == {200} and [r.ones for r in summary if r.ones is not None] == [40] * 5
    assert [(r.min, r.max) for r in summary][8:] == [(0, 1)] * 5 + [(1, 2)] and summary[0].max == 439
    rows, found = training_file.training_rows(spark, f"{tmp_path}/out")
    assert found == sorted(genres) and {(r.genre, r["count"]) for r in rows.groupBy("genre").count().collect()} == {(g, 40) for g in genres}
    assert spark.conf.get("spark.sql.caseSensitive") == "false"


def test_clear_errors(spark, tmp_path):
    raw_export(f"{tmp_path}/short.csv", [r[:3] for r in films(["Drama"])], COLUMNS[:3])
    with pytest.raises(MissingColumnsError, match="runtime, vote_average, vote_count, release_date, genres"):
        training_file.write_training_file(spark, f"{tmp_path}/short.csv", f"{tmp_path}/out2")
    (tmp_path / "empty.csv").write_text("")
    with pytest.raises(ValueError):
        training_file.import_catalog(spark, f"{tmp_path}/empty.csv")
    for read in (training_file.import_catalog, training_file.training_rows):
        with pytest.raises(FileNotFoundError):
            read(spark, f"{tmp_path}/absent")
    with pytest.raises(MissingColumnsError, match="rating, votes, year, label"):
        training_file.training_rows(spark, f"{tmp_path}/short.csv")
