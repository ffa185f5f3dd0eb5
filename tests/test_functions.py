"""Column functions: main genre, release year, ratio classes, class codes."""

from pyspark.sql import functions as F

from tabflow.functions.dates import release_year
from tabflow.functions.genres import first_genre, genre_names
from tabflow.functions.labels import decode_class, encode_class, roi, roi_class


def test_first_genre(spark):
    cases = [
        ('[{"id": 1, "name": "Drama"}, {"id": 2, "name": "Family"}]', "Drama"),
        ("[{'id': 1, 'name': 'Drama'}, {'id': 2, 'name': 'Family'}]", "Drama"),
        ('[{"id": 1, "name": " Drama "}]', " Drama "),
        ('[{"id": 1, "name": "drama"}]', "drama"),
        ("[]", "Unknown"),
        ("broken", "Unknown"),
        (None, "Unknown"),
        ('{"id": 1, "name": "Drama"}', "Unknown"),
        ('[{"id": 1}]', "Unknown"),
        ('["Drama", "Comedy"]', "Unknown"),
        ("[{'id': 1, 'name': None}]", "Unknown"),
        ('[{"id": 1, "name": "Drama"}, {"id":', "Unknown"),
        ('[{"name": 5}]', "Unknown"),
        ('[{"name": "Drama"}] trailing', "Unknown"),
        ('[{"name": "Drama"}], 5] junk', "Unknown"),
        ('[{"name": "Drama", "id": NaN}]', "Unknown"),
        ('[{"name": "Drama"}] ]', "Unknown"),
        ('[{"name": "Drama"}], 5', "Unknown"),
        ('  [{"name": "Drama"}]  ', "Drama"),
        ('[{"name": "Drama"}, "x", 5]', "Drama"),
        ('[1, {"name": "Drama"}]', "Unknown"),
        ('[{"name":"Drama"},{"id":1,"id":2}]', "Drama"),
        ('[{"id": 1, "id": 2, "name": "Drama"}]', "Drama"),
        ("""['{"name": "Drama"}']""", "Unknown"),
        ('[{"name": "Drama"}], "x": [1]', "Unknown"),
        ('[{"name": "Drama", "more": ["a"], "id": "b"}]', "Drama"),
    ]
    df = spark.createDataFrame(cases, "genres string, expected string")
    for r in df.select(first_genre("genres").alias("g"), "expected", "genres").collect():
        assert r.g == r.expected, r.genres


def test_release_year(spark):
    cases = [("2009-12-10", 2009), ("2009-02-30", None), ("junk", None), ("2009-1-5", 2009), ("2009-1", 2009),
             ("2009", 2009), (" 2011-3-04 ", 2011), ("12/10/2009", None), ("2009-13-01", None),
             ("2009-00-10", None), ("0000", None), ("0001-01-01", 1), ("", None), (None, None),
             ("2024-02-29", 2024), ("1900-02-29", None)]
    df = spark.createDataFrame(cases, "d string, expected int")
    for r in df.select(release_year("d").alias("y"), "expected", "d").collect():
        assert r.y == r.expected, r.d


def test_roi_classes(spark):
    rows = [(100, 99), (100, 100), (100, 200), (100, 201), (0, 50), (-5, 50), (100, 0), (100, None)]
    df = spark.createDataFrame(rows, "budget bigint, revenue bigint")
    got = [r.c for r in df.select(roi_class(roi("budget", "revenue")).alias("c")).collect()]
    assert got == ["Flop", "Average", "Average", "Hit", "Unknown", "Unknown", "Flop", "Unknown"]


def test_class_codes_round_trip(spark):
    df = spark.createDataFrame([(0,), (1,), (2,), (7,), (None,)], "code int")
    names = [r.n for r in df.select(decode_class("code").alias("n")).collect()]
    assert names == ["Average", "Flop", "Hit", "Unknown", "Unknown"]
    back = df.select(encode_class(decode_class("code")).alias("c")).collect()
    assert [r.c for r in back][:3] == [0, 1, 2]


def test_probability_percent_rounds_half_up_on_the_product(spark):
    df = spark.createDataFrame([(0.285,), (0.125,), (0.5,)], "p double")
    got = [r[0] for r in df.select(F.round(F.col("p") * 100.0, 0).cast("int")).collect()]
    assert got == [28, 13, 50]


def test_genre_names_of_whole_lists(spark):
    cases = {"[{'name': 'War'}, {'name': 'Drama'}, {'name': 'War'}, 5, 'Opera', {'id': 1}, {'name': null}]": ["Drama", "War"],
             '["Drama", {"name": " War"}]': [" War"], "[]": [], "{'name': 'War'}": [], "[{'name': 'War'}": [], None: [], "junk": []}
    df = spark.createDataFrame([(t,) for t in cases], "t string")
    assert {r.t: r.names for r in df.select("t", genre_names("t").alias("names")).collect()} == cases
