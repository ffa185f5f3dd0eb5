"""CSV scan and sink: exact round trip of the prepared catalog, clear errors."""

import os

import pytest

from tabflow.plans import catalog
from tabflow.sources.files import read_csv


def test_prepared_catalog_csv_round_trip(spark, sf_small):
    direct = sorted(map(tuple, catalog.prepare_catalog(spark, sf_small).collect()), key=repr)
    back = catalog.prepared_catalog_csv(spark, sf_small)
    assert back.columns == ["film_id", "budget", "revenue", "runtime", "rating", "votes", "year", "roi",
                            "genre_onehot", "label"]
    assert sorted(map(tuple, back.collect()), key=repr) == direct


def test_csv_scan_errors(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_csv(spark, str(tmp_path / "absent.csv"))
    empty = tmp_path / "empty.csv"
    empty.write_text("")
    with pytest.raises(ValueError):
        read_csv(spark, str(empty))
    assert os.path.exists(empty)


@pytest.mark.parametrize("written,direct", [("processed_sample_csv", "preprocess_sample"),
                                            ("final_sample_csv", "scale_sample")])
def test_small_path_csv_round_trip(spark, sf_small, written, direct):
    from tabflow.plans import small_path
    expected = sorted(map(tuple, getattr(small_path, direct)(spark, sf_small).collect()), key=repr)
    back = getattr(small_path, written)(spark, sf_small)
    assert back.columns[0] == "sample_id" and back.columns[-1] == "label"
    assert sorted(map(tuple, back.collect()), key=repr) == expected
