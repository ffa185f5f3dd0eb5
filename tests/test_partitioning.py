"""The split and the folds of the prepared catalog do not depend on how the table is partitioned."""

from pyspark.sql import functions as F

from tabflow.operators.sampling import stratified_folds
from tabflow.plans import catalog, training


def test_split_and_folds_are_the_same_for_any_partitioning(spark, sf_small):
    seen = set()
    for partitions in (1, 3, 16):
        raw = catalog.load_catalog(spark, sf_small).repartition(partitions)
        split = training.split_rows(catalog.prepare(raw))
        train = split.where("split = 'train'")
        folds = stratified_folds(train, "label", keys=[catalog.ROW_KEY, "film_id"])
        digest = lambda df, *c: df.agg(F.sum(F.xxhash64(*c).cast("decimal(38,0)"))).first()[0]
        seen.add((digest(split, "film_id", "split"), digest(folds, "film_id", "fold")))
    assert len(seen) == 1
