"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabflow.llm.corpus import stored


def connected_components(edges: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """(node, root) for every node of ``edges`` (columns a, b); root is the component's least node.

    Each round links every node's neighbours to the least of them, first the larger and then
    the smaller ones, until every component is a star around its least node.  Both steps are
    aggregations and joins, so a node with very many neighbours is no single task's work.
    Components that are unfinished after ``max_rounds``, if given, are an error.
    """
    def star(e: DataFrame, larger: bool) -> DataFrame:
        both = e.union(e.select("b", "a")) if larger else e.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        least = both.groupBy(F.col("a").alias("n")).agg(F.min("b").alias("m")).select("n", F.least("n", "m").alias("m"))
        moved = both.join(least, both["a"] == least["n"])
        if larger:
            moved = moved.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        else:
            moved = moved.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("n", "m"))
        return moved.where(F.col("a") != F.col("b")).distinct()

    edges = stored(edges.select("a", "b").where(F.col("a") != F.col("b")).distinct(), "edges")
    before = None
    for done in itertools.count():
        if done == max_rounds:
            raise RuntimeError(f"connected components are unfinished after {max_rounds} rounds")
        edges = stored(star(star(edges, True), False), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())
