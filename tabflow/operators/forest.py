"""Random forests over many rows: all trees grow by one level with each pass.

The rows are kept as blocks of small numbers, the interval of each feature that a value lies in.
In a pass every block counts its rows by open node, drawn feature, interval and class; the counts
of a tree are added up in one place, which chooses the splits.  Only splits reach Spark's driver.
Each tree has random numbers of its own, so the first trees of a forest are the smaller forest.
The result can be made MLlib's forest model; candidates of a grid search are scored without it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast, StorageLevel
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.session import fresh_path

BLOCK_CELLS = 32_000_000  # rows times features in a block
NEVER = 255  # no interval has a higher number, so a row stays at a node with this cut
# How often a bootstrap sample holds a row, for equally likely draws: Poisson with mean 1.
TIMES_DRAWN = np.searchsorted(np.cumsum([math.exp(-1) / math.factorial(k) for k in range(9)]), (np.arange(65536) + 0.5) / 65536).astype(np.uint8)


@dataclass
class Tree:
    """Nodes in the order they were made; the right child follows the left one, a leaf is its own left child."""

    feature: np.ndarray
    cut: np.ndarray  # the last interval that goes left
    left: np.ndarray
    gain: np.ndarray
    counts: np.ndarray  # drawn rows by class
    open: np.ndarray  # nodes of the last level that may be split


@dataclass
class Forest:
    """Grown trees, with the values that cut each feature into intervals and the weight of each class."""

    trees: list[Tree]
    thresholds: list[np.ndarray]
    weights: np.ndarray


def feature_thresholds(rows: DataFrame) -> list[np.ndarray]:
    """Up to 255 values per feature that cut its rows into intervals of about equal size."""
    each = rows.select(F.posexplode(vector_to_array("features")).alias("feature", "value"))
    steps = [i / NEVER for i in range(NEVER + 1)]
    found = {r["feature"]: np.unique(r["q"]) for r in each.groupBy("feature").agg(F.percentile_approx("value", steps, 10 * NEVER).alias("q")).collect()}
    return [(found[f][1:] + found[f][:-1]) / 2 for f in sorted(found)]


def intervals(values: np.ndarray, thresholds: list[np.ndarray]) -> np.ndarray:
    """The interval that each value lies in, by feature and row, of values by row and feature."""
    return np.stack([np.searchsorted(t, values[:, f]) for f, t in enumerate(thresholds)]).astype(np.uint8)


def as_blocks(rows: DataFrame, thresholds: list[np.ndarray]) -> RDD:
    """((partition, place), intervals by feature and row, classes) for every block of rows."""
    width = len(thresholds)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, size = [], 0

        def block() -> pa.RecordBatch:
            bins, labels = (np.concatenate(part, axis=-1) for part in zip(*kept))
            return pa.RecordBatch.from_pydict({"bins": [bins.tobytes()], "labels": [labels.tobytes()]})

        for batch in batches:
            values = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
            bins = intervals(values, thresholds)
            kept.append((bins, batch.column(1).to_numpy(zero_copy_only=False).astype(np.uint8)))
            size += bins.size
            if size >= BLOCK_CELLS:
                yield block()
                kept, size = [], 0
        if size:
            yield block()

    def numbered(partition: int, packed: Iterator) -> Iterator[tuple]:
        for place, row in enumerate(packed):
            yield (partition, place), np.frombuffer(row["bins"], np.uint8), np.frombuffer(row["labels"], np.uint8)

    packed = rows.select(vector_to_array("features").alias("x"), "label").mapInArrow(pack, "bins binary, labels binary")
    return packed.rdd.mapPartitionsWithIndex(numbered)


def drawn_features(seed: int, number: int, tree: Tree, num_features: int, subset: int) -> np.ndarray:
    """The features that each open node of a tree may be split by, one row per node."""
    draws = np.random.default_rng([seed, number, 1, len(tree.left)]).random((len(tree.open), num_features))
    return np.argpartition(draws, subset - 1, axis=1)[:, :subset] if subset < num_features else np.argsort(draws, axis=1)


def count_rows(block: tuple, cells: np.ndarray, seed: int, number: int, tree: Tree, depth: int, drawn: np.ndarray, widths: np.ndarray,
               classes: int) -> np.ndarray:
    """A block's bootstrapped rows by drawn feature, open node, interval and class, in one line.

    ``cells`` are the block's intervals and classes as one number, by feature and row.
    A row drawn several times is followed once and counted as often as it was drawn.
    """
    key, bins, labels = block
    size = len(labels)
    draws = np.random.default_rng([seed, number, 2, *key]).integers(0, len(TIMES_DRAWN), size, dtype=np.uint16)
    times = TIMES_DRAWN.take(draws)
    rows = np.flatnonzero(times)
    node, shift = np.zeros(len(rows), np.int64), tree.feature * size
    for _ in range(depth):
        node = tree.left.take(node) + (bins.take(shift.take(node) + rows) > tree.cut.take(node))
    place = np.full(len(tree.left), -1)
    place[tree.open] = np.arange(len(tree.open))
    at = place.take(node)
    inside = np.flatnonzero(at >= 0)
    rows, at = rows.take(inside), at.take(inside)
    times, counts = times.take(rows).astype(float), []
    for features in drawn.T:
        ends = np.cumsum(widths[features]) * classes
        start = ends - widths[features] * classes
        cell = start.take(at) + cells.take((features * size).take(at) + rows)
        counts.append(np.bincount(cell, times, minlength=ends[-1]))
    line = np.concatenate(counts)
    return line.astype(np.min_scalar_type(int(line.max(initial=0))))


def best_splits(counts: np.ndarray, drawn: np.ndarray, widths: np.ndarray, weights: np.ndarray) -> tuple:
    """For every open node its rows by class, and the feature, cut, gain and left rows of its best split by Gini impurity."""
    cells = np.ascontiguousarray(counts.reshape(-1, len(weights)).T)  # by class, as short rows are slow to add up
    sizes = widths[drawn.T].ravel()
    ends = np.cumsum(sizes)
    starts, run = ends - sizes, np.cumsum(cells, axis=1)
    before = run[:, starts] - cells[:, starts]
    left, whole = run - np.repeat(before, sizes, axis=1), run[:, ends - 1] - before
    right = np.repeat(whole, sizes, axis=1) - left

    def purity(rows: np.ndarray) -> np.ndarray:
        weighted = rows * weights[:, None]
        return (weighted ** 2).sum(axis=0) / np.maximum(weighted.sum(axis=0), 1e-300)

    gain = purity(left) + purity(right) - np.repeat(purity(whole), sizes)
    gain[(left.sum(axis=0) == 0) | (right.sum(axis=0) == 0)] = 0
    top = np.maximum.reduceat(gain, starts)
    nodes = np.arange(len(drawn))
    choice = top.reshape(-1, len(drawn)).argmax(axis=0)
    part = choice * len(drawn) + nodes
    tops = np.flatnonzero(gain == np.repeat(top, sizes))
    best = tops[np.searchsorted(tops, starts[part])]
    rows = np.ascontiguousarray(whole[:, part].T)
    return rows, drawn[nodes, choice], best - starts[part], top[part] / (rows @ weights), left[:, best].T


def grown(tree: Tree, whole: np.ndarray, feature: np.ndarray, cut: np.ndarray, gain: np.ndarray, left: np.ndarray) -> Tree:
    """The tree with one more level."""
    tree.counts[tree.open] = whole
    split, made = gain > 1e-12, len(tree.left)
    parents, new = tree.open[split], 2 * int(split.sum())
    tree.feature[parents], tree.cut[parents], tree.left[parents] = feature[split], cut[split], made + np.arange(0, new, 2)
    tree.gain[parents] = gain[split]
    counts = np.stack([left[split], whole[split] - left[split]], axis=1).reshape(new, tree.counts.shape[1])
    ids = made + np.arange(new)
    return Tree(np.append(tree.feature, np.zeros(new, np.int64)), np.append(tree.cut, np.full(new, NEVER)), np.append(tree.left, ids),
                np.append(tree.gain, np.full(new, -1.0)), np.concatenate([tree.counts, counts]), ids[(counts > 0).sum(axis=1) > 1])


def grow_trees(blocks: RDD, widths: np.ndarray, weights: np.ndarray, trees: int, max_depth: int, subset: int, seed: int) -> list[Tree]:
    """Trees on bootstrap samples of the rows, each split chosen among ``subset`` features drawn for the node."""
    classes, features = len(weights), len(widths)
    root = lambda: Tree(np.zeros(1, np.int64), np.full(1, NEVER), np.zeros(1, np.int64), np.full(1, -1.0),
                        np.zeros((1, classes), np.int64), np.zeros(1, np.int64))
    forest = [root() for _ in range(trees)]
    parts = min(trees, blocks.context.defaultParallelism)
    for depth in range(max_depth):
        if not any(len(t.open) for t in forest):
            break
        shared = blocks.context.broadcast(forest)

        def count(block: tuple, depth: int = depth, shared: Broadcast = shared) -> Iterator[tuple[int, np.ndarray]]:
            cells = (block[1].reshape(features, -1).astype(np.uint16) * classes + block[2]).ravel()
            for number, tree in enumerate(shared.value):
                if len(tree.open):
                    yield number, count_rows(block, cells, seed, number, tree, depth, drawn_features(seed, number, tree, features, subset), widths, classes)

        def choose(counted: Iterator[tuple[int, np.ndarray]], shared: Broadcast = shared) -> Iterator[tuple[int, tuple]]:
            totals: dict[int, np.ndarray] = {}
            for number, counts in counted:
                if number in totals:
                    totals[number] += counts
                else:
                    totals[number] = counts.astype(np.int64)
            for number, counts in totals.items():
                yield number, best_splits(counts, drawn_features(seed, number, shared.value[number], features, subset), widths, weights)

        for number, found in blocks.flatMap(count).partitionBy(parts, lambda number: number).mapPartitions(choose).collect():
            forest[number] = grown(forest[number], *found)
        shared.unpersist()
    return forest


def node_table(number: int, tree: Tree, thresholds: list[np.ndarray], weights: np.ndarray) -> pa.Table:
    """A tree's nodes as MLlib stores them, from the root down and left before right.

    Two leaves of one parent that predict the same class become one, as in MLlib.
    """
    stats = tree.counts * weights
    predicted, left = stats.argmax(axis=1), tree.left.tolist()
    size, place = [1] * len(left), [-1] * len(left)
    for i in reversed(range(len(left))):
        child = left[i]
        if child != i and size[child] == size[child + 1] == 1 and predicted[child] == predicted[child + 1]:
            left[i] = i
        elif child != i:
            size[i] += size[child] + size[child + 1]
    place[0] = 0
    for i, child in enumerate(left):
        if child != i and place[i] >= 0:
            place[child] = place[i] + 1
            place[child + 1] = place[child] + size[child]
    kept = np.flatnonzero(np.array(place) >= 0)
    place, left, stats = np.array(place), np.array(left), stats[kept]
    inner = left[kept] != kept
    child, none = np.where(inner, left[kept], 0), np.full(len(kept), -1)
    shares = stats / np.maximum(stats.sum(axis=1, keepdims=True), 1e-300)
    lists = lambda sizes, values: pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(values, pa.float64()))
    cuts = [thresholds[f][c] for f, c in zip(tree.feature[kept[inner]], tree.cut[kept[inner]])]
    split = {"featureIndex": pa.array(np.where(inner, tree.feature[kept], -1), pa.int32()), "leftCategoriesOrThreshold": lists(inner, cuts),
             "numCategories": pa.array(none, pa.int32())}
    columns = {
        "id": pa.array(place[kept], pa.int32()), "prediction": pa.array(predicted[kept].astype(float)),
        "impurity": pa.array(1 - (shares ** 2).sum(axis=1)), "impurityStats": lists(np.full(len(kept), stats.shape[1]), stats.ravel()),
        "rawCount": pa.array(tree.counts[kept].sum(axis=1)), "gain": pa.array(np.where(inner, tree.gain[kept], -1.0)),
        "leftChild": pa.array(np.where(inner, place[child], none), pa.int32()),
        "rightChild": pa.array(np.where(inner, place[np.where(inner, child + 1, 0)], none), pa.int32()),
        "split": pa.StructArray.from_arrays(list(split.values()), list(split)),
    }
    nodes = pa.StructArray.from_arrays(list(columns.values()), list(columns))
    return pa.table({"treeID": pa.array([number] * len(kept), pa.int32()), "nodeData": nodes})


def grow_forest(rows: DataFrame, weights: list[float], trees: int, max_depth: int, subset: int, seed: int) -> Forest:
    """Gini trees grown on ``features`` and ``label``; ``weights`` has one weight per class."""
    by_class, thresholds = np.array(weights), feature_thresholds(rows)
    blocks = as_blocks(rows, thresholds).persist(StorageLevel.MEMORY_AND_DISK)
    grown_trees = grow_trees(blocks, np.array([len(t) + 1 for t in thresholds]), by_class, trees, max_depth, min(subset, len(thresholds)), seed)
    blocks.unpersist()
    return Forest(grown_trees, thresholds, by_class)


def as_model(spark: SparkSession, forest: Forest, max_depth: int, subset: int, seed: int) -> RandomForestClassificationModel:
    """A grown forest as MLlib's model.

    A model is only made by fitting or loading: one fitted to blank rows gets the grown trees' nodes and is loaded.
    """
    classes, trees = len(forest.weights), len(forest.trees)
    blank = spark.range(20 * classes).select(
        (F.col("id") % classes).cast("double").alias("label"), F.lit(1.0).alias("weight"),
        array_to_vector(F.array_repeat(F.lit(0.0), len(forest.thresholds))).alias("features"))
    form = RandomForestClassifier(numTrees=trees, maxDepth=max_depth, impurity="gini", featureSubsetStrategy=str(subset), bootstrap=True,
                                  maxBins=NEVER + 1, seed=seed, weightCol="weight").fit(blank)
    path = fresh_path(spark, "forest")
    form.write().save(path)
    nodes = pa.concat_tables([node_table(number, tree, forest.thresholds, forest.weights) for number, tree in enumerate(forest.trees)])
    spark.createDataFrame(nodes).write.mode("overwrite").parquet(f"{path}/data")
    return RandomForestClassificationModel.load(path)


def node_shares(tree: Tree, weights: np.ndarray, max_depth: int) -> np.ndarray:
    """For each node down to ``max_depth``, the class shares of the leaf it lies in when the tree is cut at that depth.

    As in the model, two leaves of one parent that predict the same class become one.
    """
    stats = tree.counts * weights
    predicted, leaf, ends = stats.argmax(axis=1), np.arange(len(tree.left)), tree.left == np.arange(len(tree.left))
    levels, level = [], np.zeros(1, np.int64)
    for _ in range(max_depth):
        levels.append(level[~ends[level]])
        level = (tree.left[levels[-1]][:, None] + [0, 1]).ravel()
    ends[level] = True
    for inner in reversed(levels):
        child = tree.left[inner]
        ends[inner] = ends[child] & ends[child + 1] & (predicted[child] == predicted[child + 1])
    for inner in levels:
        within = inner[ends[inner] | (leaf[inner] != inner)]
        leaf[tree.left[within]] = leaf[tree.left[within] + 1] = leaf[within]
    reached = stats[leaf]
    return reached / np.maximum(reached.sum(axis=1, keepdims=True), 1e-300)


def forest_candidates(rows: DataFrame, forest: Forest, candidates: list[tuple[int, int]]) -> DataFrame:
    """label, candidate (its place in ``candidates``) and prediction for every row and candidate.

    A candidate is a number of trees and a depth, neither above the forest's.  All are read off one
    walk of each row down each tree, without making a model of every forest.
    """
    depths, thresholds = sorted({depth for _, depth in candidates}), forest.thresholds
    trees = [(t.feature, t.cut, t.left, [node_shares(t, forest.weights, depth) for depth in depths]) for t in forest.trees]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = batch.num_rows
            bins = intervals(batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(size, len(thresholds)), thresholds).ravel()
            votes, found = [0.0] * len(depths), {}
            for number, (feature, cut, left, shares) in enumerate(trees, start=1):
                node, place = np.zeros(size, np.int64), feature * size
                for step in range(depths[-1] + 1):
                    if step in depths:
                        at = depths.index(step)
                        votes[at] = votes[at] + shares[at].take(node, axis=0)
                        if (number, step) in candidates:
                            found[number, step] = votes[at].argmax(axis=1)
                    if step < depths[-1]:
                        node = left.take(node) + (bins.take(place.take(node) + np.arange(size)) > cut.take(node))
            for i, candidate in enumerate(candidates):
                yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(np.full(size, i), pa.int32()), pa.array(found[candidate], pa.int32())],
                                                 ["label", "candidate", "prediction"])

    values = rows.select(vector_to_array("features").alias("x"), F.col("label").cast("int").alias("label"))
    return values.mapInArrow(predict, "label int, candidate int, prediction int")
