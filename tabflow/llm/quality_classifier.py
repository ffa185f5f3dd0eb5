"""A quality classifier learned without hand-made labels.

Several cheap heuristics each call a document good or bad or stay silent.  Where they
overlap, expectation-maximisation over the counts of their vote patterns - taken over the
whole corpus - estimates how often each is right.  The resulting probabilities label a
bounded sample (``SAMPLE_ROWS`` documents on each side, of up to ``SAMPLE_CHARS``
characters), on which a linear scorer over hashed features is trained; it scores every
document whole.

A null text counts as empty.  Empty texts have no features and score 0.  Equal texts get
equal scores.  A corpus in which nothing looks bad keeps everything that has text.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ArrowUDFType, arrow_udf

from tabflow.llm.corpus import character_count, documents, stored

FEATURES = 1 << 16
SAMPLE_ROWS = 3_000
SAMPLE_CHARS = 20_000
EPOCHS = 4
CACHED_WORDS = 500_000
#: Shapes of longer words are worked out anew each time instead of being kept.
CACHED_CHARS = 64
MIN_SCORE = 0.5
#: Beliefs before any count, as numbers of documents: of good documents, how many a labeller
#: calls good and bad; of bad ones, how many it calls bad and good (each heuristic knows only
#: one kind of bad text); and how many documents are good and bad.
GOOD_PRIOR = (97.0, 3.0)
BAD_PRIOR = (20.0, 80.0)
SHARE_PRIOR = (80.0, 20.0)
#: Praise counts as if its labeller missed at least this share of bad documents, so that the
#: labellers of a common kind of bad text cannot clear another kind.
LEAST_MISSED = 0.5


def _vote(good: Column, bad: Column) -> Column:
    """1, -1 or, where neither or both hold, 0."""
    return (F.coalesce(good, F.lit(False)).cast("int") - F.coalesce(bad, F.lit(False)).cast("int")).cast("int")


def with_votes(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add the heuristic labellers' votes: 1 for good, -1 for bad, 0 for no opinion."""
    body = F.coalesce(F.col(text), F.lit(""))
    measures = {
        "size": F.greatest(F.length(body), F.lit(1)),
        "words": F.split(body, "[ \n]+"),
        "symbols": character_count(body, "#*$%&<>~^"),
        "bars": character_count(body, "|»•·"),
        "stops": character_count(body, ".!?。"),
        "spaces": character_count(body, " \n\t"),
        "digits": F.length(body) - F.length(F.regexp_replace(body, "[0-9]+", "")),
        "capitals": F.length(body) - F.length(F.regexp_replace(body, r"\p{Lu}+", "")),
        "shouts": character_count(body, "!！"),
        "odd_ends": F.size(F.split(body, r"[#*$%&<>|~^»•·\\][ \n]")) - 1,
    }
    df = df.withColumns({f"__{k}": v for k, v in measures.items()})
    df = df.withColumn("__variety", F.size(F.array_distinct("__words")) / F.pow(F.size("__words"), F.lit(0.8)))
    share = lambda measure: F.col(f"__{measure}") / F.col("__size")
    odd = F.col("__odd_ends") / F.size("__words")
    shouts = F.col("__shouts") / (F.size("__words") + 10)  # a short text may shout once
    voted = df.withColumn(name, F.array(
        _vote(share("symbols") < 0.01, share("symbols") > 0.04),
        _vote(share("bars") < 0.002, share("bars") > 0.01),
        _vote(share("stops").between(0.004, 0.1), share("stops") < 0.0015),
        _vote(share("spaces").between(0.08, 0.3), ~share("spaces").between(0.04, 0.45)),
        _vote(F.col("__variety") > 1.0, F.col("__variety") < 0.5),
        _vote(F.col("__variety") > 1.5, F.col("__variety") < 0.3),  # strong repetition counts twice
        _vote(odd < 0.05, odd > 0.15),
        _vote(share("digits") < 0.05, share("digits") > 0.25),
        _vote(share("capitals") < 0.15, share("capitals") > 0.4),
        _vote(shouts < 0.05, shouts > 0.2)))
    return voted.drop("__variety", *[f"__{k}" for k in measures])


def fit_accuracies(patterns: np.ndarray, counts: np.ndarray, steps: int = 50) -> np.ndarray:
    """Rows of each labeller's accuracy on good and on bad documents, and the share of good ones.

    ``patterns`` holds the distinct vote patterns and ``counts`` how many documents have each.
    """
    start = [GOOD_PRIOR[0] / sum(GOOD_PRIOR), BAD_PRIOR[0] / sum(BAD_PRIOR), SHARE_PRIOR[0] / sum(SHARE_PRIOR)]
    model = np.repeat(np.array(start)[:, None], patterns.shape[1], axis=1)
    for _ in range(steps):
        good = counts * posterior(patterns, model)
        bad = counts - good
        for row, weight, right, prior in ((0, good, patterns > 0, GOOD_PRIOR), (1, bad, patterns < 0, BAD_PRIOR)):
            model[row] = (weight @ right + prior[0]) / (weight @ (patterns != 0) + sum(prior))
        model[2] = (good.sum() + SHARE_PRIOR[0]) / (counts.sum() + sum(SHARE_PRIOR))
    return model


def posterior(patterns: np.ndarray, model: np.ndarray) -> np.ndarray:
    """Probability that a document with each vote pattern is good.

    A call of "good" never speaks against a document, nor a call of "bad" for it.
    """
    on_good, on_bad, share = model
    praise = np.maximum(np.log(on_good / np.maximum(1 - on_bad, LEAST_MISSED)), 0)
    blame = np.maximum(np.log(on_bad / (1 - on_good)), 0)
    odds = (patterns > 0) @ praise - (patterns < 0) @ blame + np.log(share[0] / (1 - share[0]))
    return 1 / (1 + np.exp(-odds))


_LETTERS = re.compile(r"[^\W\d_]+")
_DIGITS = re.compile(r"\d+")
#: A run of letters with what follows it up to the next letter or white space, so that text
#: written without spaces has words too.
_WORDS = re.compile(r"[^\W\d_]++(?:[^\w\s]++|[\d_]++)*+|(?:[^\w\s]++|[\d_]++)++")


def _length_class(letters: re.Match) -> str:
    run = letters[0]
    return ("ABC" if len(run) > 1 and run.isupper() else "abc")[min(len(run) // 8, 2)]


class WordShapes(dict):
    """Each word's shape: runs of letters as their length class, digits as 0, the rest as it is.

    The class of a run of capitals is a capital itself.
    """

    def __missing__(self, word: str) -> str:
        shape = _DIGITS.sub("0", _LETTERS.sub(_length_class, word))
        if len(word) <= CACHED_CHARS:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = shape
        return shape


def features(text: str | None, shapes: WordShapes) -> tuple[np.ndarray, np.ndarray]:
    """Hashed feature numbers of a text and their weights, of Euclidean length 1.

    Features are word shapes, pairs of neighbouring shapes, and immediate repeats.
    """
    words = _WORDS.findall(text or "")
    if not words:
        return np.empty(0, dtype=np.int64), np.empty(0)
    row = [shapes[w] for w in words]
    counts: dict = {}
    for key in row:
        counts[key] = counts.get(key, 0) + 1
    for key in zip(row, row[1:]):
        counts[key] = counts.get(key, 0) + 1
    counts["=="] = sum(map(str.__eq__, words, words[1:]))
    ids = np.array([zlib.crc32(" ".join(k).encode() if isinstance(k, tuple) else k.encode()) % FEATURES for k in counts])
    values = np.sqrt(np.fromiter(counts.values(), dtype=float))
    return ids, values / np.linalg.norm(values)


def train(rows: list[tuple[np.ndarray, np.ndarray]], target: np.ndarray, seed: int = 7) -> np.ndarray:
    """Weights of a logistic scorer (the last is the bias) for probabilities ``target``."""
    rng = np.random.default_rng(seed)
    w = np.zeros(FEATURES + 1)
    w[-1] = 2.0
    for epoch in range(EPOCHS):
        for i in rng.permutation(len(rows)):
            ids, values = rows[i]
            error = 1 / (1 + np.exp(-(w[ids] @ values + w[-1]))) - target[i]
            np.subtract.at(w, ids, 2.0 / (1 + epoch) * error * values)
            w[-1] -= 0.1 / (1 + epoch) * error
    return w


def fit(docs: DataFrame, text: str = "text", sample_rows: int = SAMPLE_ROWS, sample_chars: int = SAMPLE_CHARS) -> np.ndarray:
    """Learn the scorer's weights from the corpus itself."""
    hashed = docs.select(F.col(text).alias("text")).withColumn("h", F.xxhash64("text"))
    voted = with_votes(hashed, "text", "votes").select("h", "votes", F.length("text").alias("size"))
    voted = stored(voted, "votes")  # a few bytes for each document
    counted = voted.groupBy("votes").count().collect()  # at most 3 ** labellers patterns
    if not counted:
        return np.zeros(FEATURES + 1)
    patterns, counts = np.array([r["votes"] for r in counted]), np.array([r["count"] for r in counted], dtype=float)
    sure = posterior(patterns, fit_accuracies(patterns, counts))
    chances = {tuple(r["votes"]): p for r, p in zip(counted, sure.tolist())}
    usable = voted.where(F.col("size").between(1, sample_chars)).select("h", "votes").distinct()
    bad = F.array_join("votes", ",").isin([",".join(map(str, v)) for v, p in chances.items() if p < 0.5])
    target_of = {r["h"]: chances[tuple(r["votes"])] for side in (bad, ~bad)
                 for r in usable.where(side).orderBy("h").limit(sample_rows).collect()}
    sample = hashed.where(F.col("h").isin(list(target_of))).dropDuplicates(["h"]).orderBy("h").collect()
    shapes = WordShapes()
    target = np.array([target_of[r["h"]] for r in sample])
    return train([features(r["text"], shapes) for r in sample], target)


def quality_score(text: Column, weights: np.ndarray) -> Column:
    """The probability that each text is good; 0 for texts without words."""
    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        shapes = WordShapes()
        for texts in batches:
            out = []
            for t in texts:
                ids, values = features(t.as_py(), shapes)
                out.append(1 / (1 + np.exp(-(weights[ids] @ values + weights[-1]))) if len(ids) else 0.0)
            yield pa.array(out, pa.float64())

    return arrow_udf(scores, "double", ArrowUDFType.SCALAR_ITER)(text)


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its quality score and whether the classifier keeps it."""
    docs = documents(spark, data_dir)
    scored = docs.select("doc_id", quality_score(F.col("text"), fit(docs)).alias("score"))
    return scored.withColumn("kept", F.col("score") >= MIN_SCORE)
