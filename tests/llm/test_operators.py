"""Corpus operators against brute force, on small rows made up for the tests.

The rows include nulls, empty and white-space texts, repeated rows, ties, a long text and
columns whose names the operators use themselves.
"""

import base64
import collections
import os
import random

import pytest
from pyspark.sql import functions as F

from tabflow.llm import (byte_bpe, fingerprints, ngram_join, packing, quality_classifier, quality_rules,
                         substring_dedup, suffix_dedup, token_counts)
from tabflow.llm.corpus import tokenizer_file

SCHEMA = "doc_id long, text string, lang string, first string, spans string, kept string"


def made_up_texts(seed=3, n=60):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 6)))
    passage = " ".join(word() for _ in range(70))
    texts = [" ".join(word() for _ in range(rng.randint(5, 120))) + "." for _ in range(n)]
    for i in range(0, n, 4):
        texts[i] += "\n" + passage + " " + word()
    texts += [texts[1], texts[1], texts[2] + " " + word(), "", " \n ", None, "x" * 3000, "ab " * 400, " ".join(texts[:20])]
    return texts


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en" if i % 2 else None, "a", None, "b") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_base_counts_and_verdict(spark):
    good = "\n".join(" ".join(f"word{i}{j}" for j in range(9)) + "." for i in range(9))
    menu = "Home | News | Sport | Weather | Contact | About\n" * 6
    rows = [(1, good), (2, menu + "One more line of text that ends here, with enough words."), (3, None), (4, "two words"), (5, good)]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("kept", F.lit("clash"))
    got = {r.doc_id: r for r in quality_rules.apply_rules(df).collect()}
    assert [got[i].kept for i in range(1, 6)] == [True, False, False, False, True]
    assert got[1].clean_text == good and got[2].n_dup_lines == 5 and got[2].n_symbols == 30
    assert got[3].n_words == 0 and got[3].base_failed and got[4].n_words == 2


def test_repeated_words_equal_brute_force(docs, texts):
    for r in quality_rules.apply_rules(docs.select("doc_id", "text")).collect():
        words = (texts[r.doc_id] or "").encode().split()
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        counts = collections.Counter(windows)
        covered = {j for i, w in enumerate(windows) if counts[w] > 1 for j in range(i, i + 5)}
        assert (r.n_words, r.n_repeat_words) == (len(words), len(covered))


def test_near_duplicates_equal_all_pairs(docs, texts):
    def grams(t):
        w = (t or "").split()
        return {tuple(w[i:i + 5]) for i in range(max(len(w) - 4, 1))} if w else set()
    sets = [grams(t) for t in texts]
    links = [[j for j, b in enumerate(sets) if j != i and a and b and len(a & b) >= 0.8 * len(a | b)] for i, a in enumerate(sets)]
    for blocks in (200, 1):
        got = {r.doc_id: r for r in ngram_join.near_duplicates(docs, block_sets=blocks).collect()}
        assert [got[i].n_links for i in range(len(texts))] == [len(x) for x in links]
        assert got[len(texts) - 9].class_id == 1 and got[len(texts) - 7].class_id == 2


@pytest.mark.parametrize("crowded_runs", [20_000, 1])
def test_earlier_passages_equal_brute_force(docs, texts, crowded_runs):
    seen, expected = {}, {}
    for i, t in enumerate(texts):
        words = (t or "").encode().split()
        gone = set()
        for k in range(len(words) - 49):
            if seen.setdefault(tuple(words[k:k + 50]), i) < i:
                gone.update(range(k, k + 50))
        expected[i] = (len(words), b" ".join(w for k, w in enumerate(words) if k not in gone).decode())
    out = substring_dedup.remove_earlier_passages(docs, crowded_runs=crowded_runs)
    assert {r.doc_id: (r.n_words, r.kept_text) for r in out.collect()} == expected


@pytest.mark.parametrize("crowded_runs", [20_000, 1])
def test_repeated_strings_equal_brute_force(docs, texts, crowded_runs):
    data = [(t or "").encode() for t in texts]
    seen = collections.Counter(d[i:i + 200] for d in data for i in range(len(d) - 199))
    out = suffix_dedup.remove_repeated_strings(docs, crowded_runs=crowded_runs)
    for r in out.collect():
        d = data[r.doc_id]
        gone = {j for i in range(len(d) - 199) if seen[d[i:i + 200]] > 1 for j in range(i, i + 200)}
        assert bytes(r.kept_bytes) == bytes(b for j, b in enumerate(d) if j not in gone)
        assert sum(b - a for a, b in r.removed_spans) == len(gone)


@pytest.mark.parametrize("crowded_runs", [20_000, 1])
def test_first_copies_of_strings_stay(docs, texts, crowded_runs):
    data = [(t or "").encode() for t in texts]
    least = {}
    for i, d in enumerate(data):
        for k in range(len(d) - 199):
            least.setdefault(d[k:k + 200], i)
    out = {r.doc_id: r for r in suffix_dedup.remove_repeated_strings(docs, crowded_runs=crowded_runs, keep_first=True).collect()}
    for i, d in enumerate(data):
        gone = {j for k in range(len(d) - 199) if least[d[k:k + 200]] < i for j in range(k, k + 200)}
        assert bytes(out[i].kept_bytes) == bytes(b for j, b in enumerate(d) if j not in gone)


def test_fingerprints(spark):
    base = [f"w{i}" for i in range(400)]
    swapped = base[200:] + base[:200]
    rows = [(1, " ".join(base)), (2, " ".join(base)), (3, " ".join(base[:380] + ["new"] * 20)), (4, None), (5, " "), (6, " ".join(swapped)), (7, "one")]
    got = {r.doc_id: r.f for r in fingerprints.with_fingerprint(
        spark.createDataFrame(rows, "doc_id long, text string"), "text", "f").collect()}
    like = lambda a, b: len(set(got[a]) & set(got[b])) / max(len(got[a]), len(got[b]))
    assert got[1] == got[2] and got[4] == got[5] == [] and len(got[7]) == 1
    assert like(1, 3) > like(1, 6) > 0


def test_next_row_by_falling_key(spark):
    keys = [5, 1, 9, 9, 3, 7, None]
    df = spark.createDataFrame([(k, f"t{i}") for i, k in enumerate(keys)], "k long, t string")
    for buckets in (1, 3, 50):
        got = {(r.k, r.t): r.next_t for r in fingerprints.with_next(df, "k", ["t"], buckets).collect()}
        order = [(9, "t2"), (9, "t3"), (7, "t5"), (5, "t0"), (3, "t4"), (1, "t1"), (None, "t6")]
        assert got == {a: b[1] for a, b in zip(order, order[1:] + order[:1])}


ODD = ["", None, " a  b\n\n c\td ", "it's 12 o'clock!!", "<|endoftext|> x<|endoftext|>", "é" * 300, "a" * 500, "ΣΑΣ İ ﬁ 日本語 🙂", "\x1c a\x1f b"]


def test_token_counts_equal_the_library(spark):
    from tokenizers import Tokenizer
    data = tokenizer_file("byte_bpe_50k.json")
    rows = ODD + made_up_texts(5, 20)
    df = spark.createDataFrame(list(enumerate(rows)), "i int, text string")
    library = Tokenizer.from_buffer(data)
    got = {r.i: r.n for r in df.select("i", token_counts.token_count(F.col("text"), data).alias("n")).collect()}
    assert got == {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(rows)}


def test_byte_bpe_round_trip_equals_the_library(spark):
    import tiktoken
    data = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    rows = ODD + made_up_texts(6, 20)
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, data.splitlines())}
    library = tiktoken.Encoding("test", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    df = spark.createDataFrame(list(enumerate(rows)), "i int, text string").select(
        "i", byte_bpe.encode(F.col("text"), data).alias("ids"), byte_bpe.encode_and_decode(F.col("text"), data).alias("both"))
    for r in df.select("i", "ids", "both", byte_bpe.decode(F.col("ids"), data).alias("back")).collect():
        assert (r.both.ids, r.both.decoded) == (r.ids, r.back)
        assert r.ids == library.encode_ordinary(rows[r.i] or "") and bytes(r.back).decode() == (rows[r.i] or "")


def test_packing_keeps_every_token_once(spark):
    import numpy as np
    from tokenizers import Tokenizer
    data = tokenizer_file("word_bpe_49k.json")
    rows = ODD + made_up_texts(7, 40)
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(rows)], "doc_id long, text string, length string")
    library = Tokenizer.from_buffer(data)
    by_doc, by_sequence = collections.defaultdict(list), collections.defaultdict(list)
    for r in packing.pack(df, data, sequence_tokens=256).collect():
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    for i, t in enumerate(rows):
        ids = b"".join(bytes(r.ids) for r in sorted(by_doc[i], key=lambda r: r.start))
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(t or "", add_special_tokens=False).ids + [2]
    for pieces in by_sequence.values():
        ends = [0]
        for r in sorted(pieces, key=lambda r: r.offset):
            assert r.offset == ends[-1]
            ends.append(r.offset + r.length)
        assert ends[-1] <= 256 and ends[-1] & (ends[-1] - 1) == 0


def test_quality_classifier_finds_each_kind_of_bad_text(spark):
    rng = random.Random(11)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 9)))
    prose = lambda: " ".join(" ".join(word() for _ in range(9)).capitalize() + "." for _ in range(12))
    # All texts are made up for the test, the bad ones too.
    bad = {"shouts": lambda: " ".join(word().upper() + "!!" for _ in range(90)),
           "repeats": lambda: " ".join((word() + " ") * 40 for _ in range(3)) + ".",
           "symbols": lambda: " ".join(word() + "$$$" for _ in range(90)),
           "bars": lambda: " | ".join(word() for _ in range(90)) + "."}
    rows = [(kind, make()) for kind, make in bad.items() for _ in range(12)] + [("good", prose()) for _ in range(300)]
    df = spark.createDataFrame(rows, "kind string, text string")
    score = quality_classifier.quality_score(F.col("text"), quality_classifier.fit(df))
    kept = df.select("kind", (score >= quality_classifier.MIN_SCORE).cast("int").alias("kept")).groupBy("kind").agg(F.sum("kept"))
    assert dict(map(tuple, kept.collect())) == {"good": 300, "shouts": 0, "repeats": 0, "symbols": 0, "bars": 0}


def test_quality_features_cover_long_words():
    shapes = quality_classifier.WordShapes()
    start = "語" * 70
    ids = [set(quality_classifier.features(start + end, shapes)[0].tolist()) for end in ("", "。語語。", "$$$a$$$b")]
    assert ids[0] != ids[1] != ids[2] != ids[0]
    assert max(map(len, shapes)) <= quality_classifier.CACHED_CHARS
    as_words, as_one = (quality_classifier.features(gap.join(["語語語。"] * 40), shapes) for gap in (" ", ""))
    assert as_words[0].tolist() == as_one[0].tolist() and as_words[1].tolist() == as_one[1].tolist()
