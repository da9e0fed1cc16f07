"""The backoff automaton against a model written out with plain counts."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from clickrank.llm import backoff_lm
from clickrank.llm.backoff_lm import every_tenth, language_model_scores, score_texts


def tokens(text):
    lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), "</s> end"]


def by_hand(rows, held_out, order, strength):
    counts = [Counter() for _ in range(order + 1)]
    for (key, text), held in zip(rows, held_out):
        if not held:
            seq = ["<s> begin", *tokens(text)]
            for n in range(1, order + 1):
                counts[n].update(tuple(seq[i : i + n]) for i in range(len(seq) - n + 1))
    words = Counter({k: v for k, v in counts[1].items() if k != ("<s> begin",)})
    total, distinct = sum(words.values()), len(words)

    def chance(gram):
        if len(gram) == 1:
            return (words[gram] + 0.1) / (total + 0.1 * (distinct + 1))
        return (counts[len(gram)][gram] + strength * chance(gram[1:])) / (counts[len(gram) - 1][gram[:-1]] + strength)

    out = []
    for (key, text), held in zip(rows, held_out):
        seq = ["<s> begin", *tokens(text)]
        score = sum(math.log10(chance(tuple(seq[max(0, i - order + 1) : i + 1]))) for i in range(1, len(seq)))
        base = sum(math.log10(chance((w,))) for w in seq[1:])
        out.append((key, held, len(seq) - 1, sum(words[(w,)] > 0 for w in seq[1:]), total, base, score))
    return out


@pytest.mark.parametrize("order", [1, 2, 3])
def test_equals_plain_counts(spark, order):
    rng = random.Random(3)
    rows = [(i, " ".join(rng.choice(["the", "The", "É", "é", "cat", "sat", "on", str(rng.randrange(30))]) for _ in range(rng.randrange(25)))) for i in range(60)]
    rows += [(60, None), (61, ""), (62, "\n \t"), (63, "new words only in here"), (64, "the " * 3000), (65, rows[3][1]), (65, rows[3][1])]
    held = [key % 7 == 0 for key, _ in rows]
    docs = spark.createDataFrame([(*r, 0.5) for r in rows], "doc_id long, text string, score double")
    found = score_texts(docs, F.col("doc_id") % 7 == 0, order, 3.0).collect()
    want = by_hand(rows, held, order, 3.0)
    assert len(found) == len(want)
    for a, b in zip(sorted(map(tuple, found)), sorted(want)):
        assert a[:5] == b[:5]
        assert a[5:] == pytest.approx(b[5:], rel=1e-9)


def test_empty_table_and_nothing_to_learn(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert score_texts(docs, every_tenth("doc_id")).count() == 0
    one = spark.createDataFrame([(1, "a b"), (None, None)], "doc_id long, text string")
    assert all(r.n_known == 0 and r.score < 0.0001 for r in score_texts(one, F.lit(True)).collect())


def test_held_out_texts_fit_better_than_by_single_words(spark, mid_dir):
    rows = language_model_scores(spark, mid_dir).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 10 == 0) for r in rows)
    held = [r for r in rows if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet")
    bigrams = score_texts(docs, every_tenth("doc_id"), order=2).filter("held_out").agg(F.sum("score")).first()[0]
    assert sum(r.score for r in held) > bigrams


def test_equals_plain_counts_in_many_shards(spark, monkeypatch):
    monkeypatch.setattr(backoff_lm, "SHARD_BYTES", 700)
    rng = random.Random(5)
    rows = [(i, " ".join(rng.choice(["a", "b", "c", str(rng.randrange(9)), str(rng.randrange(500))]) for _ in range(rng.randrange(40)))) for i in range(150)]
    held = [key % 4 == 0 for key, _ in rows]
    for order in (3, 4):
        found = score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") % 4 == 0, order).collect()
        for a, b in zip(sorted(map(tuple, found)), sorted(by_hand(rows, held, order, 30.0)), strict=True):
            assert a[:5] == b[:5] and a[5:] == pytest.approx(b[5:], rel=1e-9)
