"""Repeated-passage removal against a direct count of every window."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest

from clickrank.llm.repeated_passages import remove_repeated_passages, repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def by_hand(rows, window):
    words = [WORD.findall(text or "") for _, text in rows]
    seen = Counter(tuple(w[i : i + window]) for w in words for i in range(len(w) - window + 1))
    out = []
    for (key, _), w in zip(rows, words):
        gone = set()
        for i in range(len(w) - window + 1):
            if seen[tuple(w[i : i + window])] > 1:
                gone.update(range(i, i + window))
        out.append((key, len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return sorted(out, key=repr)


def made_up_rows():
    rng = random.Random(5)
    word = lambda: rng.choice(["a", "b", "é", "çà", "long" * 9, "x y", " "]) + str(rng.randrange(400))
    passage = [word() for _ in range(60)]
    rows = [(i, rng.choice([" ", "\n", "  \t"]).join(word() for _ in range(rng.randrange(90)))) for i in range(60)]
    for i in range(60, 90):
        a, b = sorted(rng.sample(range(61), 2))
        rows.append((i, " ".join([word() for _ in range(rng.randrange(9))] + passage[a:b] + [word() for _ in range(rng.randrange(9))])))
    rows += [(90, None), (91, ""), (92, " \n "), (93, "same " * 300), (94, "again and " * 40), (95, rows[3][1]), (95, rows[3][1]), (None, rows[4][1])]
    return rows


@pytest.mark.parametrize("window", [35, 12, 3, 1])
def test_equals_direct_count(spark, window):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, n_words string, shard int")
    found = remove_repeated_passages(docs, window).collect()
    assert sorted(map(tuple, found), key=repr) == by_hand(rows, window)


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_whole_table(spark, mid_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{mid_dir}/documents.parquet").select("doc_id", "text").collect()]
    want = [(*r[:3], hashlib.sha256(r[3].encode()).hexdigest()) for r in by_hand(rows, 35)]
    assert sorted(map(tuple, repeated_passages(spark, mid_dir).collect()), key=repr) == want
