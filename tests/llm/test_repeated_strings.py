"""Strings that earlier documents have are removed as a search by brute force removes them."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from clickrank.llm import exchange, repeated_strings
from clickrank.llm.repeated_strings import remove_repeated_strings, sorted_strings


def expected(rows: list[tuple], length: int) -> list[tuple]:
    rows = [(i, (t or "").encode()) for i, t in rows]
    last = 1 << 63
    first: dict = {}
    for i, text in rows:
        for k in range(len(text) - length + 1):
            s = text[k : k + length]
            first[s] = min(first.get(s, last), last if i is None else i)
    out = []
    for i, text in rows:
        gone = bytearray(len(text))
        for k in range(len(text) - length + 1):
            if first[text[k : k + length]] < (last if i is None else i):
                gone[k : k + length] = b"\1" * length
        spans = sum(1 for k, g in enumerate(gone) if g and not (k and gone[k - 1]))
        out.append((i, len(text), sum(gone), spans, bytes(b for b, g in zip(text, gone, strict=True) if not g)))
    return sorted(out, key=repr)


def found(rows: list[tuple], spark, length: int) -> list[tuple]:
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS shard", "'x' AS bucket")
    return sorted(((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeated_strings(docs, length).collect()), key=repr)


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Made up for the test: shared passages in changing surroundings, copies, runs of one byte and odd rows."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdeé你") for _ in range(rng.randint(1, 7)))
    passages = [" ".join(word() for _ in range(n)) for n in (4, 9, 20, 40)]
    rows = []
    for i in range(150):
        parts = [" ".join(word() for _ in range(rng.randint(0, 12)))]
        for _ in range(rng.randint(0, 3)):
            parts += [rng.choice(passages), word()]
        rows.append((rng.randint(-5, 400), "".join(parts)))
    rows += rows[:10] + [(900 + i, rows[i][1]) for i in range(10)]
    rows += [(7, None), (8, ""), (None, passages[3]), (None, passages[3]), (None, None), (1000, " " * 300), (1001, " " * 4000), (1002, "ab " * 500), (1003, "b ab a" * 99)]
    return rows + [(2000, "x".join(passages) * 30)]


@pytest.mark.parametrize("length", [16, 50])
def test_equals_brute_force(spark, texts, length):
    assert found(texts, spark, length) == expected(texts, length)


def test_equals_brute_force_in_many_buckets(spark, texts, monkeypatch):
    """Small shards and buckets, in which common tokens fill buckets of their own."""
    monkeypatch.setattr(exchange, "SHARD_BYTES", 8_000)
    monkeypatch.setattr(repeated_strings, "BUCKET_BYTES", 4_000)
    monkeypatch.setattr(repeated_strings, "SAMPLE_STEP", 2_000)
    monkeypatch.setattr(repeated_strings, "SAMPLED", 4)
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    edges, frequent = repeated_strings._splitters(docs, 50, 32, 200_000, 50)
    assert len(frequent) and len(set(edges.tolist())) > 20
    assert found(texts, spark, 50) == expected(texts, 50)


def test_pieces_hold_every_string_once(monkeypatch):
    monkeypatch.setattr(repeated_strings, "BLOCK_BYTES", 700)
    data, bounds = np.frombuffer(b"one two three " * 30 + bytes(range(256)) * 20, np.uint8), np.array([0, 420, 420, 450, 5540])
    whole = repeated_strings._Shard(data, bounds, 50, 32, np.zeros(0, np.uint64))
    split = repeated_strings._Shard(data, bounds, 50, 32, np.unique(whole.tokens[::3]))
    for shard in (whole, split):
        held = np.concatenate([np.arange(s, s + c) for s, c in zip(shard.starts, shard.counts, strict=True)])
        assert held.tolist() == [i for a, b in zip(bounds, bounds[1:]) for i in range(a, b - 49)]
    assert len(split.starts) > 2 * len(whole.starts) and shard.counts.max() <= 27


def test_equals_brute_force_on_documents(spark, small_dir):
    rows = [tuple(r) for r in spark.read.parquet(os.path.join(small_dir, "documents.parquet")).select("doc_id", "text").collect()]
    assert found(rows, spark, 50) == expected(rows, 50)


def test_few_or_no_documents(spark):
    assert found([], spark, 50) == []
    assert found([(1, None), (2, "short")], spark, 50) == [(1, 0, 0, 0, b""), (2, 5, 0, 0, b"short")]
    with pytest.raises(ValueError, match="16 to 255"):
        remove_repeated_strings(spark.createDataFrame([(1, "a")], "doc_id long, text string"), 8)


def test_strings_are_sorted():
    rng = np.random.default_rng(4)
    text = rng.integers(97, 99, 3000, dtype=np.uint8)
    text[1000:1400] = text[100:500]
    for length in (16, 23, 50):
        at = np.arange(len(text) - length)
        order, fresh = sorted_strings(text, at, length)
        strings = [text[i : i + length].tobytes() for i in at[order]]
        assert strings == sorted(strings)
        assert fresh.tolist() == [i == 0 or s != strings[i - 1] for i, s in enumerate(strings)]
