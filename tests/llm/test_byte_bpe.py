"""Byte-level BPE against the tiktoken library, and back to the same bytes."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import tiktoken

from clickrank.llm import byte_bpe
from clickrank.llm.byte_bpe import PATTERN, decode_ids, encode_texts, encoded_documents, read_ranks, vocabulary_path


def expected(texts):
    encoding = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=read_ranks(vocabulary_path()), special_tokens={})
    return [np.array(encoding.encode_ordinary(text or ""), dtype="<u4").tobytes() for text in texts]


def test_odd_texts(spark):
    rng = random.Random(1)
    texts = [None, "", "a" * 5001, " " * 999, "\n\n \n", " a  b   c ", "é" * 777, "日本語" * 50, "𝒳́\x00�", "<|endoftext|>", "it's the end \t x", "x\n y"]
    texts += ["".join(rng.choice("abcdefghijklmnop") for _ in range(2000))] + ["".join(rng.choice("ab ne\n'sté1") for _ in range(rng.randrange(60))) for _ in range(400)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(None, "a", "x")], "doc_id long, text string, ids string")
    ranks = read_ranks(vocabulary_path())
    encoded = encode_texts(docs, ranks)
    found = {r.doc_id: bytes(r.ids) for r in encoded.collect()}
    assert [found[i] for i in range(len(texts))] == expected(texts)
    decoded = {r.doc_id: bytes(r.data) for r in decode_ids(encoded, ranks).collect()}
    assert [decoded[i] for i in range(len(texts))] == [(t or "").encode() for t in texts]
    assert encode_texts(docs.limit(0), ranks).count() == 0


def test_whole_table(spark, small_dir):
    rows = spark.read.parquet(f"{small_dir}/documents.parquet").collect()
    sha = lambda data: hashlib.sha256(data).hexdigest()
    want = [(r.doc_id, len(ids) // 4, sha(ids), sha((r.text or "").encode())) for r, ids in zip(rows, expected([r.text for r in rows]))]
    assert sorted(map(tuple, encoded_documents(spark, small_dir).collect())) == sorted(want)


def test_very_long_texts_and_words(monkeypatch):
    rng = random.Random(2)
    letters = "".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(200_000))
    words = [" ".join(rng.choice(["some", "words,", "a1b2", "\n", "你好", "x" * 300]) for _ in range(30_000)), "a" * 30_000, "1a" * 60_000, letters]
    monkeypatch.setattr(byte_bpe, "LONG_TEXT", 50_000)
    monkeypatch.setattr(byte_bpe, "STRETCH", 5_000)
    monkeypatch.setattr(byte_bpe, "BATCH_BYTES", 1 << 16)
    tokenizer = byte_bpe.Tokenizer(read_ranks(vocabulary_path()))
    found = tokenizer.encode(words)
    assert found == expected(words)
    assert tokenizer.decode(found) == [word.encode() for word in words]
