"""SimHash groups against fingerprints and distances worked out one by one."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from clickrank.llm.components import connected_components
from clickrank.llm.simhash import close_fingerprints, near_duplicate_groups, simhash_groups


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))


def components(values, distance):
    """The smallest value that a chain of close values leads to."""
    values, out = np.array(sorted(set(values)), dtype=np.uint64), {}
    for v in values.tolist():
        if v not in out:
            todo = [v]
            while todo:
                x = todo.pop()
                if x not in out:
                    out[x] = v
                    todo += values[np.bitwise_count(values ^ np.uint64(x)) <= distance].tolist()
    return out


def signed(x):
    return x - (1 << 64) if x >> 63 else x


@pytest.mark.parametrize("distance", [1, 2, 3, 4])
def test_links_connect_all_close_fingerprints(spark, distance):
    rng = random.Random(distance)
    values = {0, (1 << 64) - 1}
    for _ in range(25):
        start = rng.getrandbits(64)
        for _ in range(12):
            values.add(start)
            for bit in rng.sample(range(64), rng.randrange(1, 6)):
                start ^= 1 << bit
    prints = spark.createDataFrame([(signed(v),) for v in values], "fingerprint long")
    links = [(r.a % (1 << 64), r.b % (1 << 64)) for r in close_fingerprints(prints, distance).collect()]
    assert all(0 < (a ^ b).bit_count() <= distance for a, b in links)
    root = {v: v for v in values}
    for _ in values:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    assert root == components(values, distance)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(200, 199), (199, 200), (300, 300)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 160), 100), 199: 199, 200: 199}


def check(rows, found):
    prints = [fingerprint(text) for _, text in rows]
    root, first = components(prints, 3), {}
    for (key, _), p in zip(rows, prints):
        if key is not None:
            first[root[p]] = min(first.get(root[p], key), key)
    want = [(key, f"{p:016x}", first.get(root[p])) for (key, _), p in zip(rows, prints)]
    assert sorted(map(tuple, found), key=repr) == sorted(want, key=repr)


def test_odd_rows(spark):
    long_text = " ".join(f"w{i % 977}" for i in range(60000))
    rows = [(5, None), (4, ""), (3, " \t"), (9, "One"), (8, "one"), (7, "Two words"), (6, "É è ê"), (6, "É è ê"), (None, "alone here now"), (2, long_text), (1, long_text + " more")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, fingerprint string")
    check(rows, near_duplicate_groups(docs).collect())
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_whole_table(spark, mid_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{mid_dir}/documents.parquet").select("doc_id", "text").collect()]
    check(rows, simhash_groups(spark, mid_dir).collect())
