"""Counting 64-bit keys over a whole corpus and telling each shard of texts the totals of its own keys.

A corpus-wide table of phrase or n-gram counts grows with the corpus, so no task
may hold it. Instead the documents are dealt into shards of bounded size; each
shard asks for the keys that it contains, every bucket of keys adds up what all
shards sent, and each shard gets back totals of its own keys only. Keys travel
as packed arrays, one row for a shard and a bucket, so a key that every document
holds costs one entry per shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Text in one shard; a task holds one shard's words and keys at a time.
SHARD_BYTES = 12 << 20

COUNTS_SCHEMA = "shard int, bucket int, keys binary, counts binary"


def shard_count(docs: DataFrame, text: str, shard_bytes: int = SHARD_BYTES) -> int:
    """How many shards keep the average shard within ``shard_bytes`` of text."""
    size = docs.agg(F.sum(F.octet_length(text)).alias("size")).first()["size"] or 0
    return int(size // shard_bytes) + 1


def shard_of(shards: int, *columns: str | Column) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(shards)).cast("int").alias("shard")


def pack(values: np.ndarray) -> bytes:
    """An array compressed as its lowest bytes, then the next ones: small numbers leave runs of zeros."""
    return zstandard.compress(values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), 1)


def unpack(data: bytes, dtype) -> np.ndarray:
    if not data:
        return np.zeros(0, dtype=dtype)
    planes = np.frombuffer(zstandard.decompress(data), dtype=np.uint8).reshape(np.dtype(dtype).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(dtype).reshape(-1)


def pack_keys(keys: np.ndarray) -> bytes:
    """Sorted keys, as differences."""
    return pack(np.diff(keys, prepend=np.uint64(0)))


def unpack_keys(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data, np.uint64), dtype=np.uint64)


def packed(shard: int, buckets: int, keys: np.ndarray, counts: np.ndarray) -> Iterator[dict]:
    """Rows of ``COUNTS_SCHEMA`` for sorted distinct keys, one for each bucket that has any."""
    bounds = np.searchsorted(bucket_of(keys, buckets), np.arange(buckets + 1))
    for b in np.flatnonzero(np.diff(bounds)):
        part = slice(bounds[b], bounds[b + 1])
        yield {"shard": shard, "bucket": int(b), "keys": pack_keys(keys[part]), "counts": pack(counts[part].astype(np.uint32))}


def bucket_of(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Buckets are ranges of keys, so sorted keys stay sorted by bucket."""
    return ((keys >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)


def count_rows(rows) -> pa.Table:
    columns = {"shard": pa.int32(), "bucket": pa.int32(), "keys": pa.binary(), "counts": pa.binary()}
    return pa.Table.from_pylist(list(rows), schema=pa.schema(columns))


def merged(keys: list[np.ndarray], counts: list[np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order and their summed counts (one each where no counts are given)."""
    every = np.concatenate(keys) if keys else np.zeros(0, dtype=np.uint64)
    if counts is None:
        return np.unique(every, return_counts=True)
    distinct, at = np.unique(every, return_inverse=True)
    return distinct, np.bincount(at, weights=np.concatenate(counts) if counts else None, minlength=len(distinct)).astype(np.int64)


def recurring(counts: DataFrame) -> DataFrame:
    """For each shard, its keys whose count over all shards is two or more."""

    def pick(table: pa.Table) -> pa.Table:
        every, total, at = _totals(table)
        rows, first = [], 0
        for shard, bucket, keys in zip(table["shard"].to_pylist(), table["bucket"].to_pylist(), every, strict=True):
            again = keys[total[at[first : first + len(keys)]] > 1]
            first += len(keys)
            if len(again):
                rows.append({"shard": shard, "bucket": bucket, "keys": pack_keys(again), "counts": b""})
        return count_rows(rows)

    return counts.groupBy("bucket").applyInArrow(pick, COUNTS_SCHEMA)


def totals(counts: DataFrame) -> DataFrame:
    """For each shard and bucket, the totals over all shards, in the order of the keys that it sent.

    The keys themselves are not sent back: the shard can derive them again. In their
    place stands a bit for each, set if another shard sent the key as well.
    """

    def add(table: pa.Table) -> pa.Table:
        every, total, at = _totals(table)
        total, rows, first = np.minimum(total, 0xFFFFFFFF).astype(np.uint32), [], 0
        shared = np.bincount(at) > 1
        for shard, bucket, keys in zip(table["shard"].to_pylist(), table["bucket"].to_pylist(), every, strict=True):
            mine = at[first : first + len(keys)]
            rows.append({"shard": shard, "bucket": bucket, "keys": np.packbits(shared[mine]).tobytes(), "counts": pack(total[mine])})
            first += len(keys)
        return count_rows(rows)

    return counts.groupBy("bucket").applyInArrow(add, COUNTS_SCHEMA)


def _totals(table: pa.Table) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    keys = [unpack_keys(x) for x in table["keys"].to_pylist()]
    counts = [unpack(x, np.uint32) for x in table["counts"].to_pylist()]
    distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
    return keys, np.bincount(at, weights=np.concatenate(counts), minlength=len(distinct)).astype(np.int64), at


def held_elsewhere(table: pa.Table) -> np.ndarray:
    """For each key of a shard that got :func:`totals`, whether another shard sent it too."""
    sizes = [len(unpack(x, np.uint32)) for x in table["counts"].to_pylist()]
    rows = sorted(zip(table["bucket"].to_pylist(), table["keys"].to_pylist(), sizes, strict=True))
    bits = [np.unpackbits(np.frombuffer(x, dtype=np.uint8), count=size) for _, x, size in rows]
    return np.concatenate([np.zeros(0, dtype=np.uint8), *bits]).astype(bool)


def answered(table: pa.Table, column: str) -> np.ndarray:
    """A shard's answers (``keys`` or ``counts``), put together in the order of their buckets."""
    rows = sorted(zip(table["bucket"].to_pylist(), table[column].to_pylist(), strict=True))
    if column == "keys":
        return np.concatenate([np.zeros(0, dtype=np.uint64), *(unpack_keys(x) for _, x in rows)])
    return np.concatenate([np.zeros(0, dtype=np.uint32), *(unpack(x, np.uint32) for _, x in rows)])
