"""Near-duplicate documents by SimHash fingerprints and meet-in-the-middle ball hashing.

Two fingerprints that differ in at most ``d`` bits have a value midway between
them. So every fingerprint visits all values within half that distance, and
fingerprints that meet at a value are compared. For an odd ``d`` one of a pair at
exactly that distance has to go one bit further; the two then differ in the
parity of their set bits, so only fingerprints of odd parity do. Of three
differing bits two lie in the same half of the word, so these visits flip bits of
one half only.

The values are not shuffled one by one: they are dealt into buckets by a hash
under which a flipped bit has a fixed effect, a fingerprint is sent once to each
bucket that one of its values falls in, and the bucket derives the values. This
deals even a group of near copies evenly over the buckets. Within a bucket all
that meet at a value are linked to one of them, never pair by pair.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank.llm import wordhash
from clickrank.llm.components import connected_components
from clickrank.sources.tables import table_path
from clickrank.workspace import new_location

BITS = 64
#: Visited values in one bucket, on average.
BUCKET_VALUES = 1 << 20


def _fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    out = [np.zeros(0, dtype=np.uint64)]
    for _, _, data, bounds in wordhash.blocks(texts):
        data = wordhash.lower_case(data)
        _, starts, ends, first = wordhash.words_of(data, bounds)
        text = wordhash.joined_words(data, bounds, starts, ends, first).buffers()[2].to_pybytes()
        counts = np.diff(first)
        sizes = ends - starts
        last = np.zeros(len(sizes), dtype=np.int64)
        last[first[1:][counts > 0] - 1] = 1
        begins = np.concatenate([[0], np.cumsum(sizes + 1 - last)])[:-1]
        stops = begins + sizes
        shingles = np.where(counts > 0, np.maximum(counts - shingle_words + 1, 1), 0)
        of = np.repeat(np.arange(len(counts)), shingles)
        at = np.arange(len(of)) - np.repeat(np.cumsum(shingles) - shingles, shingles) + first[of]
        to = np.minimum(at + shingle_words, first[of + 1]) - 1
        digest = xxhash.xxh64_intdigest
        hashes = np.array([digest(text[a:b], 42) for a, b in zip(begins[at].tolist(), stops[to].tolist(), strict=True)], dtype="<u8")
        prints = np.zeros(len(counts), dtype=np.uint64)
        if len(hashes):
            bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            some = shingles > 0
            ones = np.add.reduceat(bits, (np.cumsum(shingles) - shingles)[some], axis=0, dtype=np.int32)
            prints[some] = np.packbits(2 * ones > shingles[some][:, None], axis=1, bitorder="little").view("<u8")[:, 0]
        out.append(prints)
    return np.concatenate(out)


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's id and 64-bit SimHash (``fingerprint``, as a signed long).

    A bit is set if more than half of the XXH64 hashes (seed 42) of the text's word
    shingles have it. A-Z are lower-cased; a text of fewer words than a shingle has
    one shingle of them all; a text without words, or a missing one, has zero.
    """

    def run(batches):
        for batch in batches:
            prints = _fingerprints(pa.chunked_array([batch.column(1)]), shingle_words)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], names=["id", "fingerprint"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(run, f"id {id_type}, fingerprint bigint").withColumnRenamed("id", id_col)


class _Balls:
    """The flips that a fingerprint makes, by their effect on the bucket."""

    def __init__(self, distance: int, bucket_bits: int):
        self.distance, self.buckets = distance, 1 << bucket_bits
        effect = np.random.Generator(np.random.PCG64(11)).integers(1, max(self.buckets, 2), size=BITS, dtype=np.int64) % self.buckets
        near, far = distance // 2, distance - distance // 2
        flips = [c for n in range(near + 1) for c in combinations(range(BITS), n)]
        further = [] if far == near else [c for c in combinations(range(BITS), far) if distance != 3 or c[0] // 32 == c[1] // 32]
        masks = lambda which: np.array([sum(1 << b for b in c) for c in which], dtype=np.uint64)
        effects = lambda which: np.array([np.bitwise_xor.reduce(effect[list(c)]) if c else 0 for c in which], dtype=np.int64)
        self.sets = [self._by_effect(masks(flips), effects(flips)), self._by_effect(masks(further), effects(further))]
        self.of_byte = np.zeros((8, 256), dtype=np.int64)
        for byte in range(8):
            for value in range(256):
                self.of_byte[byte, value] = np.bitwise_xor.reduce([0, *(effect[8 * byte + b] for b in range(8) if value >> b & 1)])

    @staticmethod
    def _by_effect(masks: np.ndarray, effects: np.ndarray) -> dict[int, np.ndarray]:
        return {int(e): masks[effects == e] for e in np.unique(effects)}

    def bucket(self, prints: np.ndarray) -> np.ndarray:
        parts = np.ascontiguousarray(prints).view(np.uint8).reshape(-1, 8)
        return np.bitwise_xor.reduce([self.of_byte[i, parts[:, i]] for i in range(8)], axis=0) if len(prints) else np.zeros(0, dtype=np.int64)

    def visits(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The buckets that each fingerprint is sent to."""
        odd, home = np.bitwise_count(prints) % 2 == 1, self.bucket(prints)
        near = np.array(sorted(self.sets[0]), dtype=np.int64)
        every = np.array(sorted({*self.sets[0], *self.sets[1]}), dtype=np.int64)
        where = [(home[part][:, None] ^ effects[None, :]).ravel() for part, effects in ((~odd, near), (odd, every))]
        what = [np.repeat(prints[part], len(effects)) for part, effects in ((~odd, near), (odd, every))]
        return np.concatenate(where), np.concatenate(what)

    def links(self, bucket: int, prints: np.ndarray) -> np.ndarray:
        """Pairs within the distance that connect all fingerprints that meet in a bucket."""
        values, sources, further = [np.zeros(0, dtype=np.uint64)], [np.zeros(0, dtype=np.uint64)], [np.zeros(0, dtype=bool)]
        odd = np.bitwise_count(prints) % 2 == 1
        for far, who in ((False, prints), (True, prints[odd])):
            need = self.bucket(who) ^ bucket
            order = np.argsort(need, kind="stable")
            who, need = who[order], need[order]
            for part in np.split(np.arange(len(who)), np.flatnonzero(np.diff(need)) + 1):
                if len(part) and (masks := self.sets[far].get(int(need[part[0]]))) is not None:
                    values.append((who[part][:, None] ^ masks[None, :]).ravel())
                    sources.append(np.repeat(who[part], len(masks)))
                    further.append(np.full(len(values[-1]), far))
        value, source, far = np.concatenate(values), np.concatenate(sources), np.concatenate(further)
        order = np.argsort(value, kind="stable")  # near visits come first and stay first
        value, source, far = value[order], source[order], far[order]
        head = np.maximum.accumulate(np.where(np.concatenate([[True], value[1:] != value[:-1]]), np.arange(len(value)), 0)) if len(value) else np.zeros(0, dtype=np.int64)
        pairs = np.stack([source[head], source], axis=1)
        real = (pairs[:, 0] != pairs[:, 1]) & ~far[head] & (np.bitwise_count(pairs[:, 0] ^ pairs[:, 1]) <= self.distance)
        return _forest(np.unique(pairs[real], axis=0))


def _forest(pairs: np.ndarray) -> np.ndarray:
    """Those of the pairs that connect something not yet connected."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = x = parent[up]
        return x

    kept = []
    for a, b in pairs.tolist():
        a_root, b_root = root(a), root(b)
        if a_root != b_root:
            parent[max(a_root, b_root)] = min(a_root, b_root)
            kept.append((a, b))
    return np.array(kept, dtype=np.uint64).reshape(-1, 2)


def close_fingerprints(prints: DataFrame, max_distance: int = 3) -> DataFrame:
    """Links ``a``, ``b`` between fingerprints that connect all pairs within ``max_distance`` bits.

    ``prints`` has one column of distinct fingerprints. Not every pair is listed, but
    whatever a chain of close pairs connects is connected by the links.
    """
    if not 0 < max_distance <= 4:
        raise ValueError("max_distance must be 1 to 4")
    bucket_bits = max(0, (prints.count() * 600 // BUCKET_VALUES).bit_length())

    def send(batches):
        balls = _Balls(max_distance, bucket_bits)
        for batch in batches:
            prints = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for part in np.array_split(prints, len(prints) // 2000 + 1):
                where, what = balls.visits(part)
                order = np.argsort(where, kind="stable")
                where, what = where[order], what[order]
                first = np.flatnonzero(np.concatenate([[True], where[1:] != where[:-1]])) if len(where) else np.zeros(0, dtype=np.int64)
                blobs = [x.tobytes() for x in np.split(what, first[1:])] if len(first) else []
                yield pa.RecordBatch.from_arrays([pa.array(where[first], pa.int64()), pa.array(blobs, pa.binary())], names=["bucket", "prints"])

    def meet(table: pa.Table) -> pa.Table:
        prints = np.concatenate([np.frombuffer(x, dtype=np.uint64) for x in table["prints"].to_pylist()])
        found = _Balls(max_distance, bucket_bits).links(table["bucket"][0].as_py(), prints).view(np.int64)
        return pa.table({"a": pa.array(found[:, 0]), "b": pa.array(found[:, 1])})

    return prints.mapInArrow(send, "bucket bigint, prints binary").groupBy("bucket").applyInArrow(meet, "a bigint, b bigint")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents belong together if a chain of fingerprints that differ in at most
    ``max_distance`` bits leads from one to the other; ``component_id`` is the
    smallest id among them (null if all their ids are null). One row for each input
    row. Texts without words share fingerprint zero and so one component.
    """
    spark, path = docs.sparkSession, new_location(docs.sparkSession, "fingerprints")
    fingerprints(docs, shingle_words, id_col, text_col).withColumnRenamed(id_col, "id").write.parquet(path)
    every = spark.read.parquet(path)
    distinct = every.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    roots = connected_components(close_fingerprints(distinct.select("fingerprint"), max_distance))
    rooted = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return every.join(groups, "fingerprint").select(F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest id.

    All columns stay. Rows that share an id are one document and stay or go together;
    rows without an id stay.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_distance, id_col, text_col)
    return docs.join(groups.filter(F.col(id_col) != F.col("component_id")).select(id_col), id_col, "left_anti").select(*(F.col(f"`{c}`") for c in docs.columns))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents: shingles of three words, at most three differing bits."""
    return near_duplicate_groups(spark.read.parquet(table_path(data_dir, "documents")))
