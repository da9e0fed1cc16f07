"""Removing strings of bytes that an earlier document already has, by sorting suffixes.

Every suffix of every text counts with its first ``length`` bytes. Suffixes are
range-partitioned at sampled splitters, each bucket sorts its own by multikey
quicksort, and equal neighbours are strings that recur.

A suffix is placed by its least token, not by its first one: equal strings have the same
one, and neighbouring suffixes mostly share it, so that they travel as one short piece
of text and not as one copy of the string each. As splitters lie between tokens, equal
strings never end up on both sides of one. Where one token alone would fill a bucket,
its suffixes travel one by one and are placed by their whole text as well.

Only pieces whose token recurs are sent, and a piece once from each shard of the
documents, however many of them hold it. Hashes choose what is compared; what is
removed rests on comparing the bytes themselves.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank.llm import exchange
from clickrank.sources.tables import table_path

#: Text whose recurring pieces make up one bucket, on average.
BUCKET_BYTES = 6 << 20
#: Sampled pieces for each bucket; a token with half as many is placed by whole strings.
SAMPLED = 32
#: Of this many bytes, the first ``STRETCH`` are looked at to find splitters.
SAMPLE_STEP, STRETCH = 1 << 16, 1 << 10
#: Bytes hashed at a time; bounds the temporary arrays.
BLOCK_BYTES = 1 << 18

_FACTORS = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, size=1 << 10, dtype=np.uint64) | np.uint64(1)
_PIECES = "shard int, bucket int, starts binary, counts binary, owners binary, marks binary, text binary"
_LAST = np.iinfo(np.int64).max


def _words(text: np.ndarray, order: str = "<") -> np.ndarray:
    """Eight bytes from each place on, as a number."""
    return np.ndarray((len(text) - 7,), f"{order}u8", text, strides=(1,))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _FACTORS[0]
    return x ^ (x >> np.uint64(29))


def _steps(length: int) -> list[int]:
    """Where to read eight bytes so that all ``length`` bytes are read."""
    return [*range(0, length - 8, 8), length - 8]


def _sliding_least(x: np.ndarray, size: int) -> np.ndarray:
    step = 1
    while step * 2 <= size:
        x, step = np.minimum(x[:-step], x[step:]), step * 2
    return np.minimum(x[: len(x) - (size - step)], x[size - step :]) if step < size else x


class _Shard:
    """Texts one after the other, cut into pieces: neighbouring strings with the same least token.

    ``starts`` and ``counts`` are the pieces' first strings and numbers of strings,
    ``tokens`` hashes of their least tokens and ``keys`` their places in the range
    of buckets. Tokens in ``frequent`` have a piece for each string.
    """

    def __init__(self, data: np.ndarray, bounds: np.ndarray, length: int, bits: int, frequent: np.ndarray):
        self.length, self.bounds, self.size = length, bounds, len(data)
        self.token = max(length // 2 // 8 * 8, 8)
        self.text = np.concatenate([data, np.zeros(length + 8, dtype=np.uint8)])
        self.words = _words(self.text)
        edges = np.zeros(self.size + 1, dtype=np.int8)
        long = np.diff(bounds) >= length
        np.add.at(edges, bounds[:-1][long], 1)
        np.add.at(edges, bounds[1:][long] - length + 1, -1)
        inside = np.cumsum(edges[:-1], dtype=np.int8) > 0
        low = np.uint64((1 << (64 - bits)) - 1)
        parts = [self._runs(lo, inside[lo : lo + BLOCK_BYTES], ~low) for lo in range(0, self.size, BLOCK_BYTES)]
        none = np.zeros(0, dtype=np.int64)
        starts, counts, tokens = (np.concatenate(x) for x in zip((none, none, none.astype(np.uint64)), *parts, strict=True))
        fits = self.length - self.token + 1
        fits = np.where(_is_in(tokens, frequent), 1, fits)
        pieces = -(-counts // fits)
        first = np.repeat(np.cumsum(pieces) - pieces, pieces)
        step, fits = np.arange(len(first)) - first, np.repeat(fits, pieces)
        self.starts, self.tokens = np.repeat(starts, pieces) + step * fits, np.repeat(tokens, pieces)
        self.counts = np.minimum(np.repeat(counts, pieces) - step * fits, fits)
        self.digests = _mixed(self._digest(self.starts) + self._digest(self.starts + self.counts - 1) * _FACTORS[1] + self.counts.astype(np.uint64))
        self.keys = np.where(_is_in(self.tokens, frequent), self.tokens | (self.digests & low), self.tokens)

    def _runs(self, lo: int, inside: np.ndarray, high: np.uint64):
        words = self.words[lo : lo + len(inside) + self.length - 8]
        tokens = sum((words[k : len(words) - self.token + 8 + k] * _FACTORS[2 + k] for k in range(0, self.token, 8)), np.uint64(0))
        least = (_sliding_least(_mixed(tokens), self.length - self.token + 1) & high)[: len(inside)]
        fresh = inside.copy()
        fresh[1:] &= ~inside[:-1] | (least[1:] != least[:-1])
        ends = inside.copy()
        ends[:-1] &= ~inside[1:] | fresh[1:]
        starts = np.flatnonzero(fresh)
        return starts + lo, np.flatnonzero(ends) + 1 - starts, least[starts]

    def _digest(self, at: np.ndarray) -> np.ndarray:
        total = np.zeros(len(at), dtype=np.uint64)
        for k in _steps(self.length):
            total += self.words[at + k] * _FACTORS[2 + k]
        return _mixed(total)

    def same(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Whether pieces have the same text."""
        same = self.counts[one] == self.counts[other]
        for ends in (0, 1):
            a, b = (self.starts[x] + ends * (self.counts[x] - 1) for x in (one, other))
            for k in _steps(self.length):
                same &= self.words[a + k] == self.words[b + k]
        return same


def _is_in(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    if not len(ordered):
        return np.zeros(len(values), dtype=bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def sorted_strings(text: np.ndarray, at: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The order of the strings of ``length`` bytes at ``at``, and where in it a new string begins.

    Multikey quicksort, several bytes at a time: strings that agree on some bytes are sorted
    by the next ones. Groups that turn out to be equal throughout need no more sorting.
    """
    text = np.concatenate([text, np.zeros(8, dtype=np.uint8)])
    words = _words(text, ">")
    leading = words[at].astype(np.uint64)
    order = np.argsort(leading)
    leading = leading[order]
    fresh = np.ones(len(at), dtype=bool)
    fresh[1:] = leading[1:] != leading[:-1]
    open_, depth = np.arange(len(at)), 8
    while depth < length:
        starts = fresh[open_]
        group = np.cumsum(starts) - 1
        here, differs = at[order[open_]], ~starts
        rest = np.flatnonzero(differs)
        unequal = np.zeros(len(rest), dtype=bool)
        for k in sorted({max(min(k, length - 8), 0) for k in range(depth, length, 8)}):
            unequal |= words[here[rest] + k] != words[here[rest - 1] + k]
        mixed = np.zeros(int(group[-1]) + 1 if len(group) else 0, dtype=bool)
        mixed[group[rest[unequal]]] = True
        keep = mixed[group]
        open_, group, here = open_[keep], group[keep], here[keep]
        if not len(open_):
            break
        group = np.cumsum(np.diff(group, prepend=group[0]) > 0)
        taken = min((64 - int(group[-1]).bit_length()) // 8, length - depth)
        following = words[here + depth].astype(np.uint64) >> np.uint64(64 - 8 * taken)
        keys = (group.astype(np.uint64) << np.uint64(8 * taken)) | following if taken < 8 else following
        again = np.argsort(keys)
        order[open_], keys = order[open_][again], keys[again]
        fresh[open_[1:]] |= keys[1:] != keys[:-1]
        depth += taken
    return order, fresh


def _message(shard: int, bucket: int, starts, counts, owners, marks, text: bytes = b"") -> dict:
    columns = {"starts": starts.astype(np.int64), "counts": counts.astype(np.uint8), "owners": owners, "marks": marks.astype(np.uint8)}
    return {"shard": shard, "bucket": bucket, **{name: exchange.pack(x) for name, x in columns.items()}, "text": text}


def _table(rows: list[dict]) -> pa.Table:
    kinds = {name: pa.int32() if kind == "int" else pa.binary() for name, kind in (c.split() for c in _PIECES.split(", "))}
    return pa.Table.from_pylist(rows, schema=pa.schema(kinds))


def _unpacked(rows: list[dict]) -> list[np.ndarray]:
    """Starts, counts, owners and marks of messages, one after the other."""
    kinds = {"starts": np.int64, "counts": np.uint8, "owners": np.int64, "marks": np.uint8}
    return [np.concatenate([np.zeros(0, kind), *(exchange.unpack(r[name], kind) for r in rows)]) for name, kind in kinds.items()]


def _first_owners(length: int, width: int):
    """For the pieces of one bucket: which of their strings an earlier document has."""

    def find(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        _, counts, owners, shared = _unpacked(rows)
        text = np.concatenate([np.frombuffer(zstandard.decompress(r["text"]), np.uint8) for r in rows])
        counts = counts.astype(np.int64)
        piece = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
        offset = np.arange(len(piece)) - np.repeat(np.cumsum(counts) - counts, counts)
        order, fresh = sorted_strings(text, piece.astype(np.int64) * width + offset, length)
        groups = np.flatnonzero(fresh)
        least = np.empty(len(piece), dtype=np.int64)
        least[order] = np.repeat(np.minimum.reduceat(owners[piece[order]], groups), np.diff(groups, append=len(piece)))
        told = (least < owners[piece]) | (shared[piece] > 0)
        fresh = told.copy()
        fresh[1:] &= ~told[:-1] | (piece[1:] != piece[:-1]) | (least[1:] != least[:-1])
        ends = told.copy()
        ends[:-1] &= ~told[1:] | fresh[1:]
        begin, end = np.flatnonzero(fresh), np.flatnonzero(ends) + 1
        out, first = [], 0
        for r in rows:
            starts = exchange.unpack(r["starts"], np.int64)
            last = first + len(starts)
            mine = slice(*np.searchsorted(piece[begin], [first, last]))
            at = starts[piece[begin[mine]] - first]
            if len(at):
                out.append(_message(r["shard"], r["bucket"], at, end[mine] - begin[mine], least[begin[mine]], offset[begin[mine]]))
            first = last
        return _table(out)

    return find


def _splitters(texts: DataFrame, length: int, bits: int, size: int, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The keys between the buckets, and the tokens that alone would fill one."""
    none, apart = np.zeros(0, dtype=np.uint64), SAMPLE_STEP
    each = max(int(size / apart * STRETCH * 4 / length) // (SAMPLED * buckets), 1)

    def sample(batches):
        for batch in batches:
            data, _ = _joined(batch.column(0))
            stretches = [data[i : i + STRETCH] for i in range(0, len(data), apart)]
            bounds = np.cumsum([0, *map(len, stretches)])
            shard = _Shard(np.concatenate([data[:0], *stretches]), bounds, length, bits, none)
            picked = slice(int(shard.digests[0] % np.uint64(each)) if len(shard.digests) else 0, None, each)
            yield pa.RecordBatch.from_arrays([pa.array(x[picked].view(np.int64)) for x in (shard.tokens, shard.digests)], names=["token", "digest"])

    if buckets == 1:
        return none, none
    found = texts.select("text").mapInArrow(sample, "token bigint, digest bigint").toPandas()
    tokens, digests = (found[c].to_numpy(np.int64).view(np.uint64) for c in ("token", "digest"))
    values, seen = np.unique(tokens, return_counts=True)
    frequent = values[seen >= max(SAMPLED // 2, 2)]
    low = np.uint64((1 << (64 - bits)) - 1)
    keys = np.sort(np.where(_is_in(tokens, frequent), tokens | (digests & low), tokens))
    return keys[np.arange(1, buckets) * len(keys) // buckets] if len(keys) else none, frequent


def _joined(texts) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of texts, one after the other, and where each begins."""
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    texts = texts.fill_null("").cast(pa.large_string())
    if not len(texts):
        return np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


def remove_repeated_strings(docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts in a document with a smaller id.

    Texts count as UTF-8 and strings never run from one into the next. Returns a row
    for each input row: the id, ``n_bytes``, ``n_removed``, ``n_spans`` (removed
    stretches) and ``kept``, the bytes left, which may have lost a part of a character.

    Ids are integers. Rows with the same id don't count as earlier than each other, and rows
    without one come last. Missing texts are empty; texts shorter than ``length`` stay whole.
    """
    if not 16 <= length <= 255:
        raise ValueError("length must be 16 to 255 bytes")
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    shards, buckets = size // exchange.SHARD_BYTES + 1, size // BUCKET_BYTES + 1
    bits = min(max(int(size).bit_length() + 3, 32), 48)
    width = 2 * length - max(length // 2 // 8 * 8, 8)
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text")).withColumn("shard", exchange.shard_of(shards, "id", "text"))
    edges, frequent = _splitters(texts, length, bits, size, buckets)

    def cut(table: pa.Table) -> tuple[pa.Table, np.ndarray, _Shard]:
        table = table.sort_by([("id", "ascending"), ("text", "ascending")])
        return table, table["id"].fill_null(_LAST).to_numpy(), _Shard(*_joined(table["text"]), length, bits, frequent)

    def tokens(table: pa.Table) -> pa.Table:
        found = exchange.merged([cut(table)[2].tokens])
        return exchange.count_rows(exchange.packed(table["shard"][0].as_py(), shards, *found))

    def pieces(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(table) or not len(answers):
            return _table([])
        number = table["shard"][0].as_py()
        _, ids, shard = cut(table)
        chosen = np.flatnonzero(_is_in(shard.tokens, exchange.answered(answers, "keys")))
        chosen = chosen[np.lexsort((shard.digests[chosen], shard.keys[chosen]))]
        fresh = np.ones(len(chosen), dtype=bool)
        fresh[1:] = ~shard.same(chosen[1:], chosen[:-1])
        owners = ids[np.searchsorted(shard.bounds, shard.starts[chosen], side="right") - 1]
        firsts = np.flatnonzero(fresh)
        shared = np.maximum.reduceat(owners, firsts) > owners[firsts] if len(firsts) else fresh
        chosen, owners = chosen[firsts], owners[firsts]
        starts, counts = shard.starts[chosen], shard.counts[chosen]
        bounds = np.searchsorted(np.searchsorted(edges, shard.keys[chosen], side="right"), np.arange(buckets + 1))
        rows, column = [], np.arange(width)
        views = np.lib.stride_tricks.sliding_window_view(np.concatenate([shard.text, np.zeros(width, np.uint8)]), width)
        for b in np.flatnonzero(np.diff(bounds)):
            mine = slice(bounds[b], bounds[b + 1])
            text = np.where(column < counts[mine, None] + length - 1, views[starts[mine]], 0).astype(np.uint8)
            rows.append(_message(number, int(b), starts[mine], counts[mine], owners[mine], shared[mine], zstandard.compress(text.tobytes(), 1)))
        return _table(rows)

    def remove(table: pa.Table, answers: pa.Table) -> pa.Table:
        table, ids, shard = cut(table)
        at, counts, least, offset = _unpacked(answers.to_pylist())
        told = np.searchsorted(shard.starts, at)
        copies = np.flatnonzero(_is_in(shard.digests, np.unique(shard.digests[told])))
        copies = copies[np.argsort(shard.digests[copies], kind="stable")]
        first, last = (np.searchsorted(shard.digests[copies], shard.digests[told], side=s) for s in ("left", "right"))
        which = np.repeat(np.arange(len(told)), last - first)
        copy = copies[np.arange(len(which)) - np.repeat(np.cumsum(last - first) - last, last - first)]
        owners = ids[np.searchsorted(shard.bounds, shard.starts[copy], side="right") - 1]
        gone = (owners > least[which]) & shard.same(copy, told[which])
        begin = shard.starts[copy[gone]] + offset[which[gone]]
        marks = np.zeros(shard.size + 1, dtype=np.int32)
        np.add.at(marks, begin, 1)
        np.add.at(marks, begin + counts[which[gone]] + (length - 1), -1)
        removed = np.cumsum(marks[: shard.size], dtype=np.int32) > 0
        opens = removed.copy()
        opens[1:] &= ~removed[:-1]
        inner = shard.bounds[1:-1][shard.bounds[1:-1] < shard.size]
        opens[inner] = removed[inner]
        lost, spans = (np.searchsorted(np.flatnonzero(x), shard.bounds) for x in (removed, opens))
        kept = pa.py_buffer(shard.text[: shard.size][~removed].tobytes())
        sizes = [pa.array(np.diff(x), pa.int64()) for x in (shard.bounds, lost, spans)]
        kept = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(table), [None, pa.py_buffer((shard.bounds - lost).tobytes()), kept])
        return pa.table([table["id"], *sizes, kept.cast(pa.binary())], names=["id", "n_bytes", "n_removed", "n_spans", "kept"])

    by_shard = texts.groupBy("shard")
    again = exchange.recurring(by_shard.applyInArrow(tokens, exchange.COUNTS_SCHEMA))
    sent = by_shard.cogroup(again.groupBy("shard")).applyInArrow(pieces, _PIECES)
    earlier = sent.groupBy("bucket").applyInArrow(_first_owners(length, width), _PIECES)
    found = by_shard.cogroup(earlier.groupBy("shard")).applyInArrow(remove, "id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
    return found.withColumnRenamed("id", id_col)


def first_seen_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the strings of 50 bytes that an earlier document has.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_sha256``, the
    digest of the remaining bytes.
    """
    found = remove_repeated_strings(spark.read.parquet(table_path(data_dir, "documents")))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
