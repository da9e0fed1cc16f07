"""Removing passages that recur anywhere in a corpus, word for word.

A passage recurs if a run of ``window`` words also starts somewhere else, in the
same document or another. Three steps find every such run:

1. *Seeds.* Every window has one seed, the short phrase in it with the smallest
   hash. Equal windows have equal seeds, and about one word in twelve starts a
   seed, so counting seeds rules out most of the text cheaply.
2. *Confirming.* Windows whose seed recurs are counted themselves.
3. *Locating.* Each shard of documents compiles the recurring passages that it
   needs into an Aho-Corasick automaton over word numbers and streams all its
   documents through it; every word inside an occurrence goes.

The corpus is never compared pairwise, and a passage shared by every document
costs one entry per shard. Hashes have 64 bits: a window is taken for another
with a probability of (windows in the corpus) / 2**64.
"""

from __future__ import annotations

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank.llm import exchange, wordhash
from clickrank.sources.tables import table_path

#: Words in a seed phrase.
SEED_WORDS = 12


def _sliding(values: np.ndarray, size: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over each run of ``size`` values."""
    width, out = 1, values
    while 2 * width <= size:
        out = pick(out[:-width], out[width:])
        width *= 2
    return pick(out[: len(values) - size + 1], out[size - width :][: len(values) - size + 1]) if width < size else out


class _Windows:
    """The windows of a block of texts that lie within one text, by their first word."""

    def __init__(self, words: np.ndarray, first: np.ndarray, size: int):
        self.words, self.size, self.seed_words = words, size, min(SEED_WORDS, size)
        n = max(len(words) - size + 1, 0)
        inside = np.zeros(len(words) + 1, dtype=np.int64)
        long_enough = np.diff(first) >= size
        np.add.at(inside, first[:-1][long_enough], 1)
        np.add.at(inside, first[1:][long_enough] - size + 1, -1)
        self.inside = np.cumsum(inside)[:n] > 0

    def seeds(self) -> tuple[np.ndarray, np.ndarray]:
        """Every window's seed, and all places that start a seed."""
        if not len(self.inside):
            return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.uint64)
        phrases = wordhash.window_hashes(self.words, self.seed_words)
        reach = self.size - self.seed_words + 1
        least = np.where(self.inside, _sliding(phrases, reach, np.minimum), np.uint64(0))
        edge = np.zeros(reach - 1, dtype=np.uint64)
        chosen = _sliding(np.concatenate([edge, least, edge]), reach, np.maximum)
        return least, phrases[(chosen == phrases) & (chosen > 0)]

    def hashes(self) -> np.ndarray:
        return wordhash.window_hashes(self.words, self.size)


def _is_in(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    if not len(ordered):
        return np.zeros(len(values), dtype=bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def remove_repeated_passages(docs: DataFrame, window: int = 35, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Drop every word covered by a run of ``window`` words that occurs more than once in the corpus.

    Words are runs without ASCII white space, compared as they are. Returns one
    row for each input row: the id, ``n_words``, ``n_removed`` and ``kept_text``
    (the words left, joined by single spaces). A missing text has no words; texts
    shorter than a window are left alone; repeated rows count as repeats of each
    other. Other columns of ``docs`` are not read.
    """
    shards = exchange.shard_count(docs, text_col)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).withColumn("shard", exchange.shard_of(shards, "id", "text"))

    def windows_of(table: pa.Table):
        for first, last, data, bounds in wordhash.blocks(table["text"]):
            words, starts, ends, at = wordhash.words_of(data, bounds)
            yield first, last, data, bounds, starts, ends, at, _Windows(words, at, window)

    def seeds(table: pa.Table) -> pa.Table:
        found = exchange.merged([w.seeds()[1] for *_, w in windows_of(table)])
        return exchange.count_rows(exchange.packed(table["shard"][0].as_py(), shards, *found))

    def candidates(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(table) or not len(answers):
            return exchange.count_rows([])
        again, found = exchange.answered(answers, "keys"), []
        for *_, w in windows_of(table):
            found.append(w.hashes()[_is_in(w.seeds()[0], again) & w.inside])
        return exchange.count_rows(exchange.packed(table["shard"][0].as_py(), shards, *exchange.merged(found)))

    def locate(table: pa.Table, answers: pa.Table) -> pa.Table:
        confirmed = exchange.answered(answers, "keys")
        blocks = list(windows_of(table))
        numbers = np.unique(np.concatenate([np.zeros(0, dtype=np.uint64), *(b[-1].words for b in blocks)]))
        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH, ahocorasick.KEY_SEQUENCE)
        for *_, w in blocks:
            hits = np.flatnonzero(_is_in(w.hashes(), confirmed) & w.inside)
            for start in _covering(hits, window):
                automaton.add_word(tuple(np.searchsorted(numbers, w.words[start : start + window]).tolist()))
        if len(automaton):
            automaton.make_automaton()
        out = []
        for first, last, data, bounds, starts, ends, at, w in blocks:
            gone = np.zeros(len(w.words) + 1, dtype=np.int64)
            if len(automaton):
                ids = np.searchsorted(numbers, w.words).tolist()
                for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True):
                    if b - a >= window:
                        stops = np.fromiter((a + end for end, _ in automaton.iter(tuple(ids[a:b]))), dtype=np.int64)
                        np.add.at(gone, stops - window + 1, 1)
                        np.add.at(gone, stops + 1, -1)
            keep = np.cumsum(gone)[:-1] == 0
            kept = np.concatenate([[0], np.cumsum(keep)])[at]
            out.append(
                pa.table(
                    {
                        "id": table["id"].slice(first, last - first).combine_chunks(),
                        "n_words": pa.array(np.diff(at), pa.int64()),
                        "n_removed": pa.array(np.diff(at) - np.diff(kept), pa.int64()),
                        "kept_text": wordhash.joined_words(data, bounds, starts[keep], ends[keep], kept),
                    }
                )
            )
        return pa.concat_tables(out)

    by_shard = texts.groupBy("shard")
    again = exchange.recurring(by_shard.applyInArrow(seeds, exchange.COUNTS_SCHEMA))
    counted = by_shard.cogroup(again.groupBy("shard")).applyInArrow(candidates, exchange.COUNTS_SCHEMA)
    confirmed = exchange.recurring(counted)
    id_type = docs.schema[id_col].dataType.simpleString()
    found = by_shard.cogroup(confirmed.groupBy("shard")).applyInArrow(locate, f"id {id_type}, n_words bigint, n_removed bigint, kept_text string")
    return found.withColumnRenamed("id", id_col)


def _covering(hits: np.ndarray, window: int) -> list[int]:
    """Few of the recurring windows that together cover every word of all of them."""
    chosen, runs = [], np.flatnonzero(np.diff(hits) > 1) + 1
    for run in np.split(hits, runs):
        if len(run):
            chosen += range(int(run[0]), int(run[-1]), window)
            chosen.append(int(run[-1]))
    return chosen


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document once passages of 35 words that recur in the corpus are gone.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept_sha256``, the digest
    of the remaining words joined by single spaces.
    """
    found = remove_repeated_passages(spark.read.parquet(table_path(data_dir, "documents")))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
