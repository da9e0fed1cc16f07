"""Scoring texts with a smoothed n-gram model, run as a weighted backoff automaton.

A word after a context is as likely as its count there, smoothed towards its
likelihood after the context one word shorter:

    p(w | context) = (count(context w) + K * p(w | shorter)) / (count(context) + K)

which sums to one in every context. As an automaton, each n-gram seen in
training is an arc that carries the logarithm of this value; where a state has no
arc for the next word, its failure arc costs log(K / (count(context) + K)) and
leads to the shorter context. One pass from left to right over a text carries the
state and adds up the weights.

The model grows with the corpus, so no task holds it: each shard of documents
gets the corpus counts of its own n-grams and compiles the part of the automaton
that its texts can reach, laid out along them. Words and pairs of words are exchanged
first. A longer n-gram can be in another shard only if all its pairs are, so only
such ones are exchanged after them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank.llm import exchange, wordhash
from clickrank.sources.tables import table_path

#: Pseudo-count that the lower-order model gets in every context.
STRENGTH = 30.0
#: Pseudo-count of every word, and of one unknown word, in the lowest order.
WORD_PRIOR = 0.1
#: Text in one shard: its automaton takes about 30 bytes for each byte of text.
SHARD_BYTES = 7 << 20
#: Distinct words of batches of texts that a task gathers before it sends them on.
WAITING_WORDS = 4_000_000
#: Tokens whose arcs are turned into Python numbers at a time.
STRETCH = 1 << 16

_BEGIN, _END = np.uint64(0x5BD1E995B5297A4D), np.uint64(0x68E31DA41B56C4E9)
_STEP = np.uint64(0xD6E8FEB86659FD93)


class _Tokens:
    """The tokens of many texts in a row: a begin mark, the words, an end mark for each."""

    def __init__(self, texts: pa.ChunkedArray):
        parts, sizes = [np.zeros(0, dtype=np.uint64)], [np.zeros(0, dtype=np.int64)]
        for _, _, data, bounds in wordhash.blocks(texts):
            words, _, _, first = wordhash.words_of(data, bounds, lower=True)
            parts.append(np.insert(words, np.repeat(first, 2)[1:-1], np.tile([_BEGIN, _END], len(first) - 1)))
            sizes.append(np.diff(first) + 2)
        self.hashes, sizes = np.concatenate(parts), np.concatenate(sizes)
        self.first = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
        self.place = np.arange(len(self.hashes)) - np.repeat(self.first[:-1], sizes)
        self.text = np.repeat(np.arange(len(sizes)), sizes)

    def grams(self, first: int, last: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """For ``first`` to ``last`` tokens: where such n-grams end, and their keys."""
        ends, found, keys = [], [], self.hashes
        for n in range(1, last + 1):
            if n > 1:
                keys = wordhash.mix(np.concatenate([keys[:1], keys[:-1]]) * _STEP + self.hashes + np.uint64(n))
            if n >= first:
                ends.append(np.flatnonzero(self.place >= n - 1))
                found.append(keys[ends[-1]])
        return ends, found


def _vocabulary(docs: DataFrame, text: str, shards: int) -> tuple[int, int]:
    """Tokens and distinct tokens of the texts, end marks included."""

    def counted(batches):
        """A task's words, sent once it has many of them or has read all its texts."""
        keys, counts, waiting = [], [], 0
        for batch in batches:
            tokens = _Tokens(pa.chunked_array([batch.column(0)]))
            for mine, new in zip((keys, counts), exchange.merged([tokens.hashes[tokens.place > 0]]), strict=True):
                mine.append(new)
            waiting += len(keys[-1])
            if waiting > WAITING_WORDS:
                yield from sent(keys, counts)
                keys, counts, waiting = [], [], 0
        yield from sent(keys, counts)

    def sent(keys, counts):
        return exchange.count_rows(exchange.packed(0, shards, *exchange.merged(keys, counts))).to_batches() if keys else []

    def added(table: pa.Table) -> pa.Table:
        keys = np.unique(np.concatenate([exchange.unpack_keys(x) for x in table["keys"].to_pylist()]))
        tokens = sum(int(exchange.unpack(x, np.uint32).sum(dtype=np.int64)) for x in table["counts"].to_pylist())
        return pa.table({"tokens": pa.array([tokens], pa.int64()), "words": pa.array([len(keys)], pa.int64())})

    found = docs.select(text).mapInArrow(counted, exchange.COUNTS_SCHEMA).groupBy("bucket").applyInArrow(added, "tokens bigint, words bigint")
    sums = found.agg(F.sum("tokens").alias("tokens"), F.sum("words").alias("words")).first()
    return sums["tokens"] or 0, sums["words"] or 0


class _Automaton:
    """The states and arcs that some texts can reach, laid out along their tokens.

    A state is an n-gram met in training, known by its length where it ends. The token
    after it has an arc from the state if training has the n-gram longer by this token.
    """

    def __init__(self, counts: list[np.ndarray], tokens: int, words: int, strength: float):
        """``counts`` has, for each length and token, how often training has the n-gram that ends there."""
        word_chance = (counts[0] + WORD_PRIOR) / (tokens + WORD_PRIOR * (words + 1))
        self.word_score = np.log10(word_chance)
        self.highest = np.where(counts[0] > 0, max(len(counts) - 1, 0), 0)  # a word not met leads to the empty state
        chance, arcs, fails = word_chance, [self.word_score], [np.zeros(len(word_chance))]
        for shorter, count in zip(counts[:-1], counts[1:], strict=True):
            context = np.concatenate([shorter[:1], shorter[:-1]])
            chance = (count + strength * chance) / (context + strength)
            arcs.append(np.where(count > 0, np.log10(chance), np.nan))
            fails.append(np.log10(strength / (context + strength)))
        self.arcs, self.fails = arcs, fails

    def score(self, first: int, last: int) -> float:
        """Log-probability of the tokens after ``first``, which sets the state to start from."""
        state, total = min(int(self.highest[first]), 1), 0.0
        for start in range(first + 1, last, STRETCH):
            part = slice(start, min(start + STRETCH, last))
            rows = (np.stack([x[part] for x in of_length], axis=1).tolist() for of_length in (self.arcs, self.fails))
            for arcs, fails, highest in zip(*rows, self.highest[part].tolist(), strict=True):
                while (weight := arcs[state]) != weight:  # no arc
                    total += fails[state]
                    state -= 1
                total += weight
                state = state + 1 if state < highest else highest
        return total


def score_texts(docs: DataFrame, held_out: Column, order: int = 2, strength: float = STRENGTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10-probability of every text under an n-gram model of the texts that are not ``held_out``.

    Tokens are the words between ASCII white space with A-Z lower-cased, then one
    end mark; a missing text is an empty one. Returns a row for each input row: the
    id, ``held_out`` (false where the condition is null), ``n_tokens``, ``n_known``
    (tokens seen in training), ``train_tokens``, ``base_score`` (of single words)
    and ``score`` (of the model). With nothing to learn from, every token is unknown.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    shards = exchange.shard_count(texts, "text", SHARD_BYTES)
    tokens, words = _vocabulary(texts.filter(~F.col("held_out")), "text", shards)
    by_shard = texts.withColumn("shard", exchange.shard_of(shards, "id", "text")).groupBy("shard")

    def tallied(table: pa.Table, found: _Tokens, ends: np.ndarray, keys: np.ndarray):
        """Distinct keys, how many of each the shard adds to training, and each key's place among them."""
        distinct, at = np.unique(keys, return_inverse=True)
        learned = ~np.asarray(table["held_out"])[found.text[ends]]
        return distinct, np.bincount(at, weights=learned, minlength=len(distinct)), at

    def short(table: pa.Table, found: _Tokens):
        ends, keys = found.grams(1, min(order, 2))
        return ends, *tallied(table, found, np.concatenate(ends), np.concatenate(keys))

    def elsewhere(found: _Tokens, ends: list[np.ndarray], held: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Longer n-grams: where they end, their keys, and whether another shard can have them."""
        pairs = np.zeros(len(found.hashes), dtype=bool)
        pairs[ends[1]] = held[len(ends[0]) :]
        longer, keys = found.grams(3, order)
        for n, at in enumerate(longer, 3):
            longer[n - 3] = (at, np.logical_and.reduce([pairs[at - k] for k in range(n - 1)]))
        return *(np.concatenate(x) for x in zip(*longer, strict=True)), np.concatenate(keys)

    def count_short(table: pa.Table) -> pa.Table:
        _, distinct, counts, _ = short(table, _Tokens(table["text"]))
        return exchange.count_rows(exchange.packed(table["shard"][0].as_py(), shards, distinct, counts))

    def count_longer(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(table):
            return exchange.count_rows([])
        found = _Tokens(table["text"])
        ends, _, _, at = short(table, found)
        places, shared, keys = elsewhere(found, ends, exchange.held_elsewhere(answers)[at])
        distinct, counts, _ = tallied(table, found, places[shared], keys[shared])
        return exchange.count_rows(exchange.packed(table["shard"][0].as_py(), shards, distinct, counts))

    def scored(table: pa.Table, answers: pa.Table) -> pa.Table:
        found = _Tokens(table["text"])
        late = np.asarray(answers["bucket"]) >= shards
        early, late = answers.filter(pa.array(~late)), answers.filter(pa.array(late))
        ends, _, _, at = short(table, found)
        counts = np.zeros((order, len(found.hashes)))
        totals = exchange.answered(early, "counts")[at]
        for n, places in enumerate(ends):
            counts[n, places], totals = totals[: len(places)], totals[len(places) :]
        if order > 2:
            places, shared, keys = elsewhere(found, ends, exchange.held_elsewhere(early)[at])
            total = np.zeros(len(keys))
            for chosen, answer in ((shared, exchange.answered(late, "counts")), (~shared, None)):
                _, own, at = tallied(table, found, places[chosen], keys[chosen])
                total[chosen] = (own if answer is None else answer)[at]
            for n, size in enumerate((np.sum(found.place >= n - 1) for n in range(3, order + 1)), 2):
                counts[n, places[:size]] = total[:size]
                places, total = places[size:], total[size:]
        automaton = _Automaton(list(counts), tokens, words, strength)
        real, bounds = found.place > 0, found.first
        summed = lambda values: np.add.reduceat(np.where(real, values, 0), bounds[:-1])
        return pa.table(
            {
                "id": table["id"],
                "held_out": table["held_out"],
                "n_tokens": pa.array(np.diff(bounds) - 1, pa.int64()),
                "n_known": pa.array(summed((counts[0] > 0).astype(np.int64)), pa.int64()),
                "train_tokens": pa.array(np.full(len(table), tokens), pa.int64()),
                "base_score": pa.array(summed(automaton.word_score), pa.float64()),
                "score": pa.array([automaton.score(a, b) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)], pa.float64()),
            }
        )

    answers = exchange.totals(by_shard.applyInArrow(count_short, exchange.COUNTS_SCHEMA))
    if order > 2:
        longer = exchange.totals(by_shard.cogroup(answers.groupBy("shard")).applyInArrow(count_longer, exchange.COUNTS_SCHEMA))
        answers = answers.union(longer.withColumn("bucket", F.col("bucket") + shards))
    id_type = docs.schema[id_col].dataType.simpleString()
    schema = f"id {id_type}, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    return by_shard.cogroup(answers.groupBy("shard")).applyInArrow(scored, schema).withColumnRenamed("id", id_col)


def every_tenth(id_col: str) -> Column:
    """A repeatable tenth of the documents, chosen by a checksum of the id."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 10 == 0


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log-probability under a trigram model of nine tenths of the documents."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return score_texts(docs, every_tenth("doc_id"), order=3)
