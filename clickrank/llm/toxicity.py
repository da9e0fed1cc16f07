"""Scoring texts for toxicity with a small recurrent network, trained here in numpy.

A text is read in overlapping windows of words. Each word enters as a learned vector
beside one for its characters, made of the vectors of every run of three bytes in it,
so that a word never met before, or spelled in another way, is known by its parts; a
gated recurrent network reads the window in both directions, attention pools its states,
and the text's score is that of its most toxic window, so a long text can't dilute an insult.

Training needs few labelled texts, so it runs on a bounded sample in one process; the
fitted model, of fixed size, is sent to the tasks that score all texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank.llm import wordhash
from clickrank.sources.tables import table_path

WINDOW, STRIDE = 32, 24
#: Labelled texts of each class that training takes at most.
SAMPLE_ROWS = 1200
#: Labelled texts of more characters aren't learned from, which bounds the sample's memory.
LONGEST_SAMPLE = 50_000
#: A word gets a vector of its own if three training texts and this share of them have it.
KNOWN_SHARE = 0.004
HIDDEN, WORD_SIZE = 8, 10
#: Digits read as the letters that they stand for in altered spellings.
LOOKALIKES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t"}
#: Batches to learn from, in as many passes over the texts as that takes.
STEPS, BATCH, RATE, DECAY = 220, 128, 0.01, 0.003
#: Share of words that a batch knows by their characters only, so that unknown words are learned too.
HIDDEN_WORDS = 0.3
#: Weight of the latest step in the running mean of parameters that the model ends with.
LATEST = 0.03
#: Texts of each class that are taken to have a word before any are counted.
DOUBT = 5
#: How many times likelier in toxic texts a word must be to be typical of them.
TYPICAL = 4


_LETTERS = np.arange(256, dtype=np.int32)
_LETTERS[[ord(digit) for digit in LOOKALIKES]] = [ord(letter) for letter in LOOKALIKES.values()]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _places(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``start``, ``start + 1``, ... for each start, as many as its count."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


def _runs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs of three bytes around each byte of the given words, and where each word's begin; a 0 stands beyond a word's ends."""
    sizes = ends - starts
    first = np.concatenate([[0], np.cumsum(sizes)])
    middle = _LETTERS[data[_places(starts, sizes)]]
    before, after = np.roll(middle, 1), np.roll(middle, -1)
    before[first[:-1]] = after[first[1:] - 1] = 0
    return before << 16 | middle << 8 | after, first


class _Texts:
    """The windows of a block of texts over its distinct words."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        data = wordhash.lower_case(data)
        hashes, starts, ends, self.first = wordhash.words_of(data, bounds, gaps=wordhash.NOT_WORD)
        self.hashes, example, self.words = np.unique(hashes, return_index=True, return_inverse=True)
        self.runs, self.run_first = _runs(data, starts[example], ends[example])
        counts = np.diff(self.first)
        n = np.where(counts > 0, np.maximum(-(-(counts - WINDOW) // STRIDE), 0) + 1, 0)
        self.text = np.repeat(np.arange(len(counts)), n)
        start = (np.arange(len(self.text)) - np.repeat(np.cumsum(n) - n, n)) * STRIDE
        start = np.minimum(start, np.maximum(counts[self.text] - WINDOW, 0)) + self.first[self.text]  # the last ends with the text
        place = start[None, :] + np.arange(WINDOW)[:, None]
        self.there = place < self.first[self.text + 1][None, :]
        self.places = np.where(self.there, self.words[np.minimum(place, max(len(self.words) - 1, 0))], 0) if len(self.words) else place


class _Words:
    """Words by their number in a model, each with the numbers of its runs of bytes."""

    def __init__(self, numbers: np.ndarray, runs: np.ndarray, first: np.ndarray):
        self.numbers, self.runs, self.first = numbers, runs, first
        sizes = np.diff(first)
        self.owner = np.repeat(np.arange(len(numbers)), sizes)
        self.scale = 1 / np.sqrt(np.maximum(sizes, 1))

    def some(self, chosen: np.ndarray) -> _Words:
        sizes = np.diff(self.first)[chosen]
        return _Words(self.numbers[chosen], self.runs[_places(self.first[chosen], sizes)], np.concatenate([[0], np.cumsum(sizes)]))


class ToxicityModel:
    """A bidirectional gated recurrent network with attention pooling."""

    def __init__(self, words: np.ndarray, runs: np.ndarray, seed: int = 1):
        rng, size = np.random.Generator(np.random.PCG64(seed)), 2 * WORD_SIZE
        draw = lambda *shape: (rng.normal(0, 1, shape) / np.sqrt(shape[0])).astype(np.float32)
        self.known = {"words": words, "runs": runs}  # sorted hashes of words, and sorted runs of bytes
        self.p = {name: (0.1 * rng.normal(0, 1, (len(known) + 1, WORD_SIZE))).astype(np.float32) for name, known in self.known.items()}
        for name in self.known:
            self.p[name][-1] = 0  # all others
        for side in "fb":
            self.p |= {f"W{side}": draw(size, 3 * HIDDEN), f"U{side}": draw(HIDDEN, 3 * HIDDEN), f"c{side}": np.zeros(3 * HIDDEN, dtype=np.float32)}
        self.p |= {"A": draw(2 * HIDDEN, HIDDEN), "a": draw(HIDDEN), "out": draw(2 * HIDDEN), "bias": np.full(1, -1, dtype=np.float32)}

    def _numbers(self, name: str, values: np.ndarray) -> np.ndarray:
        known = self.known[name]
        if not len(known):
            return np.zeros(values.shape, dtype=np.int64)
        at = np.minimum(np.searchsorted(known, values), len(known) - 1)
        return np.where(known[at] == values, at, len(known))

    def spelled(self, block: _Texts) -> _Words:
        """The distinct words of a block as this model knows them."""
        return _Words(self._numbers("words", block.hashes), self._numbers("runs", block.runs), block.run_first)

    def _read(self, side: str, gates: np.ndarray, places: np.ndarray, there: np.ndarray, keep: list | None = None) -> np.ndarray:
        """States (step, window, hidden) of one direction; ``gates`` holds each word's share of the gates."""
        steps, n = places.shape
        state, states, U = np.zeros((n, HIDDEN), dtype=np.float32), np.empty((steps, n, HIDDEN), dtype=np.float32), self.p["U" + side]
        for t in range(steps) if side == "f" else reversed(range(steps)):
            x, u = gates[places[t]], state @ U
            zr = _sigmoid(x[:, : 2 * HIDDEN] + u[:, : 2 * HIDDEN])
            z, r = zr[:, :HIDDEN], zr[:, HIDDEN:]
            new = np.tanh(x[:, 2 * HIDDEN :] + r * u[:, 2 * HIDDEN :])
            after = new + z * (state - new)
            if not there[t].all():
                after = np.where(there[t][:, None], after, state)
            if keep is not None:
                keep.append((t, state, z, r, new, u[:, 2 * HIDDEN :]))
            state = states[t] = after
        return states

    def logits(self, inputs: np.ndarray, places: np.ndarray, there: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """One score for each window; ``inputs`` has a row for each distinct word."""
        p, kept = self.p, {"f": [], "b": []}
        states = np.concatenate([self._read(s, inputs @ p["W" + s] + p["c" + s], places, there, None if keep is None else kept[s]) for s in "fb"], axis=2)
        hidden = np.tanh(states @ p["A"])
        weight = np.where(there, np.exp(hidden @ p["a"]), 0)
        weight /= weight.sum(0)
        pooled = (weight[:, :, None] * states).sum(0)
        if keep is not None:
            keep |= {"read": kept, "states": states, "hidden": hidden, "weight": weight, "pooled": pooled}
        return pooled @ p["out"] + p["bias"]

    def gradients(self, inputs: np.ndarray, places: np.ndarray, there: np.ndarray, toxic: np.ndarray) -> tuple[dict, np.ndarray]:
        """Gradients of the mean log loss by parameter, and by the words' inputs."""
        p, k = self.p, {}
        error = ((_sigmoid(self.logits(inputs, places, there, k)) - toxic) / len(toxic)).astype(np.float32)
        g = {"out": k["pooled"].T @ error, "bias": error.sum(keepdims=True)}
        d_pooled = error[:, None] * p["out"]
        d_weight = (k["states"] * d_pooled).sum(2)
        d_energy = k["weight"] * (d_weight - (k["weight"] * d_weight).sum(0))
        g["a"] = np.einsum("tn,tnh->h", d_energy, k["hidden"])
        d_hidden = d_energy[:, :, None] * p["a"] * (1 - k["hidden"] ** 2)
        g["A"] = np.einsum("tns,tnh->sh", k["states"], d_hidden)
        d_states = k["weight"][:, :, None] * d_pooled + d_hidden @ p["A"].T
        d_inputs = np.zeros_like(inputs)
        for i, side in enumerate("fb"):
            U, d_state = p["U" + side], np.zeros((len(toxic), HIDDEN), dtype=np.float32)
            d_gates, g["U" + side] = np.zeros((len(inputs), 3 * HIDDEN), dtype=np.float32), np.zeros_like(U)
            for t, state, z, r, new, u in reversed(k["read"][side]):
                d_after = d_state + d_states[t][:, i * HIDDEN : (i + 1) * HIDDEN]
                live = np.where(there[t][:, None], d_after, 0)
                d_new = live * (1 - z) * (1 - new**2)
                d_z, d_r = live * (state - new) * z * (1 - z), d_new * u * r * (1 - r)
                d_u = np.concatenate([d_z, d_r, d_new * r], axis=1)
                np.add.at(d_gates, places[t], np.concatenate([d_z, d_r, d_new], axis=1))
                g["U" + side] += state.T @ d_u
                d_state = d_after - live + live * z + d_u @ U.T
            g["W" + side], g["c" + side] = inputs.T @ d_gates, d_gates.sum(0)
            d_inputs += d_gates @ p["W" + side].T
        return g, d_inputs

    def inputs(self, words: _Words) -> np.ndarray:
        """A row for each word: its own vector, then the scaled sum of its runs' vectors."""
        runs = [np.bincount(words.owner, column[words.runs], len(words.numbers)) * words.scale for column in self.p["runs"].T]
        return np.concatenate([self.p["words"][words.numbers], np.stack(runs, axis=1).astype(np.float32)], axis=1)

    def vector_gradients(self, words: _Words, d_inputs: np.ndarray) -> dict:
        """Gradients of the vectors of words and runs, given those of the words' inputs."""
        d_runs = d_inputs[:, WORD_SIZE:] * words.scale[:, None]
        found = {
            "words": [np.bincount(words.numbers, column, len(self.p["words"])) for column in d_inputs[:, :WORD_SIZE].T],
            "runs": [np.bincount(words.runs, column[words.owner], len(self.p["runs"])) for column in d_runs.T],
        }
        grads = {name: np.stack(columns, axis=1) for name, columns in found.items()}
        for grad in grads.values():
            grad[-1] = 0
        return grads

    def scores(self, texts: pa.ChunkedArray) -> np.ndarray:
        """The probability of each text's most toxic window; 0 for texts without words."""
        out = []
        for first, last, data, bounds in wordhash.blocks(texts, 4 * wordhash.BLOCK_BYTES):
            block, score = _Texts(data, bounds), np.zeros(last - first)
            if len(block.text):
                np.maximum.at(score, block.text, _sigmoid(self.logits(self.inputs(self.spelled(block)), block.places, block.there)))
            out.append(score)
        return np.concatenate(out) if out else np.zeros(0)


def train(texts: list[str], toxic: list[int], steps: int = STEPS, seed: int = 1) -> ToxicityModel:
    """Fit a model to labelled texts.

    A toxic text is stood for by the window with the word most typical of toxic texts,
    or, without any typical word, by the one that the model so far finds most toxic.
    Clean texts are clean everywhere; a random window of each and the one that the
    model so far finds most toxic are used.
    """
    data = np.frombuffer("".join(text or "" for text in texts).encode(), dtype=np.uint8)
    bounds = np.concatenate([[0], np.cumsum([len((text or "").encode()) for text in texts], dtype=np.int64)]).astype(np.int64)
    block, label = _Texts(data, bounds), np.array(toxic, dtype=np.float32)
    if not len(block.text) or len(set(toxic)) < 2:
        model = ToxicityModel(np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int32), seed)
        model.p["out"][:] = 0
        model.p["bias"][:] = 8 if len(toxic) and min(toxic) else -8
        return model
    # In how many texts of each class every word occurs.
    owner = np.repeat(np.arange(len(texts)), np.diff(block.first))
    pairs = np.unique(owner * len(block.hashes) + block.words)
    among = [np.bincount(pairs[label[pairs // len(block.hashes)] == kind] % len(block.hashes), minlength=len(block.hashes)) for kind in (0, 1)]
    in_texts = among[0] + among[1]
    known = in_texts >= max(3, KNOWN_SHARE * len(texts))
    share = [(n + DOUBT) / (np.sum(label == kind) + 2 * DOUBT) for kind, n in enumerate(among)]
    odds = np.where(known & (share[1] >= TYPICAL * share[0]), np.log(share[1] / share[0]), 0)
    model = ToxicityModel(block.hashes[known], np.unique(block.runs[np.repeat(in_texts >= 3, np.diff(block.run_first))]), seed)
    spelled, rng = model.spelled(block), np.random.Generator(np.random.PCG64(seed))
    odd, score = np.where(block.there, odds[block.places], 0).max(0), np.zeros(len(block.text))
    is_toxic = label[block.text] == 1
    first, second = {k: np.zeros_like(v) for k, v in model.p.items()}, {k: np.zeros_like(v) for k, v in model.p.items()}
    step, mean = 0, {name: value.copy() for name, value in model.p.items()}
    while step < steps:
        by_score = np.lexsort((score, np.where(is_toxic, odd, 0), block.text))
        top = by_score[np.flatnonzero(np.diff(block.text[by_score], append=-1))]
        clean = np.flatnonzero(~is_toxic)
        chosen = np.concatenate([top, np.repeat(top[is_toxic[top]], 2), rng.choice(clean, min(len(clean), len(top)), replace=False)])
        rng.shuffle(chosen)
        for part in np.array_split(chosen, len(chosen) // BATCH + 1):
            if not len(part):
                continue
            words, places = np.unique(block.places[:, part], return_inverse=True)
            read = spelled.some(words)
            read.numbers = np.where(rng.random(len(words)) < HIDDEN_WORDS, len(model.p["words"]) - 1, read.numbers)
            grads, d_inputs = model.gradients(model.inputs(read), places.reshape(WINDOW, -1), block.there[:, part], label[block.text[part]])
            grads |= model.vector_gradients(read, d_inputs)
            step += 1
            for name, grad in grads.items():  # Adam
                first[name] += 0.1 * (grad - first[name])
                second[name] += 0.01 * (grad**2 - second[name])
                model.p[name] -= RATE * DECAY * model.p[name] + RATE * (first[name] / (1 - 0.9**step)) / (np.sqrt(second[name] / (1 - 0.99**step)) + 1e-6)
                mean[name] += LATEST * (model.p[name] - mean[name])
        inputs = model.inputs(spelled)
        score = np.concatenate([model.logits(inputs, block.places[:, part], block.there[:, part]) for part in np.array_split(np.arange(len(block.text)), len(block.text) // 4096 + 1)])
    model.p = mean
    return model


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> tuple[list[str], list[int]]:
    """Texts and labels of at most ``rows`` documents of each class, chosen by a hash of their ids.

    Texts over ``LONGEST_SAMPLE`` characters are left out. Repeated rows count as often as they occur, up to four times ``rows`` in all.
    """
    usable = labels.filter(F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).alias("label"))
    few = [usable.filter(F.col("label") == kind).orderBy(F.xxhash64("id"), "id").limit(rows) for kind in (0, 1)]
    short = docs.filter(F.coalesce(F.length(text_col), F.lit(0)) <= LONGEST_SAMPLE).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    taken = short.join(F.broadcast(few[0].union(few[1])), "id").orderBy("id", "label", "text").limit(4 * rows).collect()
    return [r["text"] for r in taken], [r["label"] for r in taken]


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and toxicity ``score`` (0 to 1) of every text, in all its windows.

    One row for each row of ``docs``. Texts without words, and missing ones, score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(shared.value.scores(pa.chunked_array([batch.column(1)])), pa.float64())], names=["id", "score"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(run, f"id {id_type}, score double").withColumnRenamed("id", id_col)


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3, text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose text scores ``threshold`` or more; all columns stay.

    Missing texts and those without words score 0 and stay; repeated rows share their fate.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.scores(pa.chunked_array([texts])), pa.float64())

    return docs.filter(score(F.col(text_col)) < threshold)


def trained_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model of the labelled documents but for a quarter that is held out by a checksum of the id."""
    return train(*labelled_sample(docs, labels.filter(~held_out("doc_id"))))


def held_out(id_col: str):
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity, learned from the labels of three quarters of the labelled ones.

    Returns ``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from a score of 0.3).
    """
    docs, labels = (spark.read.parquet(table_path(data_dir, name)) for name in ("documents", "labels"))
    scored = score_toxicity(docs, trained_model(docs, labels))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
