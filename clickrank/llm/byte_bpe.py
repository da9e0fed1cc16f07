"""Byte-level BPE encoding and decoding with DuckDB inside Spark tasks.

The merges are relations: each batch's new words are rows of (word, position,
token), and a recursive query joins neighbours with the merge table and contracts
every word's pair of least rank, from the left, until no pair is left to merge.
Texts then are their words' tokens in order. Decoding joins tokens with their
bytes and puts them together by an aggregation in order of position.

Results equal those of the tiktoken library for the same rank file and split
pattern. The rank file's content travels with the tasks; workers keep the tokens of
words that they have met, up to a fixed number.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterable
from itertools import islice

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank.sources.tables import table_path

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
#: Words whose tokens a worker remembers, the bytes of words that it merges at a time, and those of texts or tokens in a batch.
REMEMBERED_WORDS, MERGED_BYTES, BATCH_BYTES = 800_000, 1 << 18, 1 << 21
#: Bytes from which a word counts as very long.
LONG_WORD = 256
#: Characters from which a text is read bit by bit, and the words or tokens that are then taken at a time.
LONG_TEXT, STRETCH = 1 << 21, 1 << 17

#: A row is a token of a word: its place and that of the token after it. A round finds each
#: word's pair of least rank, the leftmost of equals, puts the merged token in the first one's
#: place and leaves the second out. Words without a pair to merge are done.
_MERGE = """
WITH RECURSIVE parts(word, pos, token, after, done) AS (
    SELECT word, pos, token, after, false FROM bytes
    UNION ALL
    SELECT * FROM (
        WITH live AS MATERIALIZED (SELECT word, pos, token, after FROM parts WHERE NOT done),
        pairs AS (
            SELECT one.word, merged << 32 | one.pos AS place, two.pos AS gone, two.after
            FROM live one JOIN live two ON two.pos = one.after JOIN merges ON pair = one.token::BIGINT << 32 | two.token
        ),
        best AS MATERIALIZED (SELECT word, min(place) AS place, arg_min(gone, place) AS gone, arg_min(after, place) AS after FROM pairs GROUP BY word)
        SELECT word, pos, CASE WHEN pos = place & 4294967295 THEN place >> 32 ELSE token END::INT, CASE WHEN pos = place & 4294967295 THEN best.after ELSE live.after END, place IS NULL
        FROM live LEFT JOIN best USING (word) WHERE place IS NULL OR pos <> gone
    )
)
SELECT word, token FROM parts WHERE done ORDER BY pos
"""

#: The same for very long words, which would take a round for each merge: all places of the
#: pair of least rank merge at once, and a round replaces the rows of the one before.
_MERGE_LONG = """
WITH RECURSIVE parts(word, pos, token) USING KEY (word, pos) AS (
    SELECT word, pos, token FROM bytes
    UNION ALL
    SELECT word, pos, CASE WHEN lag(chosen, 1, false) OVER side THEN NULL WHEN chosen THEN merged ELSE token END
    FROM (
        -- Where a pair overlaps itself, as in "aaa", every other occurrence is taken.
        SELECT *, coalesce(merged = least_rank AND (place - coalesce(max(CASE WHEN merged = least_rank THEN NULL ELSE place END) OVER side, 0)) % 2 = 1, false) AS chosen
        FROM (
            SELECT word, pos, token, place, merged, min(merged) OVER (PARTITION BY word) AS least_rank
            FROM (
                SELECT word, pos, token, row_number() OVER side AS place, lead(token) OVER side AS next_token
                FROM parts WHERE token IS NOT NULL
                WINDOW side AS (PARTITION BY word ORDER BY pos)
            ) LEFT JOIN merges ON pair = token::BIGINT << 32 | next_token
        )
        WHERE least_rank IS NOT NULL
        WINDOW side AS (PARTITION BY word ORDER BY pos)
    )
    WINDOW side AS (PARTITION BY word ORDER BY pos)
)
SELECT word, token FROM parts WHERE token IS NOT NULL ORDER BY word, pos
"""

_DECODE = "SELECT text, list(piece ORDER BY pos) AS pieces FROM ids JOIN vocabulary USING (token) GROUP BY text ORDER BY text"


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file, which has a token in base64 and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class Tokenizer:
    """Encodes and decodes texts by one vocabulary, in one process."""

    _own: dict[int, Tokenizer] = {}

    @classmethod
    def of(cls, ranks: dict[bytes, int]) -> Tokenizer:
        """This process's tokenizer for a vocabulary; the last one is kept."""
        key = hash(frozenset(ranks.items()))
        if key not in cls._own:
            cls._own.clear()
            cls._own[key] = cls(ranks)
        return cls._own[key]

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.split = ranks, regex.compile(PATTERN)
        self.runs = regex.compile(r"\s\s|^\s|\s$")
        self.words: dict[str, bytes] = {}  # tokens of the split pattern's matches
        self.known: dict[str, bytes] = {}  # and of what stands between two spaces
        self.beginnings: set[bytes] = set()  # of tokens, once a very long word asks for them
        self.byte_tokens = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "300MB", "temp_directory": ""})
        merges = [(ranks[token[:i]] << 32 | ranks[token[i:]], rank) for token, rank in ranks.items() for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks]
        table = dict(zip(("pair", "merged"), np.array(merges, dtype=np.int64).reshape(-1, 2).T, strict=True))
        vocabulary = {"token": pa.array(list(ranks.values()), pa.int32()), "piece": pa.array(list(ranks), pa.binary())}
        for name, rows in (("merges", pa.table(table)), ("vocabulary", pa.table(vocabulary))):
            self.db.register("rows", rows)
            self.db.execute(f"CREATE TABLE {name} AS SELECT * FROM rows")

    def _merge(self, words: list[bytes]) -> list[bytes]:
        """Tokens of each word, as packed 32-bit numbers."""
        sizes = np.array([len(word) for word in words])
        data = np.frombuffer(b"".join(words), dtype=np.uint8)
        word = np.repeat(np.arange(len(words), dtype=np.int32), sizes)
        pos = np.arange(len(data), dtype=np.int32)
        after = pos + 1
        after[np.cumsum(sizes) - 1] = -1
        self.db.register("bytes", pa.table({"word": word, "pos": pos, "token": self.byte_tokens[data], "after": after}))
        found = self.db.execute(_MERGE if sizes.max() < LONG_WORD else _MERGE_LONG).fetchnumpy()
        tokens = np.asarray(found["token"], dtype="<u4").tobytes()
        stops = (4 * np.cumsum(np.bincount(found["word"], minlength=len(words)))).tolist()
        return [tokens[a:b] for a, b in zip([0, *stops], stops)]

    def _parts(self, word: bytes) -> list[bytes]:
        """A very long word, cut wherever no token that occurs in it reaches across: such parts merge on their own."""
        if not self.beginnings:
            self.beginnings = {token[:n] for token in self.ranks for n in range(2, len(token) + 1)}
        parts, start, reach = [], 0, 1
        for i in range(len(word)):
            if i >= reach:
                parts.append(word[start:i])
                start = i
            end = i + 2
            while (token := word[i:end]) in self.beginnings and len(token) == end - i:
                if token in self.ranks:
                    reach = max(reach, end)
                end += 1
            reach = max(reach, i + 1)
        return [*parts, word[start:]]

    def _merge_all(self, words: Iterable[bytes]) -> dict[bytes, bytes]:
        """The tokens of every word, merged in batches of bounded size. A word that is a token itself isn't merged."""
        known: dict[bytes, bytes] = {}
        split, size = {False: [], True: []}, 0
        for word in [*words, None]:
            if word is not None:
                if (rank := self.ranks.get(word)) is not None:
                    known[word] = rank.to_bytes(4, "little")
                    continue
                split[len(word) >= LONG_WORD].append(word)
                size += len(word)
            if word is None or size > MERGED_BYTES:
                for part in filter(None, split.values()):
                    known.update(zip(part, self._merge(part), strict=True))
                split, size = {False: [], True: []}, 0
        return known

    def _learn(self, words: set[str]) -> None:
        """Remember the tokens of new words."""
        cut = {word: self._parts(data) if len(data) >= LONG_WORD else [data] for word, data in ((word, word.encode()) for word in words)}
        known = self._merge_all({part for parts in cut.values() for part in parts})
        self.words.update((word, known[parts[0]] if len(parts) == 1 else b"".join([known[part] for part in parts])) for word, parts in cut.items())

    def _long_text(self, text: str) -> bytes:
        """A very long text's tokens, without a list of all its words."""
        matches, out = (match.group() for match in self.split.finditer(text)), []
        while words := list(islice(matches, STRETCH)):
            if len(self.words) > REMEMBERED_WORDS:
                self.words.clear()
            self._learn(set(words) - self.words.keys())
            out.append(b"".join([self.words[word] for word in words]))
        return b"".join(out)

    def _tokens(self, texts: set[str]) -> dict[str, bytes]:
        split = {text: self.split.findall(text) for text in texts}
        self._learn(set().union(*split.values()) - self.words.keys())
        known = self.words
        return {text: b"".join([known[word] for word in words]) for text, words in split.items()}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's tokens as little-endian unsigned 32-bit numbers.

        No match of the split pattern goes on from a visible character to a space, so
        texts without runs of white space are looked up from space to space.
        """
        if len(self.words) + len(self.known) > REMEMBERED_WORDS:
            self.words.clear()
            self.known.clear()
        if any(len(text) >= LONG_TEXT for text in texts):
            return [self._long_text(text) if len(text) >= LONG_TEXT else self.encode([text])[0] for text in texts]
        known = self.known
        simple = [None if self.runs.search(text) else text.split(" ") for text in texts]
        whole = self._tokens({text for text, parts in zip(texts, simple, strict=True) if parts is None} | {parts[0] for parts in simple if parts})
        new = set().union(*(parts[1:] for parts in simple if parts)) - known.keys()
        letters = {part for part in new if part.isascii() and part.isalpha()}  # with the space before it, a match as it stands
        self._learn({" " + part for part in letters} - self.words.keys())
        known.update((part, self.words[" " + part]) for part in letters)
        found = self._tokens({" " + part for part in new - letters})
        known.update((part, found[" " + part]) for part in new - letters)
        return [whole[text] if parts is None else whole[parts[0]] + b"".join([known[part] for part in parts[1:]]) for text, parts in zip(texts, simple, strict=True)]

    def decode(self, ids: list[bytes]) -> list[bytes]:
        """The bytes that each text's packed tokens stand for."""
        if all(len(x) <= BATCH_BYTES for x in ids):
            return self._decode(ids)
        return [b"".join([self._decode([x[i : i + BATCH_BYTES]])[0] for i in range(0, len(x), BATCH_BYTES)]) for x in ids]

    def _decode(self, ids: list[bytes]) -> list[bytes]:
        counts = np.array([len(x) // 4 for x in ids])
        tokens = np.frombuffer(b"".join(ids), dtype="<u4").astype(np.int32)
        self.db.register("ids", pa.table({"text": np.repeat(np.arange(len(ids), dtype=np.int32), counts), "pos": np.arange(len(tokens), dtype=np.int32), "token": tokens}))
        out = [b""] * len(ids)
        for batch in self.db.sql(_DECODE).to_arrow_table().to_batches():
            pieces = batch.column("pieces")
            joined, offsets = pieces.values.buffers()[2], np.frombuffer(pieces.values.buffers()[1], dtype=np.int32)
            bounds = offsets[pieces.values.offset + np.asarray(pieces.offsets)].tolist()
            for text, start, stop in zip(batch.column("text").to_pylist(), bounds[:-1], bounds[1:], strict=True):
                out[text] = joined[start:stop].to_pybytes()
        return out


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each text's tokens: the id and ``ids`` (little-endian unsigned 32-bit numbers).

    One row for each row of ``docs``; a missing text is an empty one. No string is
    treated as a special token.
    """
    return _by_text(docs, id_col, text_col, ranks, ["ids"], lambda tokenizer, texts: [tokenizer.encode([text or "" for text in texts])])


def decode_ids(encoded: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """The bytes that packed tokens stand for: the id and ``data``, which are whole texts' UTF-8 again."""
    return _by_text(encoded, id_col, ids_col, ranks, ["data"], lambda tokenizer, ids: [tokenizer.decode([x or b"" for x in ids])])


def encode_and_decode(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id, ``ids`` as of :func:`encode_texts`, and the ``data`` that they decode to, with one vocabulary in each task."""

    def both(tokenizer: Tokenizer, texts: list[str | None]) -> list[list[bytes]]:
        ids = tokenizer.encode([text or "" for text in texts])
        return [ids, tokenizer.decode(ids)]

    return _by_text(docs, id_col, text_col, ranks, ["ids", "data"], both)


def _by_text(rows: DataFrame, id_col: str, value_col: str, ranks: dict[bytes, int], names: list[str], work: Callable) -> DataFrame:
    shared = rows.sparkSession.sparkContext.broadcast(ranks)  # one vocabulary, whatever the corpus

    def run(batches):
        tokenizer = Tokenizer.of(shared.value)
        for batch in batches:
            sizes = np.cumsum(pa.compute.fill_null(pa.compute.binary_length(batch.column(1)), 0))
            cuts = np.flatnonzero(np.diff(sizes // BATCH_BYTES, prepend=0)).tolist()
            for start, stop in zip([0, *cuts], [*cuts, len(batch)]):
                if stop > start:
                    part = batch.slice(start, stop - start)
                    yield pa.RecordBatch.from_arrays([part.column(0), *(pa.array(x, pa.binary()) for x in work(tokenizer, part.column(1).to_pylist()))], names=["id", *names])

    id_type = rows.schema[id_col].dataType.simpleString()
    return rows.select(F.col(id_col), F.col(value_col)).mapInArrow(run, f"id {id_type}, " + ", ".join(f"{name} binary" for name in names)).withColumnRenamed("id", id_col)


def vocabulary_path(folder: str | None = None) -> str:
    """The rank file in a folder of tokenizers, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document encoded, and decoded again from its tokens.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` and ``decoded_sha256``.
    """
    return encoding_digests(spark.read.parquet(table_path(data_dir, "documents")), tokenizer_dir)


def encoding_digests(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    found = encode_and_decode(docs, read_ranks(vocabulary_path(tokenizer_dir)))
    return found.select("doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("data", 256).alias("decoded_sha256"))
