"""Finding and removing benchmark passages in training documents.

The benchmark's windows of ten words are broadcast as a hash table after a check
of their number; every position of every document looks its own window up, and
the words of a hit are compared. Built-in expressions only, so the scan stays in
generated code. Only hits are shuffled.

A benchmark too large for that is joined by a shuffle of the windows' hashes and
places; texts go along once, afterwards, for the comparison of words.

Words are runs of ASCII letters and digits and of all other characters beyond
ASCII, with A-Z lower-cased.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank.sources.tables import table_path

#: Windows that may be broadcast (about 300 bytes each); more are joined by a shuffle.
BROADCAST_MAX_WINDOWS = 1_000_000

_GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]"
_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"


def _words(text: str) -> Column:
    """Words of a text; a missing or empty one has none or an empty last word."""
    ascii_only = F.length(text) == F.octet_length(text)
    lower = F.when(ascii_only, F.lower(text)).otherwise(F.translate(F.col(text), string.ascii_uppercase, string.ascii_lowercase))
    return F.array_remove(F.split(F.coalesce(lower, F.lit("")), f"{_GAP}+"), "")


def _window_key(words: str, start: Column | str, size: int) -> Column:
    start = F.col(start) if isinstance(start, str) else start
    return F.xxhash64(F.lit(size), *(F.get(F.col(words), start + i) for i in range(size)))


def _benchmark_windows(benchmark: DataFrame, window: int, item_col: str, text_col: str) -> DataFrame:
    """Distinct windows with the items that hold them; a short item is one window."""
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), _words(text_col).alias("words")).filter(F.size("words") > 0)
    size = F.least(F.size("words"), F.lit(window))
    starts = items.select("item", "words", size.alias("size"), F.explode(F.sequence(F.lit(1), F.size("words") - size + 1)).alias("start"))
    return starts.groupBy(F.slice("words", F.col("start"), F.col("size")).alias("passage")).agg(F.collect_set("item").alias("items"))


def _keyed(passages: DataFrame, sizes: list[int]) -> DataFrame:
    key = F.lit(None).cast("bigint")
    for size in sizes:
        key = F.when(F.size("passage") == size, _window_key("passage", F.lit(0), size)).otherwise(key)
    return passages.withColumn("key", key)


def contamination_report(docs: DataFrame, benchmark: DataFrame, window: int = 10, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Each document's words that lie inside a benchmark window.

    One row for each distinct id and text: the id, ``digest`` (a hash of the text),
    ``copies`` (rows that have both), ``n_words``, ``n_hit``, ``spans`` (the hits, as
    sorted structs of a first word, from 0, and the word after the last) and
    ``items`` (ids of the benchmark items met, sorted as text). An item shorter than
    a window is one window; texts without words never match. Items without an id
    take part but aren't listed.
    """
    passages = _benchmark_windows(benchmark, window, item_col, item_text_col)
    sizes = sorted(r["size"] for r in passages.select(F.size("passage").alias("size")).distinct().collect())  # at most `window` values
    passages = _keyed(passages, sizes)
    fits = passages.limit(BROADCAST_MAX_WINDOWS + 1).count() <= BROADCAST_MAX_WINDOWS
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("digest"), _words(text_col).alias("words"))
    # The outer form keeps texts without words, and keeps the splitting out of a derived filter.
    places = texts.select("id", "digest", "words", F.posexplode_outer("words").alias("start", "word"))
    keys = [_window_key("words", "start", size) for size in sizes] or [F.lit(None).cast("bigint")]
    numbered = F.posexplode(F.array(*keys)).alias("way", "key") if len(keys) > 1 else keys[0].alias("key")
    if not fits:
        return _report_by_shuffle(docs, places.select("id", "digest", "start", numbered), passages, id_col, text_col)
    keyed = places.select("id", "digest", "words", "start", numbered)
    opens = F.coalesce(F.col("start"), F.lit(0)) == 0  # every text has one such row, or one for each size
    hit = F.slice("words", F.col("start") + 1, F.size("passage")) == F.col("passage")
    found = keyed.join(F.broadcast(passages), "key", "left").withColumn("hit", F.coalesce(hit, F.lit(False))).filter(F.col("hit") | opens)
    span = F.struct(F.col("start").alias("first"), (F.col("start") + F.size("passage")).alias("stop"))
    first = opens & (F.col("way") == 0) if len(keys) > 1 else opens
    # The words stay behind: grouping would hold a whole text for each of its hits.
    met = found.select("id", "digest", first.alias("first"), F.size("words").alias("size"), F.when(F.col("hit"), span).alias("span"), F.when(F.col("hit"), F.col("items")).alias("items"))
    report = met.groupBy("id", "digest").agg(
        F.count_if("first").alias("copies"),
        F.max("size").cast("bigint").alias("n_words"),
        _merged(F.sort_array(F.collect_set("span"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
    )
    return _counted(report, id_col)


def _report_by_shuffle(docs: DataFrame, places: DataFrame, passages: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The report for any number of benchmark windows; ``places`` has a key for each window of each text."""
    hit = F.struct("start", "passage", "items")
    met = places.filter("key IS NOT NULL").join(passages, "key").groupBy("id", "digest").agg(F.collect_set(hit).alias("met"))
    texts = docs.groupBy(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("digest")).agg(F.count("*").alias("copies"), F.first(text_col).alias("text"))
    same = texts["id"].eqNullSafe(met["id"]) & (texts["digest"] == met["digest"])
    both = texts.join(met, same, "left").select(texts["id"], texts["digest"], "copies", _words("text").alias("words"), "met")
    none = F.array().cast(met.schema["met"].dataType)
    hits = F.filter(F.coalesce("met", none), lambda h: F.slice("words", h["start"] + 1, F.size(h["passage"])) == h["passage"])
    spans = F.transform("hits", lambda h: F.struct(h["start"].alias("first"), (h["start"] + F.size(h["passage"])).alias("stop")))
    report = both.withColumn("hits", hits).select(
        "id",
        "digest",
        "copies",
        F.size("words").cast("bigint").alias("n_words"),
        _merged(F.sort_array(F.array_distinct(spans))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.transform("hits", lambda h: h["items"])))).alias("items"),
    )
    return _counted(report, id_col)


def _counted(report: DataFrame, id_col: str) -> DataFrame:
    n_hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda total, span: total + span["stop"] - span["first"])
    return report.select(F.col("id").alias(id_col), "digest", "copies", "n_words", n_hit.alias("n_hit"), "spans", "items")


def _merged(spans: Column) -> Column:
    """Sorted spans with overlapping and touching ones put together."""

    def add(done: Column, span: Column) -> Column:
        last = F.element_at(done, -1)
        grown = F.struct(last["first"].alias("first"), F.greatest(last["stop"], span["stop"]).alias("stop"))
        touches = (F.size(done) > 0) & (F.get(done, F.size(done) - 1)["stop"] >= span["first"])
        return F.when(touches, F.concat(F.slice(done, F.lit(1), F.size(done) - 1), F.array(grown))).otherwise(F.concat(done, F.array(span)))

    return F.aggregate(spans, F.filter(spans, lambda _: F.lit(False)), add)


def decontaminate(docs: DataFrame, benchmark: DataFrame, window: int = 10, drop_documents: bool = False, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without benchmark passages: hit words go, with the characters before them, or whole documents do.

    All columns are kept, and documents without a hit come back unchanged.
    """
    hits = contamination_report(docs, benchmark, window, id_col, text_col).filter("n_hit > 0").select(F.col(id_col).alias("__hit_id"), F.col("digest").alias("__hit_digest"), F.col("spans").alias("__spans"))
    same = docs[id_col].eqNullSafe(hits["__hit_id"]) & (F.xxhash64(docs[text_col]) == hits["__hit_digest"])
    if drop_documents:
        return docs.join(hits, same, "left_anti")
    pieces = F.regexp_extract_all(F.col(text_col), F.lit(f"({_GAP}*{_WORD}+|{_GAP}+$)"), F.lit(1))
    kept = F.filter(pieces, lambda _, i: ~F.exists("__spans", lambda span: (span["first"] <= i) & (i < span["stop"])))
    cleaned = F.when(F.col("__spans").isNull(), F.col(text_col)).otherwise(F.array_join(kept, ""))
    return docs.join(hits, same, "left").withColumn(text_col, cleaned).select(*(F.col(f"`{c}`") for c in docs.columns))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document occurs in the benchmark, by windows of ten words.

    Returns ``doc_id``, ``n_words``, ``n_hit``, ``n_items``, ``items_sha256`` (of the
    sorted item ids, joined by commas) and ``contaminated``.
    """
    docs, benchmark = (spark.read.parquet(table_path(data_dir, name)) for name in ("documents", "benchmark"))
    report = contamination_report(docs, benchmark)
    return report.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
