"""Merkle trees over a table: one digest for all rows, and a short proof for each of them.

Rows are the leaves of one tree for each group, and the groups' roots the leaves of
a last tree, so that its root covers every row. Levels are built by a slot pivot:
conditional aggregates spread the children of a parent into as many columns as it
can have. Concatenated they give the parent's digest; without a child's own column
they are its siblings, which are handed down level by level as its proof.

Nothing is ever sorted or grouped in one task, however large a tree is: leaves are
numbered by a range partitioning and the number of rows before each part. Every level
is written to the shared checkpoint folder, at a third of the size of the one below.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickrank.sources.tables import table_path
from clickrank.workspace import new_location

#: Children of a parent.
FANOUT = 3


def row_digest(*columns: str | Column) -> Column:
    """SHA-256 (lower-case hex) of values, each as its length in bytes and its text, ``-`` if missing."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def proof_digest(path: str | Column) -> Column:
    """SHA-256 of all siblings on a path, from left to right on each level."""
    return F.sha2(F.array_join(F.transform(path, lambda level: F.concat(level["left"], level["right"])), ""), 256)


def folded_root(digest: str | Column, path: str | Column) -> Column:
    """The root that a leaf's digest leads to: the true one only if the leaf is unchanged."""
    leaf = F.col(digest) if isinstance(digest, str) else digest
    return F.aggregate(path, leaf, lambda below, level: F.sha2(F.concat(level["left"], below, level["right"]), 256))


def _saved(table: DataFrame, name: str) -> DataFrame:
    path = new_location(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


def _numbered(leaves: DataFrame, order: list[str]) -> DataFrame:
    """``leaves`` with their place ``at`` in their ``tree`` and its ``size``.

    ``leaves`` has to be a stored table. Parts are ranges of rows, so a place is the
    number within the part plus the tree's rows in earlier parts. Equal rows are told
    apart by an arbitrary number, which spreads even many of them.
    """
    ranged = leaves.withColumn("_any", F.monotonically_increasing_id()).repartitionByRange("tree", *order, "_any")
    placed = ranged.sortWithinPartitions("tree", *order, "_any").withColumn("_any", F.monotonically_increasing_id())
    placed = _saved(placed.withColumn("_part", F.shiftright("_any", 33)), "leaves")
    parts = placed.groupBy("tree", "_part").agg(F.min("_any").alias("_first"), F.count("*").alias("_rows"))
    tree = Window.partitionBy("tree")
    before = F.sum("_rows").over(tree.orderBy("_part")) - F.col("_rows")
    parts = parts.select("tree", "_part", (before - F.col("_first")).alias("_shift"), F.sum("_rows").over(tree).alias("size"))
    return placed.join(parts, ["tree", "_part"]).withColumn("at", F.col("_any") + F.col("_shift")).drop("_any", "_part", "_shift")


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """The numbered leaves and every level of parents above them, each with the digests of its children as ``slots``."""
    levels = [_saved(leaves, "level")]
    largest = levels[0].agg(F.max("size")).first()[0] or 0
    while largest > 1:
        slots = [F.coalesce(F.max(F.when(F.col("at") % FANOUT == i, F.col("digest"))), F.lit("")).alias(f"slot{i}") for i in range(FANOUT)]
        children = levels[-1].filter("size > 1").withColumn("up", F.floor(F.col("at") / FANOUT))
        parents = children.groupBy("tree", F.col("up").alias("at")).agg(F.ceil(F.first("size") / FANOUT).alias("size"), *slots)
        names = [f"slot{i}" for i in range(FANOUT)]
        levels.append(_saved(parents.select("tree", "at", "size", F.sha2(F.concat(*names), 256).alias("digest"), *names), "level"))
        largest = -(-largest // FANOUT)
    return levels


def _roots(levels: list[DataFrame]) -> DataFrame:
    roots = [level.filter("size = 1").select("tree", "digest") for level in levels]
    every = roots[0]
    for level in roots[1:]:
        every = every.union(level)
    return every


def _with_paths(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The leaves with their ``path``: for each level up, what stands ``left`` and ``right`` of them in their parent.

    ``tops`` has one row for each tree, with the path from its root upwards and other
    columns, which are handed down to all leaves.
    """
    names = [f"slot{i}" for i in range(FANOUT)]
    handed = [c for c in tops.columns if c not in ("tree", "path")]
    tops = tops.select("tree", F.lit(-1).cast("bigint").alias("up"), "path", *handed, *(F.lit("").alias(n) for n in names))
    known = tops
    for level in reversed(levels):
        own = [c for c in level.columns if c not in names]
        below = level.withColumn("up", F.when(F.col("size") == 1, -1).otherwise(F.floor(F.col("at") / FANOUT)))
        sides = {}
        for side, before in (("left", lambda i: F.col("at") % FANOUT > i), ("right", lambda i: F.col("at") % FANOUT < i)):
            sides[side] = F.concat(*(F.when(before(i), F.col(f"_up.{n}")).otherwise("") for i, n in enumerate(names)))
        step = F.array(F.struct(sides["left"].alias("left"), sides["right"].alias("right")))
        path = F.when(F.col("up") < 0, F.col("_up.path")).otherwise(F.concat(step, F.col("_up.path")))
        above = known.select("tree", "up", F.struct("path", *handed, *names).alias("_up"))
        kept = [c for c in names if c in level.columns]
        joined = below.join(above, ["tree", "up"]).select(*own, *kept, path.alias("path"), *(F.col(f"_up.{c}").alias(c) for c in handed))
        if level is levels[0]:
            return joined.drop("at", "size")
        known = joined.select("tree", F.col("at").alias("up"), "path", *handed, *names).union(tops.select("tree", "up", "path", *handed, *names))


def merkle_proofs(leaves: DataFrame, tree_col: str, order_col: str, digest_col: str = "leaf") -> DataFrame:
    """``leaves`` with ``subroot``, ``root`` and ``path``, the siblings that lead from the leaf to the root.

    Within each value of ``tree_col`` the leaves stand by ``order_col``, missing values
    first and ties by digest. As long as a tree has several nodes, each run of
    ``FANOUT`` of them becomes the digest of their concatenated digests; what remains
    is the group's ``subroot``. The subroots, by ``tree_col``, form the last tree in
    the same way. Rows without a group are a group of their own, repeated rows are a leaf
    each, and an empty table gives an empty one. All columns of ``leaves`` stay.
    """
    carried = F.struct(*(F.col(f"`{c}`") for c in leaves.columns)).alias("row")
    kept = _saved(leaves.select(F.struct(F.col(tree_col).alias("key")).alias("tree"), F.col(order_col).alias("_order"), F.col(digest_col).alias("digest"), carried), "leaves")
    levels = _levels(_numbered(kept, ["_order", "digest"]))
    subroots = _saved(_roots(levels).select(F.lit(0).alias("tree"), F.col("tree").alias("below"), "digest"), "subroots")
    last = _levels(_numbered(subroots, ["below"]))
    empty = F.array().cast("array<struct<left:string,right:string>>")
    over = _with_paths(last, _roots(last).select("tree", empty.alias("path"), F.col("digest").alias("root")))
    tops = _saved(over.select(F.col("below").alias("tree"), "path", F.col("digest").alias("subroot"), "root"), "tops")
    return _with_paths(levels, tops).select("row.*", "subroot", "root", "path")


def document_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest of a document table, and whether each document still agrees with it after an accident.

    Documents are grouped by source and ordered by id. The accident removes the line
    breaks from the texts of about half of the documents (those whose id has an even
    CRC-32). ``folded_root`` is the root that the document as it is now leads to, and
    ``verified`` says whether that is still the root of the manifest.
    """
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    flat = row_digest("doc_id", "source", "lang", "n_chars", F.replace("text", F.lit("\n"), F.lit("")))
    harmed = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0) & F.contains("text", F.lit("\n"))
    leaves = docs.select("doc_id", "source", row_digest("doc_id", "source", "lang", "n_chars", "text").alias("leaf"), F.when(harmed, flat).alias("now"))
    proofs = merkle_proofs(leaves, "source", "doc_id")
    found = proofs.withColumn("folded_root", folded_root(F.coalesce("now", "leaf"), "path"))
    return found.select("doc_id", "leaf", "subroot", "root", proof_digest("path").alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
