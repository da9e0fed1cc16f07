"""Merkle proofs equal a tree built in plain Python."""

from __future__ import annotations

import hashlib
import os
import zlib

from clickrank.llm.merkle import document_proofs, folded_root, merkle_proofs, row_digest


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def digest(row, text) -> str:
    values = (row.doc_id, row.source, row.lang, row.n_chars, text)
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and for each leaf what stands left and right of it on every level."""
    paths = [[] for _ in nodes]
    level = [(node, [i]) for i, node in enumerate(nodes)]
    while len(level) > 1:
        runs = [level[k : k + 3] for k in range(0, len(level), 3)]
        for run in runs:
            for j, (_, leaves) in enumerate(run):
                for leaf in leaves:
                    paths[leaf].append(("".join(d for d, _ in run[:j]), "".join(d for d, _ in run[j + 1 :])))
        level = [(sha(*(d for d, _ in run)), [i for _, leaves in run for i in leaves]) for run in runs]
    return level[0][0], paths


def expected(rows) -> list[tuple]:
    groups: dict = {}
    for row in rows:
        groups.setdefault(row.source, []).append(row)
    sources = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    inner = {}
    for source in sources:
        ordered = sorted(groups[source], key=lambda r: (r.doc_id is not None, r.doc_id or 0, digest(r, r.text)))
        inner[source] = ordered, *tree([digest(r, r.text) for r in ordered])
    root, outer = tree([inner[s][1] for s in sources])
    out = []
    for source, above in zip(sources, outer, strict=True):
        ordered, subroot, paths = inner[source]
        for row, path in zip(ordered, paths, strict=True):
            text = row.text
            if text is not None and row.doc_id is not None and zlib.crc32(str(row.doc_id).encode()) % 2 == 0:
                text = text.replace("\n", "")
            folded = digest(row, text)
            for left, right in path + above:
                folded = sha(left, folded, right)
            proof = sha(*(left + right for left, right in path + above))
            out.append((row.doc_id, digest(row, row.text), subroot, root, proof, folded, folded == root))
    return sorted(out, key=repr)


def save(spark, folder, rows):
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(os.path.join(folder, "documents.parquet"))


def test_equals_plain_tree(spark, scratch_dir):
    # made up for the test: a large group, groups of one to four, missing values and repeated rows
    rows = [(i, f"line {i}\nnext", "en", "a", i) for i in range(41)]
    rows += [(100 + i, "é\n" * i, None, f"s{n}", None) for n in range(5) for i in range(n)]
    rows += [(None, None, None, None, None), (7, None, "en", None, 0), (7, "", "en", None, 0), (7, "", "en", None, 0), (8, "x\ny", "", "", 3)]
    save(spark, scratch_dir, rows)
    found = document_proofs(spark, scratch_dir)
    assert sorted(map(tuple, found.collect()), key=repr) == expected(spark.read.parquet(os.path.join(scratch_dir, "documents.parquet")).collect())


def test_equals_plain_tree_on_documents(spark, small_dir):
    rows = spark.read.parquet(os.path.join(small_dir, "documents.parquet")).collect()
    assert sorted(map(tuple, document_proofs(spark, small_dir).collect()), key=repr) == expected(rows)


def test_empty_table_and_single_leaf(spark, scratch_dir):
    save(spark, scratch_dir, [])
    assert document_proofs(spark, scratch_dir).count() == 0
    one = spark.createDataFrame([(1, "g", "kept")], "id long, size string, at string")
    row = merkle_proofs(one.withColumn("leaf", row_digest("id", "at")), "size", "id").first()
    assert (row.size, row.at, row.path) == ("g", "kept", []) and row.leaf == row.subroot == row.root == sha("1:1", "4:kept")


def test_changed_leaf_misses_the_root(spark):
    rows = spark.range(20).selectExpr("id", "1 AS g")
    proofs = merkle_proofs(rows.withColumn("leaf", row_digest("id")), "g", "id")
    kept, changed = proofs.select((folded_root("leaf", "path") == proofs.root).alias("ok"), (folded_root(row_digest("g"), "path") == proofs.root).alias("bad")).distinct().first()
    assert kept and not changed
