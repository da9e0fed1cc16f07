"""The corpus pipeline's stages on odd rows and over whole tables."""

from __future__ import annotations

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, ids string"


@pytest.mark.parametrize("rows", [[], [(None, None, None, None, None, None), (1, "", "x", "y", 0, "z"), (2, "one two three a@b.example.com", None, "y", 3, "z"), (2, "one two three a@b.example.com", None, "y", 3, "z"), (3, "long text " * 30000, "x", None, 1, "z")]])
def test_stages_take_odd_rows(spark, small_dir, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, small_dir)
        assert out.columns == docs.columns, name
        assert out.count() == len(rows), name
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, small_dir).collect()
    assert sorted((r.doc_id or 0, r.text) for r in encoded) == sorted((r[0] or 0, r[1] or "") for r in rows)


def test_whole_table(spark, mid_dir):
    old = {r.doc_id for r in spark.read.parquet(f"{mid_dir}/documents.parquet").select("doc_id").collect()}
    new = corpus_pipeline.run(spark, mid_dir).collect()
    assert 0.5 * len(old) < len(new) < len(old) and {r.doc_id for r in new} < old
    assert all(r.n_tokens == len(r.ids) // 4 for r in new)
