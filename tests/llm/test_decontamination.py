"""Benchmark hits against a search of every window in every text."""

from __future__ import annotations

import hashlib
import random
import re

from clickrank.llm import decontamination
from clickrank.llm.decontamination import benchmark_contamination, contamination_report, decontaminate

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))


def by_hand(docs, items, window=10):
    passages = {}
    for item, text in items:
        w = words(text)
        size = min(window, len(w))
        for i in range(len(w) - size + 1 if w else 0):
            passages.setdefault(tuple(w[i : i + size]), set()).add(str(item))
    out, sizes = [], {len(p) for p in passages}
    for key, text in docs:
        w, hit, met = words(text), set(), set()
        for size in sizes:
            for i in range(len(w) - size + 1):
                if found := passages.get(tuple(w[i : i + size])):
                    hit.update(range(i, i + size))
                    met |= found
        out.append((key, len(w), len(hit), sorted(met)))
    return sorted(out, key=repr)


def made_up(spark):
    rng = random.Random(9)
    word = lambda: rng.choice(["A", "b", "É", "ß7", "cd"]) + str(rng.randrange(9))
    items = [(i, ", ".join(word() for _ in range(rng.choice([2, 4, 10, 11, 30])))) for i in range(14)] + [(20, None), (21, "..."), (22, "")]
    docs = [(i, " ".join([word() for _ in range(rng.randrange(40))] + [rng.choice(items[:14])[1][rng.randrange(6) :]] * (i % 2) + ["-end"])) for i in range(60)]
    docs += [(70, None), (71, ""), (72, "?!"), (73, items[2][1].upper() * 400), (74, docs[1][1]), (74, docs[1][1]), (74, docs[3][1]), (None, docs[1][1])]
    frame = lambda rows, name: spark.createDataFrame([(*r, "x") for r in rows], f"{name} long, text string, words string")
    return docs, items, frame(docs, "doc_id"), frame(items, "item_id")


def test_equals_search_of_every_window(spark):
    docs, items, docs_df, items_df = made_up(spark)
    found = [(r.doc_id, r.n_words, r.n_hit, r["items"]) for r in contamination_report(docs_df, items_df).collect() for _ in range(r.copies)]
    assert sorted(found, key=repr) == by_hand(docs, items)


def test_large_benchmarks_are_joined_without_shuffling_words(spark, monkeypatch):
    docs, items, docs_df, items_df = made_up(spark)
    monkeypatch.setattr(decontamination, "BROADCAST_MAX_WINDOWS", 1)
    report = contamination_report(docs_df, items_df)
    found = [(r.doc_id, r.n_words, r.n_hit, r["items"]) for r in report.collect() for _ in range(r.copies)]
    assert sorted(found, key=repr) == by_hand(docs, items)
    plan = report._jdf.queryExecution().optimizedPlan()
    joins = [str(node.output()) for node in _nodes(plan) if node.nodeName() == "Join"]
    assert joins and not any("words#" in columns for columns in joins)
    assert contamination_report(docs_df.limit(0), items_df).count() == 0


def test_grouping_holds_no_words(spark):
    _, _, docs_df, items_df = made_up(spark)
    plan = contamination_report(docs_df, items_df)._jdf.queryExecution().optimizedPlan()
    grouped = [str(node.children().apply(0).output()) for node in _nodes(plan) if node.nodeName() == "Aggregate" and "digest#" in str(node.output())]
    assert grouped and not any("words#" in columns for columns in grouped)


def _nodes(plan):
    children = plan.children()
    return [plan] + [node for i in range(children.size()) for node in _nodes(children.apply(i))]


def test_cleaned_texts_keep_all_other_words(spark):
    docs, items, docs_df, items_df = made_up(spark)
    hits = {key: n for (key, _), (k, _, n, _) in zip(sorted(docs, key=repr), by_hand(docs, items))}
    cleaned = decontaminate(docs_df, items_df)
    assert cleaned.columns == docs_df.columns
    left = sorted(len(words(r.text)) for r in cleaned.collect())
    assert left == sorted(n - hit for _, n, hit, _ in by_hand(docs, items))
    clean = sorted(repr(k) for k, _, hit, _ in by_hand(docs, items) if not hit)
    assert sorted(repr(r.doc_id) for r in decontaminate(docs_df, items_df, drop_documents=True).collect()) == clean
    assert hits


def test_empty_tables(spark):
    docs, _, docs_df, items_df = made_up(spark)
    assert contamination_report(docs_df.limit(0), items_df).count() == 0
    assert all(r.n_hit == 0 for r in contamination_report(docs_df, items_df.limit(0)).collect())


def test_whole_table(spark, mid_dir):
    read = lambda name, key: [tuple(r) for r in spark.read.parquet(f"{mid_dir}/{name}.parquet").select(key, "text").collect()]
    want = [(k, n, hit, len(met), hashlib.sha256(",".join(met).encode()).hexdigest(), hit > 0) for k, n, hit, met in by_hand(read("documents", "doc_id"), read("benchmark", "item_id"))]
    assert sorted(map(tuple, benchmark_contamination(spark, mid_dir).collect()), key=repr) == want
