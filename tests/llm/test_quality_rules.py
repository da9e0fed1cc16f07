"""Text figures against plain counting, and verdicts against labels and hand-made votes."""

from __future__ import annotations

import re
from collections import Counter

from clickrank.llm.quality_rules import document_quality, judge_quality, text_figures, vote_weights

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def by_hand(text):
    text = text or ""
    words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
    runs = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    repeated = {j for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for j in range(i, i + 3)}
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines), len(lines) - len(set(lines)), len(repeated)


def test_figures_of_odd_texts(spark):
    texts = [None, "", " \n\t\n ", "one", "a b c", "a b c a b c", "a a a a", "x\n x\nx\n\n\x0b\nx", "é ß # <b> é ß # 𝒳", "#*$%&|<>" * 4, "a b c d " * 9000, "p q r p q s p q r"]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)] + [(3, "one", 0), (None, "one", 0)], "doc_id long, text string, n_words long")
    figures = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")
    found = [(r.doc_id, *(r[f] for f in figures)) for r in text_figures(docs).collect()]
    want = [(i, *by_hand(t)) for i, t in enumerate(texts)] + [(3, *by_hand("one")), (None, *by_hand("one"))]
    assert sorted(found, key=repr) == sorted(want, key=repr)
    assert judge_quality(docs).filter("quality is null").count() == 0
    assert judge_quality(docs.limit(0)).count() == 0


def test_votes_of_an_informative_rule_win():
    # The first rule agrees with the second on bad texts; the third votes at random.
    counts = {(1, 1, 1): 450, (1, 1, -1): 20, (-1, -1, 1): 90, (-1, 1, 1): 10, (-1, -1, -1): 5, (0, 0, 0): 1}
    good = vote_weights(counts)
    assert good[1, 1, 1] > 0.9 and good[-1, -1, 1] < 0.1 and good[1, 1, -1] > 0.5
    assert vote_weights({}) == {}


def test_whole_table(spark, mid_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{mid_dir}/documents.parquet").collect()}
    found = {r.doc_id: r for r in document_quality(spark, mid_dir).collect()}
    assert found.keys() == texts.keys()
    for key, r in found.items():
        n, chars, symbols, _, dup, repeat = by_hand(texts[key])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (n, chars, symbols, dup, repeat)
        assert r.base_failed == (n < 50 or 100 * repeat > 50 * n) and not (r.kept and r.base_failed)
    labels = [(found[r.doc_id], r.quality) for r in spark.read.parquet(f"{mid_dir}/labels.parquet").collect()]
    judged = [(r.kept, good) for r, good in labels if not r.base_failed]
    assert sum(kept == bool(good) for kept, good in judged) > 0.95 * len(judged)
