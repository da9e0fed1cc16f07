"""The toxicity network's gradients, odd texts, and accuracy on labels it hasn't seen."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest

from clickrank.llm.toxicity import ToxicityModel, _sigmoid, _Texts, labelled_sample, score_toxicity, toxic_documents, train


def test_gradients_equal_differences():
    texts = ["a bad word here"] * 3 + ["fine day " * 30, "some other text bad"]
    bounds = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    block = _Texts(np.frombuffer("".join(texts).encode(), dtype=np.uint8), bounds)
    model = ToxicityModel(block.hashes, np.unique(block.runs))
    model.p = {k: v.astype(np.float64) for k, v in model.p.items()}
    toxic, words = np.arange(len(block.text)) % 2, model.spelled(block)

    def loss():
        p = _sigmoid(model.logits(model.inputs(words), block.places, block.there))
        return -np.mean(np.log(np.where(toxic, p, 1 - p)))

    grads, d_inputs = model.gradients(model.inputs(words), block.places, block.there, toxic)
    grads |= model.vector_gradients(words, d_inputs)
    for name, grad in grads.items():
        at = tuple(s // 2 for s in grad.shape)
        was = model.p[name][at]
        model.p[name][at] = was + 1e-2
        up = loss()
        model.p[name][at] = was - 1e-2
        down = loss()
        model.p[name][at] = was
        assert grad[at] == pytest.approx((up - down) / 2e-2, abs=1e-4)


def test_odd_texts(spark):
    fine = ["the day was fine and all went well " * 3] * 40
    model = train(fine + ["the day was fine you blorb and all went well"] * 20, [0] * 40 + [1] * 20)
    rows = [(1, None), (2, ""), (3, "?!"), (4, "the day was fine"), (5, "Blorb!"), (6, "the day was fine " * 5000 + "you blorb"), (7, "É"), (7, "É"), (None, "the day was fine")]
    docs = spark.createDataFrame([(*r, 9.0) for r in rows], "doc_id long, text string, score double")
    found = {(r.doc_id): r.score for r in score_toxicity(docs, model).collect()}
    assert found[1] == found[2] == found[3] == 0 and found[4] < 0.3 and found[6] > 0.3
    assert score_toxicity(docs, model).count() == len(rows) and score_toxicity(docs.limit(0), model).count() == 0


def test_runs_of_bytes_in_a_word():
    block = _Texts(np.frombuffer("ab m0é a".encode(), dtype=np.uint8), np.array([0, 9]))
    spelled = [[bytes([run >> 16, run >> 8 & 255, run & 255]) for run in block.runs[a:b]] for a, b in zip(block.run_first, block.run_first[1:])]
    assert [spelled[word] for word in block.words] == [[b"\0ab", b"ab\0"], [b"\0mo", b"mo\xc3", b"o\xc3\xa9", b"\xc3\xa9\0"], [b"\0a\0"]]


def test_altered_spellings():
    # Made-up sentences; the altered spellings occur in none that the model learns from.
    rng = random.Random(3)
    words = "the day was fine and all went well so we took our old boat out on a lake near town 10 15 idea minor motor union".split()
    say = lambda *more: " ".join(rng.sample([*rng.sample(words, 12), *more], 12 + len(more)))
    fine, rude = [say("you") for _ in range(400)], [say("you", rng.choice(["idiot", "moron"])) for _ in range(200)]
    model = train(fine + rude, [0] * 400 + [1] * 200)
    score = lambda texts: model.scores(pa.chunked_array([texts]))
    assert min(score([say("you", word) for word in ("1diot", "m0ron", "idiots", "idi0t", "moronn") for _ in range(5)])) >= 0.3
    assert max(score([say("you", word) for word in ("boats", "1dea", "m0tor", "towns") for _ in range(5)])) < 0.3


def test_nothing_to_learn(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, toxic int")
    assert score_toxicity(docs, train(*labelled_sample(docs, labels))).first().score < 0.01


def test_unseen_labels(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")  # the smaller tables have too few labels to learn from
    found = {r.doc_id: r for r in toxic_documents(spark, folder).collect()}
    unseen = [(found[r.doc_id].predicted, r.toxic) for r in spark.read.parquet(f"{folder}/labels.parquet").collect() if found[r.doc_id].held_out]
    assert len(found) == 10000 and sum(a == b for a, b in unseen) > 0.95 * len(unseen)
    caught = [predicted for predicted, toxic in unseen if toxic]
    assert sum(caught) > 0.85 * len(caught)
