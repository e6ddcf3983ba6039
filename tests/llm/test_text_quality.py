import random

import numpy as np

from solarmeld.llm.quality import fit, keep_good, score_texts


def text(good, rng):
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(rng.randint(30, 200))]
    return " ".join(words) + "." if good else " ".join(w.upper() + rng.choice(["!!", "$$$"]) for w in words)


def test_unseen_texts_are_told_apart(spark, documents):
    rng = random.Random(1)
    rows = [(i, text(i % 4 > 0, rng)) for i in range(600)] + [(1000, None), (1001, ""), (1002, "word " * 60_000), (None, "x")]
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(400)] + [(1, 1), (None, 0), (5, None)], "id long, label int")
    found = {r.id: r.score for r in score_texts(documents(rows), labels).collect()}
    assert len(found) == len(rows)
    assert all(0 <= score <= 1 for score in found.values())
    assert np.mean([(found[i] >= 0.5) == (i % 4 > 0) for i in range(400, 600)]) > 0.98


def test_pairs_explain_what_single_features_cannot():
    rng = np.random.default_rng(0)
    rows = rng.random((4000, 3))
    labels = ((rows[:, 0] > 0.5) ^ (rows[:, 1] > 0.5)).astype(float)
    model = fit(rows[:3000], labels[:3000])
    assert np.mean((model.score(rows[3000:]) > 0.5) == (labels[3000:] == 1)) > 0.9


def test_without_labels_everything_stays(spark, crowded):
    docs = crowded([(1, "a b c"), (2, None), (None, "")])
    labels = spark.createDataFrame([], "id long, label int")
    assert keep_good(docs, labels, 0.3).count() == 3
    assert keep_good(docs.limit(0), labels, 0.3).columns == docs.columns
