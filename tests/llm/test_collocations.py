"""Phrases against plain counts in Python, on made-up texts and the given ones."""

import os
import random
import re
from collections import Counter, defaultdict

import pytest

from solarmeld.llm import collocations as C
from solarmeld.llm.store import table

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(rows, longest=3, least=10, top=2000):
    counts, totals, out = defaultdict(Counter), Counter(), []
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for n in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    for lang, found in counts.items():
        candidates = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        inside = Counter()
        for p, a in candidates.items():
            for n in range(2, len(p)):
                for i in range(len(p) - n + 1):
                    inside[p[i:i + n]] = max(inside[p[i:i + n]], a)
        scored = []
        for p, a in candidates.items():
            cuts = [(10**6 * a * a // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            if 100 * inside[p] < 50 * a:
                scored.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        for rank, (score, a, p, l, r) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, p.decode(), -a, l, r, totals[lang], -score))
    return sorted(out)


def found(docs, **options):
    return sorted(tuple(row) for row in C.collocations(docs, **options).collect())


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_given_documents(spark, data_dir, scale):
    docs = table(spark, os.path.join(data_dir, scale), "documents")
    want = expected([(r.lang, r.text) for r in docs.collect()])
    assert want and found(docs) == want


def test_made_up_texts_in_small_chunks(spark, crowded, monkeypatch):
    draw = random.Random(3)
    texts = ["".join(draw.choice(["a", "B", "b", "é", "cc", "\x1c"]) + draw.choice([" ", " ", "  ", "\t", ". ", "\n"]) for _ in range(n))
             for n in (0, 1, 2, 3, 500, 3000)] + [None, "", "...", "a b " * 50]
    docs = crowded(list(enumerate(texts + texts[4:5])))
    want = expected([("en", text) for text in texts + texts[4:5]], longest=4, least=3, top=20)
    monkeypatch.setattr(C, "CHUNK_BYTES", 700)
    monkeypatch.setattr(C, "HOT", 50)
    assert want and found(docs, longest=4, least=3, top=20) == want


def test_large_counts_stay_exact(spark):
    big = 123_456_789_012
    counts = spark.createDataFrame([("en", "x", big), ("en", "y", big - 1), ("en", "x y", big - 2)], "lang string, phrase string, a long")
    row = C.cut_scores(counts.filter("phrase = 'x y'"), counts, 2).first()
    assert row.score == 10**6 * (big - 2) ** 2 // (big * (big - 1))


def test_no_words(documents):
    assert found(documents([])) == [] and found(documents([(1, None), (2, "")])) == []
