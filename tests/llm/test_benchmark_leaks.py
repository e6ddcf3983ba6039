import random

import pytest

from solarmeld.llm import benchmark_leaks
from solarmeld.llm.benchmark_leaks import drop_leaking, find_leaks


def prose(rng, n):
    common = ["the", "of", "and", "to", "in"]
    return " ".join(rng.choice(common) if rng.random() < 0.4 else f"w{rng.randint(0, 3000)}" for _ in range(n))


@pytest.mark.parametrize("index_words", [None, 500])
def test_planted_items_are_found_and_nothing_else(spark, documents, monkeypatch, index_words):
    if index_words:
        monkeypatch.setattr(benchmark_leaks, "INDEX_WORDS", index_words)
    rng = random.Random(3)
    items = [(i, prose(rng, rng.choice([8, 20, 50, 300]))) for i in range(60)]
    planted = {(i, i) for i in range(0, 60, 2)}
    rows = [(i, f"{prose(rng, rng.randint(0, 700))} {text.upper() if i % 4 else text} {prose(rng, rng.randint(0, 90))}"
             if (i, i) in planted else prose(rng, 300)) for i, text in items]
    odd = [(100, None), (101, ""), (102, "the of and " * 40_000), (0, "same id")]
    table = spark.createDataFrame(items + [(70, None), (71, ""), (0, items[0][1])], "item_id long, text string")
    found = find_leaks(documents(rows + odd), table).collect()
    assert {(r.doc_id, r.item_id) for r in found} == planted
    assert len(found) == len(planted)


def test_a_question_alone_counts(spark, documents):
    rng = random.Random(4)
    items = [(i, prose(rng, 45)) for i in range(20)]
    question = " ".join(items[7][1].split()[:30])
    found = find_leaks(documents([(1, f"{prose(rng, 100)} {question} {prose(rng, 100)}")]),
                       spark.createDataFrame(items, "item_id long, text string")).collect()
    assert [(r.item_id, r.question_overlap) for r in found] == [(7, 1.0)]


def test_rows_keep_their_columns(spark, crowded):
    docs = crowded([(1, "a b c d e f g h"), (2, "other"), (None, "third")])
    items = spark.createDataFrame([(1, "A b c d e f g h")], "item_id long, text string")
    kept = drop_leaking(docs, items)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {2, None}
    assert drop_leaking(docs, items.limit(0)).count() == 3
    assert find_leaks(docs.limit(0), items).count() == 0


def test_short_items(spark, documents):
    rng = random.Random(5)
    items = [(n, " ".join(f"item{n}x{j}" for j in range(n))) for n in range(1, 12)]
    rows = [(n, f"{prose(rng, 80)} {text} {prose(rng, 80)}") for n, text in items]
    apart = [(100 + n, " so ".join(text.split())) for n, text in items]
    found = find_leaks(documents(rows + apart), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(n, n) for n in range(5, 12)]
