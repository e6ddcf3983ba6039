import random
import re

import pytest

from solarmeld.llm import shingle_join
from solarmeld.llm.components import components
from solarmeld.llm.shingle_join import drop_similar, similar_documents


def grams(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def expected(rows, n, percent):
    """Smallest reachable id by comparing all pairs."""
    sets, root = [(doc, grams(text, n)) for doc, text in rows], {doc: doc for doc, _ in rows}
    for i, (a, x) in enumerate(sets):
        for b, y in sets[:i]:
            if x and y and 100 * len(x & y) >= percent * len(x | y) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {doc: low if r == high else r for doc, r in root.items()}
    return {doc: (len(s), root[doc]) for doc, s in sets}


def edited_copies(seed):
    rng = random.Random(seed)
    word = lambda: rng.choice("abcdefghijklmnopqrstuvwxyz") + str(rng.randint(0, 99))
    rows = []
    for length in (4, 11, 30, 90, 400):
        base = [word() for _ in range(length)]
        for _ in range(30):
            copy = [word() if rng.random() < 1.5 / length else w for w in base]
            rows.append((len(rows) * 3 + 1, " ".join(copy)))
    rng.shuffle(rows)
    return rows


ODD = [(900, None), (901, ""), (902, " \n"), (903, "one"), (904, "ONE"), (905, "one two"), (906, "one  two"), (907, "É a b c"),
       (908, "é a b c"), (909, "again " * 30_000), (910, "again " * 20)]


@pytest.mark.parametrize("n, percent, block", [(3, 90, None), (5, 80, None), (3, 90, 20_000)])
def test_links_match_comparing_all_pairs(documents, monkeypatch, n, percent, block):
    if block:
        monkeypatch.setattr(shingle_join, "BLOCK_WEIGHT", block)
    rows = edited_copies(n) + ODD
    found = similar_documents(documents(rows), n, percent).collect()
    assert {r.id: (r.size, r.component_id) for r in found} == expected(rows, n, percent)


def test_large_groups_meet_through_representatives(documents, monkeypatch):
    monkeypatch.setattr(shingle_join, "BLOCK_WEIGHT", 12_000)
    rng = random.Random(7)
    base = [f"w{i}" for i in range(120)]
    rows = []
    for doc in range(160):
        words = base[:rng.choice((118, 119, 120))]
        for place in rng.sample(range(len(words)), rng.choice((0, 1, 1, 2, 3, 5, 8))):
            words[place] = f"x{rng.randint(0, 3)}"
        rows.append((doc, " ".join(words)))
    found = similar_documents(documents(rows), 3, 90).collect()
    assert {r.id: (r.size, r.component_id) for r in found} == expected(rows, 3, 90)


def test_one_of_each_group_stays(crowded):
    docs = crowded([(1, "a b c d e f"), (2, "A b c d e f"), (3, "other words"), (4, None), (5, None)])
    kept = drop_similar(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 4, 5]


def test_empty_table(documents):
    assert similar_documents(documents([])).count() == 0


def test_components_of_long_chains(spark):
    rng = random.Random(2)
    names = rng.sample(range(10_000), 300)
    links = list(zip(names, names[1:]))[:200] + list(zip(names[201:], names[202:])) + [(5, 5)]
    found = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(names[:201], min(names[:201])), **dict.fromkeys(names[201:], min(names[201:]))}
