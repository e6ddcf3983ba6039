"""Hash trees against a plain one in Python; the texts and the changes to them are made up."""

import os
import zlib
from collections import defaultdict
from hashlib import sha256

import pytest

from solarmeld.llm import merkle_manifest as M
from solarmeld.llm import queries
from solarmeld.llm.store import table


def h(text):
    return sha256(text.encode()).hexdigest()


def tree(nodes):
    """The root, and each leaf's runs on its way up as (own place, run)."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i:i + 8] for i in range(0, len(nodes), 8)]
        for path, place in zip(paths, at):
            path.append((place % 8, runs[place // 8]))
        nodes, at = [h("".join(run)) for run in runs], [place // 8 for place in at]
    return nodes[0], paths


def leaf(row, text):
    values = (row.doc_id, row.source, row.lang, row.n_chars, text)
    return h("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def expected(rows):
    groups, out = defaultdict(list), []
    for row in sorted(rows, key=lambda row: (row.doc_id, leaf(row, row.text))):
        groups[row.lang].append(row)
    trees = {lang: tree([leaf(row, row.text) for row in some]) for lang, some in groups.items()}
    order = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    root, tops = tree([trees[lang][0] for lang in order])
    for lang, top in zip(order, tops):
        for row, path in zip(groups[lang], trees[lang][1]):
            hit = row.text is not None and zlib.crc32(str(row.doc_id).encode()) % 3 == 0
            node = leaf(row, "".join(c.lower() if c.isascii() else c for c in row.text) if hit else row.text)
            siblings = ""
            for place, run in path + top:
                siblings += "".join(run[:place] + run[place + 1:])
                node = h("".join([*run[:place], node, *run[place + 1:]]))
            out.append((row.doc_id, leaf(row, row.text), trees[lang][0], root, h(siblings), node, node == root))
    return sorted(out)


def found(spark, root):
    return sorted(tuple(row) for row in queries.manifest_proofs(spark, root).collect())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_given_documents(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    want = expected(table(spark, root, "documents").collect())
    assert found(spark, root) == want and {row[-1] for row in want} == {True, False}


@pytest.mark.parametrize("height", [1, 2])
def test_many_small_blocks(spark, documents, scratch, monkeypatch, height):
    monkeypatch.setattr(M, "BLOCK_HEIGHT", height)
    monkeypatch.setattr(M, "BLOCK_LEAVES", 8 ** height)
    docs = documents([(n, None if n % 7 == 0 else f"Text {n // 2}") for n in range(-3, 600)] + [(5, "again"), (5, "again")])
    docs = docs.selectExpr("doc_id", "text", "CASE WHEN doc_id < 520 THEN 'en' WHEN doc_id > 521 THEN concat('l', doc_id % 9) END AS lang",
                           "source", "n_chars", "doc_id AS id", "'x' AS tree", "'x' AS steps")
    docs.write.parquet(f"{scratch}/documents.parquet")
    assert found(spark, scratch) == expected(docs.collect())


@pytest.mark.parametrize("rows", [[], [(1, "Only one")]])
def test_no_tree_and_one_leaf(spark, documents, scratch, rows):
    docs = documents(rows)
    docs.write.parquet(f"{scratch}/documents.parquet")
    assert found(spark, scratch) == (expected(docs.collect()) if rows else [])


def test_subtrees_lie_whole():
    for height in range(6):
        where = M.places(height)
        assert sorted(place for depth in where for place in depth) == list(range(sum(8 ** d for d in range(height + 1))))
    top, *_, leaves = M.places(4)
    assert top[0] == 0 and leaves[63] - leaves[0] < 73
