import hashlib
from collections import defaultdict

import pytest

from solarmeld.llm import exact_copies
from solarmeld.llm.exact_copies import drop_copies, text_copies

ROWS = ([(i, "same text") for i in range(40)] + [(100, None), (101, ""), (102, "Same text"), (103, "x" * 300_000)]
        + [(104, "twice"), (104, "twice"), (105, "twice"), (None, "twice"), (None, "no id")])


@pytest.mark.parametrize("keep, best", [("smallest", min), ("largest", max)])
def test_groups_match_a_plain_count(documents, keep, best):
    groups = defaultdict(list)
    for doc, text in ROWS:
        groups[hashlib.sha256((text or "").encode()).digest()].append(doc)
    found = text_copies(documents(ROWS), keep=keep).collect()
    assert len(found) == len(set((doc, text or "") for doc, text in ROWS))
    for row in found:
        ids = groups[bytes(row.digest)]
        assert row.group_size == len(ids)
        assert row.keep_id == best((i for i in ids if i is not None), default=None)


def test_one_row_of_each_text_stays_with_its_columns(crowded):
    docs = crowded(ROWS)
    kept = drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted((r.text or "") for r in kept.collect()) == sorted({text or "" for _, text in ROWS})


def test_empty_table(documents):
    assert text_copies(documents([])).count() == 0
    assert drop_copies(documents([])).count() == 0


def test_many_small_runs_are_merged_in_several_rounds(documents, monkeypatch):
    monkeypatch.setattr(exact_copies, "RUN_ROWS", 2)
    rows = [(i, f"text {i * i % 97}" if i % 3 else "a common text") for i in range(900)]
    groups = defaultdict(list)
    for doc, text in rows:
        groups[text].append(doc)
    expected = {(doc, min(groups[text]), len(groups[text])) for doc, text in rows}
    assert {(r.id, r.keep_id, r.group_size) for r in text_copies(documents(rows)).collect()} == expected


def test_merged_runs_are_sorted_and_hold_each_text_once():
    runs = [[(b"a", 1, 5, 1), (b"c", 1, None, 2)], [(b"a", 1, 3, 4), (b"a", 2, 9, 1)], [], [(b"c", 1, None, 1)]]
    assert list(exact_copies.merged(runs, min)) == [(b"a", 1, 3, 5), (b"a", 2, 9, 1), (b"c", 1, None, 3)]
