import pytest

from solarmeld.llm.source_mixing import mix_documents, source_targets, take_mix


def shared_out(sizes, weights, share, most):
    """Split by weight, cut what is too much and split it again, until all fits."""
    names = sorted((s for s in sizes if s is not None)) + [s for s in sizes if s is None]
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, left, room = dict.fromkeys(names, 0.0), share * sum(sizes.values()), set(names)
    while left > 1e-9 and room:
        part = left / sum(weight[s] for s in room)
        for s in room:
            target[s] += part * weight[s]
        left = sum(max(0, target[s] - most * sizes[s]) for s in room)
        target = {s: min(t, most * sizes[s]) for s, t in target.items()}
        room = {s for s in room if target[s] < most * sizes[s]}
    return target


@pytest.mark.parametrize("sizes", [
    {"a": 10, "b": 1000, "c": 30, "d": 500, None: 70}, {"a": 5}, {"a": 0, "b": 0}, {"B": 100, "a": 100, "é": 100}])
def test_targets_are_reshared_until_they_fit(spark, sizes):
    found = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long"), (3, 1, 2), 1.5, 2.0)
    expected = shared_out(sizes, (3, 1, 2), 1.5, 2.0)
    assert {r.source: pytest.approx(r.target, abs=1e-6) for r in found.collect()} == expected


def test_words_taken_come_near_the_target(documents):
    rows = [(i, "word " * (i % 97), f"s{min(i % 7, 3)}") for i in range(3000)]
    first, again = (sorted(mix_documents(documents(rows)).collect(), key=lambda r: r.id) for _ in range(2))
    assert first == again
    for source in {r.source for r in first}:
        mine = [r for r in first if r.source == source]
        assert sum(r.size * r.copies for r in mine) == pytest.approx(mine[0].target, rel=0.03)
    assert max(r.copies for r in first) <= 2


def test_odd_rows(crowded):
    rows = [(1, None, None), (2, "", "a"), (3, " \t\n one\x0btwo ", "a"), (3, " \t\n one\x0btwo ", "a"), (None, "x", "a"),
            (5, "long " * 50_000, "b")]
    sizes = [r.size for r in mix_documents(crowded(rows)).collect()]
    assert sorted(sizes) == [0, 0, 1, 2, 2, 50_000]
    taken = take_mix(crowded(rows))
    assert taken.count() == sum(r.copies for r in mix_documents(crowded(rows)).collect())
    assert taken.columns.count("copy") == 1


def test_empty_table(documents):
    assert take_mix(documents([])).count() == 0
