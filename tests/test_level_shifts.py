"""Shifts of daily means against all possible cuts; the series are made up."""

import os
from itertools import combinations

import numpy as np
import pytest

from solarmeld.operators import segments as G


def plain_cuts(days, levels, penalty):
    """The best of all ways to cut, tried one by one."""
    n, options = len(levels), []
    for k in range(n // 3):
        for cuts in combinations(range(3, n - 2), k):
            edges = [0, *cuts, n]
            if all(b - a >= 3 for a, b in zip(edges, edges[1:])):
                cost = penalty * k
                for a, b in zip(edges, edges[1:]):
                    fit = np.polyfit(days[a:b] - days[a], levels[a:b], 1)
                    cost += ((np.polyval(fit, days[a:b] - days[a]) - levels[a:b]) ** 2).sum()
                options.append((round(cost, 7), k, cuts))
    return min(options)[2] if options else ()


@pytest.mark.parametrize("seed", range(30))
def test_cuts_are_the_best_of_all(seed):
    draw = np.random.default_rng(seed)
    n = int(draw.integers(1, 13))
    days = np.cumsum(draw.integers(1, 4, n)).astype(float)
    levels = draw.integers(0, 3, n) * 10.0 + draw.normal(0, 1, n) * (seed % 3)
    penalty = float(draw.choice([0.5, 5, 50]))
    assert G.best_cuts(days, levels, penalty) == plain_cuts(days, levels, penalty)


def test_planted_shifts_are_found_on_their_day():
    draw = np.random.default_rng(1)
    days = np.arange(20_000, 20_090)
    means = 100 + 0.2 * (days - days[0]) + np.where(days >= 20_030, 25, 0) - np.where(days >= 20_060, 40, 0) + draw.normal(0, 0.5, 90)
    means[10] += 60
    found = G.level_shifts(days, means)
    assert [day for day, *_ in found] == [20_030, 20_060]
    assert [round(after - before) for _, before, after in found] == [25, -40]


@pytest.mark.parametrize("means", [np.zeros(30), np.full(30, 7.1), 3.0 * np.arange(30), np.array([1.0, 9, 1, 9])])
def test_steady_and_short_series_have_none(means):
    assert G.level_shifts(np.arange(len(means)), means) == []
