"""Cutting a daily series into runs that each follow a straight line."""

from __future__ import annotations

import numpy as np

SHORTEST_RUN = 3
# Costs this close, as a share of all squared deviations, count as equal.
EQUAL = 1e-9


def three_day_levels(means: np.ndarray) -> np.ndarray:
    """Median of each value but the first and last with its neighbours, so one odd day is no shift."""
    return np.median(np.stack([means[:-2], means[1:-1], means[2:]]), axis=0)


def shift_penalty(means: np.ndarray) -> float:
    """What another run must save: a measure of the series' noise, and at least 1 % of its size."""
    return 4 * float(np.median(np.diff(means, 2) ** 2)) + (0.01 * float(np.mean(np.abs(means)))) ** 2


def line(days: np.ndarray, levels: np.ndarray, at: float) -> float:
    """The least-squares line's value on a day."""
    middle, x = days.mean(), days - days.mean()
    return float(levels.mean() + (x @ levels) / (x @ x) * (at - middle))


def best_cuts(days: np.ndarray, levels: np.ndarray, penalty: float) -> tuple[int, ...]:
    """First places of all runs but the first, for the least squared residuals plus penalties.

    Sums from the start give the residuals of any run at once.  At equal cost
    fewer runs win, then earlier cuts.
    """
    n = len(levels)
    if n < SHORTEST_RUN:
        return ()
    x, y = days - days.mean(), levels - levels.mean()
    sums = np.concatenate([np.zeros((6, 1)), np.cumsum([np.ones(n), x, y, x * x, x * y, y * y], axis=1)], axis=1)
    near = EQUAL * float(y @ y)
    cost, cuts = np.full(n + 1, np.inf), [()] * (n + 1)
    cost[0] = -penalty
    for end in range(SHORTEST_RUN, n + 1):
        count, sx, sy, sxx, sxy, syy = sums[:, end, None] - sums[:, :end - SHORTEST_RUN + 1]
        slope_part = (sxy - sx * sy / count) ** 2 / (sxx - sx * sx / count)
        total = cost[:end - SHORTEST_RUN + 1] + penalty + np.maximum(syy - sy * sy / count - slope_part, 0)
        least = total.min()
        if least < np.inf:
            found = [(*cuts[start], int(start)) if start else () for start in np.flatnonzero(total <= least + near)]
            cuts[end] = min(found, key=lambda places: (len(places), places))
            cost[end] = least
    return cuts[n]


def level_shifts(days: np.ndarray, means: np.ndarray) -> list[tuple[int, float, float]]:
    """(day, level before, level after) of each shift in a series of daily means in order."""
    if len(means) < SHORTEST_RUN + 2:
        return []
    inner, levels = days[1:-1].astype(float), three_day_levels(means)
    cuts = best_cuts(inner, levels, shift_penalty(means))
    edges, found = [0, *cuts, len(levels)], []
    for before, start, end in zip(edges, cuts, edges[2:]):
        found.append((int(inner[start]), line(inner[before:start], levels[before:start], inner[start]),
                      line(inner[start:end], levels[start:end], inner[start])))
    return found
