"""A state-space model of monthly series: a moving level with steady growth and a yearly pattern.

All functions take many series at once, one per row, with a column for each month; missing months are
NaN. A forward pass follows each level through the months, and a backward pass corrects it by what
came later. How much a level moves from month to month, compared with the noise of single months, is
the value of ``MOVES`` under which the series' figures are most likely.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Variance of a level's monthly moves over that of single months, to choose from.
MOVES = np.array([0.0001, 0.001, 0.01, 0.03, 0.1, 0.3, 1.0, 10.0])
#: Months from whose levels the growth is taken, at most.
GROWTH_MONTHS = 60
#: First figures of a series, from which its level is still being learned.
LEARNING = 6


@dataclass
class Levels:
    """``mean`` of each month's figure and the ``spread`` within which 90% of figures lie on either side."""

    mean: np.ndarray
    spread: np.ndarray


def _column_means(values: np.ndarray) -> np.ndarray:
    known = np.isfinite(values)
    return np.where(known, values, 0).sum(axis=1) / np.maximum(known.sum(axis=1), 1)


def yearly_pattern(values: np.ndarray) -> np.ndarray:
    """Each calendar month's usual distance from the mean of the year around it (series x 12)."""
    known = np.isfinite(values).astype(float)
    sums, counts = (np.cumsum(np.pad(x, ((0, 0), (7, 6))), axis=1) for x in (np.where(known > 0, values, 0), known))
    around = (sums[:, 13:] - sums[:, :-13]) / np.maximum(counts[:, 13:] - counts[:, :-13], 1)
    apart = values - around
    pattern = np.stack([_column_means(apart[:, month::12]) for month in range(12)], axis=1)
    return pattern - pattern.mean(axis=1, keepdims=True)


def growth(values: np.ndarray) -> np.ndarray:
    """Monthly growth: the slope of the last ``GROWTH_MONTHS`` known months."""
    known = np.isfinite(values)
    later = np.cumsum(known[:, ::-1], axis=1)[:, ::-1]
    used = known & (later <= GROWTH_MONTHS)
    months = np.arange(values.shape[1], dtype=float)
    n = np.maximum(used.sum(axis=1), 1)
    x = np.where(used, months - (used * months).sum(axis=1, keepdims=True) / n[:, None], 0)
    return (x * np.where(used, values, 0)).sum(axis=1) / np.maximum((x * x).sum(axis=1), 1)


def follow_levels(values: np.ndarray) -> Levels:
    """The model's view of every month, the missing ones and those after the last figure included."""
    months = values.shape[1]
    pattern = np.tile(yearly_pattern(values), months // 12 + 1)[:, :months]
    plain = values - pattern
    step = growth(plain)
    known = np.isfinite(plain)
    first = np.where(known.any(axis=1), known.argmax(axis=1), 0)
    series = len(values)
    level = np.broadcast_to(np.nan_to_num(plain[np.arange(series), first]), (len(MOVES), series)).copy()
    variance = np.full((len(MOVES), series), 1e4)
    moves = MOVES[:, None]
    kept = {name: np.zeros((months, len(MOVES), series)) for name in ("expected", "ahead", "level", "variance")}
    misses = np.full((months, len(MOVES), series), np.nan)
    doubt, seen = np.zeros((len(MOVES), series)), np.zeros(series)
    for t in range(months):
        expected = level + step if t else level
        ahead = variance + moves
        now = known[:, t]
        miss = np.where(now, plain[:, t] - expected, 0)
        gain = np.where(now, ahead / (ahead + 1), 0)
        level, variance = expected + gain * miss, ahead * (1 - gain)
        counted = now & (seen >= LEARNING)
        misses[t] = np.where(counted, miss / np.sqrt(ahead + 1), np.nan)
        doubt += np.where(counted, np.log(ahead + 1), 0)
        seen += now
        for name, value in zip(kept, (expected, ahead, level, variance)):
            kept[name][t] = value
    count = np.maximum(seen - LEARNING, 1)
    scale = np.maximum(np.nansum(misses**2, axis=0) / count, 1e-12)
    best = (count * np.log(scale) + doubt).argmin(axis=0)
    at = np.arange(series)
    expected, ahead, level, variance = (kept[name][:, best, at] for name in kept)
    misses = np.sort(np.abs(misses[:, best, at]), axis=0)  # missing ones last
    share = np.clip(np.ceil(0.9 * count).astype(int) - 1, 0, months - 1)
    usual = np.nan_to_num(misses[share, at])
    for t in range(months - 2, -1, -1):
        back = variance[t] / ahead[t + 1]
        level[t] += back * (level[t + 1] - expected[t + 1])
        variance[t] += back**2 * (variance[t + 1] - ahead[t + 1])
    return Levels(level.T + pattern, usual[:, None] * np.sqrt(np.maximum(variance.T, 0) + 1))
