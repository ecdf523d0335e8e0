"""Find the times at which the level of a series changes."""

from __future__ import annotations

import numpy as np


def least_penalty(values: np.ndarray) -> float:
    """What a cut must save: three times the noise variance, by successive differences, times ln n; 0.001 at least."""
    noise = np.median(np.abs(np.diff(values))) / 0.954 if len(values) > 1 else 0.0
    return max(0.001, 3 * noise**2 * np.log(len(values)))


def level_shifts(values: np.ndarray, penalty: float) -> list[int]:
    """Where to cut ``values`` so that squared deviations from each run's mean, plus ``penalty`` per cut, are least.

    Returns the first position of each run but the first.  All ways to cut are
    covered: the best cuts up to each position build on those up to earlier ones.
    """
    values = values - values.mean()
    sums = np.concatenate([[0], np.cumsum(values)])
    squares = np.concatenate([[0], np.cumsum(values**2)])
    best, start = np.zeros(len(sums)), np.zeros(len(sums), int)
    best[0] = -penalty
    for end in range(1, len(sums)):
        spread = squares[end] - squares[:end] - (sums[end] - sums[:end]) ** 2 / (end - np.arange(end))
        total = best[:end] + penalty + spread
        start[end] = int(np.argmin(total))
        best[end] = total[start[end]]
    cuts, at = [], start[-1]
    while at:
        cuts.append(int(at))
        at = start[at]
    return cuts[::-1]
