"""Change points in a share: where a part of all events grew or fell for good."""

from __future__ import annotations

import numpy as np

# Gains closer than this are equal; rounding makes them differ.
TIE = 1e-9


def gain(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """Log-likelihood of ``part`` events among ``whole`` ones, at their own share."""
    return np.where(part > 0, part * np.log(np.maximum(part, 1) / np.maximum(whole, 1)), 0.0)


def best_stretches(counts: np.ndarray, totals: np.ndarray) -> list[int]:
    """Borders of the likeliest division of the days into stretches of constant share, from 0 to the number of days.

    Every stretch after the first costs 2 * ln(days); of equal divisions the one
    with the fewest stretches is taken. A border between two busy days is best at
    either end of the quiet days between them, so only those ends are tried.
    """
    days, busy = len(counts), np.flatnonzero(counts)
    borders = np.unique(np.concatenate([[0, days], busy, busy + 1]))
    parts, wholes = (np.append(0, np.cumsum(n))[borders] for n in (counts, totals))
    cost = 2 * np.log(days)
    value, pieces, before = np.zeros(len(borders)), np.zeros(len(borders), np.int64), np.zeros(len(borders), np.int64)
    value[0] = cost
    for end in range(1, len(borders)):
        total = value[:end] - cost + gain(parts[end] - parts[:end], wholes[end] - wholes[:end])
        best = np.flatnonzero(total >= total.max() - TIE)
        start = best[np.argmin(pieces[best])]
        value[end], pieces[end], before[end] = total[start], pieces[start] + 1, start
    cuts = [len(borders) - 1]
    while cuts[-1]:
        cuts.append(before[cuts[-1]])
    return borders[cuts[::-1]].tolist()
