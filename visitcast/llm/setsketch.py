"""SetSketch: exponentially spaced, truncated minima of a set.

Each element throws a Poisson process of points at the registers, and a
register keeps the lowest point as a whole power of ``BASE``.  Registers of
a union are the element-wise maxima of the parts' registers, equal
registers make similar sets likely, and from two sketches together the
Jaccard similarity can be estimated by maximum likelihood.
"""

from __future__ import annotations

import numpy as np

from visitcast.llm.words import mix

REGISTERS = 512
BASE = 1.001
RATE = 20.0
TOP = 65_535
AT_ONCE = 1 << 17


def sketches(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A row of registers for each set ``hashes[first[i]:first[i + 1]]``;
    all zero for an empty one."""
    sets = len(first) - 1
    lowest = np.full(sets * REGISTERS, np.inf)
    owner = np.repeat(np.arange(sets), np.diff(first))
    point, thrown = np.zeros(len(hashes)), 0
    while len(owner):
        # Few elements left throw many points at once; points too high to matter change nothing.
        turns = np.arange(thrown + 1, thrown + 1 + max(1, min(256, AT_ONCE // len(owner))), dtype=np.uint64)
        thrown += len(turns)
        draws = mix(hashes[:, None] + turns * np.uint64(0x9E3779B97F4A7C15))
        gaps = -np.log1p(-(draws >> np.uint64(11)).astype(np.float64) / (1 << 53)) / (REGISTERS * RATE)
        points = point[:, None] + np.cumsum(gaps, axis=1)
        at = owner[:, None] * REGISTERS + (draws & np.uint64(REGISTERS - 1)).astype(np.int64)
        np.minimum.at(lowest, at.ravel(), points.ravel())
        new = np.concatenate([[True], owner[1:] != owner[:-1]])
        bound = lowest.reshape(sets, REGISTERS)[owner[new]].max(axis=1)[np.cumsum(new) - 1]
        going = points[:, -1] < bound
        hashes, point, owner = hashes[going], points[going, -1], owner[going]
    power = np.zeros(len(lowest))
    filled = np.isfinite(lowest)
    power[filled] = 1 - np.log(lowest[filled]) / np.log(BASE)
    return np.clip(np.floor(power), 0, TOP).astype(np.uint16).reshape(sets, REGISTERS)


def band_keys(registers: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key for every ``rows`` neighbouring registers and band."""
    bands = registers.shape[1] // rows
    parts = registers[:, : bands * rows].reshape(len(registers), bands, rows).astype(np.uint64)
    keys = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), parts.shape[:2])
    for i in range(rows):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, i])
    return keys.view(np.int64)


def _chance(share: np.ndarray) -> np.ndarray:
    """Chance that one register is above the other, given the share of the
    union that only its set holds."""
    return -np.log1p(-np.clip(share, 1e-12, 1) * (BASE - 1) / BASE) / np.log(BASE)


def may_reach(similarity: float, one: np.ndarray, others: np.ndarray, size: int, sizes: np.ndarray,
              doubt: float = 16.0) -> np.ndarray:
    """Which of ``others`` may be as similar to ``one`` as asked.

    False only where the joint likelihood at every similarity from the one
    asked up is below its maximum by a factor of more than e to the power
    of ``doubt``.
    """
    above, below = (one > others).sum(axis=1)[:, None], (one < others).sum(axis=1)[:, None]
    equal = others.shape[1] - above - below
    u = (size / (size + sizes))[:, None]
    grid = np.concatenate([np.linspace(0, similarity, 41), np.linspace(similarity, 1, 11)[1:]])
    j = np.minimum(grid, np.minimum(u / (1 - u), (1 - u) / u))
    more, less = _chance(u - (1 - u) * j), _chance((1 - u) - u * j)
    fit = above * np.log(more) + below * np.log(less) + equal * np.log(np.clip(1 - more - less, 1e-12, 1))
    return fit[:, 40:].max(axis=1) >= fit.max(axis=1) - doubt
