"""SetSketch registers of sets of 64-bit hashes (Ertl, 2021).

Every element draws one value for each register, in rising order, from an exponential distribution; a register keeps
the smallest value of all elements, on an exponentially spaced scale cut off at both ends. Equal registers point to
shared elements, and the registers of a union are the larger ones of its parts.
"""

from __future__ import annotations

import numpy as np

from ticketlake.llm.words import mix

REGISTERS = 512
#: Ratio of neighbouring scale values, rate of the exponential distribution, and the largest register value.
BASE, RATE, TOP = 1.001, 20.0, (1 << 16) - 1

#: Natural logarithm of the odds beyond which a pair is ruled out.
DOUBT = 20.0

_GOLDEN = 0x9E3779B97F4A7C15


def set_sketches(elements: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Registers of the sets elements[bounds[i]:bounds[i + 1]]; those of an empty set are 0.

    The n-th smallest value of an element lies in the n-th of equally likely intervals, and its register is taken
    without repetition. So a set is done once all its registers are filled, for large sets after one or two rounds.
    """
    sets = len(bounds) - 1
    least = np.full(sets * REGISTERS, np.inf)
    owner = np.repeat(np.arange(sets), np.diff(bounds))
    for n in range(REGISTERS):
        if not len(owner):
            break
        stride = (elements >> np.uint64(40)) | np.uint64(1)
        register = ((elements + np.uint64(n) * stride) % np.uint64(REGISTERS)).astype(np.int64)
        drawn = mix(elements + np.uint64((n + 1) * _GOLDEN % (1 << 64)))
        np.minimum.at(least, owner * REGISTERS + register, n + (drawn >> np.uint64(11)) / float(1 << 53))
        open_sets = np.isinf(least.reshape(sets, REGISTERS)).any(axis=1)
        left = open_sets[owner]
        elements, owner = elements[left], owner[left]
    with np.errstate(divide="ignore"):
        value = -np.log1p(-least / REGISTERS, where=np.isfinite(least), out=np.full(len(least), -np.inf)) / RATE
        level = np.floor(1 - np.log(np.maximum(value, 1e-300), where=np.isfinite(least), out=np.full(len(least), np.inf)) / np.log(BASE) + TOP / 2)
    return np.where(np.isfinite(least), np.clip(level, 0, TOP), 0).astype(np.uint16).reshape(sets, REGISTERS)


def likely_similar(left: np.ndarray, right: np.ndarray, sizes_left: np.ndarray, sizes_right: np.ndarray, least: float) -> np.ndarray:
    """Whether pairs of sets may have a Jaccard similarity of `least`, judged by the joint likelihood of their registers.

    The likelihood of the counts of equal, larger and smaller registers is taken at `least` and at its best similarity.
    A pair is ruled out only if the best one is lower and far more likely.
    """
    larger, smaller = (left > right).sum(axis=1), (left < right).sum(axis=1)
    share = sizes_left / (sizes_left + sizes_right)

    def likelihood(similarity: np.ndarray) -> np.ndarray:
        part = lambda own: -np.log1p(-np.clip(own, 0, 1) * (BASE - 1) / BASE) / np.log(BASE)
        more, less = part(share - (1 - share) * similarity), part(1 - share - share * similarity)
        terms = ((larger, more), (smaller, less), (REGISTERS - larger - smaller, 1 - more - less))
        return sum(count * np.log(np.maximum(chance, 1e-12)) for count, chance in terms)

    highest = np.minimum(share / (1 - share), (1 - share) / share)
    grid = np.linspace(0, 1, 41)[:, None] * highest
    values = np.stack([likelihood(row) for row in grid])
    best = values.argmax(axis=0)
    lower = np.take_along_axis(grid, best[None], axis=0)[0] < least
    return ~(lower & (values.max(axis=0) - likelihood(np.minimum(least, highest)) > DOUBT))
