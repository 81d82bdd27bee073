"""Exact sums over the state paths of many token sequences at once.

The sequences advance side by side, longest first, one token per step. States are rescaled at each token, so that
long sequences neither underflow nor lose their total. An empty sequence has a total of 1.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Chain:
    """Potentials of a chain: of the first state, of a step between states, and of a symbol (row) in a state."""

    start: np.ndarray
    step: np.ndarray
    emit: np.ndarray


@dataclass
class Lanes:
    """Sequences in order of length: at step t, the first `active[t]` of them have a token, at `begins + t`."""

    order: np.ndarray
    begins: np.ndarray
    active: np.ndarray


def lanes(first: np.ndarray) -> Lanes:
    """Side-by-side order of the sequences first[i]:first[i + 1]."""
    lengths = np.diff(first)
    order = np.argsort(-lengths, kind="stable")
    longest = int(lengths[order[0]]) if len(order) else 0
    active = len(order) - np.searchsorted(lengths[order][::-1], np.arange(longest), side="right")
    return Lanes(order, first[:-1][order], active)


def forward(chain: Chain, symbols: np.ndarray, run: Lanes, states: np.ndarray | None = None) -> np.ndarray:
    """Natural logarithm of each sequence's total over all paths; fills `states` with the scaled sums, if given."""
    totals = np.zeros(len(run.order))
    state = chain.start[None, :]
    for t, count in enumerate(run.active):
        at = run.begins[:count] + t
        state = (state[:count] @ chain.step if t else state) * chain.emit[symbols[at]]
        scale = state.sum(axis=1)
        state /= scale[:, None]
        totals[:count] += np.log(scale)
        if states is not None:
            states[at] = state
    result = np.empty_like(totals)
    result[run.order] = totals
    return result


def marginals(chain: Chain, symbols: np.ndarray, run: Lanes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Probability of each state at each token, expected steps between states, and each sequence's log total."""
    size = len(chain.start)
    states = np.zeros((len(symbols), size))
    totals = forward(chain, symbols, run, states)
    steps = np.zeros((size, size))
    after = np.ones((0, size))
    for t in range(len(run.active) - 1, -1, -1):
        count = run.active[t]
        at = run.begins[:count] + t
        after = np.concatenate([after, np.ones((count - len(after), size))])
        ahead = chain.emit[symbols[at]] * after
        if t:
            before = states[at - 1]
            ahead /= ((before @ chain.step) * ahead).sum(axis=1, keepdims=True)
            steps += before.T @ ahead
        both = states[at] * after
        states[at] = both / both.sum(axis=1, keepdims=True)
        after = ahead @ chain.step.T if t else after
    return states, steps * chain.step, totals
