"""Deterministic automata over long symbol arrays, run in parallel chunks.

Each chunk is read from every possible state at once, which gives its state
map. Composing the maps gives the state in which each chunk really starts.
"""

from __future__ import annotations

import numpy as np


def states(table: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """The state before each symbol, from state 0 on; ``table[state, symbol]`` is the next state."""
    n, width = len(symbols), max(1, int(len(symbols) ** 0.5))
    chunks = -(-n // width)
    padded = np.zeros(chunks * width, np.uint8)
    padded[:n] = symbols
    by_step = np.ascontiguousarray(padded.reshape(chunks, width).T)
    flat, kinds = table.astype(np.intp).ravel(), table.shape[1]
    maps = np.repeat(np.arange(len(table))[:, None], chunks, axis=1)
    for step in by_step:
        maps = flat[maps * kinds + step]
    now = np.zeros(chunks, np.intp)
    for k in range(1, chunks):
        now[k] = maps[now[k - 1], k - 1]
    out = np.empty((width, chunks), np.uint8)
    for k, step in enumerate(by_step):
        out[k] = now
        now = flat[now * kinds + step]
    return out.T.ravel()[:n]
