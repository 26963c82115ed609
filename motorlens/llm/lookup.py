"""A read-only map from 64-bit keys to floats, as two arrays that can be sent to tasks."""

from __future__ import annotations

import numpy as np


def hash_table(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slots with the 64-bit keys, which are never 0, and with their values; at most half of the slots are taken."""
    slots = 1 << max(4, int(2 * len(keys)).bit_length())
    held, value = np.zeros(slots, np.uint64), np.zeros(slots, np.float32)
    left, at = np.arange(len(keys)), _home(keys, slots)
    while len(left):
        free = left[held[at[left]] == 0]
        held[at[free]] = keys[free]
        placed = held[at[left]] == keys[left]
        value[at[left[placed]]] = values[left[placed]]
        left = left[~placed]
        at[left] = (at[left] + 1) % slots
    return held, value


def _home(keys: np.ndarray, slots: int) -> np.ndarray:
    return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(65 - slots.bit_length())).astype(np.int64)


def look_up(table: tuple[np.ndarray, np.ndarray], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The value of each key, 0 if it has none, and whether it has one."""
    held, value = table
    at = _home(keys, len(held))
    there = held[at]
    found = there == keys
    left = np.flatnonzero(~found & (there != 0))
    while len(left):
        at[left] = (at[left] + 1) % len(held)
        there = held[at[left]]
        found[left] = there == keys[left]
        left = left[(there != keys[left]) & (there != 0)]
    return np.where(found, value[at], np.float32(0)), found
