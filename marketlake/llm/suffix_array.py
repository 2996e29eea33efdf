"""Suffix arrays by prefix doubling, and longest common prefixes.

Suffixes are first ranked by as many numbers as fit into 64 bits. If they are
ranked by k numbers, then their own rank and that of the suffix k places on
rank them by 2k. Each round sorts only suffixes that still share their rank,
so the work ends soon after the longest repeat is covered.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def _packed(text: np.ndarray, bits: int) -> tuple[np.ndarray, int]:
    """For each place the numbers from there on in one integer, the first one highest, and how many it holds."""
    packed, width = text.astype(np.int64), 1
    while (width + 1) * bits < 64:
        packed <<= bits
        packed[:-width] |= text[width:]
        width += 1
    return packed, width


def suffix_array(text: Sequence[int], symbols: int) -> list[int]:
    """Start positions of all suffixes in ascending order.

    ``text`` holds numbers below ``symbols`` and ends with a 0 that occurs nowhere else.
    """
    keys, width = _packed(np.asarray(text), symbols.bit_length())
    n = len(keys)
    rank = np.zeros(n, np.int64)  # the first place in the order that a suffix can have
    tied = np.arange(n)
    while len(tied):
        order = np.argsort(keys)
        tied, keys = tied[order], keys[order]
        place, group = np.arange(len(tied)), rank[tied]
        opens, differs = np.diff(group, prepend=-1) != 0, np.diff(keys, prepend=-1) != 0
        rank[tied] = group + np.maximum.accumulate(place * differs) - np.maximum.accumulate(place * opens)
        tied = tied[~(differs & np.append(differs[1:], True))]
        # A suffix of up to ``width`` numbers holds the closing 0, so it is tied with none.
        keys = rank[tied] * n + rank[tied + width]
        width *= 2
    suffixes = np.empty(n, np.int64)
    suffixes[rank] = np.arange(n)
    return suffixes.tolist()


def common_prefixes(text: Sequence[int], suffixes: Sequence[int]) -> np.ndarray:
    """For each position of the text, how much its suffix shares with the one before it in the suffix array."""
    text, suffixes = np.asarray(text), np.asarray(suffixes)
    bits = int(text.max()).bit_length() or 1
    packed, width = _packed(text, bits)
    before, after = suffixes[:-1], suffixes[1:]
    length = np.zeros(len(after), np.int64)
    alike = np.arange(len(after))
    while len(alike):
        alike = alike[packed[before[alike] + length[alike]] == packed[after[alike] + length[alike]]]
        length[alike] += width
    differing = packed[before + length] ^ packed[after + length]
    for held in range(1, width):
        length += differing < 1 << bits * (width - held)
    shared = np.zeros(len(text), np.int64)
    shared[after] = length
    return shared
