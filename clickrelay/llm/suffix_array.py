"""Suffix arrays by two-stage sorting."""

from __future__ import annotations

import numpy as np

_SYMBOL_BITS = 9
_PACKED = 7


def packed_symbols(text: np.ndarray) -> np.ndarray:
    """The seven symbols from each position on as one number that orders like them; 0 stands after the end."""
    longer = np.concatenate([text, np.zeros(_PACKED - 1, text.dtype)]).astype(np.int64)
    out = np.zeros(len(text), np.int64)
    for i in range(_PACKED):
        out = (out << _SYMBOL_BITS) | longer[i:i + len(text)]
    return out


def _sorted_directly(positions: np.ndarray, packed: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes at ``positions`` in order of their first ``depth`` symbols; only ties are looked at again."""
    keys = packed[positions]
    order = np.argsort(keys)
    positions, keys = positions[order], keys[order]
    group = np.cumsum(np.append(0, keys[1:] != keys[:-1]))
    for shift in range(_PACKED, depth, _PACKED):
        same = group[1:] == group[:-1]
        tied = np.flatnonzero(np.append(same, False) | np.append(False, same))
        if not len(tied):
            break
        at = positions[tied] + shift
        keys = np.where(at < len(packed), packed[np.minimum(at, len(packed) - 1)], -1)
        order = np.lexsort((keys, group[tied]))
        positions[tied] = positions[tied][order]
        new = np.zeros(len(positions), np.int64)
        keys = keys[order]
        new[tied[1:]] = keys[1:] != keys[:-1]
        group = np.cumsum(new | np.append(0, group[1:] != group[:-1]))
    return positions


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``text`` in order of the ``depth`` symbols that follow; the order of longer ties is open.

    ``text`` holds symbols from 0 to 256.  Only suffixes smaller than their
    successors are sorted directly.  Every other suffix follows from its
    successor's place: one scan over the buckets of first symbols, from small to
    large, puts each at the next free place of its own bucket.
    """
    size = len(text)
    if not size:
        return np.zeros(0, np.int64)
    text = text.astype(np.int16)
    step = np.sign(np.append(text[1:], -1) - text)
    decided = np.where(step != 0, np.arange(size), size - 1)
    rising = step[np.minimum.accumulate(decided[::-1])[::-1]] > 0
    direct = _sorted_directly(np.flatnonzero(rising), packed_symbols(text), depth)
    bounds = np.searchsorted(text[direct], np.arange(258))
    induced: list[list[np.ndarray]] = [[] for _ in range(257)]
    induced[text[-1]].append(np.array([size - 1]))
    buckets = []
    for symbol in range(257):
        found = induced[symbol]
        last = np.concatenate(found) if found else np.zeros(0, np.int64)
        found = [last]
        while len(last):                                   # runs of the same symbol, one longer each time
            last = last[last > 0] - 1
            last = last[text[last] == symbol]
            found.append(last)
        bucket = np.concatenate([*found, direct[bounds[symbol]:bounds[symbol + 1]]])
        buckets.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[text[before] > symbol]
        symbols = text[before]
        before = before[np.argsort(symbols, kind="stable")]
        ends = np.cumsum(np.bincount(symbols, minlength=257))
        for larger in np.unique(symbols):
            induced[larger].append(before[ends[larger - 1]:ends[larger]])
    return np.concatenate(buckets)
