"""Binary fuse filter: a static set of 64-bit keys in about nine bits a key.

Construction follows the published scheme (Graf and Lemire, 2022): every key owns one slot in each
of three neighbouring segments, keys are peeled off slots that only they use, and slots are filled
in reverse so that the three slots of each key XOR to its fingerprint. A stored key is always
found; another key is found with a probability of about 1/256.
"""

from __future__ import annotations

import math

import numpy as np

_HEAD_BYTES = 24  # seed, segment length and number of segments
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def _mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    h = keys.astype(np.uint64, copy=True) + np.uint64(seed)
    for shift in (30, 27):
        h = (h ^ (h >> np.uint64(shift))) * _MIX
    return h ^ (h >> np.uint64(31))


def _slots(h: np.ndarray, segment: int, segments: int) -> np.ndarray:
    """Three slots per key, one in each of three consecutive segments."""
    start = ((h >> np.uint64(32)) * np.uint64(segments * segment)) >> np.uint64(32)
    mask = np.uint64(segment - 1)
    second = (start + np.uint64(segment)) ^ ((h >> np.uint64(18)) & mask)
    third = (start + np.uint64(2 * segment)) ^ (h & mask)
    return np.stack([start, second, third]).astype(np.int64)


def _prints(h: np.ndarray) -> np.ndarray:
    return ((h ^ (h >> np.uint64(32))) & np.uint64(255)).astype(np.uint8)


def build_filter(keys: np.ndarray) -> bytes:
    """The filter of the distinct 64-bit integers ``keys`` (may be empty)."""
    keys = np.unique(keys.astype(np.int64).view(np.uint64))
    n = max(len(keys), 2)
    segment = 1 << max(2, int(math.log(n) / math.log(3.33) + 2.25))
    spread = max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(n))
    segments = max(1, math.ceil(n * spread / segment) - 2)
    for seed in range(1, 1000):
        if seed % 10 == 0:
            segments += 1 + segments // 10
        h = _mixed(keys, seed)
        slots, size = _slots(h, segment, segments), (segments + 2) * segment
        used = np.bincount(slots.ravel(), minlength=size)
        owners = np.bincount(slots.ravel(), np.tile(np.arange(len(keys)), 3), minlength=size)
        peeled, left = [], len(keys)
        while left:
            own = np.flatnonzero(used == 1)
            if not len(own):
                break
            who, first = np.unique(owners[own].astype(np.int64), return_index=True)
            peeled.append((who, own[first]))
            gone = slots[:, who].ravel()
            used -= np.bincount(gone, minlength=size)
            owners -= np.bincount(gone, np.tile(who, 3), minlength=size)
            left -= len(who)
        if not left:
            table, prints = np.zeros(size, np.uint8), _prints(h)
            for who, own in reversed(peeled):
                a, b, c = table[slots[:, who]]
                table[own] = prints[who] ^ a ^ b ^ c
            return np.array([seed, segment, segments], np.uint64).tobytes() + table.tobytes()
    raise RuntimeError("no seed gives a filter for these keys")


def filter_contains(filter_bytes: bytes, keys: np.ndarray) -> np.ndarray:
    """For each key: False if it is certainly not in the set, True if it probably is."""
    seed, segment, segments = np.frombuffer(filter_bytes, np.uint64, 3).tolist()
    table = np.frombuffer(filter_bytes, np.uint8, offset=_HEAD_BYTES)
    h = _mixed(keys.astype(np.int64).view(np.uint64), seed)
    a, b, c = table[_slots(h, segment, segments)]
    return (a ^ b ^ c) == _prints(h)
