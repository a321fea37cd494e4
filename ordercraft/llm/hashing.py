"""Hashes of many byte spans of one text at once, from running sums over its bytes."""

from __future__ import annotations

import numpy as np

_random = np.random.default_rng(20240229)
_BYTES = _random.integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least ``n`` of each."""
    if len(_powers["up"]) < n:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(2 * n, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread hash values evenly over 64 bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(32))


def running_sums(letters: np.ndarray) -> np.ndarray:
    """Sums from which the hash of any span of ``letters`` follows."""
    sums = np.zeros(len(letters) + 1, np.uint64)
    np.cumsum(_BYTES[letters] * _power(len(letters) + 1)[0][: len(letters)], out=sums[1:])
    return sums


def from_sums(sums: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """64-bit hashes of the spans ``first:last``; equal spans have equal hashes."""
    return mixed((sums[last] - sums[first]) * _power(len(sums))[1][first])


def window_hashes(sums: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all spans of ``size`` letters, by their start."""
    return mixed((sums[size:] - sums[:-size]) * _power(len(sums))[1][: len(sums) - size])


def span_hashes(letters: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """64-bit hashes of the spans ``letters[first:last]``."""
    return from_sums(running_sums(letters), first, last)
