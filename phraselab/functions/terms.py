"""Hashes of terms, for Python workers that look terms up in hashed models."""

from __future__ import annotations

import struct
from functools import lru_cache

# Terms whose hashes a Python worker remembers; others are hashed again.
REMEMBERED_TERMS = 1 << 18

_BITS = 0xFFFFFFFF


def _mixed(k: int) -> int:
    k = k * 0xCC9E2D51 & _BITS
    return (k << 15 | k >> 17) * 0x1B873593 & _BITS


@lru_cache(maxsize=REMEMBERED_TERMS)
def term_hash(term: str) -> int:
    """The signed Murmur3 hash (seed 42) of a term; modulo a width it is the term's ``HashingTF`` bucket."""
    data = term.encode()
    whole = len(data) & ~3
    h = 42
    for (k,) in struct.iter_unpack("<I", data[:whole]):
        h ^= _mixed(k)
        h = (h << 13 | h >> 19) & _BITS
        h = h * 5 + 0xE6546B64 & _BITS
    h ^= _mixed(int.from_bytes(data[whole:], "little")) ^ len(data)
    h = (h ^ h >> 16) * 0x85EBCA6B & _BITS
    h = (h ^ h >> 13) * 0xC2B2AE35 & _BITS
    h ^= h >> 16
    return h - (h >> 31 << 32)
