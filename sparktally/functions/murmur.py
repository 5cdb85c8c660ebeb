"""Vectorized MurmurHash3 (x86, 32-bit) over batches of strings.

The Bloom filter and the Flajolet-Martin sketch are defined on seeded
MurmurHash3 x86 32-bit hashes of UTF-8 bytes, which Spark does not expose
with a seed. This module hashes a whole Arrow batch at once with NumPy,
for many seeds in one pass: the per-block key mixing does not depend on the
seed, so it is done once and only the running state is kept per seed.
"""

from __future__ import annotations

import numpy as np

_C1 = np.uint32(0xCC9E2D51)
_C2 = np.uint32(0x1B873593)
_N = np.uint32(0xE6546B64)
_M5 = np.uint32(5)
_F1 = np.uint32(0x85EBCA6B)
_F2 = np.uint32(0xC2B2AE35)


def _rotl(x: np.ndarray, r: int) -> np.ndarray:
    return (x << np.uint32(r)) | (x >> np.uint32(32 - r))


def _mix_k(k: np.ndarray) -> np.ndarray:
    k = k * _C1
    k = _rotl(k, 15)
    return k * _C2


def murmur3_32(values: list[str] | np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Signed 32-bit MurmurHash3 x86 of each string's UTF-8 bytes for each seed.

    Returns an int32 array of shape ``(len(values), len(seeds))``.
    """
    seeds = np.asarray(seeds, dtype=np.int64).astype(np.uint32)
    encoded = [v.encode("utf-8") for v in values]
    n = len(encoded)
    out = np.empty((n, len(seeds)), dtype=np.uint32)
    if n == 0:
        return out.view(np.int32)
    lengths = np.fromiter((len(b) for b in encoded), dtype=np.int64, count=n)
    # Rows sorted by block count, longest first, so that the rows still
    # consuming block b are always a prefix of the sorted order.
    order = np.argsort(-(lengths // 4), kind="stable")
    buf = np.frombuffer(b"".join(encoded[i] for i in order) + b"\0\0\0\0", dtype=np.uint8)
    sorted_len = lengths[order]
    starts = np.zeros(n, dtype=np.int64)
    np.cumsum(sorted_len[:-1], out=starts[1:])
    nblocks = sorted_len // 4
    h = np.broadcast_to(seeds, (n, len(seeds))).copy()
    with np.errstate(over="ignore"):
        max_blocks = int(nblocks[0])
        neg_blocks = -nblocks
        for b in range(max_blocks):
            active = int(np.searchsorted(neg_blocks, -b, side="left"))
            idx = starts[:active] + 4 * b
            k = (
                buf[idx].astype(np.uint32)
                | (buf[idx + 1].astype(np.uint32) << np.uint32(8))
                | (buf[idx + 2].astype(np.uint32) << np.uint32(16))
                | (buf[idx + 3].astype(np.uint32) << np.uint32(24))
            )
            k = _mix_k(k)[:, None]
            hb = h[:active] ^ k
            hb = _rotl(hb, 13)
            h[:active] = hb * _M5 + _N
        tail_len = sorted_len % 4
        tail_at = starts + 4 * nblocks
        k = np.zeros(n, dtype=np.uint32)
        for t in (2, 1, 0):
            has = tail_len > t
            pos = np.where(has, tail_at + t, 0)
            k = np.where(has, k | (buf[pos].astype(np.uint32) << np.uint32(8 * t)), k)
        has_tail = tail_len > 0
        k = np.where(has_tail, _mix_k(k), np.uint32(0))
        h ^= k[:, None]
        h ^= sorted_len.astype(np.uint32)[:, None]
        h ^= h >> np.uint32(16)
        h *= _F1
        h ^= h >> np.uint32(13)
        h *= _F2
        h ^= h >> np.uint32(16)
    out[order] = h
    return out.view(np.int32)


def trailing_zeros(h: np.ndarray) -> np.ndarray:
    """Trailing zero bits of each 32-bit hash, counting 1 for a zero hash."""
    u = h.view(np.uint32) if h.dtype == np.int32 else h.astype(np.uint32)
    with np.errstate(over="ignore"):
        low = u & (~u + np.uint32(1))
    z = np.zeros(u.shape, dtype=np.int32)
    nz = low != 0
    z[nz] = np.log2(low[nz].astype(np.float64)).astype(np.int32)
    z[~nz] = 1
    return z


def floor_mod(h: np.ndarray, m: int) -> np.ndarray:
    """``h mod m`` taken in ``0..m-1`` (floor modulo), as int64."""
    return np.mod(h.astype(np.int64), np.int64(m))
