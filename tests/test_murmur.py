"""MurmurHash3 x86 32-bit against published vectors and a scalar implementation."""

from __future__ import annotations

import random

import numpy as np

from sparktally.functions.murmur import floor_mod, murmur3_32, trailing_zeros


def scalar_murmur3(data: bytes, seed: int) -> int:
    mask = 0xFFFFFFFF
    rotl = lambda x, r: ((x << r) | (x >> (32 - r))) & mask
    h = seed & mask
    blocks = len(data) // 4
    for i in range(blocks):
        k = int.from_bytes(data[4 * i:4 * i + 4], "little")
        k = rotl((k * 0xCC9E2D51) & mask, 15) * 0x1B873593 & mask
        h = (rotl(h ^ k, 13) * 5 + 0xE6546B64) & mask
    tail = data[4 * blocks:]
    if tail:
        k = int.from_bytes(tail, "little")
        h ^= rotl((k * 0xCC9E2D51) & mask, 15) * 0x1B873593 & mask
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & mask
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & mask
    h ^= h >> 16
    return h - (1 << 32) if h >= 1 << 31 else h


def test_published_vectors():
    vectors = [("", 0, 0), ("", 1, 0x514E28B7), ("", 0xFFFFFFFF, 0x81F16F39),
               ("aaaa", 0x9747B28C, 0x5A97808A), ("Hello, world!", 0x9747B28C, 0x24884CBA),
               ("The quick brown fox jumps over the lazy dog", 0x9747B28C, 0x2FA826CD)]
    for text, seed, expected in vectors:
        assert int(murmur3_32([text], np.array([seed]))[0, 0]) & 0xFFFFFFFF == expected


def test_matches_scalar_for_many_lengths_and_seeds():
    rng = random.Random(7)
    alphabet = "ab é日😀 \n"
    texts = ["", "a", "ab", "abc", "abcd", "x" * 1001] + [
        "".join(rng.choice(alphabet) for _ in range(rng.randint(0, 60))) for _ in range(300)
    ]
    seeds = np.arange(0, 225, 13)
    hashes = murmur3_32(texts, seeds)
    for i, text in enumerate(texts):
        for col, seed in enumerate(seeds):
            assert hashes[i, col] == scalar_murmur3(text.encode("utf-8"), int(seed))


def test_trailing_zeros_and_floor_mod():
    h = np.array([0, 1, 2, -4, -(2 ** 31), 8, -1], dtype=np.int32)
    assert trailing_zeros(h).tolist() == [1, 0, 1, 2, 31, 3, 0]
    assert floor_mod(np.array([-1, 5, -500001], dtype=np.int32), 500000).tolist() == [499999, 5, 499999]
