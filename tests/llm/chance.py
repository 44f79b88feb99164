"""Scalar reference implementations of the hashes and permutations used for shuffling."""

import math
import struct

import xxhash


def spark_xxhash64(type_codes, *values):
    """Compute Spark's ``xxhash64``. Type codes are ``i`` for int and ``q`` for long."""
    digest = 42
    for type_code, value in zip(type_codes, values, strict=True):
        digest = xxhash.xxh64_intdigest(struct.pack(f"<{type_code}", value), digest)
    return digest - 2**64 * (digest >= 2**63)


def feistel_permute(index, n, type_codes, *keys):
    """Apply a six-round Feistel network over a square domain, cycle walking until the index is below ``n``."""
    radix = math.isqrt(n - 1) + 1
    while True:
        left, right = divmod(index, radix)
        for round_no in range(1, 7):
            left, right = (
                right,
                (left + spark_xxhash64(f"qi{type_codes}", right, round_no, *keys))
                % radix,
            )
        if (index := left * radix + right) < n:
            return index
