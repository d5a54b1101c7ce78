"""Portable hash functions for min-wise and random-hyperplane sketches.

Every random choice derives from MD5, so the same signatures can be
recomputed by any engine that has MD5 (a SQL database, plain Python):

    H(s)       first 8 hex digits of md5(utf-8 s), as an integer
    P          2147483647 (the prime 2^31 - 1)
    x(u)       H(decimal text of u) mod P
    a_k        1 + H("{seed}:a:{k}") mod (P - 1)
    b_k        H("{seed}:b:{k}") mod P
    h_k(x)     (a_k * x + b_k) mod P                 exact in 64-bit integers
    plane_k(x) h_k(x) mod 2001 - 1000                integer hyperplane weight
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

PRIME = 2147483647


def md5_prefix_int(text: str) -> int:
    """H(s): the first 8 hex digits of the MD5 digest, as an integer."""
    return int(hashlib.md5(text.encode("utf-8")).hexdigest()[:8], 16)


@lru_cache(maxsize=64)
def hash_coefficients(num_hashes: int, seed: int = 5) -> tuple[tuple[int, int], ...]:
    """The (a_k, b_k) pairs for k = 0 .. num_hashes - 1."""
    return tuple(
        (1 + md5_prefix_int(f"{seed}:a:{k}") % (PRIME - 1),
         md5_prefix_int(f"{seed}:b:{k}") % PRIME)
        for k in range(num_hashes))


def md5_prefix_col(text: Column) -> Column:
    """H(s) as a Spark column; ``text`` must be a string column."""
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def hashed_id(id_col: Column) -> Column:
    """x(u) = H(decimal text of u) mod P, for a bigint id column."""
    return md5_prefix_col(id_col.cast("string")) % F.lit(PRIME)


def min_hash(x: Column, a: int, b: int) -> Column:
    """h(x) = (a * x + b) mod P for one hash function."""
    return (F.lit(a) * x + F.lit(b)) % F.lit(PRIME)


def plane_weight(x: Column, a: int, b: int) -> Column:
    """Integer weight in [-1000, 1000] of one random hyperplane at x."""
    return min_hash(x, a, b) % F.lit(2001) - F.lit(1000)
