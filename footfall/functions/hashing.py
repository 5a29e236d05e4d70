"""Families of linear hash functions ``(multiplier * x + offset) mod modulus`` for MinHash."""

import math
import random
from itertools import islice
from typing import NamedTuple

MERSENNE_PRIME = 2**31 - 1


class LinearHash(NamedTuple):
    """Parameters of a linear hash function. The multiplier and modulus must be coprime."""

    multiplier: int
    offset: int
    modulus: int


def make_stepped_hash_family(num_hashes: int = 200) -> list[LinearHash]:
    """Build a fixed family of linear hash functions.

    Hash ``j`` is ``(11 j x + 23 j)`` modulo the ``j``-th largest prime below one million.
    The published signatures use this family. Its hashes are correlated when there are
    few users; prefer :func:`make_random_hash_family` where recall matters.
    """
    primes = (
        number
        for number in range(999_999, 2, -2)
        if all(number % divisor for divisor in range(3, math.isqrt(number) + 1, 2))
    )
    return [
        LinearHash(11 * j, 23 * j, prime)
        for j, prime in enumerate(islice(primes, num_hashes), 1)
    ]


def make_random_hash_family(num_hashes: int = 200, seed: int = 0) -> list[LinearHash]:
    """Build independent random hash functions, deterministic for a given seed."""
    randrange = random.Random(seed).randrange
    return [
        LinearHash(
            randrange(1, MERSENNE_PRIME), randrange(MERSENNE_PRIME), MERSENNE_PRIME
        )
        for _ in range(num_hashes)
    ]
