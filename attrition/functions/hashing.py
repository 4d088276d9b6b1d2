"""Seeded hashes that give repeatable, partition-independent random choices."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_md5(key: Column, seed: int) -> Column:
    """Hex MD5 of ``'<seed>:<key>'``; equal in Spark, DuckDB and Python."""
    return F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))


def hash_prefix(digest: Column, bits: int = 16) -> Column:
    """The first ``bits`` bits (a multiple of 4) of a hex digest, as an integer."""
    return F.conv(F.substring(digest, 1, bits // 4), 16, 10).cast("long")


def unit_interval(key: Column, seed: int) -> Column:
    """A number in [0, 1) from the first 32 bits of the seeded MD5 of ``key``."""
    return hash_prefix(seeded_md5(key, seed), 32).cast("double") / F.lit(float(2**32))
