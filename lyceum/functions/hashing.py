"""Reproducible pseudo-random values from a seed and row keys.

The value is the first eight hex digits of md5("seed|key1|key2|..."), read as
an unsigned 32-bit number.  It depends only on the seed and the keys, never
on partitioning or row order, and is easy to state in other SQL engines.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_RANGE = 2**32


def seeded_hash(seed: int, *keys: Column) -> Column:
    """Unsigned 32-bit hash of the seed and keys, as a long."""
    text = F.concat_ws("|", F.lit(str(seed)), *[k.cast("string") for k in keys])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def seeded_index(seed: int, n: Column, *keys: Column) -> Column:
    """0-based pick in [0, n) from the seed and keys."""
    return F.pmod(seeded_hash(seed, *keys), n.cast("long"))


def seeded_uniform(seed: int, *keys: Column) -> Column:
    """Value in [0, 1) from the seed and keys."""
    return seeded_hash(seed, *keys) / F.lit(float(HASH_RANGE))


def hash_sql(seed: int, *keys: str) -> str:
    """:func:`seeded_hash` of SQL expressions, in DuckDB's SQL."""
    parts = ", ".join(f"CAST({k} AS VARCHAR)" for k in keys)
    return f"(('0x' || substr(md5(concat_ws('|', '{seed}', {parts})), 1, 8))::BIGINT)"
