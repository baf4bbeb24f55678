"""Seeded, partition-independent pseudo-random numbers.

``unit_hash(seed, cols...)`` is the first 8 hex digits of
``md5('seed:v1:v2...')`` read as an unsigned 32-bit integer and divided by 2**32,
so it lies in [0, 1) and gives the same draw for the same key on any cluster
layout. ``rand()`` would change with partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def hash_key(seed, *cols) -> Column:
    parts = [F.lit(str(seed))] + [F.coalesce(F.col(c).cast("string") if isinstance(c, str)
                                             else c.cast("string"), F.lit("")) for c in cols]
    return F.concat_ws(":", *parts)


def unit_hash(seed, *cols) -> Column:
    """Uniform draw in [0, 1) from ``md5('seed:' || cols joined by ':')``."""
    digest = F.md5(hash_key(seed, *cols))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") / F.lit(TWO_POW_32)


def hash_int(seed, *cols) -> Column:
    """The 32-bit integer behind ``unit_hash``."""
    digest = F.md5(hash_key(seed, *cols))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")
