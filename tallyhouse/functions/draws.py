"""Deterministic random values hashed from row keys, stable across partitioning and task retries."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

TICKET_BITS = 52

_MANTISSA_BITS = 53


def uniform(salt: str, *keys: Column | str) -> Column:
    """Draw a uniform value in [0, 1). Different salts give independent draws for the same keys."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(salt), *keys), 64 - _MANTISSA_BITS)
    return bits / float(2**_MANTISSA_BITS)


def normal(salt: str, *keys: Column | str) -> Column:
    """Draw a standard normal value using the Box-Muller transform."""
    radius = F.sqrt(-2 * F.log(1 - uniform(f"{salt}:radius", *keys)))
    return radius * F.cos(2 * math.pi * uniform(f"{salt}:angle", *keys))


def audit_ticket(seed: str) -> Column:
    """Return the SHA-256 hex digest of ``SEED:VOTE_ID``, which any observer can recompute."""
    return F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vote_id").cast("string")), 256)


def ticket_number(ticket: Column | str) -> Column:
    """Convert a ticket's leading ``TICKET_BITS`` bits to a long, preserving sort order."""
    return F.conv(F.substring(ticket, 1, TICKET_BITS // 4), 16, 10).cast("long")
