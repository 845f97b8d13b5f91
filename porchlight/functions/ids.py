"""Deterministic ids derived from content, so that they are stable across reruns."""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F


def stable_uuid(name: Column) -> Column:
    """Return the RFC 4122 version 5 UUID of ``name`` in the DNS namespace."""
    digest = F.sha1(F.concat(F.lit(uuid.NAMESPACE_DNS.bytes), name.cast("binary")))
    variant = F.translate(digest.substr(17, 1), "0123456789abcdef", "89ab" * 4)
    dash = F.lit("-")
    return F.concat(
        digest.substr(1, 8),
        dash,
        digest.substr(9, 4),
        F.lit("-5"),
        digest.substr(14, 3),
        dash,
        variant,
        digest.substr(18, 3),
        dash,
        digest.substr(21, 12),
    )


def fingerprint(*columns: Column | str) -> Column:
    """Return a 128-bit hash to use as a grouping or join key in place of long texts and vectors."""
    return F.concat_ws(
        "-", *[F.hex(F.xxhash64(F.lit(seed), *columns)) for seed in (1, 2)]
    )
