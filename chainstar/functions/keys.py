"""Surrogate keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def surrogate_key(c) -> Column:
    """MD5 of the id's UTF-8 text written as a lower-case 8-4-4-4-12 UUID.

    The key has no per-entity salt, so equal id texts give equal keys in every
    table, and ids are hashed exactly as stored. NULL gives NULL.
    """
    h = F.md5(F.col(c).cast("string") if isinstance(c, str) else c.cast("string"))
    parts = [F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
             F.substring(h, 17, 4), F.substring(h, 21, 12)]
    out = parts[0]
    for part in parts[1:]:
        out = F.concat(out, F.lit("-"), part)
    return out
