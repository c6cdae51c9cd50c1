"""Join helpers for keys that may be NULL."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPREAD_KEY = "_spread_key"
NULL_MARK = "\u0000null:"
"""Prefix of the stand-in key of a row whose text key is NULL."""


def spread_null_key(df: DataFrame, key: str, salt: Sequence[str],
                    name: str = SPREAD_KEY) -> DataFrame:
    """Add ``name``: the text ``key``, or for a NULL key a stand-in built from
    a marker and a hash of the ``salt`` columns (a cheap column that differs
    between rows, such as the load position; naming it keeps column pruning
    intact, where hashing the whole row would force every column to be read).

    Rows with a NULL key can never match, yet hash partitioning on the key
    would send all of them to one task. Joining on this column instead (with
    ``key IS NOT NULL`` in the condition, see ``spread_match``) keeps every
    match as it was while spreading those rows over all partitions.
    """
    if not isinstance(df.schema[key].dataType, T.StringType):
        return df.withColumn(name, F.col(key))
    stand_in = F.concat(F.lit(NULL_MARK), F.xxhash64(*[F.col(c) for c in salt])
                        .cast("string"))
    return df.withColumn(name, F.coalesce(F.col(key), stand_in))


def spread_match(left: DataFrame, right: DataFrame, key: str, right_key: str,
                 name: str = SPREAD_KEY) -> Column:
    """Equality of the spread key with the right key; a NULL left key never matches."""
    return (left[name] == right[right_key]) & left[key].isNotNull()
